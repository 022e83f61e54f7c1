"""Passing and failing cases for every data quality check. The invalid data is synthetic."""

from datetime import date

import pytest

from dayledger.errors import ExportError, QualityError
from dayledger.operators.quality import check_export_invariants
from dayledger.plans.gate import check_quality
from dayledger.plans.maintenance import repair_bronze, verify_each_event_once
from dayledger.schemas import BRONZE, GOLD, QUARANTINE
from dayledger.storage.export import GoldExport
from tests.builders import make_df, gold_row, bronze_row, write_files
from tests.compare import assert_rows


def write_gold(warehouse, *overrides):
    rows = (
        gold_row(date(2026, 1, n)) | override
        for n, override in enumerate(overrides, start=1)
    )
    warehouse.gold.replace(make_df(warehouse.spark, GOLD, rows))


def test_boundary_values_nulls_and_quarantined_rows_pass(spark, warehouse):
    upper_bounds = {
        "sleep_minutes": 900,
        "caffeine_mg_total": 1200,
        "workout_minutes": 600,
    }
    write_gold(warehouse, {}, {"sleep_minutes": 120}, upper_bounds)
    warehouse.quarantine.append(
        make_df(spark, QUARANTINE, [{"person_id": 1, "reason": "x"}])
    )
    result = check_quality(warehouse)
    assert result.passed
    assert result.row_counts == {"raw_events": 0, "dead_rows": 1, "daily_features": 3}
    assert result.report(spark).where("first_failure OR NOT passed").isEmpty()


@pytest.mark.parametrize(
    ("check", "column", "values", "violations"),
    [
        ("unique_day", "day", [date(2026, 1, 1)] * 3, 1),
        ("sleep_range", "sleep_minutes", [119, 901], 2),
        ("caffeine_range", "caffeine_mg_total", [-1, 1201], 2),
        ("workout_range", "workout_minutes", [-1, 601], 2),
    ],
)
def test_each_gold_check_fails_independently(
    warehouse, check, column, values, violations
):
    write_gold(warehouse, *({column: value} for value in values))
    result = check_quality(warehouse)
    assert {name: n for name, n in result.violations.items() if n} == {
        check: violations
    }
    with pytest.raises(QualityError, match=check):
        result.enforce()


def test_missing_gold_is_the_first_failure_and_later_checks_still_run(spark, warehouse):
    warehouse.bronze.append(make_df(spark, BRONZE, [bronze_row("sleep", "1/1/26")] * 3))
    assert_rows(
        check_quality(warehouse).report(spark).where("NOT passed"),
        [(1, "gold_exists", 1, False, True), (3, "unique_event_id", 1, False, False)],
    )


def test_repair_deduplicates_events_per_person(spark, warehouse):
    row = bronze_row("sleep", "1/1/26")
    other_person_row = row | {"person_id": 2}
    warehouse.bronze.append(make_df(spark, BRONZE, [row, row, row, other_person_row]))
    assert_rows(repair_bronze(warehouse).select("person_id", "copies"), [(1, 3)])
    assert_rows(
        warehouse.bronze.read(),
        make_df(spark, BRONZE, [row, other_person_row]).collect(),
    )


def test_verification_detects_missing_duplicate_and_unexpected_events(spark):
    a, b, c = (bronze_row("sleep", "1/1/26") for _ in range(3))
    with pytest.raises(QualityError, match="'lost': 1, 'repeated': 1, 'invented': 1"):
        verify_each_event_once(
            make_df(spark, BRONZE, [a, b]), make_df(spark, BRONZE, [a, a, c])
        )


def test_export_audit_skips_missing_columns(spark, tmp_path):
    text = "day,calories,low_sleep_flag\n2026-01-01,-1,TRUE\n2026-01-01,,yes\n2026-01-02,0,\n"
    export = GoldExport(spark, str(write_files(tmp_path, {"gold.csv": text})))
    assert_rows(
        check_export_invariants(export.read_text()),
        [
            ("unique_day", "day", 1, False),
            ("non_negative", "calories", 1, False),
            ("boolean_like", "low_sleep_flag", 1, False),
        ],
    )


def test_export_audit_requires_day_column(spark, tmp_path):
    export = GoldExport(
        spark, str(write_files(tmp_path, {"gold.csv": "date,calories\n"}))
    )
    with pytest.raises(ExportError, match="no day column"):
        export.read_text()
