"""Multi-run warehouse tests on synthetic logs: pruning, compaction, erasure and stored models."""

from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.csv
import pyarrow.parquet
import pytest

from dayledger.models import day_types, low_sleep
from dayledger.plans.erasure import erase
from dayledger.plans.ingest import ingest
from dayledger.plans.maintenance import compact_tables
from dayledger.plans.pipeline import catch_up, run_all
from dayledger.plans.publish import publish
from dayledger.queries import operations, pipeline, reports
from dayledger.queries.by_name import REPORTS, run_report
from dayledger.queries.inputs import STORED_TABLES
from dayledger.schemas import BRONZE, EXPORT_FILES, LOGS, QUARANTINE, SILVER
from dayledger.sources.dataset import Dataset
from dayledger.storage import folder as folders
from dayledger.storage.tables import Table
from dayledger.storage.versions import Versions
from dayledger.storage.warehouse import Warehouse
from dayledger.streaming import alerts, layers
from dayledger.streaming.runner import await_streams
from tests.builders import make_df, log_row, silver_row, bronze_row, export_file_row
from tests.compare import assert_rows, count_scanned_rows

DOSES_PER_MONTH = 8000


def make_caffeine_log(spark, num_months, drink):
    """Build a caffeine log with one dose per person per month, starting in January 2025."""
    return spark.range(num_months * DOSES_PER_MONTH, numPartitions=1).selectExpr(
        "1L AS file_id",
        "id AS line_no",
        f"id % {DOSES_PER_MONTH} AS person_id",
        "'caffeine.csv' AS source_file",
        "localtimestamp() AS received_at",
        f"concat('2025-', id DIV {DOSES_PER_MONTH} + 1, '-5 9:00') AS timestamp_raw",
        "'200' AS caffeine_mg",
        f"'{drink}' AS source",
        "'' AS notes",
    )


def read_person_ids(folder):
    readers = {".parquet": pyarrow.parquet.read_table, ".csv": pyarrow.csv.read_csv}
    tables = (
        readers[path.suffix](path.open("rb")) for path in Path(folder).rglob("part-*")
    )
    columns = (
        table["person_id"] for table in tables if "person_id" in table.column_names
    )
    return {person_id for column in columns for person_id in column.to_pylist()}


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        ("features", {"raw_events", "silver_caffeine", "daily_features"}),
        ("alerts", {"caffeine_by_minute"}),
    ],
)
def test_single_month_batch_prunes_other_months(
    spark, warehouse, tmp_path, monkeypatch, job, tables
):
    def run_stream(df):
        df.write.parquet(dataset.path(LOGS["caffeine"]), mode="append")
        log_stream = dataset.stream(LOGS["caffeine"])
        if job == "alerts":
            await_streams(alerts.start_high_caffeine_alerts(warehouse, log_stream))
        else:
            await_streams(
                layers.start_daily_features(warehouse, {"caffeine": log_stream})
            )

    def spy_read(table, months=None):
        reads.append((table.spec.name, original_read(table, months)))
        return reads[-1][1]

    dataset = Dataset(spark, str(tmp_path))
    reads = []
    original_read = Table.read
    run_stream(make_caffeine_log(spark, 12, "tea"))
    monkeypatch.setattr(Table, "read", spy_read)
    run_stream(make_caffeine_log(spark, 1, "cola"))
    scan_counts = [
        (name, count) for name, df in reads if (count := count_scanned_rows(df))
    ]
    assert {name for name, _ in scan_counts} == tables
    expected_count = DOSES_PER_MONTH * (2 if job == "alerts" else 1)
    assert all(count == expected_count for _, count in scan_counts)


def test_deduplicates_colliding_and_external_ids_after_compaction(
    spark, warehouse, tmp_path
):
    def ingest_rows(*values):
        rows = [
            log_row(**dict(zip(("type", "date_raw", "time_raw"), row)))
            for row in values
        ]
        return ingest(
            warehouse, logs={"unified": make_df(spark, LOGS["unified"], rows)}
        )

    (event_hash,) = spark.sql("SELECT sha2('sleep|3/3/26|||||', 256)").first()
    external_row = bronze_row("sleep", "9/9/25", event_id=event_hash)
    make_df(spark, BRONZE, [external_row]).write.parquet(str(tmp_path / "old"))
    warehouse.bronze.adopt(str(tmp_path / "old"))
    ingest_rows(("sleep", "1/1/26", "2/2/26|"))
    compact_tables(warehouse)
    assert ingest_rows(("sleep|1/1/26", "2/2/26", "")).counts.rows_inserted_new == 0
    assert ingest_rows(("sleep", "3/3/26", "")).counts.rows_inserted_new == 0


def test_compaction_between_ingest_and_catch_up_matches_full_run(
    spark, warehouse, tmp_path
):
    files = [
        export_file_row("sleep.csv", f"date,sleep_minutes\n{n}/1/26,400\n,1\n")
        for n in (1, 2, 3)
    ]
    run_all(warehouse, make_df(spark, EXPORT_FILES, files[:1]))
    for file in files[1:]:
        ingest(warehouse, make_df(spark, EXPORT_FILES, [file]))
        assert compact_tables(warehouse, free=True) == warehouse.superseded() == []
    catch_up(warehouse).enforce()
    baseline = Warehouse(spark, tmp_path / "whole")
    run_all(baseline, make_df(spark, EXPORT_FILES, files))
    for name, table in baseline.layers.items():
        assert_rows(warehouse.layers[name].read(), table.read().collect())
    assert_rows(warehouse.export.read(), baseline.export.read().collect())


class TestErasure:
    @pytest.fixture
    def peopled(self, spark, warehouse):
        """Seed four people: 1 is dormant, 2 has recent Silver rows, 3 has Bronze rows, 4 both."""
        years = {1: 2024, 2: 2025, 3: 2024, 4: 2025}
        rows = [
            silver_row(date(year, 1, 1), person_id=person)
            for person, year in years.items()
        ]
        for domain, table in warehouse.silver.items():
            table.replace(make_df(spark, SILVER[domain], rows))
        events = [
            bronze_row("mood", "x", person_id=person, event_id="same")
            for person in (3, 4)
        ]
        warehouse.bronze.append(make_df(spark, BRONZE, events))
        warehouse.quarantine.append(make_df(spark, QUARANTINE, [{"person_id": 1}] * 2))
        publish(warehouse)
        publish(warehouse)
        run_report(warehouse, "rolling_trends")
        return warehouse

    def test_erases_requested_and_dormant_people_from_all_files(
        self, peopled, either_join
    ):
        result = erase(peopled, [4], dormant_since=date(2025, 1, 1))
        assert ("dead_rows", 2, 1, 0, 0) in result.counts
        assert ("raw_events", 1, 1, 1, 1) in result.counts
        assert (
            read_person_ids(peopled.location) == {2, 3} and not result.remaining_folders
        )
        rerun_result = erase(peopled, [4], dormant_since=date(2025, 1, 1))
        assert not any(counts.rows_erased for counts in rerun_result.counts)

    def test_interrupted_erasure_resumes_on_next_call(self, peopled, monkeypatch):
        def fail_on_quarantine(versions, old, new):
            if versions.location.endswith(QUARANTINE.name):
                raise OSError("stopped")
            original_substitute(versions, old, new)

        original_substitute = Versions.substitute
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(Versions, "substitute", fail_on_quarantine)
            erase(peopled, dormant_since=date(2025, 1, 1))
        erase(peopled)
        assert read_person_ids(peopled.location) == {2, 3, 4}

    def test_folders_from_another_process_are_reported_not_deleted(
        self, peopled, monkeypatch
    ):
        monkeypatch.setattr(folders, "_MADE_HERE", set())
        remaining = erase(peopled, [1]).remaining_folders
        markers = (path for path in Path(peopled.location).rglob("_SUCCESS"))
        unerased_dirs = {
            str(path.parent) for path in markers if 1 in read_person_ids(path.parent)
        }
        assert set() < unerased_dirs <= set(remaining)


@pytest.fixture
def adopted(spark, warehouse, sample_dir):
    return warehouse.adopt(Dataset(spark, sample_dir), *STORED_TABLES)


def test_run_report_persists_models_to_warehouse(adopted):
    assert {
        "sleep_outlook",
        "layer_counts",
    } <= REPORTS.keys() and "quality_gate" not in REPORTS
    cluster_sizes_df = (
        run_report(adopted, "day_type_clusters").groupBy("cluster_no").count()
    )
    clusters_df = adopted.table(day_types.DAY_TYPES).read()
    assert_rows(clusters_df.select("cluster_no", "days"), cluster_sizes_df.collect())
    run_report(adopted, "low_sleep_classifier")
    assert adopted.table(low_sleep.LOW_SLEEP_MODEL).row_count() == 10


def test_persisted_model_ranks_new_days_by_low_sleep_risk(spark, sample_dir):
    scored = operations.score_new_days(spark, sample_dir).collect()
    assert len({row[:2] for row in scored}) == len(scored)
    assert all(
        0 <= row.probability <= 1 and row.day >= date(2025, 3, 1) for row in scored
    )
    positive_scores, negative_scores, unlabeled_scores = (
        [row.probability for row in scored if row.low_sleep is label]
        for label in (True, False, None)
    )
    assert (
        unlabeled_scores
        and np.greater.outer(positive_scores, negative_scores).mean() >= 0.7
    )


def test_reprocessing_persists_24_hour_times(spark, warehouse, monkeypatch):
    dose = bronze_row("caffeine", "1/1/26", time_raw="18:30")
    warehouse.bronze.append(make_df(spark, BRONZE, [dose]))
    monkeypatch.setattr(pipeline, "trial_warehouse", lambda *_: warehouse)
    pipeline.reprocess_24_hour_times(spark, "unused")
    assert_rows(warehouse.silver["caffeine"].read().selectExpr("hour(ts)"), [(18,)])


def test_sleep_by_late_caffeine_leaves_temp_view_registered(spark, sample_dir):
    spark.catalog.dropTempView("daily_features")
    day_count = sum(
        row.days for row in reports.sleep_by_late_caffeine(spark, sample_dir).collect()
    )
    assert spark.table("daily_features").count() == day_count > 0
