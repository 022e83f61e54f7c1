"""Tests that compare approximate queries against exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dayledger.analytics import population
from dayledger.operators.bloom import build_key_filter, with_maybe_stored
from dayledger.queries import ingestion, reports, sql
from dayledger.schemas import CELLS, DOMAINS
from tests.compare import run_sql, sql_rows

UNIFIED_RECORDS_SQL = f"""
    WITH records AS ({sql.statement("unified_records")})
    SELECT * FROM ({sql.statement("screened")})
"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=1)


def test_approx_active_people_is_within_tolerance(spark, data_dir):
    spine_rows = sql_rows(sql.statement("day_spine"), data_dir)
    actual = reports.approx_active_people(spark, data_dir).collect()
    assert sorted(row.day for row in actual) == sorted({row.day for row in spine_rows})
    for row in actual:
        for window_days in (1, 7, 28):
            person_ids = {
                other.person_id
                for other in spine_rows
                if 0 <= (row.day - other.day).days < window_days
            }
            assert row[f"people_{window_days}d"] == approx_estimate(len(person_ids))


def test_active_people_sketch_is_accurate_at_high_cardinality(spark):
    events_df = spark.range(600_000).selectExpr(
        "id AS person_id", "DATE '2025-01-01' + CAST(id % 30 AS int) AS day"
    )
    latest_row = (
        population.estimate_active_people(events_df).orderBy(F.desc("day")).first()
    )
    assert latest_row[1:] == approx_estimate((20_000, 140_000, 560_000))


def test_approx_feature_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for daily_row in sql_rows(sql.statement("gold_daily_features"), data_dir):
        for metric in ("sleep_minutes", "caffeine_mg_total", "workout_minutes"):
            if (value := getattr(daily_row, metric)) is not None:
                groups[metric, daily_row.day.replace(day=1)].append(value)
    actual = reports.approx_feature_quantiles(spark, data_dir).collect()
    assert len(actual) == len({row[:3] for row in actual}) == 7 * len(groups)
    for row in actual:
        values = sorted(groups[row.metric, row.month_start])
        target_rank = row.pct * len(values) / 100
        tolerance = 0.005 * len(values) + 1
        assert row.n == len(values) and row.estimate in values
        assert bisect_left(values, row.estimate) + 1 <= target_rank + tolerance
        assert bisect_right(values, row.estimate) >= target_rank - tolerance


def test_approx_cell_profile_is_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in sql_rows(UNIFIED_RECORDS_SQL, data_dir):
        for column in CELLS[1:]:
            groups[row.type if row.type in DOMAINS else "other", column].append(
                getattr(row, column)
            )
    actual = ingestion.approx_cell_profile(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == {
        key: (
            len(cells),
            cells.count(""),
            max(map(len, cells)),
            approx_estimate(len(set(cells) - {""})),
        )
        for key, cells in groups.items()
    }


def test_approx_seen_events_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    stored_keys = set(
        run_sql("SELECT person_id, event_id FROM raw_events", data_dir)[1]
    )
    records = sql_rows(UNIFIED_RECORDS_SQL, data_dir)
    incoming_keys = {
        (row.person_id, row.event_id) for row in records if row.reason is None
    }
    actual = ingestion.approx_seen_events(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(incoming_keys)
    unseen_keys = {row[:2] for row in actual if row.maybe_stored is False}
    assert incoming_keys & stored_keys and not unseen_keys & stored_keys
    assert (
        len(incoming_keys - stored_keys - unseen_keys)
        <= 0.02 * len(incoming_keys - stored_keys) + 5
    )


def test_bloom_filter_is_compact_and_distinguishes_person_ids(spark):
    def make_events_df(person_id):
        return spark.range(200_000).selectExpr(
            f"{person_id}L AS person_id", "sha2(string(id), 256) AS event_id"
        )

    key_filter = build_key_filter(make_events_df(1), capacity=200_000)
    assert key_filter.count() <= 50_001
    assert (
        with_maybe_stored(make_events_df(1), key_filter)
        .where("NOT maybe_stored")
        .isEmpty()
    )
    assert (
        with_maybe_stored(make_events_df(2), key_filter).where("maybe_stored").count()
        < 1_500
    )
