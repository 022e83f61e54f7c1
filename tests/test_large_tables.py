"""Test that large tables are joined and compacted without a full shuffle, on synthetic data."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dayledger.operators import joins, sieve
from dayledger.storage import tables
from tests.compare import assert_rows, physical_plan, watching_shuffled_ids


def make_sleep_df(spark, start, end, minutes=400, first_month=1):
    return spark.range(start, end, numPartitions=2).selectExpr(
        "id % 10 AS person_id",
        "sha2(string(id), 256) AS event_id",
        f"make_date(2026, {first_month} + int(id % 3), 1) AS day",
        f"{minutes} AS time_in_bed_minutes",
        "'' AS notes",
    )


def list_data_files(table):
    (version,) = table.versions.current()
    return list(Path(table.versions.path(version)).rglob("*.parquet"))


def test_compaction_shuffles_only_replaced_rows(spark, warehouse, large_plans):
    table = warehouse.silver["sleep"]
    updates_df = make_sleep_df(spark, 990, 2000, 500, first_month=2)
    table.replace(make_sleep_df(spark, 0, 1000))
    table.merge(updates_df)
    with watching_shuffled_ids() as shuffle_counts:
        table.compact()
    assert sum(shuffle_counts) == 20
    assert_rows(table.read(), make_sleep_df(spark, 0, 990).union(updates_df).collect())
    assert len(list_data_files(table)) == 4


def test_compaction_by_month_range_preserves_all_rows(
    spark, warehouse, large_plans, monkeypatch
):
    monkeypatch.setattr(tables, "ROWS_PER_WRITER", 500)
    table = warehouse.silver["sleep"]
    table.replace(make_sleep_df(spark, 0, 300))
    for start in (290, 590):
        table.merge(
            make_sleep_df(spark, start, start + 310),
            delete_where=F.col("person_id") == 0,
        )
    table.compact()
    expected_df = make_sleep_df(spark, 0, 290).union(
        make_sleep_df(spark, 290, 900).where("person_id > 0")
    )
    assert_rows(table.read(), expected_df.collect())
    assert len(list_data_files(table)) <= 5


def test_row_size_on_disk_is_smaller_than_hex_event_id(spark, warehouse):
    table = warehouse.silver["sleep"]
    table.replace(make_sleep_df(spark, 0, 20_000))
    assert sum(file.stat().st_size for file in list_data_files(table)) < 40 * 20_000


@pytest.mark.parametrize(
    "word_number_bits", [sieve.WORD_NUMBER_BITS, 0], ids=["sharp", "crowded"]
)
def test_prefiltered_joins_match_native_joins(
    spark, large_plans, monkeypatch, word_number_bits
):
    monkeypatch.setattr(sieve, "WORD_NUMBER_BITS", word_number_bits)
    left_df = spark.range(900).selectExpr("nullif(id % 600, 0) AS k", "id")
    keys_df = spark.range(800).selectExpr("nullif(id % 400 * 3, 0) AS k")
    for right_df in (keys_df, keys_df.selectExpr("int(k) AS k")):
        assert_rows(
            joins.anti_join(left_df, right_df, 800),
            left_df.join(right_df, "k", "left_anti").collect(),
        )
        assert_rows(
            joins.semi_join(left_df, right_df, 800),
            left_df.join(right_df, "k", "left_semi").collect(),
        )


def test_prefiltered_upsert_broadcasts_only_bounded_key_filter(
    spark, large_plans, monkeypatch
):
    monkeypatch.setattr(sieve, "WORD_NUMBER_BITS", 4)
    df = spark.range(5000)
    plan = physical_plan(joins.upsert(df, df, ["id"], 5000, sift=True))
    broadcast_joins = [
        line for line in plan.splitlines() if "BroadcastHashJoin" in line
    ]
    assert broadcast_joins and all("sieve_word" in line for line in broadcast_joins)
    assert sieve.build_shared_key_filter(df, df, ["id"]).count() == 16
