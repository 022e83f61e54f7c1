"""Query plan tests for the scans and shuffles that determine how the core jobs scale."""

import re
from contextlib import contextmanager

from pyspark.sql import functions as F

from dayledger.operators import joins
from dayledger.operators.bronze import deduplicate_by_arrival, filter_new_events
from dayledger.operators.screening import filter_accepted, validate_deliveries
from dayledger.operators.silver import parse_bronze_rows
from dayledger.plans.ingest import ingest
from dayledger.queries.inputs import load_features
from dayledger.schemas import BRONZE, EXPORT_FILES
from dayledger.sources.dataset import Dataset
from dayledger.sources.deliveries import read_deliveries
from tests.builders import make_df, export_file_row
from tests.compare import physical_plan


@contextmanager
def setting(spark, key, value):
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def test_gold_shuffles_once_and_prunes_text_columns(spark, sample_dir):
    plan = physical_plan(load_features(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert not re.search("Join|event_id|notes", plan)


def test_ingest_shuffles_batch_once_and_reads_only_bronze_keys(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    valid_df = filter_accepted(
        validate_deliveries(read_deliveries(spark, logs=dataset.logs("unified")))
    )
    plan = physical_plan(
        filter_new_events(deduplicate_by_arrival(valid_df), dataset.read(BRONZE))
    )
    assert (
        plan.count("Exchange") == 2
        and "partial_min" in plan
        and "Broadcast" not in plan
    )
    assert plan.count("sha2(") == 1
    assert "ReadSchema: struct<person_id:bigint,event_id:string>" in plan


def test_parsing_one_domain_skips_parquet_pages_of_other_domains(spark, warehouse):
    log_df = spark.range(100_000, numPartitions=1).selectExpr(
        *(
            f"'' AS {column}"
            for column in ("source_file", "time_raw", "field2", "field3", "notes")
        ),
        *(f"id AS {column}" for column in ("file_id", "line_no", "person_id")),
        "localtimestamp() AS received_at",
        "if(id % 10 = 0, 'sleep', 'caffeine') AS type",
        "'1/1/26' AS date_raw",
        "'400' AS field1",
    )
    with setting(spark, "spark.sql.shuffle.partitions", "1"):
        ingest(warehouse, logs={"unified": log_df})
    sleep_df = parse_bronze_rows(warehouse.bronze.read(), domains=["sleep"]).select(
        "day"
    )
    assert len(sleep_df.collect()) == 10_000
    scan = sleep_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.longMetric("numOutputRows").value() <= 30_000


def test_keys_are_broadcast_only_up_to_the_limit(spark):
    def explain_upsert(update_count):
        return physical_plan(
            joins.upsert(spark.range(9), spark.range(3), ["id"], update_count)
        )

    assert "Broadcast" in explain_upsert(joins.BROADCAST_KEY_LIMIT)
    assert "Broadcast" not in explain_upsert(joins.BROADCAST_KEY_LIMIT + 1)


def test_large_file_is_parsed_across_multiple_partitions(spark):
    text = "date,sleep_minutes\n" + "1/1/26,480\n" * 60_000
    deliveries_df = read_deliveries(
        spark, make_df(spark, EXPORT_FILES, [export_file_row("sleep.csv", text)])
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        partition_sizes = (
            deliveries_df.groupBy(F.spark_partition_id()).count().collect()
        )
    assert max(count for _, count in partition_sizes) < 20_000
