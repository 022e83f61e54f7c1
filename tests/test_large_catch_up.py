"""Test that a large catch-up writes events once and shuffles few event IDs, on synthetic data."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from dayledger.operators.gold import daily_features
from dayledger.operators.silver import union_silver_tables
from dayledger.plans.pipeline import propagate_new_events
from dayledger.schemas import BRONZE, SILVER
from tests.builders import make_df, silver_row, bronze_row
from tests.compare import assert_rows, watching_shuffled_ids


def count_event_ids_in_files(*folders):
    paths = (
        path for folder in folders for path in Path(folder).rglob("part-*.parquet")
    )
    footers = map(pq.read_metadata, paths)
    return sum(
        footer.num_rows for footer in footers if "event_id" in footer.schema.names
    )


def test_new_events_are_written_once_and_not_shuffled(spark, warehouse, large_plans):
    existing_rows = [
        silver_row(date(2025, 12, 1), event_id="moved"),
        silver_row(date(2026, 1, 2)),
    ]
    warehouse.silver["sleep"].replace(make_df(spark, SILVER["sleep"], existing_rows))
    propagate_new_events(warehouse)
    events = [
        bronze_row("sleep", f"1/{n % 9 + 1}/26", field1=str(n)) for n in range(500)
    ]
    events.append(bronze_row("sleep", "2/1/26", event_id="moved"))
    warehouse.bronze.append(make_df(spark, BRONZE, [*events, events[0]]))
    folders = warehouse.location, spark.conf.get("spark.checkpoint.dir")
    written_before = count_event_ids_in_files(*folders)
    with watching_shuffled_ids() as shuffle_counts:
        propagate_new_events(warehouse)
    assert sum(shuffle_counts) < 20
    assert count_event_ids_in_files(*folders) - written_before < 510
    assert warehouse.silver["sleep"].row_count() == 502
    assert_rows(
        warehouse.gold.read(),
        daily_features(union_silver_tables(warehouse.read_silver())).collect(),
    )
