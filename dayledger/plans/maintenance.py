"""Warehouse maintenance jobs that run between loads."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.errors import QualityError
from dayledger.execution import run_concurrently, union_all
from dayledger.operators.bloom import KEY_FILTER, build_key_filter
from dayledger.operators.bronze import find_duplicate_events
from dayledger.schemas import EVENT_KEY
from dayledger.storage.warehouse import Warehouse


def verify_each_event_once(original: DataFrame, repaired: DataFrame) -> None:
    """Raise unless ``repaired`` has every event key in ``original`` exactly once, and no others."""
    keys_df = union_all(
        df.select(*EVENT_KEY, F.lit(is_repaired).alias("is_repaired"))
        for df, is_repaired in ((original, False), (repaired, True))
    )
    key_counts_df = keys_df.groupBy(*EVENT_KEY).agg(
        F.expr("count_if(NOT is_repaired) AS rows_before"),
        F.expr("count_if(is_repaired) AS rows_after"),
    )
    violation_counts = key_counts_df.selectExpr(
        "count_if(rows_after = 0) AS lost",
        "count_if(rows_after > 1) AS repeated",
        "count_if(rows_before = 0) AS invented",
    ).first()
    if any(violation_counts):
        raise QualityError(
            f"The repaired Bronze table is wrong: {violation_counts.asDict()}"
        )


def repair_bronze(warehouse: Warehouse) -> DataFrame:
    """Deduplicate Bronze and return the events that had duplicates.

    The rewritten table is verified before it replaces the old one.
    """
    original_df = warehouse.bronze.read()
    warehouse.bronze.replace(
        original_df.distinct(), verify=partial(verify_each_event_once, original_df)
    )
    return find_duplicate_events(original_df)


def compact_tables(warehouse: Warehouse, free: bool = False) -> list[str]:
    """Compact every table without changing its data and return the superseded folders.

    With ``free``, superseded folders written by this process are deleted instead of returned. Each
    table is committed atomically and events keep their load number, so it is safe to interrupt
    compaction or to run it before a catch-up.
    """
    run_concurrently(
        warehouse.spark, [table.compact for table in warehouse.all_tables()]
    )
    return warehouse.free_superseded() if free else warehouse.superseded()


def store_key_filter(warehouse: Warehouse) -> DataFrame:
    """Persist and return a Bloom filter of the current Bronze keys (about three bytes per key)."""
    bronze_df = warehouse.bronze.read()
    return warehouse.table(KEY_FILTER).replace(
        build_key_filter(bronze_df, bronze_df.count())
    )
