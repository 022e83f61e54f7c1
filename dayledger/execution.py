"""Helpers for jobs that run multiple Spark actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dayledger.session import scratch_folder, session_defaults

T = TypeVar("T")

# Hexadecimal event ids dominate file size. Zstd halves them, while Snappy does not compress them.
PARQUET_CODEC = "zstd"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def repartition_if_few_splits(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a scan with few input splits across all cores before expensive per-row work.

    Hash-partitions on ``key_cols``, which should form a nearly unique key, to avoid the sort that
    Spark performs for round-robin partitioning.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > cores
        else df.repartition(cores, *key_cols)
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    # Without this setting, AQE cannot coalesce the small shuffle partitions of a cached plan.
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with session_defaults(df.sparkSession, coalesce_conf):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and enables column pruning
    in later passes.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, label)
    df.write.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(df.schema).parquet(path)


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a function that gets its row count after it is written."""
    observation = Observation()
    return (
        df.observe(observation, F.count("*").alias("rows")),
        lambda: observation.get["rows"],
    )


def materialize_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count observed during the write."""
    observed_df, get_count = observe_row_count(df)
    return materialize(observed_df, label), get_count()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently; wait for all, then raise the first failure."""
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_summary_df(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as counters or coefficients."""
    schema = StructType.fromDDL(ddl)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(columns), schema)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one ``(table_name, row_count)`` row per table, including empty tables."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
