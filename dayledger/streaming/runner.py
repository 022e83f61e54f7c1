"""Start streaming queries that write to a warehouse and await their termination."""

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dayledger.session import is_local, session_defaults, get_parallelism
from dayledger.storage.warehouse import CHECKPOINTS_FOLDER, Warehouse

# Receives a micro-batch and an idempotency tag that is stable across retries of that batch.
BatchWriter = Callable[[DataFrame, str], object]

FOLD_EVERY_SECONDS = 30
MOST_VERSIONS = 20

# State is never evicted, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return state store defaults sized to the cores, as Spark never coalesces state partitions."""
    partitions = (
        spark.sparkContext.defaultParallelism
        if is_local(spark)
        else get_parallelism(spark)
    )
    return _STATE_STORE_CONFIG | {"spark.sql.shuffle.partitions": str(partitions)}


def checkpoint_path(warehouse: Warehouse, name: str) -> str:
    return warehouse.path(f"{CHECKPOINTS_FOLDER}/{name}")


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    write_batch: BatchWriter,
    every: str | None,
) -> StreamingQuery:
    """Start an update-mode query that passes new and changed rows to ``write_batch``.

    If ``every`` is a trigger interval, such as ``"5 minutes"``, the query runs until stopped.
    Otherwise it processes the available data and terminates.
    """
    context = warehouse.spark.sparkContext

    def write_tagged_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint never reuses an old tag.
        write_batch(
            batch_df, f"{context.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    with session_defaults(stream.sparkSession, _state_defaults(stream.sparkSession)):
        return (
            stream.writeStream.outputMode("update")
            .foreachBatch(write_tagged_batch)
            .option("checkpointLocation", checkpoint_path(warehouse, name))
            .trigger(**trigger)
            .start()
        )


def _compact_owned_tables(warehouse: Warehouse) -> None:
    """Compact the tables written by this process, leaving other tables to their own writers."""
    for table in warehouse.all_tables():
        if table.versions.written_here():
            table.fold(MOST_VERSIONS)


def await_streams(
    queries: Sequence[StreamingQuery], warehouse: Warehouse | None = None
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    If ``warehouse`` is given, compact the tables they write periodically and once at the end.
    Compaction runs concurrently with the micro-batches, so it does not block them.
    """
    try:
        running, last_compacted_at = list(queries), time.monotonic()
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
            if warehouse and (
                not running or time.monotonic() > last_compacted_at + FOLD_EVERY_SECONDS
            ):
                _compact_owned_tables(warehouse)
                last_compacted_at = time.monotonic()
    finally:
        for query in queries:
            query.stop()
