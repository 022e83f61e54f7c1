"""Streaming jobs that incrementally update Bronze, Silver and Gold."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dayledger.errors import DayledgerError
from dayledger.execution import cached, run_concurrently, repartition_if_few_splits
from dayledger.operators.screening import validate_deliveries
from dayledger.operators.silver import typed_events
from dayledger.plans.ingest import compute_batch_stats, store_batch
from dayledger.plans.pipeline import propagate_new_events
from dayledger.plans.transform import (
    split_by_domain,
    merge_into_silver,
    stage_for_silver,
)
from dayledger.rules import THRESHOLDS, Thresholds
from dayledger.schemas import EXPORT_FILES, FILE_COLUMNS, TableSpec
from dayledger.sources.deliveries import Logs, read_deliveries
from dayledger.storage.folder import Folder
from dayledger.storage.warehouse import Warehouse
from dayledger.streaming.runner import checkpoint_path, start

# Every file received by the CSV stream, valid or not.
RECEIVED_FILES = TableSpec(
    "received_files",
    {
        **{column: EXPORT_FILES.types[column] for column in FILE_COLUMNS},
        "layout": "string",
    },
)


def start_csv_ingest(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Ingest a stream of CSV file contents into Bronze and quarantine, and log each file."""
    file_log = warehouse.log_table(RECEIVED_FILES)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        with cached(
            validate_deliveries(read_deliveries(warehouse.spark, batch_df))
        ) as validated_df:
            writes = [
                partial(
                    store_batch,
                    warehouse,
                    validated_df,
                    compute_batch_stats(validated_df),
                    tag,
                ),
                partial(file_log.append_once, validated_df.where("NOT is_record"), tag),
            ]
            run_concurrently(warehouse.spark, writes)

    return [start(warehouse, "csv_ingest", files, write_batch, every)]


def _load(warehouse: Warehouse, batch_df: DataFrame, tag: str) -> None:
    with cached(
        validate_deliveries(repartition_if_few_splits(batch_df, "file_id", "record_no"))
    ) as validated_df:
        store_batch(warehouse, validated_df, compute_batch_stats(validated_df), tag)


def start_log_ingest(
    warehouse: Warehouse, logs: Logs, every: str | None = None
) -> list[StreamingQuery]:
    """Ingest log streams, keyed by layout, into Bronze and quarantine.

    Events are deduplicated against Bronze, so the stream is stateless and also detects events
    loaded by earlier batch runs.
    """
    stream = read_deliveries(warehouse.spark, logs=logs)
    return [
        start(
            warehouse,
            f"{'_'.join(logs)}_ingest",
            stream,
            partial(_load, warehouse),
            every,
        )
    ]


def start_silver_upsert(
    warehouse: Warehouse, bronze_rows: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Upsert a stream of Bronze rows into the four Silver tables."""

    def write_batch(batch_df: DataFrame, _tag: str) -> None:
        with cached(typed_events(batch_df)) as events:
            merge_into_silver(
                warehouse, stage_for_silver(warehouse, split_by_domain(events))
            )

    return [start(warehouse, "silver_upsert", bronze_rows, write_batch, every)]


def start_following_bronze(
    warehouse: Warehouse, every: str | None = None, thresholds: Thresholds = THRESHOLDS
) -> list[StreamingQuery]:
    """Keep Silver and Gold in sync with the warehouse's Bronze table, whichever job loads it.

    The stream reads Bronze's journal, because data files appear before they are published. Progress
    is tracked in the warehouse, so the stream can alternate with batch runs.
    """
    journal_folder = warehouse.bronze.versions.journal.folder
    journal_folder.create()

    def write_batch(_batch_df: DataFrame, _tag: str) -> None:
        propagate_new_events(warehouse, thresholds=thresholds)

    journal_stream = warehouse.spark.readStream.text(journal_folder.location)
    return [start(warehouse, "following_bronze", journal_stream, write_batch, every)]


def start_daily_features(
    warehouse: Warehouse,
    logs: Logs,
    every: str | None = None,
    thresholds: Thresholds = THRESHOLDS,
) -> list[StreamingQuery]:
    """Process log streams through Bronze, Silver and Gold in stateless micro-batches.

    Each batch is validated once and reads only the affected month partitions. This assumes that all
    of Silver was derived from this Bronze table, so the stream needs a dedicated warehouse.
    Otherwise, combine :func:`start_log_ingest` with :func:`start_following_bronze`.
    """
    query_name = "daily_features"
    has_checkpoint = Folder(
        warehouse.spark, checkpoint_path(warehouse, query_name)
    ).exists()
    has_output = any(
        table.exists() for table in (warehouse.gold, *warehouse.silver.values())
    )
    if has_output and not has_checkpoint:
        raise DayledgerError(
            "Silver or Gold was built by another job; use a new warehouse"
        )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        _load(warehouse, batch_df, tag)
        propagate_new_events(warehouse, thresholds=thresholds, days_can_move=False)

    stream = read_deliveries(warehouse.spark, logs=logs)
    return [start(warehouse, query_name, stream, write_batch, every)]
