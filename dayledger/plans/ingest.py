"""Stage 1: ingest raw input into Bronze and the quarantine table."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.errors import NoInputError
from dayledger.execution import cached, run_concurrently, repartition_if_few_splits
from dayledger.functions.numbers import sum_or_zero
from dayledger.operators.bronze import new_events
from dayledger.operators.screening import (
    filter_accepted,
    build_quarantine_rows,
    validate_deliveries,
)
from dayledger.rules import Spellings
from dayledger.sources.deliveries import Exports, Logs, read_deliveries
from dayledger.sources.layouts import IGNORED, renamed_layout_of
from dayledger.storage.months import event_month
from dayledger.storage.tables import Appended
from dayledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


class IngestCounts(NamedTuple):
    """Read and write counts for one run. A rejected file counts as one quarantined row."""

    files: int
    normalized_rows_read: int
    rows_inserted_new: int
    raw_events_total: int
    rows_quarantined_this_run: int
    dead_rows_total: int


@dataclass(frozen=True)
class IngestResult:
    counts: IngestCounts
    new_events: DataFrame


class BatchStats(NamedTuple):
    """File count, record count and distinct months (few enough to collect) of a batch."""

    files: int
    records: int
    months: list[int]


def compute_batch_stats(batch_df: DataFrame) -> BatchStats:
    file_cols = ["file_id", "person_id", "source_file", "layout"]
    grouped = batch_df.groupBy(*file_cols, event_month().alias("month"))
    stats_df = grouped.agg(F.count_if("is_record").alias("records")).agg(
        F.count_distinct(F.when(F.col("layout") != IGNORED, F.struct(*file_cols))),
        sum_or_zero("records"),
        F.collect_set("month"),
    )
    return BatchStats(*stats_df.first())


def append_new_events(
    warehouse: Warehouse, batch_df: DataFrame, stats: BatchStats
) -> Appended:
    """Append a validated batch to Bronze, deduplicating against only the months it covers."""
    existing_df = warehouse.bronze.read(stats.months)
    events_df = new_events(filter_accepted(batch_df), stats.records, existing_df)
    return warehouse.bronze.append(events_df, size_hint=stats.records)


def store_batch(
    warehouse: Warehouse, batch_df: DataFrame, stats: BatchStats, tag: str | None = None
) -> list[Appended]:
    """Write a validated, cached batch and return the Bronze and quarantine append results.

    A retry with the same ``tag`` appends only the missing rows, even if the batch has grown.
    """
    return run_concurrently(
        warehouse.spark,
        [
            lambda: append_new_events(warehouse, batch_df, stats),
            lambda: warehouse.quarantine.append_missing(
                build_quarantine_rows(batch_df), tag
            ),
        ],
    )


def ingest(
    warehouse: Warehouse,
    exports: Exports = (),
    logs: Logs | None = None,
    *,
    run_id: str | None = None,
    allow_empty: bool = False,
    spellings: Spellings = Spellings.FIXED,
) -> IngestResult:
    """Ingest CSV ``exports`` (folders or tables of file contents) and ``logs`` (tables by layout).

    Invalid files and records are quarantined and never fail the run. Raises ``NoInputError`` if no
    CSV file is found, unless there are logs or ``allow_empty`` is set. Re-ingesting the same input
    adds no events, but quarantines the rejected rows again, except those already written under
    the same ``run_id``.
    """
    logs = {
        layout: repartition_if_few_splits(df, "file_id", "line_no")
        for layout, df in (logs or {}).items()
    }
    with cached(
        validate_deliveries(read_deliveries(warehouse.spark, exports, logs), spellings)
    ) as batch_df:
        stats, bronze_count_before, quarantine_count_before = run_concurrently(
            warehouse.spark,
            [
                lambda: compute_batch_stats(batch_df),
                warehouse.bronze.row_count,
                warehouse.quarantine.row_count,
            ],
        )
        if not (stats.files or logs or allow_empty):
            raise NoInputError("No CSV files found: exports must be named *.csv")
        bronze_result, quarantine_result = store_batch(
            warehouse, batch_df, stats, run_id
        )
    counts = IngestCounts(
        files=stats.files,
        normalized_rows_read=stats.records,
        rows_inserted_new=bronze_result.row_count,
        raw_events_total=bronze_count_before + bronze_result.row_count,
        rows_quarantined_this_run=quarantine_result.row_count,
        dead_rows_total=quarantine_count_before + quarantine_result.row_count,
    )
    log.info("ingest: %s", counts)
    return IngestResult(counts, bronze_result.rows)


def replay_renamed_files(warehouse: Warehouse, exports: Exports) -> DataFrame:
    """Reprocess exports rejected only for a dated or numbered file name and return the new events.

    Run after :func:`ingest` so that correctly named files take precedence for duplicate events.
    """
    deliveries_df = read_deliveries(warehouse.spark, exports, router=renamed_layout_of)
    with cached(filter_accepted(validate_deliveries(deliveries_df))) as batch_df:
        return append_new_events(
            warehouse, batch_df, compute_batch_stats(batch_df)
        ).rows
