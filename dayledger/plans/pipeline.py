"""End-to-end batch pipeline: Bronze ingestion, Silver upsert, Gold export and quality checks."""

from collections.abc import Callable
from dataclasses import dataclass

from dayledger.errors import RunStopped
from dayledger.operators.silver import typed_events
from dayledger.plans.gate import QualityResult, check_quality
from dayledger.plans.ingest import IngestCounts, ingest
from dayledger.plans.publish import (
    PublishResult,
    export_gold,
    publish,
    rebuild_gold,
    refresh_gold,
)
from dayledger.plans.transform import transform
from dayledger.rules import THRESHOLDS, Spellings, Thresholds
from dayledger.schemas import BRONZE, DOMAINS, GOLD
from dayledger.sources.deliveries import Exports, Logs
from dayledger.storage.folder import Folder
from dayledger.storage.tables import UpsertCounts
from dayledger.storage.versions import Journal
from dayledger.storage.warehouse import Warehouse


@dataclass(frozen=True)
class RunReport:
    """Per-stage results of a pipeline run."""

    ingest: IngestCounts
    silver: list[UpsertCounts]
    gold: PublishResult
    verdict: QualityResult


def _progress_journal(warehouse: Warehouse) -> Journal:
    """Return the journal that tracks the latest Bronze ``load`` applied to both Silver and Gold."""
    return Journal(Folder(warehouse.spark, warehouse.path("carried_loads")))


def run_all(
    warehouse: Warehouse,
    exports: Exports = (),
    logs: Logs | None = None,
    *,
    run_id: str | None = None,
    allow_empty: bool = False,
    spellings: Spellings = Spellings.FIXED,
    thresholds: Thresholds = THRESHOLDS,
    should_stop: Callable[[str], bool] | None = None,
) -> RunReport:
    """Run the four stages in order, stopping at the first exception.

    The quality gate runs after publishing so that suspect data can be inspected. Its result is
    returned in the report; call ``report.verdict.enforce()`` to raise on failure.

    Table writes are atomic and every stage is safe to retry, so a failed run can simply be rerun.
    ``should_stop`` allows a graceful stop, e.g. at the end of a maintenance window. It is called
    with the table name before writing Bronze, each Silver table and Gold.
    """

    def raise_if_stop_requested(table_name: str) -> None:
        if should_stop and should_stop(table_name):
            raise RunStopped(f"Stopped before writing {table_name}")

    raise_if_stop_requested(BRONZE.name)
    ingest_result = ingest(
        warehouse,
        exports,
        logs,
        run_id=run_id,
        allow_empty=allow_empty,
        spellings=spellings,
    )
    bronze_version = warehouse.bronze.version()
    upsert_counts = transform(warehouse, spellings, raise_if_stop_requested)
    raise_if_stop_requested(GOLD.name)
    publish_result = publish(warehouse, thresholds)
    _progress_journal(warehouse).add({"load": bronze_version})
    return RunReport(
        ingest_result.counts, upsert_counts, publish_result, check_quality(warehouse)
    )


def propagate_new_events(
    warehouse: Warehouse,
    spellings: Spellings = Spellings.FIXED,
    thresholds: Thresholds = THRESHOLDS,
    days_can_move: bool = True,
) -> None:
    """Incrementally update Silver and Gold with the events ingested since their last update.

    Only new events are parsed and only affected days are written (see :func:`refresh_gold`). If no
    progress has been recorded yet, all events are processed. Rule changes require :func:`run_all`.
    """
    journal = _progress_journal(warehouse)
    processed_version = journal.last().get("load")
    latest_version = warehouse.bronze.version()
    if processed_version == latest_version:
        return
    if processed_version is None:
        transform(warehouse, spellings)
        rebuild_gold(warehouse, thresholds)
    else:
        appended_df = warehouse.bronze.appended(after=processed_version)
        row_count = appended_df.count()
        updates = {
            domain: typed_events(appended_df, spellings, [domain], row_count)
            for domain in DOMAINS
        }
        refresh_gold(warehouse, updates, thresholds, days_can_move, row_count)
    journal.add({"load": latest_version})


def catch_up(
    warehouse: Warehouse,
    spellings: Spellings = Spellings.FIXED,
    thresholds: Thresholds = THRESHOLDS,
) -> QualityResult:
    """Propagate new events to Silver and Gold, refresh the export and run the quality gate.

    After :func:`ingest`, this matches a full run without reparsing old events or rebuilding Gold.
    """
    propagate_new_events(warehouse, spellings, thresholds)
    export_gold(warehouse)
    return check_quality(warehouse)
