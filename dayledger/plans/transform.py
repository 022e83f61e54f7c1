"""Stage 2: parse Bronze events and upsert them into Silver."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from dayledger.execution import run_concurrently
from dayledger.operators.silver import select_domain_rows, typed_events
from dayledger.rules import Spellings
from dayledger.schemas import DOMAINS, SILVER
from dayledger.storage.tables import Staged, UpsertCounts
from dayledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def transform_domain(
    warehouse: Warehouse, domain: str, formats: Spellings = Spellings.FIXED
) -> UpsertCounts:
    """Upsert all Bronze events for one domain into its Silver table, creating it if needed.

    Matching Silver rows are overwritten, so parsing rule changes also apply to old events. Silver
    rows whose Bronze rows were archived are retained.
    """
    bronze = warehouse.bronze
    events_df = typed_events(bronze.read(), formats, [domain], bronze.row_count())
    counts = warehouse.silver[domain].rewrite_with(events_df)
    log.info("transform: %s", counts)
    return counts


def transform(
    warehouse: Warehouse,
    formats: Spellings = Spellings.FIXED,
    before_write: Callable[[str], None] | None = None,
) -> list[UpsertCounts]:
    """Transform all domains concurrently, calling ``before_write`` with each table name first."""

    def run_domain(domain: str) -> UpsertCounts:
        if before_write:
            before_write(SILVER[domain].name)
        return transform_domain(warehouse, domain, formats)

    return run_concurrently(
        warehouse.spark, [partial(run_domain, domain) for domain in DOMAINS]
    )


def split_by_domain(events_df: DataFrame) -> dict[str, DataFrame]:
    """Split parsed events by Silver table. The input should be materialized or cached."""
    return {domain: select_domain_rows(events_df, domain) for domain in DOMAINS}


def stage_for_silver(
    warehouse: Warehouse, updates: Mapping[str, DataFrame], size_hint: int = 0
) -> dict[str, Staged]:
    """Stage each domain's updates without committing them to its Silver table."""
    write_tasks = [
        partial(warehouse.silver[domain].stage, df, size_hint=size_hint)
        for domain, df in updates.items()
    ]
    return dict(zip(updates, run_concurrently(warehouse.spark, write_tasks)))


def merge_into_silver(warehouse: Warehouse, staged: Mapping[str, Staged]) -> None:
    """Upsert staged events without reading or rewriting the existing tables."""
    for domain, changes in staged.items():
        warehouse.silver[domain].commit(changes)
