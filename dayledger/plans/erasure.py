"""Erase personal data from a warehouse."""

import logging
from collections.abc import Iterable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.execution import run_concurrently, create_summary_df
from dayledger.operators.joins import shuffled, broadcast_if_small
from dayledger.operators.silver import union_silver_tables
from dayledger.plans.publish import export_gold
from dayledger.schemas import TableSpec
from dayledger.storage.folder import Folder
from dayledger.storage.tables import Table
from dayledger.storage.warehouse import CHECKPOINTS_FOLDER, Warehouse

log = logging.getLogger(__name__)

# IDs of the people whose erasure is in progress.
PENDING_ERASURES = TableSpec("pending_erasures", {"account": "bigint"})


class ErasureCounts(NamedTuple):
    """Counts of erased and retained rows and people in one table. Row counts include duplicates."""

    table_name: str
    rows_erased: int
    people_erased: int
    rows_kept: int
    people_kept: int


class ErasureResult(NamedTuple):
    """Per-table counts and the folders that may still contain erased rows.

    These folders are table versions written by other processes and stateful streaming checkpoints.
    Erasure is complete only after a storage administrator has deleted them.
    """

    counts: list[ErasureCounts]
    remaining_folders: list[str]


def find_dormant_people(warehouse: Warehouse, since: date) -> DataFrame:
    """Return the people whose latest Silver row is before ``since`` and who have no Bronze rows."""
    last_activity = (
        union_silver_tables(warehouse.read_silver())
        .groupBy("person_id")
        .agg(F.max("day").alias("day"))
    )
    bronze_people = shuffled(warehouse.bronze.read().select("person_id").distinct())
    return (
        last_activity.where(F.col("day") < since)
        .drop("day")
        .join(bronze_people, "person_id", "left_anti")
    )


def _erase_from(table: Table, people: DataFrame) -> ErasureCounts:
    per_person = table.read().groupBy("person_id").count()
    flagged_df = per_person.join(
        people.withColumn("erased", F.lit(True)), "person_id", "left"
    )
    totals_df = flagged_df.selectExpr(
        "coalesce(sum(count) FILTER (WHERE erased), 0)",
        "count(erased)",
        "coalesce(sum(count) FILTER (WHERE erased IS NULL), 0)",
        "count_if(erased IS NULL)",
    )
    counts = ErasureCounts(table.spec.name, *totals_df.first())
    # Pending changes can hide rows from readers even though they remain in the data files.
    if counts.rows_erased or table.has_parts():
        table.keep_only(lambda df: df.join(people, "person_id", "left_anti"))
    log.info("erase: %s", counts)
    return counts


def _find_stateful_checkpoints(warehouse: Warehouse) -> list[str]:
    checkpoint_root = Folder(warehouse.spark, warehouse.path(CHECKPOINTS_FOLDER))
    checkpoints = (checkpoint_root / name for name in checkpoint_root.names())
    return [
        checkpoint.location for checkpoint in checkpoints if checkpoint.holds("state")
    ]


def erase(
    warehouse: Warehouse, people: Iterable[int] = (), dormant_since: date | None = None
) -> ErasureResult:
    """Erase the given people, and optionally dormant ones, from all tables and the export.

    The IDs are persisted first, because partially erased people are no longer detected as dormant.
    Any later call therefore resumes an interrupted run. External data adopted by the warehouse is
    left unchanged but is no longer used.
    """
    pending_table = warehouse.table(PENDING_ERASURES)
    requested_ids = create_summary_df(
        warehouse.spark, [(person_id,) for person_id in people], PENDING_ERASURES.ddl
    )
    ids_to_erase = requested_ids.union(pending_table.read())
    if dormant_since:
        ids_to_erase = ids_to_erase.union(find_dormant_people(warehouse, dormant_since))
    pending_ids = broadcast_if_small(
        pending_table.replace(ids_to_erase.distinct()).toDF("person_id"),
        pending_table.row_count(),
    )
    person_tables = (
        table for table in warehouse.all_tables() if "person_id" in table.spec.types
    )
    erasure_tasks = [
        partial(_erase_from, table, pending_ids) for table in person_tables
    ]
    counts = run_concurrently(warehouse.spark, erasure_tasks)
    if warehouse.gold.exists():
        export_gold(warehouse)
    pending_table.replace(requested_ids.where("false"))
    return ErasureResult(
        counts, warehouse.free_superseded() + _find_stateful_checkpoints(warehouse)
    )
