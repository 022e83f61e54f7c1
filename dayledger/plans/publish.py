"""Stage 3: build Gold from Silver and export it."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from dayledger.execution import materialize, materialize_with_count
from dayledger.operators.gold import (
    daily_features,
    compute_gold_changes,
    find_overwritten_events,
    find_affected_days,
)
from dayledger.operators.joins import semi_join, anti_join
from dayledger.operators.silver import union_silver_tables
from dayledger.plans.transform import (
    split_by_domain,
    merge_into_silver,
    stage_for_silver,
)
from dayledger.rules import THRESHOLDS, Thresholds
from dayledger.schemas import DAY_KEY, EVENT_KEY
from dayledger.storage.months import month_of
from dayledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


class PublishResult(NamedTuple):
    row_count: int
    export_path: str


def rebuild_gold(
    warehouse: Warehouse, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Overwrite Gold with daily features computed from all of Silver and return the new table."""
    return warehouse.gold.replace(
        daily_features(union_silver_tables(warehouse.read_silver()), thresholds)
    )


def export_gold(warehouse: Warehouse) -> PublishResult:
    """Overwrite the CSV export with the current Gold table."""
    path = warehouse.export.write(warehouse.gold.read())
    result = PublishResult(warehouse.gold.row_count(), path)
    log.info("publish: %s", result)
    return result


def publish(warehouse: Warehouse, thresholds: Thresholds = THRESHOLDS) -> PublishResult:
    """Rebuild Gold and overwrite its CSV export."""
    rebuild_gold(warehouse, thresholds)
    return export_gold(warehouse)


def refresh_gold(
    warehouse: Warehouse,
    updates: DataFrame | Mapping[str, DataFrame],
    thresholds: Thresholds = THRESHOLDS,
    days_can_move: bool = True,
    size_hint: int = 0,
) -> DataFrame:
    """Merge parsed events (new, late or corrected) into Silver and Gold; return the Gold changes.

    Regardless of the number of updates, only affected months are read and only affected days are
    aggregated and written. If Gold was in sync with Silver, the result matches a full rebuild. The
    CSV export is not refreshed.

    Finding the previous day of each corrected event requires a full scan of the Silver keys. Pass
    ``days_can_move=False`` to skip it when no existing row can move to a different day.

    Updates passed as a mapping by domain are written only once. In that case, ``size_hint`` is
    their approximate total row count.
    """
    if isinstance(updates, DataFrame):
        events_df, size_hint = materialize_with_count(updates, "updates")
        updates = split_by_domain(events_df)
    staged = stage_for_silver(warehouse, updates, size_hint)
    updates = union_silver_tables(
        {domain: changes.rows for domain, changes in staged.items()}
    )
    update_count = sum(changes.version.rows for changes in staged.values())
    if days_can_move:
        outdated_df = find_overwritten_events(
            union_silver_tables(warehouse.read_silver()), updates, update_count
        )
        outdated_df, outdated_count = materialize_with_count(outdated_df, "overwritten")
        affected_days_df = find_affected_days(outdated_df, updates)
    else:
        outdated_df = updates
        outdated_count = update_count
        affected_days_df = updates.select(*DAY_KEY).distinct()
    months_observation = Observation()
    affected_days_df = affected_days_df.observe(
        months_observation, F.collect_set(month_of()).alias("months")
    )
    affected_days_df, day_count = materialize_with_count(
        affected_days_df, "touched-days"
    )
    months = months_observation.get["months"]
    silver_df = union_silver_tables(warehouse.read_silver(months))
    unchanged_df = anti_join(
        silver_df, outdated_df.select("type", *EVENT_KEY), outdated_count
    )
    new_gold_df = daily_features(
        semi_join(unchanged_df, affected_days_df, day_count).unionByName(updates),
        thresholds,
    )
    old_gold_df = semi_join(warehouse.gold.read(months), affected_days_df, day_count)
    changes_df = materialize(
        compute_gold_changes(affected_days_df, old_gold_df, new_gold_df), "gold-changes"
    )
    # Commit Gold first: once Silver is updated, a retry can't find the previous day of a moved event.
    warehouse.gold.merge(
        changes_df, delete_where=F.col("action") == "delete", size_hint=day_count
    )
    merge_into_silver(warehouse, staged)
    return changes_df
