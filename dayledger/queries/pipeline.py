"""Queries that run the full batch pipeline or its individual Silver and Gold stages."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from dayledger.analytics.bronze_audit import compare_24_hour_time_parsing
from dayledger.errors import RunStopped
from dayledger.execution import create_summary_df
from dayledger.operators import silver
from dayledger.operators.gold import domain_rollup
from dayledger.plans.ingest import ingest
from dayledger.plans.pipeline import propagate_new_events, catch_up, run_all
from dayledger.plans.publish import publish, rebuild_gold, refresh_gold
from dayledger.plans.transform import transform, transform_domain
from dayledger.queries.inputs import STORED_TABLES, load_features, trial_warehouse
from dayledger.rules import Spellings
from dayledger.schemas import (
    BRONZE,
    DAY_KEY,
    DOMAINS,
    EVENT_KEY,
    EXPORT_FILES,
    FREEFORM_CAFFEINE_LOG,
    SILVER,
)
from dayledger.sources.dataset import Dataset
from dayledger.storage.warehouse import Warehouse


def run_all_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the CSV exports and an empty warehouse, then return Gold."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset)
    run_all(warehouse, dataset.read(EXPORT_FILES))
    return warehouse.gold.read()


def run_all_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on all pending input and the existing tables, then return Gold."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset, *STORED_TABLES)
    run_all(warehouse, dataset.read(EXPORT_FILES), dataset.logs())
    return warehouse.gold.read()


def run_all_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: stop a run midway through Silver, restart it and return Gold."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset)
    logs = dataset.logs(*DOMAINS)
    skipped_tables = {SILVER["workout"].name, SILVER["nutrition"].name}
    with suppress(RunStopped):
        run_all(
            warehouse,
            logs=logs,
            run_id="drill",
            should_stop=lambda table: table in skipped_tables,
        )
    reopened_warehouse = Warehouse(spark, warehouse.location)
    run_all(reopened_warehouse, logs=logs, run_id="drill")
    return reopened_warehouse.gold.read()


def run_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load all pending input into an up-to-date warehouse and return Gold."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset, *STORED_TABLES)
    propagate_new_events(warehouse)
    ingest(warehouse, dataset.read(EXPORT_FILES), dataset.logs())
    catch_up(warehouse)
    return warehouse.gold.read()


def apply_freeform_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline with free-form datetime parsing on new and existing events; return Gold."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset, *STORED_TABLES)
    logs = {"caffeine": dataset.read(FREEFORM_CAFFEINE_LOG)}
    run_all(warehouse, logs=logs, spellings=Spellings.FREE_FORM)
    return warehouse.gold.read()


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Bronze event with its normalized type, calendar day and timestamp."""
    staged_df = silver.stage(Dataset(spark, data_dir).read(BRONZE))
    return staged_df.select(*EVENT_KEY, "source_file", "type", "day", "ts").distinct()


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all of Bronze into the four Silver tables and return the counts per table."""
    counts = transform(
        trial_warehouse(Dataset(spark, data_dir), BRONZE, *SILVER.values())
    )
    return create_summary_df(
        spark,
        counts,
        "table_name string, inserted bigint, overwritten bigint, kept bigint, row_count bigint",
    )


def _upsert_and_read_silver(
    spark: SparkSession, data_dir: str, domain: str
) -> DataFrame:
    warehouse = trial_warehouse(Dataset(spark, data_dir), BRONZE, SILVER[domain])
    transform_domain(warehouse, domain)
    return warehouse.silver[domain].read()


def silver_sleep_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert Bronze sleep events into Silver and return the updated table."""
    return _upsert_and_read_silver(spark, data_dir, "sleep")


def silver_caffeine_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert Bronze caffeine events into Silver and return the updated table."""
    return _upsert_and_read_silver(spark, data_dir, "caffeine")


def silver_workout_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert Bronze workout events into Silver and return the updated table."""
    return _upsert_and_read_silver(spark, data_dir, "workout")


def silver_nutrition_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert Bronze nutrition events into Silver and return the updated table."""
    return _upsert_and_read_silver(spark, data_dir, "nutrition")


def reprocess_24_hour_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess caffeine events with 24-hour time parsing enabled and return the changed days."""
    warehouse = trial_warehouse(Dataset(spark, data_dir), BRONZE)
    transform_domain(warehouse, "caffeine", Spellings.WITH_24_HOUR_TIMES)
    return compare_24_hour_time_parsing(warehouse.bronze.read())


def day_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which each person logged at least one event."""
    return load_features(spark, data_dir).select(*DAY_KEY)


def sleep_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sleep and entry count for each day with a sleep entry."""
    return domain_rollup(load_features(spark, data_dir, "sleep"), "sleep")


def caffeine_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, late and last caffeine intake for each day with a caffeine entry."""
    return domain_rollup(load_features(spark, data_dir, "caffeine"), "caffeine")


def workout_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return workout minutes, count and mean exertion for each day with a workout."""
    return domain_rollup(load_features(spark, data_dir, "workout"), "workout")


def nutrition_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean calories and protein for each day with a nutrition entry."""
    return domain_rollup(load_features(spark, data_dir, "nutrition"), "nutrition")


def gold_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Gold from the existing Silver tables, export it and return it."""
    warehouse = trial_warehouse(Dataset(spark, data_dir), *SILVER.values())
    publish(warehouse)
    return warehouse.gold.read()


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh Gold from Bronze and return the inserted, updated and deleted days."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset, *SILVER.values())
    rebuild_gold(warehouse)
    return refresh_gold(warehouse, silver.typed_events(dataset.read(BRONZE)))
