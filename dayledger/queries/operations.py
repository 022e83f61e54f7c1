"""Multi-run warehouse operations: publishing, compaction, reporting, scoring and erasure."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.execution import run_concurrently, create_summary_df
from dayledger.plans import scoring
from dayledger.plans.erasure import ErasureCounts, erase
from dayledger.plans.ingest import ingest
from dayledger.plans.maintenance import compact_tables
from dayledger.plans.pipeline import catch_up, run_all
from dayledger.plans.publish import publish
from dayledger.plans.transform import transform
from dayledger.queries.by_name import run_report
from dayledger.queries.inputs import STORED_TABLES, trial_warehouse
from dayledger.queries.models import HOLDOUT_START
from dayledger.schemas import EXPORT_FILES, GOLD
from dayledger.session import scratch_folder
from dayledger.sources.dataset import Dataset
from dayledger.sources.layouts import UNIFIED
from dayledger.storage.tables import Table

DORMANT_SINCE = date(2025, 1, 1)

_SUMMARY_REPORTS = (
    "rows_by_source_file",
    "dashboard_summary",
    "late_caffeine_days",
    "personal_caffeine_sensitivity",
    "sleep_by_late_caffeine",
)


def publish_gold_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Gold twice, then read the export location with a plain CSV reader."""
    warehouse = trial_warehouse(Dataset(spark, data_dir), *STORED_TABLES)
    export_path = warehouse.export.location
    publish(warehouse)
    transform(warehouse)
    publish(warehouse)
    return spark.read.csv(export_path, GOLD.ddl, header=True, recursiveFileLookup=True)


def _get_table_stats(table: Table) -> tuple[str, int, int, int]:
    row_count, person_count = (
        table.read().selectExpr("count(*)", "count(DISTINCT person_id)").first()
    )
    return table.spec.name, row_count, person_count, table.rows_in_files()


def compact_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, people and physical rows per layer after a run, load, catch-up and compaction."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset, *STORED_TABLES)
    run_all(warehouse, dataset.read(EXPORT_FILES), allow_empty=True)
    ingest(warehouse, logs=dataset.logs(UNIFIED))
    compact_tables(warehouse, free=True)
    catch_up(warehouse)
    compact_tables(warehouse, free=True)
    return create_summary_df(
        spark,
        run_concurrently(
            spark,
            [partial(_get_table_stats, table) for table in warehouse.layers.values()],
        ),
        "table_name string, row_count bigint, people bigint, rows_in_files bigint",
    )


def run_warehouse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse, run reports on it by name and summarize the results per person."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset)
    run_all(warehouse, dataset.read(EXPORT_FILES))
    file_counts_df, summary_df, late_days_df, sensitivity_df, _ = run_concurrently(
        spark, [partial(run_report, warehouse, name) for name in _SUMMARY_REPORTS]
    )
    bronze_counts_df = file_counts_df.groupBy("person_id").agg(
        F.count("*").alias("source_files"), F.sum("row_count").alias("bronze_events")
    )
    late_day_counts_df = late_days_df.groupBy("person_id").agg(
        F.count("*").alias("late_days")
    )
    return (
        bronze_counts_df.join(summary_df, "person_id", "left")
        .join(late_day_counts_df, "person_id", "left")
        .join(
            sensitivity_df.select("person_id", "minutes_per_100_mg"),
            "person_id",
            "left",
        )
        .fillna(0, ["days", "total_workouts", "late_days"])
    )


def score_new_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score low-sleep risk for the days in Bronze with a model saved before the Silver upsert."""
    warehouse = trial_warehouse(Dataset(spark, data_dir), *STORED_TABLES)
    model_path = scratch_folder(spark, "model")
    scoring.store_low_sleep_model(warehouse, model_path, before=HOLDOUT_START)
    transform(warehouse)
    return scoring.score_loaded_days(warehouse, model_path, since=HOLDOUT_START)


def erase_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase accounts dormant since 2025 and return the deleted and remaining counts per layer."""
    warehouse = trial_warehouse(Dataset(spark, data_dir), *STORED_TABLES)
    publish(warehouse)
    counts = erase(warehouse, dormant_since=DORMANT_SINCE).counts
    counts_ddl = ", ".join(f"{name} bigint" for name in ErasureCounts._fields[1:])
    return create_summary_df(spark, counts, f"table_name string, {counts_ddl}")
