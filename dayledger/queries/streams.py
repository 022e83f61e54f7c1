"""Streaming jobs that process all available input and return the stored results."""

from pyspark.sql import DataFrame, SparkSession

from dayledger.analytics.feed import summarize_loads_by_person
from dayledger.functions.text import event_text
from dayledger.operators.silver import union_silver_tables
from dayledger.queries.inputs import STORED_TABLES, trial_warehouse
from dayledger.schemas import BRONZE, EVENT_KEY, EXPORT_FILES, LOGS, SILVER
from dayledger.sources.dataset import Dataset
from dayledger.sources.layouts import UNIFIED
from dayledger.streaming import alerts, layers, monitoring
from dayledger.streaming.runner import await_streams


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV exports into an empty warehouse and return a load summary per person."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset)
    await_streams(layers.start_csv_ingest(warehouse, dataset.stream(EXPORT_FILES)))
    received = warehouse.log_table(layers.RECEIVED_FILES).read()
    return summarize_loads_by_person(
        received, warehouse.quarantine.read(), warehouse.bronze.read()
    )


def stream_bronze_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the unified log stream against Bronze and return the appended events."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset, BRONZE)
    await_streams(
        layers.start_log_ingest(warehouse, {UNIFIED: dataset.stream(LOGS[UNIFIED])})
    )
    appended = warehouse.bronze.appended()
    return appended.select(*EVENT_KEY, event_text().alias("event_text"), "source_file")


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the Bronze stream into Silver and return all rows with their primary measure."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset, *SILVER.values())
    await_streams(layers.start_silver_upsert(warehouse, dataset.stream(BRONZE)))
    return union_silver_tables(warehouse.read_silver()).selectExpr(
        "type AS domain",
        *EVENT_KEY,
        "day",
        "ts",
        "coalesce(time_in_bed_minutes, mg, duration_minutes, calories) AS amount",
    )


def stream_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV exports into Bronze, then stream Bronze downstream and return Gold."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset, *STORED_TABLES)
    await_streams(
        layers.start_csv_ingest(warehouse, dataset.stream(EXPORT_FILES)), warehouse
    )
    await_streams(layers.start_following_bronze(warehouse), warehouse)
    return warehouse.gold.read()


def stream_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update Gold directly from the unified log stream and return it."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset)
    await_streams(
        layers.start_daily_features(warehouse, {UNIFIED: dataset.stream(LOGS[UNIFIED])})
    )
    return warehouse.gold.read()


def stream_high_caffeine_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active alerts for days with over 300 mg of caffeine."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset)
    await_streams(
        alerts.start_high_caffeine_alerts(warehouse, dataset.stream(LOGS["caffeine"]))
    )
    return warehouse.keyed_table(alerts.HIGH_CAFFEINE_ALERTS).read()


def stream_late_caffeine_low_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with both late caffeine and low sleep in the sleep and caffeine streams."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset)
    sleep = dataset.stream(LOGS["sleep"])
    caffeine = dataset.stream(LOGS["caffeine"])
    await_streams(alerts.start_late_caffeine_low_sleep(warehouse, sleep, caffeine))
    return warehouse.keyed_table(alerts.LATE_CAFFEINE_LOW_SLEEP).read()


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and quality metrics for the unified log over sliding 24-hour windows."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset)
    await_streams(
        monitoring.start_ingest_monitor(warehouse, dataset.stream(LOGS[UNIFIED]))
    )
    return warehouse.keyed_table(monitoring.INGEST_WINDOWS).read()


def stream_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream of uploaded files and return the sessions."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset)
    await_streams(
        monitoring.start_upload_sessions(warehouse, dataset.stream(EXPORT_FILES))
    )
    return monitoring.upload_sessions(warehouse)
