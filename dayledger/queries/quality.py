"""Data quality checks and audits of the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from dayledger.analytics import bronze_audit, feed, freeform
from dayledger.execution import row_counts
from dayledger.operators import quality
from dayledger.plans.gate import check_quality
from dayledger.plans.maintenance import repair_bronze
from dayledger.plans.publish import rebuild_gold
from dayledger.queries.inputs import (
    STORED_TABLES,
    Source,
    load_features,
    read_silver_tables,
    read_table,
    trial_warehouse,
)
from dayledger.schemas import BRONZE, GOLD, LOGS, QUARANTINE
from dayledger.sources.dataset import Dataset


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate on Bronze and a rebuilt Gold. Return the report even if checks fail."""
    warehouse = trial_warehouse(Dataset(spark, data_dir), *STORED_TABLES)
    rebuild_gold(warehouse)
    return check_quality(warehouse).report(spark)


def quality_verdict_per_person(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's quality result: a pass or the first failed check."""
    return quality.check_quality_per_person(
        read_table(spark, source, BRONZE),
        read_table(spark, source, QUARANTINE),
        load_features(spark, source),
    )


def range_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find the days that fail a range check, each with the entry most likely to be the cause."""
    return quality.range_violations(
        read_silver_tables(spark, source, "sleep", "caffeine", "workout")
    )


def layer_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count of each warehouse layer."""
    tables = {spec.name: read_table(spark, source, spec) for spec in STORED_TABLES}
    return row_counts(tables | {GOLD.name: load_features(spark, source)})


def bronze_duplicate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and verify Bronze, then return the events that had duplicates."""
    return repair_bronze(trial_warehouse(Dataset(spark, data_dir), BRONZE))


def rows_by_source_file(spark: SparkSession, source: Source) -> DataFrame:
    """Count Bronze events per source file, sorted by descending count."""
    return bronze_audit.count_events_by_source_file(read_table(spark, source, BRONZE))


def silent_loss_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find Bronze events and values that are silently dropped during parsing."""
    return bronze_audit.find_silent_data_loss(read_table(spark, source, BRONZE))


def silver_drift_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find Bronze events that are missing or stale in Silver."""
    return bronze_audit.find_silver_drift(
        read_table(spark, source, BRONZE), read_silver_tables(spark, source)
    )


def edited_event_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find entries that are duplicated because an edit gave them a new event ID."""
    return bronze_audit.find_edited_duplicates(read_table(spark, source, BRONZE))


def late_arrival_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the lag between event date and ingestion, by event type and week."""
    return bronze_audit.profile_late_arrivals(read_table(spark, source, BRONZE))


def point_in_time_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily features as of the end of the next day, and whether the flags changed later."""
    return bronze_audit.build_point_in_time_features(read_table(spark, source, BRONZE))


def freeform_timestamp_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest dates and times for entries that cannot be parsed with the fixed formats."""
    dataset = Dataset(spark, data_dir)
    unparsed_df = freeform.find_unparsed_timestamps(
        dataset.read(LOGS["caffeine"]), dataset.read(BRONZE)
    )
    return freeform.recover_timestamps(unparsed_df)


def quarantine_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize quarantined rows by file name and rejection reason."""
    return feed.summarize_quarantine(read_table(spark, source, QUARANTINE))
