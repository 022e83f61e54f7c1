"""Ingestion jobs and reports on incoming data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.analytics import feed
from dayledger.execution import create_summary_df
from dayledger.operators.bloom import with_maybe_stored
from dayledger.operators.screening import (
    filter_accepted,
    validate_deliveries,
    split_caffeine_timestamps,
)
from dayledger.plans.ingest import IngestCounts, ingest, replay_renamed_files
from dayledger.plans.maintenance import store_key_filter
from dayledger.queries.inputs import trial_warehouse
from dayledger.schemas import (
    BRONZE,
    CELLS,
    DOMAINS,
    EVENT_KEY,
    EXPORT_FILES,
    LOGS,
    QUARANTINE,
)
from dayledger.sources.csv_files import TOO_MANY_FIELDS, route_files
from dayledger.sources.dataset import Dataset
from dayledger.sources.deliveries import read_deliveries
from dayledger.sources.layouts import UNIFIED


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports and return the events appended to the existing Bronze table."""
    dataset = Dataset(spark, data_dir)
    return ingest(
        trial_warehouse(dataset, BRONZE), dataset.read(EXPORT_FILES)
    ).new_events


def ingest_unified_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the unified log and return the events appended to the existing Bronze table."""
    dataset = Dataset(spark, data_dir)
    return ingest(
        trial_warehouse(dataset, BRONZE), logs=dataset.logs(UNIFIED)
    ).new_events


def ingest_domain_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the four domain logs and return the events appended to the existing Bronze table."""
    dataset = Dataset(spark, data_dir)
    return ingest(
        trial_warehouse(dataset, BRONZE), logs=dataset.logs(*DOMAINS)
    ).new_events


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports and return the updated quarantine table."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset, QUARANTINE)
    ingest(warehouse, dataset.read(EXPORT_FILES), allow_empty=True)
    return warehouse.quarantine.read()


def ingest_rerun_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports twice and return per-run metrics. The second run adds no events."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset, BRONZE, QUARANTINE)
    run_metrics = [
        (run_no, *ingest(warehouse, dataset.read(EXPORT_FILES)).counts)
        for run_no in (1, 2)
    ]
    counts_ddl = ", ".join(f"{name} bigint" for name in IngestCounts._fields)
    return create_summary_df(spark, run_metrics, f"run_no int, {counts_ddl}")


def quarantine_replay_renamed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, then replay exports with dated or numbered names and return the recovered events."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset, BRONZE)
    ingest(warehouse, dataset.read(EXPORT_FILES), allow_empty=True)
    return replay_renamed_files(warehouse, dataset.read(EXPORT_FILES))


def file_layout_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout or rejection reason for each uploaded file."""
    return feed.get_file_layouts(
        route_files(Dataset(spark, data_dir).read(EXPORT_FILES))
    )


def header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the header variants received for each layout."""
    return feed.summarize_header_variants(
        route_files(Dataset(spark, data_dir).read(EXPORT_FILES))
    )


def normalize_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven normalized fields per CSV record, skipping records with too many fields."""
    validated_df = validate_deliveries(
        read_deliveries(spark, Dataset(spark, data_dir).read(EXPORT_FILES))
    )
    return validated_df.where(
        F.col("is_record") & ~F.col("reason").eqNullSafe(TOO_MANY_FIELDS)
    ).select("file_id", "record_no", "person_id", "source_file", *CELLS)


def caffeine_timestamp_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each caffeine timestamp into a date string and a 12-hour time string."""
    return split_caffeine_timestamps(Dataset(spark, data_dir).read(LOGS["caffeine"]))


def _validated_unified_log(dataset: Dataset) -> DataFrame:
    return validate_deliveries(
        read_deliveries(dataset.spark, logs=dataset.logs(UNIFIED))
    )


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by expected ingestion outcome for each file in the unified log."""
    dataset = Dataset(spark, data_dir)
    return feed.reconcile_record_counts(
        _validated_unified_log(dataset), dataset.read(BRONZE)
    )


def hash_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs shared by different records in the unified log."""
    return feed.find_hash_collisions(_validated_unified_log(Dataset(spark, data_dir)))


def approx_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each unified log field: blank count, max length and approximate distinct count."""
    return feed.profile_cells(_validated_unified_log(Dataset(spark, data_dir)))


def approx_seen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the unified log's events against a persisted Bloom filter of Bronze keys."""
    dataset = Dataset(spark, data_dir)
    incoming_keys_df = (
        filter_accepted(_validated_unified_log(dataset)).select(*EVENT_KEY).distinct()
    )
    return with_maybe_stored(
        incoming_keys_df, store_key_filter(trial_warehouse(dataset, BRONZE))
    )
