"""Shared helpers for loading query inputs."""

from pyspark.sql import DataFrame, SparkSession

from dayledger.operators.gold import daily_features
from dayledger.operators.silver import union_silver_tables
from dayledger.schemas import BRONZE, DOMAINS, QUARANTINE, SILVER, TableSpec
from dayledger.sources.dataset import Dataset
from dayledger.storage.warehouse import Warehouse

# Reports read their tables from either a dataset folder or a warehouse.
Source = str | Warehouse

STORED_TABLES = (BRONZE, QUARANTINE, *SILVER.values())


def trial_warehouse(dataset: Dataset, *tables: TableSpec) -> Warehouse:
    """Create a scratch warehouse seeded with the given tables from the dataset."""
    return Warehouse.in_scratch(dataset.spark).adopt(dataset, *tables)


def get_model_store(spark: SparkSession, source: Source) -> Warehouse:
    """Return the warehouse to save models in: ``source`` itself, or a scratch one for a dataset."""
    return source if isinstance(source, Warehouse) else Warehouse.in_scratch(spark)


def read_table(spark: SparkSession, source: Source, table: TableSpec) -> DataFrame:
    return (source if isinstance(source, Warehouse) else Dataset(spark, source)).read(
        table
    )


def read_silver_tables(
    spark: SparkSession, source: Source, *domains: str
) -> dict[str, DataFrame]:
    """Return the requested Silver tables keyed by domain, defaulting to all four."""
    return {
        domain: read_table(spark, source, SILVER[domain])
        for domain in domains or DOMAINS
    }


def read_silver_events(spark: SparkSession, source: Source, *domains: str) -> DataFrame:
    return union_silver_tables(read_silver_tables(spark, source, *domains))


def load_features(spark: SparkSession, source: Source, *domains: str) -> DataFrame:
    """Build daily features from the requested Silver tables. Spark prunes unused features."""
    return daily_features(read_silver_events(spark, source, *domains))
