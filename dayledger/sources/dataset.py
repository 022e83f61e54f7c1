"""Read-only access to delivery and warehouse tables stored as ``<table name>.parquet``."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dayledger.schemas import DOMAINS, LOGS, SILVER, TableSpec
from dayledger.storage.folder import Folder


@dataclass(frozen=True)
class Dataset:
    """A folder of tables, each stored as a single Parquet file or a folder of Parquet files."""

    spark: SparkSession
    folder: str

    def path(self, table: TableSpec) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def has(self, table: TableSpec) -> bool:
        return Folder(self.spark, self.path(table)).exists()

    def read(self, table: TableSpec) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def logs(self, *layouts: str) -> dict[str, DataFrame]:
        """Read the given log tables, keyed by layout. Defaults to all five."""
        return {layout: self.read(LOGS[layout]) for layout in layouts or LOGS}

    def silver(self, *domains: str) -> dict[str, DataFrame]:
        """Read the given Silver tables, keyed by domain. Defaults to all four."""
        return {domain: self.read(SILVER[domain]) for domain in domains or DOMAINS}

    def stream(self, table: TableSpec, files_per_batch: int = 1000) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        # The file stream source requires a directory or a glob, so braces make the path a glob.
        escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(self.folder))
        reader = self.spark.readStream.schema(table.ddl)
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(f"{escaped_folder}/{{{table.name}.parquet}}")
