"""Access to all tables under a warehouse location."""

import os
from collections.abc import Collection
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from dayledger.errors import DayledgerError
from dayledger.operators.gold import domain_rollup
from dayledger.schemas import BRONZE, DAY_KEY, GOLD, QUARANTINE, SILVER, TableSpec
from dayledger.session import scratch_folder
from dayledger.sources.dataset import Dataset
from dayledger.storage.export import GoldExport
from dayledger.storage.folder import Folder
from dayledger.storage.tables import KeyedTable, LogTable, Table, open_table
from dayledger.storage.versions import Versions

CHECKPOINTS_FOLDER = "checkpoints"
REPORTS_FOLDER = "reports"


class Warehouse:
    """The Bronze, quarantine, Silver and Gold tables and the Gold export under ``location``."""

    def __init__(self, spark: SparkSession, location: str | os.PathLike):
        self.spark = spark
        self.location = os.fspath(location).rstrip("/")
        self.bronze = self.log_table(BRONZE)
        self.quarantine = self.log_table(QUARANTINE)
        self.silver = {
            domain: self.keyed_table(spec) for domain, spec in SILVER.items()
        }
        self.gold = self.keyed_table(GOLD)
        self.export = GoldExport(spark, self.path(f"{GOLD.name}_csv"))
        if self.bronze.versions.predates_journals():
            raise DayledgerError(
                f"The warehouse at {self.location} has the first release's layout, which would "
                "read as empty. Load its deliveries into a new one, or adopt copies of its tables."
            )

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the cluster's shared scratch space."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.path(spec.name), spec)

    def log_table(self, spec: TableSpec) -> LogTable:
        return LogTable(self.spark, self.path(spec.name), spec)

    def keyed_table(self, spec: TableSpec) -> KeyedTable:
        return KeyedTable(self.spark, self.path(spec.name), spec)

    @property
    def layers(self) -> dict[str, Table]:
        """The seven main tables, keyed by name."""
        tables = [self.bronze, self.quarantine, *self.silver.values(), self.gold]
        return {table.spec.name: table for table in tables}

    def adopt(self, dataset: Dataset, *specs: TableSpec) -> Self:
        """Initialize the given tables from a dataset, which is read in place and never modified."""
        for spec in specs:
            self.layers[spec.name].adopt(dataset.path(spec))
        return self

    def read(self, spec: TableSpec) -> DataFrame:
        """Read one of the main tables. Raises ``DayledgerError`` if it does not exist."""
        table = self.layers.get(spec.name)
        if table is None or not table.exists():
            raise DayledgerError(
                f"The warehouse at {self.location} has no table {spec.name}"
            )
        return table.read()

    def read_silver(
        self, months: Collection[int] | None = None
    ) -> dict[str, DataFrame]:
        return {domain: table.read(months) for domain, table in self.silver.items()}

    def register_views(self) -> None:
        """Register snapshots of the main tables as temporary views for ``spark.sql``.

        Silver tables are also aliased by domain. ``day_spine`` and ``<domain>_daily`` are derived
        from Gold.
        """
        views = {
            name: table.read() for name, table in (self.layers | self.silver).items()
        }
        gold_df = views[GOLD.name]
        views["day_spine"] = gold_df.select(*DAY_KEY)
        views |= {
            f"{domain}_daily": domain_rollup(gold_df, domain) for domain in SILVER
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    def _table_locations(self) -> list[str]:
        folders = Folder(self.spark, self.location), Folder(
            self.spark, self.path(REPORTS_FOLDER)
        )
        return [
            (folder / name).location for folder in folders for name in folder.names()
        ]

    def all_tables(self) -> list[Table]:
        """Return all stored tables, including those created by streams, models and reports."""
        tables = (
            open_table(self.spark, location) for location in self._table_locations()
        )
        return list(filter(None, tables))

    def superseded(self) -> list[str]:
        """Return the folders of superseded and orphaned versions, which no job will read again."""
        stores = (
            Versions(self.spark, location) for location in self._table_locations()
        )
        table_paths = [path for store in stores for path in store.superseded()]
        return table_paths + self.export.superseded()

    def free_superseded(self) -> list[str]:
        """Delete the superseded folders created by this process and return the remaining ones.

        This invalidates DataFrames read from superseded versions. Adopted data is never modified.
        """
        folders = [Folder(self.spark, location) for location in self.superseded()]
        return [
            folder.location for folder in folders if not folder.remove_if_made_here()
        ]
