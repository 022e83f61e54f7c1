"""CSV export of the Gold table, for dashboards and tools that cannot read Parquet."""

from pyspark.sql import DataFrame, SparkSession

from dayledger.errors import ExportError
from dayledger.schemas import DAY_KEY, GOLD
from dayledger.storage.folder import Folder

# Hidden marker file in each export that stores its original folder name.
_NAME_FILE = "_name"


class GoldExport:
    """The Gold CSV export. ``location`` only ever contains the current version.

    A new export is staged in the sibling folder ``<location>_history`` and swapped in once complete.
    Readers see either the old or the new files, or briefly none between the two renames. For reads,
    ``location`` may be any CSV file or folder.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._current = Folder(spark, location)
        self._history = Folder(spark, f"{location}_history")

    def write(self, features: DataFrame) -> str:
        """Write CSV files with headers, each sorted by person and day, and return their folder."""
        if self.exists() and not self._current.holds(_NAME_FILE):
            raise ExportError(
                f"{self.location} holds something other than a Gold export"
            )
        export_name = self._history.new_name("export")
        staging_folder = self._history / export_name
        sorted_features = features.repartition("person_id").sortWithinPartitions(
            *DAY_KEY
        )
        sorted_features.write.csv(staging_folder.location, header=True)
        staging_folder.create_file(_NAME_FILE, export_name)
        if self.exists():
            self._current.move_to(self._history / self._current.read_file(_NAME_FILE))
        staging_folder.move_to(self._current)
        return self.location

    def exists(self) -> bool:
        return self._current.exists()

    def superseded(self) -> list[str]:
        """Return the paths of previous and incomplete exports."""
        return [(self._history / name).location for name in self._history.names()]

    def path(self) -> str:
        """Return the export's location, or raise ``ExportError`` if it does not exist."""
        if not self.exists():
            raise ExportError(
                f"There is no Gold export at {self.location}. Run the gold stage first."
            )
        return self.location

    def read(self) -> DataFrame:
        """Read the export with the Gold schema, dropping rows whose ``day`` fails to parse."""
        df = self.spark.read.csv(
            self.path(), schema=GOLD.ddl, header=True, enforceSchema=False
        )
        return df.where("day IS NOT NULL")

    def read_text(self) -> DataFrame:
        """Read all columns as strings, taking column names from the export's header."""
        path = self.path()
        df = self.spark.read.csv(path, header=True, enforceSchema=False)
        if "day" not in df.columns:
            raise ExportError(f"The Gold export at {path} has no day column")
        return df
