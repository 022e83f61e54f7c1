"""Versioned Parquet tables: append-only tables, and keyed tables that support upserts.

Every stored row has two metadata columns: ``_load``, the number of the load that wrote it, and
``_month``, its partition. Both survive compaction.
"""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.errors import DayledgerError
from dayledger.execution import (
    PARQUET_CODEC,
    observe_row_count,
    run_concurrently,
    union_all,
)
from dayledger.operators.joins import exceeds_broadcast_limit, upsert, anti_join
from dayledger.schemas import TableSpec
from dayledger.storage.folder import Folder
from dayledger.storage.months import UNDATED, partition_month
from dayledger.storage.versions import Kind, Version, Versions

Verifier = Callable[[DataFrame], None]
Months = Collection[int] | None

# Approximate target number of rows per write task when compacting a large table.
ROWS_PER_WRITER = 1_000_000


class UpsertCounts(NamedTuple):
    """Row counts from an upsert. A matched row counts as overwritten even if it is unchanged."""

    table_name: str
    inserted: int
    overwritten: int
    kept: int
    row_count: int


class Appended(NamedTuple):
    """The rows that an append added, as stored."""

    rows: DataFrame
    row_count: int


class Staged(NamedTuple):
    """Changes that have been written but not yet committed."""

    rows: DataFrame
    version: Version


def _filter_months(rows: DataFrame, months: Months) -> DataFrame:
    if months is None:
        return rows
    return rows.where(f"_month IN ({', '.join(map(str, {UNDATED, *months}))})")


def _coalesce_by_month(rows: DataFrame, month_counts: dict[int, int]) -> DataFrame:
    """Coalesce stored rows into partitions sized from the row counts in ``month_counts``.

    Each file already holds a single month, so reading ranges of months avoids a shuffle.
    """
    months = sorted(month_counts)
    range_dfs = []
    start = 0
    row_count = 0
    for end, month in enumerate(months, start=1):
        row_count += month_counts[month]
        if row_count >= ROWS_PER_WRITER or end == len(months):
            range_df = rows.where(F.col("_month").between(months[start], month))
            range_dfs.append(range_df.coalesce(row_count // ROWS_PER_WRITER + 1))
            start, row_count = end, 0
    return union_all(range_dfs or [rows])


class Table:
    """A versioned Parquet table. Until the first write, it reads as empty with its schema."""

    _BOOKKEEPING = {"_load": "bigint", "_month": "int"}

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        metadata = {
            "class": type(self).__name__,
            "spec": [spec.name, spec.types, spec.key],
        }
        self.versions = Versions(spark, location, metadata)
        self._stored = TableSpec(spec.name, spec.types | self._BOOKKEEPING)

    def exists(self) -> bool:
        return bool(self.versions.current())

    def has_parts(self) -> bool:
        return any(version.kind == Kind.PART for version in self.versions.current())

    def version(self) -> int:
        """Return the latest load number, or 0 if there is none. Adopted rows count as load 0."""
        return max((version.load for version in self.versions.current()), default=0)

    def read(self, months: Months = None) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes.

        If ``months`` is given, read only those partitions plus any undated and adopted rows.
        """
        return self._contents(self.versions.current(), months).selectExpr(
            *self.spec.columns
        )

    def row_count(self) -> int:
        """Return the row count, using the counts in the journal where available."""
        return sum(map(self._rows_in, self.versions.current()))

    def rows_in_files(self) -> int:
        """Count the rows in all of the table's data files, including superseded ones."""
        paths = [
            *map(self.versions.path, self.versions.current()),
            *self.versions.superseded(),
        ]
        reader = self.spark.read.schema(self.spec.ddl).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*paths).count()

    def adopt(self, path: str) -> None:
        """Initialize the table from external Parquet data, which is never copied or modified."""
        if self.exists():
            raise DayledgerError(
                f"{self.spec.name} already holds data and cannot adopt {path}"
            )
        self.versions.publish(
            Version(Folder(self.spark, path).uri(), Kind.LINK, 0, None)
        )

    def replace(self, rows: DataFrame, verify: Verifier | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored.

        ``verify`` checks the written rows before publishing; if it raises, the table is unchanged.
        """
        version = self._write_load(rows, self._next(Kind.FULL))
        written_df = self._scan([version]).selectExpr(*self.spec.columns)
        if verify:
            verify(written_df)
        self.versions.publish(version)
        return written_df

    def compact(self) -> None:
        """Compact multiple versions into one, with a file count that scales with table size."""
        if len(current := self.versions.current()) > 1:
            self._rewrite(current, self._contents(current), Kind.FULL)

    def keep_only(self, filter_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Compact the table, retaining only the rows returned by ``filter_fn``."""
        if current := self.versions.current():
            self._rewrite(current, filter_fn(self._contents(current)), Kind.FULL)

    def fold(self, most_versions: int) -> None:
        """Compact small recent versions if the table has more than ``most_versions`` versions.

        A version is merged once the later ones together are at least as large, so each row is
        rewritten a logarithmic number of times. A stream may keep writing concurrently.
        """
        current = self.versions.current()
        if len(current) <= most_versions:
            return
        sizes = [self._rows_in(version) for version in current]
        candidates = (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :]))
        if start := min(next(candidates, len(sizes)), len(sizes) - 2):
            self._rewrite(current[start:], self._parts(current[start:]), Kind.PART)
        else:
            self.compact()

    def _rows_in(self, version: Version) -> int:
        return self._scan([version]).count() if version.rows is None else version.rows

    def _contents(self, versions: list[Version], months: Months = None) -> DataFrame:
        """Build a snapshot of the table from the given versions."""
        return _filter_months(self._scan(versions), months)

    def _parts(self, parts: list[Version]) -> DataFrame:
        """Combine incremental versions into a single equivalent set of changes."""
        return self._scan(parts)

    def _next(self, kind: Kind) -> Version:
        load = self.version() + 1
        return Version(self.versions.new_folder(load), kind, load, 0)

    def _publish_part(self, part: Version, tag: str | None = None) -> list[Version]:
        """Publish and return the part, or discard it if it is empty and the table exists."""
        if not part.rows and self.exists():
            (self.versions.folder / part.folder).remove_if_made_here()
            return []
        self.versions.publish(part, tag)
        return [part]

    def _rewrite(self, old: list[Version], rows: DataFrame, kind: Kind) -> None:
        new = Version(self.versions.new_folder(old[-1].load), kind, old[-1].load, 0)
        month = partition_month(self.spec)
        if exceeds_broadcast_limit(sum(map(self._rows_in, old))):
            month_counts = dict(self._scan(old).groupBy("_month").count().collect())
            output_df = _coalesce_by_month(rows, month_counts).withColumn(
                "_month", month
            )
        else:
            output_df = rows.withColumn("_month", month).hint("rebalance", "_month")
        self.versions.substitute(old, self._write(output_df, new))

    def _write_load(
        self, rows: DataFrame, version: Version, *extra_columns: str, size_hint: int = 0
    ) -> Version:
        casts = (
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in self.spec.types.items()
        )
        typed_df = rows.selectExpr(*casts, *extra_columns, f"{version.load}L AS _load")
        output_df = typed_df.withColumn("_month", partition_month(self.spec))
        # Rebalance small incremental writes to avoid one tiny file per task and month.
        if version.kind == Kind.PART and not exceeds_broadcast_limit(size_hint):
            output_df = output_df.hint("rebalance", "_month")
        return self._write(output_df, version)

    def _write(self, rows: DataFrame, version: Version) -> Version:
        """Append rows to an unpublished version and return it with an updated row count."""
        # Sorting by type lets a scan for one domain skip the other domains' Parquet pages.
        sort_columns = ["_month", "type"] if "type" in self.spec.types else ["_month"]
        # A person's daily rows are similar, so sorting by key improves compression.
        sort_columns += self.spec.key if "day" in self.spec.key else ()
        observed_df, get_row_count = observe_row_count(rows)
        writer = observed_df.sortWithinPartitions(*sort_columns).write.partitionBy(
            "_month"
        )
        writer.parquet(
            self.versions.path(version), mode="append", compression=PARQUET_CODEC
        )
        return version._replace(rows=version.rows + get_row_count())

    def _scan(self, versions: list[Version]) -> DataFrame:
        if not versions:
            nulls = (
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in self._stored.types.items()
            )
            return self.spark.sql(f"SELECT {', '.join(nulls)} WHERE false")
        paths = [self.versions.path(version) for version in versions]
        scans = []
        if versions[0].kind == Kind.LINK:
            zeros = (
                f"CAST(0 AS {dtype}) AS {name}"
                for name, dtype in self._BOOKKEEPING.items()
            )
            external_df = self.spark.read.schema(self.spec.ddl).parquet(paths.pop(0))
            scans.append(external_df.selectExpr(*self.spec.columns, *zeros))
        if paths:
            reader = self.spark.read.schema(self._stored.ddl)
            managed_df = reader.option("basePath", self.versions.location).parquet(
                *paths
            )
            scans.append(managed_df.selectExpr(*self._stored.columns))
        return union_all(scans)


class LogTable(Table):
    """A table whose stored rows are immutable."""

    def append(
        self, rows: DataFrame, tag: str | None = None, size_hint: int = 0
    ) -> Appended:
        """Append ``rows``. A ``tag`` lets a retry identify what earlier attempts have written.

        If ``size_hint`` exceeds the broadcast limit, the rows are written without a shuffle.
        """
        version = self._write_load(rows, self._next(Kind.PART), size_hint=size_hint)
        appended_df = self._scan(self._publish_part(version, tag))
        return Appended(appended_df.selectExpr(*self.spec.columns), version.rows)

    def append_once(self, rows: DataFrame, tag: str) -> None:
        """Append ``rows`` unless ``tag`` is already recorded. For retries with identical rows."""
        if not self.versions.loads_tagged(tag):
            self.append(rows, tag)

    def append_missing(self, rows: DataFrame, tag: str | None) -> Appended:
        """Append the ``rows`` not yet stored under ``tag``, preserving duplicates (EXCEPT ALL)."""
        if loads := self.versions.loads_tagged(tag):
            existing_df = self._since(min(loads)).where(F.col("_load").isin(loads))
            rows = rows.select(self.spec.columns).exceptAll(
                existing_df.select(self.spec.columns)
            )
        return self.append(rows, tag)

    def appended(self, after: int = 0) -> DataFrame:
        """Return the rows appended after the given load, for incremental consumers."""
        return self._since(after + 1).selectExpr(*self.spec.columns)

    def _since(self, load: int) -> DataFrame:
        recent = [
            version for version in self.versions.current() if version.load >= load
        ]
        return self._scan(recent).where(f"_load >= {load}")


class KeyedTable(Table):
    """A merge-on-read table with one row per key.

    A merge writes only its changes, so its cost is independent of table size. Pending changes are
    applied at read time until ``fold`` or ``compact`` materializes them.
    """

    _BOOKKEEPING = Table._BOOKKEEPING | {"_deleted": "boolean"}

    def row_count(self) -> int:
        return self.read().count() if self.has_parts() else super().row_count()

    def rewrite_with(self, updates: DataFrame) -> UpsertCounts:
        """Upsert ``updates``, one row per key, as a new full version. Suited to large updates.

        The updates are written first and the existing rows are anti-joined against those files, so
        the updates are computed once, need no cache, and have a known size for join planning.
        """
        version, previous_count = run_concurrently(
            self.spark,
            [lambda: self._write_load(updates, self._next(Kind.FULL)), self.row_count],
        )
        update_count = version.rows
        if previous_count:
            keys_df = self._scan([version]).select(*self.spec.key)
            version = self._write_load(
                anti_join(self.read(), keys_df, update_count), version
            )
        self.versions.publish(version)
        return UpsertCounts(
            self.spec.name,
            inserted=version.rows - previous_count,
            overwritten=update_count - (version.rows - previous_count),
            kept=version.rows - update_count,
            row_count=version.rows,
        )

    def merge(
        self, changes: DataFrame, delete_where: Column | None = None, size_hint: int = 0
    ) -> None:
        """Upsert ``changes``, one row per key; rows matching ``delete_where`` delete their key.

        The merge is idempotent, and an empty merge adds no version to an existing table.
        """
        self.commit(self.stage(changes, delete_where, size_hint))

    def stage(
        self, changes: DataFrame, delete_where: Column | None = None, size_hint: int = 0
    ) -> Staged:
        """Write the changes for a merge. They become visible to readers only after :meth:`commit`.

        If ``size_hint`` exceeds the broadcast limit, the changes are written without a shuffle.
        """
        is_deleted = F.lit(False) if delete_where is None else delete_where
        flagged_df = changes.withColumn("_deleted", is_deleted)
        part = self._write_load(
            flagged_df, self._next(Kind.PART), "_deleted", size_hint=size_hint
        )
        return Staged(
            self._scan([part] if part.rows else []).select(*self.spec.columns), part
        )

    def commit(self, staged: Staged) -> None:
        """Publish the most recently staged changes."""
        self._publish_part(staged.version)

    def _contents(self, versions: list[Version], months: Months = None) -> DataFrame:
        parts = [version for version in versions if version.kind == Kind.PART]
        if not parts:
            return super()._contents(versions, months)
        merged_df = self._parts(parts)
        if len(versions) > len(parts):
            change_count = sum(part.rows for part in parts)
            base_df = super()._contents(versions[:1], months)
            merged_df = upsert(
                base_df, merged_df, self.spec.key, change_count, sift=True
            )
        return _filter_months(merged_df.where("_deleted IS NOT TRUE"), months)

    def _parts(self, parts: list[Version]) -> DataFrame:
        changes = self._scan(parts)
        if len(parts) == 1:
            return changes
        # If the key determines the month, also group by month so month filters can be pushed down.
        key = (
            [*self.spec.key, "_month"]
            if "day" in self.spec.key
            else list(self.spec.key)
        )
        value_columns = [column for column in self._stored.columns if column not in key]
        latest = F.max_by(F.struct(*value_columns), "_load").alias("latest")
        return changes.groupBy(key).agg(latest).select(*key, "latest.*")


def open_table(spark: SparkSession, location: str) -> Table | None:
    """Open the table at ``location`` from its journal metadata, or return None if there is none."""
    metadata = Versions(spark, location).journal.last()
    if "spec" not in metadata:
        return None
    name, types, key = metadata["spec"]
    table_classes = {cls.__name__: cls for cls in (Table, LogTable, KeyedTable)}
    return table_classes[metadata["class"]](
        spark, location, TableSpec(name, types, tuple(key))
    )
