"""Read folders of CSV exports, distributing file listing and reads across executors."""

import os
import re
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayledger.errors import NoInputError
from dayledger.execution import materialize, create_summary_df
from dayledger.functions import csv_text
from dayledger.schemas import FILE_COLUMNS
from dayledger.session import get_parallelism
from dayledger.sources import file_access
from dayledger.sources.csv_files import to_text_blocks
from dayledger.sources.layouts import is_export_name

# Pickle the executor-side functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(file_access)

_PERSON_FOLDER_SCHEMA = "person_id bigint, folder string"


@dataclass(frozen=True)
class CsvFolder:
    """A folder of exports, given as a path or as a URI such as ``hdfs://...`` or ``s3://...``.

    Files in a ``person_id=<n>`` subfolder belong to person ``n``, and top-level files belong to
    ``person_id``. Other subfolders are ignored. All files share the ``received_at`` timestamp
    (default: the time of the run in UTC), so file names determine arrival order. Files larger than
    ``range_bytes`` are split across multiple tasks.
    """

    location: str | os.PathLike
    person_id: int = 0
    received_at: datetime | None = None
    range_bytes: int = 32 * 1024 * 1024


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if ":/" in location:
        return fs.FileSystem.from_uri(re.sub(r"\As3a:", "s3:", location))
    return fs.LocalFileSystem(), os.path.abspath(location)


def _list_exports(
    spark: SparkSession, filesystem: fs.FileSystem, root: str, folder: CsvFolder
) -> DataFrame:
    """List the folder's exports, materializing the result so task retries see the same files."""
    if filesystem.get_file_info(root).type != fs.FileType.Directory:
        raise NoInputError(f"No CSV files found: {folder.location} is not a folder")
    root_df = create_summary_df(
        spark, [(folder.person_id, root)], _PERSON_FOLDER_SCHEMA
    )
    received_at = (folder.received_at or datetime.now(UTC)).replace(tzinfo=None)
    listing = (
        root_df.mapInArrow(
            partial(file_access.list_person_folders, filesystem), _PERSON_FOLDER_SCHEMA
        )
        .union(root_df)
        .repartition(get_parallelism(spark), "folder")
        .mapInArrow(
            partial(file_access.list_files, filesystem),
            "person_id bigint, source_file string, path string, size bigint",
        )
        .where(is_export_name(F.col("source_file")))
        .withColumn("file_id", F.xxhash64("path"))
        .withColumn("received_at", F.lit(received_at.isoformat()).cast("timestamp_ntz"))
    )
    return materialize(listing, "listing")


def _split_into_byte_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    start_offsets = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(range_bytes)
    )
    return files.withColumn("start", F.explode(start_offsets)).withColumns(
        {
            "end": F.least(F.col("start") + range_bytes, "size"),
            "starts_quoted": F.lit(False),
            "ends_quoted": F.lit(False),
        }
    )


def _read_ranges(ranges: DataFrame, filesystem: fs.FileSystem) -> DataFrame:
    """Read each byte range, adding ``content`` (null if invalid UTF-8) and BOM-stripped ``text``."""
    content = F.col("content")
    text = F.when(
        F.col("start") == 0, csv_text.strip_byte_order_mark(content)
    ).otherwise(content)
    return (
        ranges.repartition(get_parallelism(ranges.sparkSession), "path", "start")
        .mapInArrow(
            partial(file_access.read_ranges, filesystem),
            f"{ranges.schema.toDDL()}, data binary",
        )
        .withColumn("content", F.try_validate_utf8(F.col("data").cast("string")))
        .withColumn("text", text)
    )


def _exclusive_prefix_sum(column: str) -> Column:
    window = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(column).over(window), F.lit(0))


def _resolve_quote_state(ranges: DataFrame, filesystem: fs.FileSystem) -> DataFrame:
    """Find which ranges start or end inside a quoted cell, and whether their file is ``readable``.

    A range starts inside a quoted cell if an odd number of quotes precede it. Each task validates
    its range for both start states; the quote count of the preceding ranges selects the right one.
    """
    text = F.col("text")
    quote = F.lit('"')
    has_odd_quotes = F.col("quotes") % 2 == 1

    def has_valid_quoting(opening_quote: str, needs_closing_quote: Column) -> Column:
        closing_quote = F.when(needs_closing_quote, quote).otherwise("")
        well_quoted = csv_text.is_well_quoted(
            F.concat(F.lit(opening_quote), text, closing_quote)
        )
        return F.coalesce(well_quoted, F.lit(False))

    file_window = Window.partitionBy("path")
    all_valid = F.bool_and(F.expr("if(starts_quoted, fits_inside, fits_outside)")).over(
        file_window
    )
    return (
        _read_ranges(ranges, filesystem)
        .withColumn(
            "quotes", F.octet_length(text) - F.octet_length(F.replace(text, quote))
        )
        .select(
            *ranges.columns,
            "quotes",
            has_valid_quoting("", has_odd_quotes).alias("fits_outside"),
            has_valid_quoting('"', ~has_odd_quotes).alias("fits_inside"),
        )
        .withColumn("starts_quoted", _exclusive_prefix_sum("quotes") % 2 == 1)
        .withColumn("ends_quoted", F.col("starts_quoted") != has_odd_quotes)
        .withColumn(
            "readable", all_valid & (F.sum("quotes").over(file_window) % 2 == 0)
        )
        .select(*ranges.columns, "readable")
    )


def _read_large_file_blocks(ranges: DataFrame, filesystem: fs.FileSystem) -> DataFrame:
    """Return one block per range, re-reading the text so only per-range metadata is shuffled."""
    resolved_ranges = _resolve_quote_state(ranges, filesystem)
    records = csv_text.split_records(F.col("text"))
    cumulative_window = Window.partitionBy("path").orderBy("start")
    # Reduce each unreadable file to a single empty range, so its header is null.
    numbered_ranges = (
        resolved_ranges.where("readable OR start = 0")
        .withColumn("end", F.expr("if(readable, end, 0)"))
        .transform(_read_ranges, filesystem)
        .select(
            *ranges.columns,
            F.size(records).alias("record_count"),
            F.get(records, 0).alias("first_record"),
        )
        .withColumns(
            {
                "first_record_no": _exclusive_prefix_sum("record_count"),
                "header_record": F.first("first_record", ignorenulls=True).over(
                    cumulative_window
                ),
                "in_file": F.sum("record_count").over(Window.partitionBy("path")),
            }
        )
        .where("record_count > 0 OR (in_file = 0 AND start = 0)")
    )
    return _read_ranges(numbered_ranges, filesystem).select(
        *FILE_COLUMNS, records.alias("records"), "header_record", "first_record_no"
    )


def read_folder_blocks(spark: SparkSession, folder: CsvFolder) -> DataFrame:
    """Read a folder's exports as blocks of records (see :mod:`dayledger.sources.csv_files`)."""
    filesystem, root = resolve_filesystem(os.fspath(folder.location))
    ranges = _split_into_byte_ranges(
        _list_exports(spark, filesystem, root, folder), folder.range_bytes
    )
    is_large = F.col("size") > folder.range_bytes
    blocks = to_text_blocks(_read_ranges(ranges.where(~is_large), filesystem))
    if ranges.where(is_large).isEmpty():
        return blocks
    return blocks.unionByName(
        _read_large_file_blocks(ranges.where(is_large), filesystem)
    )
