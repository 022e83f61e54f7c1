"""Parse the contents of CSV exports into one row per record.

Files are first converted to *blocks*. Each block holds the file metadata, its ``header_record``
(null if the file is unreadable), consecutive ``records`` and their ``first_record_no``. The header
is record 0. A file stored in a table is one block; a large file in a folder is split into several.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.functions import csv_text
from dayledger.functions.text import folded
from dayledger.operators.columns import with_columns_once
from dayledger.schemas import CELLS, FILE_COLUMNS
from dayledger.session import get_parallelism
from dayledger.sources.layouts import (
    LAYOUTS,
    UNIFIED,
    UNREADABLE,
    UNSUPPORTED,
    cell_position,
    is_export_name,
    layout_of,
)

UNREADABLE_FILE = "Unreadable file"
TOO_MANY_FIELDS = "Too many fields"

RECORDS_PER_SLICE = 1000

Router = Callable[[Column, Column], Column]


def to_text_blocks(files: DataFrame) -> DataFrame:
    """Convert each row of a file content table to one block."""
    text = F.col("text")
    is_readable = is_export_name(F.col("source_file")) & csv_text.is_well_quoted(text)
    return (
        files.withColumn("text", csv_text.strip_byte_order_mark(F.col("content")))
        .select(
            *FILE_COLUMNS,
            F.when(is_readable, csv_text.split_records(text)).alias("records"),
        )
        .selectExpr("*", "get(records, 0) AS header_record", "0L AS first_record_no")
    )


def _route_blocks(blocks: DataFrame, router: Router) -> DataFrame:
    header = F.transform(csv_text.split_cells(F.col("header_record")), csv_text.unquote)
    return (
        blocks.withColumn("header", header)
        .withColumn("names", F.transform("header", folded))
        .transform(
            with_columns_once, layout=router(F.col("source_file"), F.col("names"))
        )
    )


def route_files(files: DataFrame) -> DataFrame:
    """Return each file's ``layout``, raw ``header``, normalized ``names`` and ``record_count``."""
    record_count = F.when(F.col("header").isNotNull(), F.size("records") - 1).cast(
        "bigint"
    )
    return _route_blocks(to_text_blocks(files), layout_of).select(
        *FILE_COLUMNS, "layout", "header", "names", record_count.alias("record_count")
    )


def _repartition_blocks(blocks: DataFrame) -> DataFrame:
    """Split blocks into small slices and repartition them to parse large files in parallel."""
    last_index = F.greatest(F.size("records") - 1, F.lit(0))
    offsets = F.sequence(F.lit(0), last_index, F.lit(RECORDS_PER_SLICE))
    slices = F.transform(
        offsets, lambda offset: F.slice("records", offset + 1, RECORDS_PER_SLICE)
    )
    first_record_no = F.col("first_record_no") + F.col("slice_no") * RECORDS_PER_SLICE
    return (
        blocks.select(
            *FILE_COLUMNS,
            "header_record",
            "first_record_no",
            F.posexplode(slices).alias("slice_no", "records"),
        )
        .withColumn("first_record_no", first_record_no)
        .repartition(get_parallelism(blocks.sparkSession), "file_id", "first_record_no")
    )


def _rejection_reason() -> Column:
    unsupported_reason = F.format_string(
        "Unsupported columns in %s: ['%s']",
        "source_file",
        F.array_join("header", "', '"),
    )
    layout = F.col("layout")
    return (
        F.when(layout == UNREADABLE, UNREADABLE_FILE)
        .when(layout == UNSUPPORTED, unsupported_reason)
        .when(F.size("cells") > F.size("header"), TOO_MANY_FIELDS)
    )


def blocks_to_deliveries(blocks: DataFrame, router: Router) -> DataFrame:
    """Convert blocks to deliveries: one row per file, plus one per record of a supported file."""
    layout, names = F.col("layout"), F.col("names")
    records = (
        _route_blocks(_repartition_blocks(blocks), router)
        .withColumns(
            {f"{cell}_at": cell_position(cell, layout, names) for cell in CELLS}
        )
        .select(
            "*",
            F.posexplode_outer(F.when(layout.isin(*LAYOUTS), F.col("records"))).alias(
                "offset", "record"
            ),
        )
        .withColumn("record_no", F.expr("first_record_no + coalesce(offset, 0)"))
        .where("record IS NOT NULL OR record_no = 0")
        .transform(with_columns_once, cells=csv_text.split_cells(F.col("record")))
    )
    cells = {cell: csv_text.unquote(F.get("cells", f"{cell}_at")) for cell in CELLS}
    cells["type"] = F.when(layout == UNIFIED, cells["type"]).otherwise(layout)
    return records.select(
        *FILE_COLUMNS,
        "record_no",
        "layout",
        (F.col("record_no") > 0).alias("is_record"),
        _rejection_reason().alias("defect"),
        *(value.alias(cell) for cell, value in cells.items()),
    )
