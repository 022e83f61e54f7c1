"""The common schema that every input is normalized to before loading.

*Deliveries* have these columns:

* ``file_id``, ``person_id``, ``source_file``, ``received_at`` and ``layout`` describe the file.
* ``is_record`` is true for data records, numbered by ``record_no``. Every CSV file also has one row
  where it is false, so that files without usable records are still counted and reported.
* ``defect`` is the reason the file or record failed to parse, or null on success.
* The seven canonical columns hold the raw, uncleaned text.
"""

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from dayledger.errors import NoInputError
from dayledger.execution import union_all
from dayledger.sources.csv_files import Router, blocks_to_deliveries, to_text_blocks
from dayledger.sources.csv_folders import CsvFolder, read_folder_blocks
from dayledger.sources.layouts import layout_of
from dayledger.sources.logs import log_to_deliveries

ExportSource = DataFrame | CsvFolder | str | os.PathLike
Exports = ExportSource | Sequence[ExportSource]
Logs = Mapping[str, DataFrame]


def _read_blocks(spark: SparkSession, source: ExportSource) -> DataFrame:
    if isinstance(source, DataFrame):
        return to_text_blocks(source)
    return read_folder_blocks(
        spark, source if isinstance(source, CsvFolder) else CsvFolder(source)
    )


def read_deliveries(
    spark: SparkSession,
    exports: Exports = (),
    logs: Logs | None = None,
    router: Router = layout_of,
) -> DataFrame:
    """Read ``exports`` and ``logs`` into a single deliveries DataFrame.

    Exports are one or more CSV folders or file content tables; ``router`` determines each file's
    layout. Logs are batch or streaming DataFrames, keyed by layout name.
    """
    sources = [exports] if isinstance(exports, ExportSource) else exports
    delivery_dfs = [
        log_to_deliveries(log_df, layout) for layout, log_df in (logs or {}).items()
    ]
    if sources:
        blocks = union_all(_read_blocks(spark, source) for source in sources)
        delivery_dfs.append(blocks_to_deliveries(blocks, router))
    if not delivery_dfs:
        raise NoInputError("Neither CSV exports nor logs were given")
    return union_all(delivery_dfs)
