"""Build small test tables from row dictionaries. Omitted columns are null."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from dayledger.schemas import (
    BRONZE,
    CELLS,
    EXPORT_FILES,
    FREEFORM_CAFFEINE_LOG,
    GOLD,
    LOGS,
    QUARANTINE,
    SILVER,
    TableSpec,
)

DELIVERY_TABLES = (EXPORT_FILES, *LOGS.values(), FREEFORM_CAFFEINE_LOG)
DATASET_TABLES = (*DELIVERY_TABLES, BRONZE, QUARANTINE, *SILVER.values())
RECEIVED_AT = datetime(2026, 1, 10, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_id_counter = count(1)


def _to_arrow_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in spec.types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, spec: TableSpec, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(spec, rows), spec.ddl)


def add_file(data_dir: Path, spec: TableSpec, rows: Iterable[dict]) -> None:
    """Atomically add a Parquet file to a dataset table so streams never read a partial file."""
    table_dir = data_dir / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(spec, rows), table_dir / "_incoming")
    (table_dir / "_incoming").rename(table_dir / f"part-{next(_id_counter)}.parquet")


def write_dataset(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write a dataset directory and return its path. Omitted tables are written empty."""
    for spec in DATASET_TABLES:
        add_file(data_dir, spec, tables.get(spec.name, []))
    return str(data_dir)


def write_files(folder: Path, files: Mapping[str, str | bytes]) -> Path:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return folder


def export_file_row(
    name: str, content: str | None, person_id: int = 1, **overrides: object
) -> dict:
    """Build a row for the export files table."""
    metadata = {
        "file_id": next(_id_counter),
        "person_id": person_id,
        "source_file": name,
    }
    return metadata | {"received_at": RECEIVED_AT, "content": content} | overrides


def log_row(**cells: object) -> dict:
    """Build a row for a log table."""
    metadata = {
        "file_id": 1,
        "person_id": 1,
        "source_file": "log.csv",
        "received_at": RECEIVED_AT,
    }
    return metadata | {"line_no": next(_id_counter)} | cells


def bronze_row(event_type: str, date_raw: str, **overrides: object) -> dict:
    """Build a Bronze row."""
    metadata = {
        "person_id": 1,
        "event_id": f"e{next(_id_counter)}",
        "source_file": "log.csv",
    }
    cells = dict.fromkeys(CELLS, "") | {"type": event_type, "date_raw": date_raw}
    return metadata | cells | {"received_at": RECEIVED_AT} | overrides


def silver_row(event_time: date | datetime, **overrides: object) -> dict:
    """Build a row for any Silver table."""
    time_fields = (
        {"day": event_time.date(), "ts": event_time}
        if isinstance(event_time, datetime)
        else {"day": event_time}
    )
    text_fields = {"notes": "", "source": "", "workout_type": ""}
    return (
        {"person_id": 1, "event_id": f"e{next(_id_counter)}"}
        | time_fields
        | text_fields
        | overrides
    )


def gold_row(day: date, **overrides: object) -> dict:
    """Build a Gold row for a day with no logged events, then apply ``overrides``."""
    counts = {name: 0 for name, dtype in GOLD.types.items() if dtype == "bigint"}
    flags = {name: False for name, dtype in GOLD.types.items() if dtype == "boolean"}
    sums = dict.fromkeys(
        ("caffeine_mg_total", "caffeine_after_2pm_mg", "workout_minutes"), 0.0
    )
    return counts | flags | sums | {"person_id": 1, "day": day} | overrides
