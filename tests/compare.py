"""Helpers for order-insensitive comparisons, DuckDB reference queries and plan inspection."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter

from tests.builders import DATASET_TABLES


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert the rows are equal as multisets, with a float tolerance for summation order."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(map(tuple, rows), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_equal, actual_row, expected_row)
        )
        assert rows_match, f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(statement: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against a dataset directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in DATASET_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def sql_rows(statement: str, data_dir: str | Path) -> list[SimpleNamespace]:
    """Run a DuckDB statement and return rows that expose their columns as attributes."""
    columns, rows = run_sql(statement, data_dir)
    return [SimpleNamespace(**dict(zip(columns, row, strict=True))) for row in rows]


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str | Path) -> None:
    columns, rows = run_sql(statement, data_dir)
    assert (
        actual.columns == columns
    ), f"got columns {actual.columns}, expected {columns}"
    assert_rows(actual, rows)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watching_writes() -> Iterator[dict[str, list[str]]]:
    """Capture the physical plan of each written DataFrame, keyed by job property ``test.case``."""
    plans = defaultdict(list)
    original_init = DataFrameWriter.__init__

    def recording_init(writer: DataFrameWriter, df: DataFrame) -> None:
        test_case = df.sparkSession.sparkContext.getLocalProperty("test.case")
        plans[test_case].append(physical_plan(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", recording_init):
        yield plans


def count_shuffled_event_ids(df: DataFrame) -> int:
    """Execute ``df`` and count the shuffled rows that carry an event ID. AQE must be disabled."""

    def count_shuffle_records(node) -> int:
        children = node.children()
        count = sum(
            count_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        if (
            node.nodeName() == "Exchange"
            and "event_id" in node.schema().catalogString()
        ):
            count += node.longMetric("shuffleRecordsWritten").value()
        return count

    df = df.select("*")
    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def watching_shuffled_ids() -> Iterator[list[int]]:
    """Capture :func:`count_shuffled_event_ids` for each written DataFrame."""
    counts = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer: DataFrameWriter, df: DataFrame) -> None:
        counts.append(count_shuffled_event_ids(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", recording_init):
        yield counts


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows output by its file scans, before any filter operator."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = df.select("*")
        df.toArrow()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(scan.longMetric("numOutputRows").value() for scan in scans)
