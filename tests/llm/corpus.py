"""Helpers for building small test corpora. All text is synthetic."""

import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.execution import create_summary_df
from tests.compare import assert_rows

TABLES = ("documents", "labels", "benchmark", "embeddings", "pages")
BLANK_TEXTS = [None, "", " \t\r\n\v\f"]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """block bucket cohort component copies count day hash key kept lane lot n_words
    payload pieces quality range rank row rule salt score size spans start tile words""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_summary_df(spark, list(rows), ddl).repartition(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def index_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def random_words(rng: Random, num_words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def run_sql(
    statement: str, folder: str | None = None, **dataframes: DataFrame
) -> tuple[list, list]:
    """Run a DuckDB statement on a folder's tables and ``dataframes``; return columns and rows."""
    with duckdb.connect() as connection:
        for name in TABLES if folder else ():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(folder, name)}.parquet'"
            )
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(
    actual: DataFrame,
    statement: str,
    folder: str | None = None,
    **dataframes: DataFrame,
) -> None:
    columns, rows = run_sql(statement, folder, **dataframes)
    assert actual.columns == columns
    assert_rows(actual, rows)
