"""Shared DataFrame helpers for materializing intermediate results and joining on skewed keys."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.execution import materialize_with_count
from dayledger.operators import joins

_ARROW_BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_NARROW_ROWS_PER_LANE = 100_000


class MaterializedTable(NamedTuple):
    """Rows in shared storage that survive executor loss. ``size`` is a row count upper bound."""

    rows: DataFrame
    size: int


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for writes in this context, unless the session disables it."""
    was_unset = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
    if was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def store(rows: DataFrame, label: str) -> MaterializedTable:
    """Materialize ``rows`` to truncate their lineage, counting them during the write."""
    with freeing_shuffles(rows.sparkSession):
        return MaterializedTable(*materialize_with_count(rows, label))


def sample_by_hash(table: MaterializedTable, key: str, size: int) -> DataFrame:
    """Sample up to ``size`` rows, selected and ordered by a hash of their unique ``key``.

    Rows are prefiltered so that each partition does not contribute ``size`` rows to the final sort.
    """
    key_hash = F.pmod(F.xxhash64(key), F.lit(1 << 62))
    fraction = min((2 * size + 100) / max(table.size, 1), 1)
    return (
        table.rows.where(key_hash < fraction * (1 << 62))
        .orderBy(key_hash, key)
        .limit(size)
    )


def text_for_python(docs: DataFrame) -> Column:
    """Return the ``text`` column as a string for use in a Python UDF.

    If the Arrow batch size is not configured, this lowers it for the rest of the session: every
    running task holds several off-heap copies of a batch, which is 64 MB by default.
    """
    if docs.sparkSession.conf.get(_ARROW_BATCH_SIZE, None) is None:
        docs.sparkSession.conf.set(_ARROW_BATCH_SIZE, "4m")
    return docs["text"].cast("string").alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(F.col("doc_id").cast("long"), text_for_python(docs))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if present."""
    updated = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated
    return updated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def _join_on_keys(
    rows: DataFrame, key: Column, keys: MaterializedTable, how: str
) -> DataFrame:
    lookup = joins.broadcast_if_small(keys.rows, keys.size)
    return rows.join(lookup, key == lookup[0], how)


def semi_join(rows: DataFrame, key: Column, keys: MaterializedTable) -> DataFrame:
    """Return the rows whose ``key`` is in the first column of ``keys``."""
    return _join_on_keys(rows, key, keys, "left_semi")


def anti_join(rows: DataFrame, key: Column, keys: MaterializedTable) -> DataFrame:
    """Return the rows whose ``key`` is null or not in the first column of ``keys``."""
    return _join_on_keys(rows, key, keys, "left_anti")


def join_lookup(
    rows: DataFrame, lookup: MaterializedTable, key: list[str], spread_by: str
) -> DataFrame:
    """Left-join a narrow lookup table with unique keys: broadcast if small, otherwise salted."""
    return joins.broadcast_or_salted_join(
        rows, lookup.rows, key, spread_by, lookup.size
    )


class KeySalter:
    """Salts skewed join keys that have too many rows for one task.

    The ``lane`` column holds the salt, which starts at 1 for hot keys and is 0 for all others.
    Apply ``deal`` to one side and ``copy`` to the other, then join on the key and ``lane``.
    """

    def __init__(
        self, counts: DataFrame, key: str, rows_per_lane: int, most: int | None = None
    ):
        """Find hot keys in ``counts``, the row ``count`` per ``key`` on the side passed to ``deal``.

        ``most`` caps the number of salt buckets per key, so buckets may exceed ``rows_per_lane``.
        """
        hot_keys = counts.where(F.col("count") > rows_per_lane)
        num_salts = F.least(F.ceil(F.col("count") / rows_per_lane), F.lit(most)).alias(
            "lanes"
        )
        self._key = key
        self._hot = store(hot_keys.select(key, num_salts), "lanes")

    def _with_lane(self, rows: DataFrame, spread_by: str, salt_expr: str) -> DataFrame:
        if not self._hot.size:
            return rows.withColumn("lane", F.lit(0).cast("long"))
        with_salt_counts = join_lookup(rows, self._hot, [self._key], spread_by).fillna(
            {"lanes": 0}
        )
        return with_salt_counts.withColumn("lane", F.expr(salt_expr)).drop("lanes")

    def deal(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets by hashing ``spread_by``."""
        salt_expr = f"if(lanes = 0, 0, pmod(xxhash64({spread_by}), lanes) + 1)"
        return self._with_lane(rows, spread_by, salt_expr)

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return self._with_lane(
            rows, self._key, "explode(sequence(least(lanes, 1), lanes))"
        )


def join_groups(
    rows: DataFrame, groups: MaterializedTable, key: str, spread_by: str
) -> DataFrame:
    """Inner-join a narrow table with one row per ``key``, using its ``count`` to handle skew."""
    group_values = groups.rows.drop("count")
    if groups.size <= joins.BROADCAST_KEY_LIMIT:
        return rows.join(F.broadcast(group_values), key)
    salter = KeySalter(groups.rows, key, _NARROW_ROWS_PER_LANE)
    replicated = joins.shuffled(salter.copy(group_values))
    return salter.deal(rows, spread_by).join(replicated, [key, "lane"]).drop("lane")


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    spread_by: str,
    having: str = "true",
    **aggregates: Column,
) -> DataFrame:
    """Add per-group aggregates to each row, keeping only the groups that satisfy ``having``.

    Avoids a window function, which would shuffle all rows of a hot key to one task.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    groups = (
        rows.groupBy(key).agg(F.count("*").alias("count"), *agg_exprs).where(having)
    )
    return join_groups(rows, store(groups, "groups"), key, spread_by)
