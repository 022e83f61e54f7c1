"""Join helpers that handle key skew and decide whether to broadcast based on row counts.

Spark estimates a join side's size from its compressed files, which can greatly underestimate a
table of keys. Any side that scales with event volume is therefore either counted or given a
sort-merge join hint.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.execution import materialize
from dayledger.operators import sieve
from dayledger.session import get_parallelism

# The widest join key (person ID and event ID) takes about 130 bytes in a hash table.
BROADCAST_KEY_LIMIT = 250_000


def exceeds_broadcast_limit(row_count: int) -> bool:
    """Return whether the row count is too large to broadcast, making prefiltering worthwhile."""
    return row_count > BROADCAST_KEY_LIMIT


def shuffled(side: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that a side of unbounded size is never broadcast."""
    return side.hint("merge")


def broadcast_if_small(keys_df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow join side if its upper bound ``row_count`` allows, else use sort-merge."""
    return (
        F.broadcast(keys_df) if row_count <= BROADCAST_KEY_LIMIT else shuffled(keys_df)
    )


def _should_prefilter(rows: DataFrame, keys_df: DataFrame, key_count: int) -> bool:
    """Return whether to apply a Bloom filter before joining.

    Key types must match, because equal values of different types hash differently.
    """
    return exceeds_broadcast_limit(key_count) and set(keys_df.dtypes) <= set(
        rows.dtypes
    )


def anti_join(rows: DataFrame, keys_df: DataFrame, key_count: int) -> DataFrame:
    """Anti-join ``rows`` with at most ``key_count`` keys, shuffling only candidate matches."""
    key = keys_df.columns
    if not _should_prefilter(rows, keys_df, key_count):
        return rows.join(broadcast_if_small(keys_df, key_count), key, "left_anti")
    bloom_filter = sieve.build_shared_key_filter(rows, keys_df, key)
    candidate_rows, unmatched_rows = sieve.split(rows, bloom_filter, key)
    candidate_keys, _ = sieve.split(keys_df, bloom_filter, key)
    return candidate_rows.join(shuffled(candidate_keys), key, "left_anti").unionByName(
        unmatched_rows
    )


def upsert(
    existing: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    update_count: int,
    *,
    sift: bool = False,
) -> DataFrame:
    """Upsert ``updates``, which must have one row per key, into ``existing``.

    ``sift`` enables Bloom filter prefiltering. This reduces the shuffle for large updates, at the
    cost of rescanning both sides and broadcasting the filter.
    """
    keys_df = updates.select(*key)
    if sift:
        return anti_join(existing, keys_df, update_count).unionByName(updates)
    return existing.join(
        broadcast_if_small(keys_df, update_count), list(key), "left_anti"
    ).unionByName(updates)


def semi_join(rows: DataFrame, keys_df: DataFrame, key_count: int) -> DataFrame:
    """Semi-join ``rows`` with at most ``key_count`` keys, shuffling only candidate matches."""
    key = keys_df.columns
    if _should_prefilter(rows, keys_df, key_count):
        bloom_filter = materialize(
            sieve.build_shared_key_filter(rows, keys_df, key), "sieve"
        )
        rows, keys_df = (
            sieve.split(side, bloom_filter, key)[0] for side in (rows, keys_df)
        )
    return rows.join(broadcast_if_small(keys_df, key_count), key, "left_semi")


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join ``lookup``, which has few rows per key, salting to spread hot keys across tasks.

    The salt is derived from the ``spread_by`` column. Lookup rows are replicated only for the salts
    that occur with their key, so a rare key needs one copy and a hot key one per task. ``rows`` is
    scanned twice.
    """
    salt = F.pmod(F.xxhash64(spread_by), F.lit(get_parallelism(rows.sparkSession)))
    salted_rows = rows.withColumn("salt", salt)
    salted_lookup = (
        salted_rows.select(*key, "salt").distinct().join(shuffled(lookup), list(key))
    )
    return salted_rows.join(shuffled(salted_lookup), [*key, "salt"], "left").drop(
        "salt"
    )


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: str,
    lookup_count: int,
) -> DataFrame:
    """Left-join a narrow ``lookup`` of at most ``lookup_count`` rows.

    Uses a broadcast join within the broadcast limit and a salted join above it.
    """
    if lookup_count > BROADCAST_KEY_LIMIT:
        return salted_left_join(rows, lookup, key, spread_by)
    return rows.join(F.broadcast(lookup), list(key), "left")
