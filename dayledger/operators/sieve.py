"""Bloom filters that reduce shuffle size in joins and deduplication.

Event IDs are long and incompressible, and few are duplicated or appear on both sides of a join. To
avoid shuffling them all, only short key fingerprints are shuffled, and those that match are added
to a broadcast Bloom filter of bounded size. Rows that match the filter still need the exact join or
deduplication; the rest can skip it. A saturated filter yields more false positives but never
changes the result.

Inputs are scanned more than once, so they should be materialized or cached.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINGERPRINT_BITS = 40

# With 256 prefixes this gives 2,048 sets, each holding about 500,000 values for a billion keys.
SETS_PER_PREFIX = 8

# At most 2^19 words: about 20 MB as a hash table, with few false positives up to a few million keys.
WORD_NUMBER_BITS = 19


def _fingerprint(key: Sequence[str]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*key), 64 - FINGERPRINT_BITS)


def _word_index_and_mask(fingerprint: Column) -> tuple[Column, Column]:
    """Return a fingerprint's word index and the mask of its three bits within that word."""
    mask = F.lit(0)
    for offset in range(WORD_NUMBER_BITS, WORD_NUMBER_BITS + 18, 6):
        position = F.shiftright(fingerprint, offset).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.expr("1L"), position))
    return fingerprint.bitwiseAND(2**WORD_NUMBER_BITS - 1), mask


def _build_filter(fingerprints: DataFrame) -> DataFrame:
    word_index, mask = _word_index_and_mask(F.col("fingerprint"))
    return fingerprints.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )


def build_duplicate_key_filter(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of the keys that occur more than once in ``rows``."""
    return _build_filter(
        rows.groupBy(_fingerprint(key).alias("fingerprint")).count().where("count > 1")
    )


def build_shared_key_filter(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Build a Bloom filter of the keys present on both sides. Key column types must match.

    Fingerprints with the same prefix are shuffled together as sets of four-byte suffixes.
    """
    fingerprint = _fingerprint(key)
    prefix = F.shiftright(fingerprint, 32)
    suffix = (fingerprint % 2**32 - 2**31).cast("int")
    left_fingerprints, right_fingerprints = (
        rows.select(
            F.pmod(F.hash(*key), F.lit(SETS_PER_PREFIX)).alias("set_no"),
            prefix.alias("head"),
            suffix.alias(side),
        )
        for side, rows in (("first", left), ("second", right))
    )
    shared_suffixes = F.array_intersect(F.collect_set("first"), F.collect_set("second"))
    matched_df = (
        left_fingerprints.unionByName(right_fingerprints, allowMissingColumns=True)
        .groupBy("set_no", "head")
        .agg(shared_suffixes.alias("tails"))
        .select("head", F.explode("tails").alias("tail"))
    )
    return _build_filter(
        matched_df.select(
            (F.shiftleft("head", 32) + F.col("tail") + 2**31).alias("fingerprint")
        )
    )


def split(
    rows: DataFrame, bloom_filter: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches of the Bloom filter."""
    word_index, mask = _word_index_and_mask(_fingerprint(key))
    probed = rows.join(
        F.broadcast(bloom_filter), word_index == F.col("sieve_word"), "left"
    )
    is_candidate = F.coalesce("sieve_bits", F.lit(0)).bitwiseAND(mask) == mask
    candidate_rows = probed.where(is_candidate)
    unmatched_rows = probed.where(~is_candidate)
    return candidate_rows.select(rows.columns), unmatched_rows.select(rows.columns)
