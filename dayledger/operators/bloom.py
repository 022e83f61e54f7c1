"""A blocked Bloom filter over event keys, stored as a table so that it has no size limit.

Each key sets a few bits within one 64-bit word. The filter is built with a ``bit_or`` aggregate and
probed with an equi-join on the word index. The table is broadcast only if it is small.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.operators.joins import broadcast_if_small
from dayledger.schemas import EVENT_KEY, TableSpec

KEY_FILTER = TableSpec(
    "raw_events_key_filter", {"word_no": "bigint", "bits": "bigint", "words": "bigint"}
)

# 16 bits per key and 6 hashes give a false positive rate of about 0.4%.
_KEYS_PER_WORD = 4
_NUM_HASHES = 6


def _word_index(n_words: int) -> Column:
    return F.pmod(F.xxhash64(*EVENT_KEY), F.lit(n_words))


def _bit_mask() -> Column:
    """Build a key's bit mask, taking each bit position from six bits of a second hash."""
    key_hash = F.xxhash64(F.lit("mask"), *EVENT_KEY)
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_NUM_HASHES)
    )
    one = F.lit(1).cast("bigint")
    bits = (F.call_function("shiftleft", one, position) for position in bit_positions)
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def build_key_filter(events: DataFrame, capacity: int) -> DataFrame:
    """Build a Bloom filter over the keys of ``events``, sized for ``capacity`` keys."""
    n_words = capacity // _KEYS_PER_WORD + 1
    key_filter = events.groupBy(_word_index(n_words).alias("word_no")).agg(
        F.bit_or(_bit_mask()).alias("bits")
    )
    return key_filter.withColumn("words", F.lit(n_words))


def with_maybe_stored(events: DataFrame, key_filter: DataFrame) -> DataFrame:
    """Add ``maybe_stored``, which is true for all keys in the filter and rare false positives."""
    size_row = key_filter.select("words").first()
    n_words = size_row.words if size_row else 1
    all_bits_set = _bit_mask().bitwiseAND(F.bitwise_not("bits")).eqNullSafe(0)
    return (
        events.withColumn("word_no", _word_index(n_words))
        .join(
            broadcast_if_small(key_filter.select("word_no", "bits"), n_words),
            "word_no",
            "left",
        )
        .select(*events.columns, all_bits_set.alias("maybe_stored"))
    )
