"""Streaming deduplication of records and events, regardless of how late duplicates arrive."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dayledger.operators.screening import filter_accepted
from dayledger.operators.silver import parse_bronze_rows
from dayledger.schemas import CELLS, EVENT_KEY


def deduplicate_within_batches(df: DataFrame, key: list[str]) -> DataFrame:
    """Keep the first row per key within each Arrow batch, without a shuffle or state."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key)).append_column(
                "row", [np.arange(batch.num_rows)]
            )
            first_indices = keys.group_by(key, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return df.mapInArrow(deduplicate, df.schema)


def drop_repeats(stream: DataFrame, key: list[str]) -> DataFrame:
    """Deduplicate by key over the lifetime of the stream.

    Unlike an aggregation, Spark's streaming deduplication shuffles every duplicate. Deduplicating
    map-side first prevents a hot key from overloading a single task.
    """
    return deduplicate_within_batches(stream, key).dropDuplicates(key)


def event_stream(validated_df: DataFrame) -> DataFrame:
    """Return deduplicated, typed events from a stream of validated records."""
    # The notes are only needed to compute the event id, so drop them before the shuffle.
    accepted_df = filter_accepted(validated_df).select(
        *EVENT_KEY, *(name for name in CELLS if name != "notes")
    )
    return parse_bronze_rows(drop_repeats(accepted_df, list(EVENT_KEY)))
