"""Language-model scoring with stupid backoff (Brants et al., 2007), implemented as joins.

For each n-gram order, documents are exploded into n-grams, which are hash-partitioned into shards.
Each shard aggregates its part of the count table and joins it to the requested n-grams. The counts
are then shuffled back and aggregated per document. Every n-gram is counted; no table is pruned,
broadcast or collected on one node. ``sql/backoff_scores.sql`` is the row-level equivalent.

Two optimizations reduce shuffle size. First, documents are batched into blocks and n-grams are
deduplicated per block, so even the most frequent word costs one entry per block. Second, all
entries for a block and shard are packed into one sorted, delta-encoded row, called a run. Runs
need no document ids because lookup results are returned in request order.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.execution import union_all
from dayledger.functions.numbers import sum_or_zero
from dayledger.llm.arrays import RaggedArray, encode_varints, decode_varints
from dayledger.llm.frames import select_id_and_text, store
from dayledger.llm.words import (
    rebatch_by_text_size,
    trailing_ngram_hashes,
    hash_vocabulary,
    tokenize,
)
from dayledger.session import get_parallelism

# These limit per-task memory usage and do not affect scores.
BLOCK_BYTES = 4_000_000
SHARD_ENTRIES = 1_000_000

_BLOCK_DDL = "doc_ids array<long>, lengths array<long>, vocabulary binary, codes binary, n_words long"
_RUN_DDL = "shard long, block long, grams binary, counts binary"
_LOOKUP_RESULT_DDL = "block long, shard long, totals binary"
_SCORE_DDL = (
    "doc_id long, n_words long, log10_score double, longest_matches array<long>"
)


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document block. Word codes are ranked by frequency so most fit one byte."""
    for batch in rebatch_by_text_size(batches, size):
        vocabulary, codes = tokenize(pc.ascii_lower(batch["text"]))
        frequency_order = np.argsort(-np.bincount(codes.values))
        ranked_codes = np.argsort(frequency_order)[codes.values]
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "lengths": pa.array([codes.lengths]),
                "vocabulary": [hash_vocabulary(vocabulary)[frequency_order].tobytes()],
                "codes": encode_varints(
                    RaggedArray(ranked_codes, np.array([len(ranked_codes)]))
                ),
                "n_words": [len(ranked_codes)],
            }
        )


def _decode_words(block: pa.RecordBatch | pa.Table) -> RaggedArray:
    vocabulary = np.frombuffer(block["vocabulary"][0].as_py(), dtype=np.uint64)
    return RaggedArray(
        vocabulary[decode_varints(block["codes"]).values],
        block["lengths"][0].values.to_numpy(),
    )


def _split_into_shard_runs(
    grams: np.ndarray, counts: np.ndarray, block: int | None, num_shards: int
) -> pa.RecordBatch:
    """Partition sorted n-grams and their counts by hash range into one encoded run per shard."""
    shard_ids, lengths = np.unique((grams >> 32) * num_shards >> 32, return_counts=True)
    deltas = RaggedArray(np.diff(grams, prepend=np.uint64(0)), lengths)
    deltas.values[deltas.starts()] = grams[deltas.starts()]
    return pa.record_batch(
        {
            "shard": shard_ids.astype(np.int64),
            "block": pa.repeat(pa.scalar(block, pa.int64()), len(deltas)),
            "grams": encode_varints(deltas),
            "counts": encode_varints(deltas.like(counts)),
        }
    )


def _explode_ngram_runs(
    blocks: DataFrame, width: int, num_shards: int, counted: bool
) -> DataFrame:
    """Explode each block into runs of distinct n-grams. Counts are zero unless ``counted``."""

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            words = _decode_words(block)
            grams = trailing_ngram_hashes(words, width).values[
                words.positions() >= width - 1
            ]
            grams, counts = np.unique(grams, return_counts=True)
            yield _split_into_shard_runs(
                grams, counts * counted, block["block"][0].as_py(), num_shards
            )

    return blocks.mapInArrow(explode_blocks, _RUN_DDL)


def _count_table_to_runs(count_table: DataFrame, num_shards: int) -> DataFrame:
    """Convert a count table to runs with a null block id."""

    def to_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = batch["gram"].to_numpy().view(np.uint64)
            sort_order = grams.argsort()
            yield _split_into_shard_runs(
                grams[sort_order],
                batch["count"].to_numpy()[sort_order],
                None,
                num_shards,
            )

    return count_table.select("gram", "count").mapInArrow(to_runs, _RUN_DDL)


def _sum_shard(runs: pa.Table) -> tuple[pa.Table, RaggedArray]:
    """Return a shard's aggregated count table and each run entry's row index in that table."""
    deltas = decode_varints(runs["grams"])
    grams = np.cumsum(deltas.values)
    starts = deltas.starts()
    grams -= np.repeat(grams[starts] - deltas.values[starts], deltas.lengths)
    unique_grams, row_indices = np.unique(grams, return_inverse=True)
    counts = np.bincount(row_indices, weights=decode_varints(runs["counts"]).values)
    count_table = pa.table(
        {"gram": unique_grams.view(np.int64), "count": counts.astype(np.int64)}
    )
    return count_table, deltas.like(row_indices)


def _join_shard(runs: pa.Table) -> pa.Table:
    """Join a shard of the count table to the n-grams requested by each block."""
    count_table, row_indices = _sum_shard(runs)
    totals = encode_varints(
        row_indices.like(count_table["count"].to_numpy()[row_indices.values])
    )
    return runs.select(["block", "shard"]).append_column("totals", totals).drop_null()


def _lookup_ngram_counts(
    words: RaggedArray, width: int, lookup_results: pa.Table, leave_one_out: bool
) -> np.ndarray:
    """Return the corpus count of the n-gram ending at each word; 0 if the context is too short."""
    has_full_ngram = words.positions() >= width - 1
    grams = trailing_ngram_hashes(words, width).where(has_full_ngram)
    _, gram_indices = np.unique(grams.values, return_inverse=True)
    sorted_results = lookup_results.filter(
        pc.equal(lookup_results["width"], width)
    ).sort_by("shard")
    totals = decode_varints(sorted_results["totals"]).values.astype(np.float64)[
        gram_indices
    ]
    if leave_one_out:
        gram_doc_keys = gram_indices * len(grams) + grams.owners()
        _, key_indices, in_doc_counts = np.unique(
            gram_doc_keys, return_inverse=True, return_counts=True
        )
        totals -= in_doc_counts[key_indices]
    counts = np.zeros(len(has_full_ngram))
    counts[has_full_ngram] = totals
    return counts


def _score_block(
    block: pa.Table,
    lookup_results: pa.Table,
    order: int,
    backoff: float,
    num_corpus_words: int,
    leave_one_out: bool,
) -> pa.Table:
    """Score each document in a block using the n-gram counts in ``lookup_results``."""
    words = _decode_words(block)
    counts = _lookup_ngram_counts(words, 1, lookup_results, leave_one_out)
    effective_corpus_sizes = np.maximum(
        num_corpus_words - words.lengths * leave_one_out, 1
    )
    scores = np.maximum(counts, backoff) / np.repeat(
        effective_corpus_sizes, words.lengths
    )
    longest_match = (counts > 0).astype(np.int8)
    for width in range(2, order + 1):
        context_counts = np.roll(counts, 1)
        counts = _lookup_ngram_counts(words, width, lookup_results, leave_one_out)
        scores[words.positions() >= width - 1] *= backoff
        np.divide(counts, context_counts, out=scores, where=counts > 0)
        longest_match += counts > 0
    match_counts = np.column_stack(
        [words.like(longest_match == width).sums() for width in range(order + 1)]
    )
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_words": words.lengths,
            "log10_score": words.like(np.log10(scores)).sums(),
            "longest_matches": RaggedArray(
                match_counts.ravel(), np.full(len(words), order + 1)
            ).to_arrow(),
        }
    )


def _materialize_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """Materialize documents as blocks with unique ids; return the blocks and total word count."""
    encoded = select_id_and_text(docs).mapInArrow(
        partial(_encode_blocks, size=BLOCK_BYTES), _BLOCK_DDL
    )
    blocks = store(
        encoded.withColumn("block", F.monotonically_increasing_id()), "word-blocks"
    ).rows
    return blocks, blocks.agg(sum_or_zero("n_words")).first()[0]


def _shard_count(rows: DataFrame, words: int) -> int:
    return max(get_parallelism(rows.sparkSession), math.ceil(words / SHARD_ENTRIES))


def count_ngrams(corpus: DataFrame, order: int = 3) -> DataFrame:
    """Count the n-grams in a corpus, returning ``width``, ``gram`` (a hash) and ``count``.

    Persist the result to score many batches against one corpus. Counts from several corpora can be
    combined with a union. Every row of ``corpus`` (``doc_id``, ``text``) is counted; null text
    contributes nothing.
    """
    blocks, num_words = _materialize_blocks(corpus)
    return union_all(
        _explode_ngram_runs(
            blocks, width, _shard_count(corpus, num_words), counted=True
        )
        .groupBy("shard")
        .applyInArrow(lambda runs: _sum_shard(runs)[0], "gram long, count long")
        .select(F.lit(width).alias("width"), "gram", "count")
        for width in range(1, order + 1)
    )


def score_documents(
    docs: DataFrame,
    counts: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``) against a corpus's n-gram ``counts``.

    Without ``counts``, scoring is leave-one-out: each row's own n-grams are subtracted from the
    counts of ``docs``, since otherwise every n-gram would match. Text is split on ASCII whitespace
    and A-Z is lowercased. A word's score is the relative frequency of the longest matching n-gram
    ending at it, multiplied by ``backoff`` for each context word dropped. Out-of-vocabulary words
    get a pseudocount of ``backoff``.

    Returns ``doc_id``, ``n_words``, ``log10_score``, ``perplexity`` (lower is more typical) and
    ``longest_matches``, where element n counts the words whose longest match has length n.

    Null or empty text scores 0 with a null perplexity. Long texts are not truncated. Ids are passed
    through, so null ids are preserved and duplicate rows are each counted and scored. Other columns
    are ignored. Empty input returns no rows; with empty counts, every word is out of vocabulary.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "The order must be at least 1, and the backoff factor in (0, 1]"
        )
    leave_one_out = counts is None
    blocks, num_words = _materialize_blocks(docs)
    num_corpus_words = (
        num_words
        if leave_one_out
        else counts.where("width = 1").agg(sum_or_zero("count")).first()[0]
    )
    num_shards = _shard_count(docs, max(num_words, num_corpus_words))

    def join_counts(width: int) -> DataFrame:
        """Look up counts for one n-gram order, materializing them to free the far larger shuffle."""
        runs = _explode_ngram_runs(blocks, width, num_shards, counted=leave_one_out)
        if not leave_one_out:
            runs = runs.union(
                _count_table_to_runs(counts.where(F.col("width") == width), num_shards)
            )
        totals = runs.groupBy("shard").applyInArrow(_join_shard, _LOOKUP_RESULT_DDL)
        materialized = store(totals.hint("rebalance"), "ngram-counts").rows
        return materialized.withColumn("width", F.lit(width))

    def score_cogroup(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        return _score_block(
            block, lookup_results, order, backoff, num_corpus_words, leave_one_out
        )

    lookup_results = union_all(map(join_counts, range(1, order + 1)))
    cogrouped = blocks.groupBy("block").cogroup(lookup_results.groupBy("block"))
    # Like the totals, the scores are much smaller than the task input; rebalance to avoid small files.
    scores = cogrouped.applyInArrow(score_cogroup, _SCORE_DDL).hint("rebalance")
    return scores.selectExpr(
        "doc_id",
        "n_words",
        "log10_score",
        "pow(10, try_divide(-log10_score, n_words)) AS perplexity",
        "longest_matches",
    )
