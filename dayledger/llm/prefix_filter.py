"""Select the documents in an oversized cohort that could still link two of its components.

Implements positional prefix filtering (Xiao et al., 2008), which has no false negatives. Only
shingles that occur in multiple components matter. With these sorted by ascending frequency, the
overlap of two documents is bounded by the *suffix length* at their first common shingle: the number
of shingles from that position to the end. Documents that only share a passage have no shingle with
a long enough suffix.

Shingles are counted as *tokens*, which are scoped to a cohort. Each block of documents
pre-aggregates its tokens before sending them to the shards that total them, so common tokens are
shuffled once per block rather than once per document.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.llm.arrays import RaggedArray, mix64
from dayledger.llm.frames import store, with_group_aggregates
from dayledger.llm.set_links import TEXT_BATCH_BYTES, Similarity
from dayledger.llm.words import rebatch_by_text_size, shingle_sets
from dayledger.operators.joins import shuffled
from dayledger.session import get_parallelism

TOKENS_PER_SHARD = 500_000

_DOCUMENT_COLUMNS = ["doc_id", "n_shingles", "component"]
_DOCUMENT_DDL = "doc_id long, n_shingles long, component long"

# Statistics over the documents containing a token, and the functions that merge partial results.
_TOKEN_AGGREGATES = {
    "holders": "sum",
    "smallest": "min",
    "lowest": "min",
    "highest": "max",
}
_TOKEN_BATCH_DDL = f"""block long, shard long,
    tokens array<struct<token: long, {", ".join(f"{name}: long" for name in _TOKEN_AGGREGATES)}>>"""


def _aggregate_tokens(tokens: pa.Table) -> pa.Table:
    totals = tokens.group_by("token", use_threads=False).aggregate(
        list(_TOKEN_AGGREGATES.items())
    )
    return totals.rename_columns(["token", *_TOKEN_AGGREGATES]).sort_by("token")


def _batch_tokens_by_destination(
    tokens: pa.Table, destinations: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the distinct destinations and the list of ``tokens`` rows for each."""
    unique_destinations, counts = np.unique(destinations, return_counts=True)
    rows = tokens.take(np.argsort(destinations)).to_struct_array().combine_chunks()
    return unique_destinations, pa.ListArray.from_arrays(
        np.cumsum([0, *counts], dtype=np.int32), rows
    )


def _flatten_token_batches(batches: pa.Table) -> pa.Table:
    return pa.Table.from_struct_array(batches["tokens"].combine_chunks().flatten())


def _build_token_blocks(members: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    def with_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, batch in enumerate(
            rebatch_by_text_size(batches, TEXT_BATCH_BYTES), first_block_id
        ):
            sets = shingle_sets(batch["text"], width)
            cohort_hashes = mix64(batch["cohort"].to_numpy().view(np.uint64))
            tokens = sets.like(
                (sets.values ^ cohort_hashes[sets.owners()]).view(np.int64)
            )
            documents = batch.select(_DOCUMENT_COLUMNS).append_column(
                "tokens", tokens.to_arrow()
            )
            yield documents.append_column("block", pa.repeat(block_id, len(batch)))

    with_texts = members.join(shuffled(texts), "doc_id").select(
        "cohort", *_DOCUMENT_COLUMNS, "text"
    )
    return with_texts.mapInArrow(
        with_tokens, f"{_DOCUMENT_DDL}, tokens array<long>, block long"
    )


def _count_block(block: pa.Table, num_shards: int) -> pa.Table:
    doc_tokens = RaggedArray.from_arrow(block["tokens"].combine_chunks())
    sizes, components = (
        block[name].to_numpy()[doc_tokens.owners()] for name in _DOCUMENT_COLUMNS[1:]
    )
    columns = [doc_tokens.values, np.ones_like(sizes), sizes, components, components]
    tokens = _aggregate_tokens(pa.table(columns, names=["token", *_TOKEN_AGGREGATES]))
    shard_ids, batches = _batch_tokens_by_destination(
        tokens, tokens["token"].to_numpy() % num_shards
    )
    block_ids = pa.repeat(block["block"][0], len(batches))
    return pa.table({"block": block_ids, "shard": shard_ids, "tokens": batches})


def _aggregate_shard_totals(shard: pa.Table) -> pa.Table:
    """Return, for each block, the totals of its tokens that occur in multiple components."""
    partials = _flatten_token_batches(shard)
    totals = _aggregate_tokens(partials)
    totals = totals.take(np.searchsorted(totals["token"], partials["token"]))
    is_shared = pc.less(totals["lowest"], totals["highest"])
    source_blocks = (
        shard["block"].take(pc.list_parent_indices(shard["tokens"])).filter(is_shared)
    )
    if not len(source_blocks):
        return shard.schema.empty_table()
    block_ids, batches = _batch_tokens_by_destination(
        totals.filter(is_shared), source_blocks.to_numpy()
    )
    shard_ids = pa.repeat(shard["shard"][0], len(batches))
    return pa.table({"block": block_ids, "shard": shard_ids, "tokens": batches})


def _select_prefix_tokens(block: pa.Table, totals: pa.Table, percent: int) -> pa.Table:
    """Select each document's cross-component tokens that pass the positional filter.

    A token passes if its suffix is long enough to allow a link to the smallest document with it.
    """
    shared_tokens = _flatten_token_batches(totals).sort_by(
        [("holders", "descending"), ("token", "ascending")]
    )
    doc_tokens = RaggedArray.from_arrow(block["tokens"].combine_chunks())
    ranks = (
        pc.index_in(doc_tokens.values, shared_tokens["token"]).fill_null(-1).to_numpy()
    )
    ranks = doc_tokens.like(ranks).where(ranks >= 0).distinct()
    suffix_len = ranks.positions() + 1
    doc_indices = ranks.owners()
    size = block["n_shingles"].to_numpy()[doc_indices]
    min_size = shared_tokens["smallest"].to_numpy()[ranks.values]
    eligible = (100 * suffix_len >= percent * size) & (
        (100 + percent) * suffix_len >= percent * (size + min_size)
    )
    documents = block.select(_DOCUMENT_COLUMNS).take(doc_indices[eligible])
    return documents.append_column(
        "token", shared_tokens["token"].take(ranks.values[eligible])
    )


def _filter_multi_component_groups(df: DataFrame, key: str) -> DataFrame:
    bounds = {"lowest": F.min("component"), "highest": F.max("component")}
    return with_group_aggregates(df, key, "doc_id", "lowest < highest", **bounds)


def find_candidate_cohorts(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Build smaller cohorts that cover every linked pair of documents from different components."""
    unresolved = _filter_multi_component_groups(members, "cohort")
    blocks = store(
        _build_token_blocks(unresolved, texts, similarity.shingle_words), "crowd-tokens"
    ).rows
    num_tokens = blocks.agg(F.sum("n_shingles")).first()[0] or 0
    num_shards = max(
        get_parallelism(members.sparkSession), math.ceil(num_tokens / TOKENS_PER_SHARD)
    )
    by_block = blocks.groupBy("block")
    partial_counts = by_block.applyInArrow(
        lambda block: _count_block(block, num_shards), _TOKEN_BATCH_DDL
    )
    token_totals = partial_counts.groupBy("shard").applyInArrow(
        _aggregate_shard_totals, _TOKEN_BATCH_DDL
    )
    prefixes = by_block.cogroup(token_totals.groupBy("block")).applyInArrow(
        lambda block, totals: _select_prefix_tokens(block, totals, similarity.percent),
        f"{_DOCUMENT_DDL}, token long",
    )
    candidates = _filter_multi_component_groups(
        store(prefixes, "prefixes").rows, "token"
    )
    return candidates.select(
        F.col("lowest").alias("cohort"), *_DOCUMENT_COLUMNS
    ).distinct()
