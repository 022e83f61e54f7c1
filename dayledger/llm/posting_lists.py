"""Approximate maximum inner product search (MIPS) over balanced posting lists.

Centroids are fitted on a bounded sample and broadcast with a graph over them (``centroids``).
Each vector is stored with its assigned lists. A query traverses the graph, probes the lists whose
centroids are almost as close as the nearest one, and is scored exactly against their vectors.

The number of lists to probe depends on the data, so the pruning ratio is not a constant: a sample
of queries is answered by brute force, and the ratio and beam width are tuned to the target recall.
Clustered embeddings need few probes, while unstructured ones need many.

For the join, the lists are concatenated and split into equal-sized shards. Short lists share a
shard, a long list spans several, and a shard with too many queries is replicated. Duplicate vectors
are pruned to those that can appear in a result, which avoids an all-pairs join among them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayledger.execution import create_summary_df
from dayledger.llm.arrays import RaggedArray, run_start_mask, mix64
from dayledger.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    lift_queries,
    lift_rows,
)
from dayledger.llm.frames import (
    KeySalter,
    MaterializedTable,
    sample_by_hash,
    join_lookup,
    store,
)
from dayledger.llm.inner_products import (
    PAIRS_DDL,
    Block,
    select_top_k,
    find_top_k_pairs,
    to_vector_block,
    get_kth_scores,
)
from dayledger.session import get_parallelism

# Approximate per-task limit on vector components, applied separately to postings and queries.
COMPONENTS_PER_TASK = 2_000_000

_NEIGHBOURS_DDL = "query_id long, rank int, vec_id long, score double"
_ROUTED_DDL = "shard long, id long, vector array<double>, lists array<long>"
_SAMPLE_ROWS_PER_LIST = 8
_MIN_ROWS_PER_RESULT = 200
_LISTS_PER_MERGE = 4
_QUERIES_PER_BATCH = 256
_INITIAL_BEAM_WIDTH = 16


@dataclass(frozen=True)
class IndexSettings:
    """Parameters for building an index.

    One centroid is fitted per ``list_size`` vectors, up to the number that a sample of at most
    ``sample_components`` values can support; beyond that the lists grow longer. Each vector is
    assigned to up to ``replicas`` lists whose centroids are within ``closure_ratio`` times its
    squared distance to the nearest centroid.
    """

    list_size: int = 100
    replicas: int = 8
    closure_ratio: float = 1.5
    sample_components: int = 8_000_000


@dataclass(frozen=True)
class Routing:
    """The state a task needs to route vectors and queries to their posting lists."""

    graph: CentroidGraph
    list_sizes: np.ndarray
    own_rows: np.ndarray
    ratio: float = 1.0
    beam: int = _INITIAL_BEAM_WIDTH

    @property
    def dimensions(self) -> int:
        return self.graph.centroids.shape[1] - 1

    def lists_for(self, queries: Block, k: int) -> RaggedArray:
        probed_lists = [
            self.graph.route(query, self.ratio, self.beam, self.own_rows, k + 1)
            for query in lift_queries(queries.vectors)
        ]
        return RaggedArray(
            np.concatenate(probed_lists),
            np.array([len(lists) for lists in probed_lists]),
        )


@dataclass(frozen=True)
class Index:
    """Materialized ``postings`` (``id``, ``vector``, ``lists``) and their routing (None if empty)."""

    postings: DataFrame
    routing: Routing | None


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS id", "embedding::array<double> AS vector"
    )
    # NaN sorts above infinity, and array_contains returns null for no match if any element is null.
    return (
        vectors.where(
            """id IS NOT NULL AND NOT array_contains(vector, double('NaN'))
            AND greatest(array_max(vector), -array_min(vector)) NOT IN (0, double('Infinity'))"""
        )
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _sample_vectors(vectors: MaterializedTable, size: int, dimensions: int) -> Block:
    return to_vector_block(sample_by_hash(vectors, "id", size).toArrow(), dimensions)


def _with_routing(postings: DataFrame, graph: CentroidGraph) -> Index:
    postings = store(postings, "postings").rows
    by_list = postings.select(F.posexplode("lists").alias("choice", "list")).groupBy(
        "list"
    )
    counts = np.array(
        by_list.agg(F.count("*"), F.count_if(F.col("choice") == 0)).collect()
    )
    list_sizes, primary_counts = np.zeros((2, len(graph.centroids)), dtype=np.int64)
    list_sizes[counts[:, 0]], primary_counts[counts[:, 0]] = counts[:, 1], counts[:, 2]
    return Index(postings, Routing(graph, list_sizes, primary_counts))


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> Index:
    """Build an index over the valid rows of ``embeddings`` (``vec_id``, ``embedding``).

    Rows are dropped if their id is null or their vector is null, empty, all zeros or has a null or
    non-finite component. For duplicate ids, the lexicographically smallest vector is used. Shorter
    vectors are zero-padded. Other columns are ignored, and the index is empty if no rows are valid.
    """
    vectors, row_count = valid_table = store(
        _filter_valid_embeddings(embeddings), "vectors"
    )
    if not row_count:
        return Index(vectors, None)
    dimensions, max_norm = vectors.selectExpr(
        "max(size(vector))", "sqrt(max(aggregate(vector, 0D, (sum, x) -> sum + x * x)))"
    ).first()
    sample = _sample_vectors(
        valid_table, max(settings.sample_components // dimensions, 1), dimensions
    )
    n_centroids = math.ceil(
        min(row_count / settings.list_size, len(sample.ids) / _SAMPLE_ROWS_PER_LIST)
    )
    graph = CentroidGraph.over(
        fit_balanced_centroids(lift_rows(sample.vectors, max_norm), n_centroids)
    )

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            points = lift_rows(to_vector_block(batch, dimensions).vectors, max_norm)
            lists = graph.assign(points, settings.replicas, settings.closure_ratio)
            yield batch.append_column("lists", lists.to_arrow())

    postings = vectors.mapInArrow(
        assign_lists, "id long, vector array<double>, lists array<long>"
    )
    return _with_routing(postings, graph)


def prune_index(index: Index, k: int) -> Index:
    """Remove duplicate vectors that cannot appear in the top ``k`` of any query.

    Identical vectors have the same score, and ties go to the smaller id. Only the first ``k + 1``
    duplicates are needed, since one of them may be excluded as the query's own row.
    """
    digest = F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
    hashed = index.postings.withColumn("digest", digest)
    # Spark also applies the row number limit within each task, before the shuffle.
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("id"))
    ranked = hashed.select(
        "digest", F.col("id").alias("outranked_from"), row_number.alias("nth")
    )
    cutoffs = store(ranked.where(F.col("nth") == k + 2).drop("nth"), "common-vectors")
    if not cutoffs.size:
        return index
    retained = join_lookup(hashed, cutoffs, ["digest"], "id").where(
        "(id < outranked_from) IS NOT FALSE"
    )
    return _with_routing(retained.select(index.postings.columns), index.routing.graph)


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    top_k = pairs.withColumn("rank", F.dense_rank().over(nearest_first)).where(
        F.col("rank") <= k
    )
    return top_k.select("query_id", "rank", "vec_id", "score").distinct()


def _true_neighbour_lists(index: Index, queries: Block, k: int) -> list[RaggedArray]:
    """Return the posting lists of each query's exact neighbours, for a small sample of queries."""
    dimensions = index.routing.dimensions

    def find_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = select_top_k([], k)
        for batch in filter(len, batches):
            min_scores = get_kth_scores(top_k, queries.ids, k)
            top_k = select_top_k(
                [
                    top_k,
                    find_top_k_pairs(
                        queries, to_vector_block(batch, dimensions), k, min_scores
                    ),
                ],
                k,
            )
        yield from top_k.to_batches()

    exact_top_k = _rank_top_k(
        index.postings.select("id", "vector").mapInArrow(
            find_partition_top_k, PAIRS_DDL
        ),
        k,
    )
    lists = index.postings.selectExpr("id AS vec_id", "lists")
    neighbours = (
        lists.join(F.broadcast(exact_top_k), "vec_id")
        .select("query_id", "lists")
        .toArrow()
    )
    query_ids = neighbours["query_id"].to_numpy()
    neighbour_lists = neighbours["lists"].combine_chunks()
    return [
        RaggedArray.from_arrow(neighbour_lists.filter(query_ids == query_id))
        for query_id in queries.ids
    ]


def calibrate_routing(
    index: Index, queries: Block, k: int, recall: float
) -> tuple[Routing, float]:
    """Find the cheapest routing that reaches the target ``recall`` on these queries.

    Returns the routing and the recall it actually achieves.
    """
    routing, ground_truth = index.routing, _true_neighbour_lists(index, queries, k)
    lifted = lift_queries(queries.vectors)
    required_ratios = np.concatenate(
        [routing.graph.needed_ratio(*pair) for pair in zip(lifted, ground_truth)]
    )
    if not len(required_ratios):
        return routing, 1.0
    routing = replace(
        routing,
        ratio=np.quantile(required_ratios, recall, method="higher") * (1 + 1e-12),
    )
    while True:
        probed_lists = routing.lists_for(queries, k).rows()
        hits = (
            expected.like(np.isin(expected.values, lists))
            for expected, lists in zip(ground_truth, probed_lists)
        )
        achieved_recall = sum(np.count_nonzero(hit.sums()) for hit in hits) / len(
            required_ratios
        )
        if achieved_recall >= recall or routing.beam >= len(routing.list_sizes):
            return routing, achieved_recall
        routing = replace(routing, beam=2 * routing.beam)


def _route_to_shards(
    batch: pa.RecordBatch, rows: np.ndarray, lists: np.ndarray, shards: np.ndarray
) -> pa.RecordBatch:
    """Return one row per vector and shard, with the vector's ``lists`` in that shard."""
    order = np.lexsort((shards, rows))
    starts = np.flatnonzero(run_start_mask(rows[order]) | run_start_mask(shards[order]))
    grouped = RaggedArray(lists[order], np.diff(starts, append=len(order)))
    vectors = batch.select(["id", "vector"]).take(rows[order[starts]])
    with_shard = vectors.add_column(0, "shard", pa.array(shards[order[starts]]))
    return with_shard.append_column("lists", grouped.to_arrow())


def _rows_by_list(rows: pa.Table) -> dict[int, np.ndarray]:
    lists = RaggedArray.from_arrow(rows["lists"].combine_chunks())
    list_ids, sizes = np.unique(lists.values, return_counts=True)
    return dict(
        zip(
            list_ids.tolist(),
            RaggedArray(lists.owners()[np.argsort(lists.values)], sizes).rows(),
        )
    )


def _scan_lists(
    postings: DataFrame, queries: DataFrame, routing: Routing, k: int
) -> DataFrame:
    """Return each query's top ``k`` pairs from every shard that holds one of its probed lists."""
    dimensions = routing.dimensions
    list_sizes = routing.list_sizes
    rows_per_task = max(COMPONENTS_PER_TASK // dimensions, 1)
    # Each shard returns k pairs per query, so tiny shards would multiply the pairs to be merged.
    even_shard_size = math.ceil(
        list_sizes.sum() / get_parallelism(postings.sparkSession)
    )
    shard_size = min(max(even_shard_size, _MIN_ROWS_PER_RESULT * k), rows_per_task)
    list_offsets = np.cumsum(list_sizes) - list_sizes
    first_shards = list_offsets // shard_size
    shard_counts = np.where(
        list_sizes > 0,
        (list_offsets + list_sizes - 1) // shard_size - first_shards + 1,
        0,
    )

    def route_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            lists = RaggedArray.from_arrow(batch["lists"])
            id_hashes = (mix64(batch["id"].to_numpy().view(np.uint64)) >> 1).view(
                np.int64
            )
            positions = (
                list_offsets[lists.values]
                + id_hashes[lists.owners()] % list_sizes[lists.values]
            )
            yield _route_to_shards(
                batch, lists.owners(), lists.values, positions // shard_size
            )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_PER_BATCH):
                chunk = batch.slice(start, _QUERIES_PER_BATCH)
                lists = routing.lists_for(to_vector_block(chunk, dimensions), k)
                shard_probes = RaggedArray(
                    np.repeat(lists.values, shard_counts[lists.values]),
                    shard_counts[lists.values],
                )
                shards = first_shards[shard_probes.values] + shard_probes.positions()
                yield _route_to_shards(
                    chunk,
                    lists.owners()[shard_probes.owners()],
                    shard_probes.values,
                    shards,
                )

    def scan_shard(shard_queries: pa.Table, shard_postings: pa.Table) -> pa.Table:
        queries_by_list = _rows_by_list(shard_queries)
        postings_by_list = _rows_by_list(shard_postings)
        query_block = to_vector_block(shard_queries, dimensions)
        posting_block = to_vector_block(shard_postings, dimensions)
        top_k = select_top_k([], k)
        list_ids = sorted(queries_by_list.keys() & postings_by_list.keys())
        for start in range(0, len(list_ids), _LISTS_PER_MERGE):
            min_scores = get_kth_scores(top_k, query_block.ids, k)
            candidates = [top_k]
            for list_id in list_ids[start : start + _LISTS_PER_MERGE]:
                query_rows = queries_by_list[list_id]
                list_vectors = posting_block.take(postings_by_list[list_id])
                candidates.append(
                    find_top_k_pairs(
                        query_block.take(query_rows),
                        list_vectors,
                        k,
                        min_scores[query_rows],
                    )
                )
            top_k = select_top_k(candidates, k)
        return top_k

    probes = store(queries.mapInArrow(route_queries, _ROUTED_DDL), "probes").rows
    salter = KeySalter(probes.groupBy("shard").count(), "shard", rows_per_task)
    shards = salter.copy(postings.mapInArrow(route_postings, _ROUTED_DDL)).groupBy(
        "shard", "lane"
    )
    cogrouped = salter.deal(probes, "id").groupBy("shard", "lane").cogroup(shards)
    return cogrouped.applyInArrow(scan_shard, PAIRS_DDL)


def search(
    index: Index,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    sample_queries: int = 200,
) -> DataFrame:
    """Find the approximate top ``k`` inner products for each query (``vec_id``, ``embedding``).

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact double-precision ``score``.
    The routing is tuned to ``recall`` on at most ``sample_queries`` of the queries.

    A query never matches the row with its own id. Ties go to the smaller ``vec_id``. If the index
    holds fewer than ``k`` other rows, all of them are returned. Queries are validated like the rows
    in ``build_index``, and the result is empty if there are no valid queries or indexed rows.
    """
    valid_queries = store(_filter_valid_embeddings(queries), "queries")
    if index.routing is None or not valid_queries.size:
        return create_summary_df(queries.sparkSession, [], _NEIGHBOURS_DDL)
    index = prune_index(index, k)
    sample = _sample_vectors(valid_queries, sample_queries, index.routing.dimensions)
    routing, _ = calibrate_routing(index, sample, k, recall)
    return _rank_top_k(_scan_lists(index.postings, valid_queries.rows, routing, k), k)
