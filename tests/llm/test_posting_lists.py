"""Approximate nearest-neighbour search, checked against brute force."""

from collections import defaultdict

import numpy as np
import pytest

from dayledger.llm import posting_lists, queries
from dayledger.llm.centroids import CentroidGraph, fit_balanced_centroids
from dayledger.llm.inner_products import Block
from dayledger.llm.posting_lists import (
    build_index,
    calibrate_routing,
    prune_index,
    search,
)
from tests.compare import assert_rows
from tests.llm.corpus import run_sql, table, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(rng, size):
    return rng.normal(size=(40, 24))[rng.integers(40, size=size)] + rng.normal(
        scale=0.25, size=(size, 24)
    )


def check_and_compute_recall(result, vectors, k=20):
    """Validate ranks and scores and return recall@k. Expects every twentieth vector as a query."""
    neighbours_by_query = defaultdict(list)
    for row in sorted(result.collect()):
        neighbours_by_query[row.query_id].append(row)
    assert sorted(neighbours_by_query) == list(range(0, len(vectors), 20))
    hits = 0
    for query_id, rows in neighbours_by_query.items():
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert all(
            row.score == scores[row.vec_id] and row.vec_id != query_id for row in rows
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        scores[query_id] = -np.inf
        exact_top_k = np.argsort(-scores, kind="stable")[:k]
        hits += len(set(exact_top_k.tolist()) & {row.vec_id for row in rows})
    return hits / (k * len(neighbours_by_query))


def test_recall_on_sample_data(spark, sample_dir):
    rows = run_sql("SELECT embedding FROM embeddings ORDER BY vec_id", sample_dir)[1]
    result = queries.nearest_neighbours(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        check_and_compute_recall(result, np.array([vector for (vector,) in rows]))
        >= 0.9
    )


@pytest.mark.parametrize(
    "kind", ["structureless", "unequal norms", "a third are copies"]
)
def test_recall_with_posting_lists_and_queries_split_across_tasks(
    spark, monkeypatch, kind
):
    monkeypatch.setattr(posting_lists, "COMPONENTS_PER_TASK", 24 * 100)
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(6000, 24))
        if kind == "structureless"
        else make_clustered_vectors(rng, 6000)
    )
    if kind == "unequal norms":
        vectors *= rng.lognormal(size=(6000, 1))
    if kind == "a third are copies":
        vectors[::3] = vectors[0]
    embeddings = table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    result = search(
        build_index(embeddings), embeddings.where("vec_id % 20 = 0"), sample_queries=100
    )
    assert check_and_compute_recall(result, vectors) >= 0.9


def test_duplicates_beyond_top_k_are_indexed_but_pruned_before_scoring(
    spark, either_join
):
    rows = [(vec_id, [2.0, 1.0]) for vec_id in range(500)] + [
        (500, [1.0, 2.0]),
        (501, [1.0, 2.0]),
    ]
    embeddings = table(spark, EMBEDDINGS_SCHEMA, rows)
    index = build_index(embeddings)
    assert index.postings.count() == 502
    remaining_postings = prune_index(index, k=2).postings.collect()
    assert sorted(row.id for row in remaining_postings) == [0, 1, 2, 500, 501]
    result = search(index, embeddings.where("vec_id IN (0, 499, 500)"), k=2)
    assert_rows(
        result.select("query_id", "rank", "vec_id"),
        [(0, 1, 1), (0, 2, 2), (499, 1, 0), (499, 2, 1), (500, 1, 501), (500, 2, 0)],
    )


def test_clustered_vectors_have_low_replication_and_probe_few_lists(spark):
    vectors = make_clustered_vectors(np.random.default_rng(1), 10_000)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = build_index(table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())))
    sizes = index.routing.list_sizes
    assert index.routing.own_rows.sum() == 10_000 < sizes.sum() < 30_000
    assert sizes.max() < 4 * sizes.mean()
    query_block = Block(np.arange(100), vectors[:100])
    routing, achieved_recall = calibrate_routing(index, query_block, k=20, recall=0.95)
    assert achieved_recall >= 0.95
    assert routing.lists_for(query_block, 20).lengths.mean() < len(sizes) / 10


def test_graph_routing_selects_same_lists_as_full_scan():
    rng = np.random.default_rng(2)
    graph = CentroidGraph.over(fit_balanced_centroids(rng.normal(size=(8000, 8)), 1000))
    n_matches = 0
    for query in rng.normal(size=(100, 8)):
        distances = ((graph.centroids - query) ** 2).sum(axis=1)
        probed_lists = graph.route(
            query, ratio=1.5, beam=16, own_rows=np.ones(1000), least_rows=1
        )
        n_matches += set(probed_lists) == set(
            np.flatnonzero(distances <= 1.5 * distances.min())
        )
    assert n_matches >= 98


def test_search_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, -np.inf],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (3, [2.0]),
        (2, [0.0, 1.0]),
        (2, [0.0, 1.0]),
        (-1, [-1.0, 0.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    embeddings = with_conflicting_columns(table(spark, EMBEDDINGS_SCHEMA, rows))
    result = search(
        build_index(embeddings), embeddings.where("vec_id = 0 OR vec_id >= 10")
    )
    assert_rows(result, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, -1, -1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_result_is_empty_without_queries_or_candidates(spark, rows):
    embeddings = table(spark, EMBEDDINGS_SCHEMA, rows)
    result = search(build_index(embeddings), embeddings.where("vec_id = 0"))
    assert (
        result.columns == ["query_id", "rank", "vec_id", "score"] and result.isEmpty()
    )
