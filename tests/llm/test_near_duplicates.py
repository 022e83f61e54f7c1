"""Near-duplicate grouping, checked against exact all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dayledger.llm import near_duplicates, queries, set_links, sql, superminhash
from dayledger.llm.arrays import RaggedArray
from dayledger.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from dayledger.llm.prefix_filter import find_candidate_cohorts
from dayledger.llm.set_links import Similarity
from tests.compare import assert_rows
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_matches_sql,
    documents,
    random_words,
    table,
    with_conflicting_columns,
)

BIGRAM_SIMILARITY = Similarity(shingle_words=2)
MEMBERS_SCHEMA = "cohort long, doc_id long, n_shingles long, component long"


def replace_random_words(rng, words, n_replacements):
    positions = set(rng.sample(range(len(words)), n_replacements))
    return [
        f"new{rng.random()}" if i in positions else word for i, word in enumerate(words)
    ]


def assert_groups_match_sql(docs):
    result = find_duplicate_groups(
        with_conflicting_columns(docs), BIGRAM_SIMILARITY
    ).drop("n_rows")
    assert_matches_sql(result, sql.statement("near_duplicate_groups"), documents=docs)


def random_elements(seed, *shape):
    return np.random.default_rng(seed).integers(2**64, size=shape, dtype=np.uint64)


def test_sample_groups_match_sql(spark, sample_dir):
    result = queries.near_duplicate_groups(spark, sample_dir)
    assert_matches_sql(result, sql.statement("near_duplicate_groups"), sample_dir)


def test_early_termination_matches_full_permutation_signatures():
    signature_size = 16
    lengths = np.array([1, 0, 3, 20, 300])
    sets = RaggedArray(random_elements(0, lengths.sum()), lengths)
    expected = np.full((len(sets), signature_size), superminhash.EMPTY_SLOT)
    for set_index, element in zip(sets.owners(), sets.values):
        slots = list(range(signature_size))
        for rank in range(signature_size):
            (swap,), (value,) = superminhash.draw_swaps_and_hashes(
                np.array([element]), rank, signature_size
            )
            slots[rank], slots[swap] = slots[swap], slots[rank]
            expected[set_index, slots[rank]] = min(
                expected[set_index, slots[rank]], value
            )
    assert (superminhash.compute_signatures(sets, signature_size) == expected).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = random_elements(1, 2000, 40)
    signature_size = 128
    left_signatures, right_signatures = (
        superminhash.compute_signatures(
            RaggedArray(subsets.ravel(), np.full(2000, 30)), signature_size
        )
        for subsets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.6 * 0.5 * 0.5 / signature_size


def test_groups_match_sql_for_threshold_transitivity_and_length_edge_cases(spark):
    rng = Random(0)
    chain = [random_words(rng, 100)]
    long_doc = random_words(rng, 200_000)
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 4))
    texts = [
        *chain,
        long_doc,
        replace_random_words(rng, long_doc, 500),
        long_doc[:100_000] + random_words(rng, 100_000),
    ]
    texts = [" ".join(words) for words in texts] + [*BLANK_TEXTS, *BLANK_TEXTS]
    texts += [
        "a b c d e f",
        "a b c d e",
        "g h i j k",
        "g h i j",
        "One",
        "oNE\n",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    assert_groups_match_sql(documents(spark, texts))


def test_groups_match_sql_for_large_cohorts(spark, either_join, monkeypatch):
    monkeypatch.setattr(set_links, "BLOCK_WEIGHT", 3000)
    monkeypatch.setattr(near_duplicates, "SAMPLE_ONE_IN", 3)
    monkeypatch.setattr(near_duplicates, "MEMBERS_PER_LANE", 2)
    rng = Random(1)
    base = random_words(rng, 100)
    passage = random_words(rng, 80)
    texts = [base] * 30 + [
        replace_random_words(rng, base, rng.randint(1, 9)) for _ in range(120)
    ]
    for _ in range(60):
        suffix = random_words(rng, 20)
        texts += [
            passage + suffix,
            passage + replace_random_words(rng, suffix, rng.randint(1, 10)),
        ]
    rng.shuffle(texts)
    assert_groups_match_sql(documents(spark, map(" ".join, texts)))


def test_shared_passage_alone_does_not_produce_candidates(spark):
    rng = Random(2)
    passage = [f"p{i}" for i in range(80)]
    texts = [passage + [f"own{doc_id}x{i}" for i in range(12)] for doc_id in range(50)]
    texts.append(texts[7][:-1] + random_words(rng, 1))
    members = table(
        spark, MEMBERS_SCHEMA, ((0, doc_id, 91, doc_id) for doc_id in range(51))
    )
    result = find_candidate_cohorts(
        members, documents(spark, map(" ".join, texts)), BIGRAM_SIMILARITY
    )
    assert_rows(result.select("doc_id"), [(7,), (50,)])


def test_tiles_are_bounded_and_cover_all_cross_component_pairs(spark, monkeypatch):
    monkeypatch.setattr(set_links, "BLOCK_WEIGHT", 3000)
    components = {doc_id: doc_id if doc_id < 25 else 25 for doc_id in range(400)}
    members = table(
        spark,
        MEMBERS_SCHEMA,
        ((0, doc_id, 100, component) for doc_id, component in components.items()),
    )
    assignments = set_links.build_covering_tiles(members)
    tiles = assignments.groupBy("tile").agg(F.collect_list("doc_id")).collect()
    covered_pairs = {pair for _, ids in tiles for pair in combinations(sorted(ids), 2)}
    assert covered_pairs >= {
        (a, b) for a, b in combinations(range(400), 2) if components[a] != components[b]
    }
    assert max(len(ids) for _, ids in tiles) < 45 and len(tiles) < 130


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(random_words(Random(3), 200))
    rows = [
        (5, text),
        (2, text + " more"),
        (2, text + " more"),
        (9, text),
        (9, text),
        (7, "other"),
    ]
    rows += [
        (None, text),
        (None, text),
        (11, None),
        (12, None),
        (13, "short"),
        (13, "is longer"),
    ]
    docs = with_conflicting_columns(table(spark, "doc_id long, text string", rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"), [rows[1], *rows[5:10], rows[11]]
    )


def test_empty_input(spark):
    assert find_duplicate_groups(documents(spark, [])).isEmpty()
