"""Test the array, tokenization and join helpers against pure-Python reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dayledger.llm import frames
from dayledger.llm.arrays import RaggedArray, encode_varints, union_find, decode_varints
from dayledger.llm.spans import Span, mask_spans, drop_contained_spans
from dayledger.llm.words import rebatch_by_text_size, shingle_sets, tokenize
from tests.compare import assert_rows
from tests.llm.corpus import words_of

property_settings = settings(deadline=None, database=None, derandomize=True)
TEXTS = st.lists(
    st.none() | st.text("abAÉé\0 \t\n\v\x1c\x85\xa0", max_size=30), max_size=8
)


@property_settings
@given(st.lists(st.lists(st.integers(0, 2**64 - 1))))
def test_varints_round_trip(rows):
    values = np.array([number for row in rows for number in row], dtype=np.uint64)
    encoded = encode_varints(
        RaggedArray(values, np.array([len(row) for row in rows], dtype=np.int64))
    )
    assert [row.tolist() for row in decode_varints(encoded).rows()] == rows


@property_settings
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_union_find_returns_smallest_node_in_component(edges):
    expected = list(range(30))
    for a, b in edges:
        merged_roots = {expected[a], expected[b]}
        expected = [
            min(merged_roots) if root in merged_roots else root for root in expected
        ]
    left, right = np.array(edges, dtype=np.int64).reshape(-1, 2).T
    assert union_find(30, left, right).tolist() == expected


@property_settings
@given(TEXTS)
def test_tokenize_splits_only_on_ascii_whitespace(texts):
    vocabulary, token_ids = tokenize(pa.array(texts, pa.string()))
    decoded_texts = [
        " ".join(vocabulary.take(row).to_pylist()) for row in token_ids.rows()
    ]
    assert [words_of(text) for text in decoded_texts] == [
        words_of(text) for text in texts
    ]
    assert token_ids.lengths.tolist() == [len(words_of(text)) for text in texts]


@property_settings
@given(TEXTS, st.integers(1, 4))
def test_shingle_fingerprints_preserve_intersection_sizes(texts, width):
    actual = [
        set(row.tolist())
        for row in shingle_sets(pa.array(texts, pa.string()), width).rows()
    ]
    expected = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    overlaps = [[len(a & b) for a in sets for b in sets] for sets in (actual, expected)]
    assert overlaps[0] == overlaps[1]


def test_rebatches_by_size_without_splitting_texts():
    texts = ["a" * size for size in (10, 5000, 0, 400, 400, 400, 10)] + [None]
    full_batch = pa.record_batch({"text": texts})
    batches = [full_batch, full_batch[:0], full_batch]
    rebatched = [
        batch["text"].to_pylist() for batch in rebatch_by_text_size(batches, 1000)
    ]
    assert sum(rebatched, []) == texts * 2
    assert all(
        sum(len(text or "") for text in batch[:-1]) < 1000 for batch in rebatched
    )


def test_masking_merges_overlaps_and_contained_spans_are_dropped():
    spans = [Span("b", 4, 8, 1), Span("a", 2, 6, 1), Span("c", 8, 9, 1)]
    assert mask_spans("0123456789", spans) == "01<A><C>9"
    candidates = [
        Span("x", 2, 6, 1),
        Span("x", 3, 7, 1),
        Span("x", 0, 1, 1),
        Span("x", 5, 8, 1),
    ]
    assert drop_contained_spans(candidates, spans) == candidates[1:3]


def test_group_aggregates_join_to_every_row_of_hot_key(spark, either_join, monkeypatch):
    monkeypatch.setattr(frames, "_NARROW_ROWS_PER_LANE", 20)
    key_by_id = {row_id: 0 if row_id % 3 == 0 else row_id // 2 for row_id in range(300)}
    df = spark.createDataFrame(list(key_by_id.items()), "id long, key long")
    result_df = frames.with_group_aggregates(
        df, "key", "id", "size > 1", size=F.count("*")
    )
    sizes = Counter(key_by_id.values())
    assert_rows(
        result_df,
        [
            (key, row_id, sizes[key])
            for row_id, key in key_by_id.items()
            if sizes[key] > 1
        ],
    )


def test_salting_splits_only_hot_key(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    salter = frames.KeySalter(df.groupBy("key").count(), "key", rows_per_lane=100)
    bucket_sizes_df = salter.deal(df, "id").groupBy("key", "lane").count()
    assert bucket_sizes_df.agg(F.max("count")).first()[0] < 150
    assert salter.copy(df.select("key").distinct()).count() == 2000 + 10
