"""Test Stupid Backoff scores against the recursive definition and the reference SQL."""

import math
from collections import Counter
from random import Random

import pytest

from dayledger.llm import backoff, queries, sql
from tests.compare import assert_rows
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_matches_sql,
    index_by_id,
    documents,
    random_words,
    table,
    with_conflicting_columns,
    words_of,
)


def count_ngrams(text, order):
    words = words_of(text)
    spans = ((i, i + n) for n in range(1, order + 1) for i in range(len(words) - n + 1))
    return Counter(tuple(words[start:end]) for start, end in spans) + Counter(
        {(): len(words)}
    )


def reference_score(text, counts, order):
    def score_ngram(ngram):
        if counts[ngram]:
            return counts[ngram] / counts[ngram[:-1]]
        return 0.4 * (score_ngram(ngram[1:]) if ngram[1:] else 1 / max(counts[()], 1))

    words = words_of(text)
    ngrams = (
        tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
    )
    return float(sum(math.log10(score_ngram(ngram)) for ngram in ngrams))


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(backoff, "BLOCK_BYTES", 1500)
    monkeypatch.setattr(backoff, "SHARD_ENTRIES", 1000)


def test_sample_matches_reference_sql(spark, sample_dir):
    scores_df = queries.backoff_scores(spark, sample_dir)
    assert_matches_sql(scores_df, sql.statement("backoff_scores"), sample_dir)


def test_scores_from_stored_counts_match_hand_computed_values(spark, tmp_path):
    for texts in (["a b c", "a b d", None], ["b c"]):
        backoff.count_ngrams(documents(spark, texts)).write.parquet(
            str(tmp_path), mode="append"
        )
    counts_df = spark.read.parquet(str(tmp_path))
    assert_rows(counts_df.groupBy("width").sum("count"), [(1, 8), (2, 5), (3, 2)])
    (actual,) = backoff.score_documents(
        documents(spark, ["A b c a z"]), counts_df
    ).collect()
    expected = 2 / 8 * 2 / 2 * 1 / 2 * (0.4**2 * 2 / 8) * (0.4**3 / 8)
    assert actual.log10_score == pytest.approx(math.log10(expected))
    assert actual.perplexity == pytest.approx(expected ** (-1 / 5))
    assert actual.longest_matches == [1, 2, 1, 1]


@pytest.mark.parametrize("order", [1, 4])
def test_leave_one_out_scores_match_reference(spark, small_blocks, order):
    rng = Random(order)
    texts = [
        " ".join(random_words(rng, rng.randrange(60), vocabulary=12)) for _ in range(60)
    ]
    texts += [*BLANK_TEXTS, "one", "É é\tW1\nw2", "w1 " * 30_000]
    rows = [*enumerate(texts), (0, texts[0]), (None, "w3 w4 w5")]
    docs_df = with_conflicting_columns(table(spark, "doc_id long, text string", rows))
    corpus_counts = sum((count_ngrams(text, order) for _, text in rows), Counter())
    expected = [
        (
            doc_id,
            len(words_of(text)),
            reference_score(text, corpus_counts - count_ngrams(text, order), order),
        )
        for doc_id, text in rows
    ]
    scores_df = backoff.score_documents(docs_df, order=order)
    assert_rows(scores_df.select("doc_id", "n_words", "log10_score"), expected)


def test_handles_blank_texts_and_empty_tables(spark):
    empty_df = documents(spark, [])
    assert backoff.score_documents(empty_df, order=2).isEmpty()
    blank_scores_df = backoff.score_documents(documents(spark, BLANK_TEXTS), order=2)
    assert_rows(
        blank_scores_df, [(doc_id, 0, 0.0, None, [0, 0, 0]) for doc_id in range(3)]
    )
    empty_counts_df = backoff.count_ngrams(empty_df, order=2)
    oov_scores = index_by_id(
        backoff.score_documents(documents(spark, ["a b"]), empty_counts_df, order=2)
    )
    assert oov_scores[0].longest_matches == [2, 0, 0]
