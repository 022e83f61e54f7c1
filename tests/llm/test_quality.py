"""Quality classifier: solver optimality, held-out accuracy and data leakage."""

import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dayledger.llm import nbsvm, quality, queries
from tests.llm.corpus import (
    BLANK_TEXTS,
    index_by_id,
    documents,
    random_words,
    run_sql,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_synthetic_corpus(seed, size):
    """Return clean texts at even indices and texts corrupted by word repetition at odd indices."""
    rng = Random(seed)
    texts = ([f"{word}x{seed}" for word in random_words(rng, 60)] for _ in range(size))
    return [
        " ".join(word for word in words for _ in range(1 + i % 2 * 5))
        for i, words in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def sample_scores(spark, sample_dir):
    return index_by_id(queries.quality_scores(spark, sample_dir))


def test_held_out_accuracy_on_sample_data(sample_scores, sample_dir):
    for doc_id, row in sample_scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = run_sql("SELECT doc_id, quality FROM labels", sample_dir)[1]
    for target_class, min_recall in ((1, 0.98), (0, 0.9)):
        rows = [
            sample_scores[doc_id] for doc_id, label in labels if label == target_class
        ]
        assert (
            np.mean([row.predicted == target_class for row in rows if row.held_out])
            >= min_recall
        )


def test_scores_are_independent_of_held_out_labels_extra_columns_and_partitioning(
    spark, sample_scores, sample_dir, tmp_path
):
    flipped = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels = queries.read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = queries.read_table(spark, sample_dir, "documents").drop("lang", "source")
    with_conflicting_columns(docs).repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert index_by_id(queries.quality_scores(spark, str(tmp_path))) == sample_scores


def test_log_count_ratio_is_zero_for_unseen_features():
    rows = [np.array(features) for features in ([0, 1], [0, 1], [0, 1], [1, 2])]
    ratios = nbsvm.log_count_ratios(rows, np.array([True, True, True, False]), 4)
    assert ratios[0] > abs(ratios[1]) > ratios[3] == 0 > ratios[2]


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.random((200, 12)) < 0.4
    is_positive = features[:, :4].sum(axis=1) + rng.normal(size=200) > 1.5
    rows = [np.flatnonzero(row) for row in features]
    ratios = nbsvm.log_count_ratios(rows, is_positive, 12)
    scaled = features * ratios
    scaled /= np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-12)
    signed = (
        np.column_stack([scaled, np.ones(200)]) * np.where(is_positive, 1, -1)[:, None]
    )

    def loss(weights):
        return weights @ weights / 2 + np.maximum(1 - signed @ weights, 0).sum()

    reference_weights = np.zeros(13)
    for step in range(1, 50_000):
        reference_weights -= (
            reference_weights - signed[signed @ reference_weights < 1].sum(axis=0)
        ) / step
    fitted_weights = np.append(
        *nbsvm.dual_coordinate_descent(rows, is_positive, ratios, cost=1.0)
    )
    assert loss(fitted_weights) <= 1.01 * loss(reference_weights)


def test_shape_features_generalize_to_unseen_words_and_edge_cases_are_scored(spark):
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(60)]
    labels += [(0, 1), (1, 1), (2, None), (None, 0), (99, 0)]
    train_docs = documents(spark, make_synthetic_corpus(1, 60))
    model = quality.train_classifier(
        train_docs.union(train_docs), table(spark, LABELS_SCHEMA, labels)
    )
    clean, noisy = make_synthetic_corpus(2, 2)
    rows = [
        *enumerate([clean, noisy, *BLANK_TEXTS, f"{clean} " * 5000]),
        (None, clean),
        (0, clean),
    ]
    docs = with_conflicting_columns(table(spark, "doc_id long, text string", rows))
    scored_rows = quality.score_quality(docs, model).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows)
    assert scores[None] == scores[0] > 0.8 and scores[5] > 0.8 and scores[1] < 0.2
    assert 0 <= scores[2] == scores[3] == scores[4] <= 1
    filtered_df = quality.drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert filtered_df.count() == sum(row.score >= 0.3 for row in scored_rows)


@pytest.mark.parametrize(
    ("labels", "bounds", "score"),
    [
        ([], {}, 1 / 2),
        ([1, 1, 1], {}, 4 / 5),
        ([0, 0, 0], {"max_examples": 2}, 1 / 4),
        ([0, 0, 0], {"max_bytes": 5}, 1 / 3),
    ],
)
def test_single_class_model_predicts_smoothed_prior_of_capped_sample(
    spark, labels, bounds, score
):
    docs = documents(spark, ["abc", "def", "ghi"])
    model = quality.train_classifier(
        docs, table(spark, LABELS_SCHEMA, enumerate(labels)), **bounds
    )
    result = [row.score for row in quality.score_quality(docs, model).collect()]
    assert result == pytest.approx([score] * 3)


def test_empty_input(spark):
    empty_docs = documents(spark, [])
    model = quality.train_classifier(empty_docs, table(spark, LABELS_SCHEMA, [(1, 1)]))
    assert quality.score_quality(empty_docs, model).isEmpty()
