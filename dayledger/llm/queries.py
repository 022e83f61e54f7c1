"""Queries that run the operators with their standard settings on a folder of tables.

The folder contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``, each as
``<name>.parquet``. Every query takes a session and that folder, and reads its tables in full.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.llm import (
    backoff,
    decontamination,
    mixing,
    nbsvm,
    near_duplicates,
    personal_data,
    posting_lists,
    quality,
    secret_scan,
    spans,
    warc,
)
from dayledger.llm.archive import Archive
from dayledger.llm.set_links import Similarity
from dayledger.session import scratch_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _build_span_report(detections: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Report counts and a digest for the spans of ``kinds``, plus a formatted list of all spans."""

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*selected_kinds))

    return detections.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(spans.format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        spans.format_spans(F.col("spans")).alias("spans"),
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report secrets per document. The counts and digest cover only pattern matches."""
    detections = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    return _build_span_report(detections, list(secret_scan.PATTERNS))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report personal data per document. The counts and digest cover only ``ALWAYS_REPORTED``."""
    detections = personal_data.find_personal_data(
        read_table(spark, folder, "documents")
    )
    return _build_span_report(
        detections, [recognizer.kind for recognizer in personal_data.ALWAYS_REPORTED]
    )


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's score and perplexity from leave-one-out trigram counts."""
    scores = backoff.score_documents(read_table(spark, folder, "documents"))
    names = ("n_unknown", "n_unigram", "n_bigram", "n_trigram")
    matches = {
        name: F.col("longest_matches")[width] for width, name in enumerate(names)
    }
    return scores.withColumns(matches).drop("longest_matches")


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_model(spark: SparkSession, folder: str) -> nbsvm.Model:
    """Train a classifier on 80% of the labelled documents, holding out the rest for testing."""
    labels = read_table(spark, folder, "labels").where(~_is_holdout())
    return quality.train_classifier(read_table(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, folder, "documents")
    scores = quality.score_quality(docs, train_quality_model(spark, folder))
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the approximate top 20 neighbours, by inner product, of every twentieth embedding."""
    embeddings = read_table(spark, folder, "embeddings")
    index = posting_lists.build_index(embeddings)
    return posting_lists.search(index, embeddings.where("vec_id % 20 = 0"), k=20)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, rebuild the records from the archive and describe them."""
    archive = Archive(spark, scratch_folder(spark, "archive"))
    archive.add(warc.build_page_records(read_table(spark, folder, "pages")))
    return warc.describe_records(archive.records())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    docs = read_table(spark, folder, "documents")
    return near_duplicates.find_duplicate_groups(
        docs, Similarity(shingle_words=2)
    ).drop("n_rows")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document when source weights cycle through 1, 2 and 3."""
    plan = mixing.plan_mix(read_table(spark, folder, "documents"))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and with which items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )
