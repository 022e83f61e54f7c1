"""Benchmark n-gram decontamination, checked against SQL and hand-written cases. All texts are synthetic."""

import re
from random import Random

import pytest

from dayledger.llm import decontamination, queries, sql
from dayledger.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_rows, physical_plan
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_matches_sql,
    documents,
    random_words,
    table,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def test_sample_report_matches_sql_without_python_udfs_or_extra_shuffles(
    spark, sample_dir
):
    report = queries.contamination_report(spark, sample_dir)
    plan = physical_plan(report)
    assert not re.search("Python|Arrow|Pandas", plan)
    assert (
        plan.count("BroadcastHashJoin") == plan.count("Exchange hashpartitioning") == 1
    )
    assert plan.count("regexp_extract_all") == 1
    assert_matches_sql(report, sql.statement("contamination_report"), sample_dir)


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 4000])
def test_report_matches_sql_for_short_items_overlaps_and_long_texts(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rng = Random(0)

    def random_text(n_words):
        words = rng.choices(["a", "A", "é", "É"], [8, 8, 4, 1], k=n_words)
        return "".join(word + rng.choice([" ", "_", ",\n", "\x7f"]) for word in words)

    items = [random_text(rng.randint(6, 16)) for _ in range(30)] + [
        *BLANK_TEXTS,
        "w1 w2",
        "?!",
    ]
    texts = [random_text(rng.randrange(40)) for _ in range(200)] + BLANK_TEXTS
    docs = documents(
        spark, [*texts, " ".join(random_words(rng, 100_000, vocabulary=50))]
    )
    benchmark = table(
        spark, BENCHMARK_SCHEMA, [*enumerate(items), (0, items[0]), (100, items[0])]
    )
    with_conflicting_columns(docs).write.parquet(f"{tmp_path}/documents.parquet")
    with_conflicting_columns(benchmark).write.parquet(f"{tmp_path}/benchmark.parquet")
    report = queries.contamination_report(spark, str(tmp_path))
    statement = sql.statement("contamination_report")
    assert_matches_sql(report, statement, documents=docs, benchmark=benchmark)


def test_large_benchmark_uses_single_scan_with_few_false_positives(spark, monkeypatch):
    sizes, original_store = {}, decontamination.store

    def store_spy(df, purpose):
        assert purpose not in sizes
        assert not re.search("Python|Arrow|Pandas", physical_plan(df))
        stored = original_store(df, purpose)
        sizes[purpose] = stored.size
        return stored

    monkeypatch.setattr(decontamination, "store", store_spy)
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 64_000)
    rng = Random(0)
    items = [" ".join(random_words(rng, 59)) for _ in range(200)]
    texts = [" ".join(random_words(rng, 1000)) for _ in range(100)]
    docs = documents(spark, [*texts, f"lead {items[7]}"])
    result = find_contamination(docs, table(spark, BENCHMARK_SCHEMA, enumerate(items)))
    expected = [(doc_id, 0, []) for doc_id in range(100)] + [(100, 59, ["7"])]
    assert_rows(result.select("doc_id", "n_hit", "item_ids"), expected)
    assert sizes["benchmark-windows"] == 10_000
    hits_and_first_windows = 50 + 101
    false_positive_limit = 200
    assert (
        hits_and_first_windows
        <= sizes["suspect-windows"]
        < hits_and_first_windows + false_positive_limit
    )


def test_finds_and_cuts_contaminated_spans_and_drops_contaminated_documents(spark):
    benchmark = table(
        spark,
        BENCHMARK_SCHEMA,
        [(10, "one two three four"), (9, "Tiny"), (None, "no id")],
    )
    contaminated = "- Keep É, ONE two; three four. Then\nthis: tiny"
    rows = [
        (1, contaminated),
        (1, contaminated),
        (1, "one two"),
        (None, "no id left"),
        (None, None),
    ]
    docs = with_conflicting_columns(table(spark, "doc_id long, text string", rows))
    result = find_contamination(docs, benchmark, window_words=3).collect()
    assert_rows(
        [(*row[:4], [tuple(span) for span in row.spans]) for row in result],
        [
            (1, 9, 5, ["10", "9"], [(2, 6), (8, 9)]),
            (1, 2, 0, [], []),
            (None, 3, 2, [], [(0, 2)]),
            (None, 0, 0, [], []),
        ],
    )
    decontaminated_df = cut_contaminated_spans(docs, benchmark, window_words=3)
    filtered_df = drop_contaminated(docs, benchmark, window_words=3)
    assert decontaminated_df.columns == filtered_df.columns == docs.columns
    clean_rows = [(1, "one two"), (None, None)]
    assert_rows(filtered_df.select("doc_id", "text"), clean_rows)
    decontaminated_rows = [(1, "- Keep É, Then\nthis: ")] * 2 + [(None, "left")]
    assert_rows(
        decontaminated_df.select("doc_id", "text"), decontaminated_rows + clean_rows
    )


def test_hash_collisions_are_not_reported_as_matches(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "_hash", lambda phrase: decontamination.F.length(phrase)
    )
    result = find_contamination(
        documents(spark, ["abc", "xyz"]), table(spark, BENCHMARK_SCHEMA, [(1, "abc")])
    )
    assert_rows(result.select("doc_id", "n_hit"), [(0, 1), (1, 0)])


def test_empty_tables(spark):
    result = find_contamination(
        documents(spark, ["a b"]), table(spark, BENCHMARK_SCHEMA, [])
    )
    assert_rows(result, [(0, 2, 0, [], [])])
    assert find_contamination(
        documents(spark, []), table(spark, BENCHMARK_SCHEMA, [(1, "a")])
    ).isEmpty()
