"""Per-source targets and systematic sampling for source mixing."""

import math
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pytest

from dayledger.llm import queries
from dayledger.llm.mixing import MixConfig, mix_sources, plan_mix, with_running_total
from tests.compare import assert_rows
from tests.llm.corpus import (
    BLANK_TEXTS,
    run_sql,
    table,
    with_conflicting_columns,
    words_of,
)

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets, remaining = {}, sum(sizes.values())
    while True:
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            remaining -= targets[source]
            del weights[source]


def assert_valid_plan(plan, rows):
    expected_sizes = [
        (doc_id, source, len(words_of(text))) for doc_id, source, text in rows
    ]
    assert_rows([(row.doc_id, row.source, row.size) for row in plan], expected_sizes)
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            rate = target / sizes[source] if row.size else 0
            assert math.floor(rate) <= row.copies <= math.ceil(rate) <= 3
        sampled_words = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_words - target) <= max(row.size for row in source_rows)


@pytest.fixture(scope="module")
def rows():
    rng = Random(0)
    weights = {"hot": 40, "Zed": 10, "": 5, None: 10, "é": 1, "￿": 3, "😀": 20, "-": 6}
    sources = rng.choices(list(weights), list(weights.values()), k=900)
    records = [
        (i, source, "w\n" * rng.randint(1, 300)) for i, source in enumerate(sources)
    ]
    records += [(1000 + i, "void", text) for i, text in enumerate(BLANK_TEXTS)]
    return [
        *records,
        *[records[0]] * 9,
        (None, "hot", "a b"),
        (2000, "hot", "w " * 50_000),
    ]


def test_plan_is_valid_on_sample_data(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).collect()
    assert all(row.taken == row.size * row.copies for row in plan)
    assert_valid_plan(
        plan, run_sql("SELECT doc_id, source, text FROM documents", sample_dir)[1]
    )


def test_mix_handles_edge_cases_and_is_independent_of_partitioning(spark, rows):
    docs = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    plan = plan_mix(docs).collect()
    assert_valid_plan(plan, rows)
    mixed_df = mix_sources(docs.repartition(11))
    assert mixed_df.columns == [*docs.columns, "copy"]
    copies = Counter()
    for row in plan:
        copies[row.doc_id] += row.copies
    expected = [
        (doc_id, copy + 1) for doc_id, count in copies.items() for copy in range(count)
    ]
    assert_rows(mixed_df.select("doc_id", "copy"), expected)


def test_plan_respects_configured_weights_budget_and_seed(spark):
    docs = table(
        spark, DOCUMENTS_SCHEMA, ((i, ("a", None, "c")[i % 3], "w") for i in range(300))
    )
    plans = [
        plan_mix(docs, MixConfig({"a": 1, None: 4}, 0.5, seed=seed)).collect()
        for seed in (1, 2)
    ]
    for plan in plans:
        sampled_counts = Counter(row.source for row in plan for _ in range(row.copies))
        assert sampled_counts == {"a": 30, None: 120}
    assert set(plans[0]) != set(plans[1])


def test_running_total_continues_across_range_partitions_of_skewed_group(spark):
    numbers = spark.range(1000).selectExpr("id", "int(id >= 990) AS part")
    result = with_running_total(numbers, "part", ["id"], "id").select("id", "running")
    assert_rows(
        result, enumerate([*accumulate(range(990)), *accumulate(range(990, 1000))])
    )


def test_empty_input_and_null_text(spark):
    assert mix_sources(table(spark, DOCUMENTS_SCHEMA, [])).isEmpty()
    assert_rows(
        plan_mix(table(spark, DOCUMENTS_SCHEMA, [(1, "a", None)])),
        [(1, "a", 0, 0, 0.0, 0)],
    )
