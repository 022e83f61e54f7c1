"""Secret detection and redaction. All keys, tokens and passwords are synthetic test values."""

import hashlib
import re
from random import Random

import numpy as np
import pytest

from dayledger.llm import queries, randomness
from dayledger.llm.secret_scan import find_secrets, redact_secrets
from tests.compare import assert_rows
from tests.llm.corpus import (
    BLANK_TEXTS,
    index_by_id,
    documents,
    run_sql,
    table,
    with_conflicting_columns,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
NON_SECRETS = [
    "AbstractSingletonProxyFactoryBean",
    "getElementsByClassNameAndTag",
    "internationalization_and_localization",
    "src/main/java/org/example/Utf8Decoder",
    "Donaudampfschifffahrtsgesellschaft",
    "the-quick-brown-fox-jumps-2024",
    "123e4567-e89b-12d3-a456-426614174000",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "aB1aB1aB1aB1aB1aB1aB1aB1aB1",
    "3141592653589793238462643383",
    "MAX_CONNECTION_RETRY_COUNT_V2",
]
BASE62 = dict(randomness.ALPHABETS)["base62"]


def reference_spans(text):
    matches = (
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [span for *_, span in sorted(matches)]


def assert_report_matches_reference(report, texts):
    assert report.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = reference_spans(text)
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_RULES
        ]
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert report[doc_id][1:5] == (*counts, digest)
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", report[doc_id].spans) == spans
        )


def test_sample_report_matches_reference(spark, sample_dir):
    texts = dict(run_sql("SELECT doc_id, text FROM documents", sample_dir)[1])
    report = index_by_id(queries.secret_report(spark, sample_dir))
    assert_report_matches_reference(report, texts)
    assert not any(
        row.spans
        for doc_id, row in report.items()
        if not reference_spans(texts[doc_id])
    )


def test_report_matches_reference_for_edge_cases(spark, tmp_path):
    rng = Random(0)
    parts = [
        "TOKEN",
        "api_key",
        "ſecret",
        "passwd",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "AKIA",
    ]
    parts += ["0123456789abcdef", "ABCDEF", "x.y", "1"]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(400)]
    texts += [
        *BLANK_TEXTS,
        "é" * 2_000_000 + "token=12345678",
        "a" * 1_000_000,
        "AKIA" * 100_000,
    ]
    with_conflicting_columns(documents(spark, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = index_by_id(queries.secret_report(spark, str(tmp_path)))
    assert_report_matches_reference(report, dict(enumerate(texts)))


@pytest.mark.parametrize(
    ("statistic", "degrees"), [(3.841, 1), (5.991, 2), (24.996, 15), (82.529, 63)]
)
def test_chi_squared_tail_at_five_percent_critical_values(statistic, degrees):
    assert randomness.chi_squared_tail(statistic, degrees) == pytest.approx(
        0.05, abs=1e-4
    )


@pytest.mark.parametrize("alphabet", [symbols for _, symbols in randomness.ALPHABETS])
@pytest.mark.parametrize("length", [24, 200])
def test_random_token_rejection_rate_is_near_significance_level(alphabet, length):
    rng = Random(length)
    tokens = ("".join(rng.choices(alphabet, k=length)) for _ in range(1000))
    assert (
        20
        <= sum(randomness.combined_p_value(token, alphabet) < 0.05 for token in tokens)
        <= 100
    )


def test_each_randomness_test_detects_its_target_pattern():
    ascending = np.arange(64)
    two_valued = np.array(Random(0).choices([3, 60], k=64))
    assert randomness.uniformity_test(ascending, ascending) > 0.5
    assert randomness.uniformity_test(two_valued, ascending) < 1e-9
    assert (
        randomness.runs_test(two_valued, 64)
        > 0.05
        > 1e-9
        > randomness.runs_test(ascending, 64)
    )
    assert randomness.serial_correlation_test(ascending, 64) < 1e-9


def test_binned_threshold_approximates_benjamini_hochberg():
    rng = Random(1)
    p_values = sorted(rng.random() ** rng.choice([1, 12]) for _ in range(2000))
    exact_rejections = max(
        rank for rank, p in enumerate(p_values, 1) if p <= 0.05 * rank / len(p_values)
    )
    levels = [randomness.p_value_to_level(p_value) for p_value in p_values]
    threshold = randomness.rejection_level(
        {level: levels.count(level) for level in levels}, 0.05
    )
    assert (
        0.97 * exact_rejections
        <= sum(level >= threshold for level in levels)
        <= exact_rejections
    )


def test_detects_standalone_keys_and_ignores_identifiers(spark):
    rng = Random(2)
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for _, alphabet in randomness.ALPHABETS[1:]
        for length in (28, 40, 88) * 10
    ]
    texts = [f"é use {token} here" for token in keys + NON_SECRETS * 50]
    result = index_by_id(find_secrets(documents(spark, texts)))
    n_detected = sum(
        [span[:3] for span in result[doc_id].spans] == [("random", 6, 6 + len(key))]
        for doc_id, key in enumerate(keys)
    )
    assert n_detected >= 0.93 * len(keys)
    assert not any(result[doc_id].spans for doc_id in range(len(keys), len(texts)))


def test_threshold_depends_on_other_tokens_of_same_length(spark):
    rng = Random(3)

    def make_borderline_token(length):
        tokens = iter(lambda: "".join(rng.choices(BASE62, k=length)), None)
        return next(
            token
            for token in tokens
            if 0.015 < randomness.combined_p_value(token, BASE62) < 0.03
        )

    identifiers = [f"handleRequestTimeout{i:04}" for i in range(200)]
    keys = ["".join(rng.choices(BASE62, k=64)) for _ in range(200)]
    result = index_by_id(
        find_secrets(
            documents(
                spark,
                [
                    make_borderline_token(24),
                    make_borderline_token(64),
                    *identifiers,
                    *keys,
                ],
            )
        )
    )
    assert (len(result[0].spans), len(result[1].spans)) == (0, 1)


def test_redacts_key_in_path_and_preserves_null_and_duplicate_rows(spark):
    key = "".join(Random(4).choices(BASE62, k=32))
    path = "example.com/services/notifications/incoming/webhooks/"
    rows = [(1, f"{path}{key} ok"), (2, None), (None, "secret: hunter2hunter2!")] * 2
    docs = with_conflicting_columns(table(spark, "doc_id long, text string", rows))
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    expected = [(1, f"{path}<RANDOM> ok"), (2, None), (None, "<ASSIGN>!")] * 2
    assert_rows(redacted_df.select("doc_id", "text"), expected)
    assert find_secrets(docs).count() == 6


def test_empty_input(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
