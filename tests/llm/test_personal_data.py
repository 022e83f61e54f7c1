"""PII detection and redaction. All addresses and numbers are synthetic or published test values."""

import hashlib
import re
import time
from random import Random

import pytest

from dayledger.llm import queries
from dayledger.llm.personal_data import find_personal_data, redact_personal_data, scan
from tests.compare import assert_rows, physical_plan
from tests.llm.corpus import (
    BLANK_TEXTS,
    index_by_id,
    documents,
    run_sql,
    table,
    with_conflicting_columns,
)


def extract_digits(text):
    return re.sub("[^0-9]", "", text)


def is_luhn_valid(text):
    products = (
        str(int(digit) * (1 + i % 2))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return sum(map(int, "".join(products))) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def assert_report_matches_reference(report, texts):
    assert report.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans_by_kind = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        serialized_spans = ",".join(sum(spans_by_kind, []))
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert report[doc_id][1:6] == (*map(len, spans_by_kind), digest)
        assert report[doc_id].spans.startswith(serialized_spans)
    assert all(any(row[column] for row in report.values()) for column in range(1, 5))


def find_pii(text):
    return [(span.kind, text[span.start : span.end]) for span in scan(text)]


def test_sample_report_matches_reference_without_shuffle(spark, sample_dir):
    texts = dict(run_sql("SELECT doc_id, text FROM documents", sample_dir)[1])
    report = queries.personal_data_report(spark, sample_dir)
    assert "Exchange" not in physical_plan(report)
    assert_report_matches_reference(index_by_id(report), texts)


def test_report_matches_reference_for_edge_cases(spark, tmp_path):
    rng = Random(0)
    parts = [
        "a",
        "_",
        "@",
        ".",
        "b.c",
        "+",
        "1",
        "00255",
        "256",
        "1.2.",
        " ",
        "-",
        "(",
        ")",
        "😀",
    ]
    parts += ["4111 1111 1111 1111", "٣", "555 0100", "\n"]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(2000)]
    texts += [*BLANK_TEXTS, "a@b.c_d@e.f", "é " * 1_000_000 + "x@example.org"]
    with_conflicting_columns(documents(spark, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = index_by_id(queries.personal_data_report(spark, str(tmp_path)))
    assert_report_matches_reference(report, dict(enumerate(texts)))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("pay GB82 WEST 1234 5698 7654 32.", [("iban", "GB82 WEST 1234 5698 7654 32")]),
        ("pay GB83 WEST 1234 5698 7654 32.", []),
        ("BE68 5390 0754 7034 BIC X", [("iban", "BE68 5390 0754 7034")]),
        ("routing number 111000025", [("routing", "111000025")]),
        ("routing number 111000026", []),
        ("we sold 111000025", []),
        ("SSN: 078-05-1120", [("ssn", "078-05-1120")]),
        ("SSN: 666-05-1120", []),
        ("part 078-05-1120", []),
        ("Visa 4111 1111 1111 1111 12 30", [("pan", "4111 1111 1111 1111")]),
        ("Visa 4111 1111 1111 1111", [("card", "4111 1111 1111 1111")]),
        ("call (212) 555-0147", [("tel", "(212) 555-0147")]),
        ("call +1 (212) 555-0147", [("phone", "+1 (212) 555-0147")]),
        ("from 2001:db8::8a2e:370:7334", [("ipv6", "2001:db8::8a2e:370:7334")]),
        ("at 12:30:45 in std::vector and a::b", []),
    ],
)
def test_additional_pii_types_are_validated_by_checksum_and_context(text, expected):
    assert find_pii(text) == expected


def test_only_nearby_context_words_affect_score():
    contexts = ["my card is", "it is", "invoice number", "card" + " and" * 30]
    scores = [scan(f"{context} 4111111111111111")[0].score for context in contexts]
    assert scores[0] > scores[1] == scores[3] > scores[2]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "a@", "+1", "+1((", ":", "0" * 5000 + "."]
)
def test_scan_takes_linear_time_on_repetitive_input(unit):
    start_time = time.process_time()
    scan(unit * (300_000 // len(unit)) + " @")
    assert time.process_time() - start_time < 10


def test_redaction_preserves_rows_and_schema_and_recomputes_n_chars(spark):
    rows = [(1, "é jo@example.org, 10.0.0.1", 26), (None, None, 7), (3, "plain", 5)] * 2
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string, n_chars long", rows)
    )
    redacted_df = redact_personal_data(docs)
    assert redacted_df.dtypes == docs.dtypes
    expected = [(1, "é <EMAIL>, <IP>", 15), (None, None, None), (3, "plain", 5)] * 2
    assert_rows(redacted_df.select("doc_id", "text", "n_chars"), expected)
    assert find_personal_data(docs).count() == 6


def test_empty_input(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()
