"""Detect credentials in text using known patterns and randomness tests.

Matches of the three patterns are always reported. In addition, every long token that mixes
character classes goes through the ``randomness`` tests in its inferred encoding, and is reported
as a secret unless they detect structure. Significance thresholds are set over the whole corpus by
false discovery rate control, stratified by encoding and length bucket: short tokens are mostly
identifiers and give the tests little power, so they need a different threshold from long ones.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.llm import randomness
from dayledger.llm.frames import select_id_and_text, store
from dayledger.llm.spans import (
    SPANS_DDL,
    SPANS_TYPE,
    Span,
    mask_documents,
    drop_contained_spans,
    scan_texts,
)

# Maps each kind to its regex and the minimum length of the "value" capture group.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"(?P<value>[A-Za-z0-9+/_.=-]+)",
            re.ASCII | re.IGNORECASE,
        ),
        8,
    ),
    "access": (re.compile(r"(?P<value>AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"(?P<value>[0-9a-f]{32,})"), 32),
}
RANDOM_KIND = "random"
KINDS = (*PATTERNS, RANDOM_KIND)
FALSE_DISCOVERY_RATE = 0.05

_TOKEN = re.compile(r"([A-Za-z0-9+/_-]{20,})={0,2}")
_SUBTOKEN = re.compile(r"([A-Za-z0-9]{20,})")
_STRUCTURED_P_VALUE_THRESHOLD = 1e-3
_PREFILTER_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA|[A-Za-z0-9+/_-]{20}"""


class _Candidate(NamedTuple):
    start: int
    end: int
    p_value: float
    stratum: str
    level: int
    token: bytes


_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        zip(
            _Candidate._fields,
            (
                pa.int64(),
                pa.int64(),
                pa.float64(),
                pa.string(),
                pa.int64(),
                pa.binary(),
            ),
        )
    )
)
_SCAN_RESULT_DDL = f"""doc_id long, matches {SPANS_DDL}, candidates array<struct<
    start: long, end: long, p_value: double, stratum: string, level: long, token: binary>>"""


def _evaluate_token(match: re.Match) -> _Candidate | None:
    """Test a token for randomness. Return None for numbers, plain words and mixed alphabets."""
    token = match[1]
    encoding = randomness.infer_encoding(token)
    num_classes = sum(
        bool(re.search(pattern, token[1:])) for pattern in ("[0-9]", "[A-Z]", "[a-z]")
    )
    if encoding is None or num_classes < 2:
        return None
    name, alphabet = encoding
    p_value = randomness.combined_p_value(token, alphabet)
    stratum = f"{name}/{int(2 * math.log2(len(token)))}"
    digest = xxhash.xxh3_64_digest(token.encode())
    return _Candidate(
        *match.span(), p_value, stratum, randomness.p_value_to_level(p_value), digest
    )


def _find_candidates(text: str) -> Iterator[_Candidate]:
    """Yield long tokens, replacing obvious non-keys such as paths with any long subtokens."""
    for match in _TOKEN.finditer(text):
        candidate, subtokens = _evaluate_token(match), []
        if not match[1].isalnum() and (
            candidate is None or candidate.p_value < _STRUCTURED_P_VALUE_THRESHOLD
        ):
            subtokens = list(
                filter(
                    None, map(_evaluate_token, _SUBTOKEN.finditer(text, *match.span()))
                )
            )
        yield from subtokens or filter(None, [candidate])


def _scan(text: str) -> tuple[list[Span], list[_Candidate]]:
    matches = [
        Span(kind, *match.span(), 1.0)
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match["value"]) >= min_length
    ]
    return matches, drop_contained_spans(_find_candidates(text), matches)


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = scan_texts(batch["text"], _PREFILTER_PATTERN, _scan, ([], []))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "matches": pa.array([matches for matches, _ in results], SPANS_TYPE),
                "candidates": pa.array(
                    [tokens for _, tokens in results], _CANDIDATES_TYPE
                ),
            }
        )


def _compute_rejection_levels(scanned: DataFrame, rate: float) -> dict[str, int]:
    """Return, per stratum, the lowest level at which a token is classified as structured.

    Tokens are deduplicated first. Only a histogram is collected to the driver, with at most one row
    per encoding, length bucket and level.
    """
    tokens = (
        scanned.select(F.inline("candidates"))
        .select("stratum", "level", "token")
        .distinct()
    )
    histograms = defaultdict(dict)
    for stratum, level, count in tokens.groupBy("stratum", "level").count().collect():
        histograms[stratum][level] = count
    return {
        name: randomness.rejection_level(bins, rate)
        for name, bins in histograms.items()
    }


def _sort_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        rank = F.array_position(F.lit(list(KINDS)), span.kind)
        return F.struct(span.start, rank, span.alias("it"))

    return F.sort_array(F.transform(spans, with_sort_key))["it"]


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Scan each row of ``docs`` (``doc_id``, ``text``) for secrets.

    Returns ``doc_id``, ``spans`` (kind, start, end, score; sorted by start, then in ``KINDS``
    order) and ``n_tested``, the number of tokens outside pattern matches that were tested.
    The score is 1 for a pattern match and the p-value for a random token. Among the tokens rejected
    as structured, the expected fraction of truly random ones is at most about ``rate``.

    A null or empty text has no spans. Long texts are not truncated. Ids are passed through, so null
    ids are preserved and duplicate rows each get a result. Other columns are ignored, and empty
    input gives empty output.
    """
    scanned = store(
        select_id_and_text(docs).mapInArrow(_scan_batches, _SCAN_RESULT_DDL),
        "secret-scan",
    ).rows
    levels = _compute_rejection_levels(scanned, rate)
    thresholds = F.create_map(
        *(F.lit(part) for item in levels.items() for part in item)
    )
    thresholds = thresholds.cast("map<string, int>")
    random_tokens = F.filter(
        "candidates", lambda token: token.level < thresholds[token.stratum]
    )
    random_spans = F.transform(
        random_tokens,
        lambda token: F.struct(
            F.lit(RANDOM_KIND), token.start, token.end, token.p_value
        ),
    )
    return scanned.select(
        "doc_id",
        _sort_spans(F.concat("matches", random_spans.cast(SPANS_DDL))).alias("spans"),
        F.size("candidates").cast("long").alias("n_tested"),
    )


def redact_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Mask the ``find_secrets`` spans in ``text``, preserving all rows and columns of ``docs``."""
    levels = _compute_rejection_levels(
        select_id_and_text(docs).mapInArrow(_scan_batches, _SCAN_RESULT_DDL), rate
    )

    def find_secret_spans(text: str) -> list[Span]:
        matches, candidates = _scan(text)
        random_tokens = (
            token for token in candidates if token.level < levels[token.stratum]
        )
        return matches + [
            Span(RANDOM_KIND, token.start, token.end, token.p_value)
            for token in random_tokens
        ]

    return mask_documents(docs, _PREFILTER_PATTERN, find_secret_spans)
