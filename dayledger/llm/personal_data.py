"""Personal data (PII) detection using regex matching, validation and context-based scoring.

Email addresses, IPv4 addresses, card numbers and international phone numbers are always reported
once validated. Other kinds are reported if their score reaches a threshold; formats prone to false
positives need a supporting keyword nearby to reach it. All patterns run in linear time.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from dayledger.llm import checksums
from dayledger.llm.frames import select_id_and_text
from dayledger.llm.spans import (
    SPANS_DDL,
    SPANS_TYPE,
    Span,
    mask_documents,
    drop_contained_spans,
    scan_texts,
)

THRESHOLD = 0.5

_CONTEXT_BEFORE, _CONTEXT_AFTER = 60, 30
_CONTEXT_WEIGHT = 0.35
_NEGATIVE_CUES = "build example invoice isbn order serial sku ticket tracking version"
_PREFILTER_PATTERN = "[0-9@]|:[A-Fa-f]*:"


@dataclass(frozen=True)
class Recognizer:
    """A detector for one kind of personal data. Validated matches have a base score of ``prior``.

    If the pattern starts with a repeated character class, set ``run`` to that class. The search
    then skips start positions inside such a run, which would only fail again. If ``shortens`` is
    set, a match that fails validation is retried without its last space-separated group.
    """

    kind: str
    pattern: str
    confirm: Callable[[str], bool]
    prior: float
    cues: str
    run: str = ""
    shortens: bool = False

    def proposals(self, text: str) -> Iterator[re.Match]:
        """Yield the leftmost non-overlapping matches."""
        match_regex = re.compile(self.pattern, re.ASCII)
        search_regex = (
            re.compile(f"(?<!{self.run}){self.pattern}", re.ASCII)
            if self.run
            else match_regex
        )
        position = 0
        while match := match_regex.match(text, position) or search_regex.search(
            text, position
        ):
            yield match
            position = match.end()

    def score(self, text: str, start: int, end: int) -> float:
        before = text[max(start - _CONTEXT_BEFORE, 0) : start]
        after = text[end : end + _CONTEXT_AFTER]
        context_words = set(re.findall(r"[^\W\d_]+", f"{before} {after}".lower()))
        adjustment = context_words.isdisjoint(
            _NEGATIVE_CUES.split()
        ) - context_words.isdisjoint(self.cues.split())
        return round(min(max(self.prior + adjustment * _CONTEXT_WEIGHT, 0.0), 1.0), 2)

    def spans(self, text: str) -> Iterator[Span]:
        for match in self.proposals(text):
            value = match[0]
            while value and not self.confirm(value):
                value = value.rpartition(" ")[0] if self.shortens else ""
            if value:
                start = match.start()
                end = match.start() + len(value)
                yield Span(self.kind, start, end, self.score(text, start, end))


_ADDRESS_CUES = "address adresse client dirección host ip ipv server"
_CARD_CUES = "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
_PHONE_CUES = (
    "call cell fax handy mobile móvil phone tel telefon telephone teléfono téléphone"
)

ALWAYS_REPORTED = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+",
        confirm=bool,
        prior=0.85,
        cues="contact correo courriel email kontakt mail write",
        run="[A-Za-z0-9._%+-]",
    ),
    Recognizer(
        "ip",
        r"[0-9]++(?:\.[0-9]++){3}",
        checksums.is_ipv4,
        0.6,
        _ADDRESS_CUES,
        run="[0-9]",
    ),
    Recognizer("card", r"[0-9](?:[\x20-]?[0-9])+", checksums.is_card, 0.65, _CARD_CUES),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        checksums.is_international_phone,
        0.65,
        _PHONE_CUES,
    ),
)
REPORTED_BY_SCORE = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        confirm=checksums.is_iban,
        prior=0.85,
        cues="account bank compte cuenta iban konto transfer",
        shortens=True,
    ),
    Recognizer(
        "pan",  # a card number adjacent to other digits, such as its expiry date
        r"\b[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b",
        confirm=checksums.is_card,
        prior=0.4,
        cues=_CARD_CUES,
    ),
    Recognizer(
        "routing", r"\b[0-9]{9}\b", checksums.is_routing_number, 0.2, "aba routing wire"
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        confirm=checksums.is_social_security_number,
        prior=0.4,
        cues="security social ssn taxpayer",
    ),
    Recognizer(
        "tel",  # a phone number without a country code
        r"(?:\([2-9][0-9]{2}\) ?|\b[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}\b"
        r"|\b0[1-9](?:[ ./-]?[0-9]){7,11}\b",
        confirm=bool,
        prior=0.3,
        cues=_PHONE_CUES,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}\b",
        confirm=checksums.is_ipv6,
        prior=0.6,
        cues=_ADDRESS_CUES,
    ),
)


def scan(text: str, threshold: float = THRESHOLD) -> list[Span]:
    """Return the personal data spans in ``text``, in recognizer order and then by start offset."""
    always_reported = [
        span for recognizer in ALWAYS_REPORTED for span in recognizer.spans(text)
    ]
    candidates = (
        span for recognizer in REPORTED_BY_SCORE for span in recognizer.spans(text)
    )
    return always_reported + drop_contained_spans(
        (span for span in candidates if span.score >= threshold), always_reported
    )


def find_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Scan each row of ``docs`` (``doc_id``, ``text``) in a single pass, without a shuffle.

    Returns ``doc_id`` and ``spans`` (kind, start, end, score), in the same order as ``scan``. Spans
    of different kinds may overlap.

    Null or empty texts have no spans. Long texts are not truncated. Ids are passed through, so null
    ids are kept and duplicate rows each get a result. Other columns are ignored, and empty input
    gives an empty result.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = scan_texts(
                batch["text"],
                _PREFILTER_PATTERN,
                partial(scan, threshold=threshold),
                [],
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "spans": pa.array(spans, SPANS_TYPE)}
            )

    return select_id_and_text(docs).mapInArrow(
        scan_batches, f"doc_id long, spans {SPANS_DDL}"
    )


def redact_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Replace each personal data span in ``text`` with ``<KIND>``, keeping all rows and columns."""
    return mask_documents(docs, _PREFILTER_PATTERN, partial(scan, threshold=threshold))
