"""Utilities for text spans found by a scan. Offsets are in code points; ends are exclusive."""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.llm.frames import text_for_python, with_text

T = TypeVar("T")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


SPANS_DDL = "array<struct<kind: string, start: long, end: long, score: double>>"
SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


def scan_texts(
    texts: pa.Array, prefilter: str, scan: Callable[[str], T], default: T
) -> list[T]:
    """Apply ``scan`` to texts that match the ``prefilter`` regex; use ``default`` for the rest.

    The prefilter must match every text in which the scan could find something. Arrow evaluates it
    in linear time, so most texts are never converted to Python objects.
    """
    results = [default] * len(texts)
    for i in np.flatnonzero(
        pc.match_substring_regex(texts, prefilter).fill_null(False)
    ):
        results[i] = scan(texts[i].as_py())
    return results


def drop_contained_spans(candidates: Iterable[T], existing: Sequence[Span]) -> list[T]:
    """Return the candidate spans that are not fully contained in an existing span."""
    intervals = sorted((span.start, span.end) for span in existing)
    starts = [start for start, _ in intervals]
    max_ends = [0, *accumulate((end for _, end in intervals), max)]
    return [
        span
        for span in candidates
        if max_ends[bisect_right(starts, span.start)] < span.end
    ]


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with ``<KIND>``. Overlapping spans share the first one's placeholder."""
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= offset:
            parts += text[offset : span.start], f"<{span.kind.upper()}>"
        offset = max(offset, span.end)
    return "".join(parts) + text[offset:]


def mask_documents(
    docs: DataFrame, prefilter: str, scan: Callable[[str], list[Span]]
) -> DataFrame:
    """Mask every span that ``scan`` finds in the ``text`` column. Nulls are preserved."""

    @F.arrow_udf("string")
    def mask_texts(texts: pa.Array) -> pa.Array:
        masked = scan_texts(
            texts, prefilter, lambda text: mask_spans(text, scan(text)), None
        )
        return pc.coalesce(pa.array(masked, texts.type), texts)

    return with_text(docs, mask_texts(text_for_python(docs)))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")
