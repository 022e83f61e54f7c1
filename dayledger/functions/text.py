"""Column expressions for normalizing raw text and generating event ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dayledger.schemas import CELLS

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that spreadsheets and export tools write for missing values.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "null",
    "NULL",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def trim_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def full_match_pattern(pattern: str) -> str:
    """Build an anchored regex capturing ``pattern`` as group 1, allowing surrounding whitespace."""
    return rf"\A\p{{IsWhite_Space}}*+({pattern})\p{{IsWhite_Space}}*+\z"


def folded(text: Column | str) -> Column:
    """Trim and lowercase text to normalize types, labels and header names for comparison."""
    return F.lower(trim_whitespace(text))


def blank_if_missing(cell: Column) -> Column:
    """Replace nulls and missing-value markers with ``''``. Padded markers are left unchanged."""
    return F.when(~cell.isin(*MISSING_MARKERS), cell).otherwise("")


def clean(cell: Column) -> Column:
    """Normalize a raw cell: blank if missing, otherwise trimmed. Not idempotent, so apply once."""
    return trim_whitespace(blank_if_missing(cell))


def event_text() -> Column:
    """Concatenate the seven cleaned cells with ``|``, without escaping."""
    return F.concat_ws("|", *CELLS)


def event_hash() -> Column:
    """Compute a deterministic event id as the SHA-256 hash of the event text."""
    return F.sha2(event_text(), 256)


def distinct_words(text: Column | str) -> Column:
    """Tokenize text into distinct lowercase words (sequences of Unicode letters)."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0))
