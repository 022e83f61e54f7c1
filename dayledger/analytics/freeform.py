"""Parse free-form dates and times that do not match the fixed ingestion formats.

The output lists proposed values with the rule that produced each; stored data is not modified.
Relative dates such as "yesterday" are not resolved, as records are uploaded long after entry.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.execution import materialize
from dayledger.functions.text import clean, trim_whitespace
from dayledger.functions.times import at_minute, parse_day, parse_either_clock
from dayledger.operators.columns import with_columns_once
from dayledger.operators.joins import salted_left_join
from dayledger.operators.screening import with_split_timestamp
from dayledger.operators.silver import stage
from dayledger.schemas import BRONZE, LOGS

# Patterns for full or abbreviated month names, in calendar order.
_MONTHS = (
    "jan(?:uary)?",
    "feb(?:ruary)?",
    "mar(?:ch)?",
    "apr(?:il)?",
    "may",
    "june?",
    "july?",
    "aug(?:ust)?",
    "sep(?:t|tember)?",
    "oct(?:ober)?",
    "nov(?:ember)?",
    "dec(?:ember)?",
)
_MONTH = f"(?:{'|'.join(_MONTHS)})"

# Weekday names, ordinal suffixes, stop words and commas, which are not needed to parse a date.
_FILLER = (
    r"\b(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?\b\.?"
    r"|(?<=\d)(?:st|nd|rd|th)\b|\b(?:at|of|on|the)\b|,"
)

_SECONDS = r"(?::[0-5]\d(?:\.\d++)?)?"
_ZONE = r"(?: ?(?:z|utc|gmt|[+-]\d\d:?\d\d))?"
_CLOCK_12 = rf"(\d\d?)(?:[:.](\d\d?){_SECONDS})? ?([ap])\.? ?m\.?"
_CLOCK_24 = rf"(\d\d?)[:.h](\d\d){_SECONDS}"
_CLOCK_AT_END = rf"(?: |(?<=\d)t)((?:{_CLOCK_12}|{_CLOCK_24}|noon|midnight){_ZONE})\z"

# Epoch for spreadsheet serial dates. The range covers the years 1969 to 2068.
_SERIAL_ORIGIN = "1899-12-30"
_SERIAL_RANGE = (25204, 61728)

_SEPARATOR = r"[ ./-]*+"
_YEAR = r"(\d{4}|\d\d)"
_NUMERIC_DATE = rf"(\d\d?)[ ./-]++(\d\d?)[ ./-]++{_YEAR}"


def find_unparsed_timestamps(caffeine_log: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return caffeine records and Bronze events whose date or time is present but unparseable."""
    cleaned = caffeine_log.withColumn("timestamp_raw", clean(F.col("timestamp_raw")))
    from_log = (
        with_split_timestamp(cleaned, F.col("timestamp_raw"))
        .transform(
            with_columns_once,
            unread=F.expr("split_date IS NULL AND timestamp_raw != ''"),
        )
        .where("unread")
        .select(
            F.lit(LOGS["caffeine"].name).alias("origin"),
            "person_id",
            F.concat_ws(":", "file_id", "line_no").alias("record_key"),
            F.col("timestamp_raw").alias("date_raw"),
            F.lit("").alias("time_raw"),
        )
    )
    from_bronze = (
        stage(bronze)
        .where(
            F.col("day").isNull()
            | (F.col("ts").isNull() & (trim_whitespace("time_raw") != ""))
        )
        .withColumns({"origin": F.lit(BRONZE.name), "record_key": F.col("event_id")})
        .select(from_log.columns)
    )
    return from_log.unionByName(from_bronze).distinct()


def _normalize_text(column: str) -> Column:
    without_filler = F.regexp_replace(F.lower(column), _FILLER, " ")
    return F.trim(F.regexp_replace(without_filler, r"(?U)\s+", " "))


def _rewrite(text: Column, pattern: str, replacement: Column | str) -> Column:
    """Apply the replacement if the text fully matches the pattern; otherwise return null."""
    anchored = F.lit(rf"\A{pattern}\z")
    return F.when(
        F.rlike(text, anchored), F.regexp_replace(text, anchored, replacement)
    )


def _first_non_null_candidate(candidates: dict[str, Column]) -> Column:
    """Return the first non-null candidate as a struct of ``rule`` and ``value``."""
    return F.coalesce(
        *(
            F.when(
                value.isNotNull(),
                F.struct(F.lit(rule).alias("rule"), value.alias("value")),
            )
            for rule, value in candidates.items()
        )
    )


def _normalize_time_by_rule(text: Column) -> dict[str, Column]:
    """Map each rule to an expression that normalizes a time of day to an ingestion format."""
    return {
        "hour_only": _rewrite(text, rf"(\d\d?) ?([ap])\.? ?m\.?{_ZONE}", "$1:00 $2m"),
        "12_hour": _rewrite(text, _CLOCK_12 + _ZONE, "$1:$2 $3m"),
        "24_hour": _rewrite(text, _CLOCK_24 + _ZONE, "$1:$2"),
        "word": F.when(text == "noon", "12:00").when(text == "midnight", "0:00"),
    }


def _normalize_date_by_rule(text: Column) -> dict[str, Column]:
    """Map each rule to an expression that normalizes an unambiguous date to an ingestion format."""
    abbreviations = F.lit([month[:3] for month in _MONTHS])
    month = F.array_position(abbreviations, F.regexp_extract(text, "[a-z]{3}", 0))

    def rewrite_month_name(pattern: str, day_and_year: str) -> Column:
        return _rewrite(
            text, pattern, F.concat(month.cast("string"), F.lit(day_and_year))
        )

    serial = _rewrite(text, r"(\d{5})(?:\.0+)?", "$1").cast("int")
    serial_day = F.date_add(F.lit(_SERIAL_ORIGIN).cast("date"), serial)
    return {
        "fixed": F.when(parse_day(text).isNotNull(), text),
        "year_first": _rewrite(
            text, r"(\d{4})[ ./-]++(\d\d?)[ ./-]++(\d\d?)\.?", "$1-$2-$3"
        ),
        "compact": _rewrite(text, r"((?:19|20)\d\d)(\d\d)(\d\d)", "$1-$2-$3"),
        "month_name": F.coalesce(
            rewrite_month_name(
                rf"{_MONTH}{_SEPARATOR}(\d\d?)[ ./-]++{_YEAR}", "/$1/$2"
            ),
            rewrite_month_name(
                rf"(\d\d?){_SEPARATOR}{_MONTH}{_SEPARATOR}{_YEAR}", "/$1/$2"
            ),
            rewrite_month_name(
                rf"(\d{{4}}){_SEPARATOR}{_MONTH}{_SEPARATOR}(\d\d?)", "/$2/$1"
            ),
        ),
        "spreadsheet_serial": F.when(
            serial.between(*_SERIAL_RANGE), serial_day.cast("string")
        ),
    }


def _with_first_match(
    rows: DataFrame, name: str, spellings: dict[str, Column]
) -> DataFrame:
    """Add the first non-null candidate as ``name``. Each is evaluated once, in a separate step."""
    candidates = with_columns_once(
        rows, **{f"as_{rule}": text for rule, text in spellings.items()}
    )
    return candidates.withColumn(
        name,
        _first_non_null_candidate({rule: F.col(f"as_{rule}") for rule in spellings}),
    )


def _parse_candidates(unread: DataFrame) -> DataFrame:
    """Add the parsed time, the date if unambiguous, and day-first and month-first candidates."""
    normalized = F.col("written")
    date_text = F.col("date_text")
    time_cell = F.nullif(_normalize_text("time_raw"), F.lit(""))
    return (
        with_columns_once(unread, written=_normalize_text("date_raw"))
        .transform(
            with_columns_once,
            date_text=F.regexp_replace(normalized, _CLOCK_AT_END, ""),
            clock_text=F.coalesce(
                time_cell, F.regexp_extract(normalized, _CLOCK_AT_END, 1)
            ),
        )
        .transform(_with_first_match, "date", _normalize_date_by_rule(date_text))
        .transform(
            _with_first_match, "time", _normalize_time_by_rule(F.col("clock_text"))
        )
        .transform(
            with_columns_once,
            day_first=_rewrite(date_text, _NUMERIC_DATE, "$2/$1/$3"),
            month_first=_rewrite(date_text, _NUMERIC_DATE, "$1/$2/$3"),
            minute=parse_either_clock(F.col("time.value")),
        )
        .select(
            *unread.columns,
            "date",
            "time",
            "minute",
            parse_day(F.col("date.value")).alias("certain"),
            parse_day(F.col("day_first")).alias("day_first"),
            parse_day(F.col("month_first")).alias("month_first"),
            F.regexp_extract(date_text, "[ ./-]", 0).alias("separator"),
        )
    )


def recover_timestamps(unread: DataFrame) -> DataFrame:
    """Propose a ``day`` and ``ts`` for each unparsed record, or nulls if it is unrecoverable.

    A date such as ``03.04.2025`` is flagged as ``ambiguous``. Its day/month order is inferred from
    the same person's unambiguous dates with the same separator. If there are none, dots default to
    day-first and other separators to month-first.
    """
    candidates = materialize(_parse_candidates(unread), "timestamp-candidates")
    order_stats = candidates.groupBy("person_id", "separator").agg(
        (F.count("day_first") - F.count("month_first")).alias("day_first_lead")
    )
    prefers_day_first = F.expr(
        "month_first IS NULL OR day_first_lead > 0 OR (day_first_lead = 0 AND separator = '.')"
    )
    inferred_date = _first_non_null_candidate(
        {
            "day_first": F.when(prefers_day_first, F.col("day_first")),
            "month_first": F.col("month_first"),
        }
    )
    return (
        salted_left_join(
            candidates, order_stats, ["person_id", "separator"], spread_by="record_key"
        )
        .withColumn("by_order", inferred_date)
        .withColumn("day", F.coalesce("certain", "by_order.value"))
        .withColumn("ts", at_minute(F.col("day"), F.col("minute")))
        .selectExpr(
            *unread.columns,
            "day",
            "ts",
            "if(certain IS NULL, by_order.rule, date.rule) AS date_rule",
            "if(ts IS NULL, NULL, time.rule) AS time_rule",
            "certain IS NULL AND (day_first != month_first) IS TRUE AS ambiguous",
        )
    )
