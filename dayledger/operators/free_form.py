"""Parse free-form dates and times: month names, weekdays, dots, hour-only times and time zones.

Parsing ignores case and extra whitespace. Ambiguous dates are parsed as month first.
Seconds and time zones are dropped, with no time zone conversion.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.functions.text import folded
from dayledger.functions.times import parse_day
from dayledger.operators.columns import with_columns_once

# English month and weekday names.
_MONTHS = (
    "january february march april may june july august september october november december"
).split()
_WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()

_SHORT_MONTHS = [name[:3] for name in _MONTHS]
_WEEKDAY = "|".join([*_WEEKDAYS, *(name[:3] for name in _WEEKDAYS)])
_MONTH = rf"(?:{'|'.join(_MONTHS)}|(?:sept|{'|'.join(_SHORT_MONTHS)})\.?)"
_DAY = r"\d\d?(?:st|nd|rd|th)?"
_SEPARATOR = r"(?:,? |-)"
_DATE = "|".join(
    [
        *(rf"\d{{4}}[{sep}]\d\d?[{sep}]\d\d?" for sep in "-/."),
        r"\d{8}",
        *(rf"\d\d?[{sep}]\d\d?[{sep}](?:\d\d){{1,2}}" for sep in "-/."),
        rf"(?:{_MONTH}{_SEPARATOR}{_DAY}|{_DAY}{_SEPARATOR}{_MONTH}){_SEPARATOR}\d{{4}}",
    ]
)

# Capture groups: date, optional trailing time text.
_TIMESTAMP = rf"\A(?:(?:{_WEEKDAY}),? )?({_DATE})(?:(?:t|,? | at )(\d.*))?\z"

# Capture groups: hour, minute, AM/PM.
_TIME = (
    r"\A(\d\d?)(?::([0-5]?\d)(?::[0-5]\d(?:\.\d++)?)?)?(?: ?([ap](?:m|\.m\.)))?"
    r"(?: ?(?:z|utc|gmt|[+-]\d\d:?\d\d))?\z"
)


def _normalize_text(text: Column) -> Column:
    return F.regexp_replace(folded(text), r"\p{IsWhite_Space}++", " ")


def with_free_form_time(rows: DataFrame, text: Column) -> DataFrame:
    """Add ``free_minute``: minutes since midnight, or null if the text is not a valid time."""
    hour, minute, am_pm = (
        F.regexp_extract("free_time", _TIME, group) for group in (1, 2, 3)
    )
    parts_df = with_columns_once(
        rows.withColumn("free_time", _normalize_text(text)),
        free_hour=hour.try_cast("int"),
        free_minute=minute.try_cast("int"),
        free_half=am_pm,
    )
    minute_of_day = F.expr(
        """CASE WHEN free_half = '' THEN if(free_hour < 24, free_hour * 60 + free_minute, NULL)
                WHEN free_hour BETWEEN 1 AND 12 THEN free_hour % 12 * 60
                    + if(free_half LIKE 'p%', 720, 0) + coalesce(free_minute, 0) END"""
    )
    parsed_df = parts_df.withColumn("free_minute", minute_of_day)
    return parsed_df.drop("free_time", "free_hour", "free_half")


def _month_day_year() -> Column:
    """Build a month/day/year string from ``free_numbers`` and ``free_month``."""
    first, second, third = (F.get("free_numbers", index) for index in range(3))
    ordered_parts = (
        F.when(
            F.col("free_month") > 0,
            F.array(F.col("free_month").cast("string"), first, second),
        )
        .when(F.length(first) == 4, F.array(second, third, first))
        .when(first.cast("int") > 12, F.array(second, first, third))
        .otherwise(F.col("free_numbers"))
    )
    return F.array_join(ordered_parts, "/")


def with_free_form_timestamp(rows: DataFrame, text: Column) -> DataFrame:
    """Parse ``text`` into ``free_day`` and ``free_minute`` (null for date-only input).

    Both are null if the text is not a timestamp, or if its date or time is invalid.
    """
    delimited_date = F.regexp_replace(
        "free_date", r"\A(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3"
    )
    month_name = F.regexp_extract("free_date", "[a-z]{3}", 0)
    return (
        with_columns_once(
            rows.withColumn("free_text", _normalize_text(text)),
            free_date=F.regexp_extract("free_text", _TIMESTAMP, 1),
            free_rest=F.regexp_extract("free_text", _TIMESTAMP, 2),
        )
        .transform(
            with_columns_once,
            free_numbers=F.regexp_extract_all(delimited_date, F.lit(r"\d+"), 0),
            free_month=F.array_position(F.lit(_SHORT_MONTHS), month_name),
        )
        .transform(with_columns_once, free_date=_month_day_year())
        .transform(with_free_form_time, F.col("free_rest"))
        .transform(with_columns_once, free_day=parse_day(F.col("free_date")))
        .withColumns(
            {
                "free_day": F.expr(
                    "if(free_rest = '' OR free_minute IS NOT NULL, free_day, NULL)"
                ),
                "free_minute": F.expr("if(free_day IS NULL, NULL, free_minute)"),
            }
        )
        .drop("free_text", "free_date", "free_rest", "free_numbers", "free_month")
    )
