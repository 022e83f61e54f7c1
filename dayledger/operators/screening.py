"""Clean and validate incoming records, then split them into accepted and quarantined rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.functions.text import (
    blank_if_missing,
    clean,
    event_hash,
    folded,
    trim_whitespace,
)
from dayledger.functions.times import timestamp_at_minute, parse_day, parse_either_clock
from dayledger.operators.columns import with_columns_once
from dayledger.operators.free_form import with_free_form_timestamp
from dayledger.rules import Spellings
from dayledger.schemas import CELLS, QUARANTINE
from dayledger.sources.layouts import UNIFIED

MISSING_TYPE_OR_DATE = "Missing type or date"

# Capture groups: date, hours and minutes, AM/PM. Seconds and UTC offsets are matched and dropped.
_TIMESTAMP = (
    r"\A([\d/-]++)"
    r"(?:[ T](\d\d?:\d\d)(?::[0-5]\d(?:\.\d++)?)?( [AaPp][Mm])?(?:Z|[+-]\d\d:\d\d)?)?\z"
)


def with_split_timestamp(rows: DataFrame, timestamp: Column) -> DataFrame:
    """Split cleaned text into ``split_date`` (``2025-09-04``) and ``split_time`` (``06:05 PM``).

    Both are null unless the text is a valid date, optionally followed by a valid time. Date-only
    values default to midnight. UTC offsets are dropped, not applied, to preserve wall-clock time.
    """
    timestamp_text = F.col("stamp")
    time_text = F.col("stamp_clock")
    day = F.col("stamp_day")
    minute = F.col("stamp_minute")
    return (
        rows.withColumn("stamp", timestamp)
        .withColumn("stamp_clock", F.regexp_replace(timestamp_text, _TIMESTAMP, "$2$3"))
        .withColumns(
            {
                "stamp_day": parse_day(F.regexp_extract(timestamp_text, _TIMESTAMP, 1)),
                "stamp_minute": F.when(time_text == "", 0).otherwise(
                    parse_either_clock(time_text)
                ),
            }
        )
        .withColumns(
            {
                "split_date": F.when(minute.isNotNull(), day.cast("string")),
                "split_time": F.when(day.isNotNull(), timestamp_at_minute(minute)),
            }
        )
        .drop("stamp", "stamp_clock", "stamp_day", "stamp_minute")
    )


def _split_free_form_timestamp(rows: DataFrame, timestamp: Column) -> DataFrame:
    """Split a free-form timestamp into ``split_date`` and ``split_time``."""
    minute = F.when(F.col("free_day").isNotNull(), F.coalesce("free_minute", F.lit(0)))
    return with_free_form_timestamp(rows, timestamp).select(
        *rows.columns,
        F.col("free_day").cast("string").alias("split_date"),
        timestamp_at_minute(minute).alias("split_time"),
    )


def split_caffeine_timestamps(caffeine_log: DataFrame) -> DataFrame:
    """Split each record's timestamp into its stored date and time, and add a ``parsed`` flag."""
    records = caffeine_log.select(
        "file_id", "line_no", "person_id", "timestamp_raw"
    ).distinct()
    cleaned_df = records.withColumn("timestamp_raw", clean(F.col("timestamp_raw")))
    return with_split_timestamp(cleaned_df, F.col("timestamp_raw")).selectExpr(
        "file_id",
        "line_no",
        "person_id",
        "coalesce(split_date, timestamp_raw) AS date_raw",
        "coalesce(split_time, '') AS time_raw",
        "split_date IS NOT NULL AS parsed",
    )


def validate_deliveries(
    deliveries: DataFrame, formats: Spellings = Spellings.FIXED
) -> DataFrame:
    """Clean the fields of incoming rows, batch or streaming, and validate each row.

    Rejected files and records get a ``reason``; accepted records get an ``event_id``. Rows are
    rejected only for a ``defect`` or a blank type or date. Unknown types and unparseable values are
    stored as text so that they can be reprocessed when the rules improve. Rejected records in the
    unified layout also keep their raw fields in ``as_typed``, preserving whitespace and case.
    """
    is_blank = (trim_whitespace("type") == "") | (trim_whitespace("date_raw") == "")
    reason = F.coalesce(
        "defect", F.when(F.col("is_record") & is_blank, MISSING_TYPE_OR_DATE)
    )
    should_keep_raw = F.expr(f"reason IS NOT NULL AND layout = '{UNIFIED}'")
    cleaned_df = (
        deliveries.withColumns(
            {field: blank_if_missing(F.col(field)) for field in CELLS}
        )
        .transform(with_columns_once, reason=reason)
        .withColumn("as_typed", F.when(should_keep_raw, F.struct(*CELLS)))
        .withColumns(
            {field: trim_whitespace(field) for field in CELLS}
            | {"type": folded("type")}
        )
    )
    split_timestamp = (
        _split_free_form_timestamp
        if formats is Spellings.FREE_FORM
        else with_split_timestamp
    )
    return (
        split_timestamp(cleaned_df, F.expr("if(layout = 'caffeine', date_raw, NULL)"))
        .withColumns(
            {
                "date_raw": F.coalesce("split_date", "date_raw"),
                "time_raw": F.coalesce("split_time", "time_raw"),
            }
        )
        .withColumn("event_id", F.when(_is_accepted(), event_hash()))
        .drop("defect", "split_date", "split_time")
    )


def _is_accepted() -> Column:
    return F.expr("is_record AND reason IS NULL")


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the records that passed validation, including duplicates."""
    return validated_df.where(_is_accepted())


def build_quarantine_rows(validated_df: DataFrame) -> DataFrame:
    """Build one quarantine row per rejected record or file. Record fields are null for files."""
    return validated_df.where("reason IS NOT NULL").selectExpr(
        *(column for column in QUARANTINE.columns if column not in CELLS),
        *(
            f"if(is_record, coalesce(as_typed.{field}, {field}), NULL) AS {field}"
            for field in CELLS
        ),
    )
