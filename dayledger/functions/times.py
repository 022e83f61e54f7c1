"""Column expressions for parsing dates and times.

All times are wall-clock times. No expression depends on the session time zone, so times that fall
in a daylight saving gap are preserved as written.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dayledger.functions.text import full_match_pattern

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_YEAR = r"(?!0000)\d{4}"
_ISO_DAY = rf"{_YEAR}-\d\d?-\d\d?"
_ANY_DAY = full_match_pattern(rf"{_ISO_DAY}|\d\d?/\d\d?/(?:{_YEAR}|\d\d)")
_CLOCK_12 = r"(?:0?[1-9]|1[0-2]):[0-5]?\d ++[AaPp][Mm]"
_CLOCK_24 = r"(?:[01]?\d|2[0-3]):[0-5]\d"


def parse_day(text: Column) -> Column:
    """Parse a ``YYYY-M-D``, ``M/D/YY`` or ``M/D/YYYY`` date; return null if unsupported or invalid.

    Two-digit years 69 to 99 map to 19xx, and 00 to 68 map to 20xx.
    """
    normalized = F.regexp_extract(text, _ANY_DAY, 1)
    normalized = F.regexp_replace(normalized, r"/(69|[7-9]\d)\z", "/19$1")
    normalized = F.regexp_replace(normalized, r"/(\d\d)\z", "/20$1")
    normalized = F.regexp_replace(normalized, r"\A(\d+)/(\d+)/(\d+)\z", "$3-$1-$2")
    return F.try_to_date(
        F.when(text.rlike(rf"\A{_ISO_DAY}\z"), text).otherwise(normalized)
    )


def _parse_clock(text: Column, pattern: str) -> Column:
    hour = F.regexp_extract(text, r"\d+", 0).try_cast("int")
    minute = F.regexp_extract(text, r":(\d+)", 1).try_cast("int")
    hour_of_day = (
        F.when(text.contains("A") | text.contains("a"), hour % 12)
        .when(text.contains("P") | text.contains("p"), hour % 12 + 12)
        .otherwise(hour)
    )
    return F.when(text.rlike(full_match_pattern(pattern)), hour_of_day * 60 + minute)


def parse_12_hour_clock(text: Column) -> Column:
    """Parse a time such as ``6:30 pm`` into minutes since midnight, or return null."""
    return _parse_clock(text, _CLOCK_12)


def parse_either_clock(text: Column) -> Column:
    """Parse a time such as ``6:30 pm`` or ``18:30`` into minutes since midnight, or return null."""
    return _parse_clock(text, f"{_CLOCK_12}|{_CLOCK_24}")


def timestamp_at_minute(minute: Column) -> Column:
    """Format minutes since midnight as a string such as ``06:05 PM``, preserving nulls."""
    hour = (F.floor(minute / 60) + 11) % 12 + 1
    return F.concat(
        F.lpad(hour.cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad((minute % 60).cast("string"), 2, "0"),
        F.when(minute < 720, " AM").otherwise(" PM"),
    )


def at_minute(day: Column, minute: Column) -> Column:
    """Return the timestamp ``minute`` minutes into ``day``, or null if either is null."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(mins=minute)


def decimal_hour(ts: Column | str) -> Column:
    """Return the time of day in fractional hours at minute precision, e.g. 13.5 for 1:30 PM."""
    return F.hour(ts) + F.minute(ts) / 60.0


def wall_clock_micros(ts: Column) -> Column:
    """Convert a ``timestamp_ntz`` to wall-clock microseconds since 1970 for exact arithmetic."""
    elapsed = ts - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(19, 6)") * 1_000_000).cast("bigint")


def floor_to(micros: Column, width: int) -> Column:
    """Round ``micros`` down to the start of its bucket of ``width`` microseconds."""
    return micros - F.pmod(micros, F.lit(width))
