"""Numeric parsing and helpers. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dayledger.functions.text import full_match_pattern

# Stricter than Spark's cast, which also accepts "5d", "0x1p3", "NaN" and "Infinity".
_NUMBER = full_match_pattern(r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?")

# Fast path for the common format, which needs no trimming or overflow check.
_PLAIN_NUMBER = r"\A\d{1,15}+(?:\.\d++)?\z"


def parse_number(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a finite double, or return null."""
    value = F.regexp_extract(text, _NUMBER, 1).try_cast("double")
    finite_value = F.when(text.rlike(_NUMBER) & (F.abs(value) < float("inf")), value)
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("double")).otherwise(
        finite_value
    )


def round_to_int(value: Column) -> Column:
    """Round half to even, returning null if the result overflows a 32-bit integer."""
    return F.rint(value).try_cast("int")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return (
        F.when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))
