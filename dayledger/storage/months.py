"""Month partition expressions, which let a load prune the months it does not need."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dayledger.functions.text import event_hash
from dayledger.functions.times import parse_day
from dayledger.schemas import BRONZE, TableSpec

UNDATED = 0


def month_of(day: Column | str = "day") -> Column:
    """Return the month as a yyyyMM integer such as 202601, or ``UNDATED`` for a null date."""
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(UNDATED))


def event_month() -> Column:
    """Return the month of the date in an event's raw text.

    The date is taken from between the text's first two delimiters rather than from its own field,
    so records whose hashes collide only because their fields contain ``|`` share a partition.
    """
    raw_date = F.split_part(F.concat_ws("|", "type", "date_raw"), F.lit("|"), F.lit(2))
    year_month = F.replace(
        F.left(parse_day(raw_date).cast("string"), F.lit(7)), F.lit("-")
    )
    return F.coalesce(year_month.cast("int"), F.lit(UNDATED))


def partition_month(spec: TableSpec) -> Column:
    """Return the month partition expression for a table.

    An adopted event id that does not match its text's hash could belong to any month, so its row
    goes to the ``UNDATED`` partition.
    """
    if spec.name == BRONZE.name:
        return F.when(F.col("event_id") == event_hash(), event_month()).otherwise(
            UNDATED
        )
    return month_of() if spec.types.get("day") == "date" else F.lit(UNDATED)
