"""Accepted date and time formats, daily flag thresholds and data quality ranges."""

from dataclasses import dataclass
from enum import Enum, auto


class Spellings(Enum):
    """Date and time formats accepted during parsing. Each level includes the previous ones."""

    FIXED = auto()
    WITH_24_HOUR_TIMES = auto()
    FREE_FORM = auto()


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the daily low sleep, late caffeine and high caffeine flags."""

    low_sleep_minutes: float = 360.0
    late_caffeine_hour: int = 14
    high_caffeine_mg: float = 300.0


@dataclass(frozen=True)
class ExpectedRange:
    """Inclusive bounds for a Gold feature that aggregates one measure of a Silver table."""

    check: str
    feature: str
    low: float
    high: float
    domain: str
    measure: str
    aggregate: str


THRESHOLDS = Thresholds()

SLEEP_RANGE = ExpectedRange(
    check="sleep_range",
    feature="sleep_minutes",
    low=120,
    high=900,
    domain="sleep",
    measure="time_in_bed_minutes",
    aggregate="avg",
)
CAFFEINE_RANGE = ExpectedRange(
    check="caffeine_range",
    feature="caffeine_mg_total",
    low=0,
    high=1200,
    domain="caffeine",
    measure="mg",
    aggregate="sum",
)
WORKOUT_RANGE = ExpectedRange(
    check="workout_range",
    feature="workout_minutes",
    low=0,
    high=600,
    domain="workout",
    measure="duration_minutes",
    aggregate="sum",
)

# The quality gate reports its checks in this order.
EXPECTED_RANGES = (SLEEP_RANGE, CAFFEINE_RANGE, WORKOUT_RANGE)
