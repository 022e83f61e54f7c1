"""Aggregate events into one row of features and flags per person and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.functions.numbers import sum_or_zero
from dayledger.functions.times import decimal_hour
from dayledger.operators.joins import semi_join, shuffled
from dayledger.rules import EXPECTED_RANGES, THRESHOLDS, ExpectedRange, Thresholds
from dayledger.schemas import DAY_KEY, EVENT_KEY

# Gold columns by domain. The first column of each is the domain's entry count.
DOMAIN_FEATURES = {
    "sleep": ("sleep_entries", "sleep_minutes"),
    "caffeine": (
        "caffeine_entries",
        "caffeine_mg_total",
        "caffeine_after_2pm_mg",
        "last_caffeine_hour",
    ),
    "workout": ("workouts", "workout_minutes", "avg_rpe"),
    "nutrition": ("nutrition_entries", "calories", "protein_g"),
}


def is_late(ts: Column | str, thresholds: Thresholds = THRESHOLDS) -> Column:
    """Return whether ``ts`` is at or after the late-caffeine cutoff, or null if ``ts`` is null."""
    return F.hour(ts) >= thresholds.late_caffeine_hour


def daily_flags(
    sleep_minutes: Column,
    late_mg: Column,
    total_mg: Column,
    thresholds: Thresholds = THRESHOLDS,
) -> dict[str, Column]:
    """Return the three daily flags by column name. Missing sleep data is not flagged as low."""
    return {
        "low_sleep_flag": (sleep_minutes < thresholds.low_sleep_minutes).eqNullSafe(
            True
        ),
        "late_caffeine_flag": late_mg > 0,
        "high_caffeine_flag": total_mg > thresholds.high_caffeine_mg,
    }


def daily_features(events: DataFrame, thresholds: Thresholds = THRESHOLDS) -> DataFrame:
    """Build one Gold row per person and day with events. Calendar gaps are not filled.

    A single aggregation covers all domains, which needs only one shuffle of partial aggregates
    and avoids join fan-out between domains. Also supports streaming DataFrames.
    """

    def count_entries(domain: str) -> Column:
        return F.expr(f"count_if(type = '{domain}')")

    daily_df = events.groupBy(*DAY_KEY).agg(
        F.avg("time_in_bed_minutes").alias("sleep_minutes"),
        count_entries("sleep").alias("sleep_entries"),
        sum_or_zero("mg").alias("caffeine_mg_total"),
        count_entries("caffeine").alias("caffeine_entries"),
        sum_or_zero(F.when(is_late("ts", thresholds), F.col("mg"))).alias(
            "caffeine_after_2pm_mg"
        ),
        F.max(F.when(F.col("type") == "caffeine", decimal_hour("ts"))).alias(
            "last_caffeine_hour"
        ),
        sum_or_zero("duration_minutes").alias("workout_minutes"),
        count_entries("workout").alias("workouts"),
        F.avg("rpe").alias("avg_rpe"),
        F.avg("calories").alias("calories"),
        F.avg("protein_g").alias("protein_g"),
        count_entries("nutrition").alias("nutrition_entries"),
    )
    return daily_df.withColumns(
        daily_flags(
            F.col("sleep_minutes"),
            F.col("caffeine_after_2pm_mg"),
            F.col("caffeine_mg_total"),
            thresholds,
        )
    )


def has_logged(domain: str) -> Column:
    """Return whether a Gold row has at least one entry for the domain."""
    return F.col(DOMAIN_FEATURES[domain][0]) > 0


def domain_rollup(features: DataFrame, domain: str) -> DataFrame:
    """Select a domain's daily features for the days on which it has entries."""
    return features.where(has_logged(domain)).select(*DAY_KEY, *DOMAIN_FEATURES[domain])


def is_out_of_range(value: Column, expected: ExpectedRange) -> Column:
    """Return whether a daily value is outside its expected range. Nulls return false."""
    return value.between(expected.low, expected.high).eqNullSafe(False)


def filter_valid_days(features: DataFrame) -> DataFrame:
    """Return the Gold rows that pass all of the quality gate's range checks."""
    for expected in EXPECTED_RANGES:
        features = features.where(~is_out_of_range(F.col(expected.feature), expected))
    return features


def filter_valid_nights(features: DataFrame) -> DataFrame:
    """Return the valid days with sleep data, used to train the sleep models."""
    return filter_valid_days(features).where("sleep_minutes IS NOT NULL")


def find_overwritten_events(
    existing: DataFrame, updates: DataFrame, update_count: int
) -> DataFrame:
    """Return the type, key and day of the existing events that the updates overwrite."""
    join_keys = ["type", *EVENT_KEY]
    return semi_join(
        existing.select(*join_keys, "day"), updates.select(*join_keys), update_count
    )


def find_affected_days(overwritten: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the distinct day keys of the updates and of the events they overwrite."""
    return updates.select(*DAY_KEY).unionByName(overwritten.select(*DAY_KEY)).distinct()


def compute_gold_changes(
    affected_days: DataFrame, old_gold: DataFrame, new_gold: DataFrame
) -> DataFrame:
    """Return each affected day's ``action`` (insert, update or delete) and new features."""
    join_keys = list(DAY_KEY)
    action = F.expr(
        "CASE WHEN in_new IS NULL THEN 'delete' WHEN in_old IS NULL THEN 'insert' ELSE 'update' END"
    )
    return (
        affected_days.join(
            shuffled(new_gold.withColumn("in_new", F.lit(True))), join_keys, "left"
        )
        .join(
            shuffled(old_gold.select(*join_keys, F.lit(True).alias("in_old"))),
            join_keys,
            "left",
        )
        .select(
            *join_keys,
            action.alias("action"),
            *(name for name in new_gold.columns if name not in join_keys),
        )
    )
