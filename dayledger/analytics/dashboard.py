"""Metrics, time series and tables for the per-person dashboard, derived from daily features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.functions.numbers import sum_or_zero
from dayledger.schemas import DAY_KEY, FLAGS


def _with_sleep_hours(features: DataFrame) -> DataFrame:
    return features.withColumn("sleep_hours", F.col("sleep_minutes") / 60)


def _sort_by_person_and_day_desc(df: DataFrame) -> DataFrame:
    return df.orderBy("person_id", F.desc("day"))


def summary(features: DataFrame) -> DataFrame:
    """Compute per-person summary metrics. Missing sleep is ignored; no caffeine counts as 0."""
    return (
        _with_sleep_hours(features)
        .groupBy("person_id")
        .agg(
            F.count_distinct("day").alias("days"),
            F.avg("sleep_hours").alias("avg_sleep_hours"),
            F.avg("caffeine_mg_total").alias("avg_caffeine_mg"),
            sum_or_zero("workouts").alias("total_workouts"),
        )
    )


def trends(features: DataFrame) -> DataFrame:
    """Return the unsmoothed time series for the two charts, sorted by person and day."""
    metrics = (
        "sleep_minutes",
        "workout_minutes",
        "caffeine_mg_total",
        "caffeine_after_2pm_mg",
    )
    return features.select(*DAY_KEY, *metrics).orderBy(*DAY_KEY)


def flag_report(features: DataFrame) -> DataFrame:
    """Return daily flags and their underlying metrics, sorted by person, newest day first."""
    metrics = (
        "sleep_hours",
        "caffeine_mg_total",
        "caffeine_after_2pm_mg",
        "workout_minutes",
    )
    return _sort_by_person_and_day_desc(
        _with_sleep_hours(features).select(*DAY_KEY, *metrics, *FLAGS)
    )


def preview(features: DataFrame) -> DataFrame:
    """Return all features plus ``sleep_hours``, sorted by person, newest day first."""
    return _sort_by_person_and_day_desc(_with_sleep_hours(features))


def late_caffeine_days(features: DataFrame) -> DataFrame:
    """Return caffeine and sleep metrics for days with late caffeine, sorted by person and day."""
    return (
        features.where("late_caffeine_flag")
        .select(*DAY_KEY, "caffeine_mg_total", "caffeine_after_2pm_mg", "sleep_minutes")
        .orderBy(*DAY_KEY)
    )


def sleep_by_late_caffeine(features: DataFrame) -> DataFrame:
    """Compute mean sleep by late caffeine flag. ``days`` includes days with no sleep data."""
    return features.groupBy("late_caffeine_flag").agg(
        F.avg("sleep_minutes").alias("avg_sleep_minutes"), F.count("*").alias("days")
    )
