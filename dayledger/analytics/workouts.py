"""Reports on individual workout entries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayledger.execution import materialize
from dayledger.functions.numbers import sum_or_zero
from dayledger.functions.text import folded
from dayledger.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    floor_to,
    wall_clock_micros,
)
from dayledger.operators.joins import shuffled
from dayledger.operators.medians import exact_median
from dayledger.rules import WORKOUT_RANGE


def summarize_by_type(workouts: DataFrame) -> DataFrame:
    """Aggregate volume and intensity by workout type and month."""
    group_cols = ["kind", "month_start"]
    labelled = workouts.withColumns(
        {"kind": folded("workout_type"), "month_start": F.trunc("day", "month")}
    )
    partial_agg = labelled.groupBy(*group_cols, "person_id", "duration_minutes").agg(
        F.count("*").alias("entries"),
        F.count("rpe").alias("rated"),
        F.sum("rpe").alias("rpe_sum"),
    )
    partial_agg = materialize(partial_agg, "workout-totals")
    monthly_stats = partial_agg.groupBy(group_cols).agg(
        F.sum("entries").alias("workouts"),
        F.count_distinct("person_id").alias("people"),
        sum_or_zero(F.col("duration_minutes") * F.col("entries")).alias(
            "total_minutes"
        ),
        F.try_divide(F.sum("rpe_sum"), F.sum("rated")).alias("avg_rpe"),
        sum_or_zero(F.col("duration_minutes") * F.col("rpe_sum")).alias(
            "training_load"
        ),
    )
    medians = exact_median(
        partial_agg, group_cols, "duration_minutes", "median_minutes", weight="entries"
    )
    return monthly_stats.join(shuffled(medians), group_cols, "left").select(
        *group_cols,
        "workouts",
        "people",
        "total_minutes",
        "median_minutes",
        "avg_rpe",
        "training_load"
    )


def _minutes_between(start: str, end: str) -> Column:
    return (
        wall_clock_micros(F.col(end)) - wall_clock_micros(F.col(start))
    ) / MICROS_PER_MINUTE


def _flag_session_starts_by_day(workouts: DataFrame) -> DataFrame:
    """Return one row per person and start time, with ``opens`` flagging session starts.

    The window is partitioned by person and day to spread skewed accounts across tasks. Workouts
    that cross midnight are replicated into the next day's partition so overlaps are still found.
    """
    duration = F.col("duration_minutes")
    # Use decimal arithmetic so that a 1.1-minute workout lasts exactly 66 seconds.
    span_micros = F.ceil(
        F.col("span").cast("decimal(21, 18)") * MICROS_PER_MINUTE
    ).cast("bigint")
    day_starts = F.sequence(
        floor_to(F.col("begins"), MICROS_PER_DAY), F.col("ends"), F.lit(MICROS_PER_DAY)
    )
    window = Window.partitionBy("person_id", "midnight").orderBy("ts")
    max_prior_end = F.max("ends").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        workouts.where(
            F.col("ts").isNotNull() & (duration > 0) & (duration <= WORKOUT_RANGE.high)
        )
        .groupBy("person_id", "ts")
        .agg(
            F.count("*").alias("workouts"),
            F.sum(duration).alias("logged_minutes"),
            F.max(duration).alias("span"),
        )
        .withColumn("begins", wall_clock_micros(F.col("ts")))
        .withColumn("ends", F.col("begins") + span_micros)
        .withColumn("midnight", F.explode(day_starts))
        .withColumn("opens", F.coalesce(F.col("begins") >= max_prior_end, F.lit(True)))
        .where("begins >= midnight")
    )


def _merge_runs(intervals: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Merge each interval where ``opens`` is false into the preceding one in its partition."""
    window = Window.partitionBy(partition_cols).orderBy("ts")
    session_start = F.max(F.when(F.col("opens"), F.col("ts"))).over(window)
    return (
        intervals.withColumn(
            "start", F.coalesce(session_start, F.min("ts").over(window))
        )
        .groupBy(*partition_cols, "start")
        .agg(
            F.bool_or("opens").alias("opens"),
            F.sum("workouts").alias("workouts"),
            F.sum("logged_minutes").alias("logged_minutes"),
            F.max(_minutes_between("start", "ts") + F.col("span")).alias("span"),
        )
        .withColumnRenamed("start", "ts")
    )


def sessionize_workouts(workouts: DataFrame) -> DataFrame:
    """Merge overlapping workouts into sessions to avoid double-counting time.

    Entries without a timestamp or a valid duration are dropped. A workout that starts exactly when
    another ends starts a new session.
    """
    day_key = ["person_id", "midnight"]
    segments = _merge_runs(_flag_session_starts_by_day(workouts), day_key)
    # Only a day's last segment and one continued from the previous day can cross midnight. These
    # (at most two per day) share one window partition per person; every other segment gets its own.
    is_last = F.col("ts") == F.max("ts").over(Window.partitionBy(day_key))
    keyed_segments = segments.withColumn(
        "alone", F.when(F.col("opens") & ~is_last, F.col("ts"))
    )
    return _merge_runs(keyed_segments, ["person_id", "alone"]).select(
        "person_id",
        F.col("ts").alias("session_start"),
        "workouts",
        "logged_minutes",
        F.least("span", "logged_minutes").alias("elapsed_minutes"),
    )
