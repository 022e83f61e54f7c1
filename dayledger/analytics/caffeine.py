"""Caffeine reports that require event-level timestamps and sources."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayledger.execution import materialize_with_count
from dayledger.functions.numbers import sum_or_zero
from dayledger.functions.text import folded
from dayledger.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    floor_to,
    wall_clock_micros,
)
from dayledger.operators.gold import is_late
from dayledger.operators.joins import broadcast_or_salted_join, shuffled
from dayledger.schemas import DAY_KEY, EVENT_KEY

HALF_LIFE_HOURS = 5
_LOOKBACK_MICROS = 3 * MICROS_PER_HOUR

# The decay factor over one bucket, 2^-307, fits in a double; over four it underflows to zero.
_DECAY_BUCKET_DAYS = 64
_LOOKBACK_DECAY_BUCKETS = 4


def top_caffeine_sources(caffeine: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each person's ``top_n`` drinks by total caffeine, with the amount consumed late."""
    drinks = (
        caffeine.where("mg > 0")
        .groupBy("person_id", folded("source").alias("drink"))
        .agg(
            F.count("*").alias("entries"),
            F.sum("mg").alias("mg_total"),
            sum_or_zero(F.when(is_late("ts"), F.col("mg"))).alias("late_mg"),
        )
    )
    # Drinks are free text, so cardinality per account is unbounded. Spark applies the rank limit
    # before the shuffle as long as the person's total comes from an aggregate, not this window.
    rank = F.row_number().over(
        Window.partitionBy("person_id").orderBy(F.desc("mg_total"), "drink")
    )
    top_drinks = drinks.withColumn("drink_rank", rank).where(
        F.col("drink_rank") <= top_n
    )
    totals = drinks.groupBy("person_id").agg(F.sum("mg_total").alias("all_drinks_mg"))
    return top_drinks.join(shuffled(totals), "person_id").selectExpr(
        "person_id",
        "drink_rank",
        "drink",
        "entries",
        "mg_total",
        "late_mg",
        "mg_total / all_drinks_mg AS share",
    )


def _build_timeline(workouts: DataFrame, caffeine: DataFrame) -> DataFrame:
    """Build one row per workout start and per dose entering or leaving the lookback window.

    ``clock`` is the row's time in microseconds, and ``block`` is its lookback-sized time bucket.
    """
    doses = caffeine.select(
        "person_id", "ts", "mg", F.explode(F.lit(["enters", "leaves"])).alias("role")
    )
    workout_starts = workouts.selectExpr("person_id", "ts", "'workout' AS role")
    offset_micros = F.when(F.col("role") == "leaves", _LOOKBACK_MICROS).otherwise(0)
    return (
        doses.unionByName(workout_starts, allowMissingColumns=True)
        .where("ts IS NOT NULL")
        .withColumn("clock", wall_clock_micros(F.col("ts")) + offset_micros)
        .withColumn("block", floor_to(F.col("clock"), _LOOKBACK_MICROS))
    )


def _value_for_role(role: str, column: str) -> Column:
    return F.when(F.col("role") == role, F.col(column))


def _aggregate_doses_within_blocks(timeline: DataFrame) -> DataFrame:
    """Compute lookback dose totals and the block's latest dose as of each workout start.

    Each block's last dose also gets a row, with a null ``ts`` unless a workout starts at that time.
    """
    totals_by_time = timeline.groupBy("person_id", "block", "clock").agg(
        F.max(_value_for_role("workout", "ts")).alias("ts"),
        F.max(_value_for_role("enters", "ts")).alias("dose_ts"),
        F.count(_value_for_role("enters", "ts")).alias("entries_in"),
        F.count(_value_for_role("leaves", "ts")).alias("entries_out"),
        sum_or_zero(_value_for_role("enters", "mg")).alias("mg_in"),
        sum_or_zero(_value_for_role("leaves", "mg")).alias("mg_out"),
    )
    block_window = Window.partitionBy("person_id", "block")
    asc_window = block_window.orderBy("clock")
    desc_window = block_window.orderBy(F.desc("clock"))

    def sum_over_lookback(metric: str) -> Column:
        return F.sum(f"{metric}_in").over(asc_window) + F.sum(f"{metric}_out").over(
            desc_window
        )

    lookback_totals = totals_by_time.select(
        "person_id",
        "block",
        "ts",
        (F.col("dose_ts") == F.max("dose_ts").over(desc_window)).alias("is_last_dose"),
        F.max("dose_ts").over(asc_window).alias("latest_in_block"),
        sum_over_lookback("entries").alias("entries_3h"),
        sum_over_lookback("mg").alias("mg_3h"),
    )
    return lookback_totals.where("ts IS NOT NULL OR is_last_dose").drop("is_last_dose")


def _get_latest_prior_block_dose(dose_stats: DataFrame) -> DataFrame:
    """For each block, return the latest dose timestamp across all preceding blocks."""
    person_window = Window.partitionBy("person_id").orderBy("block")
    prior_window = person_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        dose_stats.groupBy("person_id", "block")
        .agg(F.max("latest_in_block").alias("dose_ts"))
        .select(
            "person_id",
            "block",
            F.max("dose_ts").over(prior_window).alias("latest_before_block"),
        )
    )


def caffeine_before_workouts(workouts: DataFrame, caffeine: DataFrame) -> DataFrame:
    """Return each workout with the latest dose time and the intake in the preceding three hours.

    Events are bucketed into three-hour blocks to spread a skewed account across tasks. The lookback
    window holds the doses that have entered it so far in the workout's block, plus those from the
    previous block that have not yet expired. Both are running sums, which avoids a range join
    between workouts and doses.
    """
    dose_stats, row_count = materialize_with_count(
        _aggregate_doses_within_blocks(_build_timeline(workouts, caffeine)), "moments"
    )
    prior_doses = shuffled(_get_latest_prior_block_dose(dose_stats))
    workout_stats = dose_stats.where("ts IS NOT NULL").join(
        prior_doses, ["person_id", "block"]
    )
    return broadcast_or_salted_join(
        workouts.select(*EVENT_KEY, "ts"),
        workout_stats,
        ["person_id", "ts"],
        "event_id",
        row_count,
    ).selectExpr(
        *EVENT_KEY,
        "ts",
        "coalesce(latest_in_block, latest_before_block) AS last_caffeine_ts",
        "coalesce(entries_3h, 0) AS entries_3h",
        "coalesce(mg_3h, 0) AS mg_3h",
    )


def _decay_factor(hours: Column) -> Column:
    return F.pow(F.lit(0.5), hours / HALF_LIFE_HOURS)


def residual_at_midnight(caffeine: DataFrame) -> DataFrame:
    """Compute daily intake and the end-of-day residual caffeine from all doses to date.

    With exponential decay, this is a running sum once daily amounts are scaled to a common
    reference date. A single date would exceed the range of a double over years of data, so each
    64-day bucket (``era``) uses its own end as the reference.
    """
    micros_into_day = F.pmod(wall_clock_micros(F.col("ts")), F.lit(MICROS_PER_DAY))
    decay_to_midnight = _decay_factor(
        (MICROS_PER_DAY - micros_into_day) / MICROS_PER_HOUR
    )
    days_into_bucket = F.pmod(F.unix_date("day"), F.lit(_DECAY_BUCKET_DAYS))
    decay_to_bucket_end = _decay_factor(24 * (_DECAY_BUCKET_DAYS - days_into_bucket))
    daily_intake = (
        caffeine.where("ts IS NOT NULL AND mg > 0")
        .groupBy("person_id", F.col("ts").cast("date").alias("day"))
        .agg(
            F.sum("mg").alias("intake_mg"),
            F.sum(F.col("mg") * decay_to_midnight).alias("at_midnight"),
        )
        .withColumn("era", F.floor(F.unix_date("day") / _DECAY_BUCKET_DAYS))
        .withColumn("at_era_end", F.col("at_midnight") * decay_to_bucket_end)
    )

    def compute_carryover(lag: int) -> Column:
        lag_window = (
            Window.partitionBy("person_id").orderBy("era").rangeBetween(-lag, -lag)
        )
        elapsed_days = (lag - 1) * _DECAY_BUCKET_DAYS + days_into_bucket
        return F.coalesce(
            F.sum("at_era_end").over(lag_window), F.lit(0)
        ) * _decay_factor(24 * elapsed_days)

    bucket_running_sum = F.sum("at_era_end").over(
        Window.partitionBy("person_id", "era").orderBy("day")
    )
    return (
        daily_intake.withColumn(
            "carried",
            sum(map(compute_carryover, range(1, _LOOKBACK_DECAY_BUCKETS + 1))),
        )
        .withColumn(
            "residual_mg", F.col("carried") + bucket_running_sum / decay_to_bucket_end
        )
        .select(*DAY_KEY, "intake_mg", "residual_mg")
    )
