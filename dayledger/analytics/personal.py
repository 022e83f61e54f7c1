"""Per-person time series analysis of daily metrics."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dayledger.functions.numbers import sum_or_zero
from dayledger.operators.gold import has_logged
from dayledger.rules import THRESHOLDS
from dayledger.schemas import DAY_KEY, DOMAINS, FLAGS

# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_PER_SIGMA = 0.6745


def _person_day_window() -> WindowSpec:
    return Window.partitionBy("person_id").orderBy("day")


def period_summary(features: DataFrame) -> DataFrame:
    """Roll up each person's daily features by calendar week and month, weighting days equally."""
    periods = F.expr(
        "stack(2, 'week', trunc(day, 'week'), 'month', trunc(day, 'month'))"
    )
    return (
        features.select("*", periods.alias("grain", "period_start"))
        .groupBy("person_id", "grain", "period_start")
        .agg(
            F.count("*").alias("days"),
            F.avg("sleep_minutes").alias("avg_sleep_minutes"),
            F.avg("calories").alias("avg_calories"),
            F.avg("protein_g").alias("avg_protein_g"),
            F.avg("caffeine_mg_total").alias("avg_caffeine_mg"),
            sum_or_zero("workout_minutes").alias("workout_minutes"),
            sum_or_zero("workouts").alias("workouts"),
            *(F.count_if(flag).alias(flag.replace("_flag", "_days")) for flag in FLAGS),
        )
    )


def rolling_trends(
    features: DataFrame, window_sizes: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute trailing means and totals over ``window_sizes`` calendar days.

    Missing days are excluded rather than treated as zero.
    """
    day_window = Window.partitionBy("person_id").orderBy("day_no")
    aggregates = {
        "days": F.count("*"),
        "sleep": F.avg("sleep_minutes"),
        "caffeine": F.avg("caffeine_mg_total"),
        "workout": F.sum("workout_minutes"),
    }
    return features.withColumn("day_no", F.unix_date("day")).select(
        *DAY_KEY,
        *(
            aggregate.over(day_window.rangeBetween(1 - size, 0)).alias(
                f"{name}_{size}d"
            )
            for name, aggregate in aggregates.items()
            for size in window_sizes
        ),
    )


def calendar_coverage(features: DataFrame) -> DataFrame:
    """Build a date spine per person with the number of domains logged and forward-filled sleep.

    Each logged day is exploded to fill the gap to the next, so generated rows are never shuffled.
    """
    sleep_record = F.when(
        F.col("sleep_minutes").isNotNull(), F.struct("day", "sleep_minutes")
    )
    gap_days = F.datediff(F.lead("day").over(_person_day_window()), "day") - 1
    logged_days = features.select(
        *DAY_KEY,
        F.coalesce(gap_days, F.lit(0)).alias("gap"),
        sum(has_logged(domain).cast("int") for domain in DOMAINS).alias("domains"),
        F.last(sleep_record, ignorenulls=True)
        .over(_person_day_window())
        .alias("night"),
    )
    return (
        logged_days.withColumn("days_on", F.explode(F.sequence(F.lit(0), "gap")))
        .withColumn("day", F.date_add("day", "days_on"))
        .selectExpr(
            *DAY_KEY,
            "if(days_on = 0, domains, 0) AS domains_logged",
            "if(day = night.day, night.sleep_minutes, NULL) AS sleep_minutes",
            "night.sleep_minutes AS last_sleep_minutes",
            "datediff(day, night.day) AS days_since_sleep",
        )
    )


def flag_streaks(features: DataFrame) -> DataFrame:
    """Find each person's streaks of consecutive logged days and consecutive days with each flag."""
    streak_kinds = F.array(
        F.lit("logged"),
        *(F.when(F.col(flag), flag.removesuffix("_flag")) for flag in FLAGS),
    )
    # Gaps and islands: date minus row number is constant within a streak, so it serves as its key.
    row_number = F.row_number().over(
        Window.partitionBy("person_id", "kind").orderBy("day")
    )
    return (
        features.select(*DAY_KEY, F.explode(streak_kinds).alias("kind"))
        .where("kind IS NOT NULL")
        .withColumn("run", F.unix_date("day") - row_number)
        .groupBy("person_id", "kind", "run")
        .agg(
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            F.count("*").alias("days"),
        )
        .drop("run")
    )


def find_personal_outliers(
    events: DataFrame, min_days: int = 7, max_score: float = 3.5
) -> DataFrame:
    """Find each person's outlier days using the modified z-score of Iglewicz and Hoaglin.

    Takes events as input because Gold does not distinguish a missing caffeine amount from 0 mg.
    """
    daily_metrics = events.groupBy(*DAY_KEY).agg(
        F.avg("time_in_bed_minutes").alias("sleep_minutes"),
        F.sum("mg").alias("caffeine_mg_total"),
        F.avg("calories").alias("calories"),
    )
    metric_window = Window.partitionBy("person_id", "metric")
    deviation = F.col("daily_value") - F.col("median_value")
    return (
        daily_metrics.unpivot(list(DAY_KEY), None, "metric", "daily_value")
        .where("daily_value IS NOT NULL")
        .withColumn("days", F.count("*").over(metric_window))
        .withColumn("median_value", F.median("daily_value").over(metric_window))
        .withColumn("mad", F.median(F.abs(deviation)).over(metric_window))
        .withColumn("score", F.try_divide(_MAD_PER_SIGMA * deviation, "mad"))
        .where((F.col("days") >= min_days) & (F.abs("score") > max_score))
        .drop("days")
    )


def sleep_debt(
    features: DataFrame, target_minutes: float = THRESHOLDS.low_sleep_minutes
) -> DataFrame:
    """Compute cumulative sleep debt against ``target_minutes``, floored at zero.

    ``debt = max(0, previous debt + shortfall)`` equals the cumulative shortfall minus its running
    minimum (at most zero), so two window functions compute it. Decimal arithmetic keeps the
    difference exact after an extreme outlier.
    """
    shortfall = (target_minutes - F.col("sleep_minutes")).cast("decimal(24, 12)")
    running_min = F.least(F.min("balance").over(_person_day_window()), F.lit(0))
    return (
        features.where("sleep_minutes IS NOT NULL")
        .withColumn("balance", F.sum(shortfall).over(_person_day_window()))
        .withColumn("debt_minutes", (F.col("balance") - running_min).cast("double"))
        .select(*DAY_KEY, "sleep_minutes", "debt_minutes")
    )


def nutrition_by_training_day(features: DataFrame) -> DataFrame:
    """Compute each person's mean calories and protein on days with and without a workout."""
    return (
        features.where(has_logged("nutrition"))
        .groupBy("person_id", has_logged("workout").alias("trained"))
        .agg(
            F.count("*").alias("days"),
            F.avg("calories").alias("avg_calories"),
            F.avg("protein_g").alias("avg_protein_g"),
        )
    )
