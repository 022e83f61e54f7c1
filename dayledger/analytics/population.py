"""Population-level aggregate metrics."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayledger.functions.sketches import distinct_sketch
from dayledger.functions.text import distinct_words
from dayledger.operators.gold import filter_valid_days
from dayledger.operators.medians import exact_median
from dayledger.rules import EXPECTED_RANGES, THRESHOLDS
from dayledger.schemas import FLAGS

CORRELATED_FEATURES = (
    "sleep_minutes",
    "caffeine_mg_total",
    "caffeine_after_2pm_mg",
    "last_caffeine_hour",
    "workout_minutes",
    "avg_rpe",
    "calories",
    "protein_g",
)

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def daily_trends(features: DataFrame, sleep_features: DataFrame) -> DataFrame:
    """Aggregate sleep, caffeine, workouts and flags by day, weighting each person equally.

    The median is computed in separate passes over ``sleep_features``, which can be either
    ``features`` itself or only the sleep features.
    """
    flag_counts = {flag.replace("_flag", "_people"): F.count_if(flag) for flag in FLAGS}
    daily_stats = features.groupBy("day").agg(
        F.count("*").alias("people"),
        F.avg("sleep_minutes").alias("avg_sleep_minutes"),
        F.avg("caffeine_mg_total").alias("avg_caffeine_mg"),
        F.avg("workout_minutes").alias("avg_workout_minutes"),
        *(count.alias(name) for name, count in flag_counts.items()),
    )
    medians = exact_median(
        sleep_features, ["day"], "sleep_minutes", "median_sleep_minutes"
    )
    return daily_stats.join(medians, "day", "left").select(
        "day",
        "people",
        "avg_sleep_minutes",
        "median_sleep_minutes",
        "avg_caffeine_mg",
        "avg_workout_minutes",
        *flag_counts,
    )


def logging_retention(events: DataFrame) -> DataFrame:
    """Compute monthly retention, with cohorts defined by each person's first active month."""
    month = F.col("month")
    cohort = F.col("cohort_month")
    months_later = (
        (F.year(month) - F.year(cohort)) * 12 + F.month(month) - F.month(cohort)
    )
    # Count distinct days with a day-of-month bitmask to avoid an extra shuffle.
    logged_days = F.expr("bit_count(bit_or(shiftleft(1L, dayofmonth(day))))")
    first_month_people = F.when(F.col("months_later") == 0, F.col("active_people"))
    return (
        events.groupBy("person_id", F.trunc("day", "month").alias("month"))
        .agg(logged_days.alias("days"))
        .withColumn("cohort_month", F.min(month).over(Window.partitionBy("person_id")))
        .groupBy(cohort, months_later.alias("months_later"))
        .agg(F.count("*").alias("active_people"), F.sum("days").alias("person_days"))
        .withColumn(
            "cohort_size", F.max(first_month_people).over(Window.partitionBy(cohort))
        )
        .withColumn("retention", F.col("active_people") / F.col("cohort_size"))
    )


def sleep_by_last_caffeine_hour(features: DataFrame) -> DataFrame:
    """Average sleep on the same and next calendar day by last caffeine hour (-1 for none)."""
    person_window = Window.partitionBy("person_id").orderBy("day")
    next_sleep = F.expr(
        "if(datediff(next_row.day, day) = 1, next_row.sleep_minutes, NULL)"
    )
    last_hour = F.coalesce(F.col("last_caffeine_hour").cast("int"), F.lit(-1))
    return (
        features.withColumn(
            "next_row", F.lead(F.struct("day", "sleep_minutes")).over(person_window)
        )
        .groupBy(last_hour.alias("last_hour"))
        .agg(
            F.count("*").alias("days"),
            F.count("sleep_minutes").alias("same_day_count"),
            F.avg("sleep_minutes").alias("same_day_sleep"),
            F.count(next_sleep).alias("next_day_count"),
            F.avg(next_sleep).alias("next_day_sleep"),
        )
    )


def feature_correlations(features: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations over valid days where both features are non-null.

    The correlation is null if either feature is constant. All pairs are computed in one pass.
    """

    def build_correlation_sql(name_a: str, name_b: str) -> str:
        a = f"nvl2({name_b}, {name_a}, NULL)"
        b = f"nvl2({name_a}, {name_b}, NULL)"
        # Spark's corr divides by zero for a constant feature, even inside a conditional.
        return f"""struct(
            '{name_a}' AS feature_a, '{name_b}' AS feature_b, count({a}) AS days,
            if(min({a}) < max({a}) AND min({b}) < max({b}),
               try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b})),
               NULL) AS correlation)"""

    pairs = ", ".join(
        build_correlation_sql(*pair)
        for pair in combinations(sorted(CORRELATED_FEATURES), 2)
    )
    return (
        filter_valid_days(features)
        .selectExpr(f"array({pairs}) AS pairs")
        .select(F.inline("pairs"))
    )


def sleep_by_note_word(sleep: DataFrame) -> DataFrame:
    """Compute entry count, distinct people, mean sleep and low-sleep rate per word in the notes."""
    minutes = F.col("time_in_bed_minutes")
    return (
        sleep.where(minutes.isNotNull())
        .select("person_id", minutes, F.explode(distinct_words("notes")).alias("word"))
        .groupBy("word")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("person_id").alias("people"),
            F.avg(minutes).alias("avg_minutes"),
            F.avg((minutes < THRESHOLDS.low_sleep_minutes).cast("int")).alias(
                "low_share"
            ),
        )
    )


def estimate_active_people(
    events: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct active people over trailing windows ending on each day that has events.

    Events are pre-aggregated to one HyperLogLog sketch per day, so only the sketches are
    replicated across windows.
    """
    sketches = events.groupBy("day").agg(distinct_sketch("person_id").alias("people"))
    age = F.col("age")

    def estimate_for_window(days: int) -> Column:
        merged = F.hll_union_agg(F.when(age < days, F.col("people")))
        return F.hll_sketch_estimate(merged).alias(f"people_{days}d")

    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("day", age).alias("day"))
        .agg(F.min(age).alias("since_logged"), *map(estimate_for_window, window_days))
        .where("since_logged = 0")
        .drop("since_logged")
    )


def feature_quantiles(
    features: DataFrame, pcts: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate monthly percentiles of the three features that the quality gate range-checks."""
    metrics = [expected.feature for expected in EXPECTED_RANGES]
    estimates = F.percentile_approx(
        "value", [pct / 100 for pct in pcts], _PERCENTILE_ACCURACY
    )
    return (
        features.withColumn("month_start", F.trunc("day", "month"))
        .unpivot("month_start", metrics, "metric", "value")
        .where("value IS NOT NULL")
        .groupBy("metric", "month_start")
        .agg(
            F.lit(list(pcts)).alias("pct"),
            F.count("*").alias("n"),
            estimates.alias("estimate"),
        )
        .select("metric", "month_start", "n", F.inline(F.arrays_zip("pct", "estimate")))
        .select("metric", "month_start", "pct", "n", "estimate")
    )
