"""Predict the probability of low sleep with logistic regression.

Predictors use the day's caffeine, workouts and food and the person's sleep history, excluding the
target night to prevent leakage. The model is stored as a regular table of coefficients.
"""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayledger.execution import cached, create_summary_df
from dayledger.functions.numbers import clamp
from dayledger.rules import SLEEP_RANGE
from dayledger.schemas import DAY_KEY, TableSpec

LOW_SLEEP_MODEL = TableSpec(
    "low_sleep_model", {"term": "string", "coefficient": "double"}
)

_INTERCEPT = "intercept"

# Priors for a person with no history, and their weight as an equivalent number of observed nights.
_TYPICAL_MINUTES = 420
_TYPICAL_LOW_SLEEP_RATE = 0.15
_PRIOR_NIGHTS = 2


def _predictors() -> dict[str, Column]:
    """Return non-null predictor expressions by name, clamped to limit the impact of outliers."""
    person_window = Window.partitionBy("person_id").orderBy("day")
    history_window = person_window.rowsBetween(Window.unboundedPreceding, -1)
    sleep = clamp(F.col("sleep_minutes"), SLEEP_RANGE.low, SLEEP_RANGE.high)
    extra_hours = (sleep - _TYPICAL_MINUTES) / 60
    centered_low_sleep = F.when(
        sleep.isNotNull(), F.col("low_sleep_flag").cast("int") - _TYPICAL_LOW_SLEEP_RATE
    )
    smoothed_count = F.count("sleep_minutes").over(history_window) + _PRIOR_NIGHTS
    predictors = {
        "usual_extra_hours": F.sum(extra_hours).over(history_window) / smoothed_count,
        "usual_low_share": F.sum(centered_low_sleep).over(history_window)
        / smoothed_count,
        "last_extra_hours": F.last(extra_hours, ignorenulls=True).over(history_window),
        "caffeine_100_mg": clamp(F.col("caffeine_mg_total"), 0, 800) / 100,
        "late_caffeine_100_mg": clamp(F.col("caffeine_after_2pm_mg"), 0, 400) / 100,
        "caffeine_hours_past_noon": clamp(F.col("last_caffeine_hour") - 12, 0, 12),
        "workout_hours": clamp(F.col("workout_minutes"), 0, 180) / 60,
        "extra_1000_calories": clamp(F.col("calories") - 2200, -1500, 1500) / 1000,
        "friday_or_saturday": F.weekday("day").isin(4, 5).cast("double"),
    }
    return {name: F.coalesce(value, F.lit(0.0)) for name, value in predictors.items()}


def train(features: DataFrame, before: date) -> DataFrame:
    """Train on days with sleep data before the cutoff date and return the coefficients."""
    predictors = _predictors()
    training_data = (
        features.where(F.col("sleep_minutes").isNotNull() & (F.col("day") < before))
        .withColumns(predictors)
        .select(
            array_to_vector(F.array(*predictors)).alias("features"),
            F.col("low_sleep_flag").cast("double").alias("label"),
        )
    )
    with cached(training_data):
        n_positive, n_negative = training_data.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        if n_positive and n_negative:
            model = LogisticRegression(regParam=1 / (n_positive + n_negative)).fit(
                training_data
            )
            weights = zip(
                predictors, model.coefficients.toArray().tolist(), strict=True
            )
            terms = [(_INTERCEPT, model.intercept), *weights]
        else:
            # With fewer than two classes, use an intercept-only model with smoothed log-odds.
            terms = [(_INTERCEPT, math.log((n_positive + 1) / (n_negative + 1)))]
    return create_summary_df(features.sparkSession, terms, LOW_SLEEP_MODEL.ddl)


def score(features: DataFrame, model: DataFrame, since: date) -> DataFrame:
    """Predict the low-sleep ``probability`` for each day from ``since``, even without sleep data.

    ``features`` should also include earlier days, which provide each person's sleep history.
    """
    predictors = _predictors() | {_INTERCEPT: F.lit(1.0)}
    log_odds = sum(
        predictors[term] * weight for term, weight in sorted(model.collect())
    )
    return (
        features.withColumn("probability", 1 / (1 + F.exp(-log_odds)))
        .where(F.col("day") >= since)
        .select(*DAY_KEY, "sleep_minutes", "low_sleep_flag", "probability")
    )
