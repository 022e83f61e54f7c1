"""Forecast sleep duration and backtest on each person's most recent nights.

A forecast is the person's baseline sleep plus the population's weekday effect. Each person's mean
and variance are shrunk towards the population values, more strongly with fewer observations.
Prediction intervals use training residual quantiles, scaled by the person's standard deviation.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayledger.execution import materialize
from dayledger.rules import SLEEP_RANGE
from dayledger.schemas import DAY_KEY

# Prior weights for the population mean and variance, as equivalent numbers of observed nights.
_LEVEL_PRIOR_NIGHTS = 2
_SPREAD_PRIOR_NIGHTS = 20


@dataclass(frozen=True)
class _PopulationParams:
    level: float
    variance: float
    weekday_swing: list[float]


def _per_person(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy("person_id"))


def _fit_population(nights: DataFrame) -> _PopulationParams:
    """Estimate the pooled mean, within-person variance and weekday effects from training nights."""
    weekday_stats = (
        nights.where("known IS NOT NULL")
        .withColumn("swing", F.col("known") - _per_person(F.avg("known")))
        .rollup(F.weekday("day").alias("weekday"))
        .agg(
            F.avg("known").alias("level"),
            F.avg("swing").alias("swing"),
            F.var_pop("swing").alias("variance"),
        )
    )
    rows_by_weekday = {row.weekday: row for row in weekday_stats.collect()}
    weekday_effects = [
        rows_by_weekday[weekday].swing if weekday in rows_by_weekday else 0.0
        for weekday in range(7)
    ]
    if not rows_by_weekday:
        return _PopulationParams(0.0, 1.0, weekday_effects)
    return _PopulationParams(
        rows_by_weekday[None].level,
        max(rows_by_weekday[None].variance, 1.0),
        weekday_effects,
    )


def _with_forecasts(nights: DataFrame, population: _PopulationParams) -> DataFrame:
    """Add ``forecast_minutes``, the per-person ``spread``, and the ``error`` on training nights."""
    population_forecast = (
        population.level + F.lit(population.weekday_swing)[F.weekday("day")]
    )
    observed_count = _per_person(F.count("known"))
    weight = observed_count + _LEVEL_PRIOR_NIGHTS
    person_effect = _per_person(F.sum(F.col("known") - population_forecast)) / weight
    # Rescale the in-sample residual to a leave-one-out residual.
    error = (F.col("known") - F.col("forecast_minutes")) * weight / (weight - 1)
    sum_squares = (
        _per_person(F.sum(F.col("error") ** 2))
        + population.variance * _SPREAD_PRIOR_NIGHTS
    )
    return (
        nights.withColumn("forecast_minutes", population_forecast + person_effect)
        .withColumn("error", error)
        .withColumn(
            "spread", F.sqrt(sum_squares / (observed_count + _SPREAD_PRIOR_NIGHTS))
        )
    )


def _forecast_unknown(nights: DataFrame, coverage: float) -> DataFrame:
    """Return a forecast and prediction interval for each night where ``known`` is null."""
    nights = materialize(nights, "nights")
    forecasts = _with_forecasts(nights, _fit_population(nights))
    # Round to two decimals to limit the distinct values the exact percentile holds in memory.
    standardized_error = F.rint(F.col("error") / F.col("spread") * 100) / 100
    quantile_levels = [(1 - coverage) / 2, (1 + coverage) / 2]
    lower_quantile, upper_quantile = forecasts.agg(
        F.percentile(standardized_error, quantile_levels)
    ).first()[0] or (0.0, 0.0)
    return forecasts.where("known IS NULL").select(
        *nights.drop("known").columns,
        "forecast_minutes",
        (F.col("forecast_minutes") + F.col("spread") * min(lower_quantile, 0.0)).alias(
            "low_minutes"
        ),
        (F.col("forecast_minutes") + F.col("spread") * max(upper_quantile, 0.0)).alias(
            "high_minutes"
        ),
    )


def _filter_valid_nights(features: DataFrame) -> DataFrame:
    return features.where(
        F.col("sleep_minutes").between(SLEEP_RANGE.low, SLEEP_RANGE.high)
    )


def backtest(
    features: DataFrame, horizon: int = 7, min_nights: int = 21, coverage: float = 0.8
) -> DataFrame:
    """Hold out and forecast the last ``horizon`` nights of each person with ``min_nights`` or more.

    Held-out values appear only in ``actual_minutes`` and never leak into training.
    """
    sleep = F.col("sleep_minutes")
    recency_rank = F.row_number().over(
        Window.partitionBy("person_id").orderBy(F.desc("day"))
    )
    is_held_out = (recency_rank <= horizon) & (_per_person(F.count("*")) >= min_nights)
    nights = _filter_valid_nights(features).select(
        *DAY_KEY,
        sleep.alias("actual_minutes"),
        F.when(~is_held_out, sleep).alias("known"),
    )
    return _forecast_unknown(nights, coverage)


def outlook(
    features: DataFrame, as_of: date, horizon: int = 7, coverage: float = 0.8
) -> DataFrame:
    """Forecast the ``horizon`` calendar days after each person's latest night up to ``as_of``.

    Nights after ``as_of``, such as those with a mistyped year, are ignored.
    """
    nights = _filter_valid_nights(features).where(F.col("day") <= as_of)
    history = nights.select(*DAY_KEY, F.col("sleep_minutes").alias("known"))
    future_days = (
        history.groupBy("person_id")
        .agg(F.max("day").alias("latest"))
        .withColumn("days_on", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select("person_id", F.date_add("latest", "days_on").alias("day"))
    )
    return _forecast_unknown(
        history.unionByName(future_days, allowMissingColumns=True), coverage
    )
