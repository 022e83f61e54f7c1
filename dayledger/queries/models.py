"""Queries that fit and apply the statistical models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dayledger.models import (
    day_types,
    exertion,
    fixed_effects,
    forecast,
    low_sleep,
    regression,
)
from dayledger.queries.inputs import Source, load_features, get_model_store, read_table
from dayledger.schemas import DAY_KEY, SILVER

# Train/test split: models are trained on days before this date and tested on the rest.
HOLDOUT_START = date(2025, 3, 1)


def _activity_features(spark: SparkSession, source: Source) -> DataFrame:
    return load_features(spark, source, "sleep", "caffeine", "workout")


def sleep_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a least-squares regression of sleep on caffeine, late caffeine and workout minutes."""
    return regression.sleep_regression(_activity_features(spark, source))


def personal_caffeine_sensitivity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each person's change in sleep minutes per 100 mg of late caffeine."""
    return regression.caffeine_sensitivity(_activity_features(spark, source))


def late_caffeine_adjusted_effect(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the effect of late caffeine on sleep, with person and date fixed effects."""
    return fixed_effects.late_caffeine_effect(_activity_features(spark, source))


def low_sleep_classifier(spark: SparkSession, source: Source) -> DataFrame:
    """Train and save the low-sleep model, then score the holdout nights with the saved model."""
    features_df = load_features(spark, source)
    model_table = get_model_store(spark, source).table(low_sleep.LOW_SLEEP_MODEL)
    model_df = model_table.replace(low_sleep.train(features_df, before=HOLDOUT_START))
    scored_df = low_sleep.score(features_df, model_df, since=HOLDOUT_START)
    return scored_df.where("sleep_minutes IS NOT NULL").drop("sleep_minutes")


def sleep_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest sleep forecasts, with 80% intervals, against each person's last seven nights."""
    return forecast.backtest(load_features(spark, source, "sleep"))


def sleep_outlook(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Forecast sleep, with 80% intervals, for the week after each person's latest night to date."""
    return forecast.outlook(
        load_features(spark, source, "sleep"), as_of or date.today()
    )


def rpe_imputation(spark: SparkSession, source: Source) -> DataFrame:
    """Impute the rating of perceived exertion (RPE) for unrated and holdout workouts."""
    return exertion.impute_rpe(
        read_table(spark, source, SILVER["workout"]), HOLDOUT_START
    )


def day_type_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each day to one of five clusters and save the cluster sizes and means."""
    clustered_df = day_types.cluster_days(_activity_features(spark, source))
    model_table = get_model_store(spark, source).table(day_types.DAY_TYPES)
    model_table.replace(day_types.describe_clusters(clustered_df))
    return clustered_df.select(*DAY_KEY, "cluster_no")
