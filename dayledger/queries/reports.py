"""Dashboard data and analytical reports."""

from pyspark.sql import DataFrame, SparkSession

from dayledger.analytics import (
    accounts,
    caffeine,
    dashboard,
    personal,
    population,
    workouts,
)
from dayledger.queries.inputs import (
    Source,
    load_features,
    read_silver_events,
    read_silver_tables,
    read_table,
)
from dayledger.schemas import EXPORT_FILES, GOLD, SILVER
from dayledger.sources.dataset import Dataset
from dayledger.storage.warehouse import Warehouse


def _exported_features(spark: SparkSession, source: Source) -> DataFrame:
    """Round-trip the daily features through the CSV export to match what a dashboard reads."""
    export = Warehouse.in_scratch(spark).export
    export.write(load_features(spark, source))
    return export.read()


def dashboard_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the four summary metrics for each person."""
    return dashboard.summary(_exported_features(spark, source))


def dashboard_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Return the dashboard's unsmoothed daily time series."""
    return dashboard.trends(_exported_features(spark, source))


def dashboard_flag_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return each day's three flags and their underlying metrics."""
    return dashboard.flag_report(_exported_features(spark, source))


def dashboard_gold_preview(spark: SparkSession, source: Source) -> DataFrame:
    """Return all rows of the Gold export, with sleep in hours."""
    return dashboard.preview(_exported_features(spark, source))


def late_caffeine_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return days with caffeine at or after 2 PM, along with same-day sleep."""
    return dashboard.late_caffeine_days(
        load_features(spark, source, "sleep", "caffeine")
    )


def sleep_by_late_caffeine(spark: SparkSession, source: Source) -> DataFrame:
    """Compare mean sleep with and without late caffeine.

    Also registers the temp view ``daily_features`` for further SQL queries.
    """
    features = load_features(spark, source)
    features.createOrReplaceTempView(GOLD.name)
    return dashboard.sleep_by_late_caffeine(features)


def weekly_monthly_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each person's daily features by week and by month."""
    return personal.period_summary(load_features(spark, source))


def rolling_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Smooth each person's time series over trailing 7-day and 28-day windows."""
    return personal.rolling_trends(load_features(spark, source))


def calendar_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Build a date spine for each person and forward-fill sleep values."""
    return personal.calendar_coverage(load_features(spark, source))


def flag_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find each person's consecutive-day streaks for logging and for each flag."""
    return personal.flag_streaks(load_features(spark, source))


def personal_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Find days that are outliers relative to each person's baseline."""
    events = read_silver_events(spark, source, "sleep", "caffeine", "nutrition")
    return personal.find_personal_outliers(events)


def sleep_debt(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each person's cumulative sleep deficit against a six-hour target."""
    return personal.sleep_debt(load_features(spark, source, "sleep"))


def nutrition_by_training_day(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each person's calories and protein on workout days and rest days."""
    return personal.nutrition_by_training_day(
        load_features(spark, source, "nutrition", "workout")
    )


def population_daily_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sleep, caffeine, workouts and flags by day across all people."""
    return population.daily_trends(
        load_features(spark, source), load_features(spark, source, "sleep")
    )


def logging_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly logging retention, measured from each person's first entry."""
    return population.logging_retention(read_silver_events(spark, source))


def sleep_by_last_caffeine_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize same-day and next-day sleep by the hour of the last caffeine intake."""
    return population.sleep_by_last_caffeine_hour(load_features(spark, source))


def feature_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute correlations between daily features over days with plausible values."""
    return population.feature_correlations(load_features(spark, source))


def sleep_by_note_word(spark: SparkSession, source: Source) -> DataFrame:
    """Find words in sleep notes that are associated with low sleep."""
    return population.sleep_by_note_word(read_table(spark, source, SILVER["sleep"]))


def approx_active_people(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of active people per day, week and four-week period."""
    return population.estimate_active_people(read_silver_events(spark, source))


def approx_feature_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate monthly percentiles of daily sleep, caffeine and workout minutes."""
    return population.feature_quantiles(load_features(spark, source))


def caffeine_source_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's top three caffeine sources."""
    return caffeine.top_caffeine_sources(read_table(spark, source, SILVER["caffeine"]))


def caffeine_before_workout(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each workout with the latest caffeine intake and the preceding three hours' total."""
    silver = read_silver_tables(spark, source, "workout", "caffeine")
    return caffeine.caffeine_before_workouts(silver["workout"], silver["caffeine"])


def residual_caffeine(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the residual caffeine at each midnight."""
    return caffeine.residual_at_midnight(read_table(spark, source, SILVER["caffeine"]))


def workout_type_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize volume and intensity by workout type and month."""
    return workouts.summarize_by_type(read_table(spark, source, SILVER["workout"]))


def workout_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Merge overlapping workout entries into sessions."""
    return workouts.sessionize_workouts(read_table(spark, source, SILVER["workout"]))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by uploading the same exports."""
    return accounts.find_linked_accounts(Dataset(spark, data_dir).read(EXPORT_FILES))
