"""Test exact models against dense least squares, and others for holdout accuracy and leakage."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from dayledger.analytics.population import feature_correlations
from dayledger.models import (
    day_types,
    exertion,
    fixed_effects,
    forecast,
    low_sleep,
    regression,
)
from dayledger.queries import models, sql
from dayledger.queries.inputs import load_features
from dayledger.schemas import GOLD, SILVER
from dayledger.sources.dataset import Dataset
from tests.builders import make_df, gold_row
from tests.compare import assert_rows, sql_rows

SLEEP_ROWS_SQL = (
    f"FROM ({sql.statement('plausible')}) WHERE sleep_minutes IS NOT NULL ORDER BY ALL"
)


def to_matrix(rows, *columns):
    return np.array(
        [[getattr(row, column) for column in columns] for row in rows], dtype=float
    )


def one_hot_encode(values):
    return np.equal.outer(np.array(values), np.array(sorted(set(values)))).astype(float)


def make_gold_df(spark, *rows):
    """Build a gold DataFrame, assigning consecutive dates unless a row specifies `day`."""
    gold_rows = (
        gold_row(date(2025, 1, 1) + timedelta(days=n)) | row
        for n, row in enumerate(rows)
    )
    return make_df(spark, GOLD, gold_rows)


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_regression_matches_dense_least_squares(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    rows = sql_rows(SLEEP_ROWS_SQL, data_dir)
    design_matrix = np.column_stack(
        [np.ones(len(rows)), to_matrix(rows, *regression.PREDICTORS)]
    )
    sleep = to_matrix(rows, "sleep_minutes")[:, 0]
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, sleep)
    r_squared = float(1 - rss / (sleep.var() * len(rows)))
    terms = zip(
        ("intercept", *regression.PREDICTORS), coefficients.tolist(), strict=True
    )
    expected = [(*term, len(rows), r_squared) for term in terms]
    assert_rows(models.sleep_regression(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("late_mg", "sleep", "coefficients"),
    [
        (lambda n: 0.1, lambda n: 400 + n, [None] * 4),
        (lambda n: 0.3 * n + 1, lambda n: 400 + n, [None] * 4),
        (lambda n: n % 3, lambda n: 400.1, [400.1, 0.0, 0.0, 0.0]),
    ],
    ids=["constant predictor", "collinear predictors", "constant sleep"],
)
def test_degenerate_regressions(spark, late_mg, sleep, coefficients):
    columns = ("sleep_minutes", *regression.PREDICTORS)
    rows = (
        dict(zip(columns, (sleep(n), n, late_mg(n), n * n), strict=True))
        for n in range(20)
    )
    actual = regression.sleep_regression(make_gold_df(spark, *rows)).collect()
    assert [row.coefficient for row in actual] == pytest.approx(coefficients)
    assert {(row.days, row.r_squared) for row in actual} == {(20, None)}


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_adjusted_effect_matches_dummy_variable_regression(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    rows = sql_rows(SLEEP_ROWS_SQL, data_dir)
    late_caffeine, sleep = to_matrix(rows, "late_caffeine_flag", "sleep_minutes").T
    person_dummies = one_hot_encode([r.person_id for r in rows])
    day_dummies = one_hot_encode([r.day.toordinal() for r in rows])
    effect = np.linalg.lstsq(
        np.column_stack([late_caffeine, person_dummies, day_dummies]), sleep
    )[0][0]
    raw_difference = sleep[late_caffeine == 1].mean() - sleep[late_caffeine == 0].mean()
    effect_df = fixed_effects.late_caffeine_effect(load_features(spark, data_dir))
    assert_rows(
        effect_df,
        [(len(rows), person_dummies.shape[1], float(raw_difference), float(effect))],
    )


@pytest.mark.parametrize("follows", ["person_id", "day"])
def test_adjusted_effect_is_null_when_late_caffeine_is_collinear_with_fixed_effect(
    spark, follows
):
    rows = [
        {
            "person_id": person_id,
            "day": date(2025, 1, day),
            "sleep_minutes": 400 + person_id * day,
        }
        | {
            "late_caffeine_flag": (person_id if follows == "person_id" else day) % 2
            == 0
        }
        for person_id in range(1, 6)
        for day in range(person_id, person_id + 4)
    ]
    actual = fixed_effects.late_caffeine_effect(make_gold_df(spark, *rows)).first()
    assert actual.raw_difference is not None and actual.adjusted_effect is None


def test_low_sleep_classifier_meets_holdout_auc_threshold(spark, sample_dir):
    predictions = models.low_sleep_classifier(spark, sample_dir).collect()
    expected = [
        (row.person_id, row.day, row.sleep_minutes < 360)
        for row in sql_rows(sql.statement("sleep_daily"), sample_dir)
        if row.sleep_minutes is not None and row.day >= models.HOLDOUT_START
    ]
    assert_rows([row[:3] for row in predictions], expected)
    labels, scores = to_matrix(predictions, "low_sleep_flag", "probability").T
    assert np.greater.outer(scores[labels == 1], scores[labels == 0]).mean() >= 0.70


def test_low_sleep_classifier_has_no_target_or_future_leakage(spark, sample_dir):
    features_df = load_features(spark, sample_dir)
    cutoff = date(2025, 4, 15)
    model = low_sleep.train(features_df, before=models.HOLDOUT_START)
    perturbed_df = features_df.withColumns(
        {
            "sleep_minutes": F.expr(f"if(day >= '{cutoff}', 130, sleep_minutes)"),
            "low_sleep_flag": F.expr(f"day >= '{cutoff}' OR low_sleep_flag"),
            "caffeine_mg_total": F.expr(
                f"if(day > '{cutoff}', 999, caffeine_mg_total)"
            ),
        }
    )

    def collect_scores(df):
        scored_df = low_sleep.score(df, model, since=cutoff).where(
            F.col("day") == cutoff
        )
        return sorted(scored_df.select("person_id", "probability").collect())

    assert collect_scores(features_df) == collect_scores(perturbed_df) != []


def test_low_sleep_classifier_handles_single_class_training_data(spark):
    gold_df = make_gold_df(
        spark, {"sleep_minutes": 480}, {"sleep_minutes": 480}, {"person_id": 2}
    )
    model = low_sleep.train(gold_df, before=date(2025, 1, 3))
    assert_rows(
        low_sleep.score(gold_df, model, date(2025, 1, 3)).select("probability"),
        [(0.25,)],
    )


def test_forecast_beats_naive_baseline_and_is_calibrated(spark, sample_dir):
    history_by_person = {}
    for row in sql_rows(
        f"FROM ({sql.statement('sleep_daily')}) ORDER BY day", sample_dir
    ):
        if 120 <= (row.sleep_minutes or 0) <= 900:
            history_by_person.setdefault(row.person_id, []).append(
                (row.day, row.sleep_minutes)
            )
    holdout = [
        (p, *night)
        for p, history in history_by_person.items()
        if len(history) >= 21
        for night in history[-7:]
    ]
    forecasts = models.sleep_forecast(spark, sample_dir).collect()
    assert_rows([row[:3] for row in forecasts], holdout)
    actual, predicted, lower, upper = np.array([row[2:] for row in forecasts]).T
    baseline = np.array([history_by_person[row.person_id][-8][1] for row in forecasts])
    assert np.abs(actual - predicted).mean() <= 0.9 * np.abs(actual - baseline).mean()
    assert 0.7 <= ((lower <= actual) & (actual <= upper)).mean() <= 0.9


def test_forecast_ignores_holdout_values(spark):
    def collect_forecasts(holdout_minutes):
        minutes = [400 + 7 * (n % 5) for n in range(14)] + [holdout_minutes] * 7
        gold_df = make_gold_df(spark, *({"sleep_minutes": value} for value in minutes))
        return forecast.backtest(gold_df).drop("actual_minutes").collect()

    assert len(collect_forecasts(120)) == 7
    assert_rows(collect_forecasts(120), collect_forecasts(900))


def test_outlook_extrapolates_person_level_and_weekly_seasonality(spark):
    def expected_minutes(person_id, day):
        return 300 + 100 * person_id + (60 if day.weekday() == 5 else 0)

    days = [date(2025, 1, 1) + timedelta(days=n) for n in range(147)]
    rows = (
        {
            "person_id": person_id,
            "day": day,
            "sleep_minutes": expected_minutes(person_id, day),
        }
        for person_id in (1, 2)
        for day in days[:-7]
    )
    future_dated_row = {"person_id": 1, "day": date(2068, 1, 1), "sleep_minutes": 900}
    forecasts = forecast.outlook(
        make_gold_df(spark, *rows, future_dated_row), as_of=date(2026, 1, 1)
    ).collect()
    assert sorted(row[:2] for row in forecasts) == [
        (p, day) for p in (1, 2) for day in days[-7:]
    ]
    for row in forecasts:
        assert row.forecast_minutes == pytest.approx(
            expected_minutes(row.person_id, row.day), abs=1
        )
        assert row.low_minutes <= row.forecast_minutes <= row.high_minutes


def test_rpe_imputation_beats_mean_baseline(spark, sample_dir, either_join):
    predictions = models.rpe_imputation(spark, sample_dir).collect()
    training_predicate = "(rpe BETWEEN 1 AND 10 AND day < '2025-03-01') IS TRUE"
    non_training_rows = sql_rows(
        f"FROM silver_workout WHERE NOT {training_predicate}", sample_dir
    )
    roles = {True: "test", False: "impute"}
    assert_rows(
        [row[:4] for row in predictions],
        [
            (r.person_id, r.event_id, roles[1 <= (r.rpe or 0) <= 10], r.rpe)
            for r in non_training_rows
        ],
    )
    mean = to_matrix(
        sql_rows(f"FROM silver_workout WHERE {training_predicate}", sample_dir), "rpe"
    ).mean()
    rpe, predicted = to_matrix(
        [row for row in predictions if row.role == "test"], "rpe", "predicted_rpe"
    ).T
    assert np.linalg.norm(rpe - predicted) <= 0.75 * np.linalg.norm(rpe - mean)


def test_imputed_rpe_is_in_range_and_ignores_holdout_labels(spark, awkward_dir):
    workouts_df = Dataset(spark, awkward_dir).read(SILVER["workout"])
    perturbed_df = workouts_df.withColumn(
        "rpe", F.expr("if(day >= '2025-03-01', 2, rpe)")
    )
    original_predictions, perturbed_predictions = (
        exertion.impute_rpe(df, date(2025, 3, 1)).drop("role", "rpe").collect()
        for df in (workouts_df, perturbed_df)
    )
    assert all(1 <= row.predicted_rpe <= 10 for row in original_predictions)
    assert_rows(original_predictions, perturbed_predictions)


def test_day_type_clusters_converge_with_low_inertia(spark, sample_dir):
    rows = sql_rows(SLEEP_ROWS_SQL, sample_dir)
    assignments = sorted(models.day_type_clusters(spark, sample_dir).collect())
    assert [row[:2] for row in assignments] == [
        (row.person_id, row.day) for row in rows
    ]
    points, labels = to_matrix(rows, *day_types.DIMENSIONS), np.array(
        [row[2] for row in assignments]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.55 * (points**2).sum()


@pytest.mark.parametrize(
    "levels", [[400], [400, 500, 800], [400, 400.5, 401, 402, 900]]
)
def test_low_cardinality_input_yields_one_cluster_per_distinct_point(spark, levels):
    gold_df = make_gold_df(spark, *({"sleep_minutes": level} for level in levels * 3))
    summary_df = day_types.describe_clusters(day_types.cluster_days(gold_df))
    assert_rows(
        summary_df.select("days", "sleep_minutes"),
        [(3, float(level)) for level in levels],
    )


@pytest.mark.parametrize("days", [1, 10])
def test_correlations_are_null_for_constant_and_missing_features(spark, days):
    sleep = [400.0 + 7 * (n % 4) for n in range(days)]
    calories = [2000.0 + n * n for n in range(days)]
    rows = [
        {"sleep_minutes": s, "calories": c, "protein_g": 0.1}
        for s, c in zip(sleep, calories)
    ]
    actual = {
        row[:2]: row[2:]
        for row in feature_correlations(make_gold_df(spark, *rows)).collect()
    }
    expected = pytest.approx(np.corrcoef(sleep, calories)[0, 1]) if days > 1 else None
    assert actual.pop(("calories", "sleep_minutes")) == (days, expected)
    assert actual["protein_g", "sleep_minutes"] == (days, None)
    assert actual["sleep_minutes", "workout_minutes"] == (days, None)
    assert actual["avg_rpe", "sleep_minutes"] == (0, None)
    assert [correlation for _, correlation in actual.values()] == [None] * 27
