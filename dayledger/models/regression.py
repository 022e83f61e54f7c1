"""Ordinary least squares (OLS) regressions of daily sleep duration, fitted on valid days."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.execution import create_summary_df
from dayledger.operators.gold import filter_valid_nights

PREDICTORS = ("caffeine_mg_total", "caffeine_after_2pm_mg", "workout_minutes")

# Predictors count as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12


def _compute_moments(
    df: DataFrame, columns: list[str]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Compute the row count, means and covariance matrix in one pass.

    Constant columns have exactly zero variance.
    """
    pairs = combinations_with_replacement(columns, 2)
    stats = df.agg(
        F.count("*").alias("n"),
        F.array(*map(F.avg, columns)).alias("means"),
        F.array(*(F.min(column) < F.max(column) for column in columns)).alias("varies"),
        F.array(*(F.covar_pop(a, b) for a, b in pairs)).alias("upper"),
    ).first()
    covariance = np.zeros((len(columns), len(columns)))
    covariance[np.triu_indices(len(columns))] = np.array(stats.upper, dtype=float)
    covariance += np.triu(covariance, 1).T
    has_variance = np.array(stats.varies, dtype=bool)
    covariance[~np.outer(has_variance, has_variance)] = 0
    return stats.n, np.array(stats.means, dtype=float), covariance


def _solve_ols_slopes(covariance: np.ndarray) -> np.ndarray | None:
    """Return OLS slopes of the last variable on the others, or None if there is no unique fit."""
    stddevs = np.sqrt(np.diag(covariance)[:-1])
    if not (np.isfinite(covariance).all() and stddevs.all()):
        return None
    correlation = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE:
        return None
    return np.linalg.solve(correlation, covariance[:-1, -1] / stddevs) / stddevs


def sleep_regression(features: DataFrame) -> DataFrame:
    """Regress sleep on caffeine, late caffeine and exercise, returning one row per model term."""
    n_days, means, covariance = _compute_moments(
        filter_valid_nights(features), [*PREDICTORS, "sleep_minutes"]
    )
    terms = ("intercept", *PREDICTORS)
    coefficients, r_squared = [None] * len(terms), None
    if (slopes := _solve_ols_slopes(covariance)) is not None:
        coefficients = [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]
        if covariance[-1, -1] > 0:
            r_squared = float(slopes @ covariance[:-1, -1] / covariance[-1, -1])
    return create_summary_df(
        features.sparkSession,
        [
            (term, value, n_days, r_squared)
            for term, value in zip(terms, coefficients, strict=True)
        ],
        "term string, coefficient double, days bigint, r_squared double",
    )


def caffeine_sensitivity(features: DataFrame, min_days: int = 7) -> DataFrame:
    """Regress sleep on late caffeine for each person, returning the intercept and slope per 100 mg.

    Both are null with fewer than ``min_days`` days, or if late caffeine intake is constant.
    """
    sleep = F.col("sleep_minutes")
    dose = F.col("caffeine_after_2pm_mg") / 100
    can_fit = (F.count("*") >= min_days) & (F.min(dose) < F.max(dose))
    return (
        filter_valid_nights(features)
        .groupBy("person_id")
        .agg(
            F.count("*").alias("days"),
            F.when(can_fit, F.regr_intercept(sleep, dose)).alias("baseline_minutes"),
            F.when(can_fit, F.regr_slope(sleep, dose)).alias("minutes_per_100_mg"),
        )
    )
