"""Estimate the effect of late caffeine on sleep with person and date fixed effects.

Demeaning by person removes the person effects regardless of the number of people (the
Frisch-Waugh-Lovell theorem). This leaves a linear system with one unknown per date, so its size is
bounded by the date range. It is solved with the conjugate gradient method.
"""

from collections.abc import Callable
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayledger.errors import DayledgerError
from dayledger.execution import cached, create_summary_df
from dayledger.operators.gold import filter_valid_nights

# Both tolerances are relative to the within-person sum of squares of late caffeine.
_CONVERGENCE_TOLERANCE = 1e-20
_IDENTIFIABILITY_TOLERANCE = 1e-10

LinearOperator = Callable[[np.ndarray], np.ndarray]


def _demean_by_person(value: Column) -> Column:
    return value - F.avg(value).over(Window.partitionBy("person_id"))


def _build_date_effects_operator(
    nights: DataFrame, dates: list[date]
) -> LinearOperator:
    """Build a matrix-free operator for the system. Each matrix-vector product scans ``nights``."""

    def matvec(date_effects: np.ndarray) -> np.ndarray:
        rows = list(zip(dates, date_effects.tolist(), strict=True))
        effects_by_date = create_summary_df(
            nights.sparkSession, rows, "day date, term double"
        )
        sums = (
            nights.join(effects_by_date, "day")
            .select("day", _demean_by_person(F.col("term")).alias("term"))
            .groupBy("day")
            .sum("term")
        )
        return np.array([value for _, value in sorted(sums.collect())])

    return matvec


def _solve_conjugate_gradient(
    matvec: LinearOperator,
    rhs: np.ndarray,
    preconditioner: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve a singular but consistent system by diagonally preconditioned conjugate gradients."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / preconditioner
    error = residual @ direction
    for _ in range(10 * len(rhs) + 100):
        if error <= tolerance:
            return solution
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        previous_error = error
        error = residual @ (residual / preconditioner)
        direction = residual / preconditioner + error / previous_error * direction
    raise DayledgerError("The date terms did not converge")


def _adjusted_effect(nights: DataFrame) -> float | None:
    daily_stats = nights.groupBy("day").agg(
        *map(F.expr, ("count(*)", "sum(x)", "sum(y)", "sum(x * x)", "sum(x * y)"))
    )
    stats_rows = sorted(daily_stats.collect())
    dates = [row.day for row in stats_rows]
    counts, x, y, xx, xy = (
        np.array([row[1:] for row in stats_rows], dtype=float).reshape(-1, 5).T
    )
    if not xx.any():
        return None
    date_effects = _solve_conjugate_gradient(
        _build_date_effects_operator(nights, dates),
        x,
        counts,
        _CONVERGENCE_TOLERANCE * xx.sum(),
    )
    residual_sum_squares = xx.sum() - date_effects @ x
    if residual_sum_squares <= _IDENTIFIABILITY_TOLERANCE * xx.sum():
        return None
    return float((xy.sum() - date_effects @ y) / residual_sum_squares)


def late_caffeine_effect(features: DataFrame) -> DataFrame:
    """Return one row with the raw and adjusted difference in sleep on late-caffeine days.

    The adjustment controls for person and date. Either estimate is null if it is not identifiable.
    """
    nights = filter_valid_nights(features).select(
        "person_id",
        "day",
        "sleep_minutes",
        F.col("late_caffeine_flag").alias("late"),
        _demean_by_person(F.col("late_caffeine_flag").cast("double")).alias("x"),
        _demean_by_person(F.col("sleep_minutes")).alias("y"),
    )
    with cached(nights):
        summary = nights.selectExpr(
            "count(*)",
            "count(DISTINCT person_id)",
            "avg(sleep_minutes) FILTER (WHERE late) - avg(sleep_minutes) FILTER (WHERE NOT late)",
        ).first()
        effect = _adjusted_effect(nights)
    return create_summary_df(
        features.sparkSession,
        [(*summary, effect)],
        "person_days bigint, people bigint, raw_difference double, adjusted_effect double",
    )
