"""Impute missing or invalid ratings of perceived exertion (RPE) for workouts.

RPE is modelled as the global mean plus activity, person and duration effects. Each effect is the
shrunken mean of the residuals from the preceding effects, so an unseen activity or person
contributes zero. Effects are stored as tables, so they can scale with the data.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.execution import materialize
from dayledger.functions.numbers import clamp
from dayledger.functions.text import folded
from dayledger.operators.joins import broadcast_or_salted_join
from dayledger.schemas import EVENT_KEY

LOWEST_RPE, HIGHEST_RPE = 1, 10

# Factors in fitting order, each with the workout count at which shrinkage halves its effect.
_SHRINKAGE = {"activity": 1, "person_id": 2, "length": 20}


def _factors() -> dict[str, Column]:
    workout_type = folded("workout_type")
    # Fall back to the notes when the type is blank, since they often identify the activity.
    activity = F.xxhash64(workout_type, F.when(workout_type == "", folded("notes")))
    quarter_hours = F.floor(clamp(F.col("duration_minutes"), 0, 180) / 15)
    return {"activity": activity, "length": F.coalesce(quarter_hours, F.lit(-1))}


def impute_rpe(workouts: DataFrame, train_before: date) -> DataFrame:
    """Train on rated workouts before ``train_before`` and predict RPE for all other workouts.

    ``role`` is ``test`` for rows with a valid rating to evaluate against, and ``impute`` otherwise.
    """
    is_rated = F.col("rpe").between(LOWEST_RPE, HIGHEST_RPE).eqNullSafe(True)
    is_training = is_rated & (F.col("day") < train_before)
    mean_rpe = workouts.where(is_training).agg(F.avg("rpe")).first()[0]
    baseline = F.lit(mean_rpe or (LOWEST_RPE + HIGHEST_RPE) / 2)
    estimates = workouts.withColumns(_factors() | {"estimate": baseline})
    for factor, shrinkage in _SHRINKAGE.items():
        effect = F.sum(F.col("rpe") - F.col("estimate")) / (F.count("*") + shrinkage)
        effects = materialize(
            estimates.where(is_training).groupBy(factor).agg(effect.alias("effect")),
            f"{factor}-effects",
        )
        estimates = (
            broadcast_or_salted_join(
                estimates, effects, [factor], "event_id", effects.count()
            )
            .withColumn("estimate", F.expr("estimate + coalesce(effect, 0)"))
            .drop("effect")
        )
    return estimates.where(~is_training).select(
        *EVENT_KEY,
        F.when(is_rated, "test").otherwise("impute").alias("role"),
        "rpe",
        clamp(F.col("estimate"), LOWEST_RPE, HIGHEST_RPE).alias("predicted_rpe"),
    )
