"""K-means clustering of days by sleep, caffeine and exercise."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.execution import cached, materialize, run_concurrently
from dayledger.operators.gold import filter_valid_nights
from dayledger.schemas import DAY_KEY, TableSpec

DIMENSIONS = (
    "sleep_minutes",
    "caffeine_mg_total",
    "caffeine_after_2pm_mg",
    "workout_minutes",
)

DAY_TYPES = TableSpec(
    "day_types",
    {"cluster_no": "int", "days": "bigint", **dict.fromkeys(DIMENSIONS, "double")},
)


def _scaling_stats(dimension: str) -> Column:
    """Aggregate a dimension's mean and unit-variance scaling factor (0 if it is constant)."""
    has_variance = F.min(dimension) < F.max(dimension)
    factor = F.coalesce(
        F.when(has_variance, F.try_divide(F.lit(1), F.stddev_pop(dimension))), F.lit(0)
    )
    return F.struct(F.avg(dimension).alias("mean"), factor.alias("factor")).alias(
        dimension
    )


def _fit_best_kmeans(points: DataFrame, n_clusters: int, n_init: int) -> KMeansModel:
    """Fit several seeds concurrently and keep the lowest-cost model to avoid poor local optima."""

    def fit(seed: int) -> KMeansModel:
        # One init step per cluster finds enough centroids even if outliers dominate early steps.
        return KMeans(
            k=n_clusters, seed=seed, initSteps=n_clusters, maxIter=100, tol=5e-3
        ).fit(points)

    models = run_concurrently(
        points.sparkSession, [partial(fit, seed) for seed in range(n_init)]
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def cluster_days(
    features: DataFrame, n_clusters: int = 5, n_init: int = 3
) -> DataFrame:
    """Assign a ``cluster_no`` to each valid day with sleep data, using standardized dimensions."""
    days = materialize(
        filter_valid_nights(features).select(*DAY_KEY, *DIMENSIONS), "days"
    )
    scales = days.agg(*map(_scaling_stats, DIMENSIONS)).first()
    if not any(scale.factor for scale in scales):
        return days.withColumn("cluster_no", F.lit(0))
    scaled_columns = (
        (F.col(name) - scales[name].mean) * scales[name].factor for name in DIMENSIONS
    )
    vectorized_days = days.withColumn(
        "features", array_to_vector(F.array(*scaled_columns))
    )
    with cached(vectorized_days.select("features")) as points:
        model = _fit_best_kmeans(points, n_clusters, n_init)
    return model.transform(vectorized_days).select(
        *days.columns, F.col("prediction").alias("cluster_no")
    )


def describe_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and its centroid in the original units."""
    return clustered.groupBy("cluster_no").agg(
        F.count("*").alias("days"), *(F.avg(name).alias(name) for name in DIMENSIONS)
    )
