"""Exact medians of groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayledger.operators.joins import shuffled

# Values in the same bucket are within about 0.1% of each other.
_BUCKETS_PER_LOG_UNIT = 1000


def _log_bucket(value: Column) -> Column:
    """Map a value to a log-scale bucket. The mapping is monotonically non-decreasing."""
    return F.rint(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def _contains_median(count_col: str, cumulative_col: str) -> Column:
    """Return whether ``count_col`` ranks ending at ``cumulative_col`` include a median rank."""
    return F.expr(
        f"{cumulative_col} >= (n + 1) DIV 2 AND {cumulative_col} - {count_col} <= n DIV 2"
    )


def exact_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Compute each group's median of non-null values, averaging the middle two for even counts.

    Spark's ``median`` collects all distinct values of a group in one task. This function instead
    counts each value, locates the median with a fine-grained histogram, and sorts only that bucket.
    Groups with only null values are omitted. The ``group_cols`` columns must not contain nulls. For
    pre-aggregated input, ``weight`` names the column holding each row's frequency.
    """
    value_counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.sum(weight or F.lit(1)).alias("equal_rows"))
        .withColumn("band", _log_bucket(F.col(value_col)))
    )
    group_window = Window.partitionBy(*group_cols)
    median_buckets = (
        value_counts.groupBy(*group_cols, "band")
        .agg(F.sum("equal_rows").alias("band_rows"))
        .withColumn(
            "through_band", F.sum("band_rows").over(group_window.orderBy("band"))
        )
        .withColumn("n", F.sum("band_rows").over(group_window))
        .where(_contains_median("band_rows", "through_band"))
    )
    bucket_running_count = F.sum("equal_rows").over(
        Window.partitionBy(*group_cols, "band").orderBy(value_col)
    )
    return (
        value_counts.join(shuffled(median_buckets), [*group_cols, "band"])
        .withColumn(
            "through_value",
            F.col("through_band") - F.col("band_rows") + bucket_running_count,
        )
        .where(_contains_median("equal_rows", "through_value"))
        .groupBy(*group_cols)
        .agg(F.avg(value_col).alias(output_col))
    )
