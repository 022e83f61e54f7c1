"""Data quality checks that return violation counts as DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.execution import materialize_with_count, union_all
from dayledger.functions.numbers import sum_or_zero
from dayledger.operators import sieve
from dayledger.operators.gold import is_out_of_range
from dayledger.operators.joins import exceeds_broadcast_limit, broadcast_if_small
from dayledger.rules import EXPECTED_RANGES, ExpectedRange
from dayledger.schemas import DAY_KEY, EVENT_KEY, FLAGS

UNIQUE_DAY = "unique_day"
UNIQUE_EVENT_ID = "unique_event_id"

NON_NEGATIVE_FEATURES = (
    "sleep_minutes",
    "caffeine_mg_total",
    "caffeine_after_2pm_mg",
    "workout_minutes",
    "workouts",
    "calories",
    "protein_g",
)
BOOLEAN_SPELLINGS = ("true", "false", "1", "0")


def count_gold_violations(
    gold: DataFrame,
    ranges: Sequence[ExpectedRange] = EXPECTED_RANGES,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count total rows (``gold_rows``), duplicate day keys and rows outside each range."""
    per_day = gold.groupBy(*DAY_KEY).agg(
        F.count("*").alias("copies"),
        *(
            F.count_if(is_out_of_range(F.col(r.feature), r)).alias(r.check)
            for r in ranges
        ),
    )
    return per_day.groupBy(*group_cols).agg(
        sum_or_zero("copies").alias("gold_rows"),
        F.count_if(F.col("copies") > 1).alias(UNIQUE_DAY),
        *(sum_or_zero(r.check).alias(r.check) for r in ranges),
    )


def bronze_violations(
    bronze: DataFrame, group_cols: Sequence[str] = (), size_hint: int = 0
) -> DataFrame:
    """Count total rows (``bronze_rows``) and duplicate event keys (once per key, not per row).

    If ``size_hint`` exceeds the broadcast limit, only the IDs of candidate duplicates are shuffled.
    """
    keys_df = bronze.select(*EVENT_KEY)
    count_expr = F.count("*").alias("copies")
    if exceeds_broadcast_limit(size_hint):
        candidate_keys, unique_keys = sieve.split(
            keys_df, sieve.build_duplicate_key_filter(keys_df, EVENT_KEY), EVENT_KEY
        )
        candidate_counts = candidate_keys.groupBy(*EVENT_KEY).agg(count_expr)
        per_event = candidate_counts.unionByName(
            unique_keys.withColumn("copies", F.lit(1))
        )
    else:
        per_event = keys_df.groupBy(*EVENT_KEY).agg(count_expr)
    return per_event.groupBy(*group_cols).agg(
        sum_or_zero("copies").alias("bronze_rows"),
        F.count_if(F.col("copies") > 1).alias(UNIQUE_EVENT_ID),
    )


def check_quality_per_person(
    bronze: DataFrame,
    quarantine: DataFrame,
    gold: DataFrame,
    ranges: Sequence[ExpectedRange] = EXPECTED_RANGES,
) -> DataFrame:
    """Return each person's row counts and first failed check, if any.

    Quarantined rows are counted but never fail a check, since quarantining is expected behaviour.
    """
    person_key = ["person_id"]
    counts = (
        bronze_violations(bronze, person_key)
        .join(count_gold_violations(gold, ranges, person_key), person_key, "full")
        .join(
            quarantine.groupBy(person_key).agg(F.count("*").alias("dead_row_count")),
            person_key,
            "full",
        )
        .fillna(0)
    )
    checks = [UNIQUE_EVENT_ID, *(expected.check for expected in ranges)]
    failed_check = F.coalesce(*(F.when(F.col(check) > 0, check) for check in checks))
    return counts.select(
        "person_id",
        failed_check.isNull().alias("passed"),
        failed_check.alias("failed_check"),
        F.coalesce(*(F.nullifzero(check) for check in checks), F.lit(0)).alias(
            "violations"
        ),
        F.col("bronze_rows").alias("raw_event_rows"),
        "dead_row_count",
        F.col("gold_rows").alias("gold_days"),
    )


def range_violations(
    silver: Mapping[str, DataFrame], ranges: Sequence[ExpectedRange] = EXPECTED_RANGES
) -> DataFrame:
    """Find out-of-range days and the event most likely to have caused each violation.

    The suspect is the day's smallest entry if below the range, or its largest if above. Violations
    are detected from amounts alone, so event IDs are compared only for the failing days.
    """

    def select_entries(expected: ExpectedRange) -> DataFrame:
        return silver[expected.domain].selectExpr(
            *DAY_KEY,
            f"'{expected.check}' AS check_name",
            f"double({expected.measure}) AS amount",
            "event_id",
        )

    def find_failing_days(expected: ExpectedRange) -> DataFrame:
        daily_value = F.call_function(expected.aggregate, F.col("amount"))
        is_below = daily_value < expected.low
        grouped_by_day = select_entries(expected).groupBy(*DAY_KEY, "check_name")
        return grouped_by_day.agg(
            daily_value.alias("daily_value"),
            F.when(is_below, "below").otherwise("above").alias("side"),
            F.count("*").alias("entries"),
            F.when(is_below, F.min("amount"))
            .otherwise(F.max("amount"))
            .alias("amount"),
        ).where(is_out_of_range(F.col("daily_value"), expected))

    failing_days, row_count = materialize_with_count(
        union_all(map(find_failing_days, ranges)), "failing-days"
    )
    return (
        union_all(map(select_entries, ranges))
        .join(
            broadcast_if_small(failing_days, row_count),
            [*DAY_KEY, "check_name", "amount"],
        )
        .groupBy(failing_days.drop("amount").columns)
        .agg(F.min("event_id").alias("suspect_event_id"))
    )


def check_export_invariants(export: DataFrame) -> DataFrame:
    """Check a Gold export, read as strings, for duplicate days, negative metrics and invalid flags.

    Empty values pass, and columns missing from the export are skipped.
    """
    column_checks = [
        ("non_negative", column, F.col(column).try_cast("double") < 0)
        for column in NON_NEGATIVE_FEATURES
        if column in export.columns
    ] + [
        ("boolean_like", column, ~F.lower(column).isin("", *BOOLEAN_SPELLINGS))
        for column in FLAGS
        if column in export.columns
    ]
    per_day = export.groupBy(
        [column for column in DAY_KEY if column in export.columns]
    ).agg(
        (F.count("*") > 1).cast("bigint").alias("bad_day"),
        *(
            F.count_if(is_violation).alias(f"bad_{column}")
            for _, column, is_violation in column_checks
        ),
    )
    checks = [
        (UNIQUE_DAY, "day"),
        *((check, column) for check, column, _ in column_checks),
    ]
    results = (
        F.struct(
            F.lit(check).alias("check_name"),
            F.lit(column).alias("column_name"),
            sum_or_zero(f"bad_{column}").alias("violations"),
        )
        for check, column in checks
    )
    report = per_day.agg(F.array(*results).alias("results")).select(F.inline("results"))
    return report.withColumn("passed", F.col("violations") == 0)
