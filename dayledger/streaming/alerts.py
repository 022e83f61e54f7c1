"""Streaming jobs that maintain tables of active alerts. Later events can update or retract them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dayledger.execution import cached
from dayledger.operators.gold import daily_features
from dayledger.operators.joins import semi_join
from dayledger.operators.screening import validate_deliveries
from dayledger.rules import THRESHOLDS, Thresholds
from dayledger.schemas import DAY_KEY, TableSpec
from dayledger.sources.deliveries import read_deliveries
from dayledger.storage.months import month_of
from dayledger.storage.warehouse import Warehouse
from dayledger.streaming.events import event_stream
from dayledger.streaming.runner import start

CAFFEINE_BY_MINUTE = TableSpec(
    "caffeine_by_minute",
    {"person_id": "bigint", "day": "date", "ts": "timestamp_ntz", "mg": "double"},
    (*DAY_KEY, "ts"),
)

HIGH_CAFFEINE_ALERTS = TableSpec(
    "high_caffeine_alerts",
    {
        "person_id": "bigint",
        "day": "date",
        "crossed_at": "timestamp_ntz",
        "mg_at_crossing": "double",
        "caffeine_mg_total": "double",
    },
    DAY_KEY,
)

LATE_CAFFEINE_LOW_SLEEP = TableSpec(
    "late_caffeine_low_sleep",
    {
        "person_id": "bigint",
        "day": "date",
        "sleep_minutes": "double",
        "caffeine_after_2pm_mg": "double",
        "last_caffeine_hour": "double",
    },
    DAY_KEY,
)


def find_limit_crossings(minute_totals: DataFrame, limit_mg: float) -> DataFrame:
    """Return each person's daily caffeine total and when it first exceeded the limit, if ever."""
    running_total = F.sum("mg").over(Window.partitionBy(*DAY_KEY).orderBy("ts"))
    exceeded_at = F.when(F.col("running") > limit_mg, F.col("ts"))
    return (
        minute_totals.withColumn("running", running_total)
        .groupBy(*DAY_KEY)
        .agg(
            F.min(exceeded_at).alias("crossed_at"),
            F.min_by("running", exceeded_at).alias("mg_at_crossing"),
            F.max_by("running", "ts").alias("caffeine_mg_total"),
        )
    )


def start_high_caffeine_alerts(
    warehouse: Warehouse,
    caffeine_log: DataFrame,
    every: str | None = None,
    thresholds: Thresholds = THRESHOLDS,
) -> list[StreamingQuery]:
    """Maintain a table of days over the caffeine limit, with the time it was first exceeded.

    The stream pre-aggregates caffeine per minute, so recomputing a day needs at most 1,440 rows,
    regardless of how many events the account has.
    """
    minute_table = warehouse.keyed_table(CAFFEINE_BY_MINUTE)
    alerts_table = warehouse.keyed_table(HIGH_CAFFEINE_ALERTS)
    limit_mg = thresholds.high_caffeine_mg

    def write_batch(batch_df: DataFrame, _tag: str) -> None:
        with cached(batch_df) as changes:
            count, months = changes.agg(F.count("*"), F.collect_set(month_of())).first()
            minute_table.merge(changes)
            affected_df = semi_join(
                minute_table.read(months), changes.select(*DAY_KEY), count
            )
            daily_df = find_limit_crossings(affected_df, limit_mg)
            alerts_table.merge(
                daily_df, delete_where=F.col("caffeine_mg_total") <= limit_mg
            )

    minute_totals = (
        event_stream(
            validate_deliveries(
                read_deliveries(warehouse.spark, logs={"caffeine": caffeine_log})
            )
        )
        .where("mg IS NOT NULL")
        .groupBy(*CAFFEINE_BY_MINUTE.key)
        .agg(F.sum("mg").alias("mg"))
    )
    return [
        start(warehouse, HIGH_CAFFEINE_ALERTS.name, minute_totals, write_batch, every)
    ]


def start_late_caffeine_low_sleep(
    warehouse: Warehouse,
    sleep_log: DataFrame,
    caffeine_log: DataFrame,
    every: str | None = None,
    thresholds: Thresholds = THRESHOLDS,
) -> list[StreamingQuery]:
    """Maintain a table of days with both late caffeine and low sleep.

    The streams are combined in one daily aggregation rather than a stream-stream join, so either
    side can arrive arbitrarily late and an alert can be retracted.
    """
    alerts_table = warehouse.keyed_table(LATE_CAFFEINE_LOW_SLEEP)

    def write_batch(batch_df: DataFrame, _tag: str) -> None:
        is_alert = F.col("low_sleep_flag") & F.col("late_caffeine_flag")
        alerts_table.merge(batch_df, delete_where=~is_alert)

    records = read_deliveries(
        warehouse.spark, logs={"sleep": sleep_log, "caffeine": caffeine_log}
    )
    daily_df = daily_features(event_stream(validate_deliveries(records)), thresholds)
    return [
        start(warehouse, LATE_CAFFEINE_LOW_SLEEP.name, daily_df, write_batch, every)
    ]
