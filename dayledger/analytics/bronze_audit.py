"""Audit the parsed data against Bronze's raw values and arrival timestamps."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayledger.execution import union_all
from dayledger.functions.numbers import sum_or_zero
from dayledger.functions.text import trim_whitespace
from dayledger.functions.times import at_minute, decimal_hour, parse_either_clock
from dayledger.operators.gold import daily_flags, is_late
from dayledger.operators.joins import shuffled
from dayledger.operators.silver import (
    MEASURES,
    select_domain_rows,
    deduplicate_events,
    stage,
    typed_events,
    parse_bronze_rows,
    with_values,
)
from dayledger.schemas import CELLS, DAY_KEY, DOMAINS, EVENT_KEY, SILVER


def count_events_by_source_file(bronze: DataFrame) -> DataFrame:
    """Count distinct events per person and source file, sorted by count descending."""
    return (
        bronze.groupBy("person_id", "source_file")
        .agg(F.count_distinct("event_id").alias("row_count"))
        .orderBy(F.desc("row_count"))
    )


def find_silent_data_loss(bronze: DataFrame) -> DataFrame:
    """Return events and values that parsing drops without quarantining, one row per cell."""
    event_type = F.col("type")

    def build_loss(cell: str, event_dropped: bool) -> Column:
        return F.struct(
            F.lit(cell).alias("cell"),
            F.col("as_stored")[cell].alias("raw_value"),
            F.lit(event_dropped).alias("event_dropped"),
        )

    domains_with_ts = [domain for domain, spec in SILVER.items() if "ts" in spec.types]
    null_checks = [
        ("time_raw", event_type.isin(domains_with_ts) & F.col("ts").isNull())
    ] + [
        (cell, (event_type == domain) & F.col(measure).isNull())
        for domain, measures in MEASURES.items()
        for measure, cell in measures.items()
    ]
    lost_values = (
        F.when(is_null & (trim_whitespace(cell) != ""), build_loss(cell, False))
        for cell, is_null in null_checks
    )
    losses = (
        F.when(~event_type.isin(*DOMAINS), F.array(build_loss("type", True)))
        .when(F.col("day").isNull(), F.array(build_loss("date_raw", True)))
        .otherwise(F.array(*lost_values))
    )
    return (
        with_values(stage(bronze.withColumn("as_stored", F.struct(*CELLS))))
        .select(*EVENT_KEY, F.inline(losses), "source_file")
        .where("cell IS NOT NULL")
        .distinct()
    )


def find_silver_drift(bronze: DataFrame, silver: Mapping[str, DataFrame]) -> DataFrame:
    """Return Bronze events that are missing or outdated in Silver, which an upsert would change."""

    def find_domain_drift(domain: str) -> DataFrame:
        value_columns = [
            column for column in SILVER[domain].columns if column not in EVENT_KEY
        ]
        diff_sql = ", ".join(
            f"if(fresh.{c} <=> held.{c}, NULL, '{c}')" for c in value_columns
        )
        return (
            select_domain_rows(typed_events(bronze, domains=[domain]), domain)
            .alias("fresh")
            .join(shuffled(silver[domain]).alias("held"), list(EVENT_KEY), "left")
            .selectExpr(
                f"'{domain}' AS domain",
                *EVENT_KEY,
                "fresh.day",
                "if(held.day IS NULL, 'missing', 'outdated') AS status",
                f"if(held.day IS NULL, NULL, concat_ws(',', {diff_sql})) AS outdated_columns",
            )
            .where("NOT outdated_columns <=> ''")
        )

    return union_all(find_domain_drift(domain) for domain in silver)


def find_edited_duplicates(bronze: DataFrame) -> DataFrame:
    """Find duplicate events whose ids differ because of an edited note or a reformatted date."""
    arrival_order = F.struct("received_at", "event_id")
    groups = (
        deduplicate_events(parse_bronze_rows(bronze))
        .groupBy("person_id", "type", "day", "ts", "field1", "field2", "field3")
        .agg(
            F.min(arrival_order)["event_id"].alias("first_event_id"),
            F.max(arrival_order)["event_id"].alias("last_event_id"),
            F.count("*").alias("versions"),
            # A date has at most 12 formats, so collect_set is safe. Note cardinality is unbounded.
            F.size(F.collect_set("date_raw")).cast("bigint").alias("date_spellings"),
            F.count_distinct("notes").alias("note_versions"),
        )
    )
    count_columns = ("versions", "date_spellings", "note_versions")
    return groups.where("versions > 1").select(
        "person_id",
        "first_event_id",
        "last_event_id",
        "type",
        "day",
        "ts",
        *count_columns,
    )


def _with_arrival_delay(bronze: DataFrame) -> DataFrame:
    """Parse and deduplicate events, adding ``delay``: the days from event date to arrival date."""
    delay = F.datediff(F.col("received_at").cast("date"), "day")
    return deduplicate_events(parse_bronze_rows(bronze).withColumn("delay", delay))


def profile_late_arrivals(bronze: DataFrame) -> DataFrame:
    """Summarize arrival delays by type and arrival week, to size the refresh lookback window."""
    week_start = F.trunc(F.col("received_at").cast("date"), "week").alias("week_start")
    type_week_window = Window.partitionBy("type", "week_start")
    histogram = (
        _with_arrival_delay(bronze)
        .groupBy("type", week_start, "delay")
        .agg(F.count("*").alias("events"))
        .withColumn("through", F.sum("events").over(type_week_window.orderBy("delay")))
        .withColumn("n", F.sum("events").over(type_week_window))
    )

    def percentile(pct: int) -> Column:
        return F.min(F.when(F.col("through") * 100 >= F.col("n") * pct, F.col("delay")))

    return histogram.groupBy("type", "week_start").agg(
        F.sum("events").alias("event_count"),
        sum_or_zero(F.when(F.col("delay") < 0, F.col("events"))).alias("future_dated"),
        sum_or_zero(F.when(F.col("delay") > 7, F.col("events"))).alias("over_a_week"),
        percentile(50).alias("median_delay"),
        percentile(95).alias("p95_delay"),
        F.max("delay").alias("max_delay"),
    )


def build_point_in_time_features(bronze: DataFrame, grace_days: int = 1) -> DataFrame:
    """Compute each day's features as of ``grace_days`` later.

    ``flags_restated`` indicates whether late-arriving events changed the day's flags.
    """
    is_known = F.col("delay") <= grace_days

    def build_metrics(condition: Column) -> tuple[Column, Column, Column]:
        mg = F.when(condition, F.col("mg"))
        sleep = F.avg(F.when(condition, F.col("time_in_bed_minutes")))
        return sleep, sum_or_zero(F.when(is_late("ts"), mg)), sum_or_zero(mg)

    sleep, late_mg, total_mg = build_metrics(is_known)
    as_of_flags = daily_flags(sleep, late_mg, total_mg)
    current_flags = daily_flags(*build_metrics(F.lit(True)))
    return (
        _with_arrival_delay(bronze)
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(is_known).alias("known_events"),
            sleep.alias("sleep_minutes"),
            total_mg.alias("caffeine_mg_total"),
            late_mg.alias("caffeine_after_2pm_mg"),
            *(flag.alias(name) for name, flag in as_of_flags.items()),
            (F.array(*as_of_flags.values()) != F.array(*current_flags.values())).alias(
                "flags_restated"
            ),
        )
    )


def compare_24_hour_time_parsing(bronze: DataFrame) -> DataFrame:
    """Compare caffeine metrics with and without 24-hour time parsing, for the affected days."""
    new_ts = at_minute(F.col("day"), parse_either_clock(F.col("time_raw")))
    reparsed = parse_bronze_rows(bronze, domains=["caffeine"]).withColumn(
        "new_ts", new_ts
    )
    return (
        deduplicate_events(reparsed)
        .groupBy(*DAY_KEY)
        .agg(
            F.expr("count_if(ts IS NULL AND new_ts IS NOT NULL)").alias(
                "recovered_events"
            ),
            sum_or_zero(F.when(is_late("ts"), F.col("mg"))).alias("old_after_2pm_mg"),
            sum_or_zero(F.when(is_late("new_ts"), F.col("mg"))).alias(
                "new_after_2pm_mg"
            ),
            F.max(decimal_hour("ts")).alias("old_last_hour"),
            F.max(decimal_hour("new_ts")).alias("new_last_hour"),
        )
        .where("recovered_events > 0")
        .withColumn(
            "became_late", F.expr("new_after_2pm_mg > 0 AND NOT old_after_2pm_mg > 0")
        )
    )
