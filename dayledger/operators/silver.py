"""Parse raw Bronze strings into typed events.

An *events* DataFrame is the union of all four Silver tables: ``type`` identifies the domain, and
the other domains' columns are null. This wide schema lets all domains share one scan and shuffle.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.execution import union_all
from dayledger.functions.numbers import parse_number, round_to_int
from dayledger.functions.text import folded, trim_whitespace
from dayledger.functions.times import (
    at_minute,
    parse_12_hour_clock,
    parse_day,
    parse_either_clock,
)
from dayledger.operators import sieve
from dayledger.operators.columns import with_columns_once
from dayledger.operators.free_form import with_free_form_time, with_free_form_timestamp
from dayledger.operators.joins import exceeds_broadcast_limit
from dayledger.rules import Spellings
from dayledger.schemas import DOMAINS, EVENT_SORT_KEY, SILVER

# Maps each domain's numeric Silver columns to their Bronze source fields.
MEASURES = {
    "sleep": {"time_in_bed_minutes": "field1"},
    "caffeine": {"mg": "field1"},
    "workout": {"duration_minutes": "field2", "rpe": "field3"},
    "nutrition": {"calories": "field1", "protein_g": "field2"},
}

# Maps each domain's string Silver columns to their Bronze source fields.
LABELS = {"caffeine": {"source": "field2"}, "workout": {"workout_type": "field1"}}

_EVENT_TYPES = {
    column: dtype for spec in SILVER.values() for column, dtype in spec.types.items()
}


def _with_free_form_fallback(parsed_df: DataFrame) -> DataFrame:
    """Fall back to free-form parsing where ``day`` or ``minute`` is null.

    If ``time_raw`` is blank, any time found in ``date_raw`` is used instead.
    """
    fallback_minute = F.when(trim_whitespace("time_raw") == "", F.col("free_minute"))
    return (
        with_free_form_time(parsed_df, F.expr("if(minute IS NULL, time_raw, NULL)"))
        .withColumn("minute", F.coalesce("minute", "free_minute"))
        .transform(with_free_form_timestamp, F.expr("if(day IS NULL, date_raw, NULL)"))
        .withColumn("day", F.coalesce("day", "free_day"))
        .withColumn("minute", F.coalesce("minute", fallback_minute))
        .select(parsed_df.columns)
    )


def stage(bronze: DataFrame, formats: Spellings = Spellings.FIXED) -> DataFrame:
    """Normalize ``type`` and add ``day`` and ``ts`` (null if unparseable). No rows are dropped."""
    parse_time = (
        parse_12_hour_clock if formats is Spellings.FIXED else parse_either_clock
    )
    parsed_df = with_columns_once(
        bronze,
        type=folded("type"),
        day=parse_day(F.col("date_raw")),
        minute=parse_time(F.col("time_raw")),
    )
    if formats is Spellings.FREE_FORM:
        parsed_df = _with_free_form_fallback(parsed_df)
    return parsed_df.withColumn("ts", at_minute(F.col("day"), F.col("minute"))).drop(
        "minute"
    )


def with_values(staged_df: DataFrame, domains: Sequence[str] = DOMAINS) -> DataFrame:
    """Add each domain's measure and label columns, null if unparseable or for other event types."""
    domains_by_field = defaultdict(list)
    value_exprs = {}
    for domain in domains:
        is_domain = F.col("type") == domain
        for column, field in MEASURES[domain].items():
            domains_by_field[field].append(domain)
            number = F.when(is_domain, F.col(f"{field}_number"))
            value_exprs[column] = (
                round_to_int(number) if _EVENT_TYPES[column] == "int" else number
            )
        for column, field in LABELS.get(domain, {}).items():
            value_exprs[column] = F.when(is_domain, F.col(field))
    number_exprs = {
        f"{field}_number": F.when(
            F.col("type").isin(field_domains), parse_number(F.col(field))
        )
        for field, field_domains in domains_by_field.items()
    }
    return (
        staged_df.withColumns(number_exprs).withColumns(value_exprs).drop(*number_exprs)
    )


def _exclude_other_domains(bronze: DataFrame, domains: Sequence[str]) -> DataFrame:
    # Unlike a filter on the normalized type, these push down to Parquet and enable page skipping.
    predicates = [f"type != '{other}'" for other in DOMAINS if other not in domains]
    return bronze.where(" AND ".join(predicates)) if predicates else bronze


def parse_bronze_rows(
    bronze: DataFrame,
    formats: Spellings = Spellings.FIXED,
    domains: Sequence[str] = DOMAINS,
) -> DataFrame:
    """Parse the given domains' Bronze rows, batch or streaming, keeping those with a valid date.

    Unparseable measures and times become null; their rows are kept.
    """
    bronze = _exclude_other_domains(bronze, domains)
    is_valid = F.col("type").isin(*domains) & F.col("day").isNotNull()
    return with_values(stage(bronze, formats).where(is_valid), domains)


def deduplicate_events(df: DataFrame) -> DataFrame:
    """Drop duplicate events created by retried appends."""
    return df.dropDuplicates(list(EVENT_SORT_KEY))


def typed_events(
    bronze: DataFrame,
    formats: Spellings = Spellings.FIXED,
    domains: Sequence[str] = DOMAINS,
    size_hint: int = 0,
) -> DataFrame:
    """Parse Bronze rows into deduplicated events.

    If ``size_hint`` exceeds the broadcast limit, only candidate duplicates are shuffled.
    """
    columns = dict.fromkeys(
        column for domain in domains for column in SILVER[domain].columns
    )

    def parse_events(df: DataFrame) -> DataFrame:
        return parse_bronze_rows(df, formats, domains).selectExpr("type", *columns)

    if not exceeds_broadcast_limit(size_hint):
        return deduplicate_events(parse_events(bronze))
    rows = _exclude_other_domains(bronze, domains)
    candidate_rows, unique_rows = sieve.split(
        rows, sieve.build_duplicate_key_filter(rows, EVENT_SORT_KEY), EVENT_SORT_KEY
    )
    return deduplicate_events(parse_events(candidate_rows)).unionByName(
        parse_events(unique_rows)
    )


def select_domain_rows(events: DataFrame, domain: str) -> DataFrame:
    """Return one domain's events with the schema of its Silver table."""
    return events.where(F.col("type") == domain).select(SILVER[domain].columns)


def union_silver_tables(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Union some or all Silver tables, keyed by domain, into one events DataFrame."""

    def align_schema(domain: str) -> DataFrame:
        columns = (
            (
                column
                if column in SILVER[domain].types
                else f"CAST(NULL AS {dtype}) AS {column}"
            )
            for column, dtype in _EVENT_TYPES.items()
        )
        return silver[domain].selectExpr(f"'{domain}' AS type", *columns)

    return union_all(align_schema(domain) for domain in silver)
