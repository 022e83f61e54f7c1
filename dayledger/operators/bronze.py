"""Deduplicate each person's events for the Bronze layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.execution import materialize
from dayledger.functions.text import event_hash, event_text
from dayledger.operators import joins, sieve
from dayledger.schemas import ARRIVAL_ORDER, BRONZE, CELLS, EVENT_KEY, EVENT_SORT_KEY


def deduplicate_by_arrival(records: DataFrame) -> DataFrame:
    """Return one Bronze row per event, keeping the accepted record that arrived first.

    Partial aggregation removes duplicates within each task before the shuffle.
    """
    first_arrival = F.min(F.struct(*ARRIVAL_ORDER, *CELLS)).alias("first")
    events = (
        records.groupBy(*EVENT_SORT_KEY)
        .agg(first_arrival)
        .select(*EVENT_KEY, "first.*")
    )
    return events.select(BRONZE.columns)


def _deduplicate_by_text(records: DataFrame) -> DataFrame:
    """Deduplicate like :func:`deduplicate_by_arrival`, but shuffle fewer columns.

    Each record's ID must be the hash of its text. The ID and cells are reconstructed from the text
    after the shuffle. Cells are shuffled too only when they cannot be reconstructed because one of
    them contains the delimiter.
    """
    cells = F.array(*CELLS)
    parsed_cells = F.split("text", r"\|")
    ambiguous_cells = F.when(parsed_cells != cells, cells).alias("cells")
    events = (
        records.withColumn("text", event_text())
        .select(
            "person_id",
            "text",
            F.struct(*ARRIVAL_ORDER, ambiguous_cells).alias("arrival"),
        )
        .groupBy("person_id", "text")
        .agg(F.min("arrival").alias("first"))
        .select("person_id", "text", "first.*")
        .withColumn("cells", F.coalesce("cells", parsed_cells))
        .withColumns({cell: F.col("cells")[index] for index, cell in enumerate(CELLS)})
    )
    return events.withColumn("event_id", event_hash()).select(BRONZE.columns)


def filter_new_events(events: DataFrame, existing: DataFrame) -> DataFrame:
    """Return events whose key is not in ``existing``, reading only its key columns."""
    existing_keys = existing.select(*EVENT_SORT_KEY).distinct()
    return events.join(
        joins.shuffled(existing_keys), existing_keys.columns, "left_anti"
    ).select(events.columns)


def new_events(records: DataFrame, record_count: int, existing: DataFrame) -> DataFrame:
    """Return one Bronze row for each event in the accepted ``records`` that is not in ``existing``.

    Spark cannot broadcast the left side of an anti join, so a small batch is first broadcast in a
    semi join to find the matching existing keys without shuffling the rest. For a large batch,
    only records that are likely to exist already go through the anti join.
    """
    if not joins.exceeds_broadcast_limit(record_count):
        existing = joins.semi_join(existing, records.select(*EVENT_KEY), record_count)
        return filter_new_events(deduplicate_by_arrival(records), existing)
    shared_key_filter = materialize(
        sieve.build_shared_key_filter(records, existing, EVENT_KEY), "sieve"
    )
    candidate_duplicates, new_records = sieve.split(
        records, shared_key_filter, EVENT_KEY
    )
    existing, _ = sieve.split(existing, shared_key_filter, EVENT_KEY)
    return filter_new_events(
        deduplicate_by_arrival(candidate_duplicates), existing
    ).unionByName(_deduplicate_by_text(new_records))


def find_duplicate_events(bronze: DataFrame) -> DataFrame:
    """Return events duplicated by retried appends, with the row count in ``copies``."""
    return (
        bronze.groupBy(*EVENT_KEY, "source_file", "received_at")
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
        .select(*EVENT_KEY, "copies", "source_file", "received_at")
    )
