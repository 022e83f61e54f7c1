"""Registry of all queries, keyed by name."""

from dayledger.queries import (
    ingestion,
    models,
    operations,
    pipeline,
    quality,
    reports,
    streams,
)
from dayledger.queries.by_name import discover_queries

QUERIES = discover_queries(
    pipeline, ingestion, operations, quality, reports, streams, models
)
