"""Ingestion monitoring: record volume, data quality and upload sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dayledger.functions.numbers import sum_or_zero
from dayledger.functions.times import (
    MICROS_PER_MINUTE,
    floor_to,
    parse_day,
    wall_clock_micros,
)
from dayledger.operators.screening import validate_deliveries
from dayledger.schemas import DOMAINS, TableSpec
from dayledger.sources.layouts import UNIFIED
from dayledger.sources.logs import log_to_deliveries
from dayledger.storage.warehouse import Warehouse
from dayledger.streaming.events import drop_repeats
from dayledger.streaming.runner import start

_ERROR_CATEGORIES = ("rejected", "unknown_type", "unreadable_day")
_SESSION_GAP = 30 * MICROS_PER_MINUTE

INGEST_WINDOWS = TableSpec(
    "ingest_windows",
    {
        "window_start": "timestamp_ntz",
        "records": "bigint",
        **dict.fromkeys(_ERROR_CATEGORIES, "bigint"),
    },
    ("window_start",),
)

UPLOAD_SLOTS = TableSpec(
    "upload_slots",
    {
        "person_id": "bigint",
        "slot": "bigint",
        "first_at": "timestamp_ntz",
        "last_at": "timestamp_ntz",
        "files": "bigint",
        "content_bytes": "bigint",
    },
    ("person_id", "slot"),
)


def start_ingest_monitor(
    warehouse: Warehouse, unified_log: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain record and error counts over 24-hour windows that slide every six hours.

    Only the first error of each record is counted.
    """
    table = warehouse.keyed_table(INGEST_WINDOWS)
    error_category = (
        F.when(F.col("reason").isNotNull(), "rejected")
        .when(~F.col("type").isin(*DOMAINS), "unknown_type")
        .when(parse_day(F.col("date_raw")).isNull(), "unreadable_day")
    )
    counts_df = (
        validate_deliveries(log_to_deliveries(unified_log, UNIFIED))
        .select("file_id", "record_no", "received_at", error_category.alias("problem"))
        .transform(drop_repeats, ["file_id", "record_no"])
        .groupBy(F.window("received_at", "24 hours", "6 hours"))
        .agg(
            F.count("*").alias("records"),
            *(
                F.count_if(F.col("problem") == name).alias(name)
                for name in _ERROR_CATEGORIES
            ),
        )
        .withColumn("window_start", F.col("window.start"))
    )
    return [
        start(
            warehouse,
            table.spec.name,
            counts_df,
            lambda df, _tag: table.merge(df),
            every,
        )
    ]


def start_upload_sessions(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain upload totals per person and 30-minute slot, for use by :func:`upload_sessions`.

    Spark's session windows need a watermark, which would drop late files. Files in the same slot
    always share a session, so these totals are sufficient and a late file updates only one row.
    """
    table = warehouse.keyed_table(UPLOAD_SLOTS)
    slot = floor_to(wall_clock_micros(F.col("received_at")), _SESSION_GAP)
    totals_df = files.groupBy("person_id", slot.alias("slot")).agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.count("*").alias("files"),
        sum_or_zero(F.octet_length("content")).alias("content_bytes"),
    )
    return [
        start(
            warehouse,
            table.spec.name,
            totals_df,
            lambda df, _tag: table.merge(df),
            every,
        )
    ]


def upload_sessions(warehouse: Warehouse) -> DataFrame:
    """Return all upload sessions, including open ones. A gap of over 30 minutes ends a session."""
    person_window = Window.partitionBy("person_id").orderBy("slot")
    gap_micros = wall_clock_micros(F.col("first_at")) - wall_clock_micros(
        F.col("previous_at")
    )
    return (
        warehouse.keyed_table(UPLOAD_SLOTS)
        .read()
        .withColumn("previous_at", F.lag("last_at").over(person_window))
        .withColumn(
            "session_no", F.count_if(gap_micros > _SESSION_GAP).over(person_window)
        )
        .groupBy("person_id", "session_no")
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            F.sum("files").alias("files"),
            F.sum("content_bytes").alias("content_bytes"),
        )
        .drop("session_no")
    )
