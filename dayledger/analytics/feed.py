"""Reports on incoming files and ingestion results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.execution import materialize, union_all
from dayledger.functions.numbers import sum_or_zero
from dayledger.functions.sketches import distinct_sketch
from dayledger.functions.text import event_text, trim_whitespace
from dayledger.operators.bronze import filter_new_events
from dayledger.operators.joins import salted_left_join, shuffled
from dayledger.operators.screening import filter_accepted
from dayledger.schemas import CELLS, DOMAINS, EVENT_KEY, EVENT_SORT_KEY, FILE_COLUMNS
from dayledger.sources.layouts import IGNORED, UNREADABLE


def get_file_layouts(routed: DataFrame) -> DataFrame:
    """Return the layout, raw header and record count of each routed file."""
    return routed.selectExpr(
        "file_id",
        "person_id",
        "source_file",
        "layout",
        "array_join(header, '|') AS header",
        "record_count AS records",
    )


def summarize_header_variants(routed: DataFrame) -> DataFrame:
    """Summarize header variants per layout, to detect schema drift and formats worth supporting."""
    return (
        routed.where(~F.col("layout").isin(IGNORED, UNREADABLE))
        .groupBy("layout", F.array_join("names", "|").alias("header_shape"))
        .agg(
            F.count("*").alias("files"),
            F.count_distinct("person_id").alias("people"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def reconcile_record_counts(screened: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count each file's records by outcome: rejected, already stored, duplicate or inserted."""
    file_key = ["person_id", "file_id"]
    records = materialize(
        screened.where("is_record").select(*FILE_COLUMNS, "event_id"), "records"
    )
    stored_keys = (
        bronze.select(*EVENT_SORT_KEY).distinct().withColumn("is_stored", F.lit(True))
    )
    event_counts = records.groupBy(*file_key, "event_id").agg(
        F.count("*").alias("copies")
    )
    read_counts = (
        salted_left_join(event_counts, stored_keys, EVENT_SORT_KEY, spread_by="file_id")
        .groupBy(file_key)
        .agg(
            F.sum("copies").alias("rows_read"),
            F.expr("sum(if(event_id IS NULL, copies, 0))").alias("rejected"),
            F.expr("sum(if(is_stored, copies, 0))").alias("already_stored"),
        )
    )
    first_file_id = F.min(F.struct("received_at", "source_file", "file_id"))["file_id"]
    unique_events = (
        records.where("event_id IS NOT NULL")
        .groupBy(*EVENT_SORT_KEY)
        .agg(first_file_id.alias("file_id"))
    )
    insert_counts = (
        filter_new_events(unique_events, bronze)
        .groupBy(file_key)
        .agg(F.count("*").alias("inserted"))
    )
    return (
        read_counts.join(shuffled(insert_counts), file_key, "left")
        .fillna({"inserted": 0})
        .withColumn(
            "repeated", F.expr("rows_read - rejected - already_stored - inserted")
        )
        .select(*read_counts.columns, "repeated", "inserted")
    )


def summarize_loads_by_person(
    files: DataFrame, quarantine: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Count export files, bad files, rejected records and Bronze events per uploader."""
    entries = union_all(
        [
            files.selectExpr(
                "person_id", f"if(layout = '{IGNORED}', NULL, 'files') AS counter"
            ),
            quarantine.selectExpr(
                "person_id",
                "if(type IS NULL, 'bad_files', 'rejected_records') AS counter",
            ),
            bronze.selectExpr("person_id", "'bronze_events' AS counter"),
        ]
    )
    counters = ("files", "bad_files", "rejected_records", "bronze_events")
    return entries.groupBy("person_id").agg(
        *(F.count_if(F.col("counter") == name).alias(name) for name in counters)
    )


def find_hash_collisions(screened: DataFrame) -> DataFrame:
    """Find event ids shared by distinct records because their cells contain the delimiter."""
    # The concatenated hash input is ambiguous only when a cell contains the delimiter.
    candidates = filter_accepted(screened).where(F.concat(*CELLS).contains("|"))
    variants = candidates.groupBy(*EVENT_KEY, *CELLS).agg(
        F.count_distinct("file_id", "record_no").alias("records")
    )
    return (
        variants.groupBy(*EVENT_KEY, event_text().alias("event_text"))
        .agg(F.count("*").alias("variants"), F.sum("records").alias("records"))
        .where("variants > 1")
    )


def profile_cells(screened: DataFrame) -> DataFrame:
    """Compute row and blank counts, max length and approximate cardinality per domain and cell."""

    def build_profile(cell: str) -> Column:
        non_blank_sketch = distinct_sketch(F.nullif(cell, F.lit("")))
        return F.struct(
            F.lit(cell).alias("cell"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(cell) == "").alias("blank_count"),
            F.max(F.length(cell)).alias("max_length"),
            F.hll_sketch_estimate(non_blank_sketch).alias("distinct_values"),
        )

    domain = F.when(F.col("type").isin(*DOMAINS), F.col("type")).otherwise("other")
    return (
        screened.where("is_record")
        .groupBy(domain.alias("domain"))
        .agg(
            F.array(*(build_profile(cell) for cell in CELLS if cell != "type")).alias(
                "profiles"
            )
        )
        .select("domain", F.inline("profiles"))
    )


def summarize_quarantine(quarantine: DataFrame) -> DataFrame:
    """Summarize quarantined rows by source file and reason, with total and distinct counts."""

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("copies")))

    distinct_rejects = quarantine.groupBy(
        "source_file", "reason", "person_id", *CELLS
    ).agg(F.count("*").alias("copies"))
    return distinct_rejects.groupBy("source_file", "reason").agg(
        F.sum("copies").alias("logged_rows"),
        F.count("*").alias("distinct_rows"),
        F.count_distinct("person_id").alias("people"),
        count_rows_where(F.coalesce(*CELLS).isNull()).alias("whole_file_rows"),
        count_rows_where(trim_whitespace("type") == "").alias("blank_type_rows"),
        count_rows_where(trim_whitespace("date_raw") == "").alias("blank_date_rows"),
    )
