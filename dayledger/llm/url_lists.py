"""Classify captured URLs against the blocklists and allowlists in effect at fetch time.

Lists are change logs of dated entries. They are converted to validity intervals, and an as-of join
finds the intervals active on each capture date. Both sides are first deduplicated by rule and day,
so window partition size is bounded by the calendar, not by a host's capture or entry count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from dayledger.functions.text import trim_whitespace
from dayledger.llm.frames import join_lookup, store
from dayledger.operators.columns import with_columns_once
from dayledger.operators.joins import shuffled

_URL = (
    r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"  # scheme and credentials
    r"(\[[^\]/]*\]|[^\s:/?#]*)[^/?#]*"  # host, then port
    r"([^?#]*)"  # path
)
_CAPTURE_COLUMNS = ["page_id", "url", "fetched_at"]
_LISTING_COLUMNS = ["rule", "list_name", "verdict"]


def _extract_host(url: Column) -> Column:
    """Return the lowercase host without credentials, port, outer dots or a leading wildcard."""
    return F.btrim(
        F.lower(F.regexp_extract(trim_whitespace(url), _URL, 1)), F.lit(".*")
    )


def _extract_path_segments(url: Column) -> Column:
    """Return the non-empty path segments, percent-decoded where possible."""
    path = F.regexp_extract(trim_whitespace(url), _URL, 2)
    decoded = F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.array_remove(F.split(F.coalesce(decoded, path), "/"), "")


def _to_calendar_date(df: DataFrame, column: str) -> Column:
    """Convert a column to a date, using UTC for timestamps regardless of the session time zone."""
    if isinstance(df.schema[column].dataType, TimestampType):
        return F.date_from_unix_date(
            F.floor(F.unix_seconds(column) / 86_400).cast("int")
        )
    return df[column].try_cast("date")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a change log of list entries into validity intervals for each rule.

    An entry has a ``list_name``, a ``pattern`` (a domain with an optional path prefix), a
    ``verdict`` (``block`` or ``allow``), an ``action`` (``add`` or ``remove``) and an inclusive
    ``effective_on`` date. Returns ``rule`` (the normalized pattern), ``list_name``, ``verdict``,
    ``valid_from`` and ``valid_to`` (exclusive; null while the rule is active).

    Adding a listed rule or removing an unlisted one is a no-op, so duplicate rows have no effect.
    A removal takes precedence over an add on the same day. Entries without a host, a date or a
    known verdict and action are ignored. A null list name becomes an empty string. Empty input
    returns no intervals.
    """
    pattern = F.col("pattern").cast("string")
    valid_entries = entries.where(
        "verdict IN ('block', 'allow') AND action IN ('add', 'remove')"
    )
    daily_states = (
        valid_entries.where(_extract_host(pattern) != "")
        .groupBy(
            F.concat_ws(
                "/", _extract_host(pattern), _extract_path_segments(pattern)
            ).alias("rule"),
            F.concat_ws("", "list_name").alias("list_name"),
            "verdict",
            _to_calendar_date(entries, "effective_on").alias("valid_from"),
        )
        .agg(F.bool_and(F.col("action") == "add").alias("listed"))
        .where("valid_from IS NOT NULL")
    )
    listing_window = Window.partitionBy(_LISTING_COLUMNS).orderBy("valid_from")
    state_changes = daily_states.withColumn(
        "was", F.lag("listed", 1, False).over(listing_window)
    ).where("listed != was")
    intervals = state_changes.withColumn(
        "valid_to", F.lead("valid_from").over(listing_window)
    )
    return intervals.where("listed").select(*_LISTING_COLUMNS, "valid_from", "valid_to")


def _explode_candidate_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each capture into one row per candidate ``rule``, up to the maximum listed depth."""
    max_labels, max_segments = intervals.selectExpr(
        "coalesce(max(size(split(substring_index(rule, '/', 1), '[.]'))), 1)",
        "coalesce(max(size(split(rule, '/'))), 1) - 1",
    ).first()
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    dated_captures = captures.select(
        *_CAPTURE_COLUMNS, _to_calendar_date(captures, "fetched_at").alias("day")
    )
    url_parts = with_columns_once(
        dated_captures,
        labels=F.split(_extract_host(url), "[.]"),
        segments=_extract_path_segments(url),
    )
    n_labels = F.expr(f"explode(sequence(1, least(size(labels), {max_labels})))")
    depth = F.expr(f"explode(sequence(0, least(size(segments), {max_segments})))")
    return (
        url_parts.withColumn("n_labels", n_labels)
        .withColumn("depth", depth)
        .selectExpr(
            *dated_captures.columns,
            "n_labels",
            "depth",
            """concat_ws('/', concat_ws('.', slice(labels, -n_labels, n_labels)),
                              slice(segments, 1, depth)) AS rule""",
        )
    )


def _join_active_intervals(lookup_keys: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the active interval count and highest-priority interval per ``rule`` and ``day``.

    The as-of join is partitioned by month, so each sort covers only that month's lookup keys and
    the intervals that overlap it.
    """
    lookup_keys = lookup_keys.withColumn("month", F.trunc("day", "month"))
    interval_starts = (
        intervals.join(shuffled(lookup_keys.select("rule", "month").distinct()), "rule")
        .where("valid_from <= last_day(month) AND (month < valid_to) IS NOT FALSE")
        .selectExpr(
            *_LISTING_COLUMNS,
            "month",
            "valid_from AS day",
            "struct(valid_from, valid_to) AS span",
        )
        .withColumn("asked", F.lit(False))
    )
    listings = shuffled(interval_starts.select(*_LISTING_COLUMNS, "month").distinct())
    probe_rows = lookup_keys.join(listings, ["rule", "month"]).withColumn(
        "asked", F.lit(True)
    )
    month_window = Window.partitionBy(*_LISTING_COLUMNS, "month").orderBy(
        "day", "asked"
    )
    running_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    latest_interval = F.last("span", ignorenulls=True).over(running_window)
    forward_filled = probe_rows.unionByName(
        interval_starts, allowMissingColumns=True
    ).withColumn("span", latest_interval)
    active_matches = forward_filled.where(
        "asked AND span IS NOT NULL AND (day < span.valid_to) IS NOT FALSE"
    )
    entry = F.struct("verdict", "span.valid_from", "list_name", "span.valid_to", "rule")
    return active_matches.groupBy("rule", "day").agg(
        F.count("*").alias("n_active"), F.max(entry).alias("entry")
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify ``captures`` (``page_id``, ``url``, ``fetched_at``) by rules active at fetch time.

    A rule matches its domain and all subdomains, and matches path prefixes on whole segments.
    Active matches are ranked by longest domain, longest path, block over allow, then most recent
    listing. Returns the three capture columns plus ``blocked``, ``n_active``, and the top match's
    ``rule``, ``list_name``, ``valid_from`` and ``valid_to``, which are null if nothing matches.

    A capture without a URL or a timestamp is not blocked. Long URLs are not truncated. Rows are
    deduplicated on the three capture columns; IDs may be null. Other columns are ignored. Empty
    ``captures`` returns no rows, and empty ``entries`` blocks nothing.
    """
    intervals = store(build_validity_intervals(entries), "intervals").rows
    candidate_rules = _explode_candidate_rules(captures, intervals)
    lookup_keys = store(
        candidate_rules.select("rule", "day").where("day IS NOT NULL").distinct(),
        "asked",
    ).rows
    matches = join_lookup(
        candidate_rules,
        store(_join_active_intervals(lookup_keys, intervals), "active"),
        ["rule", "day"],
        "page_id",
    )
    best_match = F.max(
        F.when(F.col("entry").isNotNull(), F.struct("n_labels", "depth", "entry"))
    )
    classified = matches.groupBy(_CAPTURE_COLUMNS).agg(
        F.sum("n_active").alias("n_active"), best_match["entry"].alias("entry")
    )
    return classified.selectExpr(
        *_CAPTURE_COLUMNS,
        "entry.verdict <=> 'block' AS blocked",
        "coalesce(n_active, 0) AS n_active",
        "entry.rule",
        "entry.list_name",
        "entry.valid_from",
        "entry.valid_to",
    )
