"""Finding and removing benchmark text in training documents, with built-in functions only.

The benchmark's windows of words are broadcast as a table keyed by hash. Every window of every
document probes it during the scan, and a hit counts only if the words themselves are equal. Only
hits, and one row per document, are shuffled. Of a benchmark too large for that, a Bloom filter is
broadcast instead and what passes it is verified by a join. Either way the corpus is scanned once.

A-Z count as a-z, and words are separated by any ASCII character that is no letter or digit.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.functions.numbers import sum_or_zero
from dayledger.llm.frames import store, with_text, anti_join
from dayledger.operators.columns import with_columns_once
from dayledger.operators.joins import salted_left_join, shuffled

WINDOW_WORDS = 10
BROADCAST_BYTES = 64_000_000

_BYTES_PER_ENTRY = 80
_SLOTS_PER_PAGE = 16
_BLOOM_BITS_PER_KEY = 6

# Naming what belongs to a word, not what separates words, is many times faster in Java.
_WORD = r"[\p{Alnum}\x{80}-\x{10FFFF}]++"
_SEPARATOR = r"[\p{Punct}\p{Cntrl} ]*+"


def _tokenize(text: Column) -> Column:
    lowered = F.translate(
        text.cast("string"), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(F.coalesce(lowered, F.lit("")), F.lit(_WORD), 0)


def _window_text() -> Column:
    return F.concat_ws(" ", F.slice("words", "start", "width"))


def _hash(phrase: str) -> Column:
    return F.xxhash64(phrase)


def _document_key(docs: DataFrame) -> Column:
    """Tells documents apart even if their ids are null or repeated."""
    return F.concat_ws(":", docs["doc_id"], F.xxhash64(docs["text"]))


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Each item's distinct ``phrase``s of ``window_words`` words; a shorter item is one phrase."""
    if window_words < 1:
        raise ValueError("A window needs a word at least")
    items = benchmark.select(
        F.col("item_id").cast("string"), _tokenize(F.col("text")).alias("words")
    )
    items = items.withColumn("width", F.least(F.size("words"), F.lit(window_words)))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("width") + 1))
    windows = items.where("width > 0").withColumn("start", starts)
    return windows.select("item_id", "width", _window_text().alias("phrase")).distinct()


def _explode_windows(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Every window ``seen`` in the documents. Even a wordless one has a row with ``start`` 1."""
    return (
        docs.select(
            _document_key(docs).alias("key"),
            F.col("doc_id").cast("long"),
            _tokenize(F.col("text")).alias("words"),
        )
        .selectExpr("*", "explode(sequence(1, greatest(size(words), 1))) AS start")
        .withColumn("width", F.explode(F.lit(widths)))
        .select(
            "key",
            "doc_id",
            F.size("words").alias("n_words"),
            "start",
            _window_text().alias("seen"),
        )
        .withColumn("hash", _hash("seen"))
    )


def _apply_bloom_filter(probes: DataFrame, listed: DataFrame) -> DataFrame:
    """The probes whose ``hash`` passes a Bloom filter of the listed ones, and each text's first.

    The filter is a table of pages that fits ``BROADCAST_BYTES``. A hash sets bits in one of the
    64-bit slots of one page.
    """
    pages = max(BROADCAST_BYTES // (8 * _SLOTS_PER_PAGE + _BYTES_PER_ENTRY), 1)
    page = F.pmod(F.xxhash64("hash"), F.lit(pages))
    slot = F.pmod("hash", F.lit(_SLOTS_PER_PAGE)).cast("int")
    bits = (
        f"shiftleft(1L, int(shiftright(hash, {58 - 6 * n}) & 63))"
        for n in range(_BLOOM_BITS_PER_KEY)
    )
    mask = F.expr(" | ".join(bits))
    slots = (
        F.bit_or(F.when(slot == n, mask).otherwise(0)) for n in range(_SLOTS_PER_PAGE)
    )
    bloom = listed.groupBy(page.alias("page")).agg(F.array(*slots).alias("slots"))
    probed = probes.withColumn("page", page).join(F.broadcast(bloom), "page", "left")
    passes = F.col("slots")[slot].bitwiseAND(mask) == mask
    return probed.where(passes | (F.col("start") == 1)).select(probes.columns)


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """A row for each occurrence of a window, and rows with a null ``hit`` to list each document."""
    windows = store(
        benchmark_windows(benchmark, window_words), "benchmark-windows"
    ).rows
    entry_bytes = (
        F.octet_length(F.concat_ws("", "phrase", "item_id")) + _BYTES_PER_ENTRY
    )
    size, widths = windows.agg(sum_or_zero(entry_bytes), F.collect_set("width")).first()
    listed = windows.selectExpr("phrase AS listed", "width AS length", "item_id")
    listed = listed.withColumn("hash", _hash("listed"))
    probes = _explode_windows(docs, sorted(widths) or [window_words])
    if size <= BROADCAST_BYTES:
        probed = probes.join(F.broadcast(listed), "hash", "left")
    else:
        suspects = store(_apply_bloom_filter(probes, listed), "suspect-windows").rows
        probed = salted_left_join(suspects, listed, ["hash"], "key")
    return probed.where("seen = listed OR start = 1").selectExpr(
        "key",
        "doc_id",
        "n_words",
        "if(seen = listed, struct(start, length), NULL) AS hit",
        "if(seen = listed, item_id, NULL) AS item_id",
    )


def _aggregate_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    documents = (
        _find_window_matches(docs, benchmark, window_words)
        .groupBy("key", "doc_id", "n_words")
        .agg(
            F.collect_set("hit").alias("hits"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    covered = "flatten(transform(hits, hit -> sequence(hit.start - 1, hit.start + hit.length - 2)))"
    documents = with_columns_once(
        documents, places=F.sort_array(F.array_distinct(F.expr(covered)))
    )
    return documents.selectExpr(
        "key",
        "doc_id",
        "bigint(n_words) AS n_words",
        "bigint(size(places)) AS n_hit",
        "sort_array(item_ids) AS item_ids",
        """zip_with(
             filter(places, (place, at) -> NOT get(places, at - 1) <=> place - 1),
             filter(places, (place, at) -> NOT get(places, at + 1) <=> place + 1),
             (first, last) -> struct(first AS start, last + 1 AS end)) AS spans""",
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Where windows of ``benchmark`` (``item_id``, ``text``) occur in ``docs``.

    Returns per document ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence),
    ``item_ids`` (as text, sorted) and ``spans`` (the runs of hit words, from 0, end exclusive).

    A null or empty text has no words, on either side. Long texts are scanned whole. Rows equal in
    id and text give one result; ids may be null. An item without an id hits, but is not listed.
    Other columns are ignored. No documents give no rows, and an empty benchmark hits nothing.
    """
    return _aggregate_matches(docs, benchmark, window_words).drop("key")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """The rows of ``docs``, unchanged, in which ``find_contamination`` finds nothing."""
    hits = _find_window_matches(docs, benchmark, window_words).where("hit IS NOT NULL")
    return anti_join(
        docs, _document_key(docs), store(hits.select("key").distinct(), "leaks")
    )


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """All rows of ``docs``, without the hit words and the separators that follow them."""
    found = (
        _aggregate_matches(docs, benchmark, window_words)
        .where("n_hit > 0")
        .select("key", "spans")
    )
    keyed = docs.select(_document_key(docs).alias("key"), F.struct("*").alias("row"))
    # Piece 1 is whatever precedes the first word. Each further piece starts with a word.
    pieces = F.concat(
        F.array(F.regexp_extract("row.text", f"^{_SEPARATOR}", 0)),
        F.regexp_extract_all("row.text", F.lit(_WORD + _SEPARATOR), 0),
    )
    cut = with_columns_once(
        keyed.join(shuffled(found), "key", "left"),
        pieces=F.when(F.col("spans").isNotNull(), pieces),
    )
    kept = F.expr("""zip_with(
             concat(array(-1), spans.end),
             concat(spans.start, array(size(pieces) - 1)),
             (first, stop) -> slice(pieces, first + 2, stop - first))""")
    text = F.coalesce(F.array_join(F.flatten(kept), ""), F.col("row.text"))
    edited = cut.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
    return with_text(edited, F.col("text"))
