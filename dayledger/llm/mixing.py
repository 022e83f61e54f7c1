"""Mix sources to target weights by systematic sampling, using only built-in functions.

Within a source, each document spans an interval of the cumulative sum of expected copy counts. The
sum is shifted by one random offset, and a document is sampled once per integer in its interval, so
its copy count is its expected count rounded up or down. Documents are sorted by size, which keeps
each source's sampled word count within one document's size of its target.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayledger.llm.frames import join_lookup, store
from dayledger.llm.words import WORD_PATTERN
from dayledger.operators.joins import shuffled
from dayledger.session import get_parallelism

# Sum expected copies in fixed point (multiples of 1 / _UNIT) so sums do not depend on partitioning.
_UNIT = 10**12


@dataclass(frozen=True)
class MixConfig:
    """Sampling weights and limits for mixing sources.

    ``weights`` is either a mapping of source to weight (unlisted sources get 0) or a sequence
    assigned round-robin to the sources in code point order, nulls last. The total word budget is
    ``budget`` times the corpus word count. Each source is capped at ``max_epochs`` times its own
    word count, and any shortfall is redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "A mix needs weights, and none of its numbers may be negative"
            )


def _stratum(source: Column) -> Column:
    """Encode the source as a non-null key that preserves its sort order, with nulls last."""
    return F.coalesce(F.concat(F.lit("+"), source.cast("string")), F.lit("-"))


def _row_key(docs: DataFrame) -> Column:
    return F.concat_ws(
        ":", docs["doc_id"], F.xxhash64(_stratum(docs["source"]), docs["text"])
    )


def with_running_total(
    df: DataFrame, group_col: str, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``value_col`` per ``group_col`` group.

    A window over whole groups would send a large group to one task. Instead, rows are range
    partitioned, summed within each partition, and offset by the totals of the preceding partitions.
    """
    partitioned = df.repartitionByRange(
        get_parallelism(df.sparkSession), group_col, *order_cols
    )
    # Range bounds are sampled, so materialize the rows to give both reads below the same partitions.
    partitioned = store(
        partitioned.withColumn("range", F.spark_partition_id()), "ranges"
    ).rows
    totals = partitioned.groupBy(group_col, "range").agg(
        F.sum(value_col).alias("total")
    )
    preceding_total = F.sum("total").over(
        Window.partitionBy(group_col).orderBy("range")
    ) - F.col("total")
    offsets = totals.select(group_col, "range", preceding_total.alias("before"))
    window = Window.partitionBy(group_col, "range").orderBy(*order_cols)
    local_sum = F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = partitioned.join(shuffled(offsets), [group_col, "range"])
    return joined.withColumn("running", F.col("before") + local_sum).drop(
        "range", "before"
    )


def _with_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        strata = F.array(*(_stratum(F.lit(name)) for name in config.weights))
        weight_map = F.map_from_arrays(
            strata, F.lit([float(w) for w in config.weights.values()])
        )
        return sources.withColumn(
            "weight", F.coalesce(weight_map[F.col("stratum")], F.lit(0.0))
        )
    numbered = with_running_total(
        sources.withColumn("one", F.lit(1)), "one", ["stratum"], "one"
    )
    weight_index = ((F.col("running") - 1) % len(config.weights)).cast("int")
    weight = F.lit([float(w) for w in config.weights])[weight_index]
    return numbered.select(*sources.columns, weight.alias("weight"))


def _compute_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target`` word count: its weight times a shared scale, up to its cap."""
    sources = doc_sizes.groupBy("stratum").agg(F.sum("size").alias("source_size"))
    sources = store(_with_weights(sources, config), "sources").rows
    cap = F.col("source_size") * config.max_epochs
    scale = 0.0
    while True:
        is_capped = cap <= F.col("weight") * scale
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(28, 12)"))),
        ).first()
        next_scale = (
            (config.budget * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            target = F.least(F.col("weight") * scale, cap.cast("double"))
            return sources.select("stratum", "source_size", target.alias("target"))
        scale = next_scale


def _build_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = F.regexp_count(
        F.coalesce(docs["text"].cast("string"), F.lit("")), F.lit(WORD_PATTERN)
    )
    doc_sizes = docs.select(
        _row_key(docs).alias("key"),
        F.col("doc_id").cast("long"),
        _stratum(docs["source"]).alias("stratum"),
        word_count.cast("long").alias("size"),
        F.monotonically_increasing_id().alias("tiebreak"),
    )
    doc_sizes = store(doc_sizes, "sizes").rows
    with_targets = join_lookup(
        doc_sizes,
        store(_compute_targets(doc_sizes, config), "targets"),
        ["stratum"],
        "tiebreak",
    )
    expected_copies = F.expr(f"if(size > 0, target / source_size * {_UNIT}, 0)")
    with_targets = with_targets.withColumns(
        {
            "expected": expected_copies.cast("decimal(28, 0)"),
            "lot": F.xxhash64(F.lit(config.seed), "key"),
        }
    )
    cumulative = with_running_total(
        with_targets, "stratum", ["size", "lot", "tiebreak"], "expected"
    )
    offset = F.pmod(F.xxhash64(F.lit(config.seed), "stratum"), F.lit(_UNIT))
    return cumulative.withColumn("reached", F.col("running") + offset).selectExpr(
        "key",
        "doc_id",
        "if(stratum = '-', NULL, substr(stratum, 2)) AS source",
        "size",
        "source_size",
        "target",
        f"reached div {_UNIT} - (reached - expected) div {_UNIT} AS copies",
    )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute how many times to sample each row of ``docs`` (``doc_id``, ``source``, ``text``).

    Returns ``doc_id``, ``source``, ``size`` (word count), ``source_size``, the source's ``target``
    word count, and ``copies`` for each row. The plan is deterministic for a given input and seed.

    A null source is treated as a separate source. Null or blank texts have size 0 and are never
    sampled. Long texts are not truncated. Null ids are kept, and duplicate rows are counted and
    returned individually. Ties in size are broken by a seeded hash. Other columns are ignored, and
    empty input gives an empty result.
    """
    return _build_plan(docs, config).drop("key")


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Replicate the rows of ``docs`` according to ``plan_mix``, numbered from 1 in ``copy``.

    An existing ``copy`` column is overwritten. Rows with the same id, source and text share one
    sequence of copy numbers, and an arbitrary one of them is used for all their copies.
    """
    copy_counts = (
        _build_plan(docs, config)
        .where("copies > 0")
        .groupBy("key")
        .agg(F.sum("copies").alias("copies"))
    )
    keyed = docs.select(_row_key(docs).alias("key"), F.struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated = keyed.withColumn("nth", row_number).where("nth = 1")
    copy_number = F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    replicated = deduplicated.join(shuffled(copy_counts), "key").select(
        "row", copy_number
    )
    numbered_row = F.col("row").withField("copy", F.col("copy"))
    return replicated.select(numbered_row.alias("row")).select("row.*")
