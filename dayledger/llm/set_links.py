"""Link candidate documents by exact Jaccard similarity, computed in tiles of bounded size.

A cohort is a group of candidate near duplicates. Candidate pairs are never materialized as rows:
each task receives the texts of a tile, compares their full shingle sets in bulk, clusters them with
union-find and returns at most one link per document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.functions.numbers import clamp
from dayledger.llm.arrays import RaggedArray, union_find
from dayledger.llm.frames import MaterializedTable, join_lookup, store
from dayledger.llm.words import rebatch_by_text_size, shingle_sets
from dayledger.operators.joins import shuffled
from dayledger.session import get_parallelism

# Target weight of a block; a tile holds one or two blocks. A document's weight is its shingle
# count plus a fixed overhead, which caps a block at roughly a thousand documents.
BLOCK_WEIGHT = 200_000
_DOCUMENT_WEIGHT = 200
_MIN_BLOCK_FRACTION = 0.05

TEXT_BATCH_BYTES = 1_000_000
_SHINGLES_PER_PRODUCT = 2048
_LINKS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Similarity:
    """Texts are linked if the Jaccard similarity of their shingle sets is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word at least, and the percentage must be 1 to 100"
            )


def cluster_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Return, for each set, the index of the first set in its connected component."""
    members = RaggedArray(np.concatenate(sets), np.array([len(s) for s in sets]))
    _, codes, doc_counts = np.unique(
        members.values, return_inverse=True, return_counts=True
    )
    shared = members.like(codes).where(doc_counts[codes] > 1)
    eligible = 100 * shared.lengths >= percent * members.lengths
    shared = RaggedArray(
        shared.values[eligible[shared.owners()]], shared.lengths[eligible]
    )

    shingles, columns = np.unique(shared.values, return_inverse=True)
    rows = shared.owners()
    overlaps = np.zeros((len(shared), len(shared)))
    for start in range(0, len(shingles), _SHINGLES_PER_PRODUCT):
        width = min(_SHINGLES_PER_PRODUCT, len(shingles) - start)
        in_chunk = (start <= columns) & (columns < start + width)
        incidence = np.zeros((len(shared), width), dtype=np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += incidence @ incidence.T

    # overlap / (a + b - overlap) >= percent / 100, rearranged with the overlap terms on one side
    scaled_sizes = percent * members.lengths[eligible]
    overlaps *= 100 + percent
    left, right = np.nonzero(
        np.triu(overlaps >= scaled_sizes[:, None] + scaled_sizes, 1)
    )
    indices = np.flatnonzero(eligible)
    return union_find(len(sets), indices[left], indices[right])


def _link_tiles(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    def iter_documents() -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in rebatch_by_text_size(batches, TEXT_BATCH_BYTES):
            sets = shingle_sets(batch["text"], similarity.shingle_words).rows()
            yield from zip(batch["tile"].to_pylist(), batch["node"].to_pylist(), sets)

    def iter_links() -> Iterator[dict[str, int]]:
        for _, tile in groupby(iter_documents(), key=itemgetter(0)):
            _, ids, sets = zip(*tile)
            roots = cluster_sets(sets, similarity.percent).tolist()
            yield from (
                {"a": a, "b": ids[root]}
                for a, root in zip(ids, roots)
                if a != ids[root]
            )

    links = iter_links()
    while link_batch := list(islice(links, _LINKS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(link_batch)


def verify_links(
    assignments: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return links ``(a, b)`` that span the connected components within each ``tile``.

    Each row of ``assignments`` maps a ``doc_id`` to a tile and to the ``node`` that represents it.
    """
    with_texts = assignments.join(shuffled(texts), "doc_id").select(
        "tile", "node", "text"
    )
    tiles = with_texts.repartition(get_parallelism(texts.sparkSession), "tile")
    sorted_tiles = tiles.sortWithinPartitions("tile", "node")
    return sorted_tiles.mapInArrow(
        partial(_link_tiles, similarity=similarity), "a long, b long"
    )


def _weight() -> Column:
    return F.sum(F.col("n_shingles") + _DOCUMENT_WEIGHT)


def crowded_cohorts(members: DataFrame) -> MaterializedTable:
    """Return the cohorts that exceed one block, with the number of ``blocks`` each needs.

    With few candidates, blocks shrink towards half the per-task workload to keep tasks balanced.
    """
    half_task_weight = (
        (members.agg(_weight()).first()[0] or 0)
        / get_parallelism(members.sparkSession)
        / 2
    )
    block_weight = min(
        max(half_task_weight, BLOCK_WEIGHT * _MIN_BLOCK_FRACTION), BLOCK_WEIGHT
    )
    sizes = members.groupBy("cohort").agg(
        F.ceil(_weight() / block_weight).alias("blocks")
    )
    return store(sizes.where("blocks > 1"), "crowded-cohorts")


def build_initial_tiles(members: DataFrame, oversized: MaterializedTable) -> DataFrame:
    """Build one tile per cohort that fits a block, and hash-partition oversized cohorts twice.

    The two partitionings overlap, which connects a large group of near duplicates in linear work.
    The document whose id identifies the cohort is replicated to every block, so most links point
    directly to it.
    """
    assignments = join_lookup(members, oversized, ["cohort"], "doc_id").selectExpr(
        "cohort",
        "doc_id",
        """explode(if(blocks IS NULL, array(0L), array(
            pmod(xxhash64(doc_id, 1), blocks),
            pmod(xxhash64(doc_id, 2), blocks) + blocks))) AS block""",
    )
    representatives = oversized.rows.selectExpr(
        "cohort", "cohort", "explode(sequence(0L, 2 * blocks - 1))"
    )
    tiled = assignments.union(representatives).withColumn(
        "tile", F.xxhash64("cohort", "block")
    )
    return tiled.selectExpr("doc_id", "doc_id AS node", "tile")


def build_covering_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that cover every cross-component pair of documents within a cohort.

    The blocks of a cohort's largest component are paired with all other blocks, but not with each
    other. Blocks are sized so that a large cohort yields one tile per task. The resulting links
    connect components rather than documents.
    """
    components = members.groupBy("cohort", "component").agg(_weight().alias("weight"))
    remaining_weight = F.sum("weight") - F.max("weight")
    pairwise_cost = remaining_weight * (remaining_weight / 2 + F.max("weight"))
    target_weight = F.sqrt(pairwise_cost / get_parallelism(members.sparkSession))
    block_weight = clamp(
        target_weight, BLOCK_WEIGHT * _MIN_BLOCK_FRACTION, BLOCK_WEIGHT
    )
    layouts = components.groupBy("cohort").agg(
        F.max_by("component", "weight").alias("largest"),
        F.ceil(F.max("weight") / block_weight).alias("inside"),
        F.ceil(remaining_weight / block_weight).alias("outside"),
    )
    assignments = join_lookup(
        members, store(layouts, "layouts"), ["cohort"], "doc_id"
    ).selectExpr(
        "cohort",
        "doc_id",
        "component AS node",
        """if(component = largest,
              outside + pmod(xxhash64(doc_id), inside),
              pmod(xxhash64(doc_id), outside)) AS block""",
        "explode(sequence(0L, if(component = largest, outside, outside + inside) - 1)) AS other",
    )
    tile = F.xxhash64("cohort", F.least("block", "other"), F.greatest("block", "other"))
    return assignments.select("doc_id", "node", tile.alias("tile"))
