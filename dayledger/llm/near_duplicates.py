"""Near-duplicate document detection using SuperMinHash, LSH banding, verification and union-find.

1. A single pass over the texts computes each document's shingle set digest and band keys.
2. Documents with identical sets are linked directly, and only one representative is processed further.
3. Documents that share a band key are candidates. Overlapping buckets are merged into cohorts, so
   each text is shuffled about once rather than once per band.
4. Cohorts are verified on full sets (``set_links``), and the links form connected components.
5. A cohort too large for one task is verified in blocks first, and the remaining pairs are checked
   exactly (``prefix_filter``).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayledger.llm import set_links
from dayledger.llm.arrays import RaggedArray
from dayledger.llm.frames import (
    KeySalter,
    MaterializedTable,
    select_id_and_text,
    join_groups,
    join_lookup,
    semi_join,
    store,
    with_group_aggregates,
    anti_join,
)
from dayledger.llm.prefix_filter import find_candidate_cohorts
from dayledger.llm.set_links import TEXT_BATCH_BYTES, Similarity
from dayledger.llm.superminhash import compute_band_keys, compute_signatures
from dayledger.llm.words import rebatch_by_text_size, shingle_sets
from dayledger.operators.components import connected_components
from dayledger.operators.joins import shuffled

SAMPLE_ONE_IN = 1000
MEMBERS_PER_LANE = 100_000


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two texts become candidates if all ``rows`` of any band match.

    With the defaults, the false negative rate is 3e-6 for a pair with similarity 0.8 and 7e-9 for
    a pair with similarity 0.85. A lower threshold needs fewer rows or more bands.
    """

    bands: int = 32
    rows: int = 5


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], width: int, banding: Banding
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, TEXT_BATCH_BYTES):
        sets = shingle_sets(batch["text"], width)
        band_keys = compute_band_keys(
            compute_signatures(sets, banding.bands * banding.rows), banding.bands
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.lengths,
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in sets.rows()
                ],
                "buckets": RaggedArray(
                    band_keys.ravel(), np.full(len(sets), banding.bands)
                ).to_arrow(),
            }
        )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, with the minimum id per salted key as ``first``.

    This is the largest shuffle, so it runs only once, using a sample to find the skewed buckets that
    need salting. The sample affects only load balance, as all members of salted buckets are kept.
    """
    exploded = sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    sampled = exploded.where(F.pmod(F.hash("doc_id"), F.lit(SAMPLE_ONE_IN)) == 0)
    estimated_sizes = sampled.groupBy("bucket").agg(
        (F.count("*") * SAMPLE_ONE_IN).alias("count")
    )
    window = Window.partitionBy("bucket", "lane")
    salted = KeySalter(estimated_sizes, "bucket", MEMBERS_PER_LANE).deal(
        exploded, "doc_id"
    )
    id_bounds = {
        "first": F.min("doc_id").over(window),
        "last": F.max("doc_id").over(window),
    }
    return salted.withColumns(id_bounds).where("first < last OR lane > 0")


def _assign_cohorts(sketches: DataFrame) -> DataFrame:
    """Assign documents to cohorts so that any two sharing a bucket also share a ``cohort``.

    A bucket's cohort is the smallest ``first`` id across all buckets that its members belong to.
    Merging stops after this one hop, so chance collisions cannot chain unrelated documents into one
    giant cohort.
    """
    shared_buckets = _find_shared_buckets(sketches)
    leader = F.min("first").over(Window.partitionBy("doc_id")).alias("leader")
    with_leader = store(
        shared_buckets.select("bucket", "doc_id", "n_shingles", leader), "buckets"
    ).rows
    merged = with_group_aggregates(
        with_leader, "bucket", "doc_id", cohort=F.min("leader")
    )
    return merged.select("cohort", "doc_id", "n_shingles").distinct()


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    component_lookup = shuffled(components.withColumnRenamed("node", "doc_id"))
    joined = rows.join(component_lookup, "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _find_connected_components(
    docs: DataFrame, sketches: MaterializedTable, similarity: Similarity
) -> DataFrame:
    """Map each linked, non-root document (``node``) to its group's smallest id (``component``)."""
    linkable = sketches.rows.where("n_shingles > 0 AND doc_id IS NOT NULL")
    by_digest = linkable.groupBy("digest", "n_shingles", "buckets")
    unique_sets = by_digest.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("count")
    )
    unique_sets = store(unique_sets, "sets")
    representatives = unique_sets.rows.where("count > 1").selectExpr(
        "digest", "count", "doc_id AS b"
    )
    exact_links = linkable.selectExpr("digest", "doc_id AS a")
    exact_links = join_groups(
        exact_links,
        MaterializedTable(representatives, sketches.size - unique_sets.size),
        "digest",
        "a",
    )

    members = store(_assign_cohorts(unique_sets.rows), "cohorts")
    candidates = members._replace(rows=members.rows.select("doc_id"))
    texts = store(
        semi_join(docs, docs["doc_id"], candidates).distinct(), "candidates"
    ).rows

    oversized_cohorts = set_links.crowded_cohorts(members.rows)
    links = set_links.verify_links(
        set_links.build_initial_tiles(members.rows, oversized_cohorts),
        texts,
        similarity,
    )
    components = connected_components(links.unionByName(exact_links.select("a", "b")))
    if not oversized_cohorts.size:
        return components

    oversized_members = join_lookup(
        members.rows, oversized_cohorts, ["cohort"], "doc_id"
    ).where("blocks IS NOT NULL")
    texts = semi_join(
        texts,
        texts["doc_id"],
        MaterializedTable(oversized_members.select("doc_id"), members.size),
    )
    remaining = store(
        find_candidate_cohorts(
            _with_component(oversized_members, components), texts, similarity
        ),
        "contenders",
    )
    if not remaining.size:
        return components
    component_links = set_links.verify_links(
        set_links.build_covering_tiles(remaining.rows), texts, similarity
    )
    merged = connected_components(component_links)
    component_mapping = MaterializedTable(
        merged.toDF("component", "joined"), remaining.size
    )
    remapped = join_lookup(components, component_mapping, ["component"], "node")
    return remapped.selectExpr(
        "node", "coalesce(joined, component) AS component"
    ).union(merged)


def find_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), banding: Banding = Banding()
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) into connected components of near-duplicates.

    Returns one row per id: ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id),
    ``kept`` (whether this document has that id) and ``n_rows``.

    Null or blank texts have no shingles and are never linked. Long texts are not truncated. Rows
    with the same id count as one document, with the links of all its texts and the largest shingle
    count. Rows with a null id are never linked and are returned as a single kept row. Other columns
    are ignored, and empty input gives an empty result.
    """
    docs = select_id_and_text(docs)
    sketches = docs.mapInArrow(
        partial(_sketch_batches, width=similarity.shingle_words, banding=banding),
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )
    sketches = store(sketches, "sketches")
    doc_stats = sketches.rows.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n_rows")
    )
    return _with_component(
        doc_stats, _find_connected_components(docs, sketches, similarity)
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), banding: Banding = Banding()
) -> DataFrame:
    """Keep one row, with all columns, for the smallest id in each ``find_duplicate_groups`` group.

    Among rows with the same id, the one with the longest text is kept. All null-id rows are kept.
    """
    duplicates = store(
        find_duplicate_groups(docs, similarity, banding).where(
            "NOT kept OR n_rows > 1"
        ),
        "copies",
    )
    unique_docs = anti_join(docs, docs["doc_id"], duplicates)
    repeated_ids = store(duplicates.rows.where("kept"), "repeated-ids")
    if not repeated_ids.size:
        return unique_docs
    longest_first = Window.partitionBy("doc_id").orderBy(
        F.length("text").desc(), "text"
    )
    ranked = semi_join(docs, docs["doc_id"], repeated_ids).select(
        F.struct("*").alias("row"), F.row_number().over(longest_first).alias("nth")
    )
    return unique_docs.union(ranked.where("nth = 1").select("row.*"))
