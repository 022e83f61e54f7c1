"""Exact largest inner products between a block of queries and a block of vectors."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dayledger.llm.arrays import Ragged, changes

PAIRS_DDL = "query_id long, vec_id long, score double"

_NUMBERS_PER_STEP = 500_000
_ROUNDING_SLACK = 1e-12


class Block(NamedTuple):
    """Vectors as the rows of a matrix, with their ids."""

    ids: np.ndarray
    vectors: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Block":
        return Block(self.ids[rows], self.vectors[rows])


def block_of(rows: pa.RecordBatch | pa.Table, dimensions: int) -> Block:
    """Read ``id`` and ``vector``. Missing components are 0, and surplus ones are left out."""
    vectors = Ragged.from_arrow(pa.chunked_array(rows["vector"]).combine_chunks())
    if (vectors.lengths == dimensions).all():
        return Block(rows["id"].to_numpy(), vectors.values.reshape(-1, dimensions))
    vectors = vectors.where(vectors.positions() < dimensions)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < vectors.lengths[:, None]] = vectors.values
    return Block(rows["id"].to_numpy(), matrix)


def best_of(found: Iterable[pa.Table], k: int) -> pa.Table:
    """Each query's ``k`` best distinct pairs, ties to the smaller ``vec_id``."""
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    pairs = pa.concat_tables([schema.empty_table(), *found]).sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    new_query = changes(pairs["query_id"].to_numpy())
    new_pair = new_query | changes(pairs["vec_id"].to_numpy())
    numbers = np.cumsum(new_pair)
    return pairs.filter(
        new_pair & (numbers - np.maximum.accumulate(numbers * new_query) < k)
    )


def scores_to_beat(best: pa.Table, query_ids: np.ndarray, k: int) -> np.ndarray:
    """Each query's ``k``-th score in a result of ``best_of``; minus infinity if it has fewer."""
    lasts = best.group_by("query_id").aggregate([("score", "count"), ("score", "min")])
    full = lasts.filter(pc.equal(lasts["score_count"], k))
    places = pc.index_in(query_ids, full["query_id"])
    return full["score_min"].take(places).fill_null(-np.inf).to_numpy()


def _shortlist(
    queries: Block, rows: Block, k: int, floors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """The positions of all pairs that are among a query's best, give or take rounding."""
    products = queries.vectors @ rows.vectors.T
    others = queries.ids[:, None] != rows.ids
    place = max(len(rows.ids) - k, 0)
    kth = np.partition(np.where(others, products, -np.inf), place, axis=1)[:, place]
    scale = (
        np.linalg.norm(queries.vectors, axis=1)
        * np.linalg.norm(rows.vectors, axis=1).max()
    )
    lowest = np.maximum(kth, floors) - _ROUNDING_SLACK * scale
    return np.nonzero(others & (products >= lowest[:, None]))


def best_pairs(queries: Block, rows: Block, k: int, floors: np.ndarray) -> pa.Table:
    """Each query's ``k`` best among ``rows`` of other ids, as far as they reach its floor.

    How a matrix product rounds depends on where a vector stands in it. So it only shortlists, and
    scores are summed again component by component: a pair then scores the same in every task.
    """
    found = []
    query_step = max(_NUMBERS_PER_STEP // len(rows.ids), 1)
    pair_step = max(_NUMBERS_PER_STEP // rows.vectors.shape[1], 1)
    for first in range(0, len(queries.ids), query_step):
        step = slice(first, first + query_step)
        some = queries.take(step)
        asking, answering = _shortlist(some, rows, k, floors[step])
        scores = np.empty(len(asking))
        for part in (
            slice(at, at + pair_step) for at in range(0, len(asking), pair_step)
        ):
            terms = some.vectors[asking[part]] * rows.vectors[answering[part]]
            scores[part] = terms.cumsum(axis=1)[:, -1]
        pairs = {
            "query_id": some.ids[asking],
            "vec_id": rows.ids[answering],
            "score": scores,
        }
        found.append(best_of([pa.table(pairs)], k))
    return pa.concat_tables(found) if found else best_of([], k)
