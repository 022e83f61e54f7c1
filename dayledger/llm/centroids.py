"""In-memory components of the posting-list index: centroids, neighbor graph and query routing.

The design follows SPANN (Chen et al., 2021). All distances are squared Euclidean distances between
lifted vectors, which reduces maximum inner product search to nearest-neighbor search.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from dayledger.llm.arrays import RaggedArray

_SPLIT_STEPS = 5
_GRAPH_DEGREE = 16
_CLOSURE_CANDIDATES = 16
_ROWS_PER_PRODUCT = 256
_TINY = 1e-12


def lift_rows(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Scale vectors into the unit ball and append a component that gives them unit norm."""
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def lift_queries(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.column_stack(
        [vectors / np.where(norms > 0, norms, 1), np.zeros(len(vectors))]
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norm_sums = (points**2).sum(axis=-1)[..., None] + (centroids**2).sum(
        axis=-1
    )
    return np.maximum(squared_norm_sums - 2 * points @ centroids.T, _TINY)


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the indices and distances of each point's ``k`` nearest centroids, nearest first."""
    distances = _squared_distances(points, centroids)
    nearest = np.argpartition(distances, min(k, len(centroids)) - 1, axis=1)[:, :k]
    nearest = np.take_along_axis(
        nearest, np.take_along_axis(distances, nearest, 1).argsort(axis=1), 1
    )
    return nearest, np.take_along_axis(distances, nearest, 1)


def _split_into_batches(points: np.ndarray) -> list[np.ndarray]:
    return [
        points[i : i + _ROWS_PER_PRODUCT]
        for i in range(0, len(points), _ROWS_PER_PRODUCT)
    ]


def fit_balanced_centroids(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Return the centroids of equal-sized clusters, using bisecting k-means with fixed split sizes."""
    if num_clusters == 1:
        return points.mean(axis=0, keepdims=True)
    num_left_clusters = num_clusters // 2
    split_index = len(points) * num_left_clusters // num_clusters
    direction = points[0] - points[-1]
    for _ in range(_SPLIT_STEPS):
        is_left = np.zeros(len(points), dtype=bool)
        is_left[np.argsort(points @ direction, kind="stable")[:split_index]] = True
        direction = points[~is_left].mean(axis=0) - points[is_left].mean(axis=0)
    splits = (points[is_left], num_left_clusters), (
        points[~is_left],
        num_clusters - num_left_clusters,
    )
    return np.vstack([fit_balanced_centroids(*split) for split in splits])


@dataclass(frozen=True)
class CentroidGraph:
    """A nearest-neighbor graph over centroids, with ring edges to guarantee connectivity."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> Self:
        neighbors = [
            _find_nearest_centroids(batch, centroids, _GRAPH_DEGREE + 1)[0]
            for batch in _split_into_batches(centroids)
        ]
        ring_edges = np.roll(np.arange(len(centroids)), -1)
        return cls(centroids, np.column_stack([np.vstack(neighbors), ring_edges]))

    def assign(
        self, points: np.ndarray, max_replicas: int, closure_ratio: float
    ) -> RaggedArray:
        """Assign each point to posting lists, nearest centroid first.

        A boundary point is replicated to lists whose centroids are within ``closure_ratio`` times
        the nearest distance. A centroid is skipped if it is closer to an already assigned centroid
        than to the point, because a query would usually probe both lists anyway.
        """
        list_ids, replica_counts = [], []
        for batch in _split_into_batches(points):
            candidate_ids, distances = _find_nearest_centroids(
                batch, self.centroids, _CLOSURE_CANDIDATES
            )
            is_assigned = distances <= closure_ratio * distances[:, :1]
            candidates = self.centroids[candidate_ids]
            products = candidates @ candidates.transpose(0, 2, 1)
            squared_norms = np.einsum("pii->pi", products)
            pairwise_distances = (
                squared_norms[:, :, None] + squared_norms[:, None, :] - 2 * products
            )
            for i in range(1, candidate_ids.shape[1]):
                is_redundant = is_assigned[:, :i] & (
                    pairwise_distances[:, i, :i] < distances[:, i, None]
                )
                is_assigned[:, i] &= ~is_redundant.any(axis=1) & (
                    is_assigned[:, :i].sum(axis=1) < max_replicas
                )
            list_ids.append(candidate_ids[is_assigned])
            replica_counts.append(is_assigned.sum(axis=1))
        return RaggedArray(np.concatenate(list_ids), np.concatenate(replica_counts))

    def needed_ratio(self, query: np.ndarray, list_ids: RaggedArray) -> np.ndarray:
        """Return, per row of ``list_ids``, the minimum pruning ratio to probe one of its lists."""
        distances = _squared_distances(query, self.centroids)
        return (
            np.minimum.reduceat(distances[list_ids.values], list_ids.starts())
            / distances.min()
        )

    def route(
        self,
        query: np.ndarray,
        ratio: float,
        beam: int,
        own_rows: np.ndarray,
        least_rows: int,
    ) -> np.ndarray:
        """Return the lists to probe: those within ``ratio`` times the nearest centroid's distance.

        More lists are added by distance until their ``own_rows`` counts sum to at least
        ``least_rows``. The beam search starts from evenly spaced centroids and expands those
        selected for probing plus the next ``beam`` candidates.
        """
        candidates = np.arange(
            0, len(self.centroids), int(np.sqrt(len(self.centroids)))
        )
        distances = _squared_distances(query, self.centroids[candidates])
        expanded = np.zeros(len(candidates), dtype=bool)
        while True:
            order = np.argsort(distances, kind="stable")
            candidates = candidates[order]
            distances = distances[order]
            expanded = expanded[order]
            num_probes = max(
                np.searchsorted(distances, ratio * distances[0], side="right"),
                np.searchsorted(np.cumsum(own_rows[candidates]), least_rows) + 1,
            )
            frontier = np.flatnonzero(~expanded[: num_probes + beam])
            if not len(frontier):
                return candidates[:num_probes]
            expanded[frontier] = True
            unvisited = np.setdiff1d(self.edges[candidates[frontier]], candidates)
            candidates = np.concatenate([candidates, unvisited])
            distances = np.concatenate(
                [distances, _squared_distances(query, self.centroids[unvisited])]
            )
            expanded = np.concatenate([expanded, np.zeros(len(unvisited), dtype=bool)])
