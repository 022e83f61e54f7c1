"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and a chain of n nodes converges in O(log n) iterations.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dayledger.execution import materialize
from dayledger.operators.joins import broadcast_or_salted_join


def _with_min_neighbour(
    edges: DataFrame, node_count: int, node_col: str, salt_col: str
) -> DataFrame:
    """Add ``smallest``: the minimum neighbour less than ``node_col``, or null if there is none."""
    min_neighbours = edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("smallest")
    )
    return broadcast_or_salted_join(
        edges, min_neighbours, [node_col], spread_by=salt_col, lookup_count=node_count
    )


def _large_star(edges: DataFrame, node_count: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = _with_min_neighbour(edges, node_count, "low", "high")
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame, node_count: int) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = _with_min_neighbour(edges, node_count, "high", "low")
    return joined.selectExpr("if(low = smallest, high, low) AS high", "smallest AS low")


def _compute_graph_stats(edges: DataFrame) -> Row:
    """Return the total node count and the two counts used to check convergence.

    ``chained`` counts nodes with both a smaller and a larger neighbour. ``forked`` counts nodes
    with more than one smaller neighbour.
    """
    endpoints = edges.selectExpr("stack(2, high, 1, 0, low, 0, 1) AS (node, down, up)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("down").alias("down"), F.sum("up").alias("up")
    )
    return degrees.selectExpr(
        "count(*) AS nodes",
        "count_if(down > 0 AND up > 0) AS chained",
        "count_if(down > 1) AS forked",
    ).first()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in the undirected edges ``(a, b)`` to its ``component``'s minimum node.

    The minimum nodes themselves are omitted. Each iteration is materialized to shared scratch
    storage.
    """
    edges = links.where("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    step = None
    while True:
        edges = materialize(edges.distinct(), "links")
        node_count, chained_count, forked_count = _compute_graph_stats(edges)
        if not (chained_count or forked_count):
            return edges.selectExpr("high AS node", "low AS component")
        # Alternate between large-star and small-star, skipping any step that would be a no-op.
        step = (
            _small_star
            if forked_count and (step is _large_star or not chained_count)
            else _large_star
        )
        edges = step(edges, node_count)
