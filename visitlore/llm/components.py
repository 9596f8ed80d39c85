"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlore.llm.frames import stage
from visitlore.operators.balance import join_with_skew_handling


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in
    its component. The number of iterations is logarithmic in the length of a chain.
    """
    node_pairs = node_pairs.toDF("a", "b").filter("a != b")
    edges = stage(
        node_pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS other"), "edges"
    )
    while not _is_forest_of_stars(edges):
        edges = stage(_large_star(edges), "edges")
        edges = stage(_small_star(edges), "edges")
    return edges.toDF("node", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges).groupBy("node").agg(F.min("other"), F.count("*"))
    )
    return (
        node_stats.toDF("node", "least", "degree")
        .filter("least < node AND degree > 1")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.selectExpr("other AS node", "node AS larger")
    joined = join_with_skew_handling(
        reversed_edges, "larger", {"node": _min_neighbours(edges)}
    )
    return joined.selectExpr(
        "larger AS node", "coalesce(least, node) AS other"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_with_skew_handling(edges, "other", {"node": _min_neighbours(edges)})
    return joined.selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    ).distinct()
