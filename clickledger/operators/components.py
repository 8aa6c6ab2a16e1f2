"""Connected components by alternating star operations (Kiveris et al., 2014).

The number of iterations is logarithmic in the length of the longest chain, and the edge list never
grows. A node's neighbours are only aggregated, never collected into a list, so high-degree nodes
do not become bottlenecks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.operators.lookup import Lookup
from clickledger.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; a component's root is its smallest node.

    ``edges`` is undirected and must have two non-null columns of the same orderable type.
    """
    oriented_edges = materialize(
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _has_converged(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    return oriented_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    return (
        _min_neighbours(edges)
        .join(edges, "left", on=["root"])
        .selectExpr("node", "coalesce(least_root, root) AS root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    return (
        _min_neighbours(edges)
        .join(edges)
        .selectExpr("if(root = least_root, node, root) AS node", "least_root AS root")
        .distinct()
    )


def _min_neighbours(edges: DataFrame) -> Lookup:
    return Lookup(
        edges.groupBy("node").agg(F.min("root").alias("least_root")), ["node"]
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check that every ``node`` has exactly one root and is not itself a root."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, is_leaf)"
    )
    return (
        endpoints.groupBy("vertex")
        .agg(F.expr("any(is_leaf) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
