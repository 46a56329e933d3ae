"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkeeper.llm.runtime import checkpoint_table
from fleetkeeper.operators.frames import lookup


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for edges ``(a, b)``, where ``root`` is the smallest reachable node.

    Root nodes have no row of their own. The iteration count is logarithmic in component size. Each
    iteration uses partial min aggregations and joins that Spark can split, so no single task has
    to collect an entire component.
    """
    edges = pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    while True:
        edges = checkpoint_table(edges.filter("node != root").distinct(), "components")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = lookup(edges, min_neighbours, {"root": "node"})
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    neighbour_edges = lookup(edges, min_neighbours, ["node"]).select("root", "lowest")
    return neighbour_edges.union(min_neighbours).toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("node", "1 AS up").union(edges.selectExpr("root", "0"))
    degrees = endpoints.groupBy("node").agg(
        F.sum("up").alias("up"), F.count("*").alias("degree")
    )
    return degrees.filter("up > 0 AND degree > 1").count() == 0
