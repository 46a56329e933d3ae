"""Traverse chains of any depth by pointer jumping, in O(log depth) iterations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetkeeper.operators.frames import lookup, union_all
from fleetkeeper.session import materialize


def traverse_chains(edges: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Follow ``next`` pointers from every ``node`` to the end of its chain.

    ``edges`` has one row per node, with its ``weight``, and ``partition_cols`` identify the graph.
    The result gives each node's ``outcome``: ``rooted`` if the path ends at a node without
    ``next``, ``broken`` if it ends at a dangling reference, or ``ring`` if it enters a cycle.
    For acyclic paths, ``reached`` is the endpoint, ``hops`` is the number of edges, and ``total``
    is the sum of the node weights, excluding the endpoint.

    Each iteration extends a pending path with the path of the node it has reached, doubling its
    length. A terminating chain has nodes at every depth, so once an iteration completes no path,
    only cyclic paths remain. Graphs with no pending paths are excluded from later iterations.
    """
    initial_paths = edges.selectExpr(
        *partition_cols,
        "node",
        "if(next IS NULL, 'rooted', NULL) AS outcome",
        "coalesce(next, node) AS reached",
        "if(next IS NULL, 0L, 1L) AS hops",
        "if(next IS NULL, 0L, weight) AS total",
    )
    paths = materialize(initial_paths, "walks")
    completed = []
    while True:
        known_paths = union_all([*completed, paths])
        pending = paths.filter("outcome IS NULL")
        if completed and partition_cols:
            known_paths = lookup(
                known_paths,
                pending.select(*partition_cols).distinct(),
                partition_cols,
                "left_semi",
            )
        completed.append(paths.filter("outcome IS NOT NULL"))
        paths = materialize(_extend(pending, known_paths, partition_cols), "walks")
        completed_count, path_count = paths.selectExpr(
            "count(outcome)", "count(*)"
        ).first()
        if completed_count in (0, path_count):
            break
    cyclic_paths = paths.filter("outcome IS NULL").selectExpr(
        *partition_cols, "node", "'ring' AS outcome"
    )
    return union_all([*completed, paths.filter("outcome IS NOT NULL"), cyclic_paths])


def _extend(
    paths: DataFrame, known_paths: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    next_paths = known_paths.selectExpr(
        *partition_cols, "node", "struct(outcome, reached, hops, total) AS onward"
    )
    join_keys = {**{name: name for name in partition_cols}, "reached": "node"}
    return lookup(paths, next_paths, join_keys).selectExpr(
        *partition_cols,
        "node",
        "if(onward IS NULL, 'broken', onward.outcome) AS outcome",
        "if(onward IS NULL, reached, onward.reached) AS reached",
        "if(onward IS NULL, hops, hops + onward.hops) AS hops",
        "if(onward IS NULL, total, try_add(total, onward.total)) AS total",
    )
