"""Approximate k-nearest-neighbour graph construction with NN-descent (Dong et al., 2011).

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour too. Each node is
initialized with the nearest candidates from a few random projections. Each round self-joins the
graph at every *pivot* node, whose forward and reverse neighbours form a *neighbourhood* (the
``circle`` column) of *candidates* (the ``seat`` column). Their vectors are joined in, each
candidate proposes the nearest of the others, and every node keeps the best of its existing and
proposed neighbours.

Neighbourhood size is capped, with priority given to new neighbours, so the work is linear in the
number of nodes and hubs don't cause skew. Two nodes are compared only if at least one is new to the
pivot, and a proposal is emitted only if it is closer than the node's current farthest neighbour.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetkeeper.llm.arrays import (
    flat_values,
    list_array,
    list_lengths,
    counts_to_indices,
)
from fleetkeeper.llm.ranking import range_sort, with_row_number
from fleetkeeper.llm.runtime import checkpoint_table
from fleetkeeper.operators.frames import lookup, union_all

_PROJECTIONS = 4
_PLANES = 32
_LEAF_NODES = 1024
_PROPOSALS_PER_PIVOT = 2
_CANDIDATES_PER_GROUP = 1 << 14
_SCORE_BATCH_SIZE = 1 << 18
_NODES_PER_MERGE = 256
# Links and candidates (``seat``) are encoded as 2 * node id, with the low bit set while new.
_LINKS_SCHEMA = "node long, links array<long>, scores array<float>"
_UNSCORED = -2


def build_neighbour_graph(
    nodes: DataFrame, size: int, degree: int, settled_share: float
) -> DataFrame:
    """Return each ``node`` with about ``degree`` nearest neighbours as ``links`` and ``scores``.

    ``nodes`` must be numbered from 0 to ``size - 1`` and have a float16 ``coarse`` vector.
    Iteration stops once a round replaces at most ``settled_share`` of the links.
    """
    ring_exprs = (
        f"array((node + 1) % {size} * 2 + 1) AS links",
        f"array({_UNSCORED}F) AS scores",
    )
    graph = nodes.selectExpr("node", "coarse", *ring_exprs)
    graph = _refine_graph(
        graph, _projection_candidates(nodes), _LEAF_NODES, (degree + 1) // 2, degree
    )
    for round_no in count():
        candidates = _pivot_candidates(graph, (degree + 1) // 2, round_no)
        marked_old = graph.withColumn(
            "links", F.expr("transform(links, link -> link & ~1)")
        )
        graph = _refine_graph(
            marked_old, candidates, degree + 2, _PROPOSALS_PER_PIVOT, degree
        )
        update_rate = (
            graph.selectExpr("explode(links) AS link")
            .agg(F.expr("avg(link & 1)"))
            .first()[0]
        )
        if (update_rate or 0) <= settled_share:
            return graph.selectExpr(
                "node", "transform(links, own -> own >> 1) AS links", "scores"
            )


def top_k_per_key(rows: DataFrame, key: str, k: int, *order: Column | str) -> DataFrame:
    """Return the top ``k`` rows per key. Spark limits each task's rows before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("_rank", rank).filter(F.col("_rank") <= k).drop("_rank")


def unpack_matrix(packed: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """Decode a non-empty array of equal-length binary values into the rows of a matrix."""
    packed = packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    packed = packed.cast(pa.large_binary())
    offsets = np.frombuffer(packed.buffers()[1], np.int64)[packed.offset :]
    data = packed.buffers()[2][offsets[0] : offsets[len(packed)]]
    return np.frombuffer(data, kind).reshape(len(packed), -1)


def _projection_candidates(nodes: DataFrame) -> DataFrame:
    """Group nodes into neighbourhoods by sorted random-hyperplane hash, once per projection."""

    @F.arrow_udf("array<long>")
    def hash_vectors(packed: pa.Array) -> pa.Array:
        vectors = unpack_matrix(packed, np.float16).astype(float)
        planes = np.random.default_rng(0).normal(
            size=(vectors.shape[1], _PROJECTIONS * _PLANES)
        )
        codes = (vectors @ planes > 0).reshape(-1, _PLANES) @ (1 << np.arange(_PLANES))
        return list_array(np.full(len(packed), _PROJECTIONS), codes)

    hashed = nodes.select(
        "node", F.posexplode(hash_vectors("coarse")).alias("projection", "code")
    )
    numbered = with_row_number(
        range_sort(hashed, ["projection", "code", "node"], "projected"), "place"
    )
    return numbered.selectExpr(
        f"place DIV {_LEAF_NODES} AS circle", "node * 2 + 1 AS seat"
    )


def _pivot_candidates(graph: DataFrame, sample_size: int, round_no: int) -> DataFrame:
    """Group each pivot with up to ``sample_size`` each of its forward and reverse neighbours."""

    def priority_sql(candidate: str, pivot: str) -> str:
        return f"pmod(hash({candidate}, {pivot}, {round_no}), 256) - ({candidate} & 1) * 256"

    sorted_links = f"sort_array(transform(links, link -> struct({priority_sql('link', 'node')}, link AS seat)))"
    forward_sql = f"explode(array_append(slice({sorted_links}.seat, 1, {sample_size}), node * 2)) AS seat"
    edges = graph.selectExpr("node", "explode(links) AS link")
    reverse = edges.selectExpr("link >> 1 AS circle", "node * 2 + (link & 1) AS seat")
    reverse = top_k_per_key(
        reverse, "circle", sample_size, F.expr(priority_sql("seat", "circle")), "seat"
    )
    return graph.selectExpr("node AS circle", forward_sql).union(reverse)


def _refine_graph(
    graph: DataFrame,
    candidates: DataFrame,
    widest: int,
    num_proposals: int,
    degree: int,
) -> DataFrame:
    """Update each node's links from its ``num_proposals`` nearest candidates per neighbourhood."""

    def propose(members: pa.Table) -> pa.Table:
        return _propose_neighbours(members, num_proposals, degree)

    def merge_links(table: pa.Table) -> pa.Table:
        existing = table.filter(table["coarse"].is_valid()).sort_by("node")
        sources = np.repeat(np.asarray(table["node"]), list_lengths(table["links"]))
        edges = sources, flat_values(table["links"]), flat_values(table["scores"])
        top_links = _select_top_links(np.asarray(existing["node"]), *edges, degree)
        return top_links.append_column("coarse", existing["coarse"])

    vectors = graph.selectExpr("node", "coarse", f"get(scores, {degree - 1}) AS floor")
    members = lookup(
        candidates.selectExpr("*", "seat >> 1 AS node"), vectors, ["node"], "inner"
    )
    group_sql = f"circle DIV {-(-_CANDIDATES_PER_GROUP // widest)} AS group"
    grouped_members = members.selectExpr("* EXCEPT (node)", group_sql).groupBy("group")
    all_links = union_all([graph, grouped_members.applyInArrow(propose, _LINKS_SCHEMA)])
    by_node = all_links.selectExpr(
        "*", f"node DIV {_NODES_PER_MERGE} AS group"
    ).groupBy("group")
    return checkpoint_table(
        by_node.applyInArrow(merge_links, f"{_LINKS_SCHEMA}, coarse binary"), "graph"
    )


def _propose_neighbours(members: pa.Table, num_proposals: int, degree: int) -> pa.Table:
    """For each neighbourhood member, find the nearest other members scoring above its ``floor``."""
    nodes, is_new = np.divmod(np.asarray(members["seat"]), 2)
    thresholds = np.asarray(members["floor"].fill_null(_UNSCORED))
    vectors = unpack_matrix(members["coarse"], np.float16).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbourhoods = _build_neighbourhood_matrix(
        np.asarray(members["circle"]), np.asarray(members["seat"])
    )
    proposals = []
    width = neighbourhoods.shape[1]
    for rows in np.array_split(
        neighbourhoods, -(-neighbourhoods.size * width // _SCORE_BATCH_SIZE)
    ):
        batch_vectors = vectors[rows]
        is_old = is_new[rows] == 0
        scores = batch_vectors @ np.ascontiguousarray(batch_vectors.mT)
        skip_mask = is_old[:, :, None] & is_old[:, None, :] | (rows < 0)[:, None, :]
        np.copyto(scores, -np.inf, where=skip_mask | np.eye(width, dtype=bool))
        neighbourhood, position = np.nonzero(rows >= 0)
        for _ in range(num_proposals):
            best_idx = (
                neighbourhood,
                position,
                scores.argmax(axis=2)[neighbourhood, position],
            )
            src = rows[neighbourhood, position]
            dst = rows[neighbourhood, best_idx[2]]
            score = scores[best_idx]
            is_closer = score > thresholds[src]
            proposals.append(
                (nodes[src[is_closer]], nodes[dst[is_closer]] * 2 + 1, score[is_closer])
            )
            scores[best_idx] = -np.inf
    sources, links, scores = map(np.concatenate, zip(*proposals))
    return _select_top_links(np.unique(sources), sources, links, scores, degree)


def _build_neighbourhood_matrix(
    neighbourhoods: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return one row of member indices per neighbourhood, deduplicated by node, padded with -1."""
    indices = np.lexsort((candidates, neighbourhoods))
    indices = indices[
        np.diff(neighbourhoods[indices], append=-1)
        | np.diff(candidates[indices] >> 1, append=-1)
        != 0
    ]
    rows, columns = counts_to_indices(
        np.unique(neighbourhoods[indices], return_counts=True)[1]
    )
    matrix = np.full((rows[-1] + 1, columns.max() + 1), -1)
    matrix[rows, columns] = indices
    return matrix


def _select_top_links(
    nodes: np.ndarray,
    sources: np.ndarray,
    links: np.ndarray,
    scores: np.ndarray,
    degree: int,
) -> pa.Table:
    """Select the top links for each of the sorted ``nodes``. Re-proposed links stay marked old."""
    order = np.lexsort((links, sources))
    order = order[sources[order] != links[order] >> 1]
    sources, links = np.searchsorted(nodes, sources[order]), links[order]
    group_starts = np.flatnonzero(
        np.diff(sources, prepend=-1) | np.diff(links >> 1, prepend=-1)
    )
    sources, links = sources[group_starts], links[group_starts]
    scores = np.maximum.reduceat(scores[order], group_starts)
    link_counts = np.bincount(sources, minlength=len(nodes))
    top_idx = np.lexsort((-scores, sources))[counts_to_indices(link_counts)[1] < degree]
    list_columns = (
        list_array(np.minimum(link_counts, degree), values[top_idx])
        for values in (links, scores)
    )
    return pa.table([nodes, *list_columns], ["node", "links", "scores"])
