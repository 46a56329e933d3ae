"""Batched greedy beam search over a distributed nearest-neighbour graph.

Each query keeps a beam of the best nodes seen so far. In each hop, it requests the links of its best
unexpanded nodes from the graph's blocks, along with scores for the nodes discovered in the previous
hop. A query finishes when its beam is fully expanded and no candidate improves it. Once few
candidates enter the beam, their links are prefetched with their scores to save hops.

The graph is bucketed by block, so only requests and responses are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkeeper.llm.arrays import (
    flat_values,
    list_array,
    list_lengths,
    counts_to_indices,
)
from fleetkeeper.llm.nn_descent import unpack_matrix
from fleetkeeper.llm.runtime import checkpoint_bucketed, checkpoint_table
from fleetkeeper.operators.frames import union_all

_ENTRY_NODES = 32
_BLOCK_NODES = 4096
_SCORE_BATCH_SIZE = 2048
# Target number of nodes scored per task and hop. Above this, blocks are salted with a lane column.
_SCORES_PER_TASK = 2_000_000
_MAX_BUCKETS = 100_000
# Each request targets one block. Entries are 2 * node for a score, or 2 * node + 1 for its links.
_STATE_SCHEMA = (
    "query long, unit binary, nodes array<long>, scores array<float>, expanded array<boolean>, "
    "requests array<array<long>>, settling boolean"
)
_RESPONSE_SCHEMA = (
    "query long, nodes array<long>, scores array<float>, links array<long>"
)


@dataclass(frozen=True)
class Graph:
    """A graph of ``nodes`` with ids 0 to ``size - 1``, each with a ``unit`` vector and ``links``."""

    nodes: DataFrame
    size: int

    @classmethod
    def stored(cls, nodes: DataFrame, size: int) -> Graph:
        blocks = _blocks(size)
        with_block = nodes.selectExpr(
            "node", "unit", "links", f"node % {blocks} AS block"
        )
        return cls(
            checkpoint_bucketed(
                with_block, "index", "block", min(blocks, _MAX_BUCKETS)
            ),
            size,
        )

    def search(self, queries: DataFrame, beam: int) -> DataFrame:
        """Return the final beam for each ``query`` and its ``unit`` vector as ``nodes``, best first.

        Each search starts from random entry nodes, plus the query's ``own`` node if it has one.
        """
        random_nodes = f"transform(sequence(1, {_ENTRY_NODES}), i -> pmod(xxhash64(unit, i), {self.size}))"
        entry_requests = f"transform({random_nodes}, node -> node * 2) || array(own * 2, own * 2 + 1)"
        state = queries.selectExpr(
            "query",
            "unit",
            "CAST(array() AS array<long>) AS nodes",
            "CAST(array() AS array<float>) AS scores",
            "CAST(array() AS array<boolean>) AS expanded",
            f"transform(array_distinct(array_compact({entry_requests})), one -> array(one)) AS requests",
            "false AS settling",
        )
        finished = [state.limit(0)]
        while num_requested := state.agg(F.sum(F.size(F.flatten("requests")))).first()[
            0
        ]:
            next_state = checkpoint_table(
                self._hop(state, beam, num_requested), "beams"
            )
            finished.append(next_state.filter("size(requests) = 0"))
            state = next_state.filter("size(requests) > 0")
        return union_all(df.select("query", "nodes") for df in finished)

    def _hop(self, state: DataFrame, beam: int, num_requested: int) -> DataFrame:
        blocks = _blocks(self.size)
        requests = state.selectExpr(
            "query",
            "unit",
            f"coalesce(get(scores, {beam - 1}), CAST(-2 AS float)) AS floor",
            "settling",
            "explode(requests) AS wanted",
        ).selectExpr("*", f"(wanted[0] >> 1) % {blocks} AS block")
        nodes, group_keys = self.nodes, ["block"]
        if (num_salts := -(-num_requested // (blocks * _SCORES_PER_TASK))) > 1:
            requests = requests.selectExpr(
                "*", f"pmod(hash(query), {num_salts}) AS lane"
            )
            nodes = nodes.selectExpr(
                "*", f"explode(sequence(0, {num_salts - 1})) AS lane"
            )
            group_keys.append("lane")

        def process_block(block_requests: pa.Table, block: pa.Table) -> pa.Table:
            return _process_block_requests(block_requests, block, blocks)

        responses = (
            requests.groupBy(group_keys)
            .cogroup(nodes.groupBy(group_keys))
            .applyInArrow(process_block, _RESPONSE_SCHEMA)
            .groupBy("query")
            .agg(F.collect_list(F.struct("nodes", "scores", "links")).alias("answers"))
        )
        with_responses = state.drop("requests").join(responses, "query", "left")
        return with_responses.mapInArrow(
            partial(_advance, beam=beam, blocks=blocks), _STATE_SCHEMA
        )


def _blocks(size: int) -> int:
    return -(-size // _BLOCK_NODES)


def _process_block_requests(
    requests: pa.Table, block: pa.Table, blocks: int
) -> pa.Table:
    """Return one block's requested links and the candidates that can enter each query's beam."""
    block, encoded = block.sort_by("node"), flat_values(requests["wanted"]).astype(
        np.int64
    )
    request_rows = counts_to_indices(list_lengths(requests["wanted"]))[0]
    needs_links = encoded & 1 == 1
    candidates = encoded[~needs_links] >> 1
    query_rows = request_rows[~needs_links]
    scores = np.zeros(len(candidates), np.float32)
    if len(candidates):
        node_vectors, query_vectors = (
            unpack_matrix(table["unit"], np.float32) for table in (block, requests)
        )
        for offset in range(0, len(candidates), _SCORE_BATCH_SIZE):
            batch = slice(offset, offset + _SCORE_BATCH_SIZE)
            scores[batch] = (
                node_vectors[candidates[batch] // blocks]
                * query_vectors[query_rows[batch]]
            ).sum(axis=1)
    above_threshold = scores > np.asarray(requests["floor"])[query_rows]
    counts = np.bincount(query_rows[above_threshold], minlength=len(requests))
    needs_links[~needs_links] = (
        above_threshold & np.asarray(requests["settling"])[query_rows]
    )
    links = block["links"].take((encoded[needs_links] >> 1) // blocks)
    link_counts = np.bincount(
        request_rows[needs_links], list_lengths(links), len(requests)
    ).astype(int)
    responses = {
        "query": requests["query"],
        "nodes": list_array(counts, candidates[above_threshold]),
        "scores": list_array(counts, scores[above_threshold]),
        "links": list_array(link_counts, flat_values(links).astype(np.int64)),
    }
    return pa.table(responses).filter(counts + link_counts > 0)


def _advance(
    batches: Iterator[pa.RecordBatch], beam: int, blocks: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            _advance_beam(batch.slice(i, 1), beam, blocks) for i in range(len(batch))
        ]
        dtypes = (
            *map(
                pa.list_, (pa.int64(), pa.float32(), pa.bool_(), pa.list_(pa.int64()))
            ),
            None,
        )
        columns = [
            pa.array(values, dtype)
            for values, dtype in zip(zip(*rows), dtypes, strict=True)
        ]
        names = ["query", "unit", "nodes", "scores", "expanded", "requests", "settling"]
        yield pa.record_batch([batch["query"], batch["unit"], *columns], names)


def _advance_beam(query: pa.RecordBatch, beam: int, blocks: int) -> tuple:
    """Return a query's updated beam, scores, expanded flags, next requests and ``settling`` flag.

    An evicted node can never exceed the beam's minimum score again, so no visited set is needed.
    """
    candidates, candidate_scores, links = map(
        flat_values, query["answers"].flatten().flatten()
    )
    nodes = np.concatenate((flat_values(query["nodes"]), candidates))
    scores = np.concatenate((flat_values(query["scores"]), candidate_scores))
    top_k = np.lexsort((nodes, -scores))[:beam]
    links_prefetched = np.full(len(candidates), query["settling"][0].as_py())
    expanded = np.concatenate((flat_values(query["expanded"]), links_prefetched))[top_k]
    is_converging = len(nodes) - len(candidates) == beam and len(candidates) < beam
    to_expand = np.flatnonzero(~expanded)[: (beam + 1) // 2]
    expanded[to_expand] = True
    requests = np.concatenate(
        (np.setdiff1d(links, nodes) * 2, nodes[top_k[to_expand]] * 2 + 1)
    )
    requests = requests[np.argsort((requests >> 1) % blocks, kind="stable")]
    requests_by_block = np.split(
        requests, np.flatnonzero(np.diff((requests >> 1) % blocks, prepend=-1))
    )[1:]
    return nodes[top_k], scores[top_k], expanded, requests_by_block, is_converging
