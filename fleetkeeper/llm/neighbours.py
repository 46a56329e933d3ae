"""Approximate nearest neighbours by cosine similarity, using greedy search on an NN-descent graph.

Vectors are skipped if they are null, all zeros, contain a null or non-finite component, or have no
id. Shorter vectors are zero-padded. Any number of identical vectors share one graph node, and
duplicate rows are dropped. Columns other than ``vec_id`` and ``embedding`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetkeeper.llm.arrays import flat_values, list_lengths, counts_to_indices
from fleetkeeper.llm.graph_search import Graph
from fleetkeeper.llm.nn_descent import top_k_per_key, build_neighbour_graph
from fleetkeeper.llm.ranking import range_sort, with_row_number
from fleetkeeper.llm.runtime import checkpoint_table, prepare_workers
from fleetkeeper.operators.frames import create_empty_df, lookup

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double, recall double"
# Scores within this tolerance are treated as ties when measuring recall.
_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class NeighbourIndex:
    """A graph index over the distinct vectors. ``members`` maps each row to its ``node``."""

    graph: Graph
    members: DataFrame
    dimensions: int

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam: int = 160,
        min_recall: float = 0.92,
        recall_sample_size: int = 256,
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score``.

        The row with the query's own id is excluded. ``score`` is the double-precision cosine
        similarity of the original vectors, with ties broken by ascending id. A query id with
        multiple vectors gets one result list, using each row's highest score. The result is empty
        if there are no valid queries or indexed rows.

        ``recall`` is measured by brute force on at most ``recall_sample_size`` queries. While it
        is below ``min_recall``, the search is retried with twice the ``beam`` width.
        """
        if k < 1:
            raise ValueError("a search returns at least one neighbour")
        if not self.graph.size:
            return create_empty_df(queries.sparkSession, _RESULT_SCHEMA)
        nodes = self.members.groupBy("digest").agg(F.min("node").alias("own"))
        query_vectors = lookup(_get_valid_vectors(queries), nodes, ["digest"]).select(
            F.monotonically_increasing_id().alias("query"),
            F.col("vec_id").alias("query_id"),
            F.col("embedding").alias("wanted"),
            _pack_unit_vector("embedding", self.dimensions, np.float32).alias("unit"),
            "own",
        )
        query_vectors = checkpoint_table(query_vectors, "queries")
        ground_truth = checkpoint_table(
            self._exact_bars(query_vectors, k, recall_sample_size), "exact"
        )
        beam = max(beam, 2 * k + 2)
        while True:
            beams = self.graph.search(
                query_vectors.select("query", "unit", "own"), beam
            )
            results = checkpoint_table(
                self._rescored(query_vectors, beams, k), "neighbours"
            )
            recall = _recall(results, ground_truth)
            if recall >= min_recall or beam >= self.graph.size:
                return results.withColumn("recall", F.lit(recall))
            beam *= 2

    def _rescored(self, queries: DataFrame, beams: DataFrame, k: int) -> DataFrame:
        """Rerank each beam's top candidates. At most k + 1 rows are needed per distinct vector."""
        top_nodes = beams.select(
            "query", F.explode(F.slice("nodes", 1, 2 * k + 2)).alias("node")
        )
        members = lookup(
            self.members, top_nodes.select("node").distinct(), ["node"], "left_semi"
        )
        candidates = lookup(
            top_nodes,
            top_k_per_key(members, "node", k + 1, "vec_id"),
            ["node"],
            "inner",
        )
        scored = (
            candidates.join(queries.select("query", "query_id", "wanted"), "query")
            .filter("vec_id != query_id")
            .groupBy("query_id", "vec_id")
            .agg(
                F.max(_cosine_similarity(F.col("wanted"), F.col("embedding"))).alias(
                    "score"
                )
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            f"rank <= {k}"
        )

    def _exact_bars(self, queries: DataFrame, k: int, limit: int) -> DataFrame:
        """Return each sampled query's exact top-k count (``due``) and minimum score (``bar``)."""
        sample = (
            queries.orderBy(F.xxhash64("query_id"))
            .limit(limit)
            .select("query_id", "wanted")
        )
        sample = sample.toArrow()
        dimensions = self.dimensions
        ids = np.asarray(sample["query_id"])
        unit_vectors = _normalize_vectors(sample["wanted"], dimensions)

        def brute_force_top_k(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_scores = np.full((len(ids), k), -np.inf)
            for batch in batches:
                scores = (
                    unit_vectors @ _normalize_vectors(batch["embedding"], dimensions).T
                )
                scores[ids[:, None] == np.asarray(batch["vec_id"])] = -np.inf
                top_scores = np.partition(np.hstack((top_scores, scores)), -k, axis=1)[
                    :, -k:
                ]
            results = pa.record_batch(
                {"query_id": np.repeat(ids, k), "score": top_scores.ravel()}
            )
            yield results.filter(np.isfinite(top_scores.ravel()))

        vectors = self.members.select("vec_id", "embedding")
        scores = vectors.mapInArrow(brute_force_top_k, "query_id long, score double")
        return (
            top_k_per_key(scores, "query_id", k, F.desc("score"))
            .groupBy("query_id")
            .agg(F.count("*").alias("due"), F.min("score").alias("bar"))
        )


def build_index(
    vectors: DataFrame, degree: int = 32, settled_share: float = 0.1
) -> NeighbourIndex:
    """Index every valid row of ``vec_id`` and ``embedding``; see :mod:`nn_descent`.

    Each node links to its ``degree`` nearest neighbours and up to twice as many reverse neighbours.
    """
    prepare_workers(vectors.sparkSession)
    valid_vectors = checkpoint_table(_get_valid_vectors(vectors), "vectors")
    distinct = valid_vectors.groupBy("digest").agg(F.min("vec_id").alias("first"))
    numbered = with_row_number(
        range_sort(distinct, ["first", "digest"], "distinct"), "node"
    )
    members = checkpoint_table(
        lookup(valid_vectors, numbered.drop("position"), ["digest"]), "rows"
    )
    numbered = members.filter("vec_id = first")
    num_nodes, dimensions = numbered.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    if not num_nodes:
        return NeighbourIndex(Graph(numbered, 0), members, 0)
    unit_fp32 = _pack_unit_vector("embedding", dimensions, np.float32).alias("unit")
    unit_fp16 = _pack_unit_vector("embedding", dimensions, np.float16).alias("coarse")
    nodes = checkpoint_table(numbered.select("node", unit_fp32, unit_fp16), "nodes")
    graph = build_neighbour_graph(nodes, num_nodes, degree, settled_share)
    edges = graph.selectExpr(
        "node AS other", "inline(arrays_zip(links, scores)) AS (node, score)"
    )
    incoming = top_k_per_key(
        edges, "node", 2 * degree, F.desc("score"), "other"
    ).groupBy("node")
    reverse_links = incoming.agg(F.collect_list("other").alias("back"))
    adjacency = nodes.join(graph, "node").join(reverse_links, "node", "left")
    adjacency = adjacency.withColumn(
        "links", F.expr("sort_array(array_union(links, nvl(back, links)))")
    )
    return NeighbourIndex(Graph.stored(adjacency, num_nodes), members, dimensions)


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the distinct valid rows. Identical vectors get the same 128-bit ``digest``."""
    return (
        vectors.selectExpr("CAST(vec_id AS long)", "CAST(embedding AS array<double>)")
        .filter("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)")
        .filter("forall(embedding, x -> abs(x) < double('inf'))")
        .distinct()
        .selectExpr(
            "*", "struct(xxhash64(1, embedding) a, xxhash64(2, embedding) b) AS digest"
        )
    )


def _normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """L2-normalize each vector, then return its first ``dimensions`` components."""
    lengths = list_lengths(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[counts_to_indices(lengths)] = flat_values(vectors)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :dimensions]


def _pack_unit_vector(column: str, dimensions: int, dtype: type) -> Column:
    @F.arrow_udf("binary")
    def normalize_and_pack(vectors: pa.Array) -> pa.Array:
        return pa.array(
            map(bytes, _normalize_vectors(vectors, dimensions).astype(dtype)),
            pa.binary(),
        )

    return normalize_and_pack(column)


def _cosine_similarity(a: Column, b: Column) -> Column:
    def dot(left: Column, right: Column) -> Column:
        products = F.zip_with(left, right, lambda x, y: F.coalesce(x * y, F.lit(0.0)))
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    return F.try_divide(dot(a, b), F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def _recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return recall, counting equally close neighbours as hits, or 1 if none are expected."""
    hits = (
        results.join(ground_truth, "query_id")
        .filter(F.col("score") >= F.col("bar") - _TIE_TOLERANCE)
        .count()
    )
    expected = ground_truth.agg(F.sum("due")).first()[0]
    return hits / expected if expected else 1.0
