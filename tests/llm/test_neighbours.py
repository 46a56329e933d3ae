"""Test graph-based nearest neighbour search for exact scores and high recall against brute force."""

import numpy as np
import pytest

from fleetkeeper.llm import graph_search, nn_descent, queries
from fleetkeeper.llm.neighbours import build_index
from tests.llm.support import create_df, get_executed_plan, add_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_rank(vectors, query_id):
    unit_vectors = {
        i: np.array(v, np.float32).astype(float) for i, v in vectors.items()
    }
    unit_vectors = {i: v / np.linalg.norm(v) for i, v in unit_vectors.items()}
    scores = {
        i: float(v @ unit_vectors[query_id])
        for i, v in unit_vectors.items()
        if i != query_id
    }
    return dict(sorted(scores.items(), key=lambda item: (-round(item[1], 12), item[0])))


def compute_recall(results, vectors, query_ids, k):
    hits = 0
    for query_id in query_ids:
        exact_scores = brute_force_rank(vectors, query_id)
        neighbours = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert [row.score for row in neighbours] == pytest.approx(
            [exact_scores[r.vec_id] for r in neighbours], abs=1e-12
        )
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        hits += len({row.vec_id for row in neighbours} & set(list(exact_scores)[:k]))
    return hits / k / len(query_ids)


def test_nearest_neighbours_query_meets_recall_target(spark, sample_dir):
    vectors = dict(
        row[:2] for row in queries.read_table(spark, sample_dir, "embeddings").collect()
    )
    results = queries.nearest_neighbours(spark, sample_dir).collect()
    recall = compute_recall(results, vectors, [i for i in vectors if i % 50 == 0], 5)
    assert recall >= 0.9
    assert results[0].recall == pytest.approx(recall)


def test_beam_widens_to_meet_recall_despite_duplicate_vectors(spark):
    matrix = np.random.default_rng(0).normal(size=(4500, 12))
    matrix[::3] = matrix[0]
    matrix[1:600:3] = matrix[1] + matrix[1:600:3] / 50
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_df(spark, vectors.items(), SCHEMA)
    index = build_index(vectors_df, degree=8)
    assert index.graph.size == 3001
    results = index.search(
        vectors_df.filter("vec_id % 100 = 0"), k=3, beam=8, min_recall=0.99
    ).collect()
    assert compute_recall(results, vectors, range(0, 4500, 100), 3) >= 0.99
    assert sorted((r.rank, r.vec_id) for r in results if r.query_id == 0) == [
        (1, 3),
        (2, 6),
        (3, 9),
    ]


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [4.0]),
        (1, [-1.0, 0.0]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    input_df = add_conflicting_columns(
        create_df(spark, rows, SCHEMA), "node", "score", "query"
    )
    result_df = build_index(input_df).search(
        input_df.filter("vec_id NOT IN (1, 2, 3)"), k=5
    )
    assert [row[:4] for row in result_df.orderBy("rank").collect()] == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_fewer_than_two_rows_returns_no_neighbours(spark, rows):
    input_df = create_df(spark, rows, SCHEMA)
    index = build_index(input_df)
    assert (
        index.search(input_df, k=5).count()
        == index.search(input_df.limit(0), k=5).count()
        == 0
    )


def test_maintains_recall_with_small_blocks_small_tasks_and_hub_node(
    spark, monkeypatch
):
    monkeypatch.setattr(nn_descent, "_LEAF_NODES", 30)
    monkeypatch.setattr(graph_search, "_BLOCK_NODES", 100)
    monkeypatch.setattr(graph_search, "_SCORES_PER_TASK", 300)
    # In high dimensions, a cluster's centroid is the nearest neighbour of all its points.
    matrix = 1 + np.random.default_rng(0).normal(size=(500, 200))
    matrix[1] = 1
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_df(spark, vectors.items(), SCHEMA)
    index = build_index(vectors_df, degree=12)
    assert "Exchange" not in get_executed_plan(
        index.graph.nodes.groupBy("block").count()
    )
    assert not spark.catalog.listTables(pattern="buckets_*")
    results = index.search(vectors_df.filter("vec_id % 50 = 0"), k=3).collect()
    assert compute_recall(results, vectors, range(0, 500, 50), 3) >= 0.9
    assert {row.vec_id for row in results if row.rank == 1} == {1}


def test_nn_descent_converges_from_poor_initial_graph(spark, monkeypatch):
    monkeypatch.setattr(nn_descent, "_LEAF_NODES", 2)
    matrix = np.random.default_rng(0).normal(size=(600, 8))
    vectors_df = create_df(spark, enumerate(matrix.tolist()), SCHEMA)
    graph = build_index(vectors_df, degree=12, settled_share=0.05).graph
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    exact_neighbours = np.argsort(-unit_vectors @ unit_vectors.T)[:, 1:6]
    hit_counts = [
        len({*row.links} & {*exact_neighbours[row.node]})
        for row in graph.nodes.collect()
    ]
    assert sum(hit_counts) >= 0.9 * exact_neighbours.size
