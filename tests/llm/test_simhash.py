"""Test SimHash fingerprints, near-duplicate pairs and connected components against brute force."""

import random
import string
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fleetkeeper.llm import queries
from fleetkeeper.llm.components import connected_components
from fleetkeeper.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from fleetkeeper.llm.vantage import HammingJoin
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    prose,
    add_conflicting_columns,
    split_words,
)
from tests.support import to_multiset

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = split_words((text or "").translate(LOWER))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_roots(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return {node: find(node) for node in nodes}


def make_clustered_points():
    """Generate random points, chains and a hypercube too dense for any vantage point to split."""
    rng = random.Random(0)
    points = {rng.getrandbits(64) for _ in range(1500)} | set(range(1 << 9))
    for point in sorted(points)[-60:]:
        for _ in range(15):
            point ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            points.add(point)
    return np.array(sorted(points), np.uint64)


@pytest.mark.parametrize(
    ("reach", "shard_points"), [(2, 300), (2, 10_000), (0, 300), (5, 1000)]
)
def test_hamming_join_finds_all_pairs(spark, reach, shard_points):
    points = make_clustered_points()
    signed_points = points.view(np.int64)
    pair_mask = (np.bitwise_count(points[:, None] ^ points) <= reach) & (
        signed_points[:, None] < signed_points
    )
    expected = signed_points[np.argwhere(pair_mask)].tolist()
    fingerprints_df = create_df(spark, zip(signed_points.tolist()), "fingerprint long")
    join = HammingJoin(reach, shard_points)
    assert to_multiset(join.pairs(fingerprints_df)) == to_multiset(expected)
    spanning_edges = join.spanning_links(fingerprints_df).collect()
    assert reference_component_roots(
        signed_points.tolist(), spanning_edges
    ) == reference_component_roots(signed_points.tolist(), expected)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(999, n) for n in range(500, 900)]
        + [(7, 7)]
    )
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    roots = reference_component_roots({node for edge in edges for node in edge}, edges)
    components_df = connected_components(create_df(spark, edges, "a long, b long"))
    assert to_multiset(components_df) == to_multiset(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_simhash_groups_query_matches_brute_force(spark, sample_dir, tmp_path):
    long_text = prose(3000, seed=1)
    synthetic_texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper(),
        long_text + " more",
        "a b c d",
        "w " * 60_000 + "v " * 70_000,
    ]
    sample_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    docs_df = sample_df.union(documents(spark, enumerate(synthetic_texts, 1000)))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = {
        row.doc_id: reference_fingerprint(row.text) for row in docs_df.collect()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    roots = reference_component_roots(fingerprints, edges)
    assert to_multiset(queries.simhash_groups(spark, str(tmp_path))) == to_multiset(
        (doc_id, f"{fingerprint:016x}", roots[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    )


def test_handles_duplicates_null_ids_and_conflicting_columns(spark):
    text_a, text_b, text_c = (prose(80, seed) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (9, text_a),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (3, None),
        (2, ""),
    ]
    input_df = add_conflicting_columns(
        documents(spark, rows), "key", "row", "fingerprint", "leader"
    )
    assert to_multiset(
        find_near_duplicate_groups(input_df), "doc_id", "component_id"
    ) == to_multiset(
        [(5, 5), (5, 5), (9, 5), (None, 5), (5, 5), (None, None), (3, 2), (2, 2)]
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(
        [(5, text_a), (5, text_b), (None, text_c), (2, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
