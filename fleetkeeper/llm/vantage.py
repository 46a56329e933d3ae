"""Exact Hamming-distance self-join of 64-bit fingerprints, using vantage-point trees.

Each node splits its points at a radius around a vantage point. By the triangle inequality, if two
points are at most ``reach`` bits apart, their distances to the vantage point differ by at most
``reach``. The outer branch holds the points beyond the radius and the inner branch those up to
``radius + reach``, so every matching pair shares at least one branch. All other pairs across the
split are pruned without being compared.

The top of the tree is fitted on a bounded sample and assigns all points to overlapping shards;
the sample affects only shard balance. Each task then builds a subtree for its own shard. Due to the
overlap, the cost grows roughly as ``n ** 1.35`` when ``reach`` is 2, and faster for larger values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkeeper.llm.arrays import hash_combine
from fleetkeeper.llm.runtime import prepare_workers

_SAMPLE_PER_SHARD = 128
_MIN_SPLIT_SAMPLE = 24
_LEAF_POINTS = 256
_VANTAGE_TRIALS = 4
# Reject a split if either branch would contain more than this fraction of the points.
_MAX_BRANCH_FRACTION = 0.7

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class HammingJoin:
    """Finds all pairs at most ``reach`` bits apart in a table of distinct, non-null fingerprints.

    ``shard_points`` is the target shard size. The tree is fitted on at most ``max_sample`` points.
    """

    reach: int
    shard_points: int = 16_384
    max_sample: int = 131_072

    def pairs(self, points_df: DataFrame) -> DataFrame:
        """Return each matching pair once, as ``(a, b)`` with ``a < b``."""
        pairs_df = self._per_shard(points_df, _collect_close_pairs)
        return pairs_df.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()

    def spanning_links(self, points_df: DataFrame) -> DataFrame:
        """Return edges ``(a, b)`` spanning each connected component, at most one per point per shard."""
        return self._per_shard(points_df, _build_spanning_forest)

    def _per_shard(
        self, points_df: DataFrame, find_pairs: Callable[[np.ndarray, int], Pairs]
    ) -> DataFrame:
        prepare_workers(points_df.sparkSession)
        broadcast_tree = points_df.sparkSession.sparkContext.broadcast(
            self._fit(points_df)
        )
        reach = self.reach

        def route_to_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch_group in batched(batches, 32):
                values = _unsigned_fingerprints(pa.Table.from_batches(batch_group))
                for shard_id, shard_values in broadcast_tree.value.deal(values, reach):
                    shard_ids = np.full(len(shard_values), shard_id, np.int64)
                    yield pa.record_batch(
                        {"shard": shard_ids, "fingerprint": shard_values.view(np.int64)}
                    )

        def search_shard(shard: pa.Table) -> pa.Table:
            values = _unsigned_fingerprints(shard)
            a_idx, b_idx = find_pairs(values, reach)
            return pa.table(
                {"a": values[a_idx].view(np.int64), "b": values[b_idx].view(np.int64)}
            )

        sharded_df = points_df.select("fingerprint").mapInArrow(
            route_to_shards, "shard long, fingerprint long"
        )
        return sharded_df.groupBy("shard").applyInArrow(search_shard, "a long, b long")

    def _fit(self, points_df: DataFrame) -> _SplitNode | _ShardLeaf:
        num_points = points_df.count()
        if num_points <= self.shard_points:
            return _ShardLeaf(0, 1)
        sample_size = min(
            ceil(num_points / self.shard_points * _SAMPLE_PER_SHARD), self.max_sample
        )
        sample = _unsigned_fingerprints(
            points_df.orderBy(F.xxhash64("fingerprint")).limit(sample_size).toArrow()
        )
        split_threshold = max(
            self.shard_points * len(sample) / num_points, _MIN_SPLIT_SAMPLE
        )
        rng, leaf_ids = np.random.default_rng(0), count()

        def build_tree(values: np.ndarray) -> _SplitNode | _ShardLeaf:
            split = len(values) > split_threshold and _find_best_split(
                values, self.reach, rng
            )
            if not split:
                return _ShardLeaf(
                    next(leaf_ids), max(ceil(len(values) / split_threshold), 1)
                )
            inner_mask, outer_mask = _branch_masks(values, *split, self.reach)
            return _SplitNode(
                *split, build_tree(values[inner_mask]), build_tree(values[outer_mask])
            )

        return build_tree(sample)


@dataclass(frozen=True)
class _SplitNode:
    vantage: np.uint64
    radius: int
    inner: _SplitNode | _ShardLeaf
    outer: _SplitNode | _ShardLeaf

    def deal(self, values: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
        if len(values):
            inner_mask, outer_mask = _branch_masks(
                values, self.vantage, self.radius, reach
            )
            yield from self.inner.deal(values[inner_mask], reach)
            yield from self.outer.deal(values[outer_mask], reach)


@dataclass(frozen=True)
class _ShardLeaf:
    """A leaf of the top-level tree.

    A cluster too dense to split is hashed into ``parts`` buckets, with one shard per bucket pair.
    """

    leaf: int
    parts: int

    def deal(self, values: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
        bucket_ids = hash_combine(values, 0) % np.uint64(self.parts)
        for bucket in np.unique(bucket_ids).tolist():
            bucket_values = values[bucket_ids == bucket]
            for other_bucket in range(self.parts):
                yield self.leaf << 40 | min(bucket, other_bucket) << 20 | max(
                    bucket, other_bucket
                ), bucket_values


def _unsigned_fingerprints(points: pa.Table) -> np.ndarray:
    return np.asarray(points["fingerprint"]).view(np.uint64)


def _branch_masks(
    values: np.ndarray, vantage: np.uint64, radius: int, reach: int
) -> Pairs:
    distance = np.bitwise_count(values ^ vantage)
    return distance <= radius + reach, distance > radius


def _find_best_split(
    values: np.ndarray, reach: int, rng: np.random.Generator
) -> tuple[np.uint64, int] | None:
    """Return the sampled vantage point and radius that minimize the larger branch, if small enough.

    Candidates drawn from the data separate clusters; random ones split points within a cluster.
    """
    random_points = rng.integers(0, 1 << 64, _VANTAGE_TRIALS, np.uint64)
    candidates = np.concatenate(
        (random_points, values[random_points % np.uint64(len(values))])
    )
    num_bins = 65 + reach
    bin_ids = (
        np.bitwise_count(candidates[:, None] ^ values)
        + num_bins * np.arange(len(candidates))[:, None]
    )
    cum_counts = (
        np.bincount(bin_ids.ravel(), minlength=num_bins * len(candidates))
        .reshape(-1, num_bins)
        .cumsum(1)
    )
    max_branch_sizes = np.maximum(
        cum_counts[:, reach:], len(values) - cum_counts[:, :65]
    )
    best_idx, radius = divmod(int(max_branch_sizes.argmin()), 65)
    return (
        (candidates[best_idx], radius)
        if max_branch_sizes.min() <= _MAX_BRANCH_FRACTION * len(values)
        else None
    )


def _iter_close_pairs(values: np.ndarray, reach: int) -> Iterator[Pairs]:
    """Yield the indices of all matching pairs in blocks of bounded size. Pairs may be duplicated."""
    rng = np.random.default_rng(0)
    stack = [np.arange(len(values))]
    while stack:
        indices = stack.pop()
        split = len(indices) > _LEAF_POINTS and _find_best_split(
            values[indices], reach, rng
        )
        if split:
            stack += (
                indices[mask] for mask in _branch_masks(values[indices], *split, reach)
            )
            continue
        blocks = np.split(indices, range(_LEAF_POINTS, len(indices), _LEAF_POINTS))
        for block_idx, rows in enumerate(blocks):
            for columns in blocks[block_idx:]:
                is_match = (
                    np.bitwise_count(values[rows, None] ^ values[columns]) <= reach
                )
                row_idx, col_idx = np.divmod(np.flatnonzero(is_match), len(columns))
                is_ordered = rows[row_idx] < columns[col_idx]
                yield rows[row_idx[is_ordered]], columns[col_idx[is_ordered]]


def _collect_close_pairs(values: np.ndarray, reach: int) -> Pairs:
    return tuple(np.concatenate(list(_iter_close_pairs(values, reach)), axis=1))


def _build_spanning_forest(values: np.ndarray, reach: int) -> Pairs:
    """Build a spanning forest with incremental union-find, to avoid holding all pairs in memory."""
    parent = np.arange(len(values))
    for blocks in batched(_iter_close_pairs(values, reach), 64):
        edges = np.concatenate(blocks, axis=1)
        while (parent[edges[0]] != parent[edges[1]]).any():
            np.minimum.at(parent, parent[edges].max(axis=0), parent[edges].min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
    non_roots = np.flatnonzero(parent != np.arange(len(values)))
    return non_roots, parent[non_roots]
