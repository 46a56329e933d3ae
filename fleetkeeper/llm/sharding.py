"""Size-balanced sharding by minimax contiguous partitioning. Uses no Python workers.

Rows are sorted by group key, and a prefix sum of the group sizes gives each group's offset. A
binary search finds the smallest shard capacity for which greedy packing needs no more than the
requested number of shards.

There are about as many group boundaries as rows, so the search uses a coarse sketch of them. It
runs twice: pessimistically, using only the known boundaries, and optimistically, assuming that the
unknown ones are ideally placed. This gives an upper and a lower bound on the optimum. Until they
converge, Spark refines the sketch around the split points, by a fixed number of cells per shard
in each pass.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetkeeper.llm.corpus import other_columns, text_or_empty
from fleetkeeper.llm.ranking import range_sort, with_row_number, with_prefix_sums
from fleetkeeper.llm.runtime import checkpoint_table
from fleetkeeper.operators.frames import create_literal_df

ROW_OVERHEAD_BYTES = 16

# Each pass subdivides this many cells on each side of a split point into 2 ** _SPLIT_BITS parts.
_CELLS_BESIDE_CUT = 4
_SPLIT_BITS = 5


def shard_documents(
    documents: DataFrame,
    num_shards: int,
    tolerance: float = 0.0,
    keep: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Shard documents by byte size, co-locating identical texts; see :func:`assign_shards`.

    A document's size is the UTF-8 length of its text plus 16, and null text is treated as empty.
    Very long texts count in full and are never split. Groups are ordered by the digest of their
    text, which also puts the corpus in pseudorandom order.
    """
    text = text_or_empty()
    size = F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES
    group_key = F.unhex(F.sha2(text, 256))
    return assign_shards(
        documents, num_shards, size, group_key, ["doc_id"], tolerance, keep
    )


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    size: Column,
    group_key: Column,
    order_in_group: Sequence[Column | str],
    tolerance: float = 0.0,
    keep: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Add ``size``, a zero-based ``shard``, and ``slot``, the zero-based row number in the shard.

    Rows with the same ``group_key``, including null, share a shard, and shards follow key order.
    Within these constraints, the size of the largest shard is minimized. A group larger than the
    other shards gets its own shard, and a shard is empty only if there are too few groups. With
    thousands of shards, a ``tolerance`` such as 0.01 saves passes by accepting a result within
    that fraction of the optimum.

    Every input row is returned once, with duplicates in adjacent slots. Empty input gives empty
    output. Sizes that are null or below 1 count as 1. Existing columns with the output names are
    replaced. If ``keep`` is set, only those input columns are carried through the sort and
    returned, which avoids shuffling the texts.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    packed_df = rows.select(
        F.struct(*(keep or other_columns(rows, ("size", "shard", "slot")))).alias(
            "row"
        ),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
        group_key.alias("group"),
        F.struct(*order_in_group).alias("tie"),
    )
    ranked_df = with_row_number(
        range_sort(packed_df, ["group", "tie"], "sharded-rows"), "number"
    )
    group_sizes_df = ranked_df.groupBy("group").agg(
        F.sum("size").alias("size"),
        F.count("*").alias("rows"),
        F.min("position").alias("position"),
        F.min("number").alias("number"),
    )
    groups_df = checkpoint_table(
        with_prefix_sums(group_sizes_df.drop("group"), start=F.col("size")), "groups"
    )
    total_size, row_count = (
        value or 0 for value in groups_df.agg(F.sum("size"), F.sum("rows")).first()
    )
    split_points = (
        _BoundarySketch(groups_df, total_size, num_shards).minimax_cuts(tolerance)
        if total_size
        else []
    )
    first_groups_df = groups_df.join(
        _create_broadcast_table(groups_df, zip(split_points), "start long"), "start"
    )
    first_row_numbers = sorted(
        row.number for row in first_groups_df.select("number").collect()
    )
    return _range_join(ranked_df, [*first_row_numbers, row_count]).select(
        "row.*", "size", "shard", "slot"
    )


def write_shards(
    sharded_df: DataFrame, path: str, file_format: str = "parquet"
) -> None:
    """Write one new ``shard=N`` partition directory per shard, with rows in slot order.

    The output of :func:`assign_shards` is already sorted, so no further shuffle is needed. Rows
    are written unchanged, and empty input produces a directory with no partitions.
    """
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.format(file_format).partitionBy("shard").save(path)


def _range_join(ranked_df: DataFrame, bounds: Sequence[int]) -> DataFrame:
    """Match row numbers to shard ranges, using an equi-join on at most two buckets per shard."""
    bucket_width = bounds[-1] // max(len(bounds) - 1, 1) + 1
    buckets = (
        (bucket, shard, low, high)
        for shard, (low, high) in enumerate(pairwise(bounds))
        for bucket in range(low // bucket_width, (high - 1) // bucket_width + 1)
    )
    return (
        ranked_df.withColumn("bucket", F.expr(f"number DIV {bucket_width}"))
        .join(
            _create_broadcast_table(
                ranked_df, buckets, "bucket long, shard int, low long, high long"
            ),
            "bucket",
        )
        .filter("number >= low AND number < high")
        .withColumn("slot", F.expr("number - low"))
    )


def _create_broadcast_table(df: DataFrame, rows, schema: str) -> DataFrame:
    """Create a broadcast table. Its size scales with the shard count, not the data volume."""
    return F.broadcast(create_literal_df(df.sparkSession, rows, schema))


class _BoundarySketch:
    """A sketch of the group boundaries, expressed as cumulative size offsets.

    ``edges`` holds the known boundaries. An edge is in ``blurred`` if there are unresolved
    boundaries between it and the next edge; it is then the first boundary in a cell of
    ``2 ** blurred[edge]`` bytes.
    """

    def __init__(self, groups_df: DataFrame, total: int, num_shards: int):
        self.starts = groups_df.select("start")
        self.total = total
        self.shards = num_shards
        self.edges = [0, total]
        self.blurred: dict[int, int] = {}
        num_cells = num_shards * 2 * _CELLS_BESIDE_CUT << _SPLIT_BITS
        self._learn(
            self.starts.withColumn("bits", F.lit((total // num_cells).bit_length()))
        )

    def minimax_cuts(self, tolerance: float) -> list[int]:
        """Return the start offset of each shard."""
        while True:
            lower_bound = self._capacity(hopeful=True)
            upper_bound = self._capacity(hopeful=False)
            needs_more_edges = self.blurred and len(self.edges) <= self.shards
            if (
                upper_bound - lower_bound <= lower_bound * tolerance
                and not needs_more_edges
            ):
                return self._even_cuts(upper_bound)
            self._sharpen(self._greedy_ends(lower_bound, hopeful=True))

    def _capacity(self, hopeful: bool) -> int:
        def is_feasible(capacity: int) -> bool:
            return self._greedy_ends(capacity, hopeful)[-1] == self.total

        return bisect_left(range(self.total + 1), True, key=is_feasible)

    def _greedy_ends(self, capacity: int, hopeful: bool) -> list[int]:
        ends = [0]
        while ends[-1] < self.total and len(ends) <= self.shards:
            ends.append(self._reach(ends[-1], capacity, hopeful))
        return ends

    def _reach(self, start: int, capacity: int, hopeful: bool = False) -> int:
        """Return the maximum end offset for a shard at ``start``. A single group always fits."""
        limit = start + capacity
        edge = self.edges[bisect_right(self.edges, limit) - 1]
        next_idx = bisect_right(self.edges, start)
        if hopeful:
            return max(limit if edge in self.blurred else edge, self.edges[next_idx])
        return edge if start in self.blurred else max(edge, self.edges[next_idx])

    def _even_cuts(self, capacity: int) -> list[int]:
        """Split within the capacity, spreading the slack that greedy packing leaves at the end."""
        edges, last_idx = self.edges, len(self.edges) - 1
        min_start_indices = [last_idx]
        for _ in range(self.shards - 1):
            target_end = edges[min_start_indices[-1]]
            min_start_indices.append(
                bisect_left(
                    edges,
                    target_end,
                    hi=last_idx,
                    key=lambda edge: self._reach(edge, capacity),
                )
            )
        split_indices = [0]
        for remaining_shards in range(min(self.shards, last_idx) - 1, 0, -1):
            start = edges[split_indices[-1]]
            low = max(min_start_indices[remaining_shards], split_indices[-1] + 1)
            high = min(
                bisect_left(edges, self._reach(start, capacity)),
                last_idx - remaining_shards,
            )
            ideal_end = start + (self.total - start) // (remaining_shards + 1)
            upper_idx = bisect_left(edges, ideal_end, low, high)
            split_indices.append(
                min(
                    max(upper_idx - 1, low),
                    upper_idx,
                    key=lambda i: abs(edges[i] - ideal_end),
                )
            )
        return [edges[idx] for idx in split_indices]

    def _sharpen(self, split_points: Sequence[int]) -> None:
        unresolved_edges = sorted(self.blurred)
        edges_to_refine = set()
        for split_point in split_points:
            idx = bisect_right(unresolved_edges, split_point)
            edges_to_refine.update(
                unresolved_edges[
                    max(idx - _CELLS_BESIDE_CUT, 0) : idx + _CELLS_BESIDE_CUT
                ]
            )
        bits_by_edge = {edge: self.blurred.pop(edge) for edge in edges_to_refine}
        cells = ((bits, edge >> bits) for edge, bits in bits_by_edge.items())
        self._learn(
            self.starts.withColumn(
                "bits", F.explode(F.lit(sorted(set(bits_by_edge.values()))))
            )
            .withColumn("cell", F.expr("shiftright(start, bits)"))
            .join(
                _create_broadcast_table(self.starts, cells, "bits int, cell long"),
                ["bits", "cell"],
            )
            .withColumn("bits", F.expr(f"greatest(bits - {_SPLIT_BITS}, 0)"))
        )

    def _learn(self, starts_df: DataFrame) -> None:
        cells_df = starts_df.groupBy("bits", F.expr("shiftright(start, bits)")).agg(
            F.min("start").alias("first"),
            F.max("start").alias("last"),
            F.count("*").alias("held"),
        )
        edges = set(self.edges)
        for cell in cells_df.collect():
            edges.update((cell.first, cell.last))
            if cell.held > 2:
                self.blurred[cell.first] = cell.bits
        self.edges = sorted(edges)
