"""Token co-occurrence counts between two vocabularies, computed over an aligned corpus.

A *link* pairs a token from side A with a token from side B in the same :mod:`alignment` group.
Links are never materialized individually: repeated ids in a group are aggregated into counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetkeeper.llm.alignment import ALIGNMENT_COLUMNS, AlignedTokens
from fleetkeeper.llm.arrays import group_sums, list_array, counts_to_offsets
from fleetkeeper.llm.corpus import other_columns
from fleetkeeper.llm.runtime import checkpoint_table, broadcast_factory, prepare_workers
from fleetkeeper.operators.frames import lookup

SUPPORT_COLUMNS = ["n_links", "n_best", "count_sum"]

# Two token ids and a batch row index are packed into one 64-bit integer.
_ID_BITS = 22
_ID_MASK = (1 << _ID_BITS) - 1
_PAIR_MASK = (1 << 2 * _ID_BITS) - 1
_LINK_BATCH_SIZE = 1 << 21


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return one row per linked ``a_id`` and ``b_id``, with its document frequency, ``documents``.

    ``is_best`` flags the highest count for each ``a_id``, including ties. Every input row counts as
    a document, even duplicates. Rows without tokens are ignored. Empty input gives empty output.
    """
    prepare_workers(aligned_df.sparkSession)
    counts_df = (
        aligned_df.select(
            F.explode(F.arrow_udf(_distinct_pairs, "array<long>")(*ALIGNMENT_COLUMNS))
        )
        .groupBy(F.col("col").alias("pair"))
        .agg(F.count("*").alias("documents"))
        .selectExpr(
            f"int(pair >> {_ID_BITS}) a_id", f"int(pair & {_ID_MASK}) b_id", "documents"
        )
    )
    # Each window partition is bounded by the size of vocabulary B.
    max_count = F.max("documents").over(Window.partitionBy("a_id"))
    return checkpoint_table(
        counts_df.withColumn("is_best", F.col("documents") == max_count), "link-counts"
    )


def compute_link_support(
    aligned_df: DataFrame,
    counts_df: DataFrame,
    keep: Sequence[Column | str] = ("doc_id",),
    max_broadcast_pairs: int = 4_000_000,
) -> DataFrame:
    """Return the ``keep`` columns and each row's link support, given the output of `count_links`.

    ``n_links`` counts all links, ``n_best`` counts those whose pair ``is_best``, and ``count_sum``
    sums the document frequency of every link's pair. Pairs missing from ``counts_df`` contribute
    only to ``n_links``.

    The most frequent pairs, up to ``max_broadcast_pairs`` at 17 bytes each, are broadcast so that
    hot keys are never shuffled. The remaining pairs are resolved with a join.

    Rows without tokens get zeros, duplicate rows are preserved, and empty input gives empty output.
    Columns in ``keep`` that share a name with one of the three metrics are replaced.
    """
    pairs_df = counts_df.selectExpr(
        f"bigint(a_id) << {_ID_BITS} | b_id AS pair", "documents", "is_best"
    )
    threshold = _find_broadcast_threshold(counts_df, max_broadcast_pairs)
    frequent_pairs = pairs_df.where(F.col("documents") >= threshold).toArrow()
    get_lookup_table = broadcast_factory(
        aligned_df.sparkSession, partial(_FrequentPairs, frequent_pairs)
    )

    @F.arrow_udf(
        "n_links long, n_best long, count_sum long, pair array<long>, links array<long>"
    )
    def score_frequent_links(a_tokens: pa.Array, b_tokens: pa.Array) -> pa.Array:
        return get_lookup_table().settle(a_tokens, b_tokens)

    scored_df = aligned_df.select(
        F.struct(*keep).alias("kept"),
        score_frequent_links(*ALIGNMENT_COLUMNS).alias("found"),
    )
    totals = {name: F.col("found")[name] for name in SUPPORT_COLUMNS}
    if threshold:
        scored_df = _with_rare_links(
            scored_df, pairs_df.where(F.col("documents") < threshold)
        )
        totals |= {
            name: totals[name] + F.nvl(name, F.lit(0)) for name in SUPPORT_COLUMNS[1:]
        }
    passthrough_df = aligned_df.select(*keep)
    passthrough_names = passthrough_df.select(
        other_columns(passthrough_df, SUPPORT_COLUMNS)
    ).columns
    columns = {name: F.col("kept")[name] for name in passthrough_names} | totals
    return scored_df.select([column.alias(name) for name, column in columns.items()])


def _find_broadcast_threshold(counts_df: DataFrame, limit: int) -> int:
    """Return a minimum document count that selects at most ``limit`` pairs, or 0 if all fit."""
    histogram_df = counts_df.groupBy(F.length(F.bin("documents")).alias("bits")).count()
    for bits, num_pairs in sorted(histogram_df.collect(), reverse=True):
        limit -= num_pairs
        if limit < 0:
            return 1 << bits
    return 0


def _with_rare_links(df: DataFrame, rare_pairs_df: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` for the links not found in the broadcast table."""
    df = checkpoint_table(
        df.withColumn("row", F.monotonically_increasing_id()), "open-links"
    )
    links_df = df.selectExpr(
        "row", "inline(arrays_zip(found.pair, found.links)) AS (pair, links)"
    )
    totals_df = (
        lookup(links_df, rare_pairs_df, ["pair"], "inner")
        .groupBy("row")
        .agg(
            F.expr("sum(links * int(is_best)) n_best"),
            F.expr("sum(links * documents) count_sum"),
        )
    )
    return df.join(totals_df, "row", "left")


class _FrequentPairs:
    def __init__(self, pairs: pa.Table):
        self._places = pd.Index(np.asarray(pairs["pair"]))
        # Missing pairs get index -1, which selects the appended zero.
        self._amounts = [
            np.append(pairs[name], 0).astype(int) for name in ("is_best", "documents")
        ]

    def settle(self, *alignment: pa.Array) -> pa.StructArray:
        """Return each row's frequent-pair totals, plus its unmatched pairs and their link counts."""
        num_rows = len(alignment[0])
        totals = np.zeros((len(SUPPORT_COLUMNS), num_rows), np.int64)
        unmatched = []
        for rows, pairs, link_counts in _iter_link_batches(*alignment):
            indices, pairs_per_row = self._places.get_indexer(pairs), np.bincount(
                rows, minlength=num_rows
            )
            metrics = (
                link_counts,
                *(link_counts * metric[indices] for metric in self._amounts),
            )
            totals += [group_sums(metric, pairs_per_row) for metric in metrics]
            missing = np.flatnonzero(indices < 0)
            unmatched.append([rows[missing], pairs[missing], link_counts[missing]])
        rows, *columns = np.hstack(unmatched)
        lists = (
            list_array(np.bincount(rows, minlength=num_rows), col[np.argsort(rows)])
            for col in columns
        )
        return pa.StructArray.from_arrays(
            [*totals, *lists], [*SUPPORT_COLUMNS, "pair", "links"]
        )


def _distinct_pairs(a_tokens: pa.Array, b_tokens: pa.Array) -> pa.Array:
    # return_counts=True makes NumPy deduplicate by sorting, which is much faster than its hashing.
    key_batches = [
        np.unique(rows << 2 * _ID_BITS | pairs, return_counts=True)[0]
        for rows, pairs, _ in _iter_link_batches(a_tokens, b_tokens)
    ]
    packed_keys = np.sort(np.concatenate(key_batches), kind="stable")
    pairs_per_row = np.bincount(packed_keys >> 2 * _ID_BITS, minlength=len(a_tokens))
    return list_array(pairs_per_row, packed_keys & _PAIR_MASK)


def _iter_link_batches(
    a_tokens: pa.Array, b_tokens: pa.Array
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each group's id pairs as arrays of ascending row indices, packed pairs and link counts.

    Batches are bounded in size. All pairs with the same side A id are in the same batch.
    """
    a_side = AlignedTokens(a_tokens)
    a_groups, a_ids, a_counts = _distinct_ids(a_side)
    b_groups, b_ids, b_counts = _distinct_ids(AlignedTokens(b_tokens))
    a_rows = np.repeat(np.arange(len(a_tokens)), a_side.groups_per_text())[a_groups]
    b_group_sizes = np.bincount(b_groups)
    pair_counts = b_group_sizes[a_groups]
    b_starts = counts_to_offsets(b_group_sizes)[a_groups]
    batch_by_id = (
        np.cumsum(np.bincount(a_ids, pair_counts)).astype(int) // _LINK_BATCH_SIZE
    )
    for batch_idx in range(batch_by_id.max(initial=0) + 1):
        selected = np.flatnonzero(batch_by_id[a_ids] == batch_idx)
        a_idx = np.repeat(selected, pair_counts[selected])
        b_shifts = b_starts[selected] - counts_to_offsets(pair_counts[selected])[:-1]
        b_idx = np.repeat(b_shifts, pair_counts[selected]) + np.arange(len(a_idx))
        yield a_rows[a_idx], a_ids[a_idx] << _ID_BITS | b_ids[b_idx], a_counts[
            a_idx
        ] * b_counts[b_idx]


def _distinct_ids(tokens: AlignedTokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ids per group on one side, as arrays of groups, ids and counts."""
    groups = np.cumsum(tokens.ends_group) - tokens.ends_group
    packed_keys, counts = np.unique(groups << _ID_BITS | tokens.ids, return_counts=True)
    return packed_keys >> _ID_BITS, packed_keys & _ID_MASK, counts
