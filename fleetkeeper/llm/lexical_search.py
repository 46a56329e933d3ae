"""Exact BM25 search for a set of query items, using blocked dense matrix multiplication.

An item's score for a document is the dot product of its term weights with the document's term
impacts, all of which are integers. A small group of items uses few terms, so its weights form a
small dense tile over a compact local vocabulary. BLAS multiplies that tile by a tile of document
impacts over the same terms. Tile width is capped so that no sum reaches 2^53, which keeps float64
exact in any summation order; partial scores from multiple tiles are accumulated as integers.

Documents are never shuffled. Items are broadcast in bounded-size blocks, and each task returns
only its top-k documents per item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import floor, log
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetkeeper.llm.arrays import (
    to_byte_buffer,
    from_byte_buffer,
    counts_to_indices,
    counts_to_offsets,
)
from fleetkeeper.llm.corpus import text_or_empty
from fleetkeeper.llm.ranking import range_sort, with_prefix_sums
from fleetkeeper.llm.runtime import checkpoint_table, broadcast_factory
from fleetkeeper.operators.frames import lookup, union_all

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Fixed-point scales: weights are in thousandths, impacts in millionths of the maximum impact.
WEIGHT_SCALE = 1000
IMPACT_SCALE = 1_000_000

_FLOAT64_EXACT_LIMIT = 1 << 53
# Maps each byte to its lowercased value, or to 0 if it is a term delimiter.
_TERM_BYTES = np.array(
    [
        ord(bytes([b]).lower()) if b > 0x7F or bytes([b]).isalnum() else 0
        for b in range(256)
    ],
    np.uint8,
)
# Salt buckets for the two-stage top-k merge, so that no task sorts all of an item's candidates.
_MERGE_LANES = 64


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, with ``k1`` in tenths and ``b`` in percent."""

    k1_tenths: int = 8
    b_percent: int = 90

    def weight(self, holders: int, documents: int) -> int:
        return floor(WEIGHT_SCALE * log((2 * documents + 2) / (2 * holders + 1)))

    def length_factor(self, length: int, documents: int, total_length: int) -> int:
        """Return the length normalization in percent. Python ints are exact at any corpus size."""
        return (
            100
            - self.b_percent
            + self.b_percent * length * documents // max(total_length, 1)
        )

    def impacts(self, counts: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
        return (
            1000
            * IMPACT_SCALE
            * counts
            // (1000 * counts + self.k1_tenths * length_factors)
        )


@dataclass(frozen=True)
class Tiling:
    """Maximum ``items``, ``terms`` and ``documents`` per tile. These sizes don't affect results.

    In a block of items, the sum of per-item distinct term counts is less than ``block_terms`` plus
    the last item's count. Each block is broadcast and requires two scans of the documents.
    """

    items: int = 64
    terms: int = 2048
    documents: int = 256
    block_terms: int = 1 << 18


def search(
    documents: DataFrame,
    items: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return each item's top ``k`` documents as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Texts are never truncated, and only A to Z are lowercased. Each item's terms are deduplicated.
    Only positive scores are returned. Ranks start at 1, with ties broken by ascending ``doc_id``,
    nulls last.

    Null text has no terms, and documents without terms are excluded from all statistics. Every row
    of ``documents`` is ranked, including duplicates. Rows of ``items`` with the same ``item_id``,
    including null, form one item with the union of their terms. The result is empty if either
    input is empty. Columns other than the ids and ``text`` are ignored.
    """
    if k < 1:
        raise ValueError("a search returns at least one document per item")
    text = F.make_valid_utf8(text_or_empty())
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")
    )
    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    terms = F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0)
    item_terms = items.select("item_id", F.explode(terms).alias("term")).distinct()

    term_counts = range_sort(
        item_terms.groupBy("item_id").count(), ["item_id"], "items"
    )
    item_blocks = with_prefix_sums(term_counts, earlier=F.col("count")).selectExpr(
        "item_id", "position AS item", f"earlier DIV {tiling.block_terms} AS block"
    )
    item_terms = checkpoint_table(
        lookup(item_terms, item_blocks, ["item_id"]).drop("item_id"), "item-terms"
    )
    block_ids = [
        row.block for row in item_terms.select("block").distinct().collect()
    ] or [0]

    def search_block(block_id: int) -> DataFrame:
        block = (
            item_terms.filter(F.col("block") == block_id)
            .select("item", "term")
            .toArrow()
        )
        candidates = _top_k_per_task(texts, block, k, bm25, tiling)
        salt = F.pmod(F.xxhash64("doc_id"), F.lit(_MERGE_LANES))
        return checkpoint_table(
            _rank_top_k(_rank_top_k(candidates, k, "item", salt), k, "item"), "hits"
        )

    item_ids = term_counts.selectExpr("item_id", "position AS item")
    hits = union_all(map(search_block, block_ids))
    return hits.join(item_ids, "item").select("item_id", "rank", "doc_id", "score")


def _rank_top_k(hits: DataFrame, k: int, *partition_cols) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _top_k_per_task(
    texts: DataFrame, block: pa.Table, k: int, bm25: Bm25, tiling: Tiling
) -> DataFrame:
    """Compute corpus statistics for a block's terms, then return each task's top k per item."""
    encoded = block["term"].cast(pa.binary()).combine_chunks().dictionary_encode()
    vocabulary = broadcast_factory(
        texts.sparkSession, partial(pa.array, encoded.dictionary)
    )

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary()) + 2, np.int64)
        for batch in batches:
            postings = _Postings(batch["text"], vocabulary())
            totals[:2] += np.count_nonzero(postings.lengths), postings.lengths.sum()
            totals[2:] += np.bincount(postings.terms, minlength=len(vocabulary()))
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "total": totals[totals > 0]}
        )

    partial_stats = texts.select("text").mapInArrow(
        compute_stats, "place long, total long"
    )
    indices, sums = partial_stats.groupBy("place").agg(F.sum("total")).toArrow().columns
    totals = np.zeros(len(encoded.dictionary) + 2, np.int64)
    totals[np.asarray(indices)] = sums
    num_docs, total_length, *doc_freqs = totals.tolist()
    weights = np.array(
        [bm25.weight(doc_freq, num_docs) for doc_freq in doc_freqs], np.int64
    )
    build_tiles = partial(
        _build_item_tiles, np.asarray(block["item"]), np.asarray(encoded.indices)
    )
    tiles = broadcast_factory(texts.sparkSession, partial(build_tiles, weights, tiling))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        collectors = [_TopKDocuments(tile.items, k) for tile in tiles()]
        for batch in batches:
            postings = _Postings(batch["text"], vocabulary())
            factors = [
                bm25.length_factor(int(n), num_docs, total_length)
                for n in postings.lengths
            ]
            impacts = bm25.impacts(
                postings.counts, np.array(factors, np.int64)[postings.texts]
            )
            for start in range(0, len(batch), tiling.documents):
                doc_ids = batch["doc_id"][start : start + tiling.documents]
                span = slice(
                    *np.searchsorted(postings.texts, [start, start + len(doc_ids)])
                )
                tile_postings = (
                    postings.texts[span] - start,
                    postings.terms[span],
                    impacts[span],
                )
                for tile, collector in zip(tiles(), collectors):
                    collector.offer(tile.scores(len(doc_ids), *tile_postings), doc_ids)
        yield from (collector.hits() for collector in collectors)

    return texts.mapInArrow(score_partition, "item long, doc_id long, score long")


class _Postings:
    """Frequencies of vocabulary terms in a batch of texts, ordered by text index.

    ``lengths`` holds each text's total term count, including out-of-vocabulary terms.
    """

    def __init__(self, texts: pa.Array, vocabulary: pa.Array):
        data, offsets = to_byte_buffer(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        normalized = _TERM_BYTES[data]
        in_term = normalized > 0
        starts, ends = np.flatnonzero(np.diff(in_term, prepend=False)).reshape(-1, 2).T
        tokens = from_byte_buffer(normalized[in_term], counts_to_offsets(ends - starts))
        term_ids = np.asarray(pc.index_in(tokens, vocabulary).fill_null(-1))
        self.lengths = np.diff(np.searchsorted(starts, offsets))
        text_idx = np.repeat(np.arange(len(texts)), self.lengths)
        pairs, self.counts = np.unique(
            (text_idx << 32 | term_ids)[term_ids >= 0], return_counts=True
        )
        self.texts = pairs >> 32
        self.terms = pairs & 0xFFFFFFFF


class _ItemTile:
    """Dense weight matrix for a group of items, restricted to the terms they use."""

    def __init__(
        self, items: np.ndarray, terms: np.ndarray, weights: np.ndarray, widest: int
    ):
        self.items, rows = np.unique(items, return_inverse=True)
        self._terms, columns = np.unique(terms, return_inverse=True)
        self._weights = np.zeros((len(self.items), len(self._terms)), order="F")
        self._weights[rows, columns] = weights[terms]
        self._vocabulary_size = len(weights)
        self._width = max_exact_width(int(weights.max()), widest)

    def scores(
        self,
        documents: int,
        holders: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
    ) -> np.ndarray:
        """Compute the item-by-document score matrix from the given postings."""
        term_to_column = np.full(self._vocabulary_size, -1, np.int32)
        term_to_column[self._terms] = np.arange(len(self._terms))
        columns = term_to_column[terms]
        scores = np.zeros((len(self.items), documents), np.int64)
        for start in range(0, len(self._terms), self._width):
            weights = self._weights[:, start : start + self._width]
            selected = np.flatnonzero(
                (columns >= start) & (columns < start + self._width)
            )
            impact_matrix = np.zeros((documents, weights.shape[1]))
            impact_matrix[holders[selected], columns[selected] - start] = impacts[
                selected
            ]
            scores += (weights @ impact_matrix.T).astype(np.int64)
        return scores


def max_exact_width(max_weight: int, widest: int) -> int:
    """Return the maximum number of terms, up to ``widest``, that float64 can sum exactly."""
    return min(
        widest, (_FLOAT64_EXACT_LIMIT - 1) // (max(max_weight, 1) * IMPACT_SCALE)
    )


def _build_item_tiles(
    items: np.ndarray, terms: np.ndarray, weights: np.ndarray, tiling: Tiling
) -> list[_ItemTile]:
    order = np.argsort(items)
    _, item_starts = np.unique(items[order], return_index=True)
    tile_rows = np.split(order, item_starts[:: tiling.items])[1:]
    return [
        _ItemTile(items[rows], terms[rows], weights, tiling.terms) for rows in tile_rows
    ]


class _TopKDocuments:
    """Tracks the running top ``k`` documents for each item in a tile."""

    def __init__(self, items: np.ndarray, k: int):
        self._items, self._k = items, k
        # One column per hit. The rows are its sort keys: item, negated score, id is null, id.
        self._hits = np.zeros((4, 0), np.int64)
        self._bar = np.ones(len(items), np.int64)

    def offer(self, scores: np.ndarray, ids: pa.Array) -> None:
        """Merge a tile of scores into the top k. All ties at the k-th score are resolved by id."""
        if len(ids) > self._k:
            self._bar = np.maximum(
                self._bar, np.partition(scores, -self._k)[:, -self._k]
            )
        rows, columns = np.nonzero(scores >= self._bar[:, None])
        ids = ids.take(columns)
        new_hits = (
            rows,
            -scores[rows, columns],
            np.asarray(ids.is_null()),
            np.asarray(ids.fill_null(0)),
        )
        hits = np.hstack((self._hits, new_hits))
        hits = hits[:, np.lexsort(hits[::-1])]
        rows, ranks = counts_to_indices(np.bincount(hits[0]))
        self._hits, is_kth = hits[:, ranks < self._k], ranks == self._k - 1
        self._bar[rows[is_kth]] = -hits[1, is_kth]

    def hits(self) -> pa.RecordBatch:
        rows, neg_scores, is_null, ids = self._hits
        doc_ids = pa.array(ids, mask=is_null > 0)
        return pa.record_batch(
            {"item": self._items[rows], "doc_id": doc_ids, "score": -neg_scores}
        )
