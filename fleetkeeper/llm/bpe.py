"""Byte-level BPE encoding and decoding, implemented as a tree reduction over a monoid.

Encodings of byte strings form a monoid: combining two gives the encoding of the concatenated
strings. A string is encoded by encoding its two halves and combining the results.

Combining is cheap because a token sequence is the encoding of its bytes if and only if every
adjacent pair is the encoding of *its* bytes. (If encoding the whole string ever merged across the
boundary between two tokens, encoding just those two would apply the same merges in the same order
and cross it too.) So only a window around the split point is re-encoded, and it is widened until
its first and last tokens are unchanged. Every adjacent pair has then occurred in a valid encoding,
which proves that the tokens outside the window are still correct.

All uncached pieces in a batch are reduced together, one tree level at a time. Encodings are stored
by byte position, with each id at its token's first byte, so windows can be overwritten in place.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache
from itertools import batched, islice, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkeeper.llm.arrays import (
    to_byte_buffer,
    from_byte_buffer,
    flat_values,
    is_space,
    list_array,
    list_lengths,
    counts_to_indices,
    counts_to_offsets,
)
from fleetkeeper.llm.corpus import text_or_empty, with_struct_fields
from fleetkeeper.llm.pretokens import find_word_starts
from fleetkeeper.llm.runtime import prepare_workers

# Pre-tokenization pattern implemented by `find_word_starts`. Merges stay within a match (a piece).
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCABULARY_BYTES = 64 << 20

# The last UTF-8 byte of each whitespace character. U+3000 is the highest whitespace code point.
_WHITESPACE_LAST_BYTES = [
    char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()
]
_ENDS_WORD = ~np.isin(range(256), _WHITESPACE_LAST_BYTES)

_LEAF_BYTES = 8
_PIECES_AT_ONCE = 1 << 15
_PARTS_PER_NODE = 1 << 8
_REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 64
# Sentinel id for a token's non-initial bytes, also used as a separator between strings.
_NO_TOKEN = -1
_NO_MERGE_RANK = np.iinfo(np.int32).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64 token and its id per line. Executors don't need the file."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(documents: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add ``ids``, the token ids of each ``text``, without truncation or special tokens.

    Null and empty texts yield no tokens. Rows are encoded independently without a shuffle, so
    duplicate rows get identical results and empty input produces empty output. An existing ``ids``
    column is replaced. Task memory usage is proportional to the longest text.
    """
    get_codec = _broadcast_codec(documents.sparkSession, ranks)

    @F.arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return get_codec().encode_all(texts)

    return with_struct_fields(documents, F.struct(encode_udf(text_or_empty())), ["ids"])


def decode(rows: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. A truncated sequence may be invalid UTF-8.

    A null list decodes to empty bytes, and a list with a null or unknown id to null. Lists are never
    truncated. Empty input produces empty output, and an existing ``decoded`` column is replaced.
    """
    get_codec = _broadcast_codec(rows.sparkSession, ranks)

    @F.arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return get_codec().decode_all(ids)

    ids = F.transform("ids", lambda token_id: F.coalesce(token_id, F.lit(-1)))
    return with_struct_fields(rows, F.struct(decode_udf(ids)), ["decoded"])


def round_trip(documents: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Apply the equivalent of :func:`encode` followed by :func:`decode` in a single UDF."""
    get_codec = _broadcast_codec(documents.sparkSession, ranks)

    @F.arrow_udf("ids array<int>, decoded binary")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode_all(texts)
        return pa.StructArray.from_arrays(
            [ids, get_codec().decode_all(ids)], ["ids", "decoded"]
        )

    return with_struct_fields(
        documents, round_trip_udf(text_or_empty()), ["ids", "decoded"]
    )


class Codec:
    """Batch encoder and decoder for one vocabulary, with a bounded cache of encoded words."""

    def __init__(self, ranks: Mapping[bytes, int], leaf_bytes: int = _LEAF_BYTES):
        self._leaf_bytes = leaf_bytes
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._pair_ranks = np.array([*merges.values(), _NO_MERGE_RANK], np.int32)
        self._known: dict[bytes, bytes] = {}

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts word by word and concatenate the ids, since no piece spans two words."""
        words = _words(texts)
        dict_encoded = words.values.dictionary_encode()
        packed_ids = self._recalled(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        counts = np.fromiter(map(len, packed_ids), np.int64) // 4
        encoded = list_array(counts, np.frombuffer(b"".join(packed_ids), np.int32))
        return _flatten_token_ids(words, encoded.take(dict_encoded.indices))

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        """Concatenate token bytes by tree reduction. A list with an unknown id decodes to null."""
        ids = flat_values(id_lists)
        counts = list_lengths(id_lists)
        parts = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        while counts.max(initial=0) > _PARTS_PER_NODE:
            node_counts = -(-counts // _PARTS_PER_NODE)
            row_idx, node_idx = counts_to_indices(node_counts)
            child_counts = np.minimum(
                counts[row_idx] - node_idx * _PARTS_PER_NODE, _PARTS_PER_NODE
            )
            parts = pc.binary_join(list_array(child_counts, parts), b"")
            counts = node_counts
        return pc.binary_join(list_array(counts, parts), b"")

    def _recalled(self, words: Sequence[bytes]) -> list[bytes]:
        """Return each word's packed ids, encoding cache misses.

        A full cache evicts its newer half, since older entries tend to be more frequent words.
        """
        packed_ids = list(map(self._known.get, words))
        for misses in batched(
            [i for i, ids in enumerate(packed_ids) if ids is None], _PIECES_AT_ONCE
        ):
            if len(self._known) >= _REMEMBERED_WORDS:
                self._known = dict(islice(self._known.items(), _REMEMBERED_WORDS // 2))
            for i, ids in zip(misses, self._encode_words([words[i] for i in misses])):
                packed_ids[i] = ids
                if len(words[i]) <= _MAX_CACHED_WORD_LENGTH:
                    self._known[words[i]] = ids
        return packed_ids

    def _encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        data, bounds = to_byte_buffer(pa.array(words, pa.binary()))
        word_pieces = _split_at_offsets(
            data, bounds, np.append(find_word_starts(data, bounds), len(data))
        )
        pieces = word_pieces.values.dictionary_encode()
        distinct_encodings = pa.concat_arrays(
            self._encode_pieces(pieces.dictionary.slice(offset, _PIECES_AT_ONCE))
            for offset in range(0, len(pieces.dictionary), _PIECES_AT_ONCE)
        )
        encoded = _flatten_token_ids(
            word_pieces, distinct_encodings.take(pieces.indices)
        )
        packed_ids = np.asarray(encoded.values).tobytes()
        return [
            packed_ids[start:end]
            for start, end in pairwise((4 * np.asarray(encoded.offsets)).tolist())
        ]

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece by direct vocabulary lookup, falling back to tree reduction."""
        lengths = np.asarray(pc.binary_length(pieces))
        bounds = counts_to_offsets(lengths)
        byte_ids = self._byte_ids[_concat_bytes(pieces)]
        piece_ids = np.asarray(pc.index_in(pieces, self._tokens).fill_null(_NO_TOKEN))
        in_vocab = piece_ids != _NO_TOKEN
        ids = np.where(np.repeat(in_vocab, lengths), _NO_TOKEN, byte_ids)
        ids[bounds[:-1][in_vocab]] = piece_ids[in_vocab]
        self._reduce(byte_ids, ids, bounds[:-1][~in_vocab], bounds[1:][~in_vocab])
        token_starts = np.flatnonzero(ids != _NO_TOKEN)
        return list_array(
            np.diff(np.searchsorted(token_starts, bounds)), ids[token_starts]
        )

    def _reduce(
        self, byte_ids: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray
    ):
        """Encode spans of ``byte_ids`` into ``ids`` by recursively encoding and combining halves."""
        is_leaf = high - low <= self._leaf_bytes
        lengths = (high - low)[is_leaf]
        positions = _places(low[is_leaf], lengths)
        ids[positions] = self._merged(byte_ids[positions], lengths)
        if not is_leaf.all():
            nodes = np.column_stack((low, (low + high) // 2, high))[~is_leaf]
            self._reduce(byte_ids, ids, nodes[:, :2].ravel(), nodes[:, 1:].ravel())
            self._join(byte_ids, ids, nodes)

    def _join(self, byte_ids: np.ndarray, ids: np.ndarray, nodes: np.ndarray) -> None:
        """Combine encoded halves in place. Rows of ``nodes`` are (start, split, end) byte offsets."""
        offsets = np.append(np.flatnonzero(ids != _NO_TOKEN), len(ids))
        first, split, last = np.searchsorted(offsets, nodes).T
        start, end = split - 1, split + 1
        while len(split):
            head = offsets[start]
            tail = offsets[end - 1]
            lengths = offsets[end] - offsets[start]
            positions = _places(head, lengths)
            window_offsets = counts_to_offsets(lengths)[:-1]
            windows = self._merged(byte_ids[positions], lengths)
            left_stable = (start == first) | (windows[window_offsets] == ids[head])
            right_stable = (end == last) | (
                windows[window_offsets + tail - head] == ids[tail]
            )
            stable = left_stable & right_stable
            write_mask = np.repeat(stable, lengths)
            ids[positions[write_mask]] = windows[write_mask]
            start = np.where(left_stable, start, np.maximum(2 * start - split, first))
            end = np.where(right_stable, end, np.minimum(2 * end - split, last))
            first, start, split, end, last = np.stack((first, start, split, end, last))[
                :, ~stable
            ]

    def _merged(self, byte_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Encode leaves or windows by repeatedly merging the lowest-rank pair, leftmost first.

        Each iteration merges all of a string's pairs of that rank, so long runs need few iterations.
        It stops after a merge that creates an even lower-rank pair, which must be merged next.
        """
        result = np.full(len(byte_ids) + 1, _NO_TOKEN, np.int32)
        ends = np.cumsum(lengths)
        ids = np.insert(byte_ids, ends, _NO_TOKEN)
        positions = np.insert(np.arange(len(byte_ids)), ends, -1)
        ranks = self._rank(ids, np.roll(ids, -1))
        lengths = lengths + 1
        while len(lengths):
            string_idx = np.repeat(np.arange(len(lengths)), lengths)
            min_ranks = np.minimum.reduceat(ranks, counts_to_offsets(lengths)[:-1])
            target_ranks = min_ranks[string_idx]
            is_active = target_ranks != _NO_MERGE_RANK
            done_idx = np.flatnonzero(~is_active)
            result[positions[done_idx]] = ids[done_idx]

            idx = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == target_ranks))
            )
            new_ids, adjacent = ranks[idx], np.diff(idx, prepend=-3) == 2
            left = self._rank(np.where(adjacent, new_ids, ids[idx - 1]), new_ids)
            right = self._rank(new_ids, ids[idx + 2])
            stop_markers = np.where(
                np.minimum(left, right) < new_ids, string_idx[idx], -1
            )
            can_merge = (
                np.maximum.accumulate(np.append(-1, stop_markers))[:-1]
                != string_idx[idx]
            )
            idx, new_ids, adjacent, left, right = (
                v[can_merge] for v in (idx, new_ids, adjacent, left, right)
            )

            ids[idx], ranks[idx], is_active[idx + 1] = new_ids, right, False
            ranks[idx - 1 - adjacent] = left
            lengths = (lengths - np.bincount(string_idx[idx], minlength=len(lengths)))[
                min_ranks != _NO_MERGE_RANK
            ]
            active_idx = np.flatnonzero(is_active)
            ids = ids[active_idx]
            ranks = ranks[active_idx]
            positions = positions[active_idx]
        return result[:-1]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]


def _words(texts: pa.Array) -> pa.ListArray:
    """Split texts where whitespace follows a word. Each word keeps its leading whitespace."""
    bounds = counts_to_offsets(np.asarray(pc.binary_length(texts)))
    data = _concat_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _ENDS_WORD[data[:-1]] & is_space(data[1:])
    is_boundary[bounds] = True
    return _split_at_offsets(data, bounds, np.flatnonzero(is_boundary))


def _split_at_offsets(
    data: np.ndarray, bounds: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Split the strings delimited by ``bounds`` at ``offsets``, which must include all the bounds."""
    return list_array(
        np.diff(np.searchsorted(offsets, bounds)), from_byte_buffer(data, offsets)
    )


def _concat_bytes(strings: pa.Array) -> np.ndarray:
    joined = pc.binary_join(list_array([len(strings)], strings.cast(pa.binary())), b"")
    return np.frombuffer(joined[0].as_py(), np.uint8)


def _flatten_token_ids(lists: pa.ListArray, encoded: pa.ListArray) -> pa.ListArray:
    """Concatenate the per-item token ids in ``encoded`` into one id list per row of ``lists``."""
    return pa.ListArray.from_arrays(encoded.offsets.take(lists.offsets), encoded.values)


def _places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand spans into a flat array of the indices they cover."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - counts_to_offsets(lengths)[:-1], lengths
    )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep the first, third, etc. pair in each consecutive run, as adjacent pairs share a token."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) == 1, 0, positions)
    )
    return positions[(positions - run_start) & 1 == 0]


def _broadcast_codec(
    spark: SparkSession, ranks: Mapping[bytes, int]
) -> Callable[[], Codec]:
    """Broadcast the vocabulary and return a codec getter. Workers cache the codec across tasks."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must hold all 256 bytes")
    prepare_workers(spark)
    broadcast_ranks = spark.sparkContext.broadcast(dict(ranks))
    cache_key = hashlib.sha256(repr(ranks).encode()).hexdigest()

    def get_codec() -> Codec:
        codec_cache = _get_codec_cache(cache_key)
        if not codec_cache:
            codec_cache.append(Codec(broadcast_ranks.value))
        return codec_cache[0]

    return get_codec


@lru_cache(maxsize=1)
def _get_codec_cache(vocabulary: str) -> list[Codec]:
    return []
