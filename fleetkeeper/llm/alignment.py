"""Align two tokenizations of the same texts using pointer jumping.

Tokens from the two sides that overlap, directly or transitively, form a *group*. Every token points
to the rightmost token it overlaps on the other side, so the pointers lead to the end of the group.
Each iteration replaces every pointer with its successor's, halving every path, until each token
points to its group's terminal token. The iterations are vectorized over a whole batch of texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import cache, partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetkeeper.llm.arrays import (
    to_byte_buffer,
    concat_groups,
    from_byte_buffer,
    group_sums,
    list_array,
    counts_to_offsets,
)
from fleetkeeper.llm.corpus import text_or_empty, with_struct_fields
from fleetkeeper.llm.piece_codec import PieceCodec, read_piece_model
from fleetkeeper.llm.pretokens import PACKED_ID_DTYPE, unpack_token_ids
from fleetkeeper.llm.runtime import broadcast_factory
from fleetkeeper.llm.trie_bpe import TrieCodec, decode_token_ids
from fleetkeeper.llm.word_trie import MergeModel

ALIGNMENT_COLUMNS = ["a_tokens", "b_tokens"]
SIZE_COLUMNS = ["n_a", "n_b", "n_groups"]
# Bit set in a packed id when the token is the last of its group on its side.
GROUP_END_FLAG = 1 << 31

# Suffix of an id in `format_token_groups`: within a side, between sides, between groups, at the end.
_SEPARATORS = (",", "|", ";", "")


class Codec(Protocol):
    """Tokenizer for one side of an alignment: maps ids to bytes and encodes texts as packed ids."""

    tokens: pa.Array

    def encode(self, texts: pa.Array) -> pa.BinaryArray: ...


def read_tokenizer(path: str) -> Callable[[], Codec]:
    """Load a ``tokenizer.json`` or SentencePiece model as a codec factory without special tokens."""
    if path.endswith(".json"):
        return partial(TrieCodec, replace(MergeModel.read(path), special={}))
    return partial(PieceCodec, read_piece_model(path))


def align_tokens(
    documents: DataFrame, a_factory: Callable[[], Codec], b_factory: Callable[[], Codec]
) -> DataFrame:
    """Tokenize each full ``text``, space-prefixed, with both codecs and split at shared boundaries.

    Adds ``a_tokens`` and ``b_tokens``, each side's ids as little-endian 32-bit integers with
    `GROUP_END_FLAG` marking group ends, and the counts ``n_a``, ``n_b`` and ``n_groups``. Existing
    columns with these names are replaced. Use `groups` or `format_token_groups` to unpack the tokens.

    A text yields no tokens if it is null, empty or fails to round-trip through either codec.
    The number of iterations is logarithmic in the group length. There is no shuffle: duplicate rows
    get identical results, and empty input produces empty output.
    """
    codec_getters = [
        broadcast_factory(documents.sparkSession, factory)
        for factory in (a_factory, b_factory)
    ]

    @F.arrow_udf("a_tokens binary, b_tokens binary, n_a long, n_b long, n_groups long")
    def align_udf(texts: pa.Array) -> pa.Array:
        return _align_batch(texts, *(get_codec() for get_codec in codec_getters))

    text = text_or_empty()
    prefixed_text = F.when(
        F.is_valid_utf8(text) & (text != ""), F.concat(F.lit(" "), text)
    ).otherwise("")
    return with_struct_fields(
        documents, align_udf(prefixed_text), ALIGNMENT_COLUMNS + SIZE_COLUMNS
    )


def groups() -> Column:
    """Unpack `align_tokens` output into an array of groups, each with ``a_ids`` and ``b_ids``."""

    @F.arrow_udf("array<struct<a_ids: array<int>, b_ids: array<int>>>")
    def unpack_groups_udf(a_tokens: pa.Array, b_tokens: pa.Array) -> pa.Array:
        a = AlignedTokens(a_tokens)
        b = AlignedTokens(b_tokens)
        ids = [
            list_array(side.group_sizes(), side.ids.astype(np.int32)) for side in (a, b)
        ]
        group_structs = pa.StructArray.from_arrays(ids, ["a_ids", "b_ids"])
        return list_array(a.groups_per_text(), group_structs)

    return unpack_groups_udf(*ALIGNMENT_COLUMNS)


def format_token_groups() -> Column:
    """Format the groups in an `align_tokens` row as a string, such as ``1,2|3;4|5,6``."""

    @F.arrow_udf("string")
    def format_groups_udf(a_tokens: pa.Array, b_tokens: pa.Array) -> pa.Array:
        a = AlignedTokens(a_tokens)
        b = AlignedTokens(b_tokens)
        run_lengths = np.column_stack([a.group_sizes(), b.group_sizes()]).ravel()
        is_side_a = np.repeat(np.arange(len(run_lengths)) & 1 == 0, run_lengths)
        ids = np.empty(len(is_side_a), np.int32)
        separator_codes = np.zeros(len(is_side_a), np.int32)
        ids[np.flatnonzero(is_side_a)], ids[np.flatnonzero(~is_side_a)] = a.ids, b.ids
        run_ends = np.cumsum(run_lengths) - 1
        offsets = counts_to_offsets(a.per_text + b.per_text)
        for code, indices in enumerate(
            [run_ends[::2], run_ends[1::2], offsets[offsets > 0] - 1], 1
        ):
            separator_codes[indices] = code
        id_strings = _build_id_strings(int(ids.max(initial=0)).bit_length())
        pieces = id_strings.take(ids * len(_SEPARATORS) + separator_codes)
        return concat_groups(pieces, offsets).view(pa.string())

    return format_groups_udf(*ALIGNMENT_COLUMNS)


class AlignedTokens:
    """One side's tokens for a batch of aligned texts, flattened across the batch."""

    def __init__(self, tokens: pa.Array):
        data, self._bounds = to_byte_buffer(tokens)
        self.ids = data.view(PACKED_ID_DTYPE) & GROUP_END_FLAG - 1
        self.ends_group = data.view(PACKED_ID_DTYPE) >= GROUP_END_FLAG
        self.per_text = (
            np.diff(self._bounds).astype(np.int64) // PACKED_ID_DTYPE.itemsize
        )

    def group_sizes(self) -> np.ndarray:
        return np.diff(np.flatnonzero(self.ends_group), prepend=-1)

    def groups_per_text(self) -> np.ndarray:
        return group_sums(self.ends_group, self.per_text)

    def packed(self) -> pa.BinaryArray:
        flagged_ids = self.ids | self.ends_group * PACKED_ID_DTYPE.type(GROUP_END_FLAG)
        return from_byte_buffer(flagged_ids.view(np.uint8), self._bounds)


def terminal_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Label each token (side A first, then side B) with the index of its group's last A token.

    The arguments are the tokens' end offsets in bytes.
    """
    a_to_b = np.searchsorted(b_ends, a_ends)
    b_to_a = np.searchsorted(a_ends, b_ends)
    successors = np.concatenate((a_to_b + len(a_ends), b_to_a))
    # Two tokens with the same end offset would form a cycle, so the A token points to itself.
    terminals = np.flatnonzero(b_ends[a_to_b] == a_ends)
    successors[terminals] = terminals
    while not np.array_equal(next_successors := successors[successors], successors):
        successors = next_successors
    return successors


def _align_batch(texts: pa.Array, *codecs: Codec) -> pa.StructArray:
    texts = texts.cast(pa.binary())
    packed_ids = [codec.encode(texts) for codec in codecs]
    decoded_batches = (
        decode_token_ids(codec.tokens, unpack_token_ids(ids))
        for codec, ids in zip(codecs, packed_ids)
    )
    round_trips = pc.and_(*(pc.equal(decoded, texts) for decoded in decoded_batches))
    a, b = (AlignedTokens(pc.if_else(round_trips, ids, b"")) for ids in packed_ids)
    token_lengths = (
        np.asarray(pc.binary_length(codec.tokens).fill_null(0)) for codec in codecs
    )
    labels = terminal_tokens(
        *(np.cumsum(lengths[side.ids]) for lengths, side in zip(token_lengths, (a, b)))
    )
    for side, side_labels in zip((a, b), np.split(labels, [len(a.ids)])):
        side.ends_group = np.diff(side_labels, append=-1) != 0
    fields = a.packed(), b.packed(), a.per_text, b.per_text, a.groups_per_text()
    return pa.StructArray.from_arrays(fields, ALIGNMENT_COLUMNS + SIZE_COLUMNS)


@cache
def _build_id_strings(bits: int) -> pa.Array:
    return pa.array(
        [f"{id_}{separator}" for id_ in range(1 << bits) for separator in _SEPARATORS]
    )
