"""BPE encoding and decoding with a ``tokenizer.json``, using prefix-sharing trie traversal.

Each task splits a batch of texts into words, inserts the distinct uncached words into a trie, and
encodes them all in a single traversal (see :mod:`word_trie`). No shuffle is required.
"""

from __future__ import annotations

import struct
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from fleetkeeper.llm.arrays import (
    to_byte_buffer,
    concat_groups,
    flat_values,
    list_lengths,
    counts_to_offsets,
)
from fleetkeeper.llm.corpus import text_or_empty, with_struct_fields
from fleetkeeper.llm.pretokens import (
    PACKED_ID_DTYPE,
    WordCache,
    unpack_token_ids,
    find_word_starts,
)
from fleetkeeper.llm.runtime import broadcast_factory
from fleetkeeper.llm.word_trie import MergeModel, TrieWalker, WordTrie


def encode(documents: DataFrame, model: MergeModel, packed: bool = False) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text``. Special token strings map to their ids.

    If ``packed`` is set, the ids are a single binary value of little-endian unsigned 32-bit
    integers, the format that training jobs memory-map.

    Null and empty texts produce no tokens, and invalid UTF-8 is treated as U+FFFD. Time and memory
    are linear, even for very long texts or words. Merges of equal rank are applied leftmost first.
    Duplicate rows get identical results, empty input gives empty output, and an existing ``ids``
    column is replaced.
    """
    get_codec = _broadcast_codec(documents, model)

    @F.arrow_udf(_ids_type(packed))
    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        return ids if packed else unpack_token_ids(ids)

    return with_struct_fields(
        documents, F.struct(encode_batch(_valid_utf8_text())), ["ids"]
    )


def decode(df: DataFrame, model: MergeModel) -> DataFrame:
    """Add ``decoded``, the text decoded from packed or unpacked ``ids``.

    Special tokens are included in the output. Null ids, unknown ids and trailing bytes after the
    last packed id are skipped, and a null list gives an empty string. Incomplete UTF-8 sequences
    become U+FFFD. Each row is decoded independently and in full, empty input gives empty output,
    and an existing ``decoded`` column is replaced.
    """
    get_codec = _broadcast_codec(df, model)
    packed = df.select("ids").schema[0].dataType == BinaryType()

    @F.arrow_udf("binary")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return get_codec().decode(unpack_token_ids(ids) if packed else ids)

    trimmed_ids_expr = (
        f"substr(ids, 1, length(ids) - length(ids) % {PACKED_ID_DTYPE.itemsize})"
    )
    ids = F.expr(trimmed_ids_expr) if packed else F.array_compact("ids")
    return with_struct_fields(
        df, F.struct(_decode_utf8(decode_batch(ids))), ["decoded"]
    )


def round_trip(
    documents: DataFrame, model: MergeModel, packed: bool = False
) -> DataFrame:
    """Apply the equivalent of :func:`encode` followed by :func:`decode` in a single Python UDF."""
    get_codec = _broadcast_codec(documents, model)

    @F.arrow_udf(f"ids {_ids_type(packed)}, decoded binary")
    def round_trip_batch(texts: pa.Array) -> pa.Array:
        packed_ids = get_codec().encode(texts)
        ids = unpack_token_ids(packed_ids)
        fields = [packed_ids if packed else ids, get_codec().decode(ids)]
        return pa.StructArray.from_arrays(fields, ["ids", "decoded"])

    result_df = with_struct_fields(
        documents, round_trip_batch(_valid_utf8_text()), ["ids", "decoded"]
    )
    return result_df.withColumn("decoded", _decode_utf8(F.col("decoded")))


class TrieCodec:
    """Batch encoder and decoder for one model. ``tokens`` maps each token id to its bytes."""

    def __init__(self, model: MergeModel):
        self.tokens = pa.array(model.tokens, pa.binary())
        self._special = model.special
        self._walk = TrieWalker(model)
        self._words = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the packed token ids for each text."""
        data, offsets = to_byte_buffer(texts)
        return self._words.encode(
            data, offsets, find_word_starts(data, offsets, self._special)
        )

    def decode(self, ids: pa.Array) -> pa.BinaryArray:
        return decode_token_ids(self.tokens, ids)

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        trie = WordTrie(word for word in words if word not in self._special)
        special_encodings = (
            (word, [token_id]) for word, token_id in self._special.items()
        )
        return {
            word: struct.pack(f"<{len(ids)}I", *ids)
            for encodings in (self._walk.encodings(trie), special_encodings)
            for word, ids in encodings
        }


def decode_token_ids(tokens: pa.Array, ids: pa.Array) -> pa.BinaryArray:
    """Decode each list of token ids to bytes, skipping out-of-vocabulary ids."""
    flat_ids = flat_values(ids).astype(np.int64)
    masked_ids = pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens)))
    return concat_groups(
        pc.take(tokens, masked_ids), counts_to_offsets(list_lengths(ids))
    )


def _broadcast_codec(df: DataFrame, model: MergeModel) -> Callable[[], TrieCodec]:
    return broadcast_factory(df.sparkSession, partial(TrieCodec, model))


def _ids_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _decode_utf8(data: Column) -> Column:
    return F.make_valid_utf8(data.cast("string"))
