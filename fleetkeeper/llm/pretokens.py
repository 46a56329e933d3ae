r"""Pre-tokenization: split texts into the words that bound BPE merges, and cache their encodings.

`find_word_starts` is a vectorized implementation of the standard byte-level pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Letters and numbers are classified using Arrow's Unicode tables.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetkeeper.llm.arrays import (
    to_byte_buffer,
    concat_groups,
    from_byte_buffer,
    list_array,
)

CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Token ids are packed as little-endian unsigned 32-bit integers.
PACKED_ID_DTYPE = np.dtype("<u4")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_REMEMBERED_WORDS = 800_000
_MAX_CACHED_WORD_LENGTH = 64


def find_word_starts(
    data: np.ndarray, bounds: np.ndarray, special_tokens: Collection[bytes] = ()
) -> np.ndarray:
    """Return the start offset of each word in a buffer produced by `to_byte_buffer`.

    Each occurrence of one of the ``special_tokens`` is a single word and splits the text around it.
    """
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    lead_bytes = data[char_offsets[:-1]]
    char_classes = _ASCII_CHAR_CLASSES[lead_bytes & 0x7F]
    non_ascii = np.flatnonzero(lead_bytes > 0x7F)
    char_classes[non_ascii] = _classify_chars(
        from_byte_buffer(data, char_offsets).take(non_ascii).cast(pa.string())
    )

    special_spans = np.searchsorted(
        char_offsets, _find_occurrences(data, bounds, special_tokens)
    )
    is_boundary = np.zeros(len(char_offsets), bool)
    is_boundary[np.searchsorted(char_offsets, bounds)] = is_boundary[special_spans] = (
        True
    )

    is_start = is_boundary.copy()
    is_space = char_classes == _SPACE
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split off the last whitespace character before a word. If it is a space, it prefixes the word.
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
    is_start[last_spaces] = True
    is_start[last_spaces[lead_bytes[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((lead_bytes == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[lead_bytes[matches + offset] == letter]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    for start, end in special_spans:
        is_start[start + 1 : end] = False
    return char_offsets[:-1][is_start[:-1]]


class WordCache:
    """Encodes each distinct word in a batch once, with a bounded cache shared across batches.

    ``encode_words`` maps distinct words to their token ids, packed as `PACKED_ID_DTYPE`.
    """

    def __init__(self, encode_words: Callable[[list[bytes]], Mapping[bytes, bytes]]):
        self._encode_new = encode_words
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, data: np.ndarray, bounds: np.ndarray, word_starts: np.ndarray
    ) -> pa.BinaryArray:
        """Return the packed token ids of each text in ``bounds``, split at ``word_starts``."""
        if len(self._known) > _REMEMBERED_WORDS:
            self._known.clear()
        cache = self._known
        words = from_byte_buffer(
            data, np.append(word_starts, len(data))
        ).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        cache_misses = [word for word in distinct_words if word not in cache]
        cache.update(self._encode_new(cache_misses))
        encodings = pa.array([cache[word] for word in distinct_words], pa.binary())
        for word in distinct_words[
            np.asarray(pc.binary_length(words.dictionary)) > _MAX_CACHED_WORD_LENGTH
        ]:
            del cache[word]
        return concat_groups(
            encodings.take(words.indices), np.searchsorted(word_starts, bounds)
        )


def unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    data, bounds = to_byte_buffer(packed)
    return list_array(
        np.diff(bounds) // PACKED_ID_DTYPE.itemsize,
        data.view(PACKED_ID_DTYPE).astype(np.int32),
    )


def _find_occurrences(
    data: np.ndarray, bounds: np.ndarray, strings: Collection[bytes]
) -> np.ndarray:
    """Return the start and end of each leftmost-longest match of ``strings`` within each text."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(strings, key=len, reverse=True)))
    )
    text_ranges = pairwise(bounds.tolist()) if strings else ()
    spans = [
        match.span()
        for text_range in text_ranges
        for match in pattern.finditer(data, *text_range)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _classify_chars(characters: pa.Array) -> np.ndarray:
    # Arrow treats the four information separators as whitespace, but Unicode does not.
    is_separator = pc.is_in(characters, pa.array(list("\x1c\x1d\x1e\x1f")))
    class_masks = {
        _LETTER: pc.utf8_is_alpha(characters),
        _NUMBER: pc.utf8_is_numeric(characters),
        _SPACE: pc.and_not(pc.utf8_is_space(characters), is_separator),
    }
    return np.select(
        list(map(np.asarray, class_masks.values())), list(class_masks), _OTHER
    ).astype(np.uint8)


_ASCII_CHAR_CLASSES = _classify_chars(pa.array(map(chr, range(128))))
