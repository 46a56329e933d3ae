"""NumPy views of Arrow batches, for vectorized processing of many texts per Python call."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 generator constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def hash_combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of each pair of integers."""
    mixed = first * _GOLDEN_GAMMA + np.asarray(second).astype(np.uint64, copy=False)
    mixed = (mixed ^ (mixed >> 30)) * _MIX_MULTIPLIER_1
    mixed = (mixed ^ (mixed >> 27)) * _MIX_MULTIPLIER_2
    return mixed ^ (mixed >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within that group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def list_array(counts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), pa.array(values)
    )


def flat_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists))


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_value_length(lists).fill_null(0))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and their offsets (see `counts_to_offsets`). Nulls are empty."""
    contiguous = pa.concat_arrays([texts.cast(pa.binary()).fill_null(b"")])
    offsets = np.frombuffer(contiguous.buffers()[1], np.int32, len(contiguous) + 1)
    return np.frombuffer(contiguous.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array without copying the bytes. Inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_groups(pieces: pa.Array, group_offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate ``pieces[group_offsets[i]:group_offsets[i + 1]]`` for each group ``i``."""
    data, byte_offsets = to_byte_buffer(pieces)
    return from_byte_buffer(data, byte_offsets[group_offsets])


def group_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the exact sum of each consecutive group of integers, or 0 for an empty group."""
    return np.diff(counts_to_offsets(values)[counts_to_offsets(counts)])


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


class Words:
    """The words in a batch of texts, flattened across the batch. A null text has no words.

    ``data`` holds each word's UTF-8 bytes followed by one space. Word ``i`` begins at offset
    ``starts[i]``, and text ``t`` contains words ``first[t]`` to ``first[t + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        offsets = np.frombuffer(terminated.buffers()[1], np.int32, len(terminated) + 1)
        raw = np.frombuffer(terminated.buffers()[2] or b"", np.uint8, offsets[-1])
        is_whitespace = is_space(raw)
        is_word_end = is_whitespace & ~np.roll(is_whitespace, 1)
        self.data = np.where(is_whitespace, np.uint8(32), raw)[
            is_word_end | ~is_whitespace
        ]
        self.starts = np.concatenate(([0], np.flatnonzero(self.data == 32) + 1))
        self.first = np.searchsorted(np.flatnonzero(is_word_end), offsets)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.first)

    def lengths(self) -> np.ndarray:
        """Return the length of each word in bytes."""
        return np.diff(self.starts) - 1

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing it in 8-byte chunks."""
        lengths = self.lengths()
        chunk_counts = (lengths + 7) >> 3
        word_idx, chunk_idx = counts_to_indices(chunk_counts)
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        excess_bits = 8 * np.maximum(8 * chunk_idx + 8 - lengths[word_idx], 0).astype(
            np.uint64
        )
        values = (
            uint64_windows[self.starts[word_idx] + 8 * chunk_idx]
            << excess_bits
            >> excess_bits
        )
        return np.add.reduceat(
            hash_combine(values, chunk_idx), counts_to_offsets(chunk_counts)[:-1]
        )
