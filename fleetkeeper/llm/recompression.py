"""Recompression (Jeż, 2015): parse text so identical passages share interior symbols.

The initial symbols are words. Each round replaces every run of a repeated symbol with a new symbol,
then partitions the alphabet into left and right symbols and replaces every left-right pair. A new
symbol's name is a hash of its definition, and its side is a hash of its name and the round. Names
are therefore globally consistent without a shared dictionary, and all rounds run in one Spark stage.

Each symbol tracks its *context*: the words that determined its creation. The symbol appears
wherever those words do. Each window of words selects as its *anchor* a high-level symbol whose
context lies within the window, so identical windows always share an anchor and adjacent windows
usually do. Hash collisions can cause false positive anchor matches, but never false negatives.

A window is represented by the highest-level symbols whose contexts lie within it: long symbols in
the interior and shorter ones, down to single words, at the edges. Two windows are equal if and only
if these sequences are equal. A window's *signature* is a position-based polynomial hash of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil, log
from typing import NamedTuple

import numpy as np

from fleetkeeper.llm.arrays import hash_combine, counts_to_indices, counts_to_offsets

# Symbols with this many words are selective enough. Among them, prefer the one in the most windows.
_ENOUGH_WORDS = 8
# Number of high bits of an anchor that store this preference, above the symbol's name.
_PREFERENCE_BITS = 10
# Base of the polynomial signature hash. Any odd number with well-mixed bits works.
_HASH_BASE = 0xD1342543DE82EF95


class Symbols(NamedTuple):
    """Symbols with their word spans and context spans. End offsets are exclusive."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    context_start: np.ndarray
    context_end: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        return Symbols(*(values[indices] for values in self))


# A step's output symbols, and the input indices of each one's first and last child.
MergeResult = tuple[Symbols, np.ndarray, np.ndarray]


class ParsedWindows(NamedTuple):
    anchors: np.ndarray
    signatures: np.ndarray


def parse_windows(words: np.ndarray, window: int) -> ParsedWindows:
    """Compute the anchor and signature of the window starting at each of the hashed ``words``.

    Both depend only on the words in the window, so multiple texts can be concatenated. Entries for
    windows that extend past the end are undefined.
    """
    # Sparse table: row k holds candidate anchors for the 2 ** k windows starting at each column.
    candidates = np.zeros((window.bit_length(), len(words)), np.uint64)
    candidates[0] = words >> _PREFERENCE_BITS
    # Difference array of consecutive window signatures, initially based on single words only.
    powers = _powers(_HASH_BASE, len(words))
    diffs = np.zeros(len(words) + 1, np.uint64)
    diffs[1:] -= words * powers
    np.add.at(diffs, np.maximum(np.arange(len(words)) + 1 - window, 0), words * powers)
    for symbols, deltas in _generate_symbols(words, window, powers):
        first_window = np.maximum(symbols.context_end - window, 0)
        num_windows = symbols.context_start + 1 - first_window
        valid_idx = np.flatnonzero(num_windows > 0)
        symbols = symbols.take(valid_idx)
        first_window = first_window[valid_idx]
        num_windows = num_windows[valid_idx]
        np.add.at(diffs, first_window, deltas[valid_idx])
        np.subtract.at(diffs, first_window + num_windows, deltas[valid_idx])
        capped_length = np.minimum(symbols.end - symbols.start, _ENOUGH_WORDS)
        slack = np.minimum(window - (symbols.context_end - symbols.context_start), 63)
        preference = (capped_length * 64 + slack).astype(np.uint64)
        anchor = preference << 64 - _PREFERENCE_BITS | symbols.name >> _PREFERENCE_BITS
        row = np.frexp(num_windows)[1].astype(np.int64) - 1
        for column in (first_window, first_window + num_windows - (1 << row)):
            np.maximum.at(candidates.ravel(), row * len(words) + column, anchor)
    for row in range(len(candidates) - 1, 0, -1):
        parent_row = candidates[row]
        child_row = candidates[row - 1]
        half_span = 1 << row - 1
        np.maximum(child_row, parent_row, out=child_row)
        np.maximum(
            child_row[half_span:], parent_row[:-half_span], out=child_row[half_span:]
        )
    return ParsedWindows(
        candidates[0],
        np.cumsum(diffs[:-1]) * _powers(pow(_HASH_BASE, -1, 1 << 64), len(words)),
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _generate_symbols(
    words: np.ndarray, window: int, powers: np.ndarray
) -> Iterator[tuple[Symbols, np.ndarray]]:
    """Yield each step's new symbols until the average symbol spans a third of a window.

    Also yields each symbol's signature delta from replacing its children. Each round reduces the
    symbol count to about three quarters.
    """
    start = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, start, start + 1, start, start + 1)
    for round_no in range(ceil(log(window / 3, 4 / 3)) if len(words) else 0):
        for compress in (
            partial(_compress_runs, words=words),
            partial(_compress_pairs, round_no=round_no),
        ):
            prev_symbols, (symbols, first, last) = symbols, compress(symbols)
            new_idx = np.flatnonzero(last > first)
            new_symbols = symbols.take(new_idx)
            child_counts = (last - first + 1)[new_idx]
            parent_idx, child_offsets = counts_to_indices(child_counts)
            child_idx = first[new_idx][parent_idx] + child_offsets
            child_terms = (
                prev_symbols.name[child_idx] * powers[prev_symbols.start[child_idx]]
            )
            parent_terms = new_symbols.name * powers[new_symbols.start]
            yield new_symbols, parent_terms - np.add.reduceat(
                child_terms, counts_to_offsets(child_counts)[:-1]
            )


def _compress_runs(symbols: Symbols, words: np.ndarray) -> MergeResult:
    """Compress runs. The next word usually determines a run's end; if not, the next symbol does."""
    name, start, end = symbols[:3]
    first_word = words[start]
    last_word = words[end - 1]
    padded = symbols._replace(
        context_start=np.minimum(symbols.context_start, start - 1),
        context_end=np.maximum(symbols.context_end, end + 1),
    )
    extended = _extend_context(
        padded, last_word[1:] == last_word[:-1], first_word[1:] == first_word[:-1]
    )
    merged, first, last = _merged(extended, name[1:] == name[:-1])
    runs = np.flatnonzero(last > first)
    merged.name[runs] = hash_combine(merged.name[runs], (last - first)[runs])
    return merged, first, last


def _compress_pairs(symbols: Symbols, round_no: int) -> MergeResult:
    """Compress left-right pairs. Each symbol depends only on the neighbour it could pair with."""
    is_right = hash_combine(symbols.name, round_no).view(np.int64) < 0
    depends_on_prev = is_right[1:]
    depends_on_next = ~is_right[:-1]
    extended = _extend_context(symbols, depends_on_prev, depends_on_next)
    merged, first, last = _merged(extended, depends_on_prev & depends_on_next)
    pairs = np.flatnonzero(last > first)
    merged.name[pairs] = hash_combine(merged.name[pairs], symbols.name[last[pairs]])
    return merged, first, last


def _extend_context(
    symbols: Symbols, depends_on_prev: np.ndarray, depends_on_next: np.ndarray
) -> Symbols:
    """Extend each symbol's context to include the contexts of the neighbours it depends on."""
    starts = symbols.context_start
    ends = symbols.context_end
    new_starts, new_ends = starts.copy(), ends.copy()
    start_diffs = np.diff(starts)
    end_diffs = np.diff(ends)
    new_starts[1:] -= np.maximum(start_diffs, 0) * depends_on_prev
    new_ends[:-1] += np.maximum(end_diffs, 0) * depends_on_next
    np.minimum(
        new_starts[:-1],
        starts[:-1] + start_diffs * depends_on_next,
        out=new_starts[:-1],
    )
    np.maximum(new_ends[1:], ends[1:] - end_diffs * depends_on_prev, out=new_ends[1:])
    return symbols._replace(context_start=new_starts, context_end=new_ends)


def _merged(symbols: Symbols, merge_mask: np.ndarray) -> MergeResult:
    """Merge adjacent symbols at each boundary where ``merge_mask`` is true."""
    first = np.flatnonzero(np.concatenate(([True], ~merge_mask)))
    last = np.append(first[1:], len(symbols.name)) - 1
    merged = symbols.take(first)._replace(end=symbols.end[last])
    child_idx = np.flatnonzero(merge_mask) + 1
    parent_idx = child_idx - np.arange(1, len(child_idx) + 1)
    np.minimum.at(merged.context_start, parent_idx, symbols.context_start[child_idx])
    np.maximum.at(merged.context_end, parent_idx, symbols.context_end[child_idx])
    return merged, first, last
