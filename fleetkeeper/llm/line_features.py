"""Line features for the quality classifier: shape, neighbouring lines' shapes and hashed words."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetkeeper.llm.arrays import Words, hash_combine, list_lengths, counts_to_indices

WORD_BUCKETS = 4096

# ASCII character classes. All other bytes fall into one additional class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    ".",
    ",;:'\"()-",
    "!?",
    "#*$%&@^~+=_",
    "|/\\<>[]{}",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHAR_CLASSES) if chr(b) in chars),
            len(_CHAR_CLASSES),
        )
        for b in range(256)
    ],
    np.uint8,
)
_NUM_SHAPE_FEATURES = len(_CHAR_CLASSES) + 1 + 10
# Four sets of shape features: the line, the line scaled by length, and the previous and next lines.
NUM_FEATURES = 4 * _NUM_SHAPE_FEATURES


@dataclass(frozen=True)
class Lines:
    """Lines with at least one word, in text order.

    ``word_line`` and ``word_bucket`` hold each word's line index and hash bucket.
    """

    per_text: np.ndarray
    length: np.ndarray
    shape: np.ndarray
    word_line: np.ndarray
    word_bucket: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Lines:
        lines = pc.split_pattern(texts.fill_null(""), "\n")
        words = Words(lines.flatten())
        text_idx = counts_to_indices(list_lengths(lines))[0][words.counts() > 0]
        bounds = np.unique(words.first)
        word_line, _ = counts_to_indices(np.diff(bounds))
        hashes = words.hashes()
        return cls(
            per_text=np.bincount(text_idx, minlength=len(texts)),
            length=np.diff(words.starts[bounds]),
            shape=_compute_shape_features(words, hashes, bounds, word_line, text_idx),
            word_line=word_line,
            word_bucket=(hashes % WORD_BUCKETS).astype(np.int32),
        )

    def features(self, rows: slice = slice(None)) -> np.ndarray:
        """Return one feature row per line. Missing neighbours are padded with the line itself."""
        text_idx, position = counts_to_indices(self.per_text)
        line_idx = np.arange(len(text_idx))
        prev_idx = line_idx - (position > 0)
        next_idx = line_idx + (position + 1 < self.per_text[text_idx])
        shape = self.shape[rows]
        length_weight = np.minimum(self.length[rows, None] / 200, 1)
        return np.hstack(
            (
                shape,
                shape * length_weight,
                self.shape[prev_idx[rows]],
                self.shape[next_idx[rows]],
            )
        )


def _compute_shape_features(
    words: Words,
    hashes: np.ndarray,
    bounds: np.ndarray,
    word_line: np.ndarray,
    text_idx: np.ndarray,
) -> np.ndarray:
    n_words = np.diff(bounds)
    offsets = words.starts[bounds]
    word_length = words.lengths()
    n_bytes = np.diff(offsets)
    char_class = _BYTE_TO_CHAR_CLASS[words.data]

    def word_fraction(selector: np.ndarray) -> np.ndarray:
        return np.bincount(word_line[selector], minlength=len(n_words)) / n_words

    n_classes = len(_CHAR_CLASSES) + 1
    flat_idx = np.repeat(np.arange(len(n_words)) * n_classes, n_bytes) + char_class
    class_counts = np.bincount(flat_idx, minlength=len(n_words) * n_classes).reshape(
        -1, n_classes
    )

    word_to_text = text_idx[word_line]
    starts = np.flatnonzero(word_to_text[2:] == word_to_text[:-2])
    trigrams = hash_combine(
        hash_combine(hashes[starts], hashes[starts + 1]), hashes[starts + 2]
    )
    in_repeated_trigram = (
        starts[_is_duplicated(hash_combine(trigrams, word_to_text[starts]))] + 1
    )
    adjacent_repeats = (
        np.flatnonzero(
            (hashes[1:] == hashes[:-1]) & (word_to_text[1:] == word_to_text[:-1])
        )
        + 1
    )
    line_hash = np.add.reduceat(
        hash_combine(hashes, np.arange(len(word_line)) - bounds[word_line]), bounds[:-1]
    )
    return np.column_stack(
        (
            np.sqrt(class_counts / n_bytes[:, None]),
            np.minimum(np.log(n_words) / 6, 1),
            np.minimum(np.log(n_bytes / n_words) / 3, 1),
            word_fraction(word_length <= 3),
            word_fraction(word_length >= 20),
            word_fraction(adjacent_repeats),
            word_fraction(in_repeated_trigram),
            _is_duplicated(hash_combine(line_hash, text_idx)),
            char_class[offsets[:-1]] == _CHAR_CLASSES.index(string.ascii_uppercase),
            char_class[offsets[1:] - 2] == _CHAR_CLASSES.index("."),
            np.ones(len(n_words)),
        )
    ).astype(np.float32)


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
