"""Batch byte-pair encoding (BPE) of words using a depth-first traversal of their trie.

Removing the last token from an encoding leaves the encoding of the remaining prefix. Storing the
last token of each trie node's prefix is therefore enough to reconstruct every word's encoding.

Among the tokens that are suffixes of a node's prefix, exactly one can follow the last token of the
ancestor where it starts, meaning that no merge crosses the boundary between the two. The traversal
propagates these last tokens from the root, so a shared prefix is encoded only once.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from math import inf
from pathlib import Path

MAX_FILE_BYTES = 64 << 20

# These bytes map to themselves in a tokenizer file. The rest map to code points from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(enumerate(sorted({*range(0x100)} - {*_PRINTABLE}), 0x100))
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)

# Sentinel for the last token of the empty prefix.
_NOTHING = -1
_REMEMBERED_STEPS = 2_000_000


@dataclass(frozen=True)
class MergeModel:
    """A BPE model: token bytes by id, ``(left, right, result)`` merges by rank, special tokens."""

    tokens: Sequence[bytes | None]
    merges: Sequence[tuple[int, int, int]]
    special: Mapping[bytes, int]

    @classmethod
    def read(cls, path: str) -> MergeModel:
        """Load a byte-level ``tokenizer.json``. Only the calling process needs access to the file.

        Truncation and padding are ignored. Raises `ValueError` for other settings that would
        change the ids, or if a merge repeats a result or uses a token that isn't defined yet.
        """
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large for a tokenizer")
        config = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        special = {
            added["content"].encode(): added["id"] for added in config["added_tokens"]
        }
        decoded = {
            id_: name.translate(_CODEPOINT_TO_BYTE) for name, id_ in vocab.items()
        }
        tokens = {
            id_: name.encode("latin-1", "replace") for id_, name in decoded.items()
        }
        tokens |= {id_: token for token, id_ in special.items()}
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls([tokens.get(id_) for id_ in range(max(tokens) + 1)], merges, special)

    def __post_init__(self):
        defined_ids = {
            id_ for id_, token in enumerate(self.tokens) if token and len(token) == 1
        }
        if len(defined_ids) < 256:
            raise ValueError("a byte-level vocabulary has a token for every byte")
        for left, right, result in self.merges:
            if (
                result in defined_ids
                or left not in defined_ids
                or right not in defined_ids
            ):
                raise ValueError("merges must make each token once, from earlier ones")
            defined_ids.add(result)


class WordTrie:
    """A byte trie, stored in depth-first order.

    Distinct words are inserted in byte order. Each adds one branch: the nodes after its longest
    common prefix with the previous word.
    """

    def __init__(self, words: Iterable[bytes]):
        self.branches: list[tuple[int, bytes]] = []
        prev_word = b""
        for word in sorted(words):
            depth = min(len(word), len(prev_word))
            diff_bits = int.from_bytes(word[:depth]) ^ int.from_bytes(prev_word[:depth])
            self.branches.append((depth - (diff_bits.bit_length() + 7) // 8, word))
            prev_word = word

    def __len__(self) -> int:
        """Return the number of nodes, excluding the root."""
        return sum(len(word) - prefix_len for prefix_len, word in self.branches)


class TrieWalker:
    """Encodes tries with one model, using a bounded cache of transitions and token pair checks."""

    def __init__(self, model: MergeModel):
        self._lengths = [len(token or b"") for token in model.tokens]
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(model.merges)
        }
        # Merge rank and operands of each reachable token. Single bytes need no merge (rank -1).
        self._origins = {
            id_: (-1, id_, id_) for id_, n in enumerate(self._lengths) if n == 1
        }
        for rank, (left, right, result) in enumerate(model.merges):
            if {left, right} <= self._origins.keys() and self._stay_apart(
                left, right, rank
            ):
                self._origins[result] = rank, left, right
        self._ids = {model.tokens[id_]: id_ for id_ in self._origins}
        self._beginnings = {
            token[:end] for token in self._ids for end in range(len(token) + 1)
        }
        self._forget()

    def encodings(self, trie: WordTrie) -> Iterator[tuple[bytes, list[int]]]:
        """Yield each word with its token ids, keeping only the current trie path in memory."""
        if self._learned > _REMEMBERED_STEPS:
            self._forget()
        lengths = self._lengths
        states = [self._suffixes[b""]]
        last_tokens = [_NOTHING]
        for prefix_len, word in trie.branches:
            del states[prefix_len + 1 :], last_tokens[prefix_len + 1 :]
            transitions, _ = states[-1]
            for byte in word[prefix_len:]:
                transitions, candidates = state = transitions[byte]
                for token, length, may_follow in candidates:
                    if may_follow[last_tokens[-length]]:
                        break
                states.append(state)
                last_tokens.append(token)
            ids, depth = [], len(word)
            while depth:
                ids.append(last_tokens[depth])
                depth -= lengths[ids[-1]]
            yield word, ids[::-1]

    def _forget(self) -> None:
        self._learned = 0
        self._suffixes = _MemoCache(self._describe)
        self._may_follow = _MemoCache(
            lambda token: _MemoCache(partial(self._follows, token))
        )

    def _describe(
        self, suffix: bytes
    ) -> tuple[_MemoCache, list[tuple[int, int, _MemoCache]]]:
        """Build the state for ``suffix``, a prefix's longest suffix that is also a token prefix.

        Returns its transitions by next byte and the candidate tokens it ends with, longest first.
        """
        ids = (self._ids.get(suffix[start:]) for start in range(len(suffix)))
        candidates = [
            (t, self._lengths[t], self._may_follow[t]) for t in ids if t is not None
        ]
        return _MemoCache(partial(self._extend, suffix)), candidates

    def _extend(self, suffix: bytes, byte: int) -> tuple:
        self._learned += 1
        suffix += bytes([byte])
        while suffix not in self._beginnings:
            suffix = suffix[1:]
        return self._suffixes[suffix]

    def _follows(self, token: int, before: int) -> bool:
        self._learned += 1
        return before == _NOTHING or self._stay_apart(before, token)

    def _stay_apart(self, left: int, right: int, until: float = inf) -> bool:
        """Return True if no merge before rank ``until`` crosses the boundary between two tokens.

        Undoes their merges in reverse order to check every pair that was adjacent at the boundary.
        Merges of equal rank are applied left to right.
        """
        left_limit = right_limit = until
        while True:
            rank = self._ranks.get((left, right), inf)
            if rank < left_limit and rank <= right_limit:
                return False
            left_rank, _, left_part = self._origins[left]
            right_rank, right_part, _ = self._origins[right]
            if left_rank > right_rank:
                left, left_limit = left_part, left_rank
            elif right_rank >= 0:
                right, right_limit = right_part, right_rank
            else:
                return True


class _MemoCache(dict):
    """A dict that memoizes a function, so that cache hits are plain dict lookups."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        self[key] = value = self._compute(key)
        return value


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, _UNSUPPORTED_OPTIONS),
        *(
            t[name]
            for t in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (model["type"], pre_tokenizer.get("type")) == (
        "BPE",
        "ByteLevel",
    ) and not any(unsupported)
