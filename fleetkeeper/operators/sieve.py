"""Bloom filter prefiltering to avoid shuffling rows whose join key cannot match.

The filter is stored as a table of 64-bit words. Its size is bounded regardless of the key count,
so it can always be broadcast. It has false positives but no false negatives, so it is only used
to reduce the input to an exact operation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkeeper.functions.columns import quoted

# With ten million keys, the false positive rate is about 1 in 15.
WORDS = 1 << 20
# Spark automatically broadcasts key sets this small, so they need no prefilter.
FEW_KEYS = 100_000


class KeyPrefilter:
    """A Bloom filter over ``keys``. Filtered rows must have the same key column names and types."""

    def __init__(self, keys: DataFrame):
        key_hash = f"xxhash64({', '.join(map(quoted, keys.columns))})"
        index = f"pmod({key_hash}, {WORDS})"
        bitmask = " | ".join(
            f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))"
            for shift in (40, 46, 52)
        )
        words = keys.groupBy(F.expr(f"{index} AS _word")).agg(
            F.expr(f"bit_or({bitmask}) AS _bits")
        )
        self._words = F.broadcast(words)
        self._passes = F.expr(f"{index} = _word AND (({bitmask}) & ~_bits) = 0")

    def candidates(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._words, self._passes, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._words, self._passes, "left_anti")

    def blank_others(self, rows: DataFrame, column: str) -> DataFrame:
        """Return all rows, setting ``column`` to null in those that don't pass the filter."""
        joined = rows.join(self._words, self._passes, "left")
        candidate_value = F.when(F.col("_word").isNotNull(), F.col(column))
        return joined.withColumn(column, candidate_value).drop("_word", "_bits")


def semi_join_keys(rows: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Semi join with prefiltering to minimize the shuffle. ``keys`` should be cheap to count."""
    prefilter = _build_prefilter_if_useful(rows, keys, key)
    candidates = prefilter.candidates(rows) if prefilter else rows
    return candidates.join(keys.select(*key), list(key), "left_semi")


def anti_join_keys(rows: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Anti join counterpart of `semi_join_keys`. Nearly all retained rows bypass the shuffle."""
    prefilter = _build_prefilter_if_useful(rows, keys, key)
    candidates = prefilter.candidates(rows) if prefilter else rows
    unmatched = candidates.join(keys.select(*key), list(key), "left_anti")
    return unmatched.unionByName(prefilter.others(rows)) if prefilter else unmatched


def split_by_prefilter(
    rows: DataFrame, keys: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches, using null-safe equality."""
    if not key or not _can_prefilter(rows, keys, key):
        return rows, rows.limit(0)
    prefilter = KeyPrefilter(keys.select(*key))
    return prefilter.candidates(rows), prefilter.others(rows)


def _build_prefilter_if_useful(
    rows: DataFrame, keys: DataFrame, key: Sequence[str]
) -> KeyPrefilter | None:
    """Build a prefilter if the schemas allow it and the key count exceeds ``FEW_KEYS``."""
    should_prefilter = _can_prefilter(rows, keys, key) and keys.count() > FEW_KEYS
    return KeyPrefilter(keys.select(*key)) if should_prefilter else None


def _can_prefilter(rows: DataFrame, keys: DataFrame, key: Sequence[str]) -> bool:
    """Check that equal keys hash identically and the filter's column names don't conflict."""
    keys = keys.select(*key)
    hash_compatible = keys.dtypes == rows.select(*key).dtypes and "collate" not in str(
        keys.dtypes
    )
    conflicting_columns = {"_word", "_bits"} & {name.lower() for name in rows.columns}
    return hash_compatible and not conflicting_columns
