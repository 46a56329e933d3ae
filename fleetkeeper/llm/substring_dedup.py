"""Substring deduplication by recompression: removes long passages found in an earlier document.

1. Recompression assigns each sliding window of words an anchor, a high-level symbol shared by
   identical windows. Consecutive windows with the same anchor form a *window range* (stored as
   ``stretches``). Matching shuffles only these ranges.
2. Ranges whose anchor occurs in multiple documents are duplicate candidates. The rest are dropped.
3. A range with the same symbol sequence as a range in an earlier document is confirmed as a whole.
   This resolves the interior of every long duplicate passage, however often it is copied.
4. If an anchor occurs in differing ranges, such as at the boundaries of a duplicate passage, the
   first document with each variant has its symbol sequences compared window by window.

Symbol sequences are considered equal if both their 54-bit anchor hashes and their 64-bit signatures
match. Every step is a min with partial aggregation and a join that Spark can split, so no task
collects all occurrences of a passage, and no candidate pairs are generated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkeeper.llm.arrays import (
    Words,
    hash_combine,
    is_space,
    list_lengths,
    counts_to_indices,
    counts_to_offsets,
)
from fleetkeeper.llm.corpus import document_key, other_columns, text_or_empty
from fleetkeeper.llm.recompression import parse_windows
from fleetkeeper.llm.runtime import checkpoint_table, prepare_workers
from fleetkeeper.operators.frames import lookup

_KEY_SCHEMA = "doc_id long, text_hash long"
_SYMBOL_COLUMNS = ["anchor", "signature"]
_WINDOWS_SCHEMA = f"{_KEY_SCHEMA}, first int, windows int, anchor long, signature long"
_DEDUP_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)

Batches = Iterator[pa.RecordBatch]


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Windows are matched against the original input, and repeats within one document are kept.
    Removed words and their trailing whitespace are deleted from ``text``, which is otherwise
    unchanged. Adds ``n_words`` (the original word count), ``n_removed``, and ``removed`` (the
    ``[start, end)`` ranges of removed word indices). Input columns with these names are replaced.

    Every input row is returned. Null, empty and short texts are unchanged. Rows with the same id
    are not deduplicated against each other, and rows with a null id are excluded from matching.
    Empty input gives empty output. Task memory is proportional to the longest text.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    prepare_workers(documents.sparkSession)
    texts_df = documents.select(
        document_key().alias("key"),
        F.col("text").cast("string"),
        F.struct(*other_columns(documents, _DEDUP_RESULT_TYPE.names)).alias("row"),
    )

    @F.arrow_udf(
        "text string, n_words long, n_removed long, removed array<struct<start:int,end:int>>"
    )
    def remove_passages(texts: pa.Array, window_ranges: pa.Array) -> pa.Array:
        word_counts = Words(texts).counts().tolist()
        rows = zip(
            texts.cast(pa.binary()).to_pylist(), word_counts, window_ranges.to_pylist()
        )
        return pa.array(
            [_remove_spans(*row, window) for row in rows], _DEDUP_RESULT_TYPE
        )

    duplicates_df = _find_repeated_windows(
        texts_df.select("key", text_or_empty().alias("text")), window
    )
    annotated_df = lookup(
        texts_df,
        checkpoint_table(_group_by_document(duplicates_df), "repeats"),
        ["key"],
    )
    return annotated_df.select(
        "row.*", F.inline(F.array(remove_passages("text", "stretches")))
    )


def _find_repeated_windows(texts_df: DataFrame, window: int) -> DataFrame:
    """Find window ranges (start ``first``, length ``windows``) that occur in earlier documents."""
    texts_df = texts_df.filter("key.id IS NOT NULL")
    parsed_df = texts_df.mapInArrow(
        partial(_extract_window_ranges, window=window), _WINDOWS_SCHEMA
    )
    ranges_df = checkpoint_table(parsed_df, "stretches")
    shared_anchors_df = (
        ranges_df.groupBy("anchor")
        .agg(
            F.expr("min(doc_id) < max(doc_id) AS shared"),
            F.expr("min(signature) < max(signature) AS varied"),
        )
        .filter("shared")
        .drop("shared")
    )
    candidates_df = lookup(
        ranges_df, checkpoint_table(shared_anchors_df, "anchors"), ["anchor"], "inner"
    )
    flagged_ranges_df = checkpoint_table(
        _flag_repeated(checkpoint_table(candidates_df, "suspects")), "judged"
    )

    unresolved_df = checkpoint_table(
        _group_by_document(flagged_ranges_df.filter("varied AND NOT repeated")),
        "unsettled",
    )
    windows_df = lookup(texts_df, unresolved_df, ["key"], "inner").mapInArrow(
        partial(_expand_window_ranges, window=window), _WINDOWS_SCHEMA
    )
    flagged_windows_df = _flag_repeated(checkpoint_table(windows_df, "windows"))
    return (
        flagged_ranges_df.drop("varied")
        .unionByName(flagged_windows_df)
        .filter("repeated")
    )


def _flag_repeated(passages_df: DataFrame) -> DataFrame:
    first_occurrences_df = passages_df.groupBy(*_SYMBOL_COLUMNS).agg(
        F.min("doc_id").alias("owner")
    )
    joined_df = lookup(passages_df, first_occurrences_df, _SYMBOL_COLUMNS)
    return joined_df.withColumn("repeated", F.expr("owner < doc_id")).drop("owner")


def _group_by_document(passages_df: DataFrame) -> DataFrame:
    key = F.struct(F.col("doc_id").alias("id"), "text_hash").alias("key")
    window_ranges = F.collect_set(F.struct("first", "windows")).alias("stretches")
    return (
        passages_df.groupBy("doc_id", "text_hash")
        .agg(window_ranges)
        .select(key, "stretches")
    )


def _extract_window_ranges(batches: Batches, window: int) -> Batches:
    for batch in batches:
        words = Words(batch["text"])
        rows, starts = counts_to_indices(np.maximum(words.counts() - window + 1, 0))
        parsed = parse_windows(_hash_words(words), window)
        anchors, signatures = (values[words.first[rows] + starts] for values in parsed)
        offsets = np.flatnonzero((starts == 0) | (anchors != np.roll(anchors, 1)))
        window_counts = np.diff(offsets, append=len(rows))
        range_signatures = np.add.reduceat(
            hash_combine(signatures, counts_to_indices(window_counts)[1]), offsets
        )
        yield _build_passage_batch(
            batch,
            rows[offsets],
            starts[offsets],
            window_counts,
            anchors[offsets],
            range_signatures,
        )


def _expand_window_ranges(batches: Batches, window: int) -> Batches:
    """Reparse the listed ranges into single windows. Their symbols need no outside context."""
    for batch in batches:
        words, (rows, _) = Words(batch["text"]), counts_to_indices(
            list_lengths(batch["stretches"])
        )
        starts, window_counts = map(np.asarray, batch["stretches"].flatten().flatten())
        range_idx, offsets = counts_to_indices(window_counts + window - 1)
        parsed = parse_windows(
            _hash_words(words)[(words.first[rows] + starts)[range_idx] + offsets],
            window,
        )
        range_idx, offsets = counts_to_indices(window_counts)
        symbols = (
            values[counts_to_offsets(window_counts + window - 1)[range_idx] + offsets]
            for values in parsed
        )
        yield _build_passage_batch(
            batch,
            rows[range_idx],
            starts[range_idx] + offsets,
            np.ones_like(offsets),
            *symbols,
        )


def _hash_words(words: Words) -> np.ndarray:
    """Hash each word with its length, to distinguish words that differ only by trailing NULs."""
    return hash_combine(words.hashes(), words.lengths())


def _build_passage_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
    *symbols,
) -> pa.RecordBatch:
    """Build a record batch of window ranges, each with its document key, anchor and signature."""
    range_columns = starts.astype(np.int32), window_counts.astype(np.int32)
    columns = [
        *batch["key"].take(rows).flatten(),
        *range_columns,
        *(s.view(np.int64) for s in symbols),
    ]
    return pa.record_batch(
        columns, ["doc_id", "text_hash", "first", "windows", *_SYMBOL_COLUMNS]
    )


def _remove_spans(
    text: bytes | None, n_words: int, window_ranges: list[dict] | None, window: int
) -> tuple:
    if not window_ranges:
        return text, n_words, 0, []
    removed_spans: list[tuple[int, int]] = []
    for start, window_count in sorted(
        (r["first"], r["windows"]) for r in window_ranges
    ):
        end = start + window_count + window - 1
        if removed_spans and start <= removed_spans[-1][1]:
            start, end = removed_spans[-1][0], max(end, removed_spans.pop()[1])
        removed_spans.append((start, end))
    in_word = ~is_space(np.frombuffer(b" " + text, np.uint8))
    word_offsets = np.append(np.flatnonzero(in_word[1:] & ~in_word[:-1]), len(text))
    boundaries = [0, *word_offsets[np.ravel(removed_spans)].tolist(), len(text)]
    deduplicated_text = b"".join(
        text[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        deduplicated_text,
        n_words,
        sum(end - start for start, end in removed_spans),
        removed_spans,
    )
