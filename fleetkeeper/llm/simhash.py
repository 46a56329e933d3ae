"""Near-duplicate detection using the Hamming distance between SimHash fingerprints.

Fingerprints are deduplicated before comparison, so any number of exact copies counts as a single
point. :mod:`fleetkeeper.llm.vantage` finds all matches among the distinct fingerprints.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetkeeper.llm.arrays import Words
from fleetkeeper.llm.components import connected_components
from fleetkeeper.llm.corpus import document_key, key_documents, text_or_empty
from fleetkeeper.llm.runtime import checkpoint_table, prepare_workers
from fleetkeeper.llm.vantage import HammingJoin
from fleetkeeper.operators.frames import lookup

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 50_000


def find_near_duplicate_groups(
    documents: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, a signed ``fingerprint`` and ``component_id`` for each input row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Shingles of ``shingle_size``
    words are taken from the full text, with ASCII letters lowercased. A shorter text forms a single
    shingle. Very long texts are not truncated and take linear time and memory.

    Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. Null ids sort last, so ``component_id`` is null only if every id in the group is
    null. Empty input gives empty output, and other columns are ignored.
    """
    clustered_df = _with_canonical_keys(documents, shingle_size, max_distance)
    return clustered_df.selectExpr(
        "key.id AS doc_id", "fingerprint", "leader.id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the full row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    Ties between duplicate or null ids are broken by text hash. One copy of a duplicate row is kept.
    """
    clustered_df = _with_canonical_keys(documents, shingle_size, max_distance)
    canonical_keys_df = clustered_df.filter("key = leader").select("key").distinct()
    return (
        key_documents(documents)
        .dropDuplicates(["key"])
        .join(canonical_keys_df, "key")
        .select("row.*")
    )


def fingerprint(text: Column, shingle_size: int) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the text's XXH64 shingle hashes."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        data = words.data.tobytes().lower()
        fingerprint_bits = np.zeros((len(texts), 64), bool)
        for row, (start, end) in enumerate(zip(words.first, words.first[1:])):
            if start < end:
                fingerprint_bits[row] = _majority_bits(
                    data, words.starts[start : end + 1], shingle_size
                )
        return pa.array(np.packbits(fingerprint_bits).view(np.int64))

    return simhash(text)


def _majority_bits(
    data: bytes, word_offsets: np.ndarray, shingle_size: int
) -> np.ndarray:
    width = min(shingle_size, len(word_offsets) - 1)
    starts = word_offsets[:-width]
    ends = word_offsets[width:] - 1
    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        shingles = [
            data[start:end]
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return 2 * bit_counts > len(starts)


def _with_canonical_keys(
    documents: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader``, the canonical key of its group."""
    if shingle_size < 1 or not 0 <= max_distance <= 64:
        raise ValueError(
            "a shingle has at least one word, and a distance is from 0 to 64 bits"
        )
    prepare_workers(documents.sparkSession)
    fingerprint_col = fingerprint(text_or_empty(), shingle_size).alias("fingerprint")
    fingerprints_df = checkpoint_table(
        documents.select(document_key().alias("key"), fingerprint_col), "fingerprints"
    )
    sort_key = F.struct(F.isnull("key.id").alias("unnamed"), "key")
    points_df = checkpoint_table(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "points",
    )
    components_df = connected_components(
        HammingJoin(max_distance).spanning_links(points_df)
    )
    members_df = lookup(points_df, components_df, {"fingerprint": "node"}).withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    canonical_keys_df = members_df.groupBy("root").agg(
        F.min("first")["key"].alias("leader")
    )
    canonical_lookup_df = lookup(members_df, canonical_keys_df, ["root"]).select(
        "fingerprint", "leader"
    )
    return lookup(fingerprints_df, canonical_lookup_df, ["fingerprint"])
