"""Test that sharding produces an optimal contiguous partition without splitting groups."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetkeeper.llm import queries, sharding
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    get_executed_plan,
    sha256,
    add_conflicting_columns,
)
from tests.support import to_multiset


def min_max_shard_size(sizes, num_shards):
    prefix_sums = [0, *accumulate(sizes)]

    @cache
    def min_max_size(num_groups, remaining_shards):
        if remaining_shards == 1:
            return prefix_sums[num_groups]
        return min(
            max(
                min_max_size(split, remaining_shards - 1),
                prefix_sums[num_groups] - prefix_sums[split],
            )
            for split in range(num_groups + 1)
        )

    return min_max_size(len(sizes), num_shards)


def assert_gapless(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(slots_by_shard) == list(range(len(slots_by_shard)))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    ("sizes", "shards"),
    [
        ([int(random.Random(n).paretovariate(1.2) * 50) for n in range(400)], 7),
        ([random.Random(n).randint(1, 999) for n in range(300)], 5),
        ([5] * 41, 40),
        ([1] * 30 + [10**9] + [1] * 30, 7),
        ([7, 8], 5),
    ],
)
def test_minimises_largest_shard_size(spark, monkeypatch, sizes, shards):
    # Use a very coarse histogram to force multiple refinement passes.
    monkeypatch.setattr(sharding, "_CELLS_BESIDE_CUT", 1)
    monkeypatch.setattr(sharding, "_SPLIT_BITS", 2 if max(sizes) < 10**9 else 8)
    input_df = create_df(spark, enumerate(sizes), "id int, bytes long")
    results = sharding.assign_shards(
        input_df, shards, F.col("bytes"), F.col("id"), ["id"]
    ).collect()
    shard_sizes = Counter()
    for row in results:
        shard_sizes[row.shard] += row.size
    assert max(shard_sizes.values()) == min_max_shard_size(sizes, shards)
    assert len(shard_sizes) == min(shards, len(sizes))
    assert [row.id for row in sorted(results, key=lambda r: (r.shard, r.slot))] == [
        *range(len(sizes))
    ]
    if 10**9 in sizes:
        assert sorted(shard_sizes.values()) == [10] * 6 + [10**9]


def test_preserves_edge_case_rows_and_colocates_duplicate_texts(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (50, "é" * 200_000),
    ]
    rows += [
        (100 + n, "a third of all rows" if n % 3 == 0 else f"text {n}")
        for n in range(300)
    ]
    input_df = add_conflicting_columns(
        documents(spark, rows), "Shard", "slot", "row", "group", "position"
    )
    sharded_df = sharding.shard_documents(input_df, 6)
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "row",
        "group",
        "position",
        "size",
        "shard",
        "slot",
    ]
    results = sharded_df.collect()
    assert to_multiset(row[:2] for row in results) == to_multiset(rows)
    assert all(row.size == len((row.text or "").encode()) + 16 for row in results)
    assert len({(row.text, row.shard) for row in results}) == len(
        {text for _, text in rows}
    )
    assert_gapless(results)
    assert "Python" not in get_executed_plan(sharded_df)


def test_empty_input_produces_no_rows_or_shards(spark, tmp_path):
    sharded_df = sharding.shard_documents(documents(spark, []), 3)
    sharding.write_shards(sharded_df, str(tmp_path / "out"))
    assert sharded_df.count() == 0 and not list((tmp_path / "out").glob("shard=*"))


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    docs_df = documents(spark, [(n, f"text {n}") for n in range(100)])
    sharding.write_shards(sharding.shard_documents(docs_df, 4), str(tmp_path / "out"))
    for shard in range(4):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(25))


def test_sample_is_optimally_balanced_across_forty_shards(spark, larger_sample_dir):
    texts = dict(
        r[:2]
        for r in queries.read_table(spark, larger_sample_dir, "documents").collect()
    )
    results = queries.document_shards(spark, larger_sample_dir).collect()
    assert to_multiset((r.doc_id, r.text_crc32) for r in results) == to_multiset(
        (doc_id, zlib.crc32(text.encode())) for doc_id, text in texts.items()
    )
    assert {row.shard for row in results} == set(range(40))
    assert_gapless(results)
    group_sizes, shard_sizes = Counter(), Counter()
    for row in results:
        group_sizes[sha256(texts[row.doc_id])] += len(texts[row.doc_id].encode()) + 16
        shard_sizes[row.shard] += row.size
    prefix_sums = np.cumsum(
        [0, *(group_sizes[digest] for digest in sorted(group_sizes))]
    )
    min_max_sizes = prefix_sums
    range_sums = prefix_sums[:, None] - prefix_sums
    for _ in range(39):
        min_max_sizes = np.where(
            range_sums >= 0, np.maximum(range_sums, min_max_sizes), prefix_sums[-1]
        ).min(axis=1)
    assert max(shard_sizes.values()) == min_max_sizes[-1]
