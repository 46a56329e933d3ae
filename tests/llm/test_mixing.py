"""Test source mixing against a sequential weighted fair queueing reference."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fleetkeeper.llm import queries
from fleetkeeper.llm.mixing import mix_sources
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    get_executed_plan,
    add_conflicting_columns,
    split_words,
)
from tests.support import to_multiset

SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes, weights, budget, max_epochs):
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        budget_per_weight = Fraction(budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if budget_per_weight * weights[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped
    return capped


def corpus(num_docs=400):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "B", "a", "é", "😀", "￿", None], [9, 1, 3, 3, 3, 3, 3], k=num_docs
    )
    return [(n, "w " * rng.randint(1, 30), source) for n, source in enumerate(sources)]


def test_redistributes_excess_budget_and_meets_targets(spark):
    rows = (
        corpus()
        + [(500 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
        + [(600, "", "z")]
    )
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = reference_targets(sizes, weights, 1.5 * sizes.total(), 2)

    report_df = queries.plan_default_mix(create_df(spark, rows, SCHEMA)).report()
    assert "Python" not in get_executed_plan(report_df)
    report_by_id = {row.doc_id: row for row in report_df.collect()}
    sampled_words = Counter()
    for doc_id, text, source in rows:
        row = report_by_id[doc_id]
        assert (row.size, row.source_size) == (len(split_words(text)), sizes[source])
        assert row.target == pytest.approx(float(targets[source]))
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[source] += row.taken
    assert all(abs(sampled_words[source] - targets[source]) <= 30 for source in sizes)
    assert 0 <= 1.5 * sizes.total() - sampled_words.total() < 30
    reordered_report_df = queries.plan_default_mix(
        create_df(spark, rows[::-1], SCHEMA).repartition(5)
    ).report()
    assert to_multiset(reordered_report_df) == to_multiset(report_by_id.values())


def test_document_sampling_matches_sequential_queue(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    shuffled_rows = (
        queries.plan_default_mix(docs_df)
        .queue.filter("epoch = 0")
        .orderBy("place")
        .collect()
    )
    queues = {}
    word_counts = {row.doc_id: len(split_words(row.text)) for row in docs_df.collect()}
    for row in shuffled_rows:
        queues.setdefault(row.key.source, []).append(row.doc_id)
    sizes = {
        source: sum(map(word_counts.get, doc_ids)) for source, doc_ids in queues.items()
    }
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted(queues))
    }
    budget = 1.5 * sum(sizes.values())
    targets = reference_targets(sizes, weights, budget, 2)
    pending = {s: queues[s] * 2 for s in sorted(queues)}
    sampled_by_source = Counter()
    sampled_by_doc = Counter()
    while head_sizes := {
        source: word_counts[doc_ids[0]]
        for source, doc_ids in pending.items()
        if doc_ids
    }:
        source = min(
            head_sizes,
            key=lambda s: Fraction(sampled_by_source[s] + head_sizes[s]) / targets[s],
        )
        if sampled_by_source.total() + head_sizes[source] > budget:
            break
        sampled_by_source[source] += head_sizes[source]
        sampled_by_doc[pending[source].pop(0)] += head_sizes[source]
    result_df = queries.source_mix(spark, sample_dir)
    assert to_multiset(result_df, "doc_id", "taken") == to_multiset(
        (doc_id, sampled_by_doc[doc_id]) for doc_id in word_counts
    )


def test_stream_is_ordered_by_virtual_finish_time(spark):
    mix = mix_sources(
        create_df(spark, corpus(), SCHEMA), {"hot": 3, None: 1}, budget_share=0.3
    )
    sampled_words = Counter()
    offset = 0
    finish_times = []
    for row in mix.documents().orderBy("offset").collect():
        assert row.offset == offset
        offset += len(split_words(row.text))
        sampled_words[row.source] += len(split_words(row.text))
        finish_times.append(Fraction(sampled_words[row.source], 3 if row.source else 1))
    assert set(sampled_words) == {"hot", None}
    assert finish_times == sorted(finish_times)


def test_handles_duplicates_null_ids_long_texts_and_conflicting_columns(spark):
    rows = [(1, "a b", "s")] * 3 + [
        (1, "other", "s"),
        (None, None, "s"),
        (None, "w " * 99_999, "t"),
    ]
    input_df = add_conflicting_columns(
        create_df(spark, rows, SCHEMA), "key", "row", "size", "EPOCH"
    )
    mix = mix_sources(input_df, [1], budget_share=9, max_epochs=2)
    expected_sizes = [(doc_id, 2 * len(split_words(text))) for doc_id, text, _ in rows]
    assert to_multiset(mix.report(), "doc_id", "taken") == to_multiset(expected_sizes)
    mixed_df = mix.documents().filter(F.col("key") == "key")
    assert to_multiset(mixed_df, "doc_id", "text", "source") == to_multiset(rows * 2)


def test_empty_input_returns_empty_mix(spark):
    mix = queries.plan_default_mix(create_df(spark, [], SCHEMA))
    assert mix.report().count() == mix.documents().count() == 0
