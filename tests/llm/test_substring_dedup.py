"""Test that recompression finds exactly the windows that also occur in earlier documents."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetkeeper.llm import queries
from fleetkeeper.llm.arrays import hash_combine
from fleetkeeper.llm.recompression import parse_windows
from fleetkeeper.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    run_sql,
    add_conflicting_columns,
    split_words,
)
from tests.support import to_multiset

# A small alphabet with runs and short periods is the worst case for consistent parsing.
PERIODIC_SEQUENCES = st.lists(
    st.tuples(st.lists(st.integers(0, 4), min_size=1, max_size=6), st.integers(1, 5)),
    max_size=12,
).map(
    lambda segments: [
        symbol for pattern, repeats in segments for symbol in pattern * repeats
    ]
)


def parse_letter_windows(symbols, window):
    return list(
        zip(*parse_windows(hash_combine(np.array(symbols, np.uint64), 1), window))
    )


def brute_force_deduplicate(rows, window):
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_by_window.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window + 1 if doc_id is not None else 0)
        duplicate_starts = [
            start
            for start in starts
            if first_doc_by_window[tuple(words[start : start + window])] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), remaining_words


def assert_matches_brute_force(spark, rows, window):
    results = remove_repeated_passages(documents(spark, rows), window).collect()
    assert to_multiset(
        (r.doc_id, r.n_words, r.n_removed, tuple(split_words(r.text))) for r in results
    ) == to_multiset(brute_force_deduplicate(rows, window))


@settings(max_examples=500, deadline=None, database=None)
@given(
    PERIODIC_SEQUENCES,
    PERIODIC_SEQUENCES,
    PERIODIC_SEQUENCES,
    st.sampled_from([1, 4, 9, 20, 50]),
)
def test_anchor_and_signature_depend_only_on_window_contents(
    prefix, passage, suffix, window
):
    num_windows = max(len(passage) - window + 1, 0)
    parsed_in_context = parse_letter_windows(prefix + passage + suffix, window)[
        len(prefix) :
    ]
    assert (
        parsed_in_context[:num_windows]
        == parse_letter_windows(passage, window)[:num_windows]
    )


@settings(max_examples=500, deadline=None, database=None)
@given(PERIODIC_SEQUENCES, st.sampled_from([1, 4, 9, 20, 50]))
def test_signatures_match_iff_windows_are_equal(symbols, window):
    ngrams = [tuple(symbols[i : i + window]) for i in range(len(symbols) - window + 1)]
    signatures = [signature for _, signature in parse_letter_windows(symbols, window)][
        : len(ngrams)
    ]
    assert len(set(ngrams)) == len(set(signatures)) == len(set(zip(ngrams, signatures)))


def test_anchors_are_sparse_and_mostly_unique():
    word_hashes = hash_combine(
        np.random.default_rng(0).integers(0, 1000, 50_000, np.uint64), 1
    )
    anchors = parse_windows(word_hashes, 50).anchors[:-49]
    num_runs = 1 + np.count_nonzero(np.diff(anchors))
    assert num_runs < len(word_hashes) / 12
    assert len(np.unique(anchors)) > 0.99 * num_runs


@pytest.mark.parametrize(("window", "letters"), [(50, 500), (50, 2), (7, 3)])
def test_spliced_documents_match_brute_force(spark, window, letters):
    rng = random.Random(window + letters)
    tokenized_docs = [
        [f"w{rng.randrange(letters)}" for _ in range(300)],
        ["w0"] * 200,
        ["w0", "w1"] * 90,
    ]
    for _ in range(150):
        words = []
        for source in rng.choices(tokenized_docs, k=3):
            start = rng.randrange(len(source))
            words += source[start : start + window + rng.choice([-1, 0, 1, 40])]
            words += [f"w{rng.randrange(letters)}" for _ in range(rng.randrange(4))]
        tokenized_docs.append(words)
    doc_ids = rng.sample(range(-50, 1000), len(tokenized_docs))
    texts = [rng.choice([" ", "\n", " \t"]).join(words) for words in tokenized_docs]
    assert_matches_brute_force(spark, list(zip(doc_ids, texts, strict=True)), window)


def test_handles_edge_case_long_and_duplicate_rows(spark):
    passage = prose(60, seed=1)
    long_text = prose(60_000, seed=2)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, passage),
        (20, passage),
        (20, passage),
        (20, "x " + passage),
    ]
    rows += [
        (21, passage),
        (21, passage),
        (21, f"y y {passage} z"),
        (30, long_text),
        (31, f"a {long_text} b"),
    ]
    rows += [(40, passage.replace(".", ".\0"))]
    assert_matches_brute_force(spark, rows, 50)


def test_preserves_remaining_text_and_other_columns(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, " é\n\nx a\tb c  y\n"), (3, None)])
    input_df = add_conflicting_columns(docs_df, "key", "row", "stretches", "N_WORDS")
    results = remove_repeated_passages(input_df, window=3).orderBy("doc_id").collect()
    assert [row.text for row in results] == ["a b c", " é\n\nx y\n", None]
    assert (results[1].removed, results[1].n_words, results[1].key) == (
        [(2, 5)],
        6,
        "key",
    )
    assert remove_repeated_passages(docs_df.limit(0)).count() == 0


def test_repeated_passages_query_matches_reference_sql(spark, larger_sample_dir):
    docs_df = queries.read_table(spark, larger_sample_dir, "documents")
    columns, expected = run_sql(
        queries.read_sql_file("repeated_passages"), documents=docs_df
    )
    assert any(row[2] for row in expected)
    assert to_multiset(
        queries.repeated_passages(spark, larger_sample_dir), *columns
    ) == to_multiset(expected)
