"""Test tiled BM25 search against brute-force scoring of every item-document pair."""

import math
import re
from collections import Counter

import pytest

from fleetkeeper.llm import queries
from fleetkeeper.llm.lexical_search import (
    IMPACT_SCALE,
    TERM_PATTERN,
    Bm25,
    Tiling,
    max_exact_width,
    search,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    prose,
    run_sql,
    add_conflicting_columns,
)
from tests.support import to_multiset


def create_items_df(spark, rows):
    return create_df(spark, rows, "item_id long, text string")


def extract_terms(text):
    return [term.encode().lower() for term in re.findall(TERM_PATTERN, text or "")]


def brute_force_search(docs, items, k):
    doc_term_freqs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    num_docs = len(doc_term_freqs)
    total_length = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)

    def compute_score(query_terms, term_freqs):
        length_factor = 100 - 90 + 90 * term_freqs.total() * num_docs // total_length
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (
                10**9
                * term_freqs[term]
                // (1000 * term_freqs[term] + 8 * length_factor)
            )
            for term in query_terms
        )

    for item_id in {item_id for item_id, _ in items}:
        query_terms = {
            term
            for row_id, text in items
            if row_id == item_id
            for term in extract_terms(text)
        }
        hits = [
            (doc_id, score)
            for doc_id, term_freqs in doc_term_freqs
            if (score := compute_score(query_terms, term_freqs))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        yield from ((item_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1))


def test_benchmark_query_matches_reference_sql(spark, larger_sample_dir):
    table_names = "documents", "benchmark"
    tables = {
        name: queries.read_table(spark, larger_sample_dir, name) for name in table_names
    }
    columns, expected = run_sql(queries.read_sql_file("benchmark_matches"), **tables)
    result_df = queries.benchmark_matches(spark, larger_sample_dir)
    assert (result_df.columns, to_multiset(result_df)) == (
        columns,
        to_multiset(expected),
    )
    assert len(expected) == queries.HITS_PER_ITEM * tables["benchmark"].count()


@pytest.mark.parametrize(
    "tiling", [Tiling(), Tiling(items=2, terms=7, documents=5, block_terms=60)]
)
def test_edge_cases_and_ties_match_brute_force_across_tilings(spark, tiling):
    docs = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "äö ÄÖ i̇ snake_case 3.14", prose(50_000, 0), "?!"]
        ),
        *[(1000 - i, "One tie") for i in range(40)],
        *[
            (None, "rare word"),
            (2**62, "rare word"),
            (-5, "rare word"),
            (-5, "rare word"),
        ],
        *[(100 + seed, prose(30 + seed, seed)) for seed in range(30)],
    ]
    items = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "tie TIE tie", "case 14 ÄÖ", "nowhere", prose(2000, 1)]
        ),
        *[(None, "rare"), (50, "rare"), (50, "rare"), (50, "words")],
        *[(100 + seed, prose(12, seed)) for seed in range(5)],
    ]
    conflicting_columns = "score", "rank", "term", "item", "count", "position", "block"
    tables = (
        add_conflicting_columns(df, *conflicting_columns)
        for df in (documents(spark, docs), create_items_df(spark, items))
    )
    assert to_multiset(search(*tables, 4, tiling=tiling)) == to_multiset(
        brute_force_search(docs, items, 4)
    )


def test_very_common_term_scores_zero(spark):
    docs_df = documents(
        spark, [(0, "common rare"), *[(n, "common") for n in range(1, 2000)]]
    )
    hits_df = search(
        docs_df, create_items_df(spark, [(1, "common"), (2, "common rare")])
    )
    assert to_multiset(hits_df, "item_id", "rank", "doc_id") == to_multiset([(2, 1, 0)])


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a"), (2, None)], [])]
)
def test_empty_input_returns_no_hits(spark, docs, items):
    hits_df = search(documents(spark, docs), create_items_df(spark, items))
    assert (hits_df.columns, hits_df.count()) == (
        ["item_id", "rank", "doc_id", "score"],
        0,
    )


def test_tile_width_is_capped_for_exact_sums():
    max_weight = Bm25().weight(holders=0, documents=2**62)
    width = max_exact_width(max_weight, widest=10**9)
    assert (
        width * max_weight * IMPACT_SCALE
        < 2**53
        <= (width + 1) * max_weight * IMPACT_SCALE
    )
    assert max_exact_width(max_weight, Tiling().terms) == Tiling().terms


def test_length_factor_is_exact_beyond_64_bits():
    assert Bm25().length_factor(10**7, documents=10**12, total_length=10**15) == 900_010
