"""Test that operators returning full rows shuffle each text at most once, using synthetic data."""

import pytest

from fleetkeeper.llm.mixing import mix_sources
from fleetkeeper.llm.runtime import checkpoint_table
from fleetkeeper.llm.simhash import drop_near_duplicates
from tests.llm.support import broadcasts_up_to, create_df, prose, count_shuffled_texts

NUM_DOCUMENTS = 1000
# Broadcast threshold that fits a table of a few keys, but not one with a key per document.
FEW_KEYS_BYTES = 4000


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(n, prose(20, n), f"s{n % 2}") for n in range(NUM_DOCUMENTS)]
    return checkpoint_table(
        create_df(spark, rows, "doc_id long, text string, source string"), "corpus"
    )


def test_dropping_near_duplicates_shuffles_texts_once(spark, corpus):
    with broadcasts_up_to(spark, FEW_KEYS_BYTES):
        assert count_shuffled_texts(drop_near_duplicates(corpus)) == NUM_DOCUMENTS


def test_mixing_shuffles_texts_once(spark, corpus):
    with broadcasts_up_to(spark, FEW_KEYS_BYTES):
        assert (
            count_shuffled_texts(mix_sources(corpus, [1]).documents()) == NUM_DOCUMENTS
        )


def test_mixing_aggregates_duplicate_rows_before_shuffle(spark, corpus):
    duplicates_df = (
        corpus.filter("doc_id = 0")
        .selectExpr("*", "explode(sequence(1, 500))")
        .drop("col")
    )
    with broadcasts_up_to(spark, FEW_KEYS_BYTES):
        mixed_df = mix_sources(
            checkpoint_table(corpus.union(duplicates_df), "corpus"), [1]
        ).documents()
        assert count_shuffled_texts(mixed_df) <= NUM_DOCUMENTS + 2
        assert mixed_df.filter("doc_id = 0").count() == 501
