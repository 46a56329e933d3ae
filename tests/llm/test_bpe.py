"""Test that tree-reduction BPE matches tiktoken and decodes to the original text."""

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetkeeper.llm import bpe, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    prose,
    sha256,
    add_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return queries.read_default_vocabulary()


@pytest.fixture(scope="module")
def codecs(ranks):
    return bpe.Codec(ranks), build_tiktoken_encoding(ranks)


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.text("ab s't1.\n\t\x00\x1c\x1f\x85\xa0 é中😀", max_size=60), max_size=4)
)
def test_encoding_matches_tiktoken_and_round_trips(codecs, texts):
    codec, reference = codecs
    ids = codec.encode_all(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert codec.decode_all(ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=30),
    st.text("ab", min_size=1, max_size=120),
    st.sampled_from([1, 2, 8]),
)
def test_tree_reduction_matches_tiktoken_for_any_vocabulary(merges, text, leaf_bytes):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(merges, 256)
    }
    actual = bpe.Codec(ranks, leaf_bytes).encode_all(pa.array([text]))
    assert actual.to_pylist() == [build_tiktoken_encoding(ranks).encode_ordinary(text)]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text("ab", min_size=2, max_size=4), unique=True, min_size=4, max_size=20
    ),
    st.lists(st.text("ab", max_size=40), min_size=5, max_size=30),
    st.sampled_from([3, 64]),
)
def test_batched_texts_are_encoded_independently(merges, texts, leaf_bytes):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(merges, 256)
    }
    actual = bpe.Codec(ranks, leaf_bytes).encode_all(pa.array(texts))
    assert actual.to_pylist() == list(
        map(build_tiktoken_encoding(ranks).encode_ordinary, texts)
    )


def test_unicode_pretokenization_matches_tiktoken(codecs):
    codec, reference = codecs
    # The trailing contraction distinguishes letters, numbers and whitespace from other characters.
    texts = [f"a{chr(code)}'s" for code in (*range(0xD800), *range(0xE000, 0x40000))]
    ids = codec.encode_all(pa.array(texts)).to_pylist()
    assert not [
        text
        for text, actual in zip(texts, ids)
        if actual != reference.encode_ordinary(text)
    ]


def test_long_repeated_character_run_merges_left_to_right():
    codec = bpe.Codec(BYTE_RANKS | {b"aa": 256, b"aaaa": 257})
    ids = codec.encode_all(pa.array(["a" * 400_003]))
    assert ids.to_pylist() == [[257] * 100_000 + [256, ord("a")]]
    assert codec.decode_all(ids).to_pylist() == [b"a" * 400_003]


def test_reencodes_words_after_cache_eviction(ranks, codecs, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_WORDS", 50)
    monkeypatch.setattr(bpe, "_PIECES_AT_ONCE", 40)
    codec, text = bpe.Codec(ranks), prose(300, seed=2)
    for _ in range(2):
        assert codec.encode_all(pa.array([text])).to_pylist() == [
            codecs[1].encode_ordinary(text)
        ]


def test_edge_case_and_long_texts_round_trip(spark, ranks, codecs):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        prose(40_000, seed=1),
        "ab" * 9001,
        " " * 5001 + "x",
    ]
    input_df = add_conflicting_columns(
        documents(spark, [(None, text) for text in texts * 2]), "IDS", "decoded"
    )
    for result in (
        bpe.round_trip(input_df, ranks),
        bpe.decode(bpe.encode(input_df, ranks), ranks),
    ):
        assert result.columns == ["doc_id", "text", "ids", "decoded"]
        actual = result.collect()
        assert len(actual) == 2 * len(texts)
        assert all(
            row.ids == codecs[1].encode_ordinary(row.text or "") for row in actual
        )
        assert all(row.decoded == (row.text or "").encode() for row in actual)
    assert bpe.round_trip(input_df.limit(0), ranks).count() == 0


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[104, 105], None, [104, None], [256], [-7], [10**6]]
    actual = bpe.decode(
        create_df(spark, zip(id_lists), "ids array<int>").coalesce(1), BYTE_RANKS
    ).collect()
    assert [row.decoded for row in actual] == [b"hi", b"", None, None, None, None]
    assert bpe.decode(create_df(spark, [], "ids array<int>"), BYTE_RANKS).count() == 0


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(documents(spark, []), {b"a": 0})


def test_round_trip_query_hashes_match_tiktoken(spark, sample_dir, codecs):
    expected = {
        row.doc_id: (len(ids), sha256(",".join(map(str, ids))), sha256(row.text))
        for row in queries.read_table(spark, sample_dir, "documents").collect()
        for ids in [codecs[1].encode_ordinary(row.text)]
    }
    actual = queries.token_round_trip(spark, sample_dir).collect()
    assert {row.doc_id: row[1:] for row in actual} == expected
