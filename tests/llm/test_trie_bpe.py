"""Test trie-based BPE against the tokenizers library and a pairwise merge reference."""

import hashlib
import random
import struct
import time
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetkeeper.llm import pretokens, queries, trie_bpe, word_trie
from fleetkeeper.llm.arrays import to_byte_buffer
from fleetkeeper.llm.pretokens import unpack_token_ids, find_word_starts
from fleetkeeper.llm.trie_bpe import TrieCodec
from fleetkeeper.llm.word_trie import MergeModel, TrieWalker, WordTrie
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    get_executed_plan,
    prose,
    sha256,
    add_conflicting_columns,
)
from tests.support import to_multiset

FRAGMENTS = [
    *"' \n\t\x1c\x85\xa0　.é中7½😀stmdS<|",
    "re",
    "ve",
    "ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(
    max_size=20
)


@pytest.fixture(scope="module")
def model():
    return MergeModel.read(queries.tokenizer_path(queries.MERGES_FILE))


@pytest.fixture(scope="module")
def codec(model):
    return TrieCodec(model)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.tokenizer_path(queries.MERGES_FILE))


def expected_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def encode_texts(codec, texts):
    return unpack_token_ids(codec.encode(pa.array(texts, pa.string()))).to_pylist()


def reference_bpe_merge(word, merges):
    ranks = {
        (left, right): (rank, merged_id)
        for rank, (left, right, merged_id) in enumerate(merges)
    }
    ids = list(word)
    while candidates := [
        (*ranks[pair], pos) for pos, pair in enumerate(pairwise(ids)) if pair in ranks
    ]:
        _, merged_id, pos = min(candidates)
        ids[pos : pos + 2] = [merged_id]
    return ids


def test_trie_has_one_node_per_distinct_prefix():
    words = {b"tea", b"team", b"te", b"ten", b"\0", b"\0\0", b"\xff", b"inn"}
    assert len(WordTrie(words)) == len(
        {w[: end + 1] for w in words for end in range(len(w))}
    )


@pytest.mark.parametrize("seed", range(30))
def test_trie_walk_matches_reference_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = [bytes([b]) for b in range(256)]
    mergeable_ids = [0, 1]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(
            mergeable_ids, [1 / len(tokens[id_]) ** 2 for id_ in mergeable_ids], k=2
        )
        if tokens[left] + tokens[right] not in tokens:
            merges.append((left, right, len(tokens)))
            mergeable_ids.append(len(tokens))
            tokens.append(tokens[left] + tokens[right])
    words = [
        bytes(word)
        for length in range(1, 10)
        for word in product((0, 1), repeat=length)
    ]
    encodings = dict(
        TrieWalker(MergeModel(tokens, merges, {})).encodings(WordTrie(words))
    )
    assert encodings == {word: reference_bpe_merge(word, merges) for word in words}


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(TEXTS, max_size=4))
def test_batch_encoding_matches_reference_tokenizer(codec, library, texts):
    assert encode_texts(codec, texts) == expected_ids(library, texts)


def test_character_classes_match_reference_pre_tokenizer(library):
    text = "".join(
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    )
    byte_offsets = np.cumsum([0, *(len(character.encode()) for character in text)])
    expected = [start for _, (start, _) in library.pre_tokenizer.pre_tokenize_str(text)]
    assert (
        find_word_starts(*to_byte_buffer(pa.array([text]))).tolist()
        == byte_offsets[expected].tolist()
    )


def test_encodes_very_long_words_in_linear_time(codec, library):
    random_word = "".join(random.Random(1).choices("etaoinshr", k=100_000))
    texts = ["a" * 200_001, " " * 100_000, "=" * 100_003, random_word]
    start_time = time.process_time()
    actual_ids = encode_texts(codec, texts)
    assert time.process_time() - start_time < 20
    assert actual_ids == expected_ids(library, texts)


def test_cache_eviction_does_not_change_encoding(model, library, monkeypatch):
    monkeypatch.setattr(pretokens, "_REMEMBERED_WORDS", 50)
    monkeypatch.setattr(word_trie, "_REMEMBERED_STEPS", 50)
    small_cache_codec = TrieCodec(model)
    for texts in ([prose(100, seed), "<|endoftext|>"] for seed in (1, 2, 1)):
        assert encode_texts(small_cache_codec, texts) == expected_ids(library, texts)


def test_rejects_incompatible_tokenizers():
    with pytest.raises(ValueError, match="plain byte-level"):
        MergeModel.read(queries.tokenizer_path("word_bpe_49k.json"))
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc", b"ab"]
    with pytest.raises(ValueError, match="from earlier ones"):
        MergeModel(tokens, [(257, 99, 256), (97, 98, 257)], {})


def test_round_trip_query_matches_reference_tokenizer(
    spark, larger_sample_dir, library
):
    rows = queries.read_table(spark, larger_sample_dir, "documents").collect()
    expected = [
        (
            row.doc_id,
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(library.decode(ids, skip_special_tokens=False)),
        )
        for row, ids in zip(rows, expected_ids(library, [row.text for row in rows]))
    ]
    result_df = queries.trie_round_trip(spark, larger_sample_dir)
    assert to_multiset(result_df) == to_multiset(expected)
    assert "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_preserves_edge_case_and_duplicate_rows(
    spark, model, library, packed
):
    texts = [*EDGE_CASE_TEXTS, "one", "a<|endoftext|> b", prose(60_000, 1)]
    input_df = add_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "IDS", "decoded"
    )
    decoded_rows = trie_bpe.decode(
        trie_bpe.encode(input_df, model, packed), model
    ).collect()
    assert decoded_rows == trie_bpe.round_trip(input_df, model, packed).collect()
    assert [row.decoded for row in decoded_rows] == [text or "" for text in texts]
    ids = [
        np.frombuffer(row.ids, "<u4").tolist() if packed else row.ids
        for row in decoded_rows
    ]
    assert ids == expected_ids(library, texts)
    assert (
        trie_bpe.decode(
            trie_bpe.encode(input_df.limit(0), model, packed), model
        ).count()
        == 0
    )


def test_handles_malformed_input(spark, model, library):
    truncated_emoji_ids = library.encode("a😀").ids[:-1]
    id_lists = [None, [], [64, None, 65], [64, 70_000, -1, 50_256], truncated_emoji_ids]
    decoded_df = trie_bpe.decode(
        create_df(spark, zip(id_lists), "ids array<long>"), model
    )
    expected = ["", "", "ab", "a<|endoftext|>", library.decode(truncated_emoji_ids)]
    assert [row.decoded for row in decoded_df.collect()] == expected
    # Synthetic input: one packed token ID with a trailing byte, and text that is invalid UTF-8.
    malformed_df = spark.range(1).select(
        F.expr("x'4000000041' ids"), F.expr("string(x'61ff') text")
    )
    assert trie_bpe.decode(malformed_df, model).first().decoded == "a"
    assert trie_bpe.round_trip(malformed_df, model).first().decoded == "a�"
