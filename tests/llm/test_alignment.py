"""Test token groups and link counts against a reference that calls both tokenizers per text."""

from collections import Counter
from functools import cache
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetkeeper.llm import queries
from fleetkeeper.llm.alignment import (
    GROUP_END_FLAG,
    align_tokens,
    groups,
    format_token_groups,
    read_tokenizer,
    terminal_tokens,
)
from fleetkeeper.llm.pretokens import unpack_token_ids
from fleetkeeper.llm.runtime import checkpoint_table
from fleetkeeper.llm.token_links import (
    SUPPORT_COLUMNS,
    count_links,
    compute_link_support,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    prose,
    sha256,
    add_conflicting_columns,
)
from tests.support import to_multiset

FRAGMENTS = [*" \n\t▁.é中😀\u0081", "  ", "the", "<s>", "<0x41>", "<|endoftext|>"]
ALIGNED_SCHEMA = "doc_id long, a_tokens binary, b_tokens binary"


@cache
def libraries():
    a_tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.MERGES_FILE))
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECES_FILE)
    )


@cache
def sides():
    filenames = queries.MERGES_FILE, queries.PIECES_FILE
    return [read_tokenizer(queries.tokenizer_path(filename)) for filename in filenames]


@pytest.fixture(scope="module")
def piece_codec():
    return sides()[1]()


def reference_groups(text):
    """Return the expected groups, or none if the text has U+2581 (a space to tokenizer B)."""
    if not text or "▁" in text:
        return []
    a_tokenizer, b_tokenizer = libraries()
    a_encoding = a_tokenizer.encode(" " + text, add_special_tokens=False)
    b_ids = b_tokenizer.encode(text)
    pieces = (b_tokenizer.id_to_piece(id_).replace("▁", " ").encode() for id_ in b_ids)
    b_lengths = [
        1 if b_tokenizer.is_byte(id_) else len(piece)
        for id_, piece in zip(b_ids, pieces)
    ]
    ends = list(accumulate(map(len, a_encoding.tokens))), list(accumulate(b_lengths))
    boundaries = set(ends[0]) & set(ends[1])
    grouped = ([[]], [[]])
    for side_groups, ids, side_ends in zip(grouped, (a_encoding.ids, b_ids), ends):
        for id_, end in zip(ids, side_ends):
            side_groups[-1].append(id_)
            if end in boundaries:
                side_groups.append([])
    return list(zip(*grouped, strict=True))[:-1]


def reference_results(rows):
    grouped = [reference_groups(text) for _, text in rows]
    links = [
        [pair for group in doc_groups for pair in product(*group)]
        for doc_groups in grouped
    ]
    counts = Counter(pair for doc_links in links for pair in set(doc_links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (doc_id, _), doc_groups, pairs in zip(rows, grouped, links):
        yield (
            doc_id,
            *(sum(len(group[side]) for group in doc_groups) for side in (0, 1)),
            len(doc_groups),
            len(pairs),
            sum(counts[pair] == max_counts[pair[0]] for pair in pairs),
            sum(counts[pair] for pair in pairs),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group)
                for group in doc_groups
            ),
        )


@settings(max_examples=300, deadline=None, database=None)
@given(st.sets(st.integers(1, 39)), st.sets(st.integers(1, 39)))
def test_tokens_map_to_next_shared_boundary(a_offsets, b_offsets):
    a_ends = sorted({*a_offsets, 40})
    b_ends = sorted({*b_offsets, 40})
    shared = set(a_ends) & set(b_ends)
    expected = [
        a_ends.index(min(offset for offset in shared if offset >= end))
        for end in a_ends + b_ends
    ]
    assert terminal_tokens(np.array(a_ends), np.array(b_ends)).tolist() == expected


def test_long_overlap_chain_forms_one_group():
    a_ends = np.arange(2, 1_000_001, 2)
    assert set(terminal_tokens(a_ends, np.append(a_ends - 1, a_ends[-1]))) == {
        len(a_ends) - 1
    }


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join), max_size=3)
)
def test_per_word_encoding_matches_full_text_encoding(piece_codec, texts):
    prefixed_texts = pa.array([text and " " + text for text in texts], pa.string())
    actual = unpack_token_ids(piece_codec.encode(prefixed_texts)).to_pylist()
    assert actual == [libraries()[1].encode(text) for text in texts]


def test_alignment_query_matches_reference(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*numbers, text and sha256(text)) for *numbers, text in reference_results(rows)
    ]
    assert to_multiset(queries.token_alignments(spark, sample_dir)) == to_multiset(
        expected
    )


def test_edge_cases_match_reference_at_any_broadcast_limit(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a▁b",
        "<s> <|endoftext|>",
        " ",
        "end ",
        prose(20_000, 9),
    ]
    rows = [*enumerate(texts), *[(None, prose(40, seed % 3)) for seed in range(7)]]
    input_df = add_conflicting_columns(
        documents(spark, rows), "A_TOKENS", "n_best", "kept", "found", "row"
    )
    aligned_df = checkpoint_table(align_tokens(input_df, *sides()), "aligned")
    for text, actual in aligned_df.select("text", groups()).collect():
        assert list(map(tuple, actual)) == reference_groups(text)
    counts = count_links(aligned_df)
    expected = to_multiset(
        (row[0], "row", row[-1], *row[4:-1]) for row in reference_results(rows)
    )
    for limit in (0, counts.count() // 2, counts.count()):
        columns = ["doc_id", "row", "n_best", format_token_groups().alias("groups")]
        assert (
            to_multiset(compute_link_support(aligned_df, counts, columns, limit))
            == expected
        )


def test_counts_large_groups_without_materializing_links(spark):
    def pack_group(ids):
        return np.array([*ids[:-1], ids[-1] | GROUP_END_FLAG], "<u4").tobytes()

    repeats = 200_000
    wide_group = pack_group(range(1600))
    rows = [
        (1, pack_group([7] * repeats), pack_group([8] * repeats)),
        (2, wide_group, wide_group),
    ]
    aligned_df = create_df(spark, rows, ALIGNED_SCHEMA)
    counts = count_links(aligned_df)
    assert counts.agg(F.count("*"), F.sum("documents")).first() == (
        1600**2,
        1600**2 + 1,
    )
    assert to_multiset(compute_link_support(aligned_df, counts)) == to_multiset(
        [
            (1, repeats**2, repeats**2, 2 * repeats**2),
            (2, 1600**2, 1600 * 1599 + 1, 1600**2 + 1),
        ]
    )


def test_empty_input_returns_empty_result(spark):
    aligned_df = align_tokens(documents(spark, []), *sides())
    result = compute_link_support(aligned_df, count_links(aligned_df))
    assert (result.columns, result.count()) == (["doc_id", *SUPPORT_COLUMNS], 0)
