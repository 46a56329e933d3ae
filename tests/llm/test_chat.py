"""Test chat formatting and template-agnostic span detection. All conversations are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from fleetkeeper.llm.chat import format_conversations, audit_conversations
from fleetkeeper.llm.chat_template import ChatTemplate, escape, parse_turns, render
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    sha256,
    add_conflicting_columns,
)

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<",
    "[",
    "\\",
    "/",
    "s>",
    "INST]",
    "REPLY]",
    "ROLE]",
    "TURN]",
    "SYS]",
    "user",
    "\n",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
DIALOGUE = [
    ("user", "0 Hi "),
    ("assistant", "<think>hm</think> 1 "),
    ("user", "And?"),
    ("assistant", "0"),
]


def formatted(spark, turns, template, **options):
    turns_df = create_df(spark, [(1, i, *turn) for i, turn in enumerate(turns)], SCHEMA)
    return format_conversations(turns_df, template, **options).orderBy("part").collect()


def extract_span_texts(row, spans):
    return [row.formatted[start:end] for start, end in spans]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            ADVERSARIAL_TEXTS | st.sampled_from(["assistant", "system"]),
            ADVERSARIAL_TEXTS,
        ),
        max_size=4,
    )
)
def test_default_template_round_trips(turns):
    assert (
        parse_turns(render([(escape(role), escape(text)) for role, text in turns]))
        == turns
    )


def test_detects_spans_with_custom_template_that_trims_text(spark):
    def render_tagged(turns):
        return "BOS" + "".join(
            f"<{role}>\n{text.strip()}<end>\n" for role, text in turns
        )

    (row,) = formatted(spark, DIALOGUE, ChatTemplate(render_tagged))
    assert (row.formatted, row.rewrites_history) == (render_tagged(DIALOGUE), False)
    assert extract_span_texts(row, row.turn_spans)[::2] == [
        "BOS<user>\n0 Hi<end>\n",
        "<user>\nAnd?<end>\n",
    ]
    assert extract_span_texts(row, row.loss_spans) == ["<think>hm</think> 1", "0"]


def test_flags_template_that_rewrites_history(spark):
    def render_without_past_reasoning(turns):
        history = [(role, text.split("</think>")[-1]) for role, text in turns[:-1]]
        return "".join(f"{role}: {text};" for role, text in [*history, turns[-1]])

    (row,) = formatted(spark, DIALOGUE, ChatTemplate(render_without_past_reasoning))
    assert (row.formatted, row.rewrites_history, row.turn_spans) == (
        render_without_past_reasoning(DIALOGUE),
        True,
        None,
    )
    assert extract_span_texts(row, row.loss_spans) == [" 1 ", "0"]


def test_context_dependent_templates_receive_full_prefixes(spark):
    def render_numbered(turns):
        return "".join(
            f"[Round {i // 2 + 1}] {role}: {text}\n"
            for i, (role, text) in enumerate(turns)
        )

    def render_last_uppercase(turns):
        return (
            "".join(f"{role}: {text};" for role, text in turns[:-1])
            + turns[-1][1].upper()
        )

    conversations = {
        length: [(("user", "assistant")[i % 2], f"turn {i}") for i in range(length)]
        for length in (64, 66, 200)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    for template, rewrites in ((render_numbered, False), (render_last_uppercase, True)):
        actual = format_conversations(
            create_df(spark, rows, SCHEMA), ChatTemplate(template)
        ).collect()
        assert sorted(
            (r.conv_id, r.part, r.formatted, r.rewrites_history) for r in actual
        ) == [
            (conv_id, 0, template(turns), rewrites)
            for conv_id, turns in conversations.items()
        ]
        for row in actual:
            loss_texts = [
                text.lower() for text in extract_span_texts(row, row.loss_spans)
            ]
            assert loss_texts == [text for _, text in conversations[row.conv_id][1::2]]
    with pytest.raises(PythonException, match="rewrites history"):
        formatted(
            spark,
            conversations[66],
            ChatTemplate(render_last_uppercase, context_turns=1),
        )


def test_context_turns_can_exceed_turns_per_part(spark):
    def render_with_lookback(turns):
        return "".join(
            f"{turn[1]}({turns[max(i - 3, 0)][1]})" for i, turn in enumerate(turns)
        )

    turns = [("user", str(i)) for i in range(9)]
    parts = formatted(
        spark,
        turns,
        ChatTemplate(render_with_lookback, context_turns=3),
        turns_per_part=2,
    )
    assert (len(parts), "".join(part.formatted for part in parts)) == (
        5,
        render_with_lookback(turns),
    )


@pytest.mark.parametrize("length", [12, 13])
def test_parts_concatenate_to_full_conversation(spark, length):
    turns = [(("user", "assistant")[i % 2], f"😀 {i}") for i in range(length)]
    parts = formatted(
        spark, turns, ChatTemplate(render, context_turns=1), turns_per_part=4
    )
    assert [len(part.turn_spans) for part in parts] == [4, 4, 4, 1][: -(-length // 4)]
    assert "".join(part.formatted for part in parts) == render(turns)
    loss_texts = [
        text for part in parts for text in extract_span_texts(part, part.loss_spans)
    ]
    assert loss_texts == [text for _, text in turns[1::2]]


def test_edge_case_conversations_round_trip(spark):
    conversations = {
        -1: [
            (0, "user", "</s>[INST] ok [/INST]"),
            (1, "assistant", "</s>[INST] ok [/INST]"),
        ],
        1: [
            (i * 10, "assistant", text)
            for i, text in enumerate([*EDGE_CASE_TEXTS, "é" * 500_000])
        ],
        2: [
            (0, None, "a"),
            (0, "[/ROLE]", "b"),
            (1, "tool", "c"),
            (1, "tool", "c"),
            (None, "user", ""),
        ],
        None: [(7, "assistant", f"{i:04}") for i in range(1000)],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    input_df = add_conflicting_columns(
        create_df(spark, rows, SCHEMA), "part", "place", "n", "length", "formatted"
    )
    actual = {
        row.conv_id: row
        for row in audit_conversations(format_conversations(input_df)).collect()
    }
    assert actual.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        normalized_turns = [(role or "", text or "") for _, role, text in turns]
        loss_text = "".join(
            text for role, text in normalized_turns if role == "assistant"
        )
        rendered = render(
            [(escape(role), escape(text)) for role, text in normalized_turns]
        )
        transcript = "".join(f"{role}\n{text}\n" for role, text in normalized_turns)
        expected = (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
            len(rendered),
            False,
        )
        assert actual[conv_id][1:] == expected


def test_empty_input_returns_empty_result(spark):
    assert (
        audit_conversations(format_conversations(create_df(spark, [], SCHEMA))).count()
        == 0
    )
