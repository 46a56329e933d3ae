"""Chat formatting with a loss mask, treating the template as a black box.

No assumptions are made about the template's markup. Successive prefixes of a conversation are
rendered, and the suffix added by each turn is that turn's span. The text is then located within the
span by substituting two placeholders. If an output does not start with the previous output, the
template rewrites history and the conversation is flagged.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from fleetkeeper.llm.chat_template import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    Turn,
    parse_turns,
    unescape,
)
from fleetkeeper.llm.corpus import text_or_empty
from fleetkeeper.llm.runtime import checkpoint_table, prepare_workers
from fleetkeeper.operators.frames import lookup
from fleetkeeper.operators.ordered import with_position

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_FORMATTED_TYPE = pa.struct(
    {
        "formatted": pa.string(),
        "turn_spans": _SPANS_TYPE,
        "loss_spans": _SPANS_TYPE,
        "rewrites_history": pa.bool_(),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "rewrites_history": pa.bool_(),
    }
)

Span = tuple[int, int]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 64,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows into one row per zero-based conversation ``part``.

    ``formatted`` holds the rendered text. ``turn_spans`` holds each turn's ``[start, end)`` offsets
    in code points, and ``loss_spans`` holds the offsets of the texts from ``loss_roles``. When
    ``rewrites_history`` is true, ``turn_spans`` is null and loss spans come from the final output.

    By default, a conversation is rendered as a single part from its full prefixes. This takes time
    quadratic in the number of turns and holds all of its text in memory, regardless of size. If the
    template declares ``context_turns``, the conversation is split into parts of ``turns_per_part``
    turns, which are distributed across tasks and concatenate to the same output. The job fails if
    a part is found to violate that declaration.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as
    separate turns. Null roles and texts become empty strings, and rows with a null ``conv_id`` form
    one conversation. Empty input produces empty output, and other columns are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("a part holds at least one turn")
    prepare_workers(turns.sparkSession)

    @F.arrow_udf(from_arrow_type(_FORMATTED_TYPE))
    def render_parts(parts: pa.Array, context_sizes: pa.Array) -> pa.Array:
        def render_part(part: list[dict], context_size: int) -> tuple:
            escaped = [
                (template.escape(turn["role"]), template.escape(turn["text"]))
                for turn in part
            ]
            return _render_with_spans(
                template.render,
                escaped,
                context_size,
                [t["role"] in loss_roles for t in part],
            )

        return pa.array(
            map(render_part, parts.to_pylist(), context_sizes.to_pylist()),
            _FORMATTED_TYPE,
        )

    normalized = turns.select(
        "conv_id",
        F.struct(F.isnull("turn").alias("unnumbered"), "turn").alias("place"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("place", "role", "text")))
    part_turns, context_size = normalized.withColumn("part", F.lit(0)), F.lit(0)
    if template.context_turns is not None:
        # Overlap by at least one turn so the template's preamble is stripped with the context.
        overlap = max(template.context_turns, 1)
        part_turns = _split_into_parts(normalized, turns_per_part, overlap)
        context_size = F.least(F.col("part") * turns_per_part, F.lit(overlap))
    parts = part_turns.groupBy("conv_id", F.col("part").cast("long")).agg(
        sorted_turns.alias("turns")
    )
    return parts.select(
        "conv_id", "part", F.inline(F.array(render_parts("turns", context_size)))
    )


def audit_conversations(parts: DataFrame) -> DataFrame:
    """Compute audit checksums for each conversation using only its default-template output.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. SHA-256 is sequential, so all parts
    of a conversation are streamed through one task in constant memory.
    """
    prepare_workers(parts.sparkSession)
    ordered = parts.withColumn("conv_id", F.col("conv_id").cast("long")).drop(
        "turn_spans"
    )
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(_digest_batches, from_arrow_schema(_AUDIT_SCHEMA))


def _split_into_parts(turns: DataFrame, part_size: int, overlap: int) -> DataFrame:
    """Assign each turn a ``part`` and copy the preceding ``overlap`` turns into each part."""
    lengths = turns.groupBy("conv_id").agg(F.count("*").alias("length"))
    long_conversations = checkpoint_table(
        lengths.where(F.col("length") > part_size), "long-conversations"
    )
    unsplit_turns = lookup(
        turns, long_conversations, ["conv_id"], "left_anti"
    ).withColumn("part", F.lit(0))
    numbered = with_position(
        lookup(turns, long_conversations, ["conv_id"], "inner"),
        ["conv_id"],
        ["place", "role", "text"],
        "n",
    )
    first_part = f"(n - 1) DIV {part_size}"
    last_part = f"least(n - 1 + {overlap}, length - 1) DIV {part_size}"
    split_turns = numbered.withColumn(
        "part", F.expr(f"explode(sequence({first_part}, {last_part}))")
    )
    return unsplit_turns.unionByName(split_turns.drop("n", "length"))


def _render_with_spans(
    render: Callable[[Sequence[Turn]], str],
    turns: Sequence[Turn],
    context_size: int,
    has_loss: Sequence[bool],
) -> tuple[str, list[Span] | None, list[Span], bool]:
    """Render the turns that follow the first ``context_size`` turns and compute their spans."""
    indices = range(context_size, len(turns))
    prefix = output = render(turns[:context_size]) if context_size else ""
    turn_spans, loss_spans = [], []
    for i in indices:
        previous, output = output, render(turns[: i + 1])
        if not output.startswith(previous):
            if context_size:
                raise ValueError(
                    "a template that rewrites history can't declare context_turns"
                )
            output, turn_spans = render(turns), None
            loss_spans = [
                _find_text_span(render, turns, j, output)
                for j in indices
                if has_loss[j]
            ]
            break
        turn_spans.append((len(previous), len(output)))
        if has_loss[i]:
            loss_spans.append(_find_text_span(render, turns[: i + 1], i, output))
    offset = len(prefix)

    def shift_spans(spans: list[Span | None]) -> list[Span]:
        return [(start - offset, end - offset) for start, end in filter(None, spans)]

    rewrites_history = turn_spans is None
    shifted_turn_spans = None if rewrites_history else shift_spans(turn_spans)
    return (
        output[offset:],
        shifted_turn_spans,
        shift_spans(loss_spans),
        rewrites_history,
    )


def _find_text_span(
    render: Callable[[Sequence[Turn]], str],
    turns: Sequence[Turn],
    index: int,
    output: str,
) -> Span | None:
    """Locate a turn's text in ``output`` by diffing against renderings with placeholder texts.

    Return None if the template omits the text.
    """
    probe_a, probe_b = (
        render([*turns[:index], (turns[index][0], text), *turns[index + 1 :]])
        for text in "01"
    )
    if probe_a == probe_b:
        return None
    start = min(
        _common_prefix_length(probe_a, output), _common_prefix_length(probe_b, output)
    )
    rev_tail = output[start:][::-1]
    suffix_len = min(
        _common_prefix_length(probe_a[::-1], rev_tail),
        _common_prefix_length(probe_b[::-1], rev_tail),
    )
    return start, len(output) - suffix_len


def _common_prefix_length(first: str, second: str) -> int:
    lengths = range(1, min(len(first), len(second)) + 1)
    return bisect_left(
        lengths, True, key=lambda length: not first.startswith(second[:length])
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(*group)
        for group in groupby(parts, lambda part: part["conv_id"])
    )
    for rows in batched(digests, 4096):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_AUDIT_SCHEMA)))


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    rewrites_history = False
    for part in parts:
        for role, text in parse_turns(part["formatted"]):
            turns_hasher.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = unescape(part["formatted"][span["start"] : span["end"]])
            loss_hasher.update(text.encode())
            loss_chars += len(text)
        formatted_chars += len(part["formatted"])
        rewrites_history |= part["rewrites_history"]
    turns_sha256 = turns_hasher.hexdigest()
    loss_sha256 = loss_hasher.hexdigest()
    return (
        conv_id,
        n_turns,
        turns_sha256,
        loss_chars,
        loss_sha256,
        formatted_chars,
        rewrites_history,
    )
