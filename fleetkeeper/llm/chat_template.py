"""The default chat template, whose output can be parsed back into turns losslessly.

Control tokens in a text are escaped by inserting a backslash after their first character, as in
``<\\/s>``. Tokens that already have backslashes there get one more. All other text is unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

Turn = tuple[str, str]

# Opening and closing delimiters for each known role. Other role names are wrapped in [ROLE] tags.
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_CONTROL_TOKEN_LOOKAHEAD = r"(?=/?s>|/?(?:SYS|INST|REPLY|ROLE|TURN)\])"
_ESCAPABLE = re.compile(rf"([<\[]\\*+){_CONTROL_TOKEN_LOOKAHEAD}")
_ESCAPED = re.compile(rf"([<\[])\\(\\*+){_CONTROL_TOKEN_LOOKAHEAD}")
_TURN = re.compile(
    r"(?:(\[(?:SYS|INST|REPLY)\])|\[ROLE\](.*?)\[/ROLE\])(.*?)(?:\[/(?:SYS|INST|TURN)\]|</s>)",
    re.DOTALL,
)
_ROLE_BY_OPENING_TAG = {
    opening: role for role, (opening, _) in _ROLE_DELIMITERS.items()
}


@dataclass(frozen=True)
class ChatTemplate:
    """A template whose ``render`` formats ``(role, text)`` turns after ``escape`` is applied.

    Setting ``context_turns`` declares that each turn only appends to the output, and that the
    appended text depends on at most that many preceding turns. If unset, nothing is assumed.
    """

    render: Callable[[Sequence[Turn]], str]
    escape: Callable[[str], str] = str
    context_turns: int | None = None


def escape(text: str) -> str:
    return _ESCAPABLE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def render(turns: Sequence[Turn]) -> str:
    pieces = ["<s>"]
    for role, text in turns:
        opening, closing = _ROLE_DELIMITERS.get(role) or (
            f"[ROLE]{role}[/ROLE]",
            "[/TURN]",
        )
        pieces += (opening, text, closing)
    return "".join(pieces)


def parse_turns(formatted: str) -> list[Turn]:
    """Parse the output of :func:`render` into unescaped turns."""
    return [
        (_ROLE_BY_OPENING_TAG.get(opening) or unescape(role), unescape(text))
        for opening, role, text in _TURN.findall(formatted)
    ]


INSTRUCT_TEMPLATE = ChatTemplate(render, escape, context_turns=1)
