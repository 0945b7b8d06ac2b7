"""An instruction chat template, and helpers to find turn spans in any template's output."""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

USER, ASSISTANT = "user", "assistant"

CONTROL_STRINGS = ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]")

_CONTROL_STRING = re.compile("|".join(map(re.escape, CONTROL_STRINGS)))
_ESCAPED_CHARACTER = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]"
    r"|<s>(?P<assistant>.*?)</s>"
    r"|\[ROLE\](?P<role>.*?)\[/ROLE\](?P<other>.*?)</s>",
    re.DOTALL,
)

# Two probe strings that differ in both their first and last characters.
_PROBES = ("x", "y")


class Turn(NamedTuple):
    """One message of a conversation."""

    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]


def escape(text: str) -> str:
    """Double each backslash and insert one after the first character of each control string."""
    escaped = text.replace("\\", "\\\\")
    if "<" not in text and "[" not in text:
        return escaped
    return _CONTROL_STRING.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", escaped)


def unescape(text: str) -> str:
    """Reverse the escaping applied by ``escape``."""
    return _ESCAPED_CHARACTER.sub(r"\1", text)


def instruction_template(turns: Sequence[Turn]) -> str:
    """Render turns as ``[INST] question [/INST]<s>answer</s>``.

    Roles other than user and assistant are rendered as ``[ROLE]role[/ROLE]text</s>``.
    """
    return "".join(_format_turn(role, escape(text)) for role, text in turns)


def parse_instructions(formatted: str) -> Iterator[Turn]:
    """Parse the output of ``instruction_template`` back into turns."""
    for match in _TURN.finditer(formatted):
        role = (
            unescape(match["role"]) if match.lastgroup == "other" else match.lastgroup
        )
        yield Turn(role, unescape(match[match.lastgroup]))


class TurnSpan(NamedTuple):
    """Offsets of a turn including its markers, and of its text alone. Ends are exclusive."""

    role: str
    start: int
    text_start: int
    text_end: int
    end: int


@dataclass(frozen=True)
class Rendering:
    """A template's output and the span of each turn in it.

    ``rewritten_at`` is the index of the first turn that changed earlier output when added, if any.
    """

    text: str
    spans: list[TurnSpan]
    rewritten_at: int | None


def render_incrementally(template: Template, turns: Sequence[Turn]) -> Rendering:
    """Render a conversation and find each turn's span, treating the template as a black box.

    Each prefix of the turns is rendered, and the newly appended output is its last turn's span.
    The text within that span is found by substituting probe strings and diffing the outputs. No
    substring search is used, so text that resembles a marker or another turn is handled correctly.

    If an output does not start with the previous one, the template rewrites earlier turns and
    prefix offsets do not apply to the final output. Each text is then located by probing the full
    conversation, and a turn's span equals its text span. A dropped turn has an empty span.
    """
    output, spans = "", []
    for index, turn in enumerate(turns):
        prefix = turns[: index + 1]
        prev_output, output = output, template(prefix)
        if not output.startswith(prev_output):
            return _render_full_conversation(template, turns, rewritten_at=index)
        text_start, text_end = _find_text_span(template, prefix, index, output)
        spans.append(
            TurnSpan(turn.role, len(prev_output), text_start, text_end, len(output))
        )
    return Rendering(output, spans, None)


def _format_turn(role: str, escaped: str) -> str:
    if role == USER:
        return f"[INST] {escaped} [/INST]"
    if role == ASSISTANT:
        return f"<s>{escaped}</s>"
    return f"[ROLE]{escape(role)}[/ROLE]{escaped}</s>"


def _render_full_conversation(
    template: Template, turns: Sequence[Turn], rewritten_at: int
) -> Rendering:
    output, spans = template(turns), []
    for index, turn in enumerate(turns):
        start, end = _find_text_span(template, turns, index, output)
        spans.append(TurnSpan(turn.role, start, start, end, end))
    return Rendering(output, spans, rewritten_at)


def _find_text_span(
    template: Template, turns: Sequence[Turn], index: int, output: str
) -> tuple[int, int]:
    probed_a, probed_b = (
        template([*turns[:index], Turn(turns[index].role, probe), *turns[index + 1 :]])
        for probe in _PROBES
    )
    start = _common_prefix_length(
        output, probed_a[: _common_prefix_length(probed_a, probed_b)]
    )
    reversed_tail = probed_a[start:][::-1]
    reversed_suffix = reversed_tail[
        : _common_prefix_length(reversed_tail, probed_b[start:][::-1])
    ]
    return start, len(output) - _common_prefix_length(
        output[start:][::-1], reversed_suffix
    )


def _common_prefix_length(left: str, right: str) -> int:
    if left.startswith(right):
        return len(right)
    return bisect_left(
        range(len(right)), True, key=lambda n: not left.startswith(right[: n + 1])
    )
