"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import LONG_TEXT, create_df, collect_row_counts
from understudy.llm.chat_format import format_conversations, compute_round_trip_digests
from understudy.llm.chat_templates import (
    CONTROL_STRINGS,
    Turn,
    escape,
    instruction_template,
    parse_instructions,
    render_incrementally,
    unescape,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEXTS = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\<[]/s> xy\n😀"]), max_size=8
).map("".join)
ROLES = st.sampled_from(["user", "assistant", "system"]) | TEXTS
DIALOGUE = [
    Turn("user", "same"),
    Turn("assistant", "<think>hm</think>same"),
    Turn("user", " padded "),
    Turn("assistant", "<think>ah</think>done"),
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def forgetful_template(turns):
    """Strip reasoning from all but the last turn, as reasoning model templates do."""
    texts = [text.rpartition("</think>")[2] for _, text in turns[:-1]] + [
        turns[-1].text
    ]
    return "".join(f"{turn.role}: {text}\n" for turn, text in zip(turns, texts))


def template_with_preamble(turns):
    return "Be brief. " + instruction_template(turns)


def windowed_template(turns):
    """Render only the latest turns, so truncation is undetectable in short conversations."""
    return instruction_template(turns[-260:])


def get_span_texts(rendering):
    return [rendering.text[span.text_start : span.text_end] for span in rendering.spans]


@settings(deadline=None, database=None)
@given(st.lists(st.builds(Turn, ROLES, TEXTS), max_size=5))
def test_arbitrary_turns_round_trip(turns):
    rendering = render_incrementally(instruction_template, turns)
    assert list(parse_instructions(rendering.text)) == turns
    assert rendering.rewritten_at is None
    assert list(map(unescape, get_span_texts(rendering))) == [
        turn.text for turn in turns
    ]
    for turn, span in zip(turns, rendering.spans):
        assert rendering.text[span.start : span.end] == instruction_template([turn])
        assert not any(control in escape(turn.text) for control in CONTROL_STRINGS)


def test_locates_turn_spans_in_custom_template():
    def numbered_template(turns):
        return "same" + "".join(
            f"#{i} same {t.text.strip()} same" for i, t in enumerate(turns)
        )

    rendering = render_incrementally(numbered_template, DIALOGUE)
    assert rendering.rewritten_at is None
    assert get_span_texts(rendering) == [turn.text.strip() for turn in DIALOGUE]
    assert rendering.spans[0].text_start == len("same#0 same ")


def test_history_rewrite_is_reported_and_loss_spans_stay_correct(spark):
    rows = [(1, turn_index, *turn) for turn_index, turn in enumerate(DIALOGUE)]
    [row] = format_conversations(
        create_df(spark, rows, TURNS_SCHEMA), forgetful_template
    ).collect()
    assert row.rewritten_at == 2
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "same",
        DIALOGUE[3].text,
    ]


@pytest.mark.parametrize(
    ("template", "rewritten_at"),
    [
        (instruction_template, None),
        (template_with_preamble, None),
        (forgetful_template, 2),
        (windowed_template, 260),
    ],
)
def test_templates_receive_all_turns_of_long_conversations(
    spark, template, rewritten_at
):
    turns = DIALOGUE * 70
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id in (1, None)
        for turn_index, turn in enumerate(turns)
    ]
    results = format_conversations(
        create_df(spark, rows, TURNS_SCHEMA), template
    ).collect()
    spans = render_incrementally(template, turns).spans
    loss_spans = [
        (span.text_start, span.text_end) for span in spans if span.role == "assistant"
    ]
    assert Counter(row.conv_id for row in results) == Counter([1, None])
    for row in results:
        assert row[1:] == (template(turns), spans, loss_spans, rewritten_at)


def test_digests_match_input(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"turn {i} </s>") for i in range(200)]
    rows += [(2, 0, "user", "b"), (2, 0, "user", "a"), (2, None, "assistant", "last")]
    rows += [(2, 1, None, "no role"), (2, 2, "assistant", None), (2, 3, "system", "")]
    rows += [(3, 5, "assistant", "twice 😀")] * 2 + [(4, 0, "assistant", LONG_TEXT)]
    rows += [(None, None, "assistant", "no id")] * 5

    expected = Counter()
    for conv_id in {row[0] for row in rows}:
        conv_rows = [row[1:] for row in rows if row[0] == conv_id]
        conv_rows = [
            (n is None, n or 0, role or "", text or "") for n, role, text in conv_rows
        ]
        turns = [Turn(*row[2:]) for row in sorted(conv_rows)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        length = len(instruction_template(turns))
        expected[
            conv_id,
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
            length,
        ] += 1

    formatted_df = format_conversations(create_df(spark, rows, TURNS_SCHEMA))
    assert collect_row_counts(compute_round_trip_digests(formatted_df)) == expected
    assert formatted_df.selectExpr("max(size(turns))").first()[0] == 200


def test_empty_input_returns_no_conversations(spark):
    assert (
        compute_round_trip_digests(
            format_conversations(create_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
