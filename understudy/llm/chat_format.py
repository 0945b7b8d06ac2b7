"""Format conversations for training with any chat template, with loss on assistant turns only."""

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from understudy.llm.chat_templates import (
    ASSISTANT,
    Template,
    Turn,
    instruction_template,
    parse_instructions,
    render_incrementally,
    unescape,
)
from understudy.llm.frames import use_small_batches
from understudy.operators.frames import summarize

_RENDERING_SCHEMA = """
    text string,
    turns array<struct<role: string, start: long, text_start: long, text_end: long, end: long>>,
    loss_spans array<struct<start: long, end: long>>,
    rewritten_at int
"""
_DIGESTS_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_BATCH_ROWS = 64


def format_conversations(
    turns: DataFrame, template: Template = instruction_template
) -> DataFrame:
    """Render conversations and compute turn spans with ``chat_templates.render_incrementally``.

    The result has one row per ``conv_id``:

    - ``text`` and ``turns``: the rendered text and its turn spans, as code point offsets.
    - ``loss_spans``: the spans of the assistant's text, excluding template markers.
    - ``rewritten_at``: the first turn at which the template changed earlier output, or null.

    A template may render a turn differently depending on earlier turns, so it is called on every
    prefix of the conversation, without truncating any text. Each conversation must therefore fit
    in one task's memory, and its run time scales with its number of turns times its length.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are
    kept as separate turns. A null role or text is treated as empty, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored. Empty input gives an empty result.

    Args:
        turns: DataFrame with ``conv_id``, ``turn``, ``role`` and ``text`` columns.
        template: any function from a list of turns to a string.
    """
    messages = turns.selectExpr(
        "conv_id",
        """struct(turn IS NULL AS is_unnumbered, turn,
                  coalesce(role, '') AS role, coalesce(text, '') AS text) AS message""",
    )
    conversations = summarize(
        messages.repartition("conv_id"),
        ["conv_id"],
        messages="sort_array(collect_list(message))",
    )
    return _map_conversations(
        conversations,
        F.col("messages"),
        lambda conv: _render_conversation(template, conv),
        _RENDERING_SCHEMA,
    )


def compute_round_trip_digests(formatted: DataFrame) -> DataFrame:
    """Compute digests per ``conv_id`` for verifying the output of ``instruction_template``.

    Turns are parsed from the rendered text alone. ``n_turns`` counts them, and ``turns_sha256``
    hashes each role and text, both followed by a newline. ``loss_chars`` and ``loss_sha256`` cover
    the unescaped text in the loss spans, and ``formatted_chars`` is the length of the output.
    """
    return _map_conversations(
        formatted, F.struct("text", "loss_spans"), _compute_digests, _DIGESTS_SCHEMA
    )


def _map_conversations(
    conversations: DataFrame, input_col: Column, func: Callable, schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to ``input_col`` per row; return ``conv_id`` and the ``schema_ddl`` fields."""
    use_small_batches(conversations.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                values = batch.slice(start, _BATCH_ROWS).to_pylist()
                yield pa.array(list(map(func, values)), arrow_type)

    return conversations.select(
        "conv_id", F.inline_outer(F.array(map_batches(input_col)))
    )


def _render_conversation(template: Template, messages: list[dict]) -> tuple:
    turns = [Turn(message["role"], message["text"]) for message in messages]
    rendering = render_incrementally(template, turns)
    assistant_spans = [span for span in rendering.spans if span.role == ASSISTANT]
    loss_spans = [(span.text_start, span.text_end) for span in assistant_spans]
    return rendering.text, rendering.spans, loss_spans, rendering.rewritten_at


def _compute_digests(conversation: dict) -> tuple:
    formatted = conversation["text"]
    spans = conversation["loss_spans"]
    serialized_turns = [
        f"{role}\n{text}\n" for role, text in parse_instructions(formatted)
    ]
    loss_text = "".join(
        unescape(formatted[span["start"] : span["end"]]) for span in spans
    )
    return (
        len(serialized_turns),
        _sha256("".join(serialized_turns)),
        len(loss_text),
        _sha256(loss_text),
        len(formatted),
    )


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
