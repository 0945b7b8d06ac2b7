"""Route each cell to either whole-value replacement or free-text scrubbing."""

from collections.abc import Sequence

from understudy.functions.expressions import Sql, let, literal
from understudy.functions.patterns import BASIC_RULES, SpanRule
from understudy.functions.segments import (
    WHOLE_CELL_STAGE,
    segment,
    span_count,
    split_text,
)
from understudy.functions.values import PiiType, canonicalize, is_replaceable, type_sql

REPLACED, SCRUBBED, KEPT = ROUTES = ("replaced", "scrubbed", "kept")

# In a classified TEXT column, longer cells are treated as free text rather than a single value.
MAX_SINGLE_VALUE_LENGTH = 100


def route(value: Sql, pii_type: PiiType | None, is_text: bool) -> Sql:
    """Return a cell's first-pass route, or null for null cells and unclassified columns.

    A TEXT cell that is long or contains multiple emails or phone numbers is scrubbed, since
    replacing it with a single pseudonym would discard the rest of its content.
    """
    if pii_type is None:
        return literal(None)
    has_multiple_spans = f"{span_count(split_text(value, BASIC_RULES))} > 1"
    is_free_text = (
        f"length({value}) > {MAX_SINGLE_VALUE_LENGTH} OR {has_multiple_spans}"
        if is_text
        else "false"
    )
    return f"""CASE
        WHEN {value} IS NULL OR {type_sql(pii_type)} IS NULL THEN NULL
        WHEN {is_free_text} THEN '{SCRUBBED}'
        WHEN {is_replaceable(pii_type, value)} THEN '{REPLACED}'
        ELSE '{KEPT}' END"""


def value_segments(value: Sql, pii_type: PiiType, cell_route: Sql) -> Sql:
    """Return a single-segment array covering the entire cell, or null for a null cell."""
    cell_segment = segment(
        stage=f"IF({cell_route} = '{REPLACED}', '{WHOLE_CELL_STAGE}', NULL)",
        pii_type=f"IF({cell_route} = '{REPLACED}', {type_sql(pii_type)}, NULL)",
        original=canonicalize(pii_type, value),
    )
    return f"IF({value} IS NULL, NULL, array({cell_segment}))"


def text_segments(
    value: Sql,
    pii_type: PiiType | None,
    cell_route: Sql,
    rules: Sequence[SpanRule],
    second_pass: bool,
) -> Sql:
    """Split a TEXT cell into segments. The second pass scrubs the cells the first pass skipped."""
    if pii_type is None:
        return split_text(value, rules if second_pass else [])
    scrub_condition = (
        f"IS DISTINCT FROM '{REPLACED}'" if second_pass else f"= '{SCRUBBED}'"
    )
    text = f"IF({cell_route} = '{KEPT}', {canonicalize(pii_type, value)}, {value})"
    segments = let("_prose", text, split_text("_prose", rules))
    return f"IF({cell_route} {scrub_condition}, {segments}, {value_segments(value, pii_type, cell_route)})"
