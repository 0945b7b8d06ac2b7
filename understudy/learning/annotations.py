"""Read manually annotated examples and evaluate predicted spans against them.

An example has a ``body`` and ``entities``: an array of structs with ``start_pos``, ``end_pos``
(zero-based code point offsets, end exclusive) and ``label``. The array, its elements and their
fields are all nullable.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from understudy.functions import segments
from understudy.functions.expressions import Sql, literal, string_array, struct

PERSON, NO_ENTITY = "PER", "NONE"
ENTITY_LABELS = (PERSON, "LOC", "ORG", "MISC")
LABELS = (*ENTITY_LABELS, NO_ENTITY)
ALL_LABELS = "*"

# The label of an example's first entity.
FIRST_LABEL = f"coalesce(get(entities, 0).label, '{NO_ENTITY}')"


def annotated_entities(labels: Sequence[str] = ENTITY_LABELS) -> Sql:
    """Return SQL for the sorted, distinct entities with both offsets and a label in ``labels``."""
    has_offsets = "e.start_pos IS NOT NULL AND e.end_pos IS NOT NULL"
    filtered = f"filter(entities, e -> array_contains({string_array(labels)}, e.label) AND {has_offsets})"
    entity = struct(
        start_pos="int(s.start_pos)", end_pos="int(s.end_pos)", label="s.label"
    )
    return f"coalesce(sort_array(array_distinct(transform({filtered}, s -> {entity}))), array())"


def annotated_offsets(labels: Sequence[str] = (PERSON,)) -> Sql:
    """Return SQL for the distinct ``(start_pos, end_pos)`` of entities with a label in ``labels``."""
    return f"array_distinct({_offsets(annotated_entities(labels))})"


def evaluate_entities(examples: DataFrame, predicted: Sql) -> DataFrame:
    """Compute precision, recall and F1 of ``predicted`` entities per ``label`` and overall (``*``).

    An entity is correct only if its offsets and label match exactly. A metric is null if its
    denominator is 0.
    """

    def build_counts(label: str) -> Sql:
        label_filter = "true" if label == ALL_LABELS else f"s.label = '{label}'"
        counts = {
            f"n_{kind}": f"coalesce(sum(array_size(filter(`{kind}`, s -> {label_filter}))), 0)"
            for kind in ("true", "predicted", "correct")
        }
        return struct(label=literal(label), **counts)

    return (
        examples.selectExpr(
            f"{annotated_entities()} AS `true`", f"{predicted} AS predicted"
        )
        .selectExpr("*", "array_intersect(predicted, `true`) AS correct")
        .selectExpr(
            f"inline(array({', '.join(map(build_counts, [*ENTITY_LABELS, ALL_LABELS]))}))"
        )
        .selectExpr(
            "*",
            "try_divide(n_correct, n_predicted) AS span_precision",
            "try_divide(n_correct, n_true) AS span_recall",
            "try_divide(2 * n_correct, n_predicted + n_true) AS span_f1",
        )
    )


def evaluate_spans(examples: DataFrame, predictions: Mapping[str, Sql]) -> DataFrame:
    """Evaluate predicted segments against annotated person spans, returning one row per ``rule``.

    A span is correct only if both offsets match exactly. A metric is null if its denominator is 0.
    """

    def count_spans(offsets: Sql) -> Sql:
        return f"coalesce(sum(array_size({offsets})), 0)"

    def build_counts(index: int, name: str) -> Sql:
        return struct(
            rule=literal(name),
            n_true=count_spans("marked"),
            n_predicted=count_spans(f"predicted_{index}"),
            n_correct=count_spans(f"array_intersect(predicted_{index}, marked)"),
        )

    predicted = (
        f"{_offsets(segments.located_spans(prediction))} AS predicted_{index}"
        for index, prediction in enumerate(predictions.values())
    )
    counts = ", ".join(
        build_counts(index, name) for index, name in enumerate(predictions)
    )
    return (
        examples.selectExpr(f"{annotated_offsets()} AS marked", *predicted)
        .selectExpr(f"inline(array({counts}))")
        .selectExpr(
            "*",
            "try_divide(n_correct, n_predicted) AS span_precision",
            "try_divide(n_correct, n_true) AS span_recall",
        )
    )


def _offsets(spans: Sql) -> Sql:
    return f"transform({spans}, s -> {struct(start_pos='s.start_pos', end_pos='s.end_pos')})"
