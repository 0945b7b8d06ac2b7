"""Classify name columns and scrub free text with a caller-supplied pretrained NER model.

Location, organization and product predictions override the name-shape heuristic: such columns are
not classified as names, and such phrases are not replaced as new names.

A model is passed as a loader: a function that runs once per task and returns a recognizer. A
recognizer takes a list of texts and returns each text's entities as ``(start, end, label)``, with
end-exclusive code point offsets. ``PER`` is the person label. ``EntityTagger`` provides a loader.
"""

import re
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from understudy.functions.characters import LETTER, NOT_AFTER_WORD, has_match
from understudy.functions.expressions import Sql
from understudy.functions.patterns import (
    BASIC_RULES,
    MAX_NAME_LENGTH,
    NAME,
    NEW_NAME_RULE,
    RUN_CONTINUATION_PATTERN,
    PhraseRule,
    SpanRule,
)
from understudy.functions.values import has_name_shape
from understudy.learning.annotations import PERSON
from understudy.learning.entity_tagger import Entity, EntityTagger
from understudy.operators.cells import all_string_paths, melt
from understudy.operators.detection import (
    NameVote,
    classify_votes_by_last_key,
    build_plan,
    sample_votes,
)
from understudy.operators.frames import evaluate_once, repartition_small_input, with_sql
from understudy.operators.prose import SpanFinder
from understudy.operators.sampling import sample_values
from understudy.plans.rules import DEFAULT_RULES, DetectionRules
from understudy.plans.treatments import Plan
from understudy.sources.database import Database
from understudy.sources.lexicon import Lexicon

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Recognizer = Callable[[list[str]], Iterable[Iterable[Entity]]]
ModelLoader = Callable[[], Recognizer]

_ENTITIES_COLUMN = "_entities"
_STAGE = "model_name"
_MODEL_FILE = "tagger.json"

# Matches from the first letter to the last, including any trailing combining accents.
_ACCENTS = "\N{COMBINING GRAVE ACCENT}-\N{COMBINING LATIN SMALL LETTER X}"
_LETTER_SPAN_PATTERN = re.compile(rf"[^\W\d_](?:.*[^\W\d_])?[{_ACCENTS}]*", re.DOTALL)


def train_model(
    examples: DataFrame, model_dir: str, lexicon: Lexicon | None = None
) -> None:
    """Train an ``EntityTagger`` on annotated examples and save it to ``model_dir``."""
    EntityTagger.train(examples, lexicon).save(
        examples.sparkSession, f"{model_dir}/{_MODEL_FILE}"
    )


def load_saved_model(spark: SparkSession, model_dir: str) -> ModelLoader:
    """Return a loader for the model saved by ``train_model``."""
    return EntityTagger.load(spark, f"{model_dir}/{_MODEL_FILE}").loader


def recognize_entities(text_expr: Sql, model: ModelLoader) -> Column:
    """Return an array of ``(start_pos, end_pos, label, text)`` entities, empty for null input."""

    def extract_entities(recognizer: Recognizer, values: list[str | None]) -> list:
        texts = [value or "" for value in values]
        return [
            [(start, end, label, text[start:end]) for start, end, label in entities]
            for text, entities in zip(texts, recognizer(texts), strict=True)
        ]

    fields = "start_pos: int, end_pos: int, label: string, text: string"
    return _apply_model_udf(
        model, extract_entities, f"array<struct<{fields}>>", text_expr
    )


def with_entities(df: DataFrame, text_expr: Sql, model: ModelLoader) -> DataFrame:
    """Add a ``predicted`` column of entities, using the same schema as training annotations."""
    predictions_df = repartition_small_input(df).withColumn(
        "predicted", recognize_entities(text_expr, model)
    )
    annotation = "struct(_entity.start_pos, _entity.end_pos, _entity.label)"
    return with_sql(
        predictions_df, {"predicted": f"transform(predicted, _entity -> {annotation})"}
    )


def model_vote(model: ModelLoader, rules: DetectionRules = DEFAULT_RULES) -> NameVote:
    """Build a vote that treats a short value as a name if it contains a person entity.

    The name-shape heuristic is used only for values with no entities.
    """
    is_eligible = (
        f"sample_rank <= {rules.name_voters} AND length(value) <= {MAX_NAME_LENGTH}"
    )
    has_person = f"array_contains({_ENTITIES_COLUMN}.label, '{PERSON}')"
    is_person = f"IF(array_size({_ENTITIES_COLUMN}) > 0, {has_person}, {has_name_shape('value')})"

    def vote(sample_df: DataFrame) -> DataFrame:
        tagged_df = sample_df.withColumn(
            _ENTITIES_COLUMN,
            recognize_entities(f"IF({is_eligible}, value, NULL)", model),
        )
        return with_sql(tagged_df, {"is_person": is_person})

    return vote


def detect_plan_with_model(
    database: Database, model: ModelLoader, rules: DetectionRules = DEFAULT_RULES
) -> Plan:
    """Detect a plan like ``detect_plan``, but classify names with ``model_vote``."""
    cells_df = melt(database.tables, all_string_paths(database.tables))
    sample_df = model_vote(model, rules)(sample_values(cells_df, rules.sample_size))
    votes = sample_votes(sample_df, "is_person", rules)
    return build_plan(
        database, classify_votes_by_last_key(votes, database.tables, rules)
    )


class ModelSpanFinder(SpanFinder):
    """A ``SpanFinder`` that also replaces predicted persons and preserves other predicted entities.

    Person spans extend over any capitalized words that directly follow, since the model may miss a
    family name.
    """

    def __init__(
        self,
        model: ModelLoader,
        known_names: DataFrame | None = None,
        before: Sequence[SpanRule] = BASIC_RULES,
        ignore_case: bool = False,
    ):
        def select_phrases(label_condition: Sql) -> Sql:
            starts_with_letter = has_match("_entity.text", rf"\A{LETTER}")
            matches = f"filter({_ENTITIES_COLUMN}, _entity -> _entity.label {label_condition} AND {starts_with_letter})"
            return f"array_distinct({matches}.text)"

        boundary_patterns = (NOT_AFTER_WORD, RUN_CONTINUATION_PATTERN)
        person_rule = PhraseRule(
            "model_name", NAME, select_phrases(f"= '{PERSON}'"), boundary_patterns
        )
        non_person_rule = PhraseRule(
            "spared_entity", None, select_phrases(f"!= '{PERSON}'")
        )
        super().__init__(
            known_names,
            before,
            (person_rule, non_person_rule, NEW_NAME_RULE),
            ignore_case,
        )
        self._model = model

    def prepare(
        self, df: DataFrame, text_expr: Sql, row_key: Sequence[str] = ()
    ) -> DataFrame:
        prepared_df = evaluate_once(
            super().prepare(df, text_expr, row_key), _ENTITIES_COLUMN, text_expr
        )
        return prepared_df.withColumn(
            _ENTITIES_COLUMN, recognize_entities(_ENTITIES_COLUMN, self._model)
        )


class PersonSpanFinder(SpanFinder):
    """A ``SpanFinder`` that uses predicted persons instead of the capitalized-words heuristic.

    The model runs independently on each full text. Where a person entity overlaps a rule-based
    span, the rule-based span takes precedence and the remaining words become separate spans.
    """

    def __init__(
        self,
        model: ModelLoader,
        known_names: DataFrame | None = None,
        before: Sequence[SpanRule] = BASIC_RULES,
        ignore_case: bool = False,
    ):
        super().__init__(known_names, before, (), ignore_case)
        self._model = model

    def find(
        self, df: DataFrame, text_col: str, row_key: Sequence[str] = ()
    ) -> DataFrame:
        segmented_df = evaluate_once(
            super().find(df, text_col, row_key), "segments", "array(segments)"
        )
        return segmented_df.withColumn("segments", self.completed("segments")[0])

    def completed(self, segment_lists: Sql) -> Column:
        def add_person_spans(recognizer: Recognizer, rows: list[list]) -> list:
            non_empty = (parts for row in rows for parts in row if parts)
            entities = iter(
                recognizer(
                    ["".join(part["original"] for part in parts) for parts in non_empty]
                )
            )
            return [
                [
                    parts and _merge_person_entities(parts, next(entities))
                    for parts in row
                ]
                for row in rows
            ]

        segments_type = (
            "array<struct<stage: string, pii_type: string, original: string>>"
        )
        return _apply_model_udf(
            self._model, add_person_spans, f"array<{segments_type}>", segment_lists
        )


def _apply_model_udf(
    model: ModelLoader, batch_fn: Callable, return_type: str, input_expr: Sql
) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        recognizer = model()
        for batch in batches:
            yield pa.array(batch_fn(recognizer, batch.to_pylist()), arrow_type)

    return F.arrow_udf(apply_model, return_type)(F.expr(input_expr))


def _merge_person_entities(
    segments: list[dict], entities: Iterable[Entity]
) -> list[tuple]:
    text = "".join(segment["original"] for segment in segments)
    pending = sorted(
        (entity[:2] for entity in entities if entity[2] == PERSON), reverse=True
    )
    merged, cursor, segment_end = [], 0, 0
    for segment in segments:
        segment_end += len(segment["original"])
        while pending and pending[-1][0] < segment_end:
            start, end = pending[-1]
            match = _LETTER_SPAN_PATTERN.search(
                text, max(start, cursor), min(end, segment_end)
            )
            if match and not segment["pii_type"]:
                merged += [
                    (None, None, text[cursor : match.start()]),
                    (_STAGE, NAME, match[0]),
                ]
                cursor = match.end()
            if end > segment_end:
                break
            pending.pop()
        merged.append((segment["stage"], segment["pii_type"], text[cursor:segment_end]))
        cursor = segment_end
    return merged
