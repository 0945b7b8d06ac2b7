"""Detect person names in free text with a trained model, regardless of casing or word count.

A logistic regression trained with Spark ML classifies each token from its context, and consecutive
name tokens form a span. The hashed weights have a fixed size and are applied to Arrow batches, so
tagging requires no shuffle and also works on streaming DataFrames.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from understudy.functions.expressions import column
from understudy.functions.patterns import NAME
from understudy.learning.annotations import PERSON, annotated_offsets
from understudy.learning.tokens import Tokens
from understudy.operators.frames import repartition_small_input
from understudy.sources.files import Files
from understudy.sources.workspace import Scratch

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STAGE = "learned_name"

_HASH_BITS = 16
_NUM_FEATURES = 1 << _HASH_BITS
_HASH_MULTIPLIER = np.uint32(2654435761)
_MIN_PARTITIONS = 4
# Weights are stored as integer thousandths so that scores do not depend on summation order.
_WEIGHT_SCALE = 1000

_SEGMENT_FIELDS = ("stage", "pii_type", "original")


@dataclass(frozen=True)
class NameTagger:
    """A trained name tagger: an intercept and one weight per hash slot, in integer thousandths."""

    intercept: int
    weights: tuple[int, ...]

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        labels: Sequence[str] = (PERSON,),
        false_negative_cost: float = 3,
    ) -> "NameTagger":
        """Train on entities with the given labels, aggregating duplicate tokens into weighted rows.

        ``false_negative_cost`` is the cost of missing a name token, relative to a false positive.
        """
        tokens_df = (
            repartition_small_input(
                examples.selectExpr("body", f"{annotated_offsets(labels)} AS marked")
            )
            .mapInArrow(_label_tokens, "slots array<int>, label int")
            .groupBy("slots", "label")
            .count()
            .withColumn("slots", F.col("slots").cast("array<string>"))
        )
        vectorizer = CountVectorizer(
            inputCol="slots", outputCol="features", vocabSize=_NUM_FEATURES
        )
        estimator = LogisticRegression(
            weightCol="count",
            family="binomial",
            regParam=1e-5,
            standardization=False,
            maxIter=40,
        )
        with Scratch(examples.sparkSession) as scratch:
            staged_df, n_tokens = scratch.stage_measured(tokens_df)
            if not n_tokens:
                raise ValueError("there are no examples to learn from")
            # Avoid tiny partitions, since each one emits a full gradient on every iteration.
            training_df = staged_df.coalesce(
                max(_MIN_PARTITIONS, n_tokens // _NUM_FEATURES)
            )
            vectorizer_model = vectorizer.fit(training_df)
            model = estimator.fit(vectorizer_model.transform(training_df))
        # Clamp the intercept, which is infinite if the training data has only one class.
        intercept = max(
            -_WEIGHT_SCALE,
            min(_WEIGHT_SCALE, model.intercept + math.log(false_negative_cost)),
        )
        weights = np.zeros(_NUM_FEATURES, int)
        slots = list(map(int, vectorizer_model.vocabulary))
        weights[slots] = (model.coefficients.toArray() * _WEIGHT_SCALE).round()
        return cls(round(intercept * _WEIGHT_SCALE), tuple(weights.tolist()))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NameTagger":
        """Load a model written by ``save``."""
        payload = Files(spark).read_json(path)
        return cls(payload["intercept"], tuple(payload["weights"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a JSON file."""
        Files(spark).write_json(
            path, {"intercept": self.intercept, "weights": self.weights}
        )

    def find(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add a ``segments`` column that splits ``text_col`` into name spans and other text."""
        intercept = self.intercept
        weights = np.array(self.weights, np.int32)
        fields = ", ".join(f"{name}: string" for name in _SEGMENT_FIELDS)

        @F.arrow_udf(f"array<struct<{fields}>>")
        def tag(batch: pa.Array) -> pa.Array:
            texts = batch.to_pylist()
            return _segments(
                texts, predict_name_spans(Tokens(texts), intercept, weights)
            )

        return repartition_small_input(df).withColumn("segments", tag(column(text_col)))


def predict_name_spans(
    tokens: Tokens, intercept: int, weights: np.ndarray
) -> Iterator[tuple]:
    """Return ``(text index, start, end)`` for each predicted name."""
    is_name = intercept + sum(weights[slots] for slots in _slots(tokens)) > 0
    # A hyphen, comma or digit is part of a name only when it lies between two name tokens.
    is_between = tokens.beside(is_name, -1) & tokens.beside(is_name, 1)
    in_span = is_name & (tokens.is_word | is_between)
    is_start, is_end = (in_span & ~tokens.beside(in_span, offset) for offset in (-1, 1))
    return zip(
        tokens.text_no[is_start],
        tokens.start[is_start],
        tokens.end[is_end],
        strict=True,
    )


def _label_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each token's feature slots, labelled by whether it lies inside an annotated name."""
    for batch in batches:
        tokens = Tokens(batch["body"].to_pylist())
        labels = np.zeros(len(tokens.start), np.int32)
        text_offsets = np.searchsorted(tokens.text_no, np.arange(len(batch) + 1))
        for text_idx, annotations in enumerate(batch["marked"].to_pylist()):
            text_slice = slice(text_offsets[text_idx], text_offsets[text_idx + 1])
            for start, end in (
                (span["start_pos"], span["end_pos"]) for span in annotations
            ):
                labels[text_slice] |= (start <= tokens.start[text_slice]) & (
                    tokens.end[text_slice] <= end
                )
        slots = np.column_stack(list(_slots(tokens))).view(np.int32)
        offsets = np.arange(len(slots) + 1, dtype=np.int32) * slots.shape[1]
        token_slots = pa.ListArray.from_arrays(offsets, slots.ravel())
        yield pa.record_batch({"slots": token_slots, "label": labels})


def _slots(tokens: Tokens) -> Iterator[np.ndarray]:
    """Yield the per-token weight slots for each feature. Shared by training and inference."""
    return (
        hashes * _HASH_MULTIPLIER >> (32 - _HASH_BITS) for hashes in tokens.features()
    )


def _segments(texts: list[str | None], name_spans: Iterator[tuple]) -> pa.Array:
    parts = [[] for _ in texts]
    cursors = [0] * len(texts)
    for i, start, end in name_spans:
        parts[i] += [
            (None, None, texts[i][cursors[i] : start]),
            (STAGE, NAME, texts[i][start:end]),
        ]
        cursors[i] = end
    segments = [
        None if text is None else [*parts[i], (None, None, text[cursors[i] :])]
        for i, text in enumerate(texts)
    ]
    return pa.array(
        segments, pa.list_(pa.struct(dict.fromkeys(_SEGMENT_FIELDS, pa.string())))
    )
