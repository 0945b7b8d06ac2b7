"""Document-level language identification using TF-IDF weighted character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understudy.llm.arrays import (
    to_struct_array,
    flatten_bytes,
    flatten_lists,
    release_memory,
    run_start_mask,
    split_batches,
)
from understudy.llm.frames import stratified_sample, use_small_batches, with_text_fields
from understudy.llm.logistic import Classifier, Ftrl, SparseRows

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 18
_N_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER = r"\p{L}"
_SPACE = ord(" ")
_SPACE_FOR_ASCII_NON_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)

# The row index within a slice and the feature index must fit together in a 32-bit sort key.
_SLICE_ROWS = 4096
_SLICE_BYTES = 1 << 18

# Hold out every Nth sampled text of each language for score calibration.
_CALIBRATION_PERIOD = 5

_CLASSIFIER_SCHEMA = """
    languages array<string>, columns array<int>, weights array<float>, bias array<float>,
    temperature double
"""


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identifier: its labels, n-gram IDF weights and classifier."""

    languages: tuple[str, ...]
    idf: np.ndarray
    classifier: Classifier

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        probabilities = self.classifier.probabilities(
            _tf_idf(ngram_counts(texts), self.idf)
        )
        has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        is_classifiable = has_letter.to_numpy(zero_copy_only=False) & bool(
            self.languages
        )
        labels = pa.array([UNDETERMINED, *self.languages])
        return to_struct_array(
            lang_pred=labels.take((probabilities.argmax(axis=1) + 1) * is_classifiable),
            score=probabilities.max(axis=1) * is_classifiable,
        )


def train_language_model(
    labelled_df: DataFrame, sample_rows: int = 5000, optimizer: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a language identifier using only the ``text`` and ``lang`` columns.

    Document frequencies are counted over all rows. The classifier is fitted on at most
    ``sample_rows`` distinct full texts, roughly balanced by language; increase the limit if there
    are many languages. One fifth of the sample is held out for temperature calibration. Fitting
    runs in a single task, and only the weights are collected.

    Rows with a null language or no letters in their text are ignored. If no rows remain, the model
    has no languages. Raises ``ValueError`` if there are more languages than ``sample_rows``, since
    some would have no training example.
    """
    use_small_batches(labelled_df.sparkSession)
    df = labelled_df.selectExpr("string(lang) AS lang", "string(text) AS text")
    df = df.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    idf = _inverse_document_frequencies(df)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sample_batches := list(batches):
            yield _fit_classifier(pa.Table.from_batches(sample_batches), idf, optimizer)
            release_memory()

    sample_df = stratified_sample(df, "lang", "text", sample_rows)
    fitted = sample_df.coalesce(1).mapInArrow(fit, _CLASSIFIER_SCHEMA).toArrow()
    if not len(fitted):
        empty_classifier = optimizer.fit(
            SparseRows.of_sets([]), np.empty((0, 1)), _N_FEATURES
        )
        return LanguageModel((), idf, empty_classifier)
    languages, columns, weights, bias = (
        flatten_lists(lists)[0] for lists in fitted.columns[:-1]
    )
    temperature = fitted["temperature"][0].as_py()
    classifier = Classifier(columns, weights.reshape(len(bias), -1), bias, temperature)
    return LanguageModel(tuple(languages), idf, classifier)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the predicted language ``lang_pred`` and its probability ``score``.

    Predictions depend only on the full ``text``, so duplicate texts get the same result. Ties go to
    the language that sorts first. Null texts and texts without letters get ``und`` with a score of
    0, as do all texts if the model has no languages. An empty input returns an empty result.
    """
    fields = "lang_pred string, score double"
    return with_text_fields(documents, model.predict, fields, _SLICE_BYTES, _SLICE_ROWS)


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep documents that score at least ``min_score`` for a known language, with all columns.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(_LETTER))
    scored_df = identify_languages(
        documents.select(F.struct("*").alias("row"), "text"), model
    )
    is_confident = (F.col("score") >= min_score) & (F.col("lang_pred") != UNDETERMINED)
    return scored_df.filter(is_confident).select("row.*")


def ngram_counts(texts: pa.Array) -> SparseRows:
    """Count the hashed character n-grams of length 1 to 4 in each text.

    Texts are lowercased and padded with spaces. Runs of ASCII non-letters collapse to one space.
    """
    lowered = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    padded = pc.binary_join_element_wise("", lowered, "", " ")
    joined = flatten_bytes(padded)[0].translate(_SPACE_FOR_ASCII_NON_LETTERS).decode()
    characters = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    row_keys = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    rows = np.repeat(row_keys[:-1], pc.utf8_length(padded).to_numpy())
    keep_mask = (
        (characters != _SPACE) | run_start_mask(characters) | run_start_mask(rows)
    )
    characters = characters[keep_mask]
    rows = rows[keep_mask]

    keys = []
    hashes = np.zeros(len(characters), np.uint32)
    for offset in range(min(_MAX_NGRAM_LENGTH, len(characters))):
        n_starts = len(characters) - offset
        hashes = (
            (hashes ^ hashes >> 15)[:n_starts] + characters[offset:]
        ) * _HASH_MULTIPLIER
        in_same_text = rows[:n_starts] == rows[offset:]
        keys.append((rows[:n_starts] | hashes >> (32 - _FEATURE_BITS))[in_same_text])
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(run_start_mask(keys))
    distinct_keys = keys[run_starts]
    return SparseRows(
        (distinct_keys & (_N_FEATURES - 1)).view(np.int32),
        np.diff(run_starts, append=len(keys)).astype(np.float32),
        np.searchsorted(distinct_keys, row_keys),
    )


def _fit_classifier(
    sample: pa.Table, idf: np.ndarray, optimizer: Ftrl
) -> pa.RecordBatch:
    """Fit and calibrate a classifier, returning it as one row of ``_CLASSIFIER_SCHEMA``."""
    sample = sample.sort_by([("lang", "ascending"), ("draw", "ascending")])
    languages, label_starts, labels = np.unique(
        sample["lang"].to_numpy(), return_index=True, return_inverse=True
    )
    is_holdout = (
        np.arange(len(labels)) - label_starts[labels] + 1
    ) % _CALIBRATION_PERIOD == 0

    def extract_features(mask: np.ndarray) -> SparseRows:
        batches = split_batches(
            sample["text"].filter(mask).chunks, _SLICE_BYTES, _SLICE_ROWS
        )
        return SparseRows.concatenated(
            [_tf_idf(ngram_counts(texts), idf) for texts in batches]
        )

    targets = np.eye(len(languages))[labels[~is_holdout]]
    classifier = optimizer.fit(extract_features(~is_holdout), targets, _N_FEATURES)
    classifier = classifier.calibrated(extract_features(is_holdout), labels[is_holdout])
    return pa.record_batch(
        {
            "languages": [languages],
            "columns": [classifier.columns],
            "weights": [classifier.weights.ravel()],
            "bias": [classifier.bias],
            "temperature": [classifier.temperature],
        }
    )


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalized, sublinear TF-IDF. No row is empty, since every text has a space."""
    values = (1 + np.log(counts.values)) * idf[counts.features]
    norms = np.sqrt(np.add.reduceat(values * values, counts.offsets[:-1]))
    values /= np.repeat(norms, np.diff(counts.offsets))
    return SparseRows(counts.features, values, counts.offsets)


def _inverse_document_frequencies(df: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights.

    Each task emits one count per observed feature, and the driver collects one total per feature.
    """

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_N_FEATURES, np.int64)
        for texts in split_batches(
            (batch["text"] for batch in batches), _SLICE_BYTES, _SLICE_ROWS
        ):
            np.add.at(counts, ngram_counts(texts).features, 1)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"feature": seen, "n": counts[seen]})

    partial_counts = df.select("text").mapInArrow(
        count_documents, "feature long, n long"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(_N_FEATURES)
    frequencies[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    # Every padded text contains a space, so the maximum frequency equals the document count.
    return (1 + np.log((1 + frequencies.max()) / (1 + frequencies))).astype(np.float32)
