"""Classify a value as a person, location, organization, product or other, without any context.

The model is naive Bayes over hashed features. Training is single-pass and deterministic, and the
model size is independent of the number of examples.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import DataFrame

from understudy.functions.characters import trim, word_shape, words
from understudy.functions.expressions import Sql, string_array
from understudy.functions.patterns import MAX_NAME_LENGTH
from understudy.learning.annotations import FIRST_LABEL, LABELS, PERSON
from understudy.operators.cells import COLUMN_KEY, distinct_values, melt
from understudy.operators.frames import summarize
from understudy.sources.database import Tables

_NUM_FEATURES = 1 << 15

# Feature terms extracted from a value. Word shapes and suffixes generalize to unseen words.
_TERMS_SQL = """concat(
    array(
        concat('shape:', array_join(slice(_shapes, 1, 8), ' ')),
        concat('count:', least(array_size(_words), 8)),
        concat_ws(':', 'first', get(_words, 0)),
        concat_ws(':', 'last', try_element_at(_words, -1)),
        concat_ws(':', 'first_ending', right(get(_words, 0), 2)),
        concat_ws(':', 'last_ending', right(try_element_at(_words, -1), 2))),
    transform(_words, word -> concat('word:', word)),
    transform(_words, word -> concat('ending:', right(word, 3))))"""


class EntityClassifier:
    """A trained classifier that assigns one of ``LABELS`` to a value."""

    def __init__(self, model: PipelineModel):
        self._model = model

    @classmethod
    def train(cls, examples: DataFrame) -> "EntityClassifier":
        """Train on single-value examples, each labelled by its first entity."""
        labelled_df = examples.selectExpr("body", f"{FIRST_LABEL} AS _label").filter(
            f"array_contains({string_array(LABELS)}, _label)"
        )
        labels = sorted(
            row[0] for row in labelled_df.select("_label").distinct().collect()
        )
        if not labels:
            raise ValueError("there are no examples to learn from")
        label_index_expr = (
            f"array_position({string_array(labels)}, _label) - 1 AS label"
        )
        stages = [
            HashingTF(
                inputCol="_terms", outputCol="_features", numFeatures=_NUM_FEATURES
            ),
            NaiveBayes(
                featuresCol="_features",
                predictionCol="_prediction",
                probabilityCol="",
                rawPredictionCol="",
                smoothing=0.02,
            ),
            IndexToString(
                inputCol="_prediction", outputCol="predicted_label", labels=labels
            ),
        ]
        training_df = _with_terms(
            labelled_df.selectExpr("body", label_index_expr), "body"
        )
        return cls(Pipeline(stages=stages).fit(training_df))

    @classmethod
    def load(cls, path: str) -> "EntityClassifier":
        """Load a model written by ``save``."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to ``path``."""
        self._model.save(path)

    def predict(self, df: DataFrame, value: Sql) -> DataFrame:
        """Add a ``predicted_label`` column for ``value``, which must be non-null."""
        predictions_df = self._model.transform(_with_terms(df, value))
        return predictions_df.drop("_terms", "_features", "_prediction")

    def name_columns(self, tables: Tables, threshold_pct: int = 40) -> DataFrame:
        """Flag string columns where over ``threshold_pct`` percent of distinct values are people.

        Blank values and values too long to be a name count as non-person values.
        """
        is_candidate = f"length(value) <= {MAX_NAME_LENGTH} AND {trim('value')} != ''"
        return summarize(
            self.predict(
                distinct_values(melt(tables)), f"IF({is_candidate}, value, '')"
            ),
            COLUMN_KEY,
            n_values="count(*)",
            person_values=f"count_if({is_candidate} AND predicted_label = '{PERSON}')",
        ).selectExpr(
            "*", f"person_values * 100 > n_values * {threshold_pct} AS is_name"
        )


def _with_terms(df: DataFrame, value: Sql) -> DataFrame:
    return df.selectExpr(
        "*",
        f"{words(f'lower({value})')} AS _words",
        f"{words(word_shape(value))} AS _shapes",
    ).selectExpr("* EXCEPT (_words, _shapes)", f"{_TERMS_SQL} AS _terms")
