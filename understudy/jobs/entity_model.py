"""Train the entity model for anonymization runs and evaluate it on a held-out test set."""

import logging

from pyspark.sql import DataFrame

from understudy.learning.annotations import evaluate_entities
from understudy.learning.pretrained import load_saved_model, train_model, with_entities
from understudy.sources.files import Files
from understudy.sources.lexicon import Lexicon
from understudy.sources.workspace import store

log = logging.getLogger(__name__)

SCORES_FILE = "scores.json"


def train_and_score(
    train_df: DataFrame,
    test_df: DataFrame,
    model_dir: str,
    lexicon: Lexicon | None = None,
) -> DataFrame:
    """Train a model and save it with its per-label scores in ``model_dir``.

    Returns ``test_df`` with a ``predicted`` column from the reloaded model. Predictions and their
    texts are stored in ``<model_dir>.predictions``, so the model directory itself can be shared.
    """
    spark = train_df.sparkSession
    train_model(train_df, model_dir, lexicon)
    predictions = with_entities(test_df, "body", load_saved_model(spark, model_dir))
    predictions = store(predictions, f"{model_dir.rstrip('/')}.predictions")
    scores = [
        row.asDict() for row in evaluate_entities(predictions, "predicted").collect()
    ]
    Files(spark).write_json(f"{model_dir}/{SCORES_FILE}", scores)
    log.info("the entity model on the test examples: %s", scores)
    return predictions
