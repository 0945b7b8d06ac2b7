"""Train entity models on the annotated examples, then evaluate and apply them."""

import logging
import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from understudy.functions import segments
from understudy.functions.patterns import NEW_NAME_RULE
from understudy.jobs.document_store import anonymize_document_store
from understudy.jobs.entity_model import train_and_score
from understudy.learning import pretrained
from understudy.learning.annotations import FIRST_LABEL, evaluate_spans
from understudy.learning.entity_classifier import EntityClassifier
from understudy.learning.name_tagger import NameTagger
from understudy.operators.cells import COLUMN_KEY
from understudy.operators.prose import (
    SpanFinder,
    explode_spans,
    keep_listed_persons,
    scrub,
)
from understudy.queries.helpdesk import KEY_COLUMNS, HelpDeskDataset
from understudy.sources.files import Files
from understudy.sources.workspace import store

log = logging.getLogger(__name__)

MODEL_ENV_VAR = "UNDERSTUDY_ENTITY_MODEL"


def name_rule_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall of the capitalization and lexicon rules on annotated text."""
    dataset = HelpDeskDataset(spark, folder)
    candidates = SpanFinder(before=(), after=[NEW_NAME_RULE]).find(
        _get_examples(dataset, "prose"), "body"
    )
    rules = {
        "capitalized": "segments",
        "lexicon": keep_listed_persons("segments", dataset.lexicon),
    }
    return evaluate_spans(candidates, rules).withColumnRenamed("rule", "name_rule")


def learn_entity_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a cell value classifier; return its predictions for the test fold."""
    dataset = HelpDeskDataset(spark, folder)
    predictions = _train_classifier(dataset).predict(
        _get_examples(dataset, "cell", "test"), "body"
    )
    return predictions.selectExpr(
        "id", f"{FIRST_LABEL} AS true_label", "predicted_label"
    )


def detect_name_columns_learned(spark: SparkSession, folder: str) -> DataFrame:
    """Detect name columns by classifying all their values, to distinguish people from places."""
    dataset = HelpDeskDataset(spark, folder)
    return _train_classifier(dataset).name_columns(dataset.database_tables)


def learn_name_tagger(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and evaluate a free-text name tagger; return its spans for the test fold."""
    dataset = HelpDeskDataset(spark, folder)
    tagged = _train_tagger(dataset).find(
        _get_examples(dataset, "prose", "test"), "body"
    )
    evaluation_path = dataset.output("evaluation")
    tagged = store(
        tagged.select("id", "entities", "segments"), f"{evaluation_path}/predictions"
    )
    scores = evaluate_spans(tagged, {"learned": "segments"}).first().asDict()
    Files(spark).write_json(f"{evaluation_path}/scores.json", scores)
    log.info("name tagger on the test fold: %s", scores)
    return explode_spans(tagged, KEY_COLUMNS, located=True).selectExpr(
        "id", "start_pos", "end_pos", "original AS span_text"
    )


def scrub_text_learned(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the names that the tagger detects in reviews, without a list of known names."""
    dataset = HelpDeskDataset(spark, folder)
    tagged = _train_tagger(dataset).find(
        dataset.keyed("reviews", "review_text"), "review_text"
    )
    return scrub(tagged, dataset.pseudonyms).selectExpr(
        "id", "review_text IS NOT NULL AS has_text", "n_spans", "masked", "scrubbed"
    )


def learn_entity_tagger(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and evaluate one model for all entity types; return its test fold spans."""
    dataset = HelpDeskDataset(spark, folder)
    tagged = train_and_score(
        _get_annotated_fold(dataset, "train"),
        _get_annotated_fold(dataset, "test"),
        dataset.output("entity_model"),
        dataset.lexicon,
    )
    return tagged.selectExpr("id", "body", "inline(predicted)").selectExpr(
        "* EXCEPT (body)",
        "substr(body, start_pos + 1, end_pos - start_pos) AS span_text",
    )


def anonymize_documents_learned(spark: SparkSession, folder: str) -> DataFrame:
    """Anonymize and write all collections using model-based name detection; return every string.

    The entity model is resolved the same way as in ``pretrained_entity_scrub``.
    """
    dataset = HelpDeskDataset(spark, folder)
    run = anonymize_document_store(
        dataset.table("collection_dump"),
        dataset.output("collections"),
        replace(dataset.settings, entity_model=_get_entity_model_loader(dataset)),
        keep_review=True,
        review_untreated=True,
    )
    return run.review_with_classes().select(
        "line_id", "pointer", "collection_name", "pii_type", "masked", "new_value"
    )


def pretrained_entity_scrub(spark: SparkSession, folder: str) -> DataFrame:
    """Return the processed cells, with an entity model assisting column and free-text detection.

    ``UNDERSTUDY_ENTITY_MODEL`` is the path to a saved model's folder. If it is unset, a model is
    first trained on the annotated examples.
    """
    dataset = HelpDeskDataset(spark, folder)
    dataset.settings = replace(
        dataset.settings, entity_model=_get_entity_model_loader(dataset)
    )
    return dataset.rewritten_cells().selectExpr(
        *(*COLUMN_KEY, "id", "pii_type"),
        f"{segments.span_count('segments')} AS n_spans",
        f"{segments.masked('segments')} AS masked",
        "new_value",
    )


def _get_entity_model_loader(dataset: HelpDeskDataset) -> pretrained.ModelLoader:
    if not (model_path := os.environ.get(MODEL_ENV_VAR)):
        model_path = dataset.output("entity_model")
        pretrained.train_model(
            _get_annotated_fold(dataset, "train"), model_path, dataset.lexicon
        )
    return pretrained.load_saved_model(dataset.spark, model_path)


def _get_annotated_fold(dataset: HelpDeskDataset, fold: str) -> DataFrame:
    return dataset.table("annotated_texts").filter(f"fold = '{fold}'")


def _get_examples(
    dataset: HelpDeskDataset, kind: str, fold: str | None = None
) -> DataFrame:
    examples = dataset.table("annotated_texts").filter(f"kind = '{kind}'")
    return examples.filter(f"fold = '{fold}'") if fold else examples


def _train_classifier(dataset: HelpDeskDataset) -> EntityClassifier:
    model = EntityClassifier.train(_get_examples(dataset, "cell", "train"))
    model.save(dataset.output("entity_classifier"))
    return model


def _train_tagger(dataset: HelpDeskDataset) -> NameTagger:
    model = NameTagger.train(_get_examples(dataset, "prose", "train"))
    model.save(dataset.spark, dataset.output("name_tagger.json"))
    return model
