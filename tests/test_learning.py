"""Tests for the name tagger, entity classifier and custom models. All examples are synthetic."""

import pytest

from tests.support.awkward_rows import PROSE
from tests.support.samples import (
    LEXICON,
    create_df,
    evaluate_in_id_order,
    create_text_df,
)
from understudy.functions import segments
from understudy.learning.entity_classifier import EntityClassifier
from understudy.learning.name_tagger import NameTagger
from understudy.learning.pretrained import (
    ModelSpanFinder,
    PersonSpanFinder,
    detect_plan_with_model,
)
from understudy.plans.treatments import AS_NAME, Plan
from understudy.sources.database import Database

EXAMPLES_SCHEMA = (
    "body string, entities array<struct<start_pos: int, end_pos: int, label: string>>"
)
NAMES = [
    " ".join(pair) for pair in zip(LEXICON.words("given"), LEXICON.words("family"))
]


def make_labeled_example(prefix, text, suffix, label):
    return prefix + text + suffix, [(len(prefix), len(prefix + text), label)]


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        make_labeled_example("🙂 ask ", case(n), " today.", "PER")
        for n in NAMES
        for case in (str, str.lower)
    ]
    rows += [
        make_labeled_example("made in ", name, ", sadly.", "LOC") for name in NAMES
    ]
    return NameTagger.train(
        create_df(spark, EXAMPLES_SCHEMA, *rows, ("", None), ("x", [None]))
    )


def test_saved_tagger_finds_unseen_names_from_context(spark, tagger, tmp_path):
    tagger.save(spark, str(tmp_path / "tagger.json"))
    loaded = NameTagger.load(spark, str(tmp_path / "tagger.json"))
    segmented_df = loaded.find(
        create_text_df(spark, ["ask zed quill today.", "made in Zed Quill, sadly."]),
        "text",
    )
    assert loaded == tagger
    assert evaluate_in_id_order(segmented_df, segments.masked("segments")) == [
        "ask [NAME] today.",
        "made in Zed Quill, sadly.",
    ]


def test_tagged_segments_reconstruct_original_text(spark, tagger):
    segmented_df = tagger.find(create_text_df(spark, PROSE), "text")
    assert (
        evaluate_in_id_order(segmented_df, "array_join(segments.original, '')") == PROSE
    )


def test_tagger_trained_without_names_finds_none(spark):
    model = NameTagger.train(create_df(spark, EXAMPLES_SCHEMA, ("no names here", [])))
    assert (
        evaluate_in_id_order(
            model.find(create_text_df(spark, NAMES), "text"),
            segments.masked("segments"),
        )
        == NAMES
    )


@pytest.mark.parametrize("model", [NameTagger, EntityClassifier])
def test_training_requires_examples(spark, model):
    with pytest.raises(ValueError, match="no examples"):
        model.train(create_df(spark, EXAMPLES_SCHEMA))


def test_saved_classifier_predicts_unseen_values(spark, tmp_path):
    rows = [make_labeled_example("", name, "", "PER") for name in NAMES]
    rows += [make_labeled_example("", f"{name} Lda", "", "ORG") for name in NAMES]
    rows += [(f"AB-{i}", []) for i in range(50)]
    EntityClassifier.train(create_df(spark, EXAMPLES_SCHEMA, *rows)).save(
        str(tmp_path / "model")
    )
    values_df = create_text_df(spark, ["Zed Quill", "Zed Quill Lda", "XY-777"])
    predictions_df = EntityClassifier.load(str(tmp_path / "model")).predict(
        values_df, "text"
    )
    assert evaluate_in_id_order(predictions_df, "predicted_label") == [
        "PER",
        "ORG",
        "NONE",
    ]


@pytest.fixture
def own_model():
    entities = {"zed": "PER", "Vila Nova": "LOC", "Vila Velha": "LOC"}

    def find_entities(value):
        candidates = (
            (value.find(text), len(text), label) for text, label in entities.items()
        )
        return [
            (start, start + length, label)
            for start, length, label in candidates
            if start >= 0
        ]

    return lambda: lambda values: map(find_entities, values)


def test_custom_model_overrides_name_heuristic_in_free_text(spark, own_model):
    segmented_df = ModelSpanFinder(own_model).find(
        create_text_df(spark, ["zed met Rui Paz in Vila Nova"]), "text"
    )
    assert evaluate_in_id_order(segmented_df, segments.masked("segments")) == [
        "[NAME] met [NAME] in Vila Nova"
    ]


def test_custom_model_overrides_name_heuristic_in_columns(spark, own_model):
    rows = [("Vila Nova", "zed", "Rui Paz"), ("Vila Velha", "zed q", "Eva Sá")]
    database = Database({"t": create_df(spark, "a string, b string, c string", *rows)})
    expected = Plan.of({"t": {"b": AS_NAME, "c": AS_NAME}})
    assert detect_plan_with_model(database, own_model) == expected


def test_person_finder_preserves_existing_spans_and_replaces_capitalization_heuristic(
    spark,
):
    def load_model():
        return lambda values: [[(0, value.find(" in "), "PER")] for value in values]

    known_names_df = create_df(spark, "name string", ("rui paz",))
    texts = [
        "eva rui paz, zed in Vila Nova",
        "a@example.org in Lisboa Norte",
        "zoé in 🙂",
        None,
    ]
    segmented_df = PersonSpanFinder(load_model, known_names_df).find(
        create_text_df(spark, texts), "text"
    )
    assert (
        evaluate_in_id_order(segmented_df, "array_join(segments.original, '')") == texts
    )
    assert evaluate_in_id_order(segmented_df, segments.masked("segments")) == [
        "[NAME] [NAME], [NAME] in Vila Nova",
        "[EMAIL] in Lisboa Norte",
        "[NAME] in 🙂",
        None,
    ]
