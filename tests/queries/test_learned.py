"""Tests for the ML models. Most use the medium dataset, as training needs a few hundred examples."""

import os

import pytest

from tests.support import brute_force as bf
from tests.support.samples import (
    SECRET,
    assert_same_rows,
    evaluate_in_id_order,
    create_text_df,
)
from understudy.functions import segments
from understudy.learning.pretrained import (
    ModelSpanFinder,
    load_saved_model,
    train_model,
)
from understudy.queries import learned


@pytest.fixture(scope="module")
def larger(data_dir):
    return bf.Model(str(data_dir / os.environ.get("TEST_TABLES", "sf0.01")), SECRET)


def get_examples(model, kind, fold=None):
    rows = model.rows("annotated_texts")
    return [row for row in rows if row["kind"] == kind and fold in (None, row["fold"])]


def get_person_spans(rows):
    return {
        (row["id"], entity["start_pos"], entity["end_pos"])
        for row in rows
        for entity in row["entities"] or []
        if entity and entity["label"] == "PER" and None not in entity.values()
    }


def f1_score(predicted, gold):
    return 2 * len(predicted & gold) / (len(predicted) + len(gold))


def test_name_rules_are_scored_by_exact_offsets(spark, folder, model):
    rows = get_examples(model, "prose")
    gold, expected = get_person_spans(rows), []
    for rule, span_filter in [("capitalized", list), ("lexicon", model.only_persons)]:
        predicted = {
            (row["id"], start, end)
            for row in rows
            for start, end, _ in bf.locate_spans(
                span_filter(bf.split(row["body"], [bf.NEW_NAME_STAGE]))
            )
        }
        true_positives = len(predicted & gold)
        expected.append(
            (
                rule,
                len(gold),
                len(predicted),
                true_positives,
                true_positives / len(predicted),
                true_positives / len(gold),
            )
        )
    assert_same_rows(learned.name_rule_accuracy(spark, folder), expected)


def test_classifier_is_accurate_on_held_out_values(spark, larger):
    rows = learned.learn_entity_classifier(spark, larger.folder).collect()
    labels = [
        (row["id"], ((row["entities"] or [None])[0] or {}).get("label") or "NONE")
        for row in get_examples(larger, "cell", "test")
    ]
    assert_same_rows([row[:2] for row in rows], labels)
    gold, predicted = ({row.id for row in rows if row[i] == "PER"} for i in (1, 2))
    assert sum(row.true_label == row.predicted_label for row in rows) >= 0.85 * len(
        rows
    )
    assert f1_score(predicted, gold) >= 0.85


def test_learned_detection_distinguishes_people_from_locations_and_products(
    spark, larger
):
    rows = learned.detect_name_columns_learned(spark, larger.folder).collect()
    distinct_counts = [
        (*key, len(set(larger.values(*key)))) for key in larger.string_columns()
    ]
    assert_same_rows(
        [row[:3] for row in rows], [entry for entry in distinct_counts if entry[2]]
    )
    name_columns = {row.column_name for row in rows if row.is_name}
    expected = "pessoa full_name requester_nome assigned_to_person owner_nombre reviewer field1"
    assert name_columns >= set(expected.split())
    assert name_columns.isdisjoint({"city", "product_name", "status"})


def test_tagger_finds_held_out_names(spark, larger):
    held_out = get_examples(larger, "prose", "test")
    bodies = {row["id"]: row["body"] for row in held_out}
    spans = learned.learn_name_tagger(spark, larger.folder).collect()
    assert all(
        text and bodies[key][start:end] == text for key, start, end, text in spans
    )
    assert f1_score({span[:3] for span in spans}, get_person_spans(held_out)) >= 0.85


def test_tagger_masks_reviewer_names_in_review_text(spark, larger):
    rows = {
        row.id: row
        for row in learned.scrub_text_learned(spark, larger.folder).collect()
    }
    reviews = larger.rows("reviews")
    masked_flags = [
        name not in rows[review["id"]].masked
        for review in reviews
        if bf.has_name_shape(name := review["reviewer"] or "")
        and name in (review["review_text"] or "")
    ]
    assert sum(masked_flags) >= 0.9 * len(masked_flags)
    retained_chars = sum(
        len(row.masked.replace("[NAME]", "")) for row in rows.values() if row.has_text
    )
    assert retained_chars >= 0.75 * sum(
        map(len, larger.values("reviews", "review_text"))
    )
    for review in reviews:
        row = rows[review["id"]]
        assert row.has_text == (review["review_text"] is not None)
        assert (row.scrubbed == review["review_text"]) == (row.n_spans == 0)


def test_saved_ner_model_masks_people_and_preserves_locations(
    spark, larger, tmp_path, monkeypatch
):
    annotated_df = spark.read.parquet(f"{larger.folder}/annotated_texts.parquet")
    train_model(annotated_df.filter("fold = 'train'"), str(tmp_path))
    monkeypatch.setenv(learned.MODEL_ENV_VAR, str(tmp_path))
    rows = learned.pretrained_entity_scrub(spark, larger.folder).collect()
    classifications = {(row.column_name, row.pii_type) for row in rows}
    assert ("field1", "name") in classifications
    assert larger.plan["legacy_records", "city"][0] == "name"
    assert ("city", "name") not in classifications

    cities = {
        city
        for city in larger.values("legacy_records", "city")
        if bf.find_matches(bf.CAPITALIZED_RUN_PATTERN, city)
    }
    masked_text = " ".join(
        row.masked for row in rows if row.column_name == "description"
    )
    original_text = " ".join(larger.values("support_tickets", "description"))
    assert (
        sum(map(masked_text.count, cities))
        >= 0.8 * sum(map(original_text.count, cities))
        > 0
    )

    # Synthetic person names whose family names are also place names.
    sentence_df = create_text_df(spark, ["Falei com Ana Monte e Rui Serra hoje."])
    segments_df = ModelSpanFinder(load_saved_model(spark, str(tmp_path))).find(
        sentence_df, "text"
    )
    assert evaluate_in_id_order(segments_df, segments.masked("segments")) == [
        "Falei com [NAME] e [NAME] hoje."
    ]
    assert "Maria" not in larger.given_names
    assert load_saved_model(spark, str(tmp_path))()(["Maria Santos"]) == [
        [(0, 12, "PER")]
    ]


def test_entity_tagger_labels_all_four_entity_types(spark, larger):
    held_out = get_examples(larger, "prose", "test") + get_examples(
        larger, "cell", "test"
    )
    bodies = {row["id"]: row["body"] for row in held_out}
    gold = {
        (row["id"], *entity.values())
        for row in held_out
        for entity in row["entities"] or []
    }
    spans = learned.learn_entity_tagger(spark, larger.folder).collect()
    assert all(
        text and bodies[key][start:end] == text for key, start, end, _, text in spans
    )
    predicted = {span[:4] for span in spans}
    assert f1_score(predicted, gold) >= 0.93
    for label in ("PER", "LOC", "ORG", "MISC"):
        assert (
            f1_score(
                *(
                    {span for span in span_set if span[3] == label}
                    for span_set in (predicted, gold)
                )
            )
            >= 0.9
        )


def test_model_masks_people_and_preserves_other_capitalized_spans_in_documents(
    spark, larger
):
    anonymized_df = learned.anonymize_documents_learned(spark, larger.folder)
    rows = {row[:2]: row for row in anonymized_df.collect()}
    assert len(rows) == len(larger.document_cells)
    given_names = larger.listed("given")
    family_names = larger.listed("family")
    masked_flags, preserved_flags = [], []
    for cell in larger.document_cells:
        row = rows[cell.row["line_id"], cell.column]
        assert row.masked.count("[EMAIL]") == bf.masked(cell.parts).count("[EMAIL]")
        for span in (
            part for part in cell.parts if part.stage == "new_name" and not cell.route
        ):
            words = span.text.split()
            if words[0] in given_names and words[-1] in family_names:
                masked_flags.append(not any(word in row.masked for word in words))
            elif (given_names | family_names).isdisjoint(words):
                preserved_flags.append(span.text in row.masked)
    assert (
        sum(masked_flags) >= 0.9 * len(masked_flags) > 0
        and sum(preserved_flags) >= 0.8 * len(preserved_flags) > 0
    )

    for field, strings in larger.document_strings.items():
        [pii_type] = {
            rows[line["line_id"], pointer].pii_type for line, pointer, *_ in strings
        }
        rule_based_type, reason = larger.document_classes[field]
        assert pii_type == rule_based_type or (
            {pii_type, rule_based_type} == {"name", None} and reason != "keyword"
        )
