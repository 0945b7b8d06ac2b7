import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    create_df,
    prose,
    collect_row_counts,
)
from understudy.llm import queries
from understudy.llm.frames import stratified_sample
from understudy.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    ngram_counts,
    train_language_model,
)
from understudy.llm.logistic import Ftrl, SparseRows

LANGUAGES = ("de", "en", "fr")
TRAINING_DOCUMENTS = [
    make_document(i, prose(i, 20, lang), lang) for i in range(30) for lang in LANGUAGES
]


@pytest.fixture(scope="module")
def language_model(spark):
    return train_language_model(
        create_df(spark, TRAINING_DOCUMENTS + EDGE_CASE_DOCUMENTS)
    )


def make_noisy_examples(seed, n_rows):
    """Generate examples where features 0 and 1 predict 80% of labels and the rest are noise."""
    rng = np.random.default_rng(seed)
    signal_features = rng.integers(0, 2, n_rows)
    rows = [
        [feature, *(2 + rng.choice(2000, 10, replace=False))]
        for feature in signal_features
    ]
    return SparseRows.of_sets(rows), signal_features ^ (rng.random(n_rows) < 0.2)


def test_ngrams_are_counted_within_each_text():
    counts = ngram_counts(pa.array(["Ab, ab!", None, "É😀é", "", "ab ab"]))
    features, values = (
        np.split(x, counts.offsets[1:]) for x in (counts.features, counts.values)
    )
    for row, padded in enumerate([" ab ab ", " ", " é😀é ", " ", " ab ab "]):
        ngrams = Counter(
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        )
        assert sorted(values[row]) == sorted(ngrams.values())
    assert (features[0] == features[4]).all()


def test_l1_penalty_selects_only_informative_features():
    rows, labels = make_noisy_examples(1, 1000)
    sparse_model = Ftrl(l1=15).fit(rows, np.eye(2)[labels], 2002)
    assert np.flatnonzero(sparse_model.columns >= 0).tolist() == [0, 1]


def test_calibration_corrects_overconfident_model():
    (train_rows, train_labels), (test_rows, test_labels) = make_noisy_examples(
        1, 1000
    ), make_noisy_examples(3, 4000)
    model = Ftrl(alpha=2, l1=0).fit(train_rows, np.eye(2)[train_labels], 2002)
    calibrated = model.calibrated(*make_noisy_examples(2, 4000))
    accuracy = (model.probabilities(test_rows).argmax(axis=1) == test_labels).mean()
    assert model.probabilities(test_rows).max(axis=1).mean() > accuracy + 0.1
    assert calibrated.probabilities(test_rows).max(axis=1).mean() == pytest.approx(
        accuracy, abs=0.04
    )


def test_stratified_sample_is_bounded_balanced_and_deduplicated(spark):
    rows = [make_document(i, f"text {i}") for i in range(900)] + [
        make_document(0, "copy", "de")
    ] * 500
    rows += [make_document(i, f"wort {i}", "de") for i in range(60)]
    sample = collect_row_counts(
        stratified_sample(create_df(spark, rows), "lang", "text", 40), "lang", "text"
    )
    assert len(sample) == sample.total() == 40
    assert 12 <= sum(lang == "de" for lang, _ in sample) <= 28
    reordered_df = create_df(spark, rows[::-1], partitions=5)
    assert (
        collect_row_counts(
            stratified_sample(reordered_df, "lang", "text", 40), "lang", "text"
        )
        == sample
    )


def test_identifies_language_of_unseen_documents_from_full_text(spark, language_model):
    rows = [
        make_document(i, prose(-i, 8, lang), "wrong", lang)
        for i in range(1, 9)
        for lang in LANGUAGES
    ]
    rows.append(
        make_document(99, f"{'thering ' * 3000}{prose(0, 3000, 'fr')}", "en", "fr")
    )
    for row in identify_languages(create_df(spark, rows), language_model).collect():
        assert row.lang_pred == row.source and 0.65 < row.score <= 1


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, language_model):
    documents_df = create_df(spark, EDGE_CASE_DOCUMENTS)
    for row in identify_languages(documents_df, language_model).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred, row.score > 0) == (
            ("en", True) if has_letter else ("und", False)
        )
    rows_with_letters = collect_row_counts(documents_df.filter("text RLIKE '[a-z]'"))
    assert (
        collect_row_counts(filter_by_language_score(documents_df, language_model))
        == rows_with_letters
    )
    assert filter_by_language_score(
        create_df(spark, [make_document(1, "совсем иной")]), language_model
    ).isEmpty()


def test_untrained_model_predicts_undetermined_and_keeps_all_rows(spark):
    untrained_model = train_language_model(create_df(spark, []))
    documents_df = create_df(spark, [make_document(1, "some text", None)])
    assert collect_row_counts(
        identify_languages(documents_df, untrained_model), "lang_pred", "score"
    ) == {("und", 0): 1}
    assert filter_by_language_score(documents_df, untrained_model).count() == 1
    assert identify_languages(create_df(spark, []), untrained_model).collect() == []


def test_held_out_accuracy_on_corpus(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    labels_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out_df = (
        queries.identify_languages(spark, corpus_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    n_rows, accuracy, confidence = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))", "avg(score)"
    ).first()
    assert n_rows > 250 and accuracy >= 0.97 and abs(confidence - accuracy) < 0.03


def test_ftrl_matches_published_update_rule():
    rng = np.random.default_rng(5)
    ftrl = Ftrl(l1=0.3, epochs=2, least_updates=0)
    dense = rng.random((40, 6)) < 0.4
    targets = np.eye(3)[rng.integers(3, size=40)]
    examples, (z, n) = np.column_stack([dense, np.ones(40)]), np.zeros((2, 7, 3))

    def compute_weights():
        denominator = (ftrl.beta + np.sqrt(n)) / ftrl.alpha + ftrl.l2
        return np.where(abs(z) <= ftrl.l1, 0, (np.sign(z) * ftrl.l1 - z) / denominator)

    def predict_proba(x):
        return np.exp(x @ compute_weights()) / np.exp(x @ compute_weights()).sum(
            axis=-1, keepdims=True
        )

    shuffle_rng = np.random.default_rng(0)
    for row in [*shuffle_rng.permutation(40), *shuffle_rng.permutation(40)]:
        gradient = np.outer(examples[row], predict_proba(examples[row]) - targets[row])
        z += (
            gradient
            - (np.sqrt(n + gradient**2) - np.sqrt(n)) / ftrl.alpha * compute_weights()
        )
        n += gradient**2
    rows = SparseRows.of_sets([np.flatnonzero(row) for row in dense])
    model = ftrl.fit(rows, targets, 6)
    assert model.probabilities(rows) == pytest.approx(predict_proba(examples), abs=1e-6)


def test_held_out_labels_do_not_affect_predictions(spark, corpus, tmp_path):
    predictions = collect_row_counts(queries.identify_languages(spark, corpus))
    assert all(row[1] == (zlib.crc32(b"%d" % row[0]) % 3 == 1) for row in predictions)
    held_out_ids = [row[0] for row in predictions if row[1]]
    documents_df = spark.read.parquet(f"{corpus}/documents.parquet")
    relabelled_lang = F.when(F.col("doc_id").isin(held_out_ids), "xx").otherwise(
        F.col("lang")
    )
    documents_df.withColumn("lang", relabelled_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        collect_row_counts(queries.identify_languages(spark, str(tmp_path)))
        == predictions
    )


def test_language_ties_are_broken_alphabetically(spark, language_model):
    classifier = language_model.classifier
    uniform_classifier = replace(
        classifier, weights=0 * classifier.weights, bias=0 * classifier.bias
    )
    model = replace(language_model, classifier=uniform_classifier)
    row = identify_languages(create_df(spark, TRAINING_DOCUMENTS[1:2]), model).first()
    assert (row.lang_pred, row.score) == ("de", pytest.approx(1 / 3))


def test_raises_when_language_count_exceeds_sample_size(spark):
    with pytest.raises(ValueError, match="every value of lang"):
        train_language_model(create_df(spark, TRAINING_DOCUMENTS), sample_rows=2)
