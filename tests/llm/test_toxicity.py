"""Tests for toxicity scoring. The insults are synthetic and inserted into generated text."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_document,
    create_df,
    prose,
    collect_row_counts,
)
from understudy.llm import queries
from understudy.llm.correlated_votes import CorrelatedVotes
from understudy.llm.saved_models import load_model, save_model
from understudy.llm.toxicity import (
    MAX_VOTERS,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from understudy.llm.toxicity_voters import BUILT_IN_VOTERS, BagsOfWords, Voter

LABELS_SCHEMA = "doc_id long, toxic int"
SYNTHETIC_INSULTS = ["blorpo", "blorpa", "blorpist", "blorped", "snargle"]


def make_text_with_insults(insults, seed):
    rng = random.Random(seed)
    words = prose(seed, rng.randint(30, 200)).split()
    for insult in rng.choices(insults, k=2 + len(words) // 40) if insults else ():
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def scores(model, texts):
    return model.scores(pa.array(texts, pa.string()))


@pytest.fixture(scope="module")
def learned(spark):
    """Train without predefined voters on data where a third of rows are toxic near-duplicates."""
    rows = [
        make_document(i, make_text_with_insults(SYNTHETIC_INSULTS * (i % 8 == 0), i))
        for i in range(800)
    ]
    rows += [make_document(8 * i, f"{rows[0][1]} copy{i}") for i in range(200, 600)]
    labels = [(row[0], int(row[0] % 8 == 0)) for row in rows if row[0] % 3]
    labels += [
        (901, 1),
        (902, None),
        (905, 0),
        (905, 0),
        (906, 0),
        (906, 1),
        (None, 1),
        (-5, 1),
    ]
    documents_df = create_df(spark, rows + EDGE_CASE_DOCUMENTS)
    return train_toxicity_model(
        documents_df, create_df(spark, labels, LABELS_SCHEMA), voters=()
    )


def simulate_votes(n_examples):
    """Simulate five independent voters, plus two copying 90% of the worst voter's positive votes."""
    rng = np.random.default_rng(0)
    labels = rng.random(n_examples) < 0.2
    recalls = np.array([0.8, 0.7, 0.6, 0.7, 0.5])
    false_positive_rates = np.array([0.03, 0.05, 0.02, 0.04, 0.15])
    votes = rng.random((n_examples, 5)) < np.where(
        labels[:, None], recalls, false_positive_rates
    )
    correlated_votes = votes[:, [4, 4]] & (rng.random((n_examples, 2)) < 0.9)
    return labels, np.hstack([votes, correlated_votes]).astype(int)


def test_estimates_accuracies_and_correlations_without_labels():
    labels, votes = simulate_votes(100_000)
    distinct_votes, counts = np.unique(votes, axis=0, return_counts=True)
    model = CorrelatedVotes.fit(distinct_votes, counts, np.zeros((len(counts), 2)))
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.recalls == pytest.approx(votes[labels].mean(axis=0), abs=0.02)
    assert model.precisions == pytest.approx(
        labels @ votes / votes.sum(axis=0), abs=0.02
    )
    assert model.parents.tolist() == [-1, -1, -1, -1, -1, 4, 4]
    assert (model.correlations[5:] > 0.9).all() and model.correlations[
        :5
    ] == pytest.approx(0)
    correlated_votes = [0, 0, 0, 0, 1, 1, 1]
    independent_votes = [1, 0, 1, 0, 0, 0, 0]
    assert model.posteriors(
        np.array([correlated_votes, independent_votes])
    ).round().tolist() == [0, 1]


def test_posteriors_match_exhaustive_enumeration():
    labels, votes = simulate_votes(3000)
    model = CorrelatedVotes.fit(
        votes, np.zeros(len(votes)), np.eye(2)[labels.astype(int)]
    )
    vote_patterns = np.array(list(product((0, 1), repeat=7)))
    joint = np.array([[1 - model.prior, model.prior]] * len(vote_patterns))
    for row, (voter, parent) in product(
        range(len(vote_patterns)), enumerate(model.parents)
    ):
        probabilities = model.chances[
            voter, :, vote_patterns[row, parent] if parent >= 0 else 0
        ]
        joint[row] *= probabilities if vote_patterns[row, voter] else 1 - probabilities
    assert joint.sum() == pytest.approx(1)
    assert model.posteriors(vote_patterns) == pytest.approx(
        joint[:, 1] / joint.sum(axis=1)
    )


@pytest.mark.parametrize(
    ("text", "flagging"),
    [
        ("“IDIOTS”, all of them", {"insults"}),
        ("You're such a pathetic loser", {"insults", "contempt", "name_calling"}),
        ("I will find you. SHUT THE DOOR!", {"threat", "shouting"}),
        ("this is sh*t, IMBÉCIL", {"masked_profanity", "foreign_insults"}),
        ("A skilled, foolproof dumbbell exercise in Scunthorpe", set()),
        ("take out the trash" + " and rest" * 400, set()),
        (None, set()),
    ],
    ids=range(7),
)
def test_built_in_voters_flag_expected_texts(text, flagging):
    [votes] = BagsOfWords(pa.array([text], pa.string())).votes(BUILT_IN_VOTERS)
    assert {
        voter.name for voter, vote in zip(BUILT_IN_VOTERS, votes) if vote
    } == flagging


def test_learns_new_insults_from_labels_without_overfitting_to_duplicates(learned):
    assert learned.voters[-1].terms == {"blorp*", "snargle"}
    assert any(entry["depends_on"] for entry in learned.voter_report())
    held_out_seeds = range(5000, 5200)
    assert (
        scores(
            learned,
            [
                make_text_with_insults(["blorpish", "snargle"], i)
                for i in held_out_seeds
            ],
        ).min()
        > 0.5
    )
    assert (
        scores(learned, [make_text_with_insults([], i) for i in held_out_seeds]).max()
        < 0.3
    )


def test_classifier_generalizes_beyond_voters_without_labels(spark):
    insults = ["idiot", "scum", "damn", "snargle"]
    rows = [
        make_document(i, make_text_with_insults(insults * (i % 6 == 0), i))
        for i in range(600)
    ]
    model = train_toxicity_model(create_df(spark, rows).drop("doc_id"))
    clean_text = prose("plain", 60)
    clean_score, new_insult_score, toxic_score = scores(
        model, [clean_text, f"{clean_text} snargle snargle", f"{clean_text} idiot scum"]
    )
    assert clean_score < 0.1 and new_insult_score > clean_score and toxic_score > 0.5


def test_scores_edge_case_rows_on_full_text(spark, learned):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        make_document(1, LONG_TEXT + " snargle blorpo" * 3000),
    ]
    scored_rows = score_toxicity(create_df(spark, rows), learned).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert row.score == pytest.approx(scores(learned, [row.text or ""])[0])
        assert 0 <= row.score <= 1 and (row.score > 0.3) == (row.doc_id == 1)
    assert collect_row_counts(
        drop_toxic(create_df(spark, rows), learned, 0.3)
    ) == collect_row_counts(create_df(spark, rows[:-1]))


def test_save_and_load_preserves_scores(spark, learned, tmp_path):
    save_model(spark, learned, f"{tmp_path}/model.json")
    loaded = load_model(spark, ToxicityModel, f"{tmp_path}/model.json")
    texts = [
        make_text_with_insults(SYNTHETIC_INSULTS, 1),
        make_text_with_insults([], 2),
        None,
    ]
    assert loaded.voters == learned.voters
    assert scores(loaded, texts).tolist() == scores(learned, texts).tolist()


def test_handles_empty_input_and_rejects_too_many_voters(spark):
    model = train_toxicity_model(
        create_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert scores(model, ["", "idiot"]) == pytest.approx(0.1)
    assert score_toxicity(create_df(spark, []), model).collect() == []
    with pytest.raises(ValueError, match="voters"):
        train_toxicity_model(
            create_df(spark, []), voters=[Voter("any")] * (MAX_VOTERS + 1)
        )


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    dataset_dir = data_dir / "sf0.01"
    labels_df = spark.read.parquet(f"{dataset_dir}/labels.parquet")
    scored_df = queries.score_toxicity(spark, str(dataset_dir))
    confusion_matrix = collect_row_counts(
        scored_df.filter("held_out").join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.8
    )
    assert (
        confusion_matrix[0, 1] / (confusion_matrix[0, 1] + confusion_matrix[0, 0])
        <= 0.02
    )

    flipped_label = F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents_df = spark.read.parquet(f"{dataset_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    documents_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_row_counts(
        queries.score_toxicity(spark, str(tmp_path))
    ) == collect_row_counts(scored_df)
