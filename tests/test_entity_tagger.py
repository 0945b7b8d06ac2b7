"""Tests for the sequence tagging model. All examples are synthetic."""

from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.support.awkward_rows import PROSE
from tests.support.samples import LEXICON, assert_same_rows, create_df
from tests.test_learning import EXAMPLES_SCHEMA, NAMES, make_labeled_example
from understudy.learning import entity_tagger
from understudy.learning import tokens as tokenizing
from understudy.learning.annotations import evaluate_entities, annotated_entities
from understudy.learning.chains import SequenceBatch
from understudy.learning.descent import minimize
from understudy.learning.entity_tagger import N_TAGS, EntityTagger

ROWS = [
    make_labeled_example("🙂 ask ", case(n), " today.", "PER")
    for n in NAMES
    for case in (str, str.lower)
]
ROWS += [
    make_labeled_example("ask ", f"{name} e Filhos Lda", " today.", "ORG")
    for name in NAMES
]
ROWS += [
    make_labeled_example("made in ", f"Vila {name.split()[1]}", ", sadly.", "LOC")
    for name in NAMES
]
ROWS += [
    ("", None),
    (None, []),
    ("x", [None, (None, 1, "PER"), (0, 1, "odd"), (5, 9, "PER")]),
]
ROWS += [("a b c", [(0, 5, "PER"), (2, 3, "LOC"), (2, 3, "LOC")])]


@pytest.fixture(scope="module")
def tagger(spark):
    return EntityTagger.train(create_df(spark, EXAMPLES_SCHEMA, *ROWS), LEXICON)


@pytest.mark.parametrize("seed", range(5))
def test_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    lengths = [3, 1, 5, 2, 5]
    scores = rng.normal(size=(sum(lengths), 3))
    transitions = rng.normal(size=(4, 3))
    starts = np.cumsum([0, *lengths[:-1]])
    batch = SequenceBatch(np.isin(np.arange(len(scores)), starts))
    best_tags = batch.best_tags(scores, transitions)
    marginals, log_normalizers = batch.pair_chances(scores, transitions)

    for tokens in (np.arange(start, start + n) for start, n in zip(starts, lengths)):
        weights, expected = {}, np.zeros_like(marginals)
        for tags in product(range(3), repeat=len(tokens)):
            prev_tags = (-1, *tags[:-1])
            weights[tags] = np.exp(
                scores[tokens, tags].sum() + transitions[prev_tags, tags].sum()
            )
            expected[tokens, prev_tags, tags] += weights[tags]
        assert tuple(best_tags[tokens]) == max(weights, key=weights.get)
        assert marginals[tokens] == pytest.approx(
            expected[tokens] / sum(weights.values())
        )
        assert log_normalizers[tokens].sum() == pytest.approx(
            np.log(sum(weights.values()))
        )


def test_distributed_gradient_matches_finite_difference(spark):
    examples_df = create_df(spark, EXAMPLES_SCHEMA, *ROWS).selectExpr(
        "body", f"{annotated_entities()} AS marked"
    )
    tokens_df = examples_df.mapInArrow(
        partial(entity_tagger._encode_examples, {}), entity_tagger._TOKENS_SCHEMA
    )
    slots, _ = entity_tagger._find_frequent_slots(tokens_df)
    weights, direction = np.random.default_rng(0).normal(
        0, 0.1, (2, len(slots) + 10, N_TAGS)
    )
    evaluate = partial(entity_tagger.loss_and_gradient, tokens_df, slots)
    loss_delta = (
        evaluate(weights + direction / 100)[0] - evaluate(weights - direction / 100)[0]
    )
    assert loss_delta * 50 == pytest.approx(
        (evaluate(weights)[1] * direction).sum(), rel=1e-3
    )


def test_minimize_converges_on_ill_conditioned_quadratic():
    curvature = np.geomspace(1, 1e4, 20)
    center = np.arange(20.0)

    def quadratic(point):
        return (curvature * (point - center) ** 2).sum() / 2, curvature * (
            point - center
        )

    assert minimize(quadratic, np.sqrt(curvature), 100) == pytest.approx(
        center, abs=1e-3
    )


def test_labels_depend_on_following_tokens(tagger):
    texts = ["ask Zed Quill today.", "ask Zed Quill e Filhos Lda today."]
    texts += ["made in Vila Zed, sadly."]
    assert tagger.recognizer(texts) == [
        [(4, 13, "PER")],
        [(4, 26, "ORG")],
        [(8, 16, "LOC")],
    ]


def test_spans_are_disjoint_and_do_not_depend_on_other_texts(tagger):
    texts = [*filter(None, PROSE), "", " \n", "ask Ana Reis today. " * 20_000]
    batch_spans = tagger.recognizer(texts)
    assert batch_spans == [tagger.recognizer([text])[0] for text in texts]
    assert batch_spans[-3:-1] == [[], []] and len(batch_spans[-1]) == 20_000
    for text, spans in zip(texts, batch_spans):
        assert all(text[start:end].strip() for start, end, _ in spans)
        assert all(span[1] <= next_span[0] for span, next_span in zip(spans, spans[1:]))


def test_recognizer_caches_token_features_across_batches(tagger, monkeypatch):
    featurized = []
    original_traits = tokenizing._traits
    monkeypatch.setattr(
        tokenizing,
        "_traits",
        lambda *args: featurized.append(args[0]) or original_traits(*args),
    )
    recognizer = tagger.recognizer
    for _ in range(3):
        assert recognizer(["ask Zed Quill today."]) == [[(4, 13, "PER")]]
    assert featurized == ["ask ", "Zed ", "Quill ", "today", "."]
    assert recognizer([]) == []


def test_vocabulary_resets_when_full(monkeypatch):
    texts = ["one two three four five one two"]
    expected = np.stack(list(tokenizing.Tokens(texts).features()))
    monkeypatch.setattr(tokenizing, "_MOST_PIECES", 3)
    vocabulary = tokenizing.Vocabulary()
    assert (
        np.stack(list(tokenizing.Tokens(texts, vocabulary).features())) == expected
    ).all()
    assert len(vocabulary) <= 3


def test_transition_matrix_is_built_once_per_task(monkeypatch):
    person = {"start_pos": 4, "end_pos": 7, "label": "PER"}
    examples = pa.record_batch(
        {"body": ["ask Zed today."] * 1200, "marked": [[person]] * 1200}
    )
    calls = []
    original_transitions = entity_tagger._transitions
    monkeypatch.setattr(
        entity_tagger,
        "_transitions",
        lambda weights: calls.append(1) or original_transitions(weights),
    )

    def compute_gradient(batch):
        tokens = entity_tagger._encode_examples({}, [batch])
        (sums,) = entity_tagger._compute_partial_gradient(
            np.arange(9990), np.zeros((10_000, N_TAGS)), tokens
        )
        return np.column_stack(sums.columns[1:])

    assert (compute_gradient(examples) == 1200 * compute_gradient(examples[:1])).all()
    assert len(calls) == 2


def test_model_is_unchanged_by_input_order_and_save_load(spark, tagger, tmp_path):
    shuffled_df = create_df(spark, EXAMPLES_SCHEMA, *reversed(ROWS)).repartition(3)
    EntityTagger.train(shuffled_df, LEXICON).save(spark, f"{tmp_path}/model.json")
    loaded = EntityTagger.load(spark, f"{tmp_path}/model.json")
    assert (loaded.slots == tagger.slots).all() and (
        loaded.weights == tagger.weights
    ).all()


def test_training_requires_examples(spark):
    with pytest.raises(ValueError, match="no examples"):
        EntityTagger.train(create_df(spark, EXAMPLES_SCHEMA, ("", None)))


def test_evaluation_requires_exact_offsets_and_label(spark):
    gold_entities = [
        (0, 3, "PER"),
        (0, 3, "PER"),
        (4, 7, "LOC"),
        (8, 9, "PER"),
        None,
        (1, None, "PER"),
    ]
    predicted = (
        "array(entities[0], named_struct('start_pos', 4, 'end_pos', 7, 'label', 'ORG'))"
    )
    assert_same_rows(
        evaluate_entities(
            create_df(spark, EXAMPLES_SCHEMA, ("one two 3", gold_entities)), predicted
        ),
        [
            ("PER", 2, 1, 1, 1.0, 0.5, 2 / 3),
            ("LOC", 1, 0, 0, None, 0.0, 0.0),
            ("ORG", 0, 1, 0, 0.0, None, 0.0),
            ("MISC", 0, 0, 0, None, None, None),
            ("*", 3, 2, 1, 0.5, 1 / 3, 0.4),
        ],
    )


def test_few_long_examples_do_not_slow_every_batch():
    bodies = (["ask Zed today."] * 499 + ["and so on " * 50]) * 6
    examples = pa.record_batch({"body": bodies, "marked": [[]] * len(bodies)})
    batches = list(
        entity_tagger._unpack_token_batches(
            entity_tagger._encode_examples({}, [examples])
        )
    )
    lengths = [
        np.diff(np.flatnonzero(is_start), append=len(is_start))
        for *_, is_start in batches
    ]
    assert sorted(np.concatenate(lengths)) == [4] * 2994 + [150] * 6
    assert sum(map(max, lengths)) < 400


@pytest.mark.parametrize("most_tokens", [60, 10**6])
def test_slot_accumulator_sums_are_exact(monkeypatch, most_tokens):
    monkeypatch.setattr(entity_tagger, "_MOST_TOKENS_IN_FLOATS", most_tokens)
    rng = np.random.default_rng(0)
    selected_slots = np.array([1, 4, 6])
    accumulator = entity_tagger._SlotAccumulator(selected_slots)
    expected = np.zeros((7, N_TAGS), np.int64)
    for _ in range(3):
        features = rng.integers(7, size=(5, 50))
        errors = rng.integers(-(2**20), 2**20, (N_TAGS, 50))
        accumulator.add(features, errors.astype(float))
        np.add.at(expected, features, errors.T)
    assert (accumulator.totals() == expected[selected_slots]).all()
