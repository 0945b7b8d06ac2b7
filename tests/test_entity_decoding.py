"""Tests for batch tagging efficiency. The texts and weights are synthetic."""

import numpy as np

from understudy.learning import entity_tagger
from understudy.learning.entity_tagger import N_TAGS, EntityTagger


def test_duplicate_texts_in_batch_are_decoded_once(calls_of):
    weights = np.random.default_rng(0).integers(-999, 999, (100_010, N_TAGS), np.int32)
    recognize = EntityTagger({}, np.arange(100_000), weights).recognizer
    texts = ["ask Eva Luz", "", "Rui Paz Ltd", "ask Eva Luz", ""]
    expected = [recognize([text])[0] for text in texts]
    tokenizer_calls = calls_of(entity_tagger, "Tokens")
    assert recognize(texts) == expected and any(expected)
    assert sorted(text for batch, _ in tokenizer_calls for text in batch) == sorted(
        set(texts)
    )
