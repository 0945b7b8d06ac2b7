import os
import random
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    create_df,
    prose,
    collect_row_counts,
)
from understudy.llm import queries, tokenization
from understudy.llm.packing import assemble_sequences, pack
from understudy.llm.packing_plan import (
    best_fit_decreasing,
    fit_patterns,
    plan_sequences,
)
from understudy.llm.tokenization import tokenize_into_pieces

PIECES_SCHEMA = "doc_id long, piece int, length long"


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_expected_pieces(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    pieces = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            pieces[doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()] += 1
    return pieces


def check_and_count_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the count."""
    placements = sorted(
        collect_row_counts(packed_df, "sequence_id", "offset", "length").elements()
    )
    for _, pieces in groupby(placements, lambda placement: placement[0]):
        end = 0
        for _, offset, length in pieces:
            assert offset == end
            end += length
        assert end <= capacity
    return len({placement[0] for placement in placements})


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**10]), min_size=1, max_size=24))
def test_plan_allocates_exactly_one_slot_per_piece(counts):
    slot_counts = np.zeros(len(counts) + 1, np.int64)
    for pattern in plan_sequences(np.array([0, *counts])):
        assert pattern.repeats > 0 and sum(
            length * n for length, n in pattern.runs
        ) <= len(counts)
        for length, n in pattern.runs:
            slot_counts[length] += n * pattern.repeats
    assert slot_counts[1:].tolist() == counts


def test_least_squares_finds_a_packing_that_best_fit_misses():
    histogram = np.zeros(101, np.int64)
    histogram[[40, 30, 36, 32]] = [600, 1200, 300, 600]
    patterns, repeats = fit_patterns(histogram)
    fitted = {
        tuple(lengths): round(n) for lengths, n in zip(patterns.tolist(), repeats)
    }
    assert fitted == {(40, 30, 30): 600, (36, 32, 32): 300}
    assert sum(pattern.repeats for pattern in plan_sequences(histogram)) == 900
    assert sum(pattern.repeats for pattern in best_fit_decreasing(histogram)) > 1000


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_reference_tokenizer(spark, name):
    edge_case_text = "It's ΟΔΟΣ  e\u0301 \u0301x\u00a0y\u2003z\x1c <|endoftext|>a 'll\r\n1.5 İ \u0085 😀"
    rows = [
        make_document(1, edge_case_text),
        make_document(2, "a " * 99),
        make_document(3, "a " * 100),
        *EDGE_CASE_DOCUMENTS,
    ]
    pieces_df = tokenize_into_pieces(
        create_df(spark, rows), get_tokenizer_path(name), end_id=1, capacity=100
    )
    assert collect_row_counts(pieces_df) == compute_expected_pieces(rows, name, 100)


def test_simple_words_bypass_full_tokenizer(calls_of):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    encoder = tokenization._CachingWordEncoder(tokenizer.to_str())
    encoder.encode(pa.array(["one, two!! three. four"]))
    calls = calls_of(encoder, "_by_tokenizer")
    text = "Hello, AÇÃO!! Straße. Привет it's"
    assert encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
    assert calls == [(["it's"],)]
    assert encoder.encode(pa.array([None, " "]))[1].tolist() == [0, 0, 0]


@pytest.mark.parametrize("change", [None, "keeps case", "added token"])
def test_random_word_token_ids_match_reference_tokenizer(change):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    rng = random.Random(2)
    if change == "keeps case":
        tokenizer.normalizer = None
    if change == "added token":
        tokenizer.add_tokens(["b!?"])
    # Generate synthetic words from random characters.
    letters = [*tokenization._LETTERS, *"abEİΣ'1\u0301" * 9, "b!?", "<|endoftext|>"]
    words = (
        rng.choices(letters, k=1 + n % 5)
        + rng.choices(tokenization._PUNCTUATION, k=n % 4)
        for n in range(20_000)
    )
    text = " ".join(map("".join, words))
    ids, _ = tokenization._CachingWordEncoder(tokenizer.to_str()).encode(
        pa.array([text])
    )
    assert ids.tolist() == tokenizer.encode(text).ids


def test_packing_preserves_all_pieces_regardless_of_partitioning(spark):
    rows = [make_document(i, prose(i, i % 45)) for i in range(150)]
    rows += [make_document(7, None)] * 80 + [make_document(None, prose(0, 9))] * 2
    pieces_df = tokenize_into_pieces(
        create_df(spark, rows), get_tokenizer_path("word_bpe_49k.json"), 1, 64
    )
    packed_df = pack(pieces_df, 64, group_tokens=200)
    n_tokens = pieces_df.groupBy().sum("length").first()[0]
    assert check_and_count_sequences(packed_df, 64) <= 1.02 * n_tokens / 64 + 1
    assert collect_row_counts(packed_df, *pieces_df.columns) == collect_row_counts(
        pieces_df
    )
    assert collect_row_counts(
        pack(pieces_df.repartition(5), 64, group_tokens=200)
    ) == collect_row_counts(packed_df)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    packed_df = pack(create_df(spark, [(1, 0, 3), (2, 0, 5)], PIECES_SCHEMA), 8)
    placements = collect_row_counts(packed_df, "sequence_id", "offset", "rank")
    assert placements == {(0, 0, "extra"): 1, (0, 5, "extra"): 1}
    assert pack(create_df(spark, [], PIECES_SCHEMA), 8).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack(create_df(spark, [(1, 0, 9), (2, 0, None)], PIECES_SCHEMA), 8)


def test_corpus_packs_into_minimum_number_of_sequences(spark, corpus):
    rows = spark.read.parquet(f"{corpus}/documents.parquet").collect()
    expected = compute_expected_pieces(rows, "word_bpe_49k.json", 4096)
    packed_df = queries.pack_documents(spark, corpus)
    actual = collect_row_counts(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    )
    assert actual == Counter((*piece[:4], zlib.crc32(piece[4])) for piece in expected)
    assert check_and_count_sequences(packed_df, 4096) == -(
        -sum(piece[3] for piece in expected) // 4096
    )
