"""Tests for periodic run detection. All texts are synthetic."""

import time
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import (
    collapsed,
    summarize_runs,
    find_periodic_runs,
    words_of,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_document,
    create_df,
    get_physical_plan,
    prose,
    collect_row_counts,
)
from understudy.llm.fm_index import suffix_array
from understudy.llm.maximal_pairs import lcp_array, overlapping_pairs
from understudy.llm.periodic_runs import (
    Repetition,
    collapse_runs,
    find_runs,
    find_word_runs,
)
from understudy.llm.queries import describe_runs
from understudy.llm.words import WHITE_SPACE, split_words

NO_DEADLINE_SETTINGS = settings(
    deadline=None, database=None, suppress_health_check=[HealthCheck.too_slow]
)
UNITS = st.lists(st.sampled_from("abc"), min_size=1, max_size=4)
REPEATS = st.recursive(
    UNITS,
    lambda inner: st.builds(
        lambda parts, n_repeats: sum(parts, []) * n_repeats,
        st.lists(inner, max_size=3),
        st.integers(1, 6),
    ),
    max_leaves=6,
).map(lambda words: words[:300])


def detect_runs(texts, thresholds=Repetition()):
    words = split_words(pa.array(texts), WHITE_SPACE, lower_case=False)
    starts, periods, lengths = (
        column.tolist() for column in find_word_runs(words, thresholds)
    )
    return list(zip(starts, lengths, periods))


@settings(NO_DEADLINE_SETTINGS, max_examples=400)
@given(st.lists(REPEATS, min_size=1, max_size=3), st.integers(1, 9), st.integers(2, 5))
def test_runs_match_brute_force(texts, min_words, min_repeats):
    expected, word_offset = [], 0
    for words in texts:
        runs = find_periodic_runs(words, min_words, min_repeats)
        expected += [
            (word_offset + start, length, period) for start, length, period in runs
        ]
        word_offset += len(words)
    thresholds = Repetition(min_words, min_repeats)
    assert detect_runs([" ".join(words) for words in texts], thresholds) == expected


@NO_DEADLINE_SETTINGS
@given(REPEATS)
def test_lcp_array_is_exact_and_all_pairs_are_maximal(words):
    symbols = [*map(ord, words), 0]
    suffix_order = suffix_array(np.array(symbols))
    adjacent_suffixes = zip(suffix_order, suffix_order[1:])
    expected_lcp = [
        len(commonprefix([symbols[i:], symbols[j:]])) for i, j in adjacent_suffixes
    ]
    assert lcp_array(np.array(symbols), suffix_order).tolist() == [0, *expected_lcp]
    for start, distance, length in overlapping_pairs(np.array(symbols), 2, 1):
        assert length == len(
            commonprefix([symbols[start:], symbols[start + distance :]])
        )
        assert symbols[start - 1] != symbols[start + distance - 1]
        assert length >= max(2, distance)


@pytest.mark.parametrize(
    ("text", "n_runs"),
    [
        ("a " * 200_000, 1),
        (" ".join(f"x{i} a a a a a a" for i in range(30_000)), 30_000),
        (" ".join(f"x{i} b c d e f g" for i in range(30_000)), 0),
        (("a " * 400 + "b ") * 400, 401),
    ],
    ids=["one word", "many short runs", "one phrase everywhere", "runs inside a run"],
)
def test_repetitive_texts_do_not_take_quadratic_time(text, n_runs):
    start_time = time.process_time()
    assert len(detect_runs([text])) == n_runs
    assert time.process_time() - start_time < 15


def test_finds_runs_per_row_for_edge_cases(spark):
    rows = [row for row in EDGE_CASE_DOCUMENTS if row[1] != LONG_TEXT]
    rows += [
        make_document(1, "A a a a a a"),
        make_document(2, "go 😀\tgo 😀\n go 😀 go 😀 go stop"),
    ] * 2
    rows += [
        make_document(3, "no\xa0break " * 6),
        make_document(4, "a a a a a a b b b b b b"),
    ]
    documents_df = create_df(spark, rows).selectExpr(
        "*", "'extra' AS runs", "'extra' AS collapsed"
    )

    runs_df = find_runs(documents_df)
    assert "Exchange hashpartitioning" not in get_physical_plan(runs_df)
    assert runs_df.count() == len(rows)
    for row in runs_df.collect():
        words = words_of(row.text)
        runs = find_periodic_runs(words)
        assert (row.n_words, row.runs, row.collapsed) == (
            len(words),
            runs,
            collapsed(words, runs),
        )
    expected = Counter(summarize_runs(row[0], words_of(row[1])) for row in rows)
    assert collect_row_counts(describe_runs(documents_df)) == expected


def test_finds_run_at_end_of_long_text(spark):
    repeated_suffix = f" {prose('loop', 30_000)}" * 4
    [row] = find_runs(
        create_df(spark, [make_document(1, f"{LONG_TEXT} then{repeated_suffix}")])
    ).collect()
    assert row.runs == [(200_001, 120_000, 30_000)]
    assert row.collapsed == f"{LONG_TEXT} then {prose('loop', 30_000)}"


def test_collapse_modifies_only_texts_with_runs(spark):
    rows = [
        make_document(1, "well,\n" + "ha " * 9 + "good"),
        make_document(2, "two  lines\nstay"),
    ]
    documents_df = create_df(spark, [*rows, make_document(3, None)])
    result_df = collapse_runs(documents_df)
    assert result_df.dtypes == documents_df.dtypes
    assert collect_row_counts(result_df, "text", "n_chars") == Counter(
        [("well, ha good", 13), ("two  lines\nstay", 15), (None, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert describe_runs(create_df(spark, [])).collect() == []
