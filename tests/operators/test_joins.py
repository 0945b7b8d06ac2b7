"""Tests for join and matching operators, against brute-force references and under data skew."""

import random
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from tests.support import brute_force as bf
from tests.support.samples import (
    assert_same_rows,
    cells,
    get_final_plan,
    create_df,
    evaluate_in_id_order,
    create_text_df,
)
from understudy.functions.characters import WORD
from understudy.operators.components import connected_components
from understudy.operators.lexicon_growth import grow_lexicon
from understudy.operators.persons import extract_identifiers
from understudy.operators.phrases import PhraseIndex, _sizes
from understudy.operators.prose import SpanFinder, names_on_file
from understudy.operators.spelling import find_fuzzy_matches
from understudy.sources.workspace import Scratch


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def as_if_large(spark):
    """Return a session with auto-broadcast disabled and skew thresholds lowered for test data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    return session


def test_phrase_search_finds_every_occurrence_of_any_length(spark):
    rng = random.Random(3)
    values = ["".join(rng.choices("abé  +.", k=300)) for _ in range(40)]
    starts = [(rng.choice(values), rng.randrange(250)) for _ in range(400)]
    phrases = {
        value[start : start + rng.choice([1, 3, 6, 55, 60, 120])]
        for value, start in starts
    }
    index = PhraseIndex(create_df(spark, "phrase string", *zip(phrases)), f"[{WORD}]")
    matcher = bf.PhraseMatcher(phrases)
    expected = [
        (i, v[slice(*span)])
        for i, v in enumerate(values)
        for span in matcher.everywhere(v)
    ]
    assert max(len(phrase) for _, phrase in expected) == 120
    assert_same_rows(
        index.search(create_text_df(spark, values)).select("id", "phrase"), expected
    )


@pytest.mark.parametrize("is_stored", [False, True])
def test_prefix_only_matches_are_filtered_before_shuffle(spark, tmp_path, is_stored):
    phrases = ["The" + " end" * n for n in range(1, 9)]
    index = PhraseIndex(
        create_df(spark, "phrase string", *zip(phrases)), f"[{WORD}]", ignore_case=True
    )
    if is_stored:
        index = index.stored_in(str(tmp_path))
    text_df = create_text_df(
        spark, ["".join(f"the {n} " for n in range(500)) + "THE END"]
    )
    assert index._runs(text_df).count() == 1
    assert_same_rows(
        index.search(text_df).select("phrase", "written"), [("The end", "THE END")]
    )


def test_candidate_sizes_are_capped_at_longest_phrase_per_word(spark):
    cases = [
        (bitmask, n)
        for n in range(1, 33)
        for bitmask in (1 << n, (2 << n) - 2, 1 << n | 1 << 40)
    ]
    cases.append((1 << 40, 1))
    df = create_df(
        spark, "id int, bits bigint", *enumerate(bitmask for bitmask, _ in cases)
    )
    assert evaluate_in_id_order(df, _sizes("bits")) == [
        list(range(1, n + 1)) for _, n in cases
    ]


def test_hot_name_and_row_keys_use_skew_joins(as_if_large):
    skewed_df = as_if_large.range(200_000).selectExpr(
        "IF(id % 3 = 0, 'ask Eva', NULL) AS text"
    )
    finder = SpanFinder(names_on_file(cells(as_if_large, ["Eva"])))
    count_df = finder.find(skewed_df, "text").selectExpr("sum(array_size(segments))")
    joins = [
        line
        for line in get_final_plan(count_df).splitlines()
        if "SortMergeJoin" in line
    ]
    assert len(joins) == 2
    assert all("skew=true" in join for join in joins)
    assert count_df.first()[0] == 3 * 66_667


def test_connected_components_on_chains_stars_and_random_edges(spark, scratch):
    rng = random.Random(5)
    edges = [
        *pairwise(range(3000)),
        *((-1, -leaf) for leaf in range(2, 500)),
        *((rng.randrange(5000, 7000), rng.randrange(7000, 8000)) for _ in range(1200)),
    ]
    components_df = connected_components(
        create_df(spark, "a bigint, b bigint", *edges), scratch
    )
    min_node_df = components_df.selectExpr(
        "node", "min(node) OVER (PARTITION BY component)"
    )
    assert_same_rows(min_node_df, bf.lowest_reachable(edges).items())


def test_connected_components_ignores_self_loops(spark, scratch):
    assert connected_components(
        create_df(spark, "a bigint, b bigint", (1, 1)), scratch
    ).isEmpty()


def test_identifier_shared_by_over_ten_records_is_dropped_as_placeholder(spark):
    rows = [(i, " Ten@x" if i < 10 else None, "+351 961-234-567") for i in range(11)]
    records_df = create_df(spark, "id bigint, mail string, phone string", *rows)
    identifiers_df = extract_identifiers(records_df, "id", "mail", "phone")
    assert_same_rows(identifiers_df, [(i, "ten@x", 0) for i in range(10)])
    assert "row_number(), 11, Partial" in get_final_plan(identifiers_df)


def test_fuzzy_matching_finds_all_pairs_at_edit_distance_one(spark):
    short_values = [
        "".join(letters) for n in (8, 9) for letters in product("a🙂", repeat=n)
    ]
    long_value = "".join(random.Random(1).choices("abc", k=700))
    edits = product((0, 3, 350, 699), ("", "z"), (0, 1, 2))
    typos = [
        long_value[:i] + inserted + long_value[i + n_deleted :]
        for i, inserted, n_deleted in edits
    ]
    known = {*short_values[::3], long_value}
    candidates = set(short_values + typos) - known
    expected = [
        (v, k, 1) for v in candidates for k in known if bf.is_within_one_edit(v, k)
    ]
    assert_same_rows(
        find_fuzzy_matches(cells(spark, candidates), cells(spark, known)), expected
    )


def test_learned_words_count_toward_support_only_from_next_iteration(spark, scratch):
    lexicon_df = create_df(
        spark, "kind string, word string", ("given", "Ana"), ("given", "Rui")
    )
    names = [
        "Ana Xa",
        "Rui de Xa",
        "Ana Xo",
        "Rui Xo",
        "Zed Xa",
        "Zed Xo",
        "Ana Solo",
        "Ana Solo",
    ]
    learned_df = grow_lexicon(
        cells(spark, names), lexicon_df.union(lexicon_df), scratch
    )
    assert_same_rows(
        learned_df,
        [("family", "Xa", 1, 2), ("family", "Xo", 1, 2), ("given", "Zed", 2, 2)],
    )
    assert learned_df.agg(F.max("round_no")).first()[0] == 2
