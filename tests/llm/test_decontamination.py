import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_document,
    create_df,
    get_physical_plan,
    query_duckdb,
    collect_row_counts,
)
from understudy.llm import queries, sql
from understudy.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_spans,
)
from understudy.llm.fm_index import FmIndex, suffix_array

ITEMS_SCHEMA = "item_id long, text string"
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split_words(text):
    return WORD.findall((text or "").encode().lower())


def brute_force_contamination(text, items, window):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    ids_by_ngram = {}
    for item_id, item_text in items:
        item_words = split_words(item_text)
        for start in range(max(len(item_words) - window + 1, bool(item_words))):
            label = "" if item_id is None else str(item_id)
            ids_by_ngram.setdefault(
                tuple(item_words[start : start + window]), set()
            ).add(label)
    for length in set(map(len, ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if ids := ids_by_ngram.get(tuple(words[start : start + length])):
                matched_positions.update(range(start, start + length))
                matched_ids |= ids
    return len(words), len(matched_positions), sorted(matched_ids)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=200),
    st.lists(st.integers(-1, 5), min_size=1, max_size=4),
)
def test_fm_index_finds_every_occurrence(symbols, phrase):
    text = [symbol + 1 for symbol in symbols] + [0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )

    index = FmIndex(np.array(symbols, np.int64), sample_rate=5)
    [row], [count] = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(row, row + count))) == expected


@pytest.mark.parametrize("shard_bytes", [200, 1 << 22])
def test_matches_brute_force(spark, shard_bytes):
    rng = random.Random(4)

    def generate_text(n_words):
        words = rng.choices(["a", "B", "b", "É", "é", "7"], k=n_words)
        return "".join(rng.choice([" ", ", ", "_", "\n"]) + word for word in words)[1:]

    items = [(i, generate_text(rng.randint(3, 9))) for i in range(1, 14)]
    items += [
        items[0],
        (2, items[4][1]),
        (None, "7 7"),
        (20, None),
        (21, "?!"),
        (22, "unseen"),
    ]
    items += [(23, LONG_TEXT[-60:])]
    rows = [
        make_document(i, generate_text(rng.randint(0, 60))) for i in range(80)
    ] + EDGE_CASE_DOCUMENTS
    annotated_df = find_contamination(
        create_df(spark, rows), create_df(spark, items, ITEMS_SCHEMA), 4, shard_bytes
    )
    results = annotated_df.select("text", "n_words", "n_hit", "item_ids").collect()
    assert len(results) == len(rows)
    for row in results:
        assert tuple(row[1:]) == brute_force_contamination(row.text, items, 4)


def test_contaminated_spans_are_merged_and_removed(spark):
    items_df = create_df(spark, [(1, "a b c d"), (2, "x é")], ITEMS_SCHEMA)
    texts = ["😀 A, b c d! X é; keep a b", "c d a b c", "x é", "x é", "clean", None]
    documents_df = create_df(
        spark, [make_document(i, text) for i, text in enumerate(texts)], partitions=1
    )
    annotated_df = find_contamination(documents_df, items_df, window=3)
    cleaned_rows = remove_spans(annotated_df).orderBy("doc_id").collect()
    assert [tuple(span) for span in cleaned_rows[0].spans] == [(2, 15)]
    assert [row.text for row in cleaned_rows] == [
        "😀 ; keep a b",
        "c d ",
        "",
        "",
        "clean",
        None,
    ]

    filtered_df = drop_contaminated(documents_df, items_df, window=3)
    assert collect_row_counts(filtered_df) == collect_row_counts(
        documents_df.filter("doc_id >= 4")
    )


def test_empty_tables(spark):
    documents_df = create_df(spark, [make_document(1, "a b")])
    items_df = create_df(spark, [(1, "a")], ITEMS_SCHEMA)
    assert collect_row_counts(
        find_contamination(documents_df, items_df.limit(0)), "n_words", "n_hit"
    ) == {(2, 0): 1}
    assert find_contamination(documents_df.limit(0), items_df).collect() == []


def test_plan_has_one_udf_evaluation_and_no_shuffle(spark, corpus):
    tables = (
        spark.read.parquet(f"{corpus}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    plan = get_physical_plan(drop_contaminated(*tables))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_corpus_contamination_matches_reference_sql(spark, corpus):
    expected = query_duckdb(
        sql.load_statement("benchmark_passages"), corpus, "documents", "benchmark"
    )
    assert any(row[-1] for row in expected)
    assert (
        collect_row_counts(queries.find_benchmark_passages(spark, corpus)) == expected
    )
