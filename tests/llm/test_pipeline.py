"""Tests for the corpus pipeline. The documents and email address defined here are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    create_df,
    prose,
    collect_row_counts,
)
from tests.test_recovery import losing_shuffle_output
from understudy.sources.workspace import store

LEAKED_TEXT = prose("benchmark", 15)
CLEAN_DOCUMENTS = [
    make_document(i, prose(i, 60, lang), lang)
    for i, lang in enumerate(["en", "de", "fr"] * 20)
]
DIRTY_DOCUMENTS = [
    make_document(101, "1234 ... 5678"),
    make_document(102, CLEAN_DOCUMENTS[0][1]),
    make_document(103, CLEAN_DOCUMENTS[3][1] + " thering"),
    make_document(104, f"{prose(104, 30)} {LEAKED_TEXT.upper()}"),
    make_document(105, f"{prose(105, 30)} ana@example.com"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("corpus")
    benchmark_df = create_df(spark, [(1, LEAKED_TEXT)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tables_dir}/benchmark.parquet")
    return str(tables_dir)


def run_all_stages(spark, df, tables_dir, output_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = df = store(stage(spark, df, tables_dir), str(output_dir / name))
    return results


def test_each_stage_affects_only_targeted_documents(spark, tables, tmp_path):
    documents_df = create_df(
        spark, CLEAN_DOCUMENTS + DIRTY_DOCUMENTS + EDGE_CASE_DOCUMENTS
    )
    with losing_shuffle_output(spark):
        *cleaned_dfs, packed_df = run_all_stages(
            spark, documents_df, tables, tmp_path
        ).values()
    assert all(df.dtypes == documents_df.dtypes for df in cleaned_dfs)

    id_counts = [
        collect_row_counts(df, "doc_id") for df in (documents_df, *cleaned_dfs)
    ]
    removed_ids = [
        {doc_id for (doc_id,) in before - after}
        for before, after in zip(id_counts, id_counts[1:])
    ]
    assert removed_ids == [
        {101, 901, 902, 903, 907, None},
        {102, 103, 905},
        {104},
        set(),
    ]

    [redacted_row] = collect_row_counts(cleaned_dfs[3]) - collect_row_counts(
        cleaned_dfs[2]
    )
    assert redacted_row[:5] == make_document(105, f"{prose(105, 30)} [EMAIL]")
    assert collect_row_counts(packed_df.filter("piece = 0"), "doc_id") == id_counts[-1]


def test_all_stages_handle_empty_input(spark, tables, tmp_path):
    results = run_all_stages(spark, create_df(spark, []), tables, tmp_path)
    assert all(df.isEmpty() for df in results.values())


def test_pipeline_packs_most_corpus_documents(spark, corpus):
    n_documents = spark.read.parquet(f"{corpus}/documents.parquet").count()
    pieces = corpus_pipeline.run(spark, corpus).collect()
    assert 0.7 * n_documents < len({piece.doc_id for piece in pieces}) < n_documents
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)
