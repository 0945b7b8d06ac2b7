"""Tests for the CLI. All pages, documents, addresses and chat turns are synthetic."""

import os
from collections import Counter
from itertools import count

import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_document,
    create_df,
    prose,
    list_shared_entries,
    collect_row_counts,
)
from understudy.llm import hilbert_sharding, warc
from understudy.llm.cli import main
from understudy.llm.queries import TOKENIZER_FILE

DOCUMENTS = [
    make_document(i, prose(i, 40, lang), lang)
    for i, lang in enumerate(["en", "de"] * 10)
]
PAGES_SCHEMA = "page_id long, url string, html string"
PAGES = [
    (1, "http://bad.example/", None),
    (2, "http://fan.example/", '<a href="http://bad.example/">'),
    (3, "http://good.example/", "hello"),
]


@pytest.fixture
def table(spark, tmp_path):
    counter = count()

    def write_table(rows, schema=DOCUMENT_SCHEMA):
        path = str(tmp_path / f"table-{next(counter)}")
        create_df(spark, rows, schema, partitions=1).write.parquet(path)
        return path

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    counter = count()

    def run_command(name, source, *options, read=spark.read.parquet):
        target = str(tmp_path / f"target-{next(counter)}")
        entries_before = list_shared_entries(spark)
        main([name, source, target, *map(str, options)])
        assert list_shared_entries(spark) == entries_before
        return read(target)

    return run_command


def test_filter_urls_propagates_rules_from_file_along_links(run, table, tmp_path):
    (rules_path := tmp_path / "rules.csv").write_text(
        "verdict,host,path\nblock,bad.example,\n"
    )
    verdicts_df = run("filter-urls", table(PAGES, PAGES_SCHEMA), "--rules", rules_path)
    assert set(collect_row_counts(verdicts_df, "page_id", "verdict")) == {
        (1, "block"),
        (2, "block"),
        (3, "allow"),
    }


def test_archive_round_trips_and_refuses_to_overwrite(spark, run, table):
    output_dir = run("archive", pages_path := table(PAGES, PAGES_SCHEMA), read=str)
    chunks_df = warc.read_chunks(spark.read.parquet(f"{output_dir}/manifest"))
    assert collect_row_counts(chunks_df, "data") == Counter(
        ((html or "").encode(),) for *_, html in PAGES
    )
    with pytest.raises(FileExistsError):
        main(["archive", pages_path, output_dir])


def test_search(run, table):
    schema = "vec_id long, embedding array<double>"
    corpus_path = table([(1, [1.0]), (2, [2.0])], schema)
    queries_path = table([(9, [3.0])], schema)
    hits_df = run(
        "search", corpus_path, "--queries", queries_path, "-k", 1, "--scale", 1
    )
    assert list(collect_row_counts(hits_df)) == [(9, 1, 2, 6)]


def test_decontaminate_cut_removes_only_matching_passages(spark, run, table):
    benchmark_path = table([(1, "two three")], "item_id long, text string")
    clean_rows = [
        make_document(2, None),
        make_document(3, "three two"),
        make_document(3, "three two"),
    ]
    source = table([make_document(1, "é Two, three!"), *clean_rows])
    result_df = run("decontaminate", source, "--benchmark", benchmark_path, "--cut")
    assert collect_row_counts(result_df) == collect_row_counts(
        create_df(spark, [make_document(1, "é !"), *clean_rows])
    )


def test_format_chats(run, table):
    turns = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")]
    source = table(turns, "conv_id long, turn int, role string, text string")
    [chat] = run("format-chats", source).collect()
    assert [chat.text[start:end] for start, end in chat.loss_spans] == ["Hello"]


def test_deduplicate_then_pack(run, table):
    deduplicated_path = run(
        "deduplicate", table([*DOCUMENTS, make_document(99, DOCUMENTS[0][1])]), read=str
    )
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    packed_df = run(
        "pack",
        deduplicated_path,
        "--tokenizer",
        tokenizer_path,
        "--end-id",
        1,
        "--capacity",
        512,
    )
    sequences = packed_df.collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(20)
    )
    assert all(len(row.ids) <= 4 * 512 for row in sequences)


def test_shard(spark, run, table):
    output_dir = run("shard", table(DOCUMENTS), "--by", "lang", "--shards", 2, read=str)
    german_df = hilbert_sharding.read_shards(spark, output_dir, {"lang": ("de", "de")})
    assert german_df.count() == 10 and len(german_df.inputFiles()) == 1


def test_saved_language_model_reproduces_predictions_without_labels(
    run, table, tmp_path
):
    model_args = ("--model", tmp_path / "model.json")
    prediction_columns = ("doc_id", "lang_pred", "score")
    first_df = run("identify-languages", table(DOCUMENTS), *model_args)
    unlabelled_path = table([row[:2] for row in DOCUMENTS], "doc_id long, text string")
    second_df = run("identify-languages", unlabelled_path, *model_args)
    assert collect_row_counts(second_df, *prediction_columns) == collect_row_counts(
        first_df, *prediction_columns
    )
    assert first_df.filter("lang != lang_pred").isEmpty()
    with pytest.raises(ValueError, match="no PiiModel"):
        run("redact", unlabelled_path, *model_args)


def test_saved_pii_model_reproduces_redactions(run, table, tmp_path):
    model_args = ("--model", tmp_path / "model.json")
    source = table(
        [
            make_document(1, "write to ana@example.com"),
            make_document(2, "call 912 345 678"),
        ]
    )
    first, second = (
        collect_row_counts(run("redact", source, *model_args), "text") for _ in range(2)
    )
    assert first == second and ("write to [EMAIL]",) in first


def test_build_trie(spark, run, table):
    turns = [
        (1, 0, "user", "Hi there"),
        (2, 0, "user", "Hi there"),
        (2, 1, "assistant", "Hello"),
    ]
    source = table(turns, "conv_id long, turn int, role string, text string")
    output_dir = run("build-trie", source, read=str)
    nodes_df, endings_df = (
        spark.read.parquet(f"{output_dir}/{name}") for name in ("nodes", "endings")
    )
    assert set(collect_row_counts(nodes_df, "depth", "saved_tokens")) == {
        (0, 2),
        (1, 2),
        (2, 0),
    }
    assert set(collect_row_counts(endings_df)) == {(1, 1, 1), (2, 2, 2)}


def test_collapse_runs(run, table):
    source = table([make_document(1, "no no no way")])
    collapsed_df = run("collapse-runs", source, "--least-words=3", "--least-repeats=3")
    assert collapsed_df.first().text == "no way"


def test_toxic_documents_are_dropped(run, table):
    # Synthetic toxic examples.
    toxic_rows = [
        make_document(100 + i, f"{prose(i, 9)} you pathetic idiot") for i in range(5)
    ]
    filtered_df = run(
        "score-toxicity", table(DOCUMENTS + toxic_rows), "--drop-from", 0.3
    )
    assert set(collect_row_counts(filtered_df, "doc_id")) == {
        row[:1] for row in DOCUMENTS
    }
