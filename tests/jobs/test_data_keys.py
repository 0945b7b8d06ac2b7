"""Tests for JSON objects with dynamic (data-valued) keys. All PII is synthetic."""

import json
from dataclasses import replace

import pytest

from tests.support import brute_force as bf
from tests.support import schemaless
from tests.support.samples import SECRET, assert_same_rows, create_df, read_stored_text
from understudy.jobs.document_store import anonymize_document_store
from understudy.jobs.settings import Settings
from understudy.operators.documents import LINES_SCHEMA, detect_keyed_objects
from understudy.sources.lexicon import Lexicon
from understudy.streaming.documents import (
    DocumentAnonymizationJob,
    save_field_classifications,
)


def make_shared_file_document(i):
    """Build a document with access keyed by email, nested calls by phone and scores by id."""
    calls = {f"912 345 {i:03}": f"caller{i}@x.example"}
    access = {
        f"user{i}/~@x.example": None,
        f"u{i}@x.example": {"owner": "eva", "calls": calls},
    }
    access[f"v{i}@x.example"] = {}
    return {"access": access, "scores": [{f"id-{i}": "kept"}], "kind": "file"}


def create_lines_df(spark, collections):
    rows = [
        (i, name, json.dumps(docs[i]))
        for name, docs in collections.items()
        for i in docs
    ]
    return create_df(spark, LINES_SCHEMA, *rows, (-1, "files", "{cut off"))


def read_output_documents(spark, result):
    return [json.loads(row.value) for row in spark.read.text(result.target).collect()]


def test_detects_dynamic_keys_top_down_only_above_threshold(spark):
    collections = {
        "files": {i: make_shared_file_document(i) for i in range(11)},
        "roots": {i: {f"k{i}": {"fixed": 1}} for i in range(11)},
        "few": {i: {f"k{i}": 1} for i in range(10)},
    }
    assert detect_keyed_objects(create_lines_df(spark, collections), 10) == {
        ("files", "access.*"),
        ("files", "access.*.calls.*"),
        ("files", "scores[].*"),
        ("roots", "*"),
    }


def test_anonymizes_keys_and_values_by_wildcard_path(spark, folder, model, tmp_path):
    files = {i: make_shared_file_document(i) for i in range(120)}
    lexicon = Lexicon.from_table(spark.read.parquet(f"{folder}/name_lexicon.parquet"))
    result = anonymize_document_store(
        create_lines_df(spark, {"files": files}),
        str(tmp_path / "out"),
        Settings(SECRET, lexicon, most_field_names=50),
        keep_review=True,
        review_untreated=True,
    )
    strings = schemaless.treated(
        model, {"files": schemaless.extract_strings(files, 50)}
    )
    expected = [
        (*entry[:4], bf.masked(parts), model.new.text(parts))
        for _, entry, parts in strings
    ]
    columns = "line_id pointer part path masked new_value".split()
    assert_same_rows(result.review_with_classes().select(columns), expected)

    assert (
        spark.read.parquet(f"{result.state}/fields").count() == 7
    ), "however many documents"
    for output in (result.target, f"{result.state}/fields", f"{result.state}/report"):
        assert "x.example" not in read_stored_text(
            output
        ) and "912 345" not in read_stored_text(output)
    assert ("files", "access.*{}", 360, 360) in result.report().collect()
    assert result.quarantine().count() == 1


def test_key_collisions_preserve_all_entries_in_batch_and_streaming(
    spark, settings, tmp_path
):
    colliding = {
        "a@x.example": 1,
        " a@x.example": 2,
        "a@x.example\t": 3,
        "b@x.example": 4,
    }
    lines = create_lines_df(
        spark, {"c": {1: {"lists": [colliding, {"a@x.example": 5}]}}}
    )
    config = replace(settings, most_field_names=3)
    [output] = read_output_documents(
        spark, anonymize_document_store(lines, f"{tmp_path}/out", config)
    )
    first, second = output["lists"]
    assert list(first.values()) == [1, 2, 3, 4] and list(second) == list(first)[:1]
    assert "x.example" not in json.dumps(output)

    save_field_classifications(f"{tmp_path}/classes", lines, config)
    stream = DocumentAnonymizationJob(
        spark, f"{tmp_path}/job", f"{tmp_path}/classes", config
    )
    stream.process(lines, "batch-0")
    assert json.loads(stream.result().filter("line_id = 1").first().new_body) == output


@pytest.mark.parametrize(
    ("most_field_names", "left"), [(None, (2, 1, 2)), (2, (0, 0, 2))]
)
def test_counts_pii_left_in_cleartext(
    spark, settings, tmp_path, most_field_names, left
):
    access = dict.fromkeys(
        ["ana@x.example", "rui@x.example", "912 345 678"], {"owner": "eva"}
    )
    numbers = [912345678, 912345679, 12, 1.123456789]
    lines = create_lines_df(spark, {"c": {1: {"acl": access, "n": numbers}}})
    config = replace(settings, most_field_names=most_field_names)
    result = anonymize_document_store(lines, str(tmp_path / "out"), config)
    assert_same_rows(result.left_in_clear(), [("c", *left)])
    assert not any(
        "@" in row.path or "912" in row.path for row in result.report().collect()
    )
