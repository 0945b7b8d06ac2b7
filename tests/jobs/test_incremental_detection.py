"""Incremental PII detection across loads. All test data is synthetic."""

import hashlib
from dataclasses import replace

import pytest

from tests.support import brute_force as bf
from tests.support.samples import (
    assert_same_rows,
    create_df,
    get_file_mtimes,
    read_stored_text,
)
from understudy.jobs.incremental_detection import IncrementalClassStore
from understudy.operators.detection import classify_tables
from understudy.plans.rules import DetectionRules
from understudy.queries.helpdesk import HelpDeskDataset
from understudy.sources.parquet import ParquetFolder

DETECTION_COLUMNS = """load_no table_name column_name pii_type reason changed
    sampled email_hits phone_hits name_hits""".split()


def expected_classes_per_load(model, get_load_no, n_loads):
    """Return the result of a full detection over the cumulative rows after each load."""
    rows, previous_types = [], {}
    for load_no in range(1, n_loads + 1):
        for key in model.columns():
            values = model.values(
                *key, keep=lambda row, load_no=load_no: get_load_no(row) <= load_no
            )
            pii_type, reason = model.classify(key[1], values)
            counts = [None] * 4
            if model.is_string(*key):
                sample = bf.sample(values)
                hits = [
                    sum(map(vote, sample)) for vote in (bf.votes_email, bf.votes_phone)
                ]
                counts = [len(sample), *hits, sum(map(model.votes_name, sample[:10]))]
            rows.append(
                (
                    load_no,
                    *key,
                    pii_type,
                    reason,
                    pii_type != previous_types.get(key),
                    *counts,
                )
            )
            previous_types[key] = pii_type
    return rows


def test_overlapping_loads_match_full_detection(spark, folder, model, tmp_path):
    dataset = HelpDeskDataset(spark, folder)
    for load_no, condition in enumerate(
        ["id % 3 = 0", "id % 3 != 0 OR id % 2 = 0"], start=1
    ):
        tables = {
            name: df.filter(condition) for name, df in dataset.database_tables.items()
        }
        store = IncrementalClassStore(spark, str(tmp_path), dataset.settings)
        assert store.add_load(load_no, tables)
    expected = expected_classes_per_load(
        model, lambda row: 2 if row["id"] % 3 else 1, 2
    )
    assert_same_rows(store.history().select(DETECTION_COLUMNS), expected)

    summary_df = spark.read.parquet(f"{tmp_path}/loads/2/summary")
    assert (
        summary_df.groupBy("table_name", "column_name")
        .count()
        .filter("count > 100")
        .isEmpty()
    )
    stored_text = read_stored_text(tmp_path)
    digests = b"".join(row.digest for row in summary_df.collect())
    for value in filter(
        bf.votes_phone, bf.sample(model.values("contacts", "telefone"))
    ):
        assert (
            value not in stored_text
            and hashlib.sha256(value.encode()).digest() not in digests
        )

    mtimes_before = get_file_mtimes(tmp_path)
    assert not store.add_load(2, tables) and get_file_mtimes(tmp_path) == mtimes_before
    with pytest.raises(ValueError, match="load 3 must come"):
        store.add_load(4, tables)
    with pytest.raises(ValueError, match="rules"):
        IncrementalClassStore(
            spark, str(tmp_path), replace(dataset.settings, rules=DetectionRules(500))
        )


def test_reads_only_new_files(spark, settings, tmp_path):
    def append_rows(table_name, schema, *rows):
        path = f"{tmp_path}/in put/{table_name}.parquet"
        create_df(spark, schema, *rows).coalesce(1).write.mode("append").parquet(path)

    def ingest_new_files():
        return store.add_new_files(ParquetFolder(spark, f"{tmp_path}/in put"))

    store = IncrementalClassStore(spark, f"{tmp_path}/classes", settings)
    schema = "a string, tel int"
    append_rows("grows", schema, ("code", None))
    append_rows("stays", "info struct<owner: string>", ({"owner": "eva"},))
    assert [ingest_new_files(), ingest_new_files()] == [2, 0]

    old_files = [
        path
        for path in get_file_mtimes(tmp_path / "in put")
        if path.suffix == ".parquet"
    ]
    append_rows("grows", schema, ("a@x.example", 5), ("b@x.example", None))
    source_tables = ParquetFolder(spark, f"{tmp_path}/in put").discover().tables
    result_columns = ["table_name", "column_name", "pii_type", "reason"]
    expected = (
        classify_tables(source_tables, settings.lexicon)
        .select(result_columns)
        .collect()
    )
    # Deliberately corrupt the old files so that their schema is readable but their rows are not.
    for path in old_files:
        content = path.read_bytes()
        path.write_bytes(content[:4] + bytes(30) + content[34:])
        path.with_name(f".{path.name}.crc").unlink()

    assert ingest_new_files() == 1
    assert_same_rows(store.classes().select(result_columns), expected)
    assert {row.column_name for row in store.classes().filter("changed").collect()} == {
        "a",
        "tel",
    }


def test_discovers_and_reclassifies_variant_paths(spark, settings, tmp_path):
    loads = [
        ['{"owner": "eva", "x": "code"}'],
        ['{"x": "a@x.example"}', '{"x": "b@x.example"}'],
    ]
    store = IncrementalClassStore(spark, str(tmp_path), settings)
    for load_no, bodies in enumerate(loads, start=1):
        df = create_df(spark, "body string", *zip(bodies)).selectExpr(
            "parse_json(body) AS doc"
        )
        store.add_load(load_no, {"t": df})
    assert_same_rows(
        store.classes().select("column_name", "pii_type", "changed", "sampled"),
        [
            ("doc", None, False, None),
            ("doc:owner", "name", False, 1),
            ("doc:x", "email", True, 3),
        ],
    )
