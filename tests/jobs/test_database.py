from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.samples import (
    SECRET,
    assert_same_rows,
    to_multiset,
    create_df,
    get_file_mtimes,
)
from understudy.jobs.database import DatabaseRun, anonymize_database
from understudy.jobs.validation import validate_update
from understudy.operators.rewriting import Anonymizer
from understudy.plans.policy import Policy, PolicyError
from understudy.plans.treatments import (
    AS_EMAIL,
    AS_NAME,
    AS_FREE_TEXT,
    Plan,
    ColumnTreatment,
)
from understudy.sources.database import Database, DeclaredType
from understudy.sources.parquet import ParquetFolder
from understudy.sources.workspace import get_shared_folder


@pytest.fixture(scope="module")
def unbroken(shop, settings, tmp_path_factory):
    return anonymize_database(
        shop, str(tmp_path_factory.mktemp("run") / "out"), settings
    )


def collect_tables(result):
    return {name: to_multiset(table) for name, table in result.tables().items()}


def test_preserves_schemas_and_uses_same_pseudonyms_in_columns_and_text(shop, unbroken):
    tables = unbroken.tables()
    assert {n: t.dtypes for n, t in tables.items()} == {
        n: t.dtypes for n, t in shop.tables.items()
    }
    (_, name, email), blank_row = sorted(tables["users"].collect())
    assert blank_row == (2, "", None)
    assert_same_rows(tables["log book"], [(f"ask {name} at {email}",)] * 2 + [(None,)])
    assert_same_rows(tables["stock"], shop.tables["stock"])
    assert tables["leads"].isEmpty()


def test_report_includes_counts_and_preview(unbroken):
    assert unbroken.report["distinct_originals"] == {"name": 1, "email": 1, "phone": 0}
    assert unbroken.report["total_cells"] == 5
    assert unbroken.preview()["stock"] == ['{"id":1,"amount":5}']
    assert (
        "users",
        "name",
        "name",
        2,
        1,
        0,
        1,
        1,
    ) in unbroken.column_counts().collect()


def test_no_pii_or_secret_remains_on_disk(spark, unbroken):
    for path in get_file_mtimes(Path(unbroken.target).parent):
        is_parquet = path.suffix == ".parquet"
        content = str(
            pq.read_table(path).to_pylist() if is_parquet else path.read_bytes()
        )
        assert not any(value in content for value in ("rui da paz", "rui@", SECRET))
    assert not list(Path(get_shared_folder(spark)).glob("scratch-*"))
    with pytest.raises(LookupError):
        unbroken.mapping()


def test_interrupted_run_resumes_without_reprocessing_or_publishing_partial_output(
    shop, settings, unbroken, tmp_path
):
    target = tmp_path / "out"
    DatabaseRun(shop, str(target), settings).process(["users"])
    partial_file = tmp_path / "out.run/output/1/rows/log book/part-0.parquet"
    partial_file.parent.mkdir()
    partial_file.write_text("made up: a write that was cut off")
    with pytest.raises(RuntimeError, match="log book"):
        DatabaseRun(shop, str(target), settings).publish()
    with pytest.raises(ValueError, match="secret"):
        anonymize_database(shop, str(target), replace(settings, secret="another"))
    assert not target.exists()

    resumed = anonymize_database(shop, str(target), settings)
    assert collect_tables(resumed) == collect_tables(unbroken)
    assert resumed.report["distinct_originals"] == unbroken.report["distinct_originals"]
    assert_same_rows(
        resumed.table_counts(),
        [
            ("users", 1, 2, 1),
            ("log book", 2, 3, 2),
            ("stock", 2, 1, 0),
            ("leads", 2, 0, 0),
        ],
    )

    state_files = [
        path
        for path in get_file_mtimes(tmp_path / "out.run")
        if path.suffix == ".parquet"
    ]
    assert {path.parent.name for path in state_files if path != partial_file} == {
        "_part=fingerprints"
    }
    assert not list(tmp_path.glob("out.run/output/2/work-*"))

    mtimes_before = get_file_mtimes(tmp_path)
    anonymize_database(shop, str(target), settings)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_table_is_written_once_with_small_metadata_overhead(spark, settings, tmp_path):
    def get_dir_size(folder):
        return sum(path.stat().st_size for path in get_file_mtimes(folder))

    word = "translate(md5(concat(id, ' ', i)), '0123456789', 'ghijklmnop')"
    words = f"transform(sequence(1, 30), i -> {word}), concat('u', id % 700, '@example.org')"
    memos_df = spark.range(3000).selectExpr("id", f"concat_ws(' ', {words}) AS note")
    run = DatabaseRun(Database({"memos": memos_df}), str(tmp_path / "out"), settings)
    run.process()
    bytes_written = get_dir_size(tmp_path)
    assert run.publish().report["distinct_originals"]["email"] == 700
    assert bytes_written < 1.15 * get_dir_size(tmp_path / "out")
    assert get_dir_size(tmp_path / "out.run") < 0.01 * bytes_written


def test_reports_catalog_table_with_missing_file(spark, shop, settings, tmp_path):
    schema = """table_schema string, table_name string, table_type string, column_name string,
                 data_type string, max_length int"""
    entries = [
        ("public", name, "BASE TABLE", "id", "bigint", None)
        for name in ("stock", "gone")
    ]
    create_df(spark, schema, *entries).write.parquet(
        str(tmp_path / "column_catalog.parquet")
    )
    shop.tables["stock"].write.parquet(str(tmp_path / "stock.parquet"))
    source = ParquetFolder(spark, str(tmp_path)).discover()
    report = anonymize_database(source, str(tmp_path / "out"), settings).report
    assert report["listed_but_missing_tables"] == ["gone"]


def test_nothing_is_published_when_any_table_fails(shop, settings, tmp_path):
    failing_df = shop.spark.range(2).withColumn(
        "amount", F.raise_error("made-up fault").cast("int")
    )
    failing_db = replace(
        shop, tables={"users": shop.tables["users"], "stock": failing_df}
    )
    with pytest.raises(Exception, match="made-up fault"):
        anonymize_database(failing_db, str(tmp_path / "out"), settings)
    assert not (tmp_path / "out").exists()


def test_database_without_pii_is_copied_unchanged(shop, settings, tmp_path):
    stock_db = replace(shop, tables={"stock": shop.tables["stock"]})
    result = anonymize_database(
        stock_db, str(tmp_path / "out"), settings, keep_review=True, keep_mapping=True
    )
    assert collect_tables(result) == {"stock": to_multiset(shop.tables["stock"])}
    assert result.report["distinct_originals"] == {"name": 0, "email": 0, "phone": 0}
    assert result.review().isEmpty()
    assert result.mapping().isEmpty()


def test_supports_table_names_that_are_invalid_file_names(
    shop, settings, unbroken, tmp_path
):
    names = {"_migrations": "stock", "../a:b[1]": "users"}
    renamed_db = Database({new: shop.tables[old] for new, old in names.items()})
    result = anonymize_database(renamed_db, str(tmp_path / "out"), settings)
    assert collect_tables(result) == {
        new: collect_tables(unbroken)[old] for new, old in names.items()
    }
    assert sorted(path.name for path in tmp_path.iterdir()) == ["out", "out.run"]


def test_does_not_overwrite_existing_directory(shop, settings, tmp_path):
    with pytest.raises(FileExistsError):
        anonymize_database(shop, str(tmp_path), settings)


@pytest.mark.parametrize(
    "table, column, kind",
    [
        ("nobody", "name", "keep"),
        ("users", "nmae", "keep"),
        ("users", "name", "nickname"),
        ("stock", "amount", "email"),
    ],
)
def test_invalid_policy_fails_before_writing(
    shop, settings, tmp_path, table, column, kind
):
    policy_yaml = (
        f"tables: {{{table}: {{columns: [{{name: {column}, type: {kind}}}]}}}}"
    )
    with pytest.raises(PolicyError):
        policy = Policy.parse(policy_yaml)
        anonymize_database(
            shop, str(tmp_path / "out"), replace(settings, policy=policy)
        )
    assert not get_file_mtimes(tmp_path)


def test_policy_rules_override_detected_plan():
    policy = Policy.parse("""
        warehouse:
          tables:
            t:
              columns:
                - {name: a, type: keep}
                - {name: b, type: email, remark: ignored}
                - {name: no, type: free_text}
    """)
    detected = Plan.of(
        {"t": {"a": AS_NAME, "b": AS_FREE_TEXT, "no": AS_NAME, "d": AS_EMAIL}}
    )
    expected = {
        "b": ColumnTreatment("email", is_text=True),
        "no": AS_FREE_TEXT,
        "d": AS_EMAIL,
    }
    assert policy.apply(detected) == Plan.of({"t": expected})


def test_validation_lists_each_offending_key(spark, pseudonyms, tmp_path):
    rows = [(1, "Ana"), (2, None), (2, None), (3, None), (3, ""), (4, "     ")]
    tables = {"t": create_df(spark, "id bigint, who string", *rows)}
    database = Database(tables, {("t", "who"): DeclaredType("character varying", 4)})
    plan = Plan.of({"t": {"who": AS_NAME}})
    rejects_path = str(tmp_path / "rejects")
    summary = validate_update(database, plan, Anonymizer(pseudonyms), rejects_path)
    assert summary.collect() == [("t", 6, 2, 1, 2, False, 1, 2)]
    assert_same_rows(
        spark.read.parquet(rejects_path).drop("table_name"),
        [
            (1, "overlong_after"),
            (2, "repeated_row"),
            (3, "conflicting_id"),
            (4, "overlong_before"),
            (4, "overlong_after"),
        ],
    )
