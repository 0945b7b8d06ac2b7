"""CSV files, catalogs and SQL databases. All test data and credentials are synthetic."""

import random
from datetime import datetime

import pytest

from tests.support.samples import assert_same_rows, to_multiset, create_df
from understudy.jobs.catalog_copy import anonymize_namespace
from understudy.jobs.csv_dump import anonymize_csv
from understudy.operators.rewriting import Anonymizer
from understudy.plans.treatments import AS_NAME
from understudy.sources.catalog import list_base_tables
from understudy.sources.csv_files import CORRUPT_RECORD_COLUMN, read_csv


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_round_trip_is_lossless(spark, pseudonyms, tmp_path, line_end):
    rng = random.Random(11)
    alphabet = [*'""\',,\\\n\r \t#aé🙂\x00', "\r\n", "\N{BYTE ORDER MARK}", "\\N"]

    def generate_value():
        text = "".join(rng.choices(alphabet, k=rng.randrange(5)))
        return rng.choice([None, *[text] * 7])

    timestamp = datetime(2024, 2, 29, 23, 59, 59, 123456)
    rows = [
        (
            generate_value(),
            i,
            generate_value(),
            rng.choice([timestamp, None]),
            generate_value(),
        )
        for i in range(20_000)
    ]
    schema = create_df(
        spark, "a string, id bigint, b string, at timestamp_ntz, c string"
    ).schema
    source = str(tmp_path / "in.csv")
    target = str(tmp_path / "out")
    with open(source, "w", encoding="utf-8", newline="") as csv_file:
        for record in [schema.names, *rows]:
            fields = (
                "" if v is None else '"' + str(v).replace('"', '""') + '"'
                for v in record
            )
            csv_file.write(",".join(fields) + line_end)
    anonymize_csv(spark, source, target, schema, {}, Anonymizer(pseudonyms), line_end)
    assert_same_rows(read_csv(spark, target, schema), [(*row, None) for row in rows])


def test_malformed_csv_records_are_quarantined(spark, pseudonyms, tmp_path):
    schema = create_df(spark, "id bigint, who string").schema
    (tmp_path / "in.csv").write_text(
        'id,who\n1,Rui Paz\nx,Eva Sá\n3,Ana,extra\n4,""\n5,\n'
    )
    source = str(tmp_path / "in.csv")
    target = str(tmp_path / "out")
    anonymize_csv(
        spark, source, target, schema, {"who": AS_NAME}, Anonymizer(pseudonyms)
    )
    names_by_id = dict(
        read_csv(spark, target, schema).drop(CORRUPT_RECORD_COLUMN).collect()
    )
    assert names_by_id.pop(1) != "Rui Paz"
    assert names_by_id == {4: "", 5: None}
    assert_same_rows(
        spark.read.json(f"{target}.quarantine"), [("x,Eva Sá",), ("3,Ana,extra",)]
    )


def test_csv_is_split_into_partitions_when_multi_line_is_disabled(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    (tmp_path / "in.csv").write_text(
        "id,who\n" + "".join(f'{i},"a, ""b"""\n' for i in range(9000))
    )
    schema = create_df(spark, "id bigint, who string").schema
    df = read_csv(session, str(tmp_path / "in.csv"), schema, multi_line=False)
    assert_same_rows(df, [(i, 'a, "b"', None) for i in range(9000)])
    assert df.rdd.getNumPartitions() > 4


def test_csv_header_mismatch_writes_no_output(spark, pseudonyms, tmp_path):
    schema = create_df(spark, "code string, who string").schema
    (tmp_path / "in.csv").write_text("who,code\nRui Paz,1\n")
    source = str(tmp_path / "in.csv")
    target = str(tmp_path / "out")
    with pytest.raises(Exception, match="header"):
        anonymize_csv(
            spark, source, target, schema, {"who": AS_NAME}, Anonymizer(pseudonyms)
        )
    assert [path.name for path in tmp_path.iterdir()] == ["in.csv"]


def test_catalog_copy_includes_tables_and_skips_views(spark, shop, settings):
    spark.sql("CREATE NAMESPACE shop")
    spark.sql(
        "CREATE TABLE shop.users (id bigint, name varchar(99), email string) USING parquet"
    )
    shop.tables["users"].write.insertInto("shop.users")
    shop.tables["stock"].write.saveAsTable("shop.stock")
    spark.sql("CREATE VIEW shop.sheet AS SELECT name FROM shop.users")

    summary = anonymize_namespace(spark, "shop", "twin", settings)
    assert_same_rows(summary, [("users", 3, 2, 2), ("stock", 2, 1, 0)])
    assert [table.name for table in spark.catalog.listTables("twin")] == [
        "stock",
        "users",
    ]
    assert_same_rows(spark.sql("DESCRIBE twin.users"), spark.sql("DESCRIBE shop.users"))
    first_run_rows = to_multiset(spark.table("twin.users"))
    anonymize_namespace(spark, "shop", "twin", settings)
    assert to_multiset(spark.table("twin.users")) == first_run_rows
    with pytest.raises(ValueError, match="must differ"):
        anonymize_namespace(spark, "shop", "spark_catalog.SHOP", settings)
    assert list_base_tables(spark, "shop") == ["stock", "users"]
    assert_same_rows(spark.table("shop.users"), shop.tables["users"])
