"""Database anonymization with nested and numeric columns. All test data is synthetic."""

import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.samples import assert_same_rows, create_df, get_file_mtimes
from understudy.jobs.audit import audit_run
from understudy.jobs.catalog_copy import anonymize_namespace
from understudy.jobs.database import anonymize_database
from understudy.plans.policy import Policy
from understudy.plans.treatments import AS_EMAIL, AS_NAME, AS_PHONE, KEEP, Plan
from understudy.sources.database import Database

SEEDED_PII = (
    "ana da paz",
    "ana@x.example",
    "rui@y.example",
    "eva@z.example",
    "912345678",
    "96123456",
)
ORDERS_SCHEMA = """
    id bigint, info struct<n: int, full_name: string, email: string, mobile: bigint>,
    team array<struct<phones: array<string>>>, extra map<string, string>
"""


@pytest.fixture(scope="module")
def mixed(spark):
    info = {"n": 1, "full_name": SEEDED_PII[0], "email": SEEDED_PII[1], "mobile": 5}
    extra = [
        ("email", SEEDED_PII[2]),
        ("phone", SEEDED_PII[4]),
        (SEEDED_PII[3], f"for {SEEDED_PII[0]}"),
    ]
    extra += [("colour", "red"), ("size", "large"), ("gift", None)]
    team = [{"phones": [SEEDED_PII[5], None]}, None, {"phones": []}]
    orders = [(1, info, team, extra), (2, None, None, None), (3, {}, [], [])]
    tables = {
        "orders": create_df(spark, ORDERS_SCHEMA, *orders),
        "users": create_df(
            spark,
            "id bigint, name string, tel string",
            (1, SEEDED_PII[0], SEEDED_PII[4]),
        ),
        "calls": create_df(
            spark, "id bigint, phone bigint, cell int", (1, 912345678, 7), (2, None, 8)
        ),
    }
    return Database(tables, declared={})


@pytest.fixture(scope="module")
def with_policy(settings):
    return replace(settings, policy=Policy({("calls", "phone"): AS_PHONE}))


@pytest.fixture(scope="module")
def run(mixed, with_policy, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("mixed") / "out")
    return anonymize_database(mixed, target, with_policy, keep_review=True)


def test_no_pii_leaks_into_nested_fields_or_reports(run):
    for path in get_file_mtimes(Path(run.target).parent):
        is_parquet = path.suffix == ".parquet"
        content = str(
            pq.ParquetFile(path).read().to_pylist() if is_parquet else path.read_bytes()
        )
        assert not any(value in content for value in SEEDED_PII), path


def test_preserves_structure_and_uses_consistent_pseudonyms(mixed, run):
    tables = run.tables()
    assert all(tables[name].dtypes == df.dtypes for name, df in mixed.tables.items())
    (_, name, phone), orders = (
        tables["users"].first(),
        tables["orders"].orderBy("id").collect(),
    )
    assert orders[1:] == mixed.tables["orders"].collect()[1:]
    assert orders[0].info.full_name == name and orders[0].team[1:] == [None, ([],)]
    assert (
        orders[0].extra["phone"] == phone and f"for {name}" in orders[0].extra.values()
    )
    assert (orders[0].extra["colour"], orders[0].extra["gift"]) == ("red", None)

    (_, numeric_phone, _), unchanged_row = tables["calls"].orderBy("id").collect()
    assert len(str(numeric_phone)) == 9 and (
        str(numeric_phone) == phone or phone.startswith("0")
    )
    assert unchanged_row == (2, None, 8)


def test_report_counts_changes_per_path_and_lists_unmasked_columns(run):
    assert run.report["columns"]["orders"]["team[].phones[]"]["changed_cells"] == 1
    assert run.report["columns"]["orders"]["extra[]"]["changed_cells"] == 3
    assert run.report["distinct_originals"] == {"name": 1, "email": 3, "phone": 2}
    unmasked_columns = [
        tuple(entry.values()) for entry in run.report["classified_but_left_alone"]
    ]
    assert unmasked_columns == [
        ("calls", "cell", "phone"),
        ("orders", "info.mobile", "phone"),
    ]
    assert "red" not in json.dumps(run.report).split('"')


def test_audit_accepts_anonymized_nested_and_numeric_columns(mixed, with_policy, run):
    assert audit_run(mixed, run.target, with_policy)["leaks"] == []


def test_catalog_copy_matches_database_run_for_nested_columns(
    spark, mixed, settings, run
):
    spark.sql("CREATE NAMESPACE mixed")
    mixed.tables["orders"].write.saveAsTable("mixed.orders")
    anonymize_namespace(spark, "mixed", "mixed_twin", settings)
    copied_df = spark.table("mixed_twin.orders")
    published_df = run.tables()["orders"]
    assert_same_rows(
        *(df.selectExpr("to_json(struct(*))") for df in (copied_df, published_df))
    )


def test_policy_can_keep_nested_column_except_one_path():
    detected_plan = Plan.of(
        {"t": {"info.a": AS_NAME, "info.b[]": AS_NAME, "informer": AS_NAME}}
    )
    policy = Policy({("t", "info.a"): AS_EMAIL, ("t", "info"): KEEP})
    assert policy.apply(detected_plan) == Plan.of(
        {"t": {"info.a": AS_EMAIL, "informer": AS_NAME}}
    )
