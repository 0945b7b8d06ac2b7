"""Tests for anonymizing VARIANT columns and conflicting column names. All data is synthetic."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support.brute_force import Pseudonyms
from tests.support.samples import (
    LEXICON,
    SECRET,
    create_df,
    read_stored_text,
    create_text_df,
)
from understudy.jobs.audit import audit_run
from understudy.jobs.database import anonymize_database
from understudy.jobs.typed_documents import anonymize_typed_documents
from understudy.operators import variants
from understudy.plans.policy import Policy
from understudy.plans.rules import DetectionRules
from understudy.plans.treatments import AS_NAME, KEEP
from understudy.sources.database import Database

NAME_WORDS = LEXICON.name_words()
EXPECTED_PSEUDONYMS = Pseudonyms(
    SECRET, NAME_WORDS.given, NAME_WORDS.family, NAME_WORDS.layout()
)
ANA = "ana da paz"
RUI = "rui do vale"
MAIL = "ana@x.example"
FILLER = "and so on for more than fifty characters in all"

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-(2**63), 2**63 - 1) | st.text(max_size=70),
    lambda children: st.lists(children)
    | st.dictionaries(st.text(max_size=4), children),
    max_leaves=20,
)


@pytest.fixture(scope="module")
def store(spark):
    body = {
        "email": MAIL,
        "a/b": [{"owner": ANA}, {}, [], None, 1.5],
        "memo": f"{RUI} {FILLER}",
    }
    bodies = [
        json.dumps(body),
        None,
        "null",
        '"plain"',
        '{"owner": 7, "email": {"kind": "none"}}',
    ]
    typed_expr = f"""to_variant_object(named_struct('owner', '{ANA}', 'day', DATE '2020-01-02',
        'at', TIMESTAMP_NTZ '2020-01-02 03:04:05.678901', 'raw', X'00FF', 'x', double('NaN')))"""
    nested_expr = f"""parse_json('{{"email": "{MAIL}"}}')"""
    tables = {
        "docs": create_text_df(spark, bodies).selectExpr(
            "id", "parse_json(text) AS doc"
        ),
        "typed": spark.sql(f"SELECT 1L AS id, {typed_expr} AS doc, X'01' AS photo"),
        "inside": spark.sql(
            f"""SELECT array(named_struct('v', {nested_expr}), NULL) AS list, map(1, {nested_expr}) AS by_no,
                       CAST('{MAIL}' AS variant) AS email, 'unrelated' AS label"""
        ),
        "users": create_df(spark, "name string, memo string", (RUI, f"{ANA} {FILLER}")),
    }
    return Database(tables)


@pytest.fixture(scope="module")
def run(store, settings, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("variants") / "out")
    return anonymize_database(store, target, settings, keep_review=True)


def collect_documents(df):
    return {row.id: row.doc and row.doc.toPython() for row in df.collect()}


def test_output_and_report_contain_no_original_values(run):
    stored_text = read_stored_text(Path(run.target).parent)
    assert "plain" in stored_text and not any(
        value in stored_text for value in (ANA, RUI, MAIL)
    )


def test_variant_and_string_columns_share_known_names_and_pseudonyms(store, run):
    tables = run.tables()
    assert all(tables[name].dtypes == df.dtypes for name, df in store.tables.items())
    assert tables["users"].first() == (
        EXPECTED_PSEUDONYMS.of("name", RUI),
        f"{EXPECTED_PSEUDONYMS.of('name', ANA)} {FILLER}",
    )
    expected_doc = {
        "email": EXPECTED_PSEUDONYMS.of("email", MAIL),
        "a/b": [{"owner": EXPECTED_PSEUDONYMS.of("name", ANA)}, {}, [], None, 1.5],
        "memo": f"{EXPECTED_PSEUDONYMS.of('name', RUI)} {FILLER}",
    }
    assert collect_documents(tables["docs"]) == collect_documents(
        store.tables["docs"]
    ) | {0: expected_doc}
    assert [row.id for row in tables["docs"].filter("doc IS NULL").collect()] == [1]


def test_non_json_scalars_preserve_type_and_value(store, run):
    fields = ("doc:day::date", "doc:at::string", "doc:raw::binary", "doc:x::string")
    before, after = (
        tables["typed"]
        .selectExpr("schema_of_variant(doc)", *fields, "doc:owner::string")
        .first()
        for tables in (store.tables, run.tables())
    )
    assert after == (*before[:-1], EXPECTED_PSEUDONYMS.of("name", ANA))


def test_anonymizes_variants_nested_in_structs_arrays_and_maps(run):
    nested_exprs = (
        f"variant_get({path}, '$.email', 'string')"
        for path in ("list[0].v", "by_no[1]")
    )
    row = (
        run.tables()["inside"]
        .selectExpr(*nested_exprs, "string(email)", "list[1]", "label")
        .first()
    )
    assert row == (*[EXPECTED_PSEUDONYMS.of("email", MAIL)] * 3, None, "unrelated")


def test_report_counts_changes_by_path_and_lists_unexamined_columns(run):
    counts = {
        path: stats["changed_cells"]
        for path, stats in run.report["columns"]["docs"].items()
    }
    assert counts == {"doc:email": 1, "doc:a/b[].owner": 1, "doc:memo": 1}
    assert run.finished["docs"].changed_rows == 1
    assert run.report["distinct_originals"] == {"name": 2, "email": 1, "phone": 0}
    assert [tuple(entry.values()) for entry in run.report["not_examined"]] == [
        ("docs", "id", "bigint"),
        ("inside", "by_no{}", "int"),
        ("typed", "id", "bigint"),
        ("typed", "photo", "binary"),
    ]
    [skipped] = run.report["left_in_variants"]
    assert tuple(skipped.values()) == ("typed", "doc", 0, 0, 1)


def test_policy_and_audit_support_variant_paths(spark, settings, tmp_path):
    body = json.dumps({"who": ANA, "owner": ANA})
    source = Database(
        {"t": create_text_df(spark, [body]).selectExpr("id", "parse_json(text) AS doc")}
    )
    run_settings = replace(
        settings, policy=Policy({("t", "doc:who"): AS_NAME, ("t", "doc:owner"): KEEP})
    )
    run = anonymize_database(source, str(tmp_path / "out"), run_settings)
    assert collect_documents(run.tables()["t"]) == {
        0: {"who": EXPECTED_PSEUDONYMS.of("name", ANA), "owner": ANA}
    }
    [leak] = audit_run(source, run.target, run_settings)["leaks"]
    assert leak["column_name"] == "doc:owner"


def test_dynamic_keys_are_anonymized_only_when_configured(
    spark, settings, tmp_path, monkeypatch
):
    addresses = [f"user{i}@x.example" for i in range(300)]
    access = {address: {"owner": ANA} for address in [*addresses, f" {addresses[0]}"]}
    nested_array = json.loads("[" * 400 + "912345678" + "]" * 400)
    body = json.dumps({"access": access, "*": "star", "deep": nested_array})
    source = Database(
        {"t": create_text_df(spark, [body]).selectExpr("id", "parse_json(text) AS doc")}
    )

    default_run = anonymize_database(source, str(tmp_path / "kept"), settings)
    assert default_run.report["columns"]["t"].keys() == {
        "doc:*"
    } and "@" not in json.dumps(default_run.report)
    assert tuple(default_run.report["left_in_variants"][0].values()) == (
        "t",
        "doc",
        301,
        1,
        0,
    )

    monkeypatch.setattr(variants, "MOST_PATHS", 10)
    with pytest.raises(ValueError, match="most_field_names"):
        settings.plan(source)
    run = anonymize_database(
        source, f"{tmp_path}/a/out", replace(settings, most_field_names=50)
    )
    assert "x.example" not in read_stored_text(tmp_path / "a")
    assert run.report["columns"]["t"].keys() == {"doc:access.*{}", "doc:access.*.owner"}
    assert tuple(run.report["left_in_variants"][0].values()) == ("t", "doc", 0, 1, 0)
    owner_expr = (
        f"doc:access['{EXPECTED_PSEUDONYMS.of('email', addresses[7])}'].owner::string"
    )
    owner, output_json = (
        run.tables()["t"].selectExpr(owner_expr, "to_json(doc)").first()
    )
    assert owner == EXPECTED_PSEUDONYMS.of("name", ANA)
    assert len(json.loads(output_json)["access"]) == len(access)
    assert json.loads(output_json) | {"access": access} == json.loads(body)


def test_anonymizes_nested_variants_in_single_table_with_entity_model(
    spark, settings, tmp_path
):
    body = json.dumps({"memo": f"{ANA} {FILLER}"})
    df = create_text_df(spark, [body]).selectExpr(
        "array(map('k', array(parse_json(text)))) AS deep"
    )
    df.write.parquet(f"{tmp_path}/in")

    def load_stub_model():
        return lambda values: [[(0, len(ANA), "PER")] for _ in values]

    run_settings = replace(
        settings, entity_model=load_stub_model, policy=Policy({("t", "deep[]{}"): KEEP})
    )
    run_settings = replace(run_settings, rules=DetectionRules(name_percent=100))
    anonymize_typed_documents(
        spark.read.parquet(f"{tmp_path}/in"), "t", f"{tmp_path}/out", run_settings
    )
    [output_json] = (
        spark.read.parquet(f"{tmp_path}/out").selectExpr("to_json(deep)").first()
    )
    assert json.loads(output_json) == [
        {"k": [{"memo": f"{EXPECTED_PSEUDONYMS.of('name', ANA)} {FILLER}"}]}
    ]


def test_input_columns_do_not_collide_with_internal_columns(spark, settings, tmp_path):
    internal_names = "_part _part_ _row _route _known_names _note _notes _text _way note part".split()
    suffix = f" {FILLER}, {FILLER}."
    schema = " string, ".join(["name", *internal_names, "_parts struct<owner: string>"])
    df = create_df(
        spark, schema, (ANA, *[ANA + suffix] * len(internal_names), {"owner": ANA})
    )
    run = anonymize_database(Database({"t": df}), f"{tmp_path}/out", settings)
    pseudonym = EXPECTED_PSEUDONYMS.of("name", ANA)
    assert run.tables()["t"].collect() == [
        (pseudonym, *[pseudonym + suffix] * len(internal_names), (pseudonym,))
    ]
