"""Phone numbers stored as numeric types, at any nesting depth. All test data is synthetic."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support.samples import create_df, read_stored_text, create_text_df
from understudy.jobs.audit import audit_run
from understudy.jobs.database import anonymize_database
from understudy.jobs.document_store import anonymize_document_store
from understudy.jobs.report import report_replacements
from understudy.jobs.settings import Passes
from understudy.operators.documents import LINES_SCHEMA
from understudy.plans.policy import Policy, PolicyError
from understudy.plans.treatments import AS_NAME, AS_PHONE, KEEP, Plan, ColumnTreatment
from understudy.sources.database import Database

PHONES = [912_345_678, 961_234_567, 931_112_223]
STRANGER = 969_876_543
ORDER = 700_000_001
MAIL = "ana@x.example"
CALLS_SCHEMA = """id bigint, ref bigint, batch bigint, body string,
    route struct<legs: array<int>, by_role: map<int, bigint>, cents: bigint>"""


@pytest.fixture(scope="module")
def new(spark, pseudonyms):
    """Map each phone number to the pseudonym a policy would give it in a top-level column."""
    numbers_df = create_df(spark, "n bigint", *zip([*PHONES, STRANGER]))
    pseudonym_expr = f"bigint({pseudonyms.phone_number('string(n)')})"
    return dict(numbers_df.selectExpr("n", pseudonym_expr).collect())


def make_call_row(row_id, phone, unknown_phone=STRANGER, email=MAIL):
    body = {
        "to": [phone, unknown_phone, 1.5, None],
        "reach": [phone, email],
        "no": ORDER + row_id,
    }
    route = {"legs": [phone, None, 112], "by_role": {1: phone}, "cents": ORDER}
    return row_id, phone, ORDER + row_id, body, route


@pytest.fixture(scope="module")
def source(spark):
    rows = [make_call_row(*id_and_phone) for id_and_phone in enumerate(PHONES)]
    rows = [(*row[:3], json.dumps(row[3]), row[4]) for row in rows] + [(9, *[None] * 4)]
    calls_df = create_df(spark, CALLS_SCHEMA, *rows)
    tables = {
        "users": create_text_df(
            spark, [f"+351 {phone:_}".replace("_", " ") for phone in PHONES], "phone"
        ),
        "calls": calls_df.selectExpr(
            "id", "ref", "batch", "parse_json(body) AS doc", "route"
        ),
    }
    return Database(tables)


@pytest.fixture(scope="module")
def searching(settings):
    return replace(settings, numeric_phones=True)


@pytest.fixture(scope="module")
def run(source, searching, tmp_path_factory):
    return anonymize_database(
        source, str(tmp_path_factory.mktemp("numbers") / "out"), searching
    )


def test_pseudonyms_are_consistent_across_nesting_levels(
    spark, source, run, new, pseudonyms
):
    [email] = spark.range(1).selectExpr(pseudonyms.cell("email", f"'{MAIL}'")).first()
    output_df = run.tables()["calls"]
    assert output_df.dtypes == source.tables["calls"].dtypes
    *rows, null_row = output_df.orderBy("id").collect()
    assert null_row == (9, None, None, None, None)
    assert [(*row[:3], row.doc.toPython(), row.route.asDict()) for row in rows] == [
        make_call_row(row_id, new[phone], new[STRANGER], email)
        for row_id, phone in enumerate(PHONES)
    ]


def test_replaces_all_phones_and_reports_remaining_numbers(source, searching, run):
    stored_text = read_stored_text(Path(run.target).parent)
    assert str(ORDER) in stored_text and not any(
        str(phone) in stored_text for phone in PHONES
    )
    counts = {
        path: stats["changed_cells"]
        for path, stats in run.report["columns"]["calls"].items()
    }
    typed_counts = dict.fromkeys(["ref", "route.legs[]", "route.by_role[]"], 3)
    assert counts == typed_counts | {"doc:to[]": 6, "doc:reach[]": 6}
    unexamined_columns = {entry["column"] for entry in run.report["not_examined"]}
    assert unexamined_columns == {"id", "batch", "route.by_role{}", "route.cents"}
    assert run.report["left_in_variants"][0]["numbers_like_phones"] == len(PHONES)
    assert audit_run(source, run.target, searching)["leaks"] == []


def test_dry_run_counts_match_actual_run(source, searching, run):
    cells = report_replacements(source, searching, run.plan)["cells"]
    dry_run_counts = {
        (cell["table_name"], cell["column_name"]): cell["changed_cells"]
        for cell in cells
    }
    for path, counts in run.report["columns"]["calls"].items():
        assert dry_run_counts["calls", path] == counts["changed_cells"]


def test_numeric_detection_is_opt_in_and_policy_takes_precedence(
    source, settings, searching
):
    assert settings.plan(source).for_table("calls") == {
        "doc:reach[]": ColumnTreatment("email")
    }
    rules = {
        ("calls", "route"): KEEP,
        ("calls", "doc"): KEEP,
        ("calls", "doc:no"): AS_PHONE,
    }
    assert replace(searching, policy=Policy(rules)).plan(source).for_table("calls") == {
        "ref": AS_PHONE,
        "doc:no": replace(AS_PHONE, with_numbers=True),
    }


@pytest.mark.parametrize(
    "path, how", [("route.cents", AS_NAME), ("route.by_role{}", AS_PHONE)]
)
def test_policy_rejects_numeric_names_and_numeric_map_keys(source, path, how):
    with pytest.raises(PolicyError):
        Policy({("calls", path): how}).check(source.tables)


def test_dotted_numeric_field_is_not_confused_with_nested_string_path(spark, settings):
    df = spark.sql(
        "SELECT named_struct('a.b', 5, 'a', named_struct('b', 'ana da paz')) AS s"
    )
    [result] = settings.anonymizer_knowing(None).table(df, {"s.a.b": AS_NAME}).first()
    assert result["a.b"] == 5 and result.a.b != "ana da paz"


def test_empty_table_without_numeric_columns_yields_empty_plan(spark, searching):
    assert searching.plan(Database({"t": create_df(spark, "label string")})) == Plan()


def test_free_text_pass_skips_and_reports_numeric_phones(spark, settings, tmp_path):
    body = f'{{"x":{PHONES[0]}}}'
    run_settings = replace(
        settings, passes=Passes.FREE_TEXT, policy=Policy({("c", "x"): AS_PHONE})
    )
    lines_df = create_df(spark, LINES_SCHEMA, (1, "c", body))
    run = anonymize_document_store(lines_df, f"{tmp_path}/out", run_settings)
    assert spark.read.text(run.target).first().value == body
    assert run.left_in_clear().first().numbers_like_phones == 1


def test_anonymizes_numeric_phones_in_json_documents(spark, searching, new, tmp_path):
    def make_document(number, kept_number):
        number_long = {"$numberLong": str(number)}
        by_day = {f"day {n}": number for n in range(9)}
        return {
            "x1": number,
            "x2": number_long,
            "by_day": by_day,
            "kept": kept_number,
            "no": ORDER,
        }

    input_docs = [
        make_document(phone, phone) | {"phone": f"+351 {phone}"} for phone in PHONES
    ]
    lines_df = create_df(
        spark,
        LINES_SCHEMA,
        *((i, "c", json.dumps(doc)) for i, doc in enumerate(input_docs)),
    )
    run_settings = replace(
        searching,
        extended_json=True,
        most_field_names=8,
        policy=Policy({("c", "kept"): KEEP}),
    )
    run = anonymize_document_store(lines_df, f"{tmp_path}/out", run_settings)
    output_docs = [
        json.loads(row.value) for row in spark.read.text(run.target).collect()
    ]
    assert {doc["kept"]: doc | {"phone": None} for doc in output_docs} == {
        phone: make_document(new[phone], phone) | {"phone": None} for phone in PHONES
    }
    changed_counts = {row.path: row.changed_strings for row in run.report().collect()}
    assert changed_counts == {"x1": 3, "x2": 3, "by_day.*": 27, "phone": 3}
    assert run.left_in_clear().first().numbers_like_phones == 2 * len(PHONES)
