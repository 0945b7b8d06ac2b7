"""Tests for PII column detection. All names, addresses and numbers are synthetic."""

import hashlib
from dataclasses import replace

import pytest

from tests.support.samples import LEXICON, create_df
from understudy.operators.detection import classify_tables, detect_plan
from understudy.operators.frames import create_local_frame
from understudy.operators.sampling import sample_values
from understudy.plans.rules import DEFAULT_RULES, DetectionRules
from understudy.plans.treatments import AS_NAME, AS_FREE_TEXT, Plan
from understudy.sources.database import Database

NAMES = ["Inês Faria", "Rui Paz", "Vera Mota"]
EMAILS = ["ines@example.org", "rui@example.pt"]
PHONES = ["+351961234567", "961 234 568"]
CODES = [f"code-{letter}" for letter in "abcdefghij"]

CASES = [
    *(
        (name, CODES, "name", "keyword")
        for name in ("Customer_Name", "pessoa", "autor", "criador")
    ),
    *(
        (name, CODES, "email", "keyword")
        for name in ("contact_email", "correio", "mail_number")
    ),
    *((name, CODES, "phone", "keyword") for name in ("telefone", "whatsapp", "hotel")),
    ("field1", NAMES, "name", "content"),
    ("field2", EMAILS, "email", "content"),
    ("field3", PHONES, "phone", "content"),
    ("contact", EMAILS, "email", "content"),
    ("contato", PHONES, "phone", "content"),
    ("listed", ["falei com a Vera", "para o Rui"], "name", "content"),
    ("product_name", NAMES, None, None),
    ("middle_name", NAMES, None, None),
    ("age", ["25", "30"], None, None),
    ("never_filled_email", [], None, None),
    ("exactly_half", EMAILS + CODES[:2], None, None),
    ("mostly_repeats", EMAILS[:1] * 8 + CODES[:2], None, None),
    ("four_of_ten", [*NAMES, "Ana Sá", *CODES[:6]], None, None),
    ("five_of_ten", [*NAMES, "Ana Sá", "Eva Sá", *CODES[:5]], "name", "content"),
    ("a `b`. c", EMAILS, "email", "content"),
]


def test_columns_are_classified_by_keyword_then_by_strict_majority(spark):
    rows = zip(*((values + [None] * 10)[:10] for _, values, _, _ in CASES), strict=True)
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name, *_ in CASES)
    classifications = classify_tables(
        {"t": create_local_frame(spark, rows, schema)}, LEXICON
    ).collect()
    actual = {row.column_name: (row.pii_type, row.reason) for row in classifications}
    assert actual == {name: (pii_type, reason) for name, _, pii_type, reason in CASES}


def test_keywords_support_whole_word_matching(spark):
    expected = {
        "hotel": None,
        "middle_name": "name",
        "homeTel2": "phone",
        "E-MAIL": "email",
    }
    df = create_df(spark, ", ".join(f"`{name}` string" for name in expected), "abcd")
    classifications_df = classify_tables(
        {"t": df}, LEXICON, DetectionRules(whole_words=True)
    )
    assert (
        dict(classifications_df.select("column_name", "pii_type").collect()) == expected
    )


def test_non_string_columns_are_classified_by_keyword_and_not_rewritten(spark):
    df = create_df(
        spark, "order_number bigint, big bigint, phone int", (1, 961234567, None)
    )
    actual = {row[1]: row[2:] for row in classify_tables({"t": df}, LEXICON).collect()}
    assert actual == {
        "order_number": ("phone", "keyword", False),
        "big": (None, None, False),
        "phone": (None, None, False),
    }


def test_infers_free_text_from_length_and_patterns_without_declared_types(
    spark, tmp_path
):
    rows = [("x", "y" * 50, "z" * 51, "write to ana@x.pt"), (None, None, None, "done")]
    df = create_df(spark, "owner string, a string, b string, c string", *rows)
    plan = detect_plan(Database({"t": df}), LEXICON)
    assert plan == Plan.of(
        {"t": {"owner": AS_NAME, "b": AS_FREE_TEXT, "c": AS_FREE_TEXT}}
    )
    plan.save(spark, str(tmp_path / "plan.json"))
    assert Plan.load(spark, str(tmp_path / "plan.json")) == plan


@pytest.mark.parametrize("size", [1, 100, 700, 5000])
def test_sample_is_exact_on_skewed_data(spark, size):
    values_df = spark.range(150_000).selectExpr(
        "'t' AS table_name",
        "'c' AS column_name",
        "string(IF(id % 3 = 0, 0, id % 50000)) AS value",
    )
    sorted_by_hash = sorted(
        map(str, range(50_000)), key=lambda v: hashlib.sha256(v.encode()).digest()
    )
    sampled_rows = sample_values(values_df, size).orderBy("sample_rank").collect()
    assert [row.value for row in sampled_rows] == sorted_by_hash[:size]


def test_rejects_invalid_detection_rules():
    with pytest.raises(ValueError):
        DetectionRules(sample_size=0)
    with pytest.raises(ValueError):
        replace(DEFAULT_RULES, email_percent=101)
