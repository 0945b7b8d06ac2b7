"""All secrets, names and numbers in these tests are synthetic."""

import hmac
import ipaddress
import re

import pytest

from tests.support.awkward_rows import ARABIC_DIGITS
from tests.support.brute_force import Pseudonyms
from tests.support.samples import (
    LEXICON,
    SECRET,
    get_final_plan,
    evaluate_in_id_order,
    create_text_df,
)
from understudy.functions.lifelike import RealisticPseudonymizer
from understudy.functions.patterns import PII_TYPES
from understudy.functions.pseudonyms import NameWords, Pseudonymizer
from understudy.operators.rewriting import Anonymizer
from understudy.plans.treatments import AS_NAME


def replace(spark, pseudonyms, pii_type, values):
    return evaluate_in_id_order(
        create_text_df(spark, values), pseudonyms.cell(pii_type, "text")
    )


@pytest.mark.parametrize("secret", ["k", "long secret é " * 10])
def test_digest_is_standard_hmac(spark, secret):
    (digest,) = evaluate_in_id_order(
        create_text_df(spark, ["Inês"]), Pseudonymizer(secret).digest("name", "text")
    )
    assert (
        digest
        == hmac.new(Pseudonyms(secret).key, "name:Inês".encode(), "sha256").hexdigest()
    )


@pytest.mark.parametrize(
    "pii_type, one, other",
    [
        ("name", "Rui Paz", "rui paz"),
        ("email", "rui@example.org", "Rui@example.org"),
        ("phone", "961234567", "961234568"),
    ],
)
def test_pseudonyms_depend_on_original_value_and_secret(
    spark, pseudonyms, pii_type, one, other
):
    first, repeated, different = replace(spark, pseudonyms, pii_type, [one, one, other])
    (rekeyed,) = replace(
        spark, Pseudonymizer("other", LEXICON.name_words()), pii_type, [one]
    )
    assert first == repeated
    assert len({one, first, different, rekeyed}) == 4


def test_values_without_pii_are_not_pseudonymized(spark, pseudonyms):
    assert replace(spark, pseudonyms, "name", [None, "", " \t"]) == [None, "", " \t"]
    assert replace(spark, pseudonyms, "email", [None, "", " no at "]) == [
        None,
        "",
        " no at ",
    ]
    assert replace(spark, pseudonyms, "phone", [None, "", " 1234567 "]) == [
        None,
        "",
        "1234567",
    ]


def test_pseudonym_format_matches_pii_type(spark, pseudonyms):
    (name,) = replace(spark, pseudonyms, "name", ["x"])
    assert name.split(" ")[0] in LEXICON.words("given")
    assert name.split(" ")[-1] in LEXICON.words("family")
    padded, trimmed = replace(spark, pseudonyms, "email", [" É @@ x\n", "É @@ x"])
    assert padded == trimmed
    assert re.fullmatch(r"user\.[0-9a-f]{28}@example\.com", trimmed)
    numbers = [
        "+351 961 234 567",
        "+351-961-234-567",
        "(21) 3456 7890 ext. 1",
        ARABIC_DIGITS,
    ]
    for old, new in zip(
        numbers, replace(spark, pseudonyms, "phone", numbers), strict=True
    ):
        assert new != old
        assert re.sub("[0-9]", "9", new) == re.sub(r"\d", "9", old)


def test_name_length_is_configurable(spark):
    (name,) = replace(
        spark, Pseudonymizer(SECRET, LEXICON.name_words(length=2)), "name", ["x"]
    )
    given, family = name.split(" ")
    assert given in LEXICON.words("given")
    assert family in LEXICON.words("family")
    with pytest.raises(ValueError, match="2 to 16"):
        LEXICON.name_words(length=1)


def test_name_never_maps_to_itself(spark):
    pseudonymizer = Pseudonymizer(SECRET, NameWords(("Ana",), ("Paz",)))
    (generated,) = replace(spark, pseudonymizer, "name", ["anybody"])
    assert replace(spark, pseudonymizer, "name", [generated]) == [f"{generated} Paz"]


def test_names_and_emails_do_not_collide_at_scale(spark, pseudonyms):
    exprs = (pseudonyms.name("string(id)"), pseudonyms.email("string(id)"))
    counts_df = spark.range(200_000).selectExpr(
        *(f"count(DISTINCT {expr})" for expr in exprs)
    )
    assert counts_df.first() == (200_000, 200_000)


def test_phone_keys_stay_unique_while_random_digits_collide(spark, pseudonyms):
    numbers_df = spark.range(60_000).selectExpr("format_string('%08d', id) AS old")
    pseudonyms_df = numbers_df.selectExpr(
        "old",
        f"{pseudonyms.phone_key('old')} AS key",
        f"{pseudonyms.phone('old')} AS random",
    )
    distinct_keys, distinct_random, fixed_points = pseudonyms_df.selectExpr(
        "count(DISTINCT key)", "count(DISTINCT random)", "count_if(key = old)"
    ).first()
    assert (distinct_keys, fixed_points) == (60_000, 0)
    assert 59_950 < distinct_random < 60_000


def test_plan_has_no_shuffle_or_python_udf_and_redacts_key(spark, pseudonyms):
    exprs = (
        f"{pseudonyms.cell(pii_type, 'string(id)')} AS {pii_type}"
        for pii_type in PII_TYPES
    )
    pseudonyms_df = spark.range(9).selectExpr(*exprs)
    plan = get_final_plan(pseudonyms_df)
    assert "Exchange" not in plan
    assert "Python" not in plan
    assert "36363636" not in pseudonyms_df._jdf.queryExecution().simpleString()


def test_rejects_invalid_settings(pseudonyms, spark):
    with pytest.raises(ValueError, match="secret"):
        Pseudonymizer("")
    with pytest.raises(ValueError, match="at least one"):
        LEXICON.name_words("xx_XX")
    with pytest.raises(ValueError, match="unknown type"):
        pseudonyms.cell("address", "text")


def test_default_session_does_not_leak_secret_or_derived_key(spark, pseudonyms, capsys):
    session = spark.newSession()
    assert session.conf.get("spark.sql.redaction.string.regex", None) is None
    names_df = session.range(1).selectExpr("string(id) AS name")
    Anonymizer(pseudonyms).table(names_df, {"name": AS_NAME}).explain(extended=True)
    assert "36363636" not in capsys.readouterr().out
    inner_padded_secret = bytes(byte ^ 0x36 for byte in SECRET.encode())
    assert inner_padded_secret.hex().upper() not in pseudonyms.digest("name", "name")


def test_ip_pseudonyms_are_valid_and_unique(spark, pseudonyms):
    addresses = [f"192.168.100.{i}" for i in range(200)]
    generated = evaluate_in_id_order(
        create_text_df(spark, addresses), pseudonyms.ip_address("text")
    )
    assert len(set(map(ipaddress.IPv4Address, generated))) == 200


@pytest.mark.parametrize("largest", [2**31 - 1, 2**63 - 1])
def test_numeric_pseudonym_preserves_sign_and_length_without_overflow(
    spark, pseudonyms, largest
):
    numbers = [start + i for start in (10**7, largest - 99) for i in range(100)]
    numbers += [-number for number in numbers]
    generated = evaluate_in_id_order(
        create_text_df(spark, map(str, numbers)),
        pseudonyms.phone_number("text", largest),
    )
    assert len(set(generated)) == len(numbers)
    for old, new in zip(numbers, map(int, generated), strict=True):
        assert new != old and new * old > 0 and abs(new) <= largest
        assert len(str(new)) == len(str(old))


def test_realistic_pseudonyms_respect_max_length(spark):
    realistic = RealisticPseudonymizer(SECRET, LEXICON.name_words(), 28, ["+44"])
    for pii_type in ("name", "email"):
        assert (
            max(
                map(
                    len,
                    replace(spark, realistic, pii_type, [f"{i}@" for i in range(500)]),
                )
            )
            <= 28
        )
    numbers = [f"+44 {i:06d}" for i in range(20)]
    assert {new[:4] for new in replace(spark, realistic, "phone", numbers)} == {"+44 "}
    with pytest.raises(ValueError, match="at most 20"):
        RealisticPseudonymizer(SECRET, LEXICON.name_words(), 20)


def test_realistic_phone_never_maps_to_itself(spark):
    realistic = RealisticPseudonymizer(
        SECRET, LEXICON.name_words(), country_codes=["0035100"]
    )
    numbers = [f"0035100{'-' * gap}{digit}" for gap in range(9) for digit in range(10)]
    assert all(map(str.__ne__, numbers, replace(spark, realistic, "phone", numbers)))
