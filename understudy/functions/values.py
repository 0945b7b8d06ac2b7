"""Validate and normalize individual values: names, email addresses and phone numbers."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import IntegerType, LongType

from understudy.functions.characters import (
    DIGIT,
    SPACE,
    digit_count,
    has_match,
    trim,
    words,
)
from understudy.functions.expressions import Sql, literal
from understudy.functions.patterns import (
    EMAIL,
    EMAIL_RULE,
    MAX_NAME_LENGTH,
    NAME,
    PHONE,
    PHONE_RULE,
    PII_TYPES,
    STOP_WORDS,
)

MIN_PHONE_DIGITS = 8

# The integer types that can store a phone number, and the maximum value of each.
MAX_VALUE_BY_TYPE = {IntegerType(): 2**31 - 1, LongType(): 2**63 - 1}

# The accented letters to normalize in email local parts, and their ASCII equivalents.
_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
_UNACCENTED = "aaaaaeeeeiiiiooooouuuucn"


@dataclass(frozen=True)
class PiiTypeExpr:
    """A SQL expression for a PII type that varies per row."""

    sql: Sql


PiiType = str | PiiTypeExpr

ROW_PII_TYPE = PiiTypeExpr("pii_type")


def type_sql(pii_type: PiiType) -> Sql:
    """Return the PII type as a SQL expression."""
    return pii_type.sql if isinstance(pii_type, PiiTypeExpr) else literal(pii_type)


def dispatch_by_type(
    pii_type: PiiType, exprs_by_type: Mapping[str, Sql], otherwise: Sql = "NULL"
) -> Sql:
    """Select the expression in ``exprs_by_type`` for a constant or per-row PII type."""
    if isinstance(pii_type, PiiTypeExpr):
        branches = " ".join(
            f"WHEN '{type_name}' THEN {expr}"
            for type_name, expr in exprs_by_type.items()
        )
        return f"CASE {pii_type.sql} {branches} ELSE {otherwise} END"
    if pii_type not in PII_TYPES:
        raise ValueError(
            f"unknown type of personal data {pii_type!r}; use one of {PII_TYPES}"
        )
    return exprs_by_type.get(pii_type, otherwise)


def has_phone_length(value: Sql, digit: str = DIGIT) -> Sql:
    """Check whether the value has enough digits for a phone number."""
    return has_match(value, rf"\A(?>[^{digit}]*[{digit}]){{{MIN_PHONE_DIGITS}}}")


def is_replaceable(pii_type: PiiType, value: Sql) -> Sql:
    """Check whether a cell qualifies for pseudonymization.

    Names must not be blank, emails must contain an @, and phones must have at least 8 digits.
    """
    predicates = {
        NAME: has_match(value, f"[^{SPACE}]"),
        EMAIL: f"contains({value}, '@')",
        PHONE: has_phone_length(value),
    }
    return dispatch_by_type(pii_type, predicates)


def canonicalize(pii_type: PiiType, value: Sql) -> Sql:
    """Trim emails and phone numbers before they are replaced or kept. Names are not trimmed."""
    trimmed = {
        EMAIL: f"IF(contains({value}, '@'), {trim(value)}, {value})",
        PHONE: trim(value),
    }
    return dispatch_by_type(pii_type, trimmed, otherwise=value)


def replaceable_original(pii_type: PiiType, value: Sql) -> Sql:
    """Return the canonical value to pseudonymize, or null if the cell is not replaceable."""
    return (
        f"IF({is_replaceable(pii_type, value)}, {canonicalize(pii_type, value)}, NULL)"
    )


def replaced_count(cell_types: Mapping[Sql, str]) -> Sql:
    """Count the replaceable cells, given a mapping from cell expression to PII type."""
    flags = (
        f"IF({is_replaceable(pii_type, value)}, 1, 0)"
        for value, pii_type in cell_types.items()
    )
    return f"({' + '.join(flags)})"


def hash_if_too_long(value: Sql) -> Sql:
    """Replace a value too long for a name with its SHA-256, padded to still exceed the limit.

    This avoids shuffling full texts when values are only used for equality and name checks.
    """
    digest = f"rpad(sha2({value}, 256), {MAX_NAME_LENGTH + 1})"
    return f"IF(length({value}) > {MAX_NAME_LENGTH}, {digest}, {value})"


def word_count(value: Sql) -> Sql:
    """Count the whitespace-separated words."""
    return f"array_size({words(value)})"


def capitalized_count(value: Sql) -> Sql:
    """Count the words that start with a Unicode uppercase letter."""
    initial_capital = rf"(?:\A|{SPACE})\p{{Lu}}"
    return f"regexp_count({value}, {literal(initial_capital)})"


def has_name_shape(value: Sql) -> Sql:
    """Check for 3 to 150 characters and 2 to 5 words, at least half of them capitalized."""
    n_words = word_count(value)
    return (
        f"(length({value}) >= 3 AND length({value}) <= {MAX_NAME_LENGTH}"
        f" AND {n_words} IN (2, 3, 4, 5) AND {capitalized_count(value)} * 2 >= {n_words})"
    )


def starts_with_stop_word(phrase: Sql) -> Sql:
    """Check whether the first word is a stop word (case-sensitive)."""
    return has_match(phrase, rf"\A(?:{'|'.join(STOP_WORDS)})(?:{SPACE}|\z)")


def looks_like_email(value: Sql) -> Sql:
    """Check whether the value starts with an email address."""
    starts_with_email = has_match(value, rf"\A{EMAIL_RULE.pattern}")
    return f"(contains({value}, '@') AND {starts_with_email})"


def looks_like_phone(value: Sql) -> Sql:
    """Check whether the value contains a phone number and no @."""
    contains_phone = has_match(
        value, rf"\A(?>{PHONE_RULE.filler}|(?s:.))*?{PHONE_RULE.pattern}"
    )
    return f"(NOT contains({value}, '@') AND {contains_phone})"


def normalize_email(address: Sql) -> Sql:
    """Remove spaces, then strip accents and hyphens from the local part and lowercase it."""
    without_spaces = f"replace({address}, ' ', '')"
    local_part = (
        f"translate(substring_index({without_spaces}, '@', 1),"
        f" '{_ACCENTED}{_ACCENTED.upper()}-', '{_UNACCENTED}{_UNACCENTED.upper()}')"
    )
    domain = f"substr({without_spaces}, instr({without_spaces}, '@'))"
    return f"IF(contains({address}, '@'), concat(lower({local_part}), {domain}), {without_spaces})"


def mailbox_word(word: str) -> str:
    """Normalize a word the same way ``normalize_email`` normalizes a local part."""
    return word.lower().translate(str.maketrans(_ACCENTED, _UNACCENTED, "- "))


def phone_format_features(phone: Sql) -> dict[str, Sql]:
    """Return the features that distinguish phone number formats."""
    return {
        "n_digits": digit_count(phone),
        "has_plus": f"startswith({trim(phone)}, '+')",
        "has_space": f"contains({trim(phone)}, ' ')",
        "has_dash": f"contains({phone}, '-')",
        "has_paren": f"contains({phone}, '(')",
    }
