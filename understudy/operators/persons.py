"""Entity resolution: link records so each person gets one pseudonym across all name spellings."""

from pyspark.sql import DataFrame

from understudy.functions.characters import trim_and_lower, replace_matches
from understudy.functions.expressions import Sql, quoted
from understudy.functions.patterns import NAME
from understudy.functions.pseudonyms import Pseudonymizer
from understudy.operators.components import connected_components
from understudy.operators.frames import lookup_join, summarize
from understudy.sources.workspace import Scratch

# An email or phone number shared by more records is a placeholder and is not used for linking.
MAX_RECORDS_PER_IDENTIFIER = 10

_NATIONAL_DIGITS = 9


def normalize_email(email: Sql) -> Sql:
    """Trim and lowercase an email address, or return null if it has no @."""
    return f"IF(contains({email}, '@'), {trim_and_lower(email)}, NULL)"


def normalize_phone(phone: Sql) -> Sql:
    """Return a phone number's last nine digits, ignoring formatting, or null if it has fewer."""
    digits = replace_matches(phone, "[^0-9]+", "")
    return f"IF(length({digits}) >= {_NATIONAL_DIGITS}, right({digits}, {_NATIONAL_DIGITS}), NULL)"


def extract_identifiers(
    records: DataFrame, key_col: str, email_col: str, phone_col: str
) -> DataFrame:
    """Return (``record``, ``identifier``, ``first_record``) rows, excluding placeholders."""
    identifiers = f"array({normalize_email(quoted(email_col))}, {normalize_phone(quoted(phone_col))})"
    return (
        records.selectExpr(
            f"{quoted(key_col)} AS record", f"explode({identifiers}) AS identifier"
        )
        .filter("identifier IS NOT NULL")
        # One record over the limit is enough to detect a placeholder. Spark applies this rank limit
        # in every task before the shuffle, so a hot identifier cannot skew a partition.
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY identifier ORDER BY record) AS rank"
        )
        .filter(f"rank <= {MAX_RECORDS_PER_IDENTIFIER + 1}")
        .selectExpr(
            "record",
            "identifier",
            "min(record) OVER (PARTITION BY identifier) AS first_record",
            "max(rank) OVER (PARTITION BY identifier) AS sharers",
        )
        .filter(f"sharers <= {MAX_RECORDS_PER_IDENTIFIER}")
        .drop("sharers")
    )


def link_records(
    records: DataFrame, key_col: str, identifiers: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each record's ``person_id`` (its group's lowest key) and group size ``n_records``.

    Records are grouped if they are transitively connected by shared ``identifiers``.
    """
    edges = identifiers.selectExpr("first_record AS a", "record AS b")
    components = scratch.stage(connected_components(edges, scratch))
    persons = summarize(
        components, ["component"], person_id="min(node)", n_records="count(*)"
    )
    linked = lookup_join(components, persons, ["component"], "inner").withColumnRenamed(
        "node", key_col
    )
    return (
        records.select(quoted(key_col))
        .join(linked, [key_col], "left")
        .selectExpr(
            quoted(key_col),
            f"coalesce(person_id, {quoted(key_col)}) AS person_id",
            "coalesce(n_records, 1) AS n_records",
        )
    )


def attribute_rows(
    df: DataFrame,
    email_col: str,
    identifiers: DataFrame,
    linked: DataFrame,
    key_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Add the ``person_id`` matching ``email_col`` and that person's row count, ``person_rows``."""
    person_lookup = (
        identifiers.filter("record = first_record")
        .join(linked.withColumnRenamed(key_col, "record"), "record")
        .select("identifier", "person_id")
    )
    df = df.selectExpr("*", f"{normalize_email(quoted(email_col))} AS identifier")
    matched_counts = scratch.stage(
        person_lookup.join(df.groupBy("identifier").count(), "identifier")
    )
    totals = summarize(matched_counts, ["person_id"], person_rows="sum(count)")
    persons = lookup_join(matched_counts.drop("count"), totals, ["person_id"], "inner")
    return lookup_join(df, persons, ["identifier"], "left").drop("identifier")


def person_pseudonym(
    person_id: Sql, original_name: Sql, pseudonymizer: Pseudonymizer
) -> Sql:
    """Return the pseudonym for ``person_id``, or for ``original_name`` if the ID is null."""
    pseudonym = pseudonymizer.name(f"string({person_id})", domain="person")
    return f"IF({person_id} IS NULL, {pseudonymizer.cell(NAME, original_name)}, {pseudonym})"
