"""Enforce data retention by anonymizing only the people inactive since a cutoff date."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from understudy.functions.expressions import quoted
from understudy.functions.patterns import EMAIL, NAME, PHONE
from understudy.jobs.database import RunResult, Selection, anonymize_database
from understudy.jobs.settings import Settings
from understudy.operators import persons
from understudy.operators.frames import lookup_join, summarize
from understudy.operators.selection import normalize_term
from understudy.sources.database import Database
from understudy.sources.workspace import Scratch


@dataclass(frozen=True)
class RetentionSchema:
    """The tables and columns that hold person records and their activity.

    Attributes:
        records: the person table, with a unique key. A person may have several records.
        name, mail, phone: the name, email and phone columns of the person table.
        activity: the activity table, such as tickets.
        activity_mail: the activity table column that holds the actor's email address.
        time: the creation timestamp column in both tables.
    """

    records: str
    name: str
    mail: str
    phone: str
    activity: str
    activity_mail: str
    time: str = "created_at"


def anonymize_inactive(
    database: Database,
    target: str,
    settings: Settings,
    schema: RetentionSchema,
    cutoff: date,
    **options: bool,
) -> RunResult:
    """Write all tables, replacing only the names, emails and phone numbers of inactive people.

    Records that share an email or phone number resolve to one person, who is inactive if all their
    records and activity predate ``cutoff``; a null timestamp counts as recent. Placeholders and
    values shared with an active person are kept. The remaining values get the same pseudonyms as in
    a full run, wherever and in whatever spelling that run would find them. The report includes the
    number of inactive people.
    """
    with Scratch(database.spark) as scratch:
        terms, n_inactive = find_expired_terms(database, schema, cutoff, scratch)
        description = {
            "inactive_since": cutoff.isoformat(),
            "inactive_persons": n_inactive,
        }
        selection = Selection(terms, description)
        return anonymize_database(
            database, target, settings, selection=selection, **options
        )


def find_expired_terms(
    database: Database, schema: RetentionSchema, cutoff: date, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Return the (``pii_type``, ``term``) rows unique to inactive people and the inactive count."""
    records = database.tables[schema.records]
    key = database.key
    is_recent = f"coalesce({quoted(schema.time)} >= DATE '{cutoff.isoformat()}', true)"
    identifiers = scratch.stage(
        persons.extract_identifiers(records, key, schema.mail, schema.phone)
    )
    linked = persons.link_records(records, key, identifiers, scratch).withColumnRenamed(
        key, "record"
    )

    recent_activity = database.tables[schema.activity].filter(is_recent)
    active_emails = recent_activity.selectExpr(
        f"{normalize_term(EMAIL, quoted(schema.activity_mail))} AS identifier"
    )
    active_records = identifiers.join(active_emails.distinct(), "identifier")
    active_records = active_records.selectExpr("record", "true AS has_acted")
    record_attrs = records.selectExpr(
        f"{quoted(key)} AS record",
        f"{normalize_term(NAME, quoted(schema.name))} AS name",
        f"{is_recent} AS is_recent",
    )
    record_attrs = scratch.stage(
        record_attrs.join(linked, "record").join(active_records, "record", "left")
    )
    person_status, n_inactive = scratch.stage_measured(
        summarize(
            record_attrs,
            ["person_id"],
            is_active="bool_or(is_recent OR has_acted IS TRUE)",
        ),
        "count_if(NOT is_active)",
    )

    record_status = lookup_join(record_attrs, person_status, ["person_id"], "inner")
    name_terms = record_status.selectExpr(
        f"'{NAME}' AS pii_type", "name AS term", "is_active"
    )
    identifier_terms = record_status.join(identifiers, "record").selectExpr(
        f"IF(contains(identifier, '@'), '{EMAIL}', '{PHONE}')",
        "identifier",
        "is_active",
    )
    terms = summarize(
        name_terms.union(identifier_terms),
        ["pii_type", "term"],
        in_use="bool_or(is_active)",
    )
    return scratch.stage(terms.filter("NOT in_use").drop("in_use")), n_inactive
