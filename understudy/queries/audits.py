"""Audit a run for missed PII, pseudonym collisions and data integrity issues."""

from pyspark.sql import DataFrame, SparkSession

from understudy.functions.patterns import EMAIL, NAME
from understudy.functions.pseudonyms import Pseudonymizer
from understudy.jobs.validation import validate_update
from understudy.operators import audits, reports
from understudy.operators.cells import all_string_columns
from understudy.queries.helpdesk import (
    KEY_COLUMNS,
    TICKET_TREATMENTS,
    HelpDeskDataset,
    secret,
)
from understudy.sources.workspace import Scratch, store


def leak_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find output cells that still contain, in cleartext, a value that is replaced elsewhere."""
    data = HelpDeskDataset(spark, folder)
    cells = data.rewritten_cells(columns=all_string_columns(data.database_tables))
    with Scratch(spark) as scratch:
        segmented = audits.stage_segments(cells, KEY_COLUMNS, scratch)
        return store(
            audits.leaks(segmented, KEY_COLUMNS, scratch), data.output("leaks")
        )


def missed_pii_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per string column, the cells that still contain an email or phone after a run."""
    data = HelpDeskDataset(spark, folder)
    cells = data.rewritten_cells(columns=all_string_columns(data.database_tables))
    return audits.missed_cells(cells, data.database_tables, data.plan)


def pseudonym_collision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per PII type, originals sharing a pseudonym and pseudonyms matching real values."""
    data = HelpDeskDataset(spark, folder)
    return audits.collisions(reports.mapping(data.rewritten_cells(), data.pseudonyms))


def join_preservation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the row pairs matched by three email joins before and after pseudonymization."""
    data = HelpDeskDataset(spark, folder)
    email_columns = {
        "support_tickets": "requester_correio",
        "contacts": "mail",
        "reviews": "reviewer_contact",
        "ticket_changes": "requester_correio",
    }
    cells = {
        name: data.cells({name: [email_columns[name]]})
        for name in data.tables(email_columns)
    }
    joins = {
        "tickets_contacts": (cells["support_tickets"], cells["contacts"]),
        "reviews_contacts": (cells["reviews"], cells["contacts"]),
        "changes_tickets": (cells["ticket_changes"], cells["support_tickets"]),
    }
    return audits.join_preservation(joins, EMAIL, Pseudonymizer(secret()))


def text_column_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each requester gets the same pseudonym in a ticket's columns and free text."""
    data = HelpDeskDataset(spark, folder)
    requester_columns = {"requester_nome": NAME, "requester_correio": EMAIL}
    treatments = {
        name: TICKET_TREATMENTS[name] for name in [*requester_columns, "description"]
    }
    tickets = data.keyed("support_tickets", *treatments)
    tickets_with_mentions = audits.mentioning_rows(
        tickets, "description", requester_columns
    )
    traced = data.anonymizer.traced(tickets_with_mentions, treatments, KEY_COLUMNS)
    return audits.mention_consistency(
        traced, KEY_COLUMNS, "description", requester_columns
    )


def before_after_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the source and output tables, failing if anything other than PII changed."""
    data = HelpDeskDataset(spark, folder)
    run = data.run()
    comparison = audits.compare_tables(data.database, run.tables())
    return audits.require_only_planned_changes(comparison, run.plan)


def validate_before_write(spark: SparkSession, folder: str) -> DataFrame:
    """Report what blocks an in-place update per table, and write offending IDs to a reject list."""
    data = HelpDeskDataset(spark, folder)
    return validate_update(
        data.database, data.plan, data.run_anonymizer, data.output("rejects")
    )


def frequency_linkage_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Count email pseudonyms by frequency; a unique frequency allows re-identification."""
    columns = {
        "support_tickets": ["requester_correio"],
        "reviews": ["reviewer_contact"],
    }
    cells = HelpDeskDataset(spark, folder).cells(columns)
    return audits.frequency_risk(cells, EMAIL, Pseudonymizer(secret()))
