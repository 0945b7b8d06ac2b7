"""Report on the replacements made by a full database run."""

from pyspark.sql import DataFrame, SparkSession

from understudy.operators import reports
from understudy.queries.helpdesk import TEXT_COLUMNS, HelpDeskDataset
from understudy.sources.workspace import store


def pseudonym_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Write the original-to-pseudonym mapping to a separate folder and return it."""
    dataset = HelpDeskDataset(spark, folder)
    return store(
        reports.mapping(dataset.rewritten_cells(), dataset.pseudonyms),
        dataset.output("mapping"),
    )


def pii_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct names, emails and phones replaced in structured cells or only in free text."""
    return reports.summarize_replacements(
        HelpDeskDataset(spark, folder).rewritten_cells()
    )


def sample_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest replacements per PII type, with original values, for a spot check."""
    dataset = HelpDeskDataset(spark, folder)
    cells = dataset.rewritten_cells(keep=["created_at"])
    return reports.get_earliest_mappings(
        cells, dataset.pseudonyms, "created_at", show_originals=True
    )


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cells that each pass processes and changes, per column, per table and in total."""
    dataset = HelpDeskDataset(spark, folder)
    return reports.pass_report(
        reports.findings(dataset.rewritten_cells()), dataset.plan
    )


def pii_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each contact's email in structured columns and in free text."""
    dataset = HelpDeskDataset(spark, folder)
    email_cells = {
        "contact_rows": dataset.cells({"contacts": ["mail"]}),
        "ticket_rows": dataset.cells({"support_tickets": ["requester_correio"]}),
        "review_rows": dataset.cells({"reviews": ["reviewer_contact"]}),
    }
    return reports.count_email_occurrences(email_cells, dataset.cells(TEXT_COLUMNS))
