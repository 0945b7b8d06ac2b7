"""Anonymize and monitor feeds. Each query processes all available data and returns the result."""

from pyspark.sql import DataFrame, SparkSession

from understudy.operators.documents import LINES_SCHEMA
from understudy.operators.rewriting import Anonymizer, trace_column
from understudy.plans.treatments import Plan, ColumnTreatments
from understudy.queries.helpdesk import TICKET_TREATMENTS, HelpDeskDataset
from understudy.streaming.base import ClassificationSnapshot
from understudy.streaming.documents import (
    DocumentAnonymizationJob,
    save_field_classifications,
)
from understudy.streaming.feed import FeedAnonymizationJob, ReplicaAnonymizationJob
from understudy.streaming.monitors import DailySpanCountJob, PseudonymRegistryJob

FEED_SCHEMA = """
    change_id bigint, ticket_id bigint, op string, ticket_subject string, requester_nome string,
    requester_correio string, assigned_to_person string, description string, status string,
    changed_at timestamp_ntz, received_at timestamp_ntz
"""


def anonymize_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and anonymize the ticket feed by saved classifications, keeping late changes."""
    dataset = HelpDeskDataset(spark, folder)
    job = FeedAnonymizationJob(
        spark,
        dataset.output("feed"),
        *_save_and_reload_classifications(dataset),
        masked=["description"],
    )
    return job.catch_up(_read_change_feed(dataset)).selectExpr(
        *("change_id", "ticket_id", "op", "changed_at", *TICKET_TREATMENTS),
        f"{trace_column('description', 'masked')} AS masked",
    )


def stream_replica_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the feed's inserts, updates and deletes to an anonymized replica of the tickets."""
    dataset = HelpDeskDataset(spark, folder)
    treatments, anonymizer = _save_and_reload_classifications(dataset)
    job = ReplicaAnonymizationJob(
        spark,
        dataset.output("replica"),
        key="id",
        feed_key="ticket_id",
        columns=["ticket_subject", *TICKET_TREATMENTS, "status"],
        treatments=treatments,
        anonymizer=anonymizer,
        masked=["description"],
    )
    job.initialize(dataset.table("support_tickets"))
    return job.catch_up(_read_change_feed(dataset)).selectExpr(
        *("id", "last_change_id", "status", *TICKET_TREATMENTS),
        f"{trace_column('description', 'masked')} AS masked",
    )


def stream_pii_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the emails, phone numbers and names in incoming ticket descriptions per day."""
    dataset = HelpDeskDataset(spark, folder)
    finder = dataset.finder.stored_in(dataset.output("name_index"))
    job = DailySpanCountJob(
        spark, dataset.output("daily_counts"), "description", finder
    )
    return job.catch_up(_read_change_feed(dataset))


def stream_first_seen_originals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the names and emails in the feed, with when each was first and last seen."""
    dataset = HelpDeskDataset(spark, folder)
    job = PseudonymRegistryJob(
        spark, dataset.output("register"), TICKET_TREATMENTS, dataset.pseudonyms
    )
    return job.catch_up(_read_change_feed(dataset))


def stream_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Anonymize a stream of raw JSON lines and quarantine the malformed ones."""
    dataset = HelpDeskDataset(spark, folder)
    classifications_path = dataset.output("field_classes")
    save_field_classifications(
        classifications_path, dataset.table("collection_dump"), dataset.settings
    )
    job = DocumentAnonymizationJob(
        spark, dataset.output("documents"), classifications_path, dataset.settings
    )
    return job.catch_up(dataset.stream("collection_dump", LINES_SCHEMA))


def _read_change_feed(dataset: HelpDeskDataset) -> DataFrame:
    return dataset.stream("ticket_changes", FEED_SCHEMA)


def _save_and_reload_classifications(
    dataset: HelpDeskDataset,
) -> tuple[ColumnTreatments, Anonymizer]:
    """Save ticket classifications and known names, then load them as a restarted stream would."""
    snapshot = ClassificationSnapshot(dataset.spark, dataset.output("tickets"))
    snapshot.save(
        Plan.of({"support_tickets": TICKET_TREATMENTS}), dataset.names_on_file
    )
    return snapshot.load("support_tickets", dataset.settings)
