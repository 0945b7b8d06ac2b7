"""Anonymize a relational database and a document store with consistent pseudonyms across both."""

from pyspark.sql import DataFrame

from understudy.concurrency import run_concurrently
from understudy.jobs.database import anonymize_database, state_folder
from understudy.jobs.document_store import anonymize_document_store
from understudy.jobs.settings import Settings
from understudy.operators.audits import AuditError
from understudy.operators.reports import ORIGINAL_KEY
from understudy.sources.files import ScratchFolder
from understudy.sources.workspace import store
from understudy.sources.database import Database


def anonymize_both_stores(
    database: Database,
    lines_df: DataFrame,
    table_target: str,
    document_target: str,
    settings: Settings,
) -> DataFrame:
    """Run both jobs with the same secret and return the ``validate_shared_originals`` result.

    Each store uses its own classifications and known names. The mappings and the result remain in
    the state folders next to the targets, and must be secured like the source data.
    """
    table_result, document_result = run_concurrently(
        database.spark,
        lambda: anonymize_database(database, table_target, settings, keep_mapping=True),
        lambda: anonymize_document_store(
            lines_df, document_target, settings, keep_mapping=True
        ),
    )
    folder = ScratchFolder(database.spark, state_folder(table_target), "shared")
    return validate_shared_originals(
        table_result.mapping(), document_result.mapping(), f"{folder.path}/originals"
    )


def validate_shared_originals(
    table_mapping_df: DataFrame, document_mapping_df: DataFrame, path: str | None = None
) -> DataFrame:
    """Return the original values replaced in both stores, raising if their pseudonyms differ.

    If ``path`` is given, the result is written there first so that the mappings are read and joined
    only once.
    """

    def prefix_columns(mapping_df: DataFrame, prefix: str) -> DataFrame:
        return mapping_df.selectExpr(
            *ORIGINAL_KEY,
            f"occurrences AS {prefix}_occurrences",
            f"pseudonym AS {prefix}_pseudonym",
        )

    shared_df = (
        prefix_columns(table_mapping_df, "table")
        .join(prefix_columns(document_mapping_df, "document"), ORIGINAL_KEY)
        .select(
            *ORIGINAL_KEY,
            *(
                "table_occurrences",
                "document_occurrences",
                "table_pseudonym",
                "document_pseudonym",
            ),
        )
    )
    if path:
        shared_df = store(shared_df, path)
    mismatch_count = shared_df.filter("table_pseudonym != document_pseudonym").count()
    if mismatch_count:
        raise AuditError(
            f"the stores disagree on the pseudonyms of {mismatch_count} originals"
        )
    return shared_df
