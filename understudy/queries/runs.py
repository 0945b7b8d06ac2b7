"""Anonymize the full database and write the output."""

from dataclasses import replace
from datetime import date
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from understudy.concurrency import run_concurrently
from understudy.functions.characters import digit_count
from understudy.functions.patterns import PHONE
from understudy.functions.values import is_replaceable
from understudy.jobs import both_stores, database, document_store, retention
from understudy.jobs.settings import Passes
from understudy.jobs.unique_register import UniquePseudonymRegistry
from understudy.operators.cells import (
    COLUMN_KEY,
    COLUMN_KEY_SCHEMA,
    all_string_columns,
    beside,
    melt,
)
from understudy.operators.frames import create_local_frame, summarize
from understudy.plans.policy import Policy
from understudy.plans.treatments import KEEP
from understudy.queries.helpdesk import KEY_COLUMNS, KNOWN_NAME_COLUMNS, HelpDeskDataset

_CHANGED_CELL_COLUMNS = [*COLUMN_KEY, "id", "n_spans", "masked", "new_value"]
_RETENTION_CONFIG = retention.RetentionSchema(
    "contacts", "pessoa", "mail", "telefone", "support_tickets", "requester_correio"
)


def anonymize_database(spark: SparkSession, folder: str) -> DataFrame:
    """Run both passes with default settings; return each processed cell, masked and as written."""
    run = HelpDeskDataset(spark, folder).run(keep_review=True)
    return run.review().select(*COLUMN_KEY, "id", "masked", "new_value")


def anonymize_mixed_database(spark: SparkSession, folder: str) -> DataFrame:
    """Anonymize the flat tables and nested orders as one database; return each processed string."""
    dataset = HelpDeskDataset(spark, folder)
    mixed_db = replace(
        dataset.database,
        tables=dataset.database_tables | dataset.tables(["order_docs"]),
    )
    output_path = dataset.output("database")
    run = database.anonymize_database(
        mixed_db, output_path, dataset.settings, keep_review=True
    )
    return run.review().select("table_name", "id", "pointer", "masked", "new_value")


def anonymize_lifelike(spark: SparkSession, folder: str) -> DataFrame:
    """Use realistic pseudonyms of up to 40 characters; return the mapping with collision flags."""
    mapping = (
        HelpDeskDataset(spark, folder).run(keep_mapping=True, max_length=40).mapping()
    )
    collision_expr = "count(*) OVER (PARTITION BY pii_type, pseudonym) > 1 AS collides"
    return mapping.selectExpr(
        "pii_type", "original", "occurrences", "pseudonym", collision_expr
    )


def anonymize_by_register(spark: SparkSession, folder: str) -> DataFrame:
    """Anonymize with short, unique pseudonyms from a registry; return each processed cell."""
    dataset = HelpDeskDataset(spark, folder)
    registry = UniquePseudonymRegistry(
        spark, dataset.output("register"), dataset.settings
    )
    run = database.anonymize_database(
        dataset.database,
        dataset.output("database"),
        dataset.settings,
        keep_review=True,
        register=registry,
    )
    return run.review().select(*COLUMN_KEY, "id", "masked", "new_value")


def anonymize_inactive_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Anonymize only people with no activity since 2025-01-01; return each changed cell."""
    dataset = HelpDeskDataset(spark, folder)
    output_path = dataset.output("database")
    cutoff_date = date(2025, 1, 1)
    run = retention.anonymize_inactive(
        dataset.database,
        output_path,
        dataset.settings,
        _RETENTION_CONFIG,
        cutoff_date,
        keep_review=True,
    )
    changed_cells = run.review().filter("n_spans > 0").select(*_CHANGED_CELL_COLUMNS)
    return changed_cells.withColumnRenamed("n_spans", "n_replaced")


def anonymize_database_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Anonymize only contacts and employees, then resume the run for the remaining tables.

    The second attempt relies only on persisted files. Returns which attempt completed each table.
    """
    initial_dataset = HelpDeskDataset(spark, folder)
    resumed_dataset = HelpDeskDataset(spark, folder)
    output_path = initial_dataset.output("database")
    database.DatabaseRun(
        initial_dataset.database, output_path, initial_dataset.settings
    ).process(KNOWN_NAME_COLUMNS)
    return database.anonymize_database(
        resumed_dataset.database, output_path, resumed_dataset.settings
    ).table_counts()


def anonymize_structured(spark: SparkSession, folder: str) -> DataFrame:
    """Run only the structured pass; return cell counts by outcome for each classified column."""
    run = HelpDeskDataset(spark, folder).run(passes=Passes.STRUCTURED)
    output_cells = melt(run.tables(), run.plan.classified().columns())
    distinct_counts = summarize(
        output_cells, COLUMN_KEY, distinct_after="count(DISTINCT value)"
    )
    return beside(run.column_counts().drop("changed_cells"), distinct_counts).fillna(0)


def anonymize_free_text(spark: SparkSession, folder: str) -> DataFrame:
    """Run only the free-text pass; return each TEXT cell with at least one replacement."""
    run = HelpDeskDataset(spark, folder).run(keep_review=True, passes=Passes.FREE_TEXT)
    return run.review().filter("n_spans > 0").select(*_CHANGED_CELL_COLUMNS)


def anonymize_database_thorough(spark: SparkSession, folder: str) -> DataFrame:
    """Anonymize every string column with the extended patterns to maximize recall.

    This also replaces non-PII titles and places. Returns each cell with at least one replacement.
    """
    dataset = HelpDeskDataset(spark, folder)
    run = dataset.run(
        keep_review=True, extended_patterns=True, all_columns_as_text=True
    )
    return run.review().filter("n_spans > 0").select(*_CHANGED_CELL_COLUMNS)


def apply_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Apply ``helpdesk_policy.yaml``; return each string column's treatment and change count."""
    dataset = HelpDeskDataset(spark, folder)
    policy = _load_policy("helpdesk_policy.yaml")
    run = dataset.run(policy=policy)
    treatments = create_local_frame(
        spark,
        [
            (
                table,
                column,
                run.plan.treatment(table, column).label,
                "policy" if (table, column) in policy.rules else "detection",
            )
            for table, columns in all_string_columns(dataset.database_tables).items()
            for column in columns
        ],
        f"{COLUMN_KEY_SCHEMA}, treatment string, decided_by string",
    )
    cell_counts = summarize(melt(dataset.database_tables), COLUMN_KEY, cells="count(*)")
    change_counts = run.column_counts().select(*COLUMN_KEY, "changed_cells")
    return beside(treatments, cell_counts, change_counts).fillna(0)


def anonymize_both_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Anonymize tables and documents with one secret; return the originals replaced in both."""
    dataset = HelpDeskDataset(spark, folder)
    return both_stores.anonymize_both_stores(
        dataset.database,
        dataset.table("collection_dump"),
        dataset.output("database"),
        dataset.output("collections"),
        dataset.settings,
    )


def anonymize_json_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Anonymize the database plus the raw export as a regular table, detecting its JSON columns.

    Returns each processed string in the export with its pointer within the row. A malformed body
    is scrubbed as a single string rather than quarantined.
    """
    dataset = HelpDeskDataset(spark, folder)
    export_table = "collection_dump"
    tables = dataset.database_tables | dataset.tables([export_table])
    source_db = replace(
        dataset.database, tables=tables, own_keys={export_table: ("line_id",)}
    )
    # The keyword "name" would otherwise cause collection_name to be classified as person names.
    policy = Policy({(export_table, "collection_name"): KEEP})
    settings = replace(dataset.settings, json_columns=True, policy=policy)
    run = database.anonymize_database(
        source_db, dataset.output("database"), settings, keep_review=True
    )
    export_strings = run.review().filter(f"table_name = '{export_table}'")
    return export_strings.selectExpr(
        "line_id", "column_name AS path", "pointer", "masked", "new_value"
    )


def pseudonymize_numeric_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Apply ``numeric_phones_policy.yaml`` to legacy records and documents, keeping numeric types.

    Returns each number's pseudonym alongside the pseudonym it would get as a string.
    """
    dataset = HelpDeskDataset(spark, folder)
    policy = _load_policy("numeric_phones_policy.yaml")
    json_lines = dataset.table("collection_dump")
    legacy_db = replace(dataset.database, tables=dataset.tables(["legacy_records"]))
    record_settings = replace(dataset.settings, policy=policy.only(legacy_db.tables))
    document_settings = replace(dataset.settings, policy=policy.only(["contactos"]))
    run_concurrently(
        spark,
        lambda: database.anonymize_database(
            legacy_db, dataset.output("database"), record_settings
        ),
        lambda: document_store.anonymize_document_store(
            json_lines, dataset.output("store"), document_settings
        ),
    )

    record_values = melt(
        legacy_db.tables, {"legacy_records": ["order_number"]}, KEY_COLUMNS
    ).drop("column_name")
    parsed = document_store.parse_with_settings(document_settings, json_lines)
    exploded = parsed.selectExpr("*", "inline_outer(pieces)")
    document_values = exploded.filter("is_number").select(
        "collection_name", "line_id", "value"
    )
    replaceable_expr = is_replaceable(PHONE, "value")
    return record_values.union(document_values).selectExpr(
        "table_name AS source",
        "id",
        f"{digit_count('value')} AS n_digits",
        f"{replaceable_expr} AS replaced",
        f"bigint(IF({replaceable_expr}, {dataset.pseudonyms.phone_number('value')}, value)) AS new_value",
        f"{dataset.pseudonyms.cell(PHONE, 'string(bigint(value))')} AS text_value",
    )


def _load_policy(file_name: str) -> Policy:
    return Policy.parse(files(__package__).joinpath(file_name).read_text("utf-8"))
