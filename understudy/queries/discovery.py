"""Database profiling queries: tables, columns, samples and value distributions."""

from pyspark.sql import DataFrame, SparkSession

from understudy.functions import segments
from understudy.functions.patterns import EMAIL_RULE
from understudy.operators import profiles
from understudy.operators.cells import COLUMN_KEY, melt
from understudy.operators.detection import detect_plan
from understudy.operators.frames import repartition_small_input, with_sql
from understudy.operators.keys import discover_keys
from understudy.operators.sampling import sample_values
from understudy.plans.rules import DEFAULT_RULES
from understudy.queries.helpdesk import KEY_COLUMNS, TEXT_COLUMNS, HelpDeskDataset
from understudy.sources.database import Database
from understudy.sources.parquet import CATALOG_TABLE


def list_tables(spark: SparkSession, folder: str) -> DataFrame:
    """List the base tables that a run would process, with their column and row counts."""
    dataset = HelpDeskDataset(spark, folder)
    return profiles.table_sizes(dataset.table(CATALOG_TABLE), dataset.database_tables)


def list_columns(spark: SparkSession, folder: str) -> DataFrame:
    """List every database column with its declared type and its non-null and null counts."""
    return profiles.profile_columns(HelpDeskDataset(spark, folder).database)


def free_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Report which string columns are free text by declared type, and which would be by length."""
    return profiles.profile_free_text(HelpDeskDataset(spark, folder).database)


def keyed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the input for scrubbing: the non-null cells of the TEXT columns with their row ids."""
    cells = HelpDeskDataset(spark, folder).cells(TEXT_COLUMNS, KEY_COLUMNS)
    return cells.selectExpr(*COLUMN_KEY, *KEY_COLUMNS, "value AS cell_value")


def discover_table_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find each table's candidate keys (minimal unique column sets) for use in updates."""
    keys = discover_keys(HelpDeskDataset(spark, folder).database_tables)
    return with_sql(keys, {"key_columns": "array_join(key_columns, ',')"})


def sample_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deterministic sample of distinct values per string column used for detection."""
    cells = melt(HelpDeskDataset(spark, folder).database_tables)
    sample = sample_values(cells, DEFAULT_RULES.sample_size)
    return sample.selectExpr(*COLUMN_KEY, "sample_rank", "value AS sample_value")


def preview_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five rows of each table by id, as JSON, for manual inspection."""
    return profiles.preview(HelpDeskDataset(spark, folder).database_tables)


def phone_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the formats in the phone columns and flag those too short to replace."""
    columns = {"contacts": ["telefone"], "legacy_records": ["field3", "whatsapp"]}
    return profiles.phone_layouts(HelpDeskDataset(spark, folder).cells(columns))


def column_value_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns with overlapping values, which can reveal PII in misleadingly named columns."""
    return profiles.value_overlap(HelpDeskDataset(spark, folder).database_tables)


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate length quantiles per string column, for tuning the free-text thresholds."""
    return profiles.length_quantiles(HelpDeskDataset(spark, folder).database_tables)


def approx_pii_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct name, email and phone counts per table, and overall under ``*``."""
    dataset = HelpDeskDataset(spark, folder)
    plan = detect_plan(Database(dataset.database_tables, declared={}), dataset.lexicon)
    return profiles.estimate_distinct_counts(dataset.database_tables, plan)


def approx_frequent_originals(spark: SparkSession, folder: str) -> DataFrame:
    """Find emails with at least 0.5% of all ticket mentions, which are easiest to re-identify."""
    tickets = HelpDeskDataset(spark, folder).keyed("support_tickets", "description")
    mentions = repartition_small_input(
        tickets.filter("contains(description, '@')")
    ).selectExpr(
        f"explode({segments.span_texts('description', EMAIL_RULE)}) AS address"
    )
    frequent_emails = profiles.heavy_hitters(mentions, "address", share=0.005)
    return frequent_emails.withColumnRenamed("estimate", "mentions_estimate")


def estimate_text_pii_share(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the fraction of each TEXT column that a run would rewrite, from 10,000 cells."""
    dataset = HelpDeskDataset(spark, folder)
    return profiles.estimate_span_rates(
        dataset.tables(TEXT_COLUMNS), TEXT_COLUMNS, dataset.finder, KEY_COLUMNS
    )
