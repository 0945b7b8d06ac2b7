"""Anonymize a table's CSV export, preserving its layout."""

from collections.abc import Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from understudy.functions.expressions import quoted
from understudy.jobs.settings import Settings
from understudy.operators.rewriting import Anonymizer
from understudy.plans.treatments import ColumnTreatments
from understudy.sources.csv_files import CORRUPT_RECORD_COLUMN, read_csv, write_csv
from understudy.sources.database import Database
from understudy.sources.workspace import Scratch, store


def anonymize_csv(
    spark: SparkSession,
    source: str,
    target: str,
    schema: StructType,
    treatments: ColumnTreatments,
    anonymizer: Anonymizer,
    source_line_end: str = "\n",
    review_columns: Sequence[str] = (),
    multi_line: bool = True,
) -> None:
    """Read the CSV files in ``source`` using ``schema`` and write anonymized output to ``target``.

    A header that does not match the schema fails the job before anything is written. Malformed
    records are written unchanged to ``<target>.quarantine``, including any PII. If
    ``review_columns`` is given, a Parquet copy that also has masked versions of those columns is
    written to ``<target>.review``. If no value contains a line break, disable ``multi_line`` so
    that Spark can split each file across tasks.
    """
    with Scratch(spark) as scratch:
        raw_df = read_csv(spark, source, schema, source_line_end, multi_line)
        valid_df = _quarantine_malformed_records(scratch.stage(raw_df), target)
        anonymized_df = anonymizer.table(
            valid_df, treatments, schema.names[:1], masked=review_columns
        )
        if review_columns:
            anonymized_df = store(anonymized_df, f"{target}.review")
        write_csv(anonymized_df.select(*map(quoted, schema.names)), target)


def detect_and_anonymize_csv(
    spark: SparkSession,
    source: str,
    target: str,
    schema: StructType,
    settings: Settings,
    source_line_end: str = "\n",
    multi_line: bool = True,
) -> ColumnTreatments:
    """Anonymize like ``anonymize_csv``, inferring classifications and known names from the export.

    Returns the applied column treatments. Policies refer to the table by the file name of
    ``source`` without its extension.
    """
    table_name = PurePosixPath(source).stem
    with Scratch(spark) as scratch:
        raw_df = read_csv(spark, source, schema, source_line_end, multi_line)
        valid_df = _quarantine_malformed_records(scratch.stage(raw_df), target)
        database = Database({table_name: valid_df})
        plan = settings.plan(database)
        treatments = settings.passes.part_of(plan).for_table(table_name)
        anonymizer = settings.anonymizer(database, plan)
        write_csv(anonymizer.table(valid_df, treatments, schema.names[:1]), target)
    return treatments


def _quarantine_malformed_records(df: DataFrame, target: str) -> DataFrame:
    """Quarantine malformed records and return those that match the schema."""
    malformed_df = df.filter(f"{CORRUPT_RECORD_COLUMN} IS NOT NULL").selectExpr(
        f"{CORRUPT_RECORD_COLUMN} AS record"
    )
    malformed_df.write.json(f"{target}.quarantine")
    return df.filter(f"{CORRUPT_RECORD_COLUMN} IS NULL").drop(CORRUPT_RECORD_COLUMN)
