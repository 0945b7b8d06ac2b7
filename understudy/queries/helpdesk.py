"""The help-desk dataset: a folder of Parquet tables and their metadata."""

import logging
import os
from collections.abc import Sequence
from dataclasses import replace
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from understudy.concurrency import run_concurrently
from understudy.functions.pseudonyms import Pseudonymizer
from understudy.jobs.database import RunResult, anonymize_database
from understudy.jobs.settings import SECRET_VARIABLE, Settings
from understudy.operators.cells import Columns, melt, melt_with_plan
from understudy.operators.detection import detect_plan
from understudy.operators.phone_layouts import phones_on_file
from understudy.operators.prose import SpanFinder, names_on_file
from understudy.operators.rewriting import Anonymizer
from understudy.plans.treatments import AS_EMAIL, AS_NAME, AS_PHONE, AS_FREE_TEXT, Plan
from understudy.session import prepare_session
from understudy.sources.database import Database, get_declared_types
from understudy.sources.lexicon import Lexicon
from understudy.sources.parquet import CATALOG_TABLE, LEXICON_TABLE, ParquetFolder
from understudy.sources.workspace import create_output_folder

DATABASE_TABLES = (
    "support_tickets",
    "contacts",
    "employees",
    "projects",
    "reviews",
    "legacy_records",
)
TEXT_COLUMNS = {
    "support_tickets": ["description"],
    "contacts": ["observacoes"],
    "projects": ["collaborator_emails", "notes"],
    "reviews": ["review_text"],
}
KNOWN_NAME_COLUMNS = {"contacts": ["pessoa"], "employees": ["full_name"]}
TICKET_TREATMENTS = {
    "requester_nome": AS_NAME,
    "requester_correio": AS_EMAIL,
    "assigned_to_person": AS_NAME,
    "description": AS_FREE_TEXT,
}
CONTACT_TREATMENTS = {
    "pessoa": AS_NAME,
    "mail": AS_EMAIL,
    "telefone": AS_PHONE,
    "observacoes": AS_FREE_TEXT,
}
KEY_COLUMNS = ["id"]


def secret() -> str:
    """Read the secret from the environment, falling back to an insecure, public demo value."""
    return os.environ.get(SECRET_VARIABLE) or _get_demo_secret()


@cache
def _get_demo_secret() -> str:
    logging.getLogger(__name__).warning(
        "%s is not set: pseudonyms are fit for a demonstration only", SECRET_VARIABLE
    )
    return "demonstration only"


class HelpDeskDataset(ParquetFolder):
    """The help-desk dataset, loaded lazily from a single folder."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        prepare_session(spark)

    @cached_property
    def lexicon(self) -> Lexicon:
        """The lexicon of given and family names."""
        return Lexicon.from_table(self.table(LEXICON_TABLE))

    @cached_property
    def settings(self) -> Settings:
        """The default settings, using the secret from ``secret()``."""
        return Settings(secret(), self.lexicon)

    @property
    def pseudonyms(self) -> Pseudonymizer:
        """The pseudonymizer configured by ``settings``."""
        return self.settings.pseudonyms

    @cached_property
    def database_tables(self) -> dict[str, DataFrame]:
        """The tables of the relational database."""
        return self.tables(DATABASE_TABLES)

    @cached_property
    def database(self) -> Database:
        """The relational database with its declared types."""
        tables, declared_types = run_concurrently(
            self.spark,
            lambda: self.database_tables,
            lambda: get_declared_types(self.table(CATALOG_TABLE), DATABASE_TABLES),
        )
        return Database(tables, declared_types)

    @cached_property
    def plan(self) -> Plan:
        """The anonymization plan produced by running PII detection on the database."""
        settings, database = self._settings_and_database()
        return settings.plan(database)

    @cached_property
    def names_on_file(self) -> DataFrame:
        """The names of all contacts and employees."""
        return names_on_file(self.cells(KNOWN_NAME_COLUMNS))

    @cached_property
    def phones_on_file(self) -> DataFrame:
        """The values of all detected phone columns."""
        tables, lexicon = run_concurrently(
            self.spark, lambda: self.database_tables, lambda: self.lexicon
        )
        return phones_on_file(
            tables, detect_plan(Database(tables, declared={}), lexicon)
        )

    @cached_property
    def finder(self) -> SpanFinder:
        """A finder for all PII spans in free text, using known contact and employee names."""
        return SpanFinder(self.names_on_file)

    @cached_property
    def anonymizer(self) -> Anonymizer:
        """A table anonymizer that uses known contact and employee names."""
        return Anonymizer(
            *run_concurrently(self.spark, lambda: self.pseudonyms, lambda: self.finder)
        )

    @cached_property
    def run_anonymizer(self) -> Anonymizer:
        """The table anonymizer for a full run, using known names from all name columns."""
        settings, database = self._settings_and_database()
        return settings.anonymizer(database, self.plan)

    def cells(self, columns: Columns, keep: Sequence[str] = ()) -> DataFrame:
        """Unpivot the given columns into one row per non-null cell."""
        return melt(self.tables(columns), columns, keep)

    def keyed(self, table_name: str, *columns: str) -> DataFrame:
        """Select ``id`` and the given columns from a table."""
        return self.table(table_name).selectExpr(*KEY_COLUMNS, *columns)

    def rewritten_cells(
        self, keep: Sequence[str] = (), columns: Columns | None = None
    ) -> DataFrame:
        """Return the database's cells as a full run would rewrite them, without writing output."""
        return self.run_anonymizer.cells(
            melt_with_plan(
                self.database_tables, self.plan, [*KEY_COLUMNS, *keep], columns
            ),
            KEY_COLUMNS,
        )

    def run(
        self, keep_review: bool = False, keep_mapping: bool = False, **overrides: object
    ) -> RunResult:
        """Anonymize the database into a new folder, applying ``overrides`` to the settings."""
        defaults, database = self._settings_and_database()
        settings = replace(defaults, **overrides)
        output_path = self.output("database")
        return anonymize_database(
            database,
            output_path,
            settings,
            keep_review=keep_review,
            keep_mapping=keep_mapping,
        )

    def output(self, name: str) -> str:
        """Return an unused output path for a job."""
        return f"{create_output_folder(self.spark, 'output')}/{name}"

    def _settings_and_database(self) -> list:
        return run_concurrently(
            self.spark, lambda: self.settings, lambda: self.database
        )
