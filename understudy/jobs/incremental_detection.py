"""Incrementally update the column classes of a database, reading only new rows.

The classes after each load match those of a full detection over all rows so far. All state between
loads is stored in files, and each load is published with a single rename::

    settings.json           the settings that must match across loads
    loads/<n>/summary       the cumulative column summaries
    loads/<n>/classes       the classes derived from those summaries
    loads/<n>/files.json    the source files read by the load, if it discovered them itself

Phone number digests are easy to brute-force, so digests are stored encrypted with the secret.
"""

import hashlib
import logging
from collections.abc import Mapping
from dataclasses import asdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from understudy.jobs.settings import Settings
from understudy.operators import column_summaries
from understudy.operators.cells import COLUMN_KEY, beside
from understudy.operators.frames import with_sql
from understudy.session import prepare_session
from understudy.sources.batches import published
from understudy.sources.database import Tables
from understudy.sources.files import Files
from understudy.sources.parquet import ParquetFolder
from understudy.sources.workspace import Scratch, store

log = logging.getLogger(__name__)


class IncrementalClassStore:
    """Persists the classes of columns and string paths across loads in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, settings: Settings):
        prepare_session(spark)
        self._spark, self._files = spark, Files(spark)
        self._loads = f"{folder}/loads"
        self._settings = settings
        self._rules = settings.rules
        self._name_vote = settings.name_vote
        lexicon_hash = hashlib.sha256(
            repr(sorted(settings.lexicon.entries)).encode()
        ).hexdigest()
        pinned_settings = {
            "secret": settings.pseudonyms.secret_check,
            "set of rules": asdict(settings.rules),
            "lexicon": lexicon_hash,
            "use of an entity model": settings.entity_model is not None,
        }
        self._files.pin(f"{folder}/settings.json", pinned_settings)

    def latest(self) -> int:
        """Return the latest load number (1-based), or 0 if there are no loads."""
        return max(map(int, self._files.names(self._loads)), default=0)

    def add_load(
        self, load_no: int, tables: Tables, files: Mapping[str, int] | None = None
    ) -> bool:
        """Ingest the next load for any subset of tables. Return False if already ingested.

        Rows from earlier loads are not reread, and a load can safely contain duplicates of them.
        """
        if load_no <= (latest := self.latest()):
            return False
        if load_no > latest + 1:
            raise ValueError(f"load {latest + 1} must come before load {load_no}")
        with Scratch(self._spark) as scratch:
            cells, columns = column_summaries.extract_cells_and_columns(
                tables, self._rules, scratch
            )
            summary = column_summaries.summarize_columns(
                cells, self._name_vote, self._rules
            )
            self._store(load_no, summary, columns, files or {})
        return True

    def add_new_files(self, source: ParquetFolder) -> int:
        """Ingest all source files that are new or have changed size as a single load.

        Returns the number of files ingested. Rows from deleted files remain in the summaries.
        """
        seen_files, new_files, tables = {}, {}, {}
        for load_no in range(1, self.latest() + 1):
            seen_files |= self._files.read_json(f"{self._loads}/{load_no}/files.json")
        for name, table in source.discover().tables.items():
            sizes = {
                path: self._files.size(path)
                for path in map(unquote, table.inputFiles())
            }
            if new_table_files := dict(sizes.items() - seen_files.items()):
                new_files |= new_table_files
                reader = self._spark.read.schema(table.schema)
                if self._files.is_folder(source.path(name)):
                    reader = reader.option("basePath", source.path(name))
                tables[name] = reader.parquet(*new_table_files)
        if new_files:
            self.add_load(self.latest() + 1, tables, new_files)
        log.info(
            "read %d new files; %d had been read before",
            len(new_files),
            len(seen_files),
        )
        return len(new_files)

    def classes(self) -> DataFrame:
        """Return the current class of each column and whether the last load ``changed`` it."""
        return self._spark.read.parquet(f"{self._loads}/{self.latest()}/classes")

    def history(self) -> DataFrame:
        """Return the ``classes`` snapshot of every load, identified by ``load_no``."""
        folders = (
            f"{self._loads}/{load_no}/classes"
            for load_no in self._files.names(self._loads)
        )
        return self._spark.read.parquet(*folders)

    def _store(
        self, load_no: int, summary: DataFrame, columns: DataFrame, files: Mapping
    ) -> None:
        rules = self._rules
        previous_types = columns.selectExpr(*COLUMN_KEY, "string(NULL) AS type_before")
        if load_no > 1:
            previous_summary = self._spark.read.parquet(
                f"{self._loads}/{load_no - 1}/summary"
            )
            summary = column_summaries.merge_summaries(
                [self._crypt("aes_decrypt", previous_summary), summary], rules
            )
            classes = self.classes()
            missing_columns = classes.join(columns, COLUMN_KEY, "left_anti").select(
                columns.columns
            )
            columns = columns.union(missing_columns)
            previous_types = classes.selectExpr(*COLUMN_KEY, "pii_type AS type_before")

        with published(self._spark, f"{self._loads}/{load_no}") as load_dir:
            summary = store(self._crypt("aes_encrypt", summary), f"{load_dir}/summary")
            beside(
                column_summaries.classify_from_summary(summary, columns, rules),
                previous_types,
            ).selectExpr(
                f"{load_no:d} AS load_no",
                "* EXCEPT (type_before)",
                "pii_type IS DISTINCT FROM type_before AS changed",
            ).write.parquet(
                f"{load_dir}/classes"
            )
            self._files.write_json(f"{load_dir}/files.json", files)

    def _crypt(self, aes_function: str, summary: DataFrame) -> DataFrame:
        key = self._settings.pseudonyms.digest(
            "summary", "concat(table_name, '.', column_name)"
        )
        return with_sql(summary, {"digest": f"{aes_function}(digest, unhex({key}))"})
