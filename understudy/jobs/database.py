"""Anonymize a database into a folder of Parquet tables. Runs are resumable and publish atomically.

Until the last table is finished, everything is staged in the state folder ``<target>.run``::

    settings.json           settings a restart must match; stores a check value, never the secret
    plan.json               classifications of columns and of nested and VARIANT paths
    attempts/<n>.json       one file per attempt
    output/<n>/...          output of attempt n, complete or partial
    finished/<table>.json   completion record: attempt number, counts and five preview rows
    report.json             counts for the whole run, with no data values

Each table is written once. It counts as finished only when its completion record exists, so partial
output is never picked up, and the target is published using only renames. The publishing attempt
then removes its own work folder. It does not own those of earlier attempts and leaves them in
place; for finished tables they contain only keyed fingerprints.
"""

import logging
import re
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, VariantType

from understudy.concurrency import map_concurrently
from understudy.functions import notes
from understudy.functions.patterns import PII_IN_PATH_PATTERN
from understudy.functions.places import KEY_WILDCARD
from understudy.functions.variants import VARIANT_PATH_SEPARATOR
from understudy.jobs.settings import Settings
from understudy.jobs.unique_register import UniquePseudonymRegistry
from understudy.jobs.work_table import (
    COLUMN_COUNTS,
    FINGERPRINTS,
    MAPPING,
    REVIEW,
    ROWS,
    TableCounts,
    WorkTable,
    union_notes,
    count_originals,
    count_originals_and_collisions,
)
from understudy.operators.cells import COLUMN_KEY_SCHEMA
from understudy.operators.detection import classify_other_types
from understudy.operators.frames import create_local_frame, union_all
from understudy.operators.joining import RegistryAnonymizer, search_tables
from understudy.operators.json_columns import get_planned_json_columns
from understudy.operators.nested import VariantPaths, get_leaves
from understudy.operators.profiles import ROW_AS_JSON
from understudy.operators.prose import explode_spans
from understudy.operators.rewriting import Anonymizer
from understudy.operators.selection import SelectiveAnonymizer
from understudy.operators.variants import has_variants, left_in_variants
from understudy.plans.treatments import KEEP, Plan
from understudy.sources.database import Database
from understudy.sources.files import Files, ScratchFolder
from understudy.sources.parquet import ParquetFolder, to_file_stem
from understudy.sources.workspace import Scratch

log = logging.getLogger(__name__)

_PREVIEW_ROWS = 5
_REVIEW_SCHEMA = (
    f"{COLUMN_KEY_SCHEMA}, pointer string, n_spans int, masked string, new_value string"
)


@dataclass(frozen=True)
class Selection:
    """Restricts a run to the original values in ``terms``; see ``SelectiveAnonymizer``.

    ``description`` is included in the report and must match on restart.
    """

    terms: DataFrame
    description: Mapping[str, object]


@dataclass(frozen=True)
class FinishedTable(TableCounts):
    """Completion record for a table.

    Attributes:
        attempt: 1-based number of the attempt that finished the table.
        preview: sample output rows, as JSON.
        folders: path of each work table output.
    """

    attempt: int
    preview: list[str]
    folders: Mapping[str, str]


@dataclass(frozen=True)
class RunResult:
    """Result of a published run. Only ``mapping`` exposes the replaced original values."""

    spark: SparkSession
    target: str
    plan: Plan
    finished: Mapping[str, FinishedTable]
    report: Mapping
    treated: list[WorkTable]
    extras: list[str]

    def tables(self) -> dict[str, DataFrame]:
        """Return the published tables."""
        return ParquetFolder(self.spark, self.target).tables(self.finished)

    def preview(self) -> dict[str, list[str]]:
        """Return up to five output rows per table, as JSON."""
        return {name: record.preview for name, record in self.finished.items()}

    def table_counts(self) -> DataFrame:
        """Return each table's successful ``attempt``, ``n_rows`` and ``changed_rows``."""
        return create_local_frame(
            self.spark,
            [
                (name, t.attempt, t.n_rows, t.changed_rows)
                for name, t in self.finished.items()
            ],
            "table_name string, attempt int, n_rows bigint, changed_rows bigint",
        )

    def column_counts(self) -> DataFrame:
        """Return ``pii_type`` and ``TableCounts.columns`` metrics per anonymized column or path."""
        rows = [
            (
                table,
                name,
                self.plan.treatment(table, name).pii_type,
                *map(counts.get, COLUMN_COUNTS),
            )
            for table, record in self.finished.items()
            for name, counts in record.columns.items()
        ]
        counts_ddl = ", ".join(f"{name} bigint" for name in COLUMN_COUNTS)
        return create_local_frame(
            self.spark, rows, f"{COLUMN_KEY_SCHEMA}, pii_type string, {counts_ddl}"
        )

    def review(self) -> DataFrame:
        """Return each anonymized cell's JSON ``pointer`` in the row, ``masked`` form and output."""
        if REVIEW not in self.extras:
            raise LookupError("the run was started without keep_review")
        if not self.treated:
            return create_local_frame(self.spark, [], _REVIEW_SCHEMA)
        review_dfs = (
            table.review(self.finished[table.name].folders[REVIEW])
            for table in self.treated
        )
        return union_all(review_dfs, fill_missing=True)

    def mapping(self) -> DataFrame:
        """Return each original value with its pseudonym and occurrence count."""
        if MAPPING not in self.extras:
            raise LookupError("the run was started without keep_mapping")
        mapping_dfs = _notes(self.treated, self.finished, MAPPING)
        return notes.read_mapping(union_notes(self.spark, mapping_dfs))


class DatabaseRun:
    """A single attempt to anonymize ``database`` into ``target``, resuming any earlier attempt.

    Args:
        keep_review: also save every anonymized cell with its spans marked, for manual review.
        keep_mapping: also save the original-to-pseudonym mapping. This makes the anonymization
            reversible, so it is off by default and never written to the target.
        selection: if given, only these original values are replaced.
        register: if given, all original values are first added to this registry, which supplies
            their pseudonyms.
    """

    def __init__(
        self,
        database: Database,
        target: str,
        settings: Settings,
        keep_review: bool = False,
        keep_mapping: bool = False,
        selection: Selection | None = None,
        register: UniquePseudonymRegistry | None = None,
    ):
        if selection and register:
            raise ValueError("a run takes a selection or a register, but not both")
        self._spark = database.spark
        self._files = Files(self._spark)
        self._database = database
        self._settings = settings
        self._selection = selection
        self._register = register
        self._may_collide = bool(settings.max_length or register)
        self._extras = list(compress([REVIEW, MAPPING], [keep_review, keep_mapping]))
        self._work_folders: list[ScratchFolder] = []
        self.target = target.rstrip("/")
        self.state = state_folder(target)

        if self._files.exists(self.target) and not self._files.exists(
            f"{self.state}/report.json"
        ):
            raise FileExistsError(
                f"{self.target} exists and was not written by this run"
            )
        settings.policy.check(database.tables)
        self._files.pin(f"{self.state}/settings.json", self._pinned_settings())
        self.plan = self._load_or_detect_plan()
        self._to_do = settings.passes.part_of(self.plan)

    def finished(self) -> dict[str, FinishedTable]:
        """Return the completion records of tables finished by this or an earlier attempt."""
        return {
            name: FinishedTable(**self._files.read_json(record_path))
            for name in sorted(self._database.tables)
            if self._files.exists(record_path := self._record_path(name))
        }

    def process(self, tables: Iterable[str] | None = None) -> None:
        """Anonymize the given tables (all by default), skipping those already finished."""
        finished = self.finished()
        requested = self._database.tables if tables is None else tables
        pending = [name for name in requested if name not in finished]
        if not pending:
            return
        attempt = len(self._files.names(f"{self.state}/attempts")) + 1
        self._files.write_json(
            f"{self.state}/attempts/{attempt}.json", {"tables": pending}
        )
        work_folder = ScratchFolder(
            self._spark, f"{self.state}/output/{attempt}", "work"
        )
        self._work_folders.append(work_folder)
        with Scratch(self._spark) as scratch:
            anonymizers = self._anonymizers(pending, scratch)
            map_concurrently(
                self._spark,
                pending,
                lambda name: self._finish(
                    name, anonymizers[name], attempt, work_folder
                ),
            )

    def publish(self) -> RunResult:
        """Write the run report and atomically publish all tables to the target."""
        finished = self.finished()
        missing = sorted(set(self._database.tables) - set(finished))
        if missing:
            raise RuntimeError(
                f"cannot publish before {', '.join(missing)} are finished"
            )
        anonymized_tables = [
            table for table in map(self._work_table, finished) if table.treatments
        ]
        report_path = f"{self.state}/report.json"
        if not self._files.exists(report_path):
            self._files.write_json(
                report_path, self._report(finished, anonymized_tables)
            )
        if not self._files.exists(self.target):
            release = ParquetFolder(self._spark, f"{self.state}/release")
            for name, record in finished.items():
                if not self._files.exists(release.path(name)):
                    self._files.publish(record.folders[ROWS], release.path(name))
            self._files.publish(release.folder, self.target)
            log.info("published %s; the report is in %s", self.target, report_path)
        while self._work_folders:
            self._work_folders.pop().remove()
        report = self._files.read_json(report_path)
        return RunResult(
            self._spark,
            self.target,
            self.plan,
            finished,
            report,
            anonymized_tables,
            self._extras,
        )

    def _anonymizers(
        self, pending: list[str], scratch: Scratch
    ) -> Mapping[str, Anonymizer]:
        anonymizer = self._settings.anonymizer(self._database, self.plan)
        if self._register:
            search_results = search_tables(
                anonymizer, self._database, self._to_do, scratch
            )
            self._register.add_next_load(explode_spans(search_results, []))
            registry_df = self._register.read()
            registry_anonymizer = RegistryAnonymizer(
                anonymizer, registry_df, self._settings.secret
            )
            return registry_anonymizer.looked_up(
                self._database, search_results, scratch
            )
        if self._selection:
            anonymizer = SelectiveAnonymizer(anonymizer, self._selection.terms)
        return anonymizer.per_table(self._database, self._to_do.only(pending), scratch)

    def _pinned_settings(self) -> dict:
        return {
            **self._settings.identity,
            "source": {name: df.dtypes for name, df in self._database.tables.items()},
            "choice of outputs": self._extras,
            "selection": self._selection and self._selection.description,
            "register": self._register and self._register.path,
        }

    def _load_or_detect_plan(self) -> Plan:
        path = f"{self.state}/plan.json"
        if not self._files.exists(path):
            self._settings.plan(self._database).save(self._spark, path)
        return Plan.load(self._spark, path)

    def _record_path(self, name: str) -> str:
        return f"{self.state}/finished/{to_file_stem(name)}.json"

    def _work_table(self, name: str) -> WorkTable:
        treatments = self._to_do.for_table(name)
        return WorkTable(
            self._database, name, treatments, may_collide=self._may_collide
        )

    def _finish(
        self,
        name: str,
        anonymizer: Anonymizer,
        attempt: int,
        work_folder: ScratchFolder,
    ) -> None:
        table = self._work_table(name)
        counts, folders = table.write(
            anonymizer, f"{work_folder.path}/{to_file_stem(name)}", self._extras
        )
        for output_name in folders.keys() - {FINGERPRINTS}:
            output_path = (
                f"{self.state}/output/{attempt}/{output_name}/{to_file_stem(name)}"
            )
            self._files.publish(folders[output_name], output_path)
            folders[output_name] = output_path
        preview = table.rows(folders[ROWS]).selectExpr(ROW_AS_JSON).take(_PREVIEW_ROWS)
        record = FinishedTable(
            **asdict(counts),
            attempt=attempt,
            preview=[row[0] for row in preview],
            folders=folders,
        )
        self._files.write_json(self._record_path(name), asdict(record))
        log.info("finished %s: %s", name, counts.columns)

    def _report(
        self, finished: Mapping[str, FinishedTable], anonymized_tables: list[WorkTable]
    ) -> dict:
        columns = {
            name: self._without_keys(name, record.columns)
            for name, record in finished.items()
        }
        fingerprint_dfs = _notes(anonymized_tables, finished, FINGERPRINTS)
        if self._may_collide:
            distinct_originals, colliding_originals = count_originals_and_collisions(
                self._spark, fingerprint_dfs
            )
        else:
            distinct_originals = count_originals(self._spark, fingerprint_dfs)
        report = {
            "columns": columns,
            "total_cells": sum(
                counts["cells"]
                for table in columns.values()
                for counts in table.values()
            ),
            "distinct_originals": distinct_originals,
            "classified_but_left_alone": self._left_alone(),
            "not_examined": self._not_examined(),
            "listed_but_missing_tables": list(self._database.missing),
        }
        tables = self._database.tables
        if has_variants(
            tables, json_columns := get_planned_json_columns(tables, self.plan)
        ):
            report["left_in_variants"] = residual_pii = left_in_variants(
                tables, self._to_do, json_columns
            )
            if residual_pii:
                log.warning(
                    "keys or values that were not examined look personal: %s",
                    residual_pii,
                )
        if self._may_collide:
            report["colliding_originals"] = colliding_originals
        if self._selection:
            report["selection"] = self._selection.description
        return report

    def _without_keys(
        self, table: str, counts_by_path: Mapping[str, Mapping[str, int]]
    ) -> dict:
        """Redact VARIANT paths containing PII by summing their counts under a per-column wildcard."""
        variant_paths = VariantPaths(self._database.tables[table].schema)
        redacted = {}
        for path, counts in counts_by_path.items():
            if re.search(PII_IN_PATH_PATTERN, path) and variant_paths.inside([path]):
                path = f"{variant_paths.holders([path])[0]}{VARIANT_PATH_SEPARATOR}{KEY_WILDCARD}"
            redacted[path] = {
                metric: n + redacted.get(path, {}).get(metric, 0)
                for metric, n in counts.items()
            }
        return redacted

    def _not_examined(self) -> list[dict]:
        """List the columns and fields that were not scanned because they are not strings."""
        return [
            {"table": name, "column": leaf.path, "type": leaf.kind.simpleString()}
            for name, df in sorted(self._database.tables.items())
            for leaf in get_leaves(df.schema)
            if not isinstance(leaf.kind, StringType | VariantType)
            and self._to_do.treatment(name, leaf.path) == KEEP
        ]

    def _left_alone(self) -> list[dict]:
        """List likely PII columns left unchanged due to their data type or the selected passes."""
        other_types = classify_other_types(self._database.tables, self._settings.rules)
        skipped_columns = [
            {"table": table, "column": name, "pii_type": treatment.pii_type}
            for table, name, treatment in Plan([*other_types, *self.plan.classified()])
            if self._to_do.treatment(table, name) == KEEP
        ]
        if skipped_columns:
            log.warning(
                "left in clear although they look personal: %s", skipped_columns
            )
        return skipped_columns


def anonymize_database(
    database: Database, target: str, settings: Settings, **options: object
) -> RunResult:
    """Run or resume a ``DatabaseRun`` to completion. Idempotent: reruns rewrite nothing."""
    run = DatabaseRun(database, target, settings, **options)
    run.process()
    return run.publish()


def state_folder(target: str) -> str:
    """Return the folder for run state and other artifacts kept outside the target."""
    return f"{target.rstrip('/')}.run"


def load_published_plan(spark: SparkSession, target: str, settings: Settings) -> Plan:
    """Load the plan used to write ``target``, raising if ``settings`` differ from that run's."""
    plan = Plan.load(spark, f"{state_folder(target)}/plan.json")
    Files(spark).pin(f"{state_folder(target)}/settings.json", settings.identity)
    return plan


def _notes(
    anonymized_tables: list[WorkTable],
    finished: Mapping[str, FinishedTable],
    output_name: str,
) -> list[DataFrame]:
    return [
        table.notes(finished[table.name].folders[output_name])
        for table in anonymized_tables
    ]
