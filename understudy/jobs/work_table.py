"""Write an anonymized table and its audit records ("notes") in a single pass.

Scanning free text is by far the most expensive step, so it runs only once. One partitioned write
stores the final rows and each kind of audit record in separate directories. Because a write has a
single schema, each audit record is encoded as a row that is null except for one string field.
"""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from understudy.functions import notes
from understudy.functions.expressions import (
    Sql,
    literal,
    alias_expressions,
    quoted,
    struct,
)
from understudy.functions.patterns import PII_TYPES
from understudy.functions.routing import ROUTES
from understudy.operators.frames import create_local_frame, summarize, union_all
from understudy.operators.nested import StringPaths
from understudy.operators.rewriting import (
    NESTED_TRACES,
    VARIANT_TRACES,
    Anonymizer,
    is_changed,
    split_treatments,
    trace_column,
    traced_cells,
)
from understudy.plans.treatments import Plan, ColumnTreatments
from understudy.sources.database import Database
from understudy.sources.files import Files
from understudy.sources.workspace import get_compressed_writer

COLUMN_COUNTS = ("cells", *ROUTES, "changed_cells")

# Work table partitions. Only the mapping exposes original values.
ROWS = "rows"
FINGERPRINTS = "fingerprints"
REVIEW = "review"
MAPPING = "mapping"

# VARIANT values can have thousands of paths, so the write aggregates their string metrics under
# this one name. Per-path counts are computed from audit records in an additional partition.
_VARIANT_STRINGS = "variant_strings"
_LEAF_CHANGED_SQL = "array_join(_leaf.value.written, '') != _leaf.value.original"

_NOTE_FIELD = StructField("_note", StringType())


@dataclass(frozen=True)
class TableCounts:
    """Anonymization metrics for one table.

    Attributes:
        n_rows: total number of rows.
        changed_rows: number of rows with at least one changed cell.
        columns: counts for each treated column or path: non-null ``cells``, how many of those the
            first pass ``replaced``, ``scrubbed`` and ``kept``, and ``changed_cells``.
    """

    n_rows: int
    changed_rows: int
    columns: Mapping[str, Mapping[str, int]]


class WriteMetricsCollector:
    """Collects row and cell counts for a traced table during its write, using an ``Observation``."""

    def __init__(self, schema: StructType, treatments: ColumnTreatments):
        flat, nested, variant = split_treatments(schema, treatments)
        leaves = {
            path: (NESTED_TRACES, f"_leaf.path = {literal(path)}") for path in nested
        }
        if variant:
            leaves[_VARIANT_STRINGS] = VARIANT_TRACES, "true"
        self._per_row: dict[str, dict[str, list[Sql]]] = {
            name: {metric: [] for metric in COLUMN_COUNTS} for name in [*flat, *leaves]
        }
        for name in flat:
            is_not_null = f"{quoted(name)} IS NOT NULL"
            for metric, predicate in _cell_count_predicates(
                is_not_null, trace_column(name, "route"), is_changed(name)
            ).items():
                self._per_row[name][metric].append(f"IF({predicate}, 1, 0)")
        for name, (traces, matches_path) in leaves.items():
            for metric, predicate in _cell_count_predicates(
                "true", "_leaf.value.route", _LEAF_CHANGED_SQL
            ).items():
                leaf_filter = f"_leaf -> {matches_path} AND {predicate}"
                self._per_row[name][metric].append(
                    f"array_size(filter({traces}, {leaf_filter}))"
                )
        change_exprs = [
            expr
            for metrics in self._per_row.values()
            for expr in metrics["changed_cells"]
        ]
        self.row_is_changed = f"{' + '.join(['0', *change_exprs])} > 0"
        self._observation = Observation()

    def watch(self, traced_df: DataFrame) -> DataFrame:
        """Attach the metrics observation. The returned DataFrame should be written only once."""
        aggs = [
            "count(*) AS n_rows",
            f"count_if({self.row_is_changed}) AS changed_rows",
        ]
        for i, metrics in enumerate(self._per_row.values()):
            aggs += [
                f"sum({' + '.join(exprs)}) AS {metric}_{i}"
                for metric, exprs in metrics.items()
            ]
        return traced_df.observe(self._observation, *map(F.expr, aggs))

    def counts(self) -> TableCounts:
        """Return the metrics observed during the write."""
        observed = self._observation.get
        columns = {
            name: {metric: observed[f"{metric}_{i}"] or 0 for metric in COLUMN_COUNTS}
            for i, name in enumerate(self._per_row)
        }
        return TableCounts(observed["n_rows"], observed["changed_rows"], columns)


@dataclass(frozen=True)
class WorkTable:
    """A database table and its column treatments.

    With ``only_changes``, the output contains only the key and treated columns of changed rows.
    With ``may_collide``, the fingerprints also support ``count_originals_and_collisions``.
    """

    database: Database
    name: str
    treatments: ColumnTreatments
    only_changes: bool = False
    may_collide: bool = False

    @cached_property
    def treated_columns(self) -> list[str]:
        """The columns that have a treatment, either directly or on a nested path."""
        columns = self.database.tables[self.name].columns
        nested_plan = Plan(
            (self.name, path, treatment)
            for path, treatment in self.treatments.items()
            if path not in columns
        )
        return [
            name
            for name in columns
            if name in self.treatments or nested_plan.within(self.name, name)
        ]

    @cached_property
    def schema(self) -> StructType:
        """The schema of the output rows."""
        source_schema = self.database.tables[self.name].schema
        if not self.only_changes:
            return source_schema
        return StructType(
            [source_schema[name] for name in [*self._key, *self.treated_columns]]
        )

    def write(
        self, anonymizer: Anonymizer, path: str, extra_partitions: Collection[str] = ()
    ) -> tuple[TableCounts, dict[str, str]]:
        """Write the anonymized table to ``path`` and return its counts and partition directories.

        A table with treatments always gets ``FINGERPRINTS``, which is enough to count its distinct
        original values. ``extra_partitions`` may include ``REVIEW`` and ``MAPPING``.
        """
        source_df = self.database.tables[self.name]
        columns = list(map(quoted, self.schema.names))
        audit_exprs = (
            self._notes(anonymizer, extra_partitions) if self.treatments else {}
        )
        directories = {
            partition: f"{path}/{self._part_column}={partition}"
            for partition in [ROWS, *audit_exprs]
        }
        collector = WriteMetricsCollector(source_df.schema, self.treatments)
        row_filter = collector.row_is_changed if self.only_changes else "true"
        traced_df = anonymizer.traced(source_df, self.treatments, self._key)

        if audit_exprs and self._carrier:
            audited_df = (
                collector.watch(traced_df)
                .filter(row_filter)
                .selectExpr(*columns, _listed(audit_exprs))
            )
            get_compressed_writer(self._in_one_schema(audited_df)).partitionBy(
                self._part_column
            ).parquet(path)
        else:
            collector.watch(traced_df).filter(row_filter).select(columns).write.parquet(
                directories[ROWS]
            )
            for partition, expr in audit_exprs.items():
                traced_df.selectExpr(f"{expr} AS _note").write.parquet(
                    directories[partition]
                )

        fs = Files(self.database.spark)
        if not fs.exists(directories[ROWS]):
            source_df.select(columns).limit(0).write.parquet(directories[ROWS])
        for directory in directories.values():
            fs.make_folder(directory)
        counts = collector.counts()
        if _VARIANT_STRINGS in directories:
            variant_counts = self._counts_in_variants(directories.pop(_VARIANT_STRINGS))
            other_counts = {
                name: metrics
                for name, metrics in counts.columns.items()
                if name != _VARIANT_STRINGS
            }
            counts = replace(counts, columns=other_counts | variant_counts)
        return counts, directories

    def rows(self, directory: str) -> DataFrame:
        """Read the ``ROWS`` partition from the directory returned by ``write``."""
        return self.database.spark.read.schema(self.schema).parquet(directory)

    def notes(self, directory: str) -> DataFrame:
        """Read an audit partition as a single ``note`` column."""
        if not self._carrier:
            df = self.database.spark.read.schema(StructType([_NOTE_FIELD])).parquet(
                directory
            )
            return df.toDF("note").filter("note != ''")
        field, path = self._carrier
        df = self.database.spark.read.schema(StructType([field])).parquet(directory)
        if isinstance(field.dataType, VariantType):
            return df.selectExpr(f"string({quoted(field.name)}) AS note")
        return df.selectExpr(f"{StringPaths(df.schema).joined([path])} AS note")

    def review(self, directory: str) -> DataFrame:
        """Read ``REVIEW``: one row per treated cell with ``n_spans``, ``masked`` and ``new_value``."""
        cells = notes.read_review(
            self.notes(directory), [self.schema[name] for name in self._key]
        )
        return cells.selectExpr(
            f"{literal(self.name)} AS table_name",
            "path AS column_name",
            "* EXCEPT (path)",
        )

    @property
    def _key(self) -> list[str]:
        return self.database.row_key(self.name)

    @cached_property
    def _part_column(self) -> str:
        """A partition column name that does not collide with any output column."""
        existing_names = {name.lower() for name in self.schema.names}
        return min(
            {"_part" + "_" * n for n in range(len(existing_names) + 1)} - existing_names
        )

    @cached_property
    def _variant_paths(self) -> ColumnTreatments:
        return split_treatments(
            self.database.tables[self.name].schema, self.treatments
        )[2]

    @cached_property
    def _carrier(self) -> tuple[StructField, str] | None:
        """The column and path of the string or VARIANT field used to store audit records.

        None if there is no such field outside a map. The table is then read again to write its
        audit records.
        """
        for field in self.schema:
            if isinstance(field.dataType, VariantType):
                return field, field.name
            string_paths = StringPaths(StructType([field]))
            for path in string_paths.paths:
                if path not in string_paths.paths_in_maps:
                    return field, path
        return None

    def _notes(
        self, anonymizer: Anonymizer, extra_partitions: Collection[str]
    ) -> dict[str, Sql]:
        cells = traced_cells(self.database.tables[self.name].schema, self.treatments)
        available_exprs = {
            FINGERPRINTS: notes.fingerprints(
                cells, anonymizer.pseudonyms, self.may_collide
            ),
            REVIEW: notes.review(cells, self._key),
            MAPPING: notes.mapping(cells),
        }
        audit_exprs = {
            partition: available_exprs[partition]
            for partition in [FINGERPRINTS, *extra_partitions]
        }
        if self._variant_paths:
            leaf = struct(
                path="_leaf.path", route="_leaf.value.route", differs=_LEAF_CHANGED_SQL
            )
            audit_exprs[_VARIANT_STRINGS] = (
                f"to_json(transform({VARIANT_TRACES}, _leaf -> {leaf}))"
            )
        return audit_exprs

    def _counts_in_variants(self, directory: str) -> dict[str, dict[str, int]]:
        schema = "array<struct<path: string, route: string, differs: boolean>>"
        leaves_df = notes.parse_notes(self.notes(directory), schema).selectExpr(
            "inline(note)"
        )
        predicates = _cell_count_predicates("true", "route", "differs")
        counts_df = summarize(
            leaves_df,
            ["path"],
            **{metric: f"count_if({predicates[metric]})" for metric in predicates},
        )
        zero_counts = dict.fromkeys(
            self._variant_paths, dict.fromkeys(COLUMN_COUNTS, 0)
        )
        return zero_counts | {
            row["path"]: {metric: row[metric] for metric in predicates}
            for row in counts_df.collect()
        }

    def _in_one_schema(self, audited_df: DataFrame) -> DataFrame:
        """Explode each row into a data row and one row per audit record, tagged by partition."""
        field, path = self._carrier
        payload_exprs = {field.name: "CAST(note AS variant)"}
        if not isinstance(field.dataType, VariantType):
            payload_exprs = {
                field.name: StringPaths(StructType([field])).holding(path, "note")
            }
        aliases = {name: f"column_{i}" for i, name in enumerate(self.schema.names)}
        column_exprs = {
            name: f"IF(part = '{ROWS}', {alias}, {payload_exprs.get(name, 'NULL')})"
            for name, alias in aliases.items()
        }
        exploded_df = audited_df.toDF(*aliases.values(), "notes").selectExpr(
            "* EXCEPT (notes)", "explode_outer(notes) AS (part, note)"
        )
        return exploded_df.filter("note != ''").selectExpr(
            *alias_expressions({self._part_column: "part", **column_exprs})
        )


def count_originals(
    spark: SparkSession, fingerprints: Iterable[DataFrame]
) -> dict[str, int]:
    """Count distinct original values per PII type across the given ``FINGERPRINTS`` partitions."""
    originals = _distinct_fingerprints(spark, fingerprints, with_pseudonyms=False)
    counts = originals.groupBy("pii_type").count()
    return dict.fromkeys(PII_TYPES, 0) | dict(counts.collect())


def count_originals_and_collisions(
    spark: SparkSession, fingerprints: Iterable[DataFrame]
) -> tuple[dict[str, int], ...]:
    """Count distinct original values and those sharing a pseudonym, per PII type, in one pass."""
    originals = _distinct_fingerprints(spark, fingerprints, with_pseudonyms=True)
    originals_per_pseudonym = originals.groupBy("pii_type", "pseudonym").count()
    aggs = {"originals": "sum(count)", "colliding": "sum(IF(count > 1, count, 0))"}
    rows = summarize(originals_per_pseudonym, ["pii_type"], **aggs).collect()
    zero_counts = dict.fromkeys(PII_TYPES, 0)
    return tuple(
        zero_counts | {row.pii_type: row[name] for row in rows} for name in aggs
    )


def union_notes(spark: SparkSession, dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the audit records of zero or more tables."""
    return union_all([create_local_frame(spark, [], "note string"), *dfs])


def _distinct_fingerprints(
    spark: SparkSession, fingerprints: Iterable[DataFrame], with_pseudonyms: bool
) -> DataFrame:
    return notes.read_fingerprints(union_notes(spark, fingerprints), with_pseudonyms)


def _listed(audit_exprs: Mapping[str, Sql]) -> Sql:
    entries = ", ".join(
        f"'{partition}', {expr}" for partition, expr in audit_exprs.items()
    )
    return f"map('{ROWS}', 'the row itself', {entries})"


def _cell_count_predicates(
    is_not_null: Sql, route: Sql, has_changed: Sql
) -> dict[str, Sql]:
    route_predicates = {name: f"{route} = '{name}'" for name in ROUTES}
    return {"cells": is_not_null, **route_predicates, "changed_cells": has_changed}
