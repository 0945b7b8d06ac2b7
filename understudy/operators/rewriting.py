"""Rewrite tables according to a plan.

The first pass replaces the cells of classified columns. The second scrubs every TEXT cell that the
first left unchanged. Both run in a single projection, so nothing is replaced twice. The strings at
a path inside a nested or VARIANT column are treated like a column.
"""

from collections.abc import Callable, Sequence
from copy import copy
from functools import partial
from itertools import compress
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from understudy.functions import routing, segments, variants
from understudy.functions.expressions import (
    Sql,
    let,
    literal,
    alias_expressions,
    quoted,
    struct,
)
from understudy.functions.patterns import PHONE
from understudy.functions.pseudonyms import Pseudonymizer
from understudy.functions.values import (
    MAX_VALUE_BY_TYPE,
    ROW_PII_TYPE,
    PiiType,
    PiiTypeExpr,
)
from understudy.operators.frames import (
    evaluate_once,
    repartition_small_input,
    union_all,
)
from understudy.operators.nested import (
    CellPaths,
    StringPaths,
    VariantPaths,
    extend_pointer,
)
from understudy.operators.prose import ROW_NAMES, SpanFinder, select_keyed_texts
from understudy.plans.treatments import (
    Plan,
    ColumnTreatment,
    ColumnTreatments,
    get_numeric_paths,
)
from understudy.session import prepare_session
from understudy.sources.database import Database
from understudy.sources.workspace import Scratch

# Columns of a traced table that hold the traces of all treated nested and VARIANT strings.
NESTED_TRACES = "nested__traces"
VARIANT_TRACES = "variant__traces"
TRACED_NAMES = "known__names"

# Prefix added to source column names during a rewrite, to avoid collisions with the columns and
# variables that the generated expressions introduce.
SOURCE = "source:"


def trace_column(name: str, field: str) -> Sql:
    """Return the quoted name of the column holding one trace field for the column ``name``."""
    return quoted(f"{name}__{field}")


def is_changed(name: str) -> Sql:
    """Check whether a traced column's value differs from its original; null for a null cell."""
    return f"{quoted(name)} != {trace_column(name, 'original')}"


def split_treatments(
    schema: StructType, treatments: ColumnTreatments
) -> tuple[ColumnTreatments, ...]:
    """Split treatments into those for top-level columns, nested paths and VARIANT paths."""
    nested_paths = CellPaths.nested_in(schema).paths
    variant = {
        path: treatments[path] for path in VariantPaths(schema).inside(treatments)
    }
    non_variant = [
        (name, treatment)
        for name, treatment in treatments.items()
        if name not in variant
    ]
    flat = {
        name: treatment
        for name, treatment in non_variant
        if name in schema.names or name not in nested_paths
    }
    return (
        flat,
        {path: treatment for path, treatment in non_variant if path in nested_paths},
        variant,
    )


def traced_cells(schema: StructType, treatments: ColumnTreatments) -> Sql:
    """Build a single array of a traced row's non-null treated cells, at any nesting depth.

    Each element has the column name or ``path``, the JSON ``pointer``, the ``segments`` and the
    ``written`` output.
    """
    flat, nested, variant = split_treatments(schema, treatments)
    cells = [
        struct(
            path=literal(name),
            pointer=extend_pointer("''", literal(name)),
            segments=trace_column(name, "segments"),
            written=trace_column(name, "written"),
        )
        for name in flat
    ]
    arrays = []
    if flat:
        arrays.append(
            f"filter(array({', '.join(cells)}), _cell -> _cell.segments IS NOT NULL)"
        )
    leaf = (
        "struct(_leaf.path, _leaf.pointer, _leaf.value.segments, _leaf.value.written)"
    )
    for traces in compress([NESTED_TRACES, VARIANT_TRACES], [nested, variant]):
        arrays.append(f"transform({traces}, _leaf -> {leaf})")
    return f"concat({', '.join(arrays)})"


class Anonymizer:
    """Applies treatments to tables and to DataFrames of cells.

    Args:
        pseudonymizer: maps each original value to its pseudonym.
        finder: detects spans in free text; defaults to a finder with no known names.
        second_pass: whether to scrub TEXT cells that the first pass leaves unchanged.
    """

    def __init__(
        self,
        pseudonymizer: Pseudonymizer,
        finder: SpanFinder | None = None,
        second_pass: bool = True,
    ):
        self.pseudonyms = pseudonymizer
        self.finder = finder or SpanFinder()
        self.second_pass = second_pass

    def with_finder(self, finder: SpanFinder) -> Self:
        """Return a copy of this anonymizer that uses ``finder``."""
        anonymizer = copy(self)
        anonymizer.finder = finder
        return anonymizer

    def per_table(
        self, database: Database, plan: Plan, scratch: Scratch
    ) -> dict[str, Self]:
        """Return an anonymizer per table, after a single search of all free text in ``plan``.

        The known names are shuffled once, regardless of the number of tables. The matches are
        staged, so a table with few mentions gets a broadcast join and avoids a shuffle.
        """
        texts = {
            name: select_keyed_texts(
                _opened(table, plan.for_table(name)),
                text_expr,
                _add_source_prefix(database.row_key(name)),
            )
            for name, table in database.tables.items()
            if (text_expr := _concat_text_cells(table.schema, plan.for_table(name)))
        }
        anonymizers = dict.fromkeys(database.tables, self)
        if texts and self.finder.knows_names:
            tagged_texts = (
                df.selectExpr("*", f"{i} AS _table")
                for i, df in enumerate(texts.values())
            )
            all_mentions = self.finder.mentions(union_all(tagged_texts))
            partitions = scratch.stage_parts(all_mentions, "_table", len(texts))
            for name, mentions in zip(texts, partitions, strict=True):
                anonymizers[name] = self.with_finder(
                    self.finder.with_mentions(mentions)
                )
        return anonymizers

    def table(
        self,
        table: DataFrame,
        treatments: ColumnTreatments,
        row_key: Sequence[str] = (),
        masked: Sequence[str] = (),
    ) -> DataFrame:
        """Return the table with its treated columns and paths rewritten.

        For each column in ``masked``, adds ``trace_column(name, "masked")``: the new value with
        each pseudonym replaced by its PII type. The schema is otherwise unchanged.
        """
        mask_exprs = [
            f"{segments.masked(trace_column(c, 'segments'))} AS {trace_column(c, 'masked')}"
            for c in masked
        ]
        traced_df = self.traced(table, treatments, row_key)
        return traced_df.selectExpr(*map(quoted, table.columns), *mask_exprs)

    def traced(
        self,
        table: DataFrame,
        treatments: ColumnTreatments,
        row_key: Sequence[str] = (),
        keep_names: bool = False,
    ) -> DataFrame:
        """Rewrite the table like ``table`` and add trace columns for each treated column.

        The trace fields are the ``original`` cell, its ``route``, its ``segments`` and the
        ``written`` output for each segment. ``NESTED_TRACES`` has an entry for each treated string
        in a nested column, with its ``path``, its ``pointer`` and the same fields under ``value``.
        ``VARIANT_TRACES`` does the same for strings in VARIANT values. If ``keep_names`` is set and
        the table was searched for known names, each row's matches are kept in ``TRACED_NAMES``.
        """
        if not treatments:
            return table
        prepare_session(table.sparkSession)
        flat, nested, variant = split_treatments(table.schema, treatments)
        df = self._prepared(table, treatments, row_key)
        if variant:
            df = self._with_variant_traces(
                df, VariantPaths(table.schema, SOURCE), variant
            )
        if nested:
            cell_paths = CellPaths.nested_in(table.schema, SOURCE)
            df = self._with_nested_traces(df, cell_paths, nested)

        data_types = {name: table.schema[name].dataType for name in flat}
        traces = {
            name: self._trace(name, treatment, data_types[name])
            for name, treatment in flat.items()
        }
        for field in ("route", "segments", "written"):
            df = df.selectExpr(
                "*",
                *(f"{traces[c][field]} AS {trace_column(c, field)}" for c in traces),
            )
        new_values = {
            name: _concat_and_cast(trace_column(name, "written"), data_types[name])
            for name in flat
        }
        include_names = keep_names and ROW_NAMES in df.columns
        return df.selectExpr(
            *alias_expressions(
                {
                    name: new_values.get(name, _source_column(name))
                    for name in table.columns
                }
            ),
            *(
                f"{_source_column(name)} AS {trace_column(name, 'original')}"
                for name in flat
            ),
            *(trace_column(name, field) for name in flat for field in traces[name]),
            *compress([NESTED_TRACES, VARIANT_TRACES], [nested, variant]),
            *compress([f"{ROW_NAMES} AS {TRACED_NAMES}"], [include_names]),
        )

    def cells(self, cells: DataFrame, row_key: Sequence[str] = ()) -> DataFrame:
        """Rewrite cells according to their ``pii_type`` and ``is_text`` columns.

        Adds ``route``, ``segments``, the ``written`` output for each segment, and ``new_value``.
        """

        def add_segments(df: DataFrame, is_text: bool) -> DataFrame:
            segments_expr = self._segments("value", ROW_PII_TYPE, is_text, "route")
            routed_df = df.selectExpr(
                "*", f"{routing.route('value', ROW_PII_TYPE, is_text)} AS route"
            )
            return routed_df.selectExpr(
                *map(quoted, cells.columns), "route", f"{segments_expr} AS segments"
            )

        prepare_session(cells.sparkSession)
        text_cells = self.finder.prepare(cells.filter("is_text"), "value", row_key)
        return (
            add_segments(text_cells, True)
            .unionByName(add_segments(cells.filter("NOT is_text"), False))
            .selectExpr("*", f"{self.pseudonyms.written('segments')} AS written")
            .selectExpr("*", "array_join(written, '') AS new_value")
        )

    def segments_of(self, value: Sql, pii_type: PiiType | None, is_text: bool) -> Sql:
        """Build an expression that segments one string, for rows prepared by ``finder``."""
        segments_expr = self._segments(value, pii_type, is_text, "_way")
        return let("_way", routing.route(value, pii_type, is_text), segments_expr)

    def _prepared(
        self, table: DataFrame, treatments: ColumnTreatments, row_key: Sequence[str]
    ) -> DataFrame:
        """Apply ``_opened`` to the table and add the helper columns that ``_segments`` needs."""
        df = _opened(table, treatments)
        text_expr = _concat_text_cells(table.schema, treatments)
        return (
            self.finder.prepare(df, text_expr, _add_source_prefix(row_key))
            if text_expr
            else repartition_small_input(df)
        )

    def _with_variant_traces(
        self, df: DataFrame, variant_paths: VariantPaths, treatments: ColumnTreatments
    ) -> DataFrame:
        """Trace the VARIANT strings extracted by ``_opened`` and write back their replacements."""
        treatment_structs = (
            struct(
                path=literal(path),
                pii_type=literal(treatment.pii_type),
                is_text=str(treatment.is_text),
            )
            for path, treatment in treatments.items()
        )
        value = "_string.value"
        pii_type = PiiTypeExpr("_how.pii_type")
        treatment_expr = f"array({', '.join(treatment_structs)})[_string.number]"
        output_expr = self.pseudonyms.written("_parts")
        if numeric_paths := get_numeric_paths(treatments):
            phone_treatment = struct(
                path="_listed.path", pii_type=literal(PHONE), is_text="false"
            )
            treatment_expr = let(
                "_listed",
                treatment_expr,
                f"IF(_string.is_number, {phone_treatment}, _listed)",
            )
            numeric_output = self.pseudonyms.written_number("_parts")
            output_expr = f"IF(_string.is_number, {numeric_output}, {output_expr})"

        def branch_on_is_text(build_expr: Callable[[bool], Sql]) -> Sql:
            if not any(treatment.is_text for treatment in treatments.values()):
                return build_expr(False)
            return f"IF(_how.is_text, {build_expr(True)}, {build_expr(False)})"

        trace_struct = struct(
            original=value, route="_way", segments="_parts", written=output_expr
        )
        segments_expr = branch_on_is_text(
            lambda is_text: self._segments(value, pii_type, is_text, "_way")
        )
        route = branch_on_is_text(partial(routing.route, value, pii_type))
        trace_expr = let("_way", route, let("_parts", segments_expr, trace_struct))
        leaf = struct(path="_how.path", pointer="_string.pointer", value=trace_expr)
        leaf = let("_how", treatment_expr, leaf)
        df = df.selectExpr(
            "*", f"transform(_strings, _string -> {leaf}) AS {VARIANT_TRACES}"
        )

        new_strings = (
            f"transform({VARIANT_TRACES}, _leaf -> array_join(_leaf.value.written, ''))"
        )
        new_values = variants.replace_variant_strings(
            "_held", list(treatments), "_strings", numeric_paths
        )
        df = _with_embedded_documents(
            evaluate_once(df, "_strings", new_strings), variant_paths, list(treatments)
        )
        df = evaluate_once(df, "_values", new_values)
        return variant_paths.replace(
            df, variant_paths.holders(treatments), "_held.pointer", "_values"
        )

    def _with_nested_traces(
        self, df: DataFrame, cell_paths: CellPaths, treatments: ColumnTreatments
    ) -> DataFrame:
        """Replace nested strings with their traces, collect those, then write the new values."""
        data_types = {path: cell_paths.kinds[path] for path in treatments}
        trace_builders = {
            path: partial(self._leaf_trace, treatments[path], data_types[path])
            for path in data_types
        }
        df = cell_paths.rewrite(df, trace_builders)
        df = df.selectExpr("*", f"{cell_paths.leaves(treatments)} AS {NESTED_TRACES}")
        value_builders = {
            path: _concat_and_cast("{}.written", data_type).format
            for path, data_type in data_types.items()
        }
        return cell_paths.rewrite(df, value_builders)

    def _leaf_trace(
        self, treatment: ColumnTreatment, data_type: DataType, raw_value: Sql
    ) -> Sql:
        value, output_expr = self._as_text(raw_value, "_parts", treatment, data_type)
        trace_struct = struct(
            original=value, route="_way", segments="_parts", written=output_expr
        )
        trace_expr = let(
            "_parts",
            self._segments(value, treatment.pii_type, treatment.is_text, "_way"),
            trace_struct,
        )
        route = routing.route(value, treatment.pii_type, treatment.is_text)
        return f"IF({value} IS NULL, NULL, {let('_way', route, trace_expr)})"

    def _trace(
        self, name: str, treatment: ColumnTreatment, data_type: DataType
    ) -> dict[str, Sql]:
        """Build the expressions for a column's trace fields. Each may reference earlier fields."""
        value, output_expr = self._as_text(
            _source_column(name), trace_column(name, "segments"), treatment, data_type
        )
        return {
            "route": routing.route(value, treatment.pii_type, treatment.is_text),
            "segments": self._segments(
                value,
                treatment.pii_type,
                treatment.is_text,
                trace_column(name, "route"),
            ),
            "written": output_expr,
        }

    def _as_text(
        self,
        value: Sql,
        segments_expr: Sql,
        treatment: ColumnTreatment,
        data_type: DataType,
    ) -> tuple[Sql, Sql]:
        """Return expressions for a string or number as text and for the output of its segments."""
        if data_type in MAX_VALUE_BY_TYPE:
            return f"string({value})", self.pseudonyms.written_number(
                segments_expr, MAX_VALUE_BY_TYPE[data_type]
            )
        return value, self._written(segments_expr, treatment)

    def _written(self, segments_expr: Sql, treatment: ColumnTreatment) -> Sql:
        if treatment.is_text:
            return self.pseudonyms.written(segments_expr)
        return self.pseudonyms.written(segments_expr, treatment.pii_type)

    def _segments(
        self, value: Sql, pii_type: PiiType | None, is_text: bool, route: Sql
    ) -> Sql:
        if not is_text:
            return routing.value_segments(value, pii_type, route)
        return routing.text_segments(
            value, pii_type, route, self.finder.rules, self.second_pass
        )


def _concat_and_cast(output_expr: Sql, data_type: DataType) -> Sql:
    text = f"array_join({output_expr}, '')"
    return (
        f"CAST({text} AS {data_type.simpleString()})"
        if data_type in MAX_VALUE_BY_TYPE
        else text
    )


def _source_column(name: str) -> Sql:
    return quoted(SOURCE + name)


def _add_source_prefix(names: Sequence[str]) -> list[str]:
    return [SOURCE + name for name in names]


def _opened(table: DataFrame, treatments: ColumnTreatments) -> DataFrame:
    """Prefix column names with ``SOURCE`` and extract treated VARIANT strings into ``_strings``."""
    df = table.toDF(*_add_source_prefix(table.columns))
    variant_paths = VariantPaths(table.schema, SOURCE)
    if not (paths := variant_paths.inside(treatments)):
        return df
    strings = variants.extract_strings("_held", paths, get_numeric_paths(treatments))
    return evaluate_once(
        _with_embedded_documents(repartition_small_input(df), variant_paths, paths),
        "_strings",
        strings,
    ).drop("_held")


def _with_embedded_documents(
    df: DataFrame, variant_paths: VariantPaths, paths: Sequence[str]
) -> DataFrame:
    """Collect each row's documents into ``_held``. This is a copy, so drop it before a shuffle."""
    return evaluate_once(
        df, "_held", variant_paths.leaves(variant_paths.holders(paths))
    )


def _concat_text_cells(schema: StructType, treatments: ColumnTreatments) -> Sql | None:
    """Concatenate the TEXT cells of a row from ``_opened``, separated by newlines.

    Returns None if no column or path is TEXT.
    """
    text_treatments = {
        name: treatment for name, treatment in treatments.items() if treatment.is_text
    }
    flat, nested, variant = split_treatments(schema, text_treatments)
    texts = [_source_column(name) for name in flat]
    if nested:
        texts.append(StringPaths.nested_in(schema, SOURCE).joined(nested))
    if variant:
        is_text_flags = ", ".join(
            str(path in variant) for path in VariantPaths(schema).inside(treatments)
        )
        texts.append(
            f"filter(_strings, _string -> array({is_text_flags})[_string.number]).value"
        )
    return f"concat_ws('\\n', {', '.join(texts)})" if texts else None
