"""Rewrite rows by joining their original PII values to a lookup table of any size."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from copy import copy
from typing import Self

from pyspark.sql import DataFrame

from understudy.functions import segments
from understudy.functions.expressions import Sql, content_hash
from understudy.functions.pseudonyms import Pseudonymizer
from understudy.functions.values import PiiType, type_sql
from understudy.operators.frames import (
    lookup_join,
    create_local_frame,
    summarize,
    union_all,
)
from understudy.operators.prose import ROW_NAMES
from understudy.operators.reports import ORIGINAL_KEY
from understudy.operators.rewriting import (
    SOURCE,
    TRACED_NAMES,
    Anonymizer,
    traced_cells,
)
from understudy.plans.treatments import Plan, ColumnTreatments
from understudy.sources.database import Database
from understudy.sources.workspace import Scratch

# Hash of the whole row. Collisions are harmless: the rows just get each other's lookup entries too.
ROW_HASH = "row__content"
ROW_JOIN_KEY = ["_table", ROW_HASH]

_SEARCH_RESULT_SCHEMA = f"""_table int, {ROW_HASH} bigint,
    segments array<struct<stage: string, pii_type: string, original: string>>"""


class JoiningAnonymizer(Anonymizer, ABC):
    """Scans a table twice: to find and look up each row's original values, then to rewrite it.

    The lookup result includes each row's known names, so rewriting needs only one join.
    """

    def __init__(self, base_anonymizer: Anonymizer):
        super().__init__(
            base_anonymizer.pseudonyms,
            base_anonymizer.finder,
            base_anonymizer.second_pass,
        )
        self._plain = base_anonymizer
        self._found: DataFrame | None = None

    def per_table(
        self, database: Database, plan: Plan, scratch: Scratch
    ) -> dict[str, Self]:
        matches = search_tables(
            self._plain.with_finder(self.finder), database, plan, scratch
        )
        return self.looked_up(database, matches, scratch)

    def looked_up(
        self, database: Database, matches: DataFrame, scratch: Scratch
    ) -> dict[str, Self]:
        """Look up all ``search_tables`` results at once and return an anonymizer per table."""
        lookups = scratch.stage_parts(
            self._look_up(matches), "_table", len(database.tables)
        )
        anonymizers = {name: copy(self) for name in database.tables}
        for anonymizer, lookup in zip(anonymizers.values(), lookups, strict=True):
            anonymizer._found = lookup
        return anonymizers

    @abstractmethod
    def _per_row(self, originals: DataFrame) -> DataFrame:
        """Aggregate ``pii_type`` and ``original`` rows into lookup columns per ``ROW_JOIN_KEY``.

        Rows omitted from the result get no known names either.
        """

    def _look_up(self, matches: DataFrame) -> DataFrame:
        # Unlike inline, inline_outer adds no inferred filter that would re-evaluate the search.
        spans = matches.selectExpr(*ROW_JOIN_KEY, "inline_outer(segments)")
        lookup = self._per_row(spans.filter("pii_type IS NOT NULL"))
        if ROW_NAMES not in matches.columns:
            return lookup
        aggregates = {
            ROW_NAMES: f"sort_array(array_distinct(flatten(collect_set({ROW_NAMES}))))"
        }
        names = summarize(
            matches.filter(f"{ROW_NAMES} IS NOT NULL"), ROW_JOIN_KEY, **aggregates
        )
        return lookup.join(names, ROW_JOIN_KEY, "left")

    def _prepared(
        self, table: DataFrame, treatments: ColumnTreatments, row_key: Sequence[str]
    ) -> DataFrame:
        lookup = self._found
        if lookup is None:
            base_anonymizer = self._plain.with_finder(self.finder)
            lookup = self._look_up(
                _search_table(base_anonymizer, table, treatments, row_key)
            )
        no_join_anonymizer = self._plain.with_finder(self.finder.without_join())
        df = no_join_anonymizer._prepared(_with_row_hash(table), treatments, row_key)
        df = df.withColumnRenamed(SOURCE + ROW_HASH, ROW_HASH)
        return lookup_join(df, lookup.drop("_table"), [ROW_HASH], "left")


class RegistryAnonymizer(JoiningAnonymizer):
    """Applies registry pseudonyms to cells and free text. An unregistered value raises an error.

    Args:
        registry: any number of rows with ``pii_type``, ``original`` and ``pseudonym``.
        secret: the key for values that are still generated: fingerprints and numeric phones.
    """

    def __init__(self, anonymizer: Anonymizer, registry: DataFrame, secret: str):
        super().__init__(anonymizer)
        self.pseudonyms = _RowEntries(secret)
        self._entries = registry

    def _per_row(self, originals: DataFrame) -> DataFrame:
        # The hash only needs to be unique within a row, and the map rejects duplicate keys.
        entry = "struct(xxhash64(pii_type, original), pseudonym)"
        return summarize(
            lookup_join(originals, self._entries, ORIGINAL_KEY, "left"),
            ROW_JOIN_KEY,
            _entries=f"map_from_entries(sort_array(collect_set({entry})))",
        )


class _RowEntries(Pseudonymizer):
    def pseudonym(self, pii_type: PiiType, original: Sql) -> Sql:
        entry = f"try_element_at(_entries, xxhash64({type_sql(pii_type)}, {original}))"
        return f"coalesce({entry}, raise_error('an original is not in the register'))"


def search_tables(
    anonymizer: Anonymizer, database: Database, plan: Plan, scratch: Scratch
) -> DataFrame:
    """Stage the ``segments`` that ``anonymizer`` would replace in each row of every table."""
    anonymizers = anonymizer.per_table(database, plan, scratch)
    results = [
        _search_table(
            anonymizers[name], table, treatments, database.row_key(name), table_index
        )
        for table_index, (name, table) in enumerate(database.tables.items())
        if (treatments := plan.for_table(name))
    ]
    results = results or [create_local_frame(database.spark, [], _SEARCH_RESULT_SCHEMA)]
    return scratch.stage(union_all(results, fill_missing=True))


def _search_table(
    anonymizer: Anonymizer,
    table: DataFrame,
    treatments: ColumnTreatments,
    row_key: Sequence[str],
    table_index: int = 0,
) -> DataFrame:
    spans = segments.spans(
        f"flatten({traced_cells(table.schema, treatments)}.segments)"
    )
    df = anonymizer.traced(_with_row_hash(table), treatments, row_key, keep_names=True)
    name_cols = [f"{TRACED_NAMES} AS {ROW_NAMES}"] if TRACED_NAMES in df.columns else []
    return df.selectExpr(
        f"{table_index} AS _table", ROW_HASH, f"{spans} AS segments", *name_cols
    )


def _with_row_hash(table: DataFrame) -> DataFrame:
    return table.selectExpr("*", f"{content_hash(table.schema)} AS {ROW_HASH}")
