"""Detect phone numbers stored as integers, regardless of column name.

Any nine-digit number looks like a phone number, including many IDs and order numbers. Real phone
numbers differ in that they also appear in known phone columns. Candidate fields are therefore
selected by a vote over sampled values, then confirmed by a join against the known phone numbers.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from understudy.functions import json_text
from understudy.functions.expressions import quoted
from understudy.functions.values import looks_like_phone
from understudy.functions.variants import VARIANT_PATH_SEPARATOR
from understudy.operators.cells import COLUMN_KEY, melt
from understudy.operators.frames import repartition_small_input, summarize, with_sql
from understudy.operators.json_columns import JsonColumns
from understudy.operators.nested import CellPaths
from understudy.operators.phone_layouts import flag_known_phones
from understudy.operators.sampling import sample_by_digest, sample_values
from understudy.operators.variants import has_variants, variant_numbers
from understudy.plans.policy import Policy
from understudy.plans.rules import DEFAULT_RULES, DetectionRules
from understudy.plans.treatments import AS_PHONE, KEEP, Plan, ColumnTreatment
from understudy.sources.database import Tables
from understudy.sources.workspace import Scratch

# A policy must stay human-readable and fit in driver memory.
_MAX_RULES = 10_000


def extract_table_numbers(
    tables: Tables,
    max_field_names: int | None = None,
    json_columns: JsonColumns = frozenset(),
) -> DataFrame:
    """Extract integers from all columns, nested fields and VARIANT paths as decimal string cells.

    Map keys are excluded. See ``classify_variants`` for the options.
    """
    integer_columns = {
        name: [
            field.name
            for field in table.schema
            if isinstance(field.dataType, IntegralType)
        ]
        for name, table in tables.items()
    }
    cast_tables = {
        name: with_sql(
            tables[name], {column: f"string({quoted(column)})" for column in columns}
        )
        for name, columns in integer_columns.items()
    }
    nested_paths = {
        name: CellPaths.nested_in(table.schema).numbers
        for name, table in tables.items()
    }
    typed_cells = melt(
        cast_tables,
        {name: integer_columns[name] + nested_paths[name] for name in tables},
    )
    if not has_variants(tables, json_columns):
        return typed_cells
    return typed_cells.union(variant_numbers(tables, max_field_names, json_columns))


def extract_document_numbers(lines: DataFrame) -> DataFrame:
    """Extract each JSON integer as a decimal string cell, with its collection and path."""
    numbers = F.inline_outer(json_text.integer_leaves("body"))
    leaves = repartition_small_input(lines).select("collection_name", numbers)
    cells = leaves.filter("number IS NOT NULL").withColumn(
        "number", F.col("number").cast("string")
    )
    return cells.toDF(*COLUMN_KEY, "value")


def classify_numeric_fields(
    numbers: DataFrame,
    phones: DataFrame,
    scratch: Scratch,
    rules: DetectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each field's distinct count (``n_values``), phone vote and ``on_file`` count.

    A field is ``confirmed`` if it passes the vote (``by_vote``) and more than half of its distinct
    values match ``phones_on_file``. The result reads from ``scratch``.
    """
    values = scratch.stage(flag_known_phones(numbers.distinct(), "value", phones))
    counts = summarize(
        values, COLUMN_KEY, n_values="count(*)", on_file="count_if(is_on_file)"
    )
    votes = _count_phone_votes(sample_by_digest(values, rules.sample_size), rules)
    return counts.join(votes, COLUMN_KEY).selectExpr(
        *(*COLUMN_KEY, "n_values", "sampled", "hits", "by_vote", "on_file"),
        "by_vote AND 2 * on_file > n_values AS confirmed",
    )


def find_confirmed_fields(
    numbers: DataFrame, phones: DataFrame, rules: DetectionRules = DEFAULT_RULES
) -> set[tuple[str, str]]:
    """Return the fields that ``classify_numeric_fields`` confirms.

    Only fields that pass the vote are shuffled.
    """
    with Scratch(numbers.sparkSession) as scratch:
        staged = scratch.stage(numbers)
        votes = _count_phone_votes(sample_values(staged, rules.sample_size), rules)
        candidates = staged.join(
            scratch.stage(votes.filter("by_vote")), COLUMN_KEY, "left_semi"
        )
        return set(
            build_phone_policy(
                classify_numeric_fields(candidates, phones, scratch, rules)
            ).rules
        )


def with_numeric_phones(
    plan: Plan,
    numbers: DataFrame,
    phones: DataFrame,
    rules: DetectionRules = DEFAULT_RULES,
) -> Plan:
    """Add the confirmed fields to the plan. Treated strings at the same path keep their PII type."""

    def resolve_treatment(table: str, path: str) -> ColumnTreatment:
        existing = plan.treatment(table, path)
        return replace(
            AS_PHONE if existing == KEEP else existing,
            with_numbers=VARIANT_PATH_SEPARATOR in path,
        )

    confirmed_fields = find_confirmed_fields(numbers, phones, rules)
    return Plan(
        [*plan, *((*field, resolve_treatment(*field)) for field in confirmed_fields)]
    )


def build_phone_policy(classified: DataFrame) -> Policy:
    """Build a policy that replaces the confirmed fields while keeping them numeric."""
    fields = (
        classified.filter("confirmed")
        .select(COLUMN_KEY)
        .limit(_MAX_RULES + 1)
        .collect()
    )
    if len(fields) > _MAX_RULES:
        raise ValueError(
            f"over {_MAX_RULES} fields hold phones, which is too many for a policy"
        )
    return Policy({tuple(field): AS_PHONE for field in fields})


def _count_phone_votes(sample: DataFrame, rules: DetectionRules) -> DataFrame:
    hits = f"int(count_if({looks_like_phone('value')}))"
    votes = summarize(sample, COLUMN_KEY, sampled="int(count(*))", hits=hits)
    return with_sql(votes, {"by_vote": f"hits * 100 > sampled * {rules.phone_percent}"})
