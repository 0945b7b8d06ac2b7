"""Validate key uniqueness and column length limits before an in-place update."""

from pyspark.sql import DataFrame

from understudy.functions.expressions import content_hash, literal, quoted
from understudy.operators.frames import (
    create_local_frame,
    string_columns,
    summarize,
    union_all,
)
from understudy.operators.rewriting import Anonymizer
from understudy.plans.treatments import Plan
from understudy.sources.database import Database
from understudy.sources.workspace import Scratch

_REJECT_REASONS_SQL = """array_compact(array(
    IF(is_conflicting, 'conflicting_id', IF(n_rows > 1, 'repeated_row', NULL)),
    IF(overlong_before > 0, 'overlong_before', NULL),
    IF(overlong_after > 0, 'overlong_after', NULL)))"""


def validate_update(
    database: Database, plan: Plan, anonymizer: Anonymizer, rejects_path: str
) -> DataFrame:
    """Return per-table counts of duplicate keys, conflicting keys and overlong cells.

    A duplicate key is conflicting if its rows differ. Lengths are checked before and after
    anonymization. Each rejected key is written to ``rejects_path`` with its table name and a
    ``reason``. The database is not modified.
    """
    row_checks = union_all(
        _compute_row_checks(database, name, plan, anonymizer)
        for name in database.tables
    )
    overlong_aggs = {
        name: f"sum({name})" for name in ("overlong_before", "overlong_after")
    }
    per_key = summarize(
        row_checks,
        ["table_name", "id"],
        n_rows="count(*)",
        is_conflicting="min(content) != max(content)",
        **overlong_aggs,
    )
    with Scratch(database.spark) as scratch:
        per_key = scratch.stage(per_key)
        rejects = per_key.selectExpr(
            "table_name", "id", f"explode({_REJECT_REASONS_SQL}) AS reason"
        )
        rejects.write.parquet(rejects_path)
        per_table = summarize(
            per_key,
            ["table_name"],
            n_rows="sum(n_rows)",
            repeated_ids="count_if(n_rows > 1)",
            conflicting_ids="count_if(is_conflicting)",
            blocked_rows="sum(IF(is_conflicting, n_rows, 0))",
            keys_ok="NOT bool_or(is_conflicting)",
            **overlong_aggs,
        )
        summary_by_table = {row["table_name"]: row for row in per_table.collect()}
    summaries = [
        summary_by_table.get(name, (name, 0, 0, 0, 0, True, 0, 0))
        for name in database.tables
    ]
    return create_local_frame(database.spark, summaries, per_table.schema.toDDL())


def _compute_row_checks(
    database: Database, table_name: str, plan: Plan, anonymizer: Anonymizer
) -> DataFrame:
    """Return each row's key, content hash and overlong cell counts before and after anonymization."""
    table = database.tables[table_name]
    limits = {
        c: database.declared_type(table_name, c).max_length
        for c in string_columns(table)
    }
    limits = {
        column_name: limit for column_name, limit in limits.items() if limit is not None
    }
    length_checks = [
        f"IF(length({quoted(c)}) > {limit}, 1, 0)" for c, limit in limits.items()
    ]
    overlong_count = " + ".join(length_checks) or "0"
    checked_df = table.selectExpr(
        "*",
        f"{content_hash(table.schema)} AS _content",
        f"{overlong_count} AS _overlong",
    )
    treatments = {
        path: plan.treatment(table_name, path)
        for c in limits
        for path in plan.within(table_name, c)
    }
    return anonymizer.table(checked_df, treatments, [database.key]).selectExpr(
        f"{literal(table_name)} AS table_name",
        f"{quoted(database.key)} AS id",
        "_content AS content",
        "_overlong AS overlong_before",
        f"{overlong_count} AS overlong_after",
    )
