"""Atomically merge changed cells into a stored table by key."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from understudy.functions.expressions import Sql, alias_expressions, quoted
from understudy.operators.frames import summarize
from understudy.sources.batches import VersionedTable
from understudy.sources.workspace import Scratch


class ChangeSetError(ValueError):
    """Raised when a change set's schema or keys are incompatible with the target table."""


def merge_changes(table: VersionedTable, changes_df: DataFrame, key: str) -> int:
    """Update the rows that match ``changes_df`` on ``key`` and return how many changed.

    No rows are inserted or deleted. A single join produces the next table version, and the previous
    version is retained as a backup. The write is skipped if nothing would change.
    """
    target_df = table.read()
    mismatched_columns = sorted(
        name for name, _ in set(changes_df.dtypes) - set(target_df.dtypes)
    )
    if mismatched_columns:
        raise ChangeSetError(
            f"the table has no such column or another type: {', '.join(mismatched_columns)}"
        )
    update_columns = [name for name in changes_df.columns if name != key]
    values_struct = f"struct({', '.join(map(quoted, update_columns))})"
    update_exprs = {
        c: f"IF(_new IS NULL, {quoted(c)}, _new.{quoted(c)})" for c in update_columns
    }

    with Scratch(table.spark) as scratch:
        staged_df = scratch.stage(changes_df)
        _validate_change_keys(staged_df, target_df, key)
        updates_df = staged_df.selectExpr(quoted(key), f"{values_struct} AS _new")
        joined_df = target_df.join(updates_df, [key], "left")
        has_changed = f"_new != {values_struct}"
        if (
            _checksums_match(staged_df, target_df, key, values_struct)
            and joined_df.filter(has_changed).isEmpty()
        ):
            return 0
        columns = alias_expressions(
            {name: update_exprs.get(name, quoted(name)) for name in target_df.columns}
        )
        observation = Observation()
        table.add(
            joined_df.observe(
                observation, F.expr(f"count_if({has_changed}) AS n")
            ).selectExpr(*columns)
        )
    return observation.get["n"]


def _checksums_match(
    changes_df: DataFrame, target_df: DataFrame, key: str, values_struct: Sql
) -> bool:
    """Check whether the changes may already be applied, using hashes to avoid shuffling values."""
    hash_exprs = quoted(key), f"xxhash64({values_struct}) AS _new"
    change_hashes = changes_df.selectExpr(*hash_exprs)
    target_hashes = target_df.selectExpr(*hash_exprs)
    return change_hashes.join(target_hashes, [key, "_new"], "left_anti").isEmpty()


def _validate_change_keys(
    changes_df: DataFrame, target_df: DataFrame, key: str
) -> None:
    def select_keys(df: DataFrame, is_stored: bool) -> DataFrame:
        return df.selectExpr(f"{quoted(key)} AS key", f"{is_stored} AS is_stored")

    per_key = summarize(
        select_keys(changes_df, False).unionByName(select_keys(target_df, True)),
        ["key"],
        changes="count_if(NOT is_stored)",
        is_known="bool_or(is_stored) AND key IS NOT NULL",
    )
    n_duplicate, n_unmatched = per_key.selectExpr(
        "count_if(changes > 1)", "count_if(changes > 0 AND NOT is_known)"
    ).first()
    if n_duplicate or n_unmatched:
        raise ChangeSetError(
            f"the change set has {n_duplicate} repeated and {n_unmatched} unknown keys"
        )
