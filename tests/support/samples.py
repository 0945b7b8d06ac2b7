"""Shared test data and helpers. All names and secrets are synthetic."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from understudy.operators.frames import create_local_frame
from understudy.sources.lexicon import Lexicon

SECRET = "a made-up secret"
LEXICON = Lexicon.built_in()


def create_df(spark, schema, *rows):
    return create_local_frame(spark, rows, schema)


def create_text_df(spark, values, column="text"):
    """Create a DataFrame with a sequential ``id`` and one string column."""
    return create_local_frame(spark, enumerate(values), f"id bigint, {column} string")


def cells(spark, values, column="c"):
    rows = [("t", column, value) for value in values]
    return create_local_frame(
        spark, rows, "table_name string, column_name string, value string"
    )


def evaluate_in_id_order(df, expression):
    """Evaluate a SQL expression on a DataFrame and return the values in ascending ``id`` order."""
    rows = df.selectExpr("id", f"{expression} AS value").collect()
    return [row.value for row in sorted(rows, key=lambda row: row.id)]


def to_multiset(rows):
    def to_hashable(value):
        if isinstance(value, float):
            return round(value, 9)
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if hasattr(rows, "collect") else rows)
    )


def assert_same_rows(actual, expected):
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra, missing = (
        sorted(rows, key=repr)[:3]
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert not extra and not missing, f"surplus: {extra}\nmissing: {missing}"


def get_file_mtimes(folder):
    """Map each file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def get_final_plan(df):
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def read_stored_text(folder):
    """Return the contents of all files under a directory as one string, for data leak checks."""

    def read_file(path):
        is_parquet = path.suffix == ".parquet"
        return str(
            pq.ParquetFile(path).read().to_pylist() if is_parquet else path.read_bytes()
        )

    return "\n".join(map(read_file, get_file_mtimes(folder)))
