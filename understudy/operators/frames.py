"""General DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from understudy.functions.expressions import Sql, quoted
from understudy.sources.files import Files

_MAX_FILES_TO_INSPECT = 64
_ROW_GROUP_BYTES = 128 << 20
_MIN_PARTITION_BYTES = 200 << 10
# Adaptive execution keeps a shuffle partition per core, provided none is smaller than this.
_MIN_SHUFFLE_PARTITION_BYTES = 1 << 20


def string_columns(df: DataFrame) -> list[str]:
    """Return the names of the top-level string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def with_sql(df: DataFrame, columns: Mapping[str, Sql]) -> DataFrame:
    """Add or replace columns using SQL expressions, like ``withColumns``."""
    expressions = {name: F.expr(expr) for name, expr in columns.items()}
    return df.withColumns(expressions) if expressions else df


def summarize(df: DataFrame, by: Sequence[Sql], **measures: Sql) -> DataFrame:
    """Group and aggregate using SQL expressions."""
    aggregates = [F.expr(f"{expr} AS {name}") for name, expr in measures.items()]
    return df.groupBy(*map(F.expr, by)).agg(*aggregates)


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name, optionally filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame. Arrow makes it a local relation of known size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def materialize(df: DataFrame) -> DataFrame:
    """Collect a small result (at most a few rows per column or table) into a local DataFrame."""
    return create_local_frame(df.sparkSession, df.collect(), df.schema.toDDL())


def evaluate_once(df: DataFrame, name: str, expr: Sql | Column) -> DataFrame:
    """Add a column that downstream filters and expressions reuse instead of recomputing.

    Spark inlines an expression from a projection wherever it is used, but not from a generator.
    This is also required for a Python UDF argument in which a lambda references an outer lambda's
    variable, as Spark otherwise fails to plan the call.
    """
    column = F.expr(expr) if isinstance(expr, str) else expr
    return df.withColumn(name, F.explode_outer(F.array(column)))


def _get_input_file_sizes(df: DataFrame) -> list[int]:
    """Return the input file sizes of ``df``, or an empty list if there are too many to inspect."""
    paths = [] if df.isStreaming else df.inputFiles()
    if not 0 < len(paths) <= _MAX_FILES_TO_INSPECT:
        return []
    fs = Files(df.sparkSession)
    return [fs.size(unquote(path)) for path in paths]


def repartition_small_input(
    df: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across cores before CPU-heavy work. Large inputs are unchanged.

    A Parquet row group is read by one task, so a few files with few row groups would otherwise
    leave most of the cluster idle. After a join, ``source`` is the side whose files are measured.
    Regardless of file count, adaptive execution may have coalesced the join into one partition.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = _get_input_file_sizes(df if source is None else source)
    n_partitions = min(cores, sum(file_sizes) // _MIN_PARTITION_BYTES)
    n_tasks = len(file_sizes) if source is None else 1
    if sum(file_sizes) >= cores * _ROW_GROUP_BYTES or n_partitions <= n_tasks:
        return df
    return df.repartition(n_partitions)


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to an aggregated lookup table.

    Adaptive execution broadcasts a small lookup and otherwise splits skewed partitions, but only
    when both sides come directly from a shuffle. An aggregate on the join key is already
    partitioned and is not shuffled again, so an extra derived join key is added to force a shuffle.
    """
    derived_key = f"hash({', '.join(map(quoted, on))}) AS _route"
    return (
        df.selectExpr("*", derived_key)
        .join(lookup.selectExpr("*", derived_key), ["_route", *on], how)
        .drop("_route")
    )


def repartitioned_lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run a left ``lookup_join`` on a high-cardinality key, partitioned for CPU-heavy work.

    Unless the input is very small, the join's shuffle distributes the rows, avoiding a second one.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = sum(_get_input_file_sizes(df))
    if _MIN_SHUFFLE_PARTITION_BYTES <= input_bytes // cores < _ROW_GROUP_BYTES:
        return lookup_join(df, lookup.hint("merge"), on, "left")
    return repartition_small_input(lookup_join(df, lookup, on, "left"), source=df)
