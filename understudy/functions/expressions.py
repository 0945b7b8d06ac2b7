"""Helpers for building SQL expressions."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField, VariantType

Sql = str

# Spark SQL substitutes these variables before parsing, even inside quotes.
_VARIABLE_PATTERN = re.compile(r"\$\{\S+?\}")


def quoted(name: str) -> Sql:
    """Quote an identifier so that dots, spaces and backticks are treated as part of the name."""
    if _VARIABLE_PATTERN.search(name):
        raise ValueError(
            f"Spark SQL would substitute a variable in the name {name!r}; rename it"
        )
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column ``name``, without treating dots as nested field access."""
    return F.expr(quoted(name))


def literal(value: str | bytes | None) -> Sql:
    """Build an escaped string or binary literal; None becomes a null string."""
    if value is None:
        return "string(NULL)"
    if isinstance(value, bytes):
        return f"X'{value.hex().upper()}'"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return "'" + escaped.replace("${", "$\\{") + "'"


def string_array(values: Iterable[str | None]) -> Sql:
    """Build an array of string literals."""
    return f"CAST(array({', '.join(map(literal, values))}) AS array<string>)"


def struct(**fields: Sql) -> Sql:
    """Build a named struct from the given fields."""
    pairs = (f"{literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({', '.join(pairs)})"


def alias_expressions(expressions: Mapping[str, Sql]) -> list[Sql]:
    """Build a select list with each expression aliased to its key."""
    return [f"{value} AS {quoted(name)}" for name, value in expressions.items()]


def let(variable: str, value: Sql, body: Sql) -> Sql:
    """Bind ``variable`` to ``value`` in ``body``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas or conditional branches.
    Aggregating an empty array passes the value through unchanged, whereas ``transform`` would make
    a deep copy of the result.
    """
    return f"aggregate(array(), {value}, (_bound, _nothing) -> _bound, {variable} -> {body})"


def content_hash(fields: Iterable[StructField]) -> Sql:
    """Hash the columns to 64 bits. Unlike plain ``xxhash64``, null positions affect the result."""
    parts = []
    for field in fields:
        value = quoted(field.name)
        is_atomic = (
            isinstance(field.dataType, AtomicType) and field.dataType != VariantType()
        )
        parts += [
            f"{value} IS NULL",
            value if is_atomic else f"to_json(struct({value}))",
        ]
    return f"xxhash64({', '.join(parts)})"


def prefix_sums(numbers: Sql) -> Sql:
    """Compute inclusive prefix sums of an integer array in O(n log n) by doubling the stride."""
    scan = """aggregate(
        sequence(0, int(log2(greatest(array_size(_numbers), 1)))),
        _numbers,
        (_sums, _step) -> transform(
            _sums, (_sum, _i) -> _sum + coalesce(get(_sums, _i - shiftleft(1, _step)), 0)))"""
    return let("_numbers", numbers, scan)
