"""Read and rewrite string fields nested at any depth in structs, arrays and maps.

A path joins field names with dots. It uses ``[]`` for array elements or map values, as in
``team[].phones[]``, and ``{}`` for map keys. Rewriting is a plain projection that preserves
order, duplicates, empty arrays and null parents.
"""

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from understudy.functions.expressions import Sql, literal, quoted, struct
from understudy.functions.values import MAX_VALUE_BY_TYPE
from understudy.functions.variants import VARIANT_PATH_SEPARATOR
from understudy.operators.frames import repartition_small_input, with_sql

Rewrite = Callable[[Sql], Sql]
# Computes a leaf's new value from its current value, path and JSON Pointer.
_LeafRewrite = Callable[[Sql, str, Sql], Sql]
# Target leaf types by path. Dotted field names can give leaves of different types the same path.
_TargetTypes = Mapping[str, type[DataType]]


class Leaf(NamedTuple):
    """A field of an atomic type, with the last field name on its path."""

    path: str
    last_key: str
    kind: DataType
    is_in_map: bool


def get_leaves(schema: StructType) -> list[Leaf]:
    """Return all leaf fields of a schema, regardless of depth or type."""
    return [
        leaf for f in schema for leaf in _walk(Leaf(f.name, f.name, f.dataType, False))
    ]


def is_map_key(path: str) -> bool:
    """Return whether a path refers to the keys of a map."""
    return path.endswith("{}")


def extend_pointer(pointer: Sql, key: Sql) -> Sql:
    """Append a field name, map key or index to a JSON Pointer (RFC 6901)."""
    return (
        f"concat({pointer}, '/', replace(replace(string({key}), '~', '~0'), '/', '~1'))"
    )


class StringPaths:
    """Access a schema's string leaves in DataFrames whose column names start with ``prefix``."""

    _leaf_types: tuple[type[DataType], ...] = (StringType,)

    def __init__(self, schema: StructType, prefix: str = ""):
        self._schema = schema
        self._prefix = prefix
        leaves = [
            leaf
            for leaf in get_leaves(schema)
            if isinstance(leaf.kind, self._leaf_types)
        ]
        self.paths = [leaf.path for leaf in leaves]
        self.paths_in_maps = [leaf.path for leaf in leaves if leaf.is_in_map]
        self.last_keys = {leaf.path: leaf.last_key for leaf in leaves}
        preferred_last = sorted(
            leaves, key=lambda leaf: isinstance(leaf.kind, self._leaf_types[0])
        )
        self.kinds = {leaf.path: leaf.kind for leaf in preferred_last}

    @classmethod
    def nested_in(cls, schema: StructType, prefix: str = "") -> Self:
        """Create an instance that excludes leaves that are top-level columns."""
        fields = [
            field for field in schema if not isinstance(field.dataType, cls._leaf_types)
        ]
        return cls(StructType(fields), prefix)

    def rewrite(
        self, documents: DataFrame, rewrites: Mapping[str, Rewrite]
    ) -> DataFrame:
        """Apply each rewrite function to the values at its path.

        The values no longer have to be strings, as long as the nesting matches this schema.
        """
        return self._rewrite(
            documents, rewrites, lambda value, path, _: rewrites[path](value)
        )

    def leaves(self, paths: Iterable[str]) -> Sql:
        """Build an array of (``path``, ``pointer``, ``value``) for non-null values at ``paths``.

        ``pointer`` is a JSON Pointer (RFC 6901), such as ``/metadata/remarks/0``. If ``paths``
        includes a map's keys, the pointer identifies that map's entries by index.
        """
        targets = self._wanted(paths)
        arrays = [
            _collect_leaves(*column, targets) for column in self._columns_with(targets)
        ]
        if not arrays:
            return "CAST(array() AS array<struct<path: string, pointer: string, value: void>>)"
        return f"filter(concat({', '.join(arrays)}), _leaf -> _leaf.value IS NOT NULL)"

    def values(
        self, documents: DataFrame, paths: Iterable[str], keep: Sequence[str] = ()
    ) -> DataFrame:
        """Explode the documents' ``leaves`` into rows, retaining the columns in ``keep``."""
        return documents.selectExpr(*map(quoted, keep), f"inline({self.leaves(paths)})")

    def joined(self, paths: Iterable[str]) -> Sql:
        """Concatenate a document's strings at ``paths``, separated by newlines."""
        return f"concat_ws('\\n', CAST({self.leaves(paths)}.value AS array<string>))"

    def holding(self, path: str, value: Sql) -> Sql:
        """Build a top-level column value with only ``path`` set. Maps are not supported."""
        targets = self._wanted([path])
        field = next(
            f for f in self._schema if _contains_target(targets, f.name, f.dataType)
        )
        return _holding(value, field.name, field.dataType, targets)

    def longer_than(self, documents: DataFrame, length: int) -> list[str]:
        """Return the paths where any document has a string longer than ``length`` code points."""
        strings = self.values(repartition_small_input(documents), self.paths)
        long_paths = (
            strings.filter(f"length(value) > {length}").select("path").distinct()
        )
        return sorted(row["path"] for row in long_paths.collect())

    def _columns_with(
        self, targets: _TargetTypes
    ) -> Iterator[tuple[Sql, str, Sql, DataType]]:
        """Yield the value, name, pointer and type of each column that contains a target path."""
        for field in self._schema:
            if _contains_target(targets, field.name, field.dataType):
                pointer = extend_pointer("''", literal(field.name))
                yield quoted(
                    self._prefix + field.name
                ), field.name, pointer, field.dataType

    def _rewrite(
        self, documents: DataFrame, paths: Collection[str], rewrite: _LeafRewrite
    ) -> DataFrame:
        targets = self._wanted(paths)
        rewritten_columns = {
            self._prefix + column[1]: _rewrite_leaves(*column, targets, rewrite)
            for column in self._columns_with(targets)
        }
        return with_sql(documents, rewritten_columns)

    def _wanted(self, paths: Iterable[str]) -> _TargetTypes:
        requested = set(paths)
        if unknown := sorted(requested - self.kinds.keys()):
            raise ValueError(f"no string field at {', '.join(unknown)}")
        return {path: type(self.kinds[path]) for path in requested}


class CellPaths(StringPaths):
    """Access all treatable leaves: strings, and numeric types wide enough for a phone number."""

    _leaf_types = (StringType, *map(type, MAX_VALUE_BY_TYPE))

    @property
    def numbers(self) -> list[str]:
        """The paths of numeric leaves, excluding map keys, which must stay unique."""
        numeric = (
            path for path, dtype in self.kinds.items() if dtype in MAX_VALUE_BY_TYPE
        )
        return [path for path in numeric if not is_map_key(path)]


class VariantPaths(StringPaths):
    """Access a schema's VARIANT leaves, whose internal structure is known only from the data.

    ``paths`` lists only VARIANT leaves, but a path may also point into a string containing JSON.
    """

    _leaf_types = (VariantType, StringType)

    def __init__(self, schema: StructType, prefix: str = ""):
        super().__init__(schema, prefix)
        self.paths = [path for path in self.kinds if not self._is_json(path)]

    def leaves(self, paths: Iterable[str]) -> Sql:
        """Build the leaf array with VARIANT values and an ``is_json`` flag for JSON strings."""
        arrays = []
        for path in paths:
            fields = f"CAST(_leaf.value AS variant) AS value, {self._is_json(path)} AS is_json"
            leaf_struct = f"struct(_leaf.path, _leaf.pointer, {fields})"
            arrays.append(
                f"transform({super().leaves([path])}, _leaf -> {leaf_struct})"
            )
        return f"concat({', '.join(arrays)})"

    def holders(self, inner_paths: Iterable[str]) -> list[str]:
        """Return the paths of the leaves that contain any of ``inner_paths``."""
        paths = list(inner_paths)
        roots = (root for root in self.kinds if not is_map_key(root))
        return [
            root
            for root in roots
            if any(path.startswith(root + VARIANT_PATH_SEPARATOR) for path in paths)
        ]

    def inside(self, names: Iterable[str]) -> list[str]:
        """Filter column names and paths to those that point inside a leaf."""
        schema_paths = {
            *self._schema.names,
            *(leaf.path for leaf in get_leaves(self._schema)),
        }
        return [
            name
            for name in names
            if VARIANT_PATH_SEPARATOR in name
            and name not in schema_paths
            and self.holders([name])
        ]

    def replace(
        self, documents: DataFrame, paths: Collection[str], pointers: Sql, values: Sql
    ) -> DataFrame:
        """Replace the leaves at ``pointers`` with the corresponding elements of ``values``."""

        def lookup_replacement(value: Sql, path: str, pointer: Sql) -> Sql:
            variant = f"get({values}, int(array_position({pointers}, {pointer})) - 1)"
            return f"CAST({variant} AS {self.kinds[path].simpleString()})"

        return self._rewrite(documents, paths, lookup_replacement)

    def _is_json(self, path: str) -> bool:
        return isinstance(self.kinds.get(path), StringType)


def _walk(node: Leaf) -> Iterator[Leaf]:
    path, last_key, dtype, is_in_map = node
    if isinstance(dtype, StructType):
        for field in dtype:
            yield from _walk(
                Leaf(f"{path}.{field.name}", field.name, field.dataType, is_in_map)
            )
    elif isinstance(dtype, ArrayType):
        yield from _walk(Leaf(f"{path}[]", last_key, dtype.elementType, is_in_map))
    elif isinstance(dtype, MapType):
        yield Leaf(f"{path}{{}}", last_key, dtype.keyType, True)
        yield from _walk(Leaf(f"{path}[]", last_key, dtype.valueType, True))
    else:
        yield node


def _holding(value: Sql, path: str, dtype: DataType, targets: _TargetTypes) -> Sql:
    if not _contains_target(targets, path, dtype):
        return "NULL"
    if isinstance(dtype, ArrayType):
        return f"array({_holding(value, f'{path}[]', dtype.elementType, targets)})"
    if isinstance(dtype, StructType):
        fields = {
            f.name: _holding(value, f"{path}.{f.name}", f.dataType, targets)
            for f in dtype
        }
        return struct(**fields)
    return value


def _contains_target(targets: _TargetTypes, path: str, dtype: DataType) -> bool:
    leaves = _walk(Leaf(path, "", dtype, False))
    return any(isinstance(leaf.kind, targets.get(leaf.path, ())) for leaf in leaves)


def _lambda_variables(path: str) -> tuple[Sql, Sql]:
    """Return lambda variable names for an element at ``path`` and its array index or map key."""
    depth = path.count("[]")
    return f"_item{depth}", f"_key{depth}"


def _rewrite_leaves(
    value: Sql,
    path: str,
    pointer: Sql,
    dtype: DataType,
    targets: _TargetTypes,
    rewrite: _LeafRewrite,
) -> Sql:
    def recurse(child: Sql, child_path: str, token: Sql, child_type: DataType) -> Sql:
        return _rewrite_leaves(
            child,
            child_path,
            extend_pointer(pointer, token),
            child_type,
            targets,
            rewrite,
        )

    item, key = _lambda_variables(path)
    if not _contains_target(targets, path, dtype):
        return value
    if isinstance(dtype, ArrayType):
        element = recurse(item, f"{path}[]", key, dtype.elementType)
        return f"transform({value}, ({item}, {key}) -> {element})"
    if isinstance(dtype, MapType):
        entry = recurse(item, f"{path}[]", key, dtype.valueType)
        entries = f"transform_values({value}, ({key}, {item}) -> {entry})"
        if (key_path := f"{path}{{}}") in targets:
            return f"transform_keys({entries}, ({key}, {item}) -> {rewrite(key, key_path, pointer)})"
        return entries
    if isinstance(dtype, StructType):
        fields = {
            name: recurse(
                f"{value}.{quoted(name)}",
                f"{path}.{name}",
                literal(name),
                field.dataType,
            )
            for name, field in zip(dtype.names, dtype, strict=True)
        }
        return f"IF({value} IS NULL, NULL, {struct(**fields)})"
    return rewrite(value, path, pointer)


def _collect_leaves(
    value: Sql, path: str, pointer: Sql, dtype: DataType, targets: _TargetTypes
) -> Sql:
    def recurse(child: Sql, child_path: str, token: Sql, child_type: DataType) -> Sql:
        return _collect_leaves(
            child, child_path, extend_pointer(pointer, token), child_type, targets
        )

    item, key = _lambda_variables(path)
    if isinstance(dtype, StructType):
        fields = (
            recurse(
                f"{value}.{quoted(f.name)}",
                f"{path}.{f.name}",
                literal(f.name),
                f.dataType,
            )
            for f in dtype
            if _contains_target(targets, f"{path}.{f.name}", f.dataType)
        )
        return f"concat({', '.join(fields)})"
    if isinstance(dtype, ArrayType):
        element_leaves = recurse(item, f"{path}[]", key, dtype.elementType)
        nested = f"transform({value}, ({item}, {key}) -> {element_leaves})"
    elif isinstance(dtype, MapType):
        token = key if f"{path}{{}}" in targets else f"{item}.key"
        entry_fields = [
            ("key", f"{path}{{}}", dtype.keyType),
            ("value", f"{path}[]", dtype.valueType),
        ]
        entry_leaves = ", ".join(
            recurse(f"{item}.{field_name}", child_path, token, child_type)
            for field_name, child_path, child_type in entry_fields
            if _contains_target(targets, child_path, child_type)
        )
        nested = f"transform(map_entries({value}), ({item}, {key}) -> concat({entry_leaves}))"
    else:
        return f"array({struct(path=literal(path), pointer=pointer, value=value)})"
    return f"coalesce(flatten({nested}), array())"
