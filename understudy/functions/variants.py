"""Extract and replace strings in a row's VARIANT values.

``held`` is an array of structs, each with a VARIANT ``value`` and its ``path`` and ``pointer`` in
the row. Paths within a VARIANT follow a colon, as in Spark SQL: ``doc:customer.phones[]``. Literal
asterisks in field names are escaped, so a wildcard always identifies a data-keyed (map-like)
object. Values flagged ``is_json`` are strings; those containing a JSON document are parsed and
traversed the same way.

Only decoding and encoding run in Python, on Arrow batches. Replacements are computed in Spark.
"""

import re
import sys
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from understudy.functions.expressions import Sql
from understudy.functions.json_splicing import JsonText, is_document
from understudy.functions.patterns import PII_IN_PATH_PATTERN
from understudy.functions.places import KEY_WILDCARD, Place
from understudy.functions.variant_encoding import (
    OBJECT,
    STRING,
    Node,
    decode,
    encode,
    encode_string,
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VARIANT_PATH_SEPARATOR = ":"

_DATA_KEY = re.compile(rf"(?<=[.{VARIANT_PATH_SEPARATOR}]){re.escape(KEY_WILDCARD)}")
_PERSONAL_KEY = re.compile(PII_IN_PATH_PATTERN)
_PHONE_NUMBER_RANGE = range(10**8, 10**15)

# Names of the replaceable node attributes.
_KEY = "key"
_STRING = "content"
_NUMBER = "integer"


def data_keyed_object_paths(paths: Iterable[str]) -> frozenset[str]:
    """Return the wildcard entry path of each data-keyed object along the given paths."""
    return frozenset(
        path[: match.end()] for path in paths for match in _DATA_KEY.finditer(path)
    )


def leaves(held: Sql) -> Column:
    """Return each leaf's ``pointer``, ``json_type`` and ``value`` (null for non-strings)."""

    def extract_rows(variant: dict) -> Iterator[tuple]:
        for node, location, _ in _locate_nodes(_parse_nodes(variant), variant, ()):
            if node.kind < OBJECT:
                yield location.pointer, node.json_type, (
                    node.content if node.kind == STRING else None
                )

    return _map_variants(
        extract_rows, "pointer string, json_type string, value string", held
    )


def field_names(held: Sql, keyed: Collection[str]) -> Column:
    """Return each ``key`` of objects not in ``keyed``, with its wildcard ``path``."""

    def extract_rows(variant: dict) -> Iterator[tuple]:
        for node, location, _ in _locate_nodes(_parse_nodes(variant), variant, keyed):
            if node.kind == OBJECT and location.any_field not in keyed:
                yield from ((location.any_field, child.key) for child in node.children)

    return _map_variants(extract_rows, "path string, key string", held)


def all_strings(held: Sql, keyed: Collection[str]) -> Column:
    """Return each string and data key as ``value``, with ``path``, ``last_key`` and ``is_key``."""

    def extract_rows(variant: dict) -> Iterator[tuple]:
        for node, location, attr in _strings(_parse_nodes(variant), variant, keyed):
            yield location.path, location.last_key, attr == _KEY, getattr(node, attr)

    return _map_variants(
        extract_rows, "path string, last_key string, is_key boolean, value string", held
    )


def all_numbers(held: Sql, keyed: Collection[str]) -> Column:
    """Return each integer's ``path`` and its ``value`` as a decimal string."""

    def extract_rows(variant: dict) -> Iterator[tuple]:
        for node, location, _ in _locate_nodes(_parse_nodes(variant), variant, keyed):
            if (number := node.integer) is not None:
                yield location.path, str(number)

    return _map_variants(extract_rows, "path string, value string", held)


def left_in_clear(
    held: Sql, keyed: Collection[str], numbers_at: Collection[str] = ()
) -> Column:
    """Return each VARIANT's ``path`` and counts of potential PII that ``extract_strings`` skips."""

    def extract_rows(variant: dict) -> Iterator[tuple]:
        located = _locate_nodes(nodes := _parse_nodes(variant), variant, keyed)
        keys = (node.key or "" for node, _, has_data_key in located if not has_data_key)
        numbers = (
            node.integer or 0
            for node, location, _ in located
            if location.path not in numbers_at
        )
        yield (
            variant["path"],
            sum(bool(_PERSONAL_KEY.search(key)) for key in keys),
            sum(number in _PHONE_NUMBER_RANGE for number in numbers),
            sum(node.is_binary for node in nodes),
        )

    counts_ddl = (
        "personal_keys bigint, numbers_like_phones bigint, binary_values bigint"
    )
    return _map_variants(extract_rows, f"path string, {counts_ddl}", held)


def extract_strings(
    held: Sql, paths: Sequence[str], numbers_at: Collection[str] = ()
) -> Column:
    """Return each ``value`` at the given paths, with its ``pointer`` and path index (``number``).

    For paths also in ``numbers_at``, integers are included and flagged with ``is_number``.
    """
    path_indexes = {path: index for index, path in enumerate(paths)}
    keyed = data_keyed_object_paths(paths)

    def extract_rows(variant: dict) -> Iterator[tuple]:
        for node, location, attr in _strings(
            _parse_nodes(variant), variant, keyed, numbers_at
        ):
            if location.path in path_indexes:
                yield path_indexes[location.path], location.pointer, str(
                    getattr(node, attr)
                ), attr == _NUMBER

    return _map_variants(
        extract_rows,
        "number int, pointer string, value string, is_number boolean",
        held,
    )


def replace_variant_strings(
    held: Sql, paths: Sequence[str], new_values: Sql, numbers_at: Collection[str] = ()
) -> Column:
    """Return an array of VARIANTs with the ``extract_strings`` values replaced by ``new_values``.

    If replacement creates duplicate keys in an object, the later ones get a numeric suffix so that
    no entry is lost.
    """
    target_paths = frozenset(paths)
    keyed = data_keyed_object_paths(paths)

    def rewrite_row(variants: list[dict], values: list[str]) -> Iterator[dict]:
        replacements = iter(values)
        for variant in variants:
            nodes, serialize = _opened(variant)
            objects = [node.children for node in nodes if node.kind == OBJECT]
            old_keys = [[child.key for child in fields] for fields in objects]
            for node, location, attr in list(
                _strings(nodes, variant, keyed, numbers_at)
            ):
                if location.path in target_paths:
                    setattr(
                        node,
                        attr,
                        (
                            int(next(replacements))
                            if attr == _NUMBER
                            else next(replacements)
                        ),
                    )
            for fields, keys in zip(objects, old_keys, strict=True):
                if [child.key for child in fields] != keys:
                    _disambiguate_keys(fields)
            yield serialize()

    arrow_type = pa.list_(pa.struct({"value": pa.binary(), "metadata": pa.binary()}))

    @F.arrow_udf("array<variant>")
    def rewrite_variants(variants: pa.Array, values: pa.Array) -> pa.Array:
        rows = map(rewrite_row, _to_python(variants), _to_python(values))
        return pa.array([list(row) for row in rows], arrow_type)

    return rewrite_variants(F.expr(held), F.expr(new_values))


def _map_variants(
    extract_rows: Callable[[dict], Iterator[tuple]], fields_ddl: str, held: Sql
) -> Column:
    spark_type = DataType.fromDDL(f"array<struct<{fields_ddl}>>")
    arrow_type = to_arrow_type(spark_type)

    def read_variants(batch: pa.Array) -> pa.Array:
        results = [
            [row for variant in variants for row in extract_rows(variant)]
            for variants in _to_python(batch)
        ]
        return pa.array(results, arrow_type)

    return F.arrow_udf(read_variants, spark_type)(F.expr(held))


def _to_python(values: pa.Array) -> list:
    """Convert like ``to_pylist``, but field by field to avoid an Arrow scalar per value."""
    if values.null_count:
        non_null = iter(_to_python(values.drop_null()))
        return [
            next(non_null) if valid else None for valid in _to_python(values.is_valid())
        ]
    if isinstance(values, pa.StructArray):
        names = [field.name for field in values.type]
        return [
            dict(zip(names, row)) for row in zip(*map(_to_python, values.flatten()))
        ]
    if isinstance(values, pa.ListArray | pa.LargeListArray):
        elements = iter(_to_python(values.flatten()))
        return [
            list(islice(elements, length))
            for length in _to_python(values.value_lengths())
        ]
    return values.to_numpy(zero_copy_only=False).tolist()


def _opened(variant: dict) -> tuple[list[Node], Callable[[], dict]]:
    """Parse a VARIANT or its embedded JSON; return the nodes and a function to re-encode them."""
    nodes = decode(variant["value"])
    if not (variant["is_json"] and is_document(nodes[0].content)):
        return nodes, lambda: encode(nodes)
    json_text = JsonText(nodes[0].content)
    return json_text.nodes, lambda: encode_string(json_text.spliced())


def _parse_nodes(variant: dict) -> list[Node]:
    return _opened(variant)[0]


def _locate_nodes(
    nodes: list[Node], variant: dict, keyed: Collection[str]
) -> list[tuple]:
    """Return ``(node, location, has_data_key)`` for each node, in breadth-first order."""
    root_name = variant["path"].rpartition(".")[2].replace("[]", "")
    located = [
        (
            nodes[0],
            Place(
                variant["path"] + VARIANT_PATH_SEPARATOR, root_name, variant["pointer"]
            ),
            False,
        )
    ]
    for node, location, _ in located:
        is_keyed = node.kind == OBJECT and location.any_field in keyed
        for index, child in enumerate(node.children):
            if node.kind != OBJECT:
                located.append((child, location.element(index), False))
            else:
                name = (
                    KEY_WILDCARD
                    if is_keyed
                    else child.key.replace(KEY_WILDCARD, "\\" + KEY_WILDCARD)
                )
                located.append((child, location.field(child.key, name), is_keyed))
    return located


def _strings(
    nodes: list[Node],
    variant: dict,
    keyed: Collection[str],
    numbers_at: Collection[str] = (),
) -> Iterator[tuple]:
    """Yield ``(node, location, attr)`` for data keys, strings and integers at ``numbers_at``."""
    if not (keyed or numbers_at or any(node.kind == STRING for node in nodes)):
        return
    for node, location, has_data_key in _locate_nodes(nodes, variant, keyed):
        if has_data_key:
            yield node, location.own_key(), _KEY
        if node.kind == STRING:
            yield node, location, _STRING
        elif location.path in numbers_at and node.integer is not None:
            yield node, location, _NUMBER


def _disambiguate_keys(fields: list[Node]) -> None:
    used_keys = {child.key for child in fields}
    seen_keys = set()
    for index, child in enumerate(fields):
        if child.key in seen_keys:
            while child.key in used_keys:
                child.key += f"#{index}"
            used_keys.add(child.key)
        seen_keys.add(child.key)
