"""Parse schemaless JSON and split it into segments that can be rewritten and reassembled.

Spark's JSON functions need a schema and do not preserve number formatting or key order, so parsing
is the only step that runs in Python, on Arrow batches. The extracted strings are processed in Spark.
"""

import json
import re
import sys
from collections import Counter
from collections.abc import Callable, Container, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from understudy.functions.expressions import Sql
from understudy.functions.places import KEY_WILDCARD, Place

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LONE_SURROGATE = re.compile(f"[{chr(0xD800)}-{chr(0xDFFF)}]")
_INTEGER_PATTERN = re.compile("-?(?:0|[1-9][0-9]{0,18})")

# Extended JSON type wrapper keys, which encode numbers, dates, IDs and binary data as strings.
_TYPE_KEYS = "numberInt numberLong numberDouble numberDecimal date timestamp oid uuid binary type"
_TYPE_WRAPPER = re.compile(rf"/\$(?:{'|'.join(_TYPE_KEYS.split())})(?:/|$)")
_NUMBER_LONG_WRAPPER = re.compile(r"\.\$numberLong$")


class _RawNumber(str):
    """A JSON number stored as its original text."""


class AllPaths:
    """A container that matches every (collection, path) pair."""

    def __contains__(self, _: object) -> bool:
        return True


class _Node(NamedTuple):
    place: Place
    value: Any
    is_key: bool = False


def leaf_counts(body: Column | str) -> Column:
    """Count a document's leaves by ``path`` and ``json_type``; null if it is not a JSON object."""
    fields = [
        ("path", pa.string()),
        ("json_type", pa.string()),
        ("n_values", pa.int64()),
    ]
    return _make_document_udf(lambda _, document: _count_leaves(document), fields)(
        F.lit(""), body
    )


def integer_leaves(body: Column | str) -> Column:
    """Extract the ``path`` and ``number`` of each leaf that is a 64-bit integer literal."""

    def extract_integers(_: str, document: dict) -> list[tuple]:
        numeric_leaves = (
            leaf
            for leaf in _iter_leaves(document)
            if isinstance(leaf.value, _RawNumber)
        )
        return [
            (leaf.place.path, int(leaf.value))
            for leaf in numeric_leaves
            if is_bigint(leaf.value)
        ]

    return _make_document_udf(
        extract_integers, [("path", pa.string()), ("number", pa.int64())]
    )(F.lit(""), body)


def field_names(
    collection: Column | str,
    body: Column | str,
    data_key_paths: Container[tuple[str, str]],
) -> Column:
    """Extract each object ``key`` with its wildcard ``path``, excluding ``data_key_paths``."""

    def extract_keys(collection_name: str, document: dict) -> list[tuple]:
        entries, stack = {}, [(Place(), document)]
        while stack:
            location, value = stack.pop()
            if isinstance(value, list):
                stack += (
                    (location.element(0), child)
                    for child in value
                    if isinstance(child, dict | list)
                )
                continue
            has_data_keys = (
                collection_name,
                path := location.any_field,
            ) in data_key_paths
            for raw_key, item in value.items():
                key = (
                    KEY_WILDCARD if has_data_keys else replace_lone_surrogates(raw_key)
                )
                entries[path, key] = None
                if isinstance(item, dict | list):
                    stack.append((location.field("", key), item))
        return [
            entry
            for entry in entries
            if (collection_name, entry[0]) not in data_key_paths
        ]

    return _make_document_udf(
        extract_keys, [("path", pa.string()), ("key", pa.string())]
    )(collection, body)


def split_document(
    collection: Column | str,
    body: Column | str,
    number_paths: Container[tuple[str, str]] = (),
    extended_json: bool = False,
    data_key_paths: Container[tuple[str, str]] = (),
) -> Column:
    """Split a document into one segment per string; null if it is not a JSON object.

    Each segment holds the preceding JSON text (``before``), the string's ``path``, ``last_key``,
    ``pointer`` and decoded ``value``, and its JSON ``literal`` if decoding was lossy.
    ``path_number`` is the index of its path among the document's sorted, distinct segment paths.
    The final segment holds only the document's trailing text.

    Args:
        number_paths: (collection, path) pairs whose 64-bit integers are also emitted as segments,
            with ``is_number`` set.
        extended_json: whether to treat strings in type wrappers, such as ``{"$numberLong": "5"}``,
            as the numbers, dates and IDs they encode.
        data_key_paths: (collection, path) pairs, with paths such as ``access.*``, for the entries
            of objects whose keys are data rather than field names. Each of these keys is also
            emitted as a segment, with ``is_key`` set.
    """

    def split_segments(collection_name: str, document: dict) -> list[tuple]:
        nodes = _walk(document, lambda path: (collection_name, path) in data_key_paths)
        return _split_at_values(
            nodes, lambda path: (collection_name, path) in number_paths, extended_json
        )

    string_fields = ("before", "path", "last_key", "pointer", "value", "literal")
    fields = [(name, pa.string()) for name in string_fields]
    fields += [
        ("is_number", pa.bool_()),
        ("is_key", pa.bool_()),
        ("path_number", pa.int32()),
    ]
    return _make_document_udf(split_segments, fields)(collection, body)


def to_json_string(value: Sql) -> Sql:
    """Encode a string as a JSON literal, preserving nulls."""
    return f"IF({value} IS NULL, NULL, btrim(to_json(array({value})), '[]'))"


def parse_value(text: str) -> Any:
    """Parse JSON, keeping numbers as their original text. Return None for invalid JSON."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        return json.loads(
            text,
            parse_int=_RawNumber,
            parse_float=_RawNumber,
            parse_constant=reject_constant,
        )
    except (ValueError, RecursionError):
        return None


def is_bigint(text: str) -> bool:
    """Check whether the text is a JSON integer in the signed 64-bit range."""
    return bool(_INTEGER_PATTERN.fullmatch(text)) and -(2**63) <= int(text) < 2**63


def replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with U+FFFD; JSON can escape them, but UTF-8 cannot encode them."""
    return (
        text
        if text.isascii()
        else _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", text)
    )


def _make_document_udf(
    convert: Callable[[str, dict], list[tuple]], fields: list[tuple]
) -> Callable:
    result_type = pa.list_(pa.struct(fields))

    def convert_batch(collections: pa.Array, bodies: pa.Array) -> pa.Array:
        records = zip(
            collections.to_pylist(), map(_parse_object, bodies.to_pylist()), strict=True
        )
        converted = [
            None if parsed is None else convert(name, parsed)
            for name, parsed in records
        ]
        return pa.array(converted, result_type)

    return F.arrow_udf(convert_batch, from_arrow_type(result_type))


def _parse_object(body: str | None) -> dict | None:
    parsed = parse_value(body or "")
    return parsed if isinstance(parsed, dict) else None


def _walk(
    document: dict, is_data_key_path: Callable[[str], bool]
) -> Iterator[str | _Node]:
    """Yield leaf nodes, data key nodes and the JSON text between them, in document order."""
    stack: list[str | _Node] = [_Node(Place(), document)]
    while stack:
        node = stack.pop()
        if isinstance(node, str) or not isinstance(node.value, dict | list):
            yield node
        else:
            stack.extend(reversed(list(_iter_children(node, is_data_key_path))))


def _iter_leaves(document: dict) -> Iterator[_Node]:
    return (
        node for node in _walk(document, lambda _: False) if not isinstance(node, str)
    )


def _iter_children(
    parent: _Node, is_data_key_path: Callable[[str], bool]
) -> Iterator[str | _Node]:
    location, container, _ = parent
    if isinstance(container, list):
        yield "["
        for i, item in enumerate(container):
            yield "," if i else ""
            yield _Node(location.element(i), item)
        yield "]"
        return
    yield "{"
    has_data_keys = is_data_key_path(location.any_field)
    for i, (raw_key, item) in enumerate(container.items()):
        key = replace_lone_surrogates(raw_key)
        comma = "," if i else ""
        child_location = location.field(key, KEY_WILDCARD if has_data_keys else key)
        if has_data_keys:
            yield from (comma, _Node(child_location.own_key(), raw_key, True), ":")
        else:
            yield f"{comma}{_quote(raw_key)}:"
        yield _Node(child_location, item)
    yield "}"


def _json_type(value: Any) -> str:
    if isinstance(value, str):
        return "number" if isinstance(value, _RawNumber) else "string"
    return "null" if value is None else "boolean"


def _count_leaves(document: dict) -> list[tuple]:
    counts = Counter(
        (leaf.place.path, _json_type(leaf.value)) for leaf in _iter_leaves(document)
    )
    return [(*key, n_values) for key, n_values in counts.items()]


def _split_at_values(
    nodes: Iterator[str | _Node],
    is_number_path: Callable[[str], bool],
    extended_json: bool,
) -> list[tuple]:
    segments, text_buffer = [], []
    for node in nodes:
        if isinstance(node, str):
            text_buffer.append(node)
            continue
        (path, last_key, pointer, _), value, is_key = node
        json_type = _json_type(value)
        may_be_wrapped = extended_json and json_type == "string" and not is_key
        is_wrapped = may_be_wrapped and bool(_TYPE_WRAPPER.search(pointer))
        if is_wrapped:
            path = _NUMBER_LONG_WRAPPER.sub("", path)

        if json_type == "string" and not is_wrapped:
            decoded = replace_lone_surrogates(value)
            literal = None if decoded == value else _quote(value)
            before = "".join(text_buffer)
            segments.append(
                (before, path, last_key, pointer, decoded, literal, False, is_key)
            )
            text_buffer = []
        elif isinstance(value, str) and is_number_path(path) and is_bigint(value):
            quote = '"' * is_wrapped
            before = "".join(text_buffer) + quote
            segments.append(
                (before, path, last_key, pointer, str(value), None, True, False)
            )
            text_buffer = [quote]
        else:
            text_buffer.append(value if json_type == "number" else json.dumps(value))
    path_numbers = {
        path: index
        for index, path in enumerate(sorted({segment[1] for segment in segments}))
    }
    return [
        *((*segment, path_numbers[segment[1]]) for segment in segments),
        ("".join(text_buffer), *[None] * 8),
    ]


def _quote(text: str) -> str:
    if replace_lone_surrogates(text) == text:
        return json.encoder.encode_basestring(text)
    return json.encoder.encode_basestring_ascii(text)
