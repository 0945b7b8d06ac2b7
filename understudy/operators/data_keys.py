"""Detect objects in schemaless documents whose keys are data rather than field names.

A schema has few field names regardless of the number of documents. If the objects at one path have
high key cardinality, those keys are therefore data, such as addresses, numbers, names or IDs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understudy.functions.places import KEY_WILDCARD

MAX_FIELD_NAMES = 50

# The result is schema metadata that is serialized with every task, so its size is capped.
_MAX_KEYED_OBJECTS = 10_000

# (table or collection, entry path) pairs, such as ("orders", "access.*").
KeyedObjects = frozenset[tuple[str, str]]


def find_keyed_objects(
    get_field_names: Callable[[KeyedObjects], DataFrame], max_field_names: int | None
) -> KeyedObjects:
    """Find the object paths that have more than ``max_field_names`` distinct keys.

    Collapsing an object's keys to a wildcard merges its child paths, which may reveal more keyed
    objects. Paths are resolved top-down, with one pass per level of keyed objects and a final pass.

    Args:
        get_field_names: takes the keyed objects found so far and returns ``table_name``, ``path``
            and ``key`` for the entries of all other objects. ``path`` is the collapsed path.
        max_field_names: the key cardinality threshold. If None, the result is empty.
    """
    keyed_objects: KeyedObjects = frozenset()
    while max_field_names is not None:
        key_counts = (
            get_field_names(keyed_objects)
            .distinct()
            .groupBy("table_name", "path")
            .count()
        )
        candidates = key_counts.filter(F.col("count") > max_field_names).drop("count")
        rows = candidates.orderBy(F.length("path"), *candidates.columns).take(
            _MAX_KEYED_OBJECTS
        )
        if not rows:
            break
        keyed_objects |= _outermost_paths(set(map(tuple, rows)))
        if len(keyed_objects) > _MAX_KEYED_OBJECTS:
            raise ValueError(
                f"over {_MAX_KEYED_OBJECTS} paths have data keys; allow more names"
            )
    return keyed_objects


def _outermost_paths(paths: set[tuple[str, str]]) -> set[tuple[str, str]]:
    return {
        (table, path)
        for table, path in paths
        if not any(
            (table, path[:end] + KEY_WILDCARD) in paths for end in range(len(path) - 1)
        )
    }
