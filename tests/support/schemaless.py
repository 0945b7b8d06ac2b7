"""Pure-Python reference for schemaless documents: dynamic key detection and string processing."""

from collections import defaultdict
from typing import NamedTuple

from tests.support import brute_force as bf


class ExtractedString(NamedTuple):
    """A string value or dynamic key (a key that holds data). ``part`` is ``key`` or ``value``."""

    line_id: int
    pointer: str
    part: str
    path: str
    last_key: str
    value: str


def extract_strings(documents, max_field_names=None):
    """Extract strings and dynamic keys breadth-first from a collection's documents, keyed by ID."""
    level = [(line_id, "", None, "", body) for line_id, body in documents.items()]
    extracted = []
    while level:
        keys_by_path, next_level = defaultdict(set), []
        for _, _, path, _, node in level:
            keys_by_path[path] |= set(node) if isinstance(node, dict) else set()
        for line_id, pointer, path, last_key, node in level:
            if isinstance(node, str):
                extracted.append(
                    ExtractedString(line_id, pointer, "value", path, last_key, node)
                )
            for i, item in enumerate(node if isinstance(node, list) else ()):
                next_level.append(
                    (line_id, f"{pointer}/{i}", f"{path}[]", last_key, item)
                )
            for key, item in node.items() if isinstance(node, dict) else ():
                is_dynamic_key = (
                    max_field_names is not None
                    and len(keys_by_path[path]) > max_field_names
                )
                name = "*" if is_dynamic_key else key
                child_path = name if path is None else f"{path}.{name}"
                child_pointer = f"{pointer}/{key.replace('~', '~0').replace('/', '~1')}"
                next_level.append((line_id, child_pointer, child_path, name, item))
                extracted += [
                    ExtractedString(line_id, child_pointer, "key", child_path, "", key)
                ] * is_dynamic_key
        level = next_level
    return extracted


def treated(model, collections, names=()):
    """Classify and segment ``extract_strings`` output into ``(collection, entry, segments)``."""
    columns = defaultdict(list)
    for collection, strings in collections.items():
        for entry in strings:
            columns[collection, entry.path, entry.part].append(entry)
    plan = {
        column: (
            model.classify(
                min((e.last_key for e in entries), key=len), [e.value for e in entries]
            )[0],
            column[2] == "value" and any(len(e.value) > 50 for e in entries),
        )
        for column, entries in columns.items()
    }
    known_names = [
        e.value
        for key, entries in columns.items()
        if plan[key][0] == "name"
        for e in entries
    ]
    stages = bf.build_stages([*names, *known_names])
    return [
        (
            column[0],
            entry,
            bf.route_and_split_cell(entry.value, *plan[column], stages)[1],
        )
        for column, entries in columns.items()
        for entry in entries
    ]
