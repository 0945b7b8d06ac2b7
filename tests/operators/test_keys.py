import random
from itertools import combinations

import pytest

from tests.support.samples import assert_same_rows
from tests.support.stated_rules import DATABASE_TABLES
from understudy.queries.discovery import discover_table_keys


def brute_force_keys(column_names, rows):
    """Find the minimal candidate keys by checking every combination of columns."""
    keys = []
    for size in range(1, len(column_names) + 1):
        for candidate in combinations(range(len(column_names)), size):
            is_unique = len({tuple(row[i] for i in candidate) for row in rows}) == len(
                set(rows)
            )
            if is_unique and not any(set(key) < set(candidate) for key in keys):
                keys.append(candidate)
    return [
        (
            tuple(column_names[i] for i in key),
            sum(any(row[i] is None for i in key) for row in rows),
            len(rows) == len(set(rows)),
        )
        for key in keys
    ]


def test_discover_table_keys_matches_brute_force(spark, folder, model):
    expected = [
        (table, ",".join(columns), len(columns), *rest)
        for table in DATABASE_TABLES
        for columns, *rest in brute_force_keys(
            model.schema(table).names,
            [tuple(row.values()) for row in model.rows(table)],
        )
    ]
    assert not any(row[-1] for row in expected if row[0] == "legacy_records")
    assert_same_rows(discover_table_keys(spark, folder), expected)
