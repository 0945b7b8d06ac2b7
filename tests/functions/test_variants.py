"""Tests for converting documents between Arrow batches and nodes."""

import pyarrow as pa
import pytest

from understudy.functions import variants
from understudy.functions.json_splicing import JsonText


@pytest.mark.parametrize("start", range(6))
def test_columnar_batch_conversion_matches_row_values(start):
    entry = {
        "path": "é",
        "value": {"value": b"\0a\0", "metadata": b""},
        "is_json": True,
    }
    rows = [
        [entry],
        [],
        None,
        [None, entry, dict.fromkeys(entry)],
        [entry | {"is_json": False}],
    ]
    assert variants._to_python(pa.array(rows)[start:]) == rows[start:]


def test_json_parser_is_called_only_for_escaped_strings(monkeypatch):
    parsed_tokens = []
    with monkeypatch.context() as patch:
        patch.setattr("json.loads", lambda token: parsed_tokens.append(token) or "\n")
        nodes = JsonText(r'{"a": "é", "b": "\n"}').nodes
    assert [(node.key, node.content) for node in nodes[1:]] == [("a", "é"), ("b", "\n")]
    assert parsed_tokens == [r'"\n"']
