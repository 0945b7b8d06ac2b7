"""Parse a cell's JSON text into VARIANT nodes and splice edits back into the original text.

Only modified keys, strings and numbers are re-serialized. This preserves whitespace, key order,
duplicate keys, escapes and number formatting, which a parse/serialize round trip would lose.
"""

import json
import re
import sys

from pyspark import cloudpickle

from understudy.functions.json_text import (
    replace_lone_surrogates,
    is_bigint,
    parse_value,
)
from understudy.functions.variant_encoding import ARRAY, OBJECT, STRING, Node

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches a string, a bracket or any other scalar. Assumes valid JSON.
_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[\[\]{}]|[^\s\[\]{},:"]++')


def is_document(text: str) -> bool:
    """Check whether the text is exactly one JSON object or array."""
    return isinstance(parse_value(text), dict | list)


class JsonText:
    """An editable view of JSON text that satisfies ``is_document``, with ``nodes`` in pre-order.

    Scalars other than strings and 64-bit integers are represented as null nodes.
    """

    def __init__(self, text: str):
        self.nodes: list[Node] = []
        self._text = text
        self._originals: list[tuple[re.Match, Node, str, str | int]] = []
        container_stack: list[Node] = []
        node = Node(None, content=b"\0")
        for token in _TOKEN_PATTERN.finditer(text):
            if token[0] in ("]", "}"):
                container_stack.pop()
            elif (
                node.key is None
                and container_stack
                and container_stack[-1].kind == OBJECT
            ):
                self._read(token, node, "key", _decode_string(token[0]))
            else:
                self._add(token, node, container_stack)
                node = Node(None, content=b"\0")

    def spliced(self) -> str:
        """Return the original text with all node edits applied."""
        parts, position = [], 0
        for token, node, attribute, original in self._originals:
            if (value := getattr(node, attribute)) != original:
                parts += self._text[position : token.start()], json.dumps(
                    value, ensure_ascii=False
                )
                position = token.end()
        return "".join([*parts, self._text[position:]])

    def _add(self, token: re.Match, node: Node, container_stack: list[Node]) -> None:
        self.nodes.append(node)
        if container_stack:
            container_stack[-1].children.append(node)
        if token[0] in ("[", "{"):
            node.kind = ARRAY if token[0] == "[" else OBJECT
            container_stack.append(node)
        elif token[0].startswith('"'):
            node.kind = STRING
            self._read(token, node, "content", _decode_string(token[0]))
        elif is_bigint(token[0]):
            self._read(token, node, "integer", int(token[0]))

    def _read(
        self, token: re.Match, node: Node, attribute: str, value: str | int
    ) -> None:
        setattr(node, attribute, value)
        self._originals.append((token, node, attribute, value))


def _decode_string(token: str) -> str:
    return replace_lone_surrogates(json.loads(token) if "\\" in token else token[1:-1])
