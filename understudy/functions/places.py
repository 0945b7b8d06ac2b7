"""Locations of values in a schemaless document.

A path joins keys with dots and uses ``[]`` for array elements. In an object with dynamic keys, such
as an access list keyed by email address, every key becomes ``*``. So ``access.*.duty`` is a single
path covering all entries, and ``access.*{}`` refers to the keys themselves.
"""

import sys
from typing import NamedTuple

from pyspark import cloudpickle

# Pickle this module by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY_WILDCARD = "*"
KEYS_MARKER = "{}"


class Place(NamedTuple):
    """A value's location: its ``path``, the path's ``last_key`` and a JSON ``pointer`` (RFC 6901).

    ``joint`` is the separator used to append a key to the path. It is empty at the root.
    """

    path: str = ""
    last_key: str = ""
    pointer: str = ""
    joint: str = ""

    @property
    def any_field(self) -> str:
        """The wildcard path shared by all fields of this object, if it has dynamic keys."""
        return f"{self.path}{self.joint}{KEY_WILDCARD}"

    def field(self, key: str, name: str) -> "Place":
        """Return the location of the value under ``key``, which appears as ``name`` in paths."""
        escaped_key = key.replace("~", "~0").replace("/", "~1")
        return Place(
            f"{self.path}{self.joint}{name}", name, f"{self.pointer}/{escaped_key}", "."
        )

    def element(self, index: int) -> "Place":
        """Return the location of the array element at ``index``."""
        return Place(f"{self.path}[]", self.last_key, f"{self.pointer}/{index}", ".")

    def own_key(self) -> "Place":
        """Return the location of this value's dynamic key."""
        return self._replace(path=self.path + KEYS_MARKER)
