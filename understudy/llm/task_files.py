"""Files on shared storage, opened from inside a task."""

import re

import pyarrow as pa
from pyarrow.fs import FileSystem


def locate(uri: str) -> tuple[FileSystem, str]:
    """The file system that a Hadoop URI names, and the path on it."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading."""
    system, path = locate(uri)
    return system.open_input_file(path)
