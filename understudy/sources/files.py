"""Manage folders and small state files on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Files:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers do not cover."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        """Check if a file or folder exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Check if ``path`` is a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.isDirectory(hadoop_path)

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, for use from any node."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, excluding those that Spark treats as hidden."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        entries = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents, if missing."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def publish(self, staging_path: str, target_path: str) -> None:
        """Commit a staged file or folder with a single rename; fail if the target exists."""
        fs, hadoop_path = self._locate(target_path)
        if fs.exists(hadoop_path):
            raise FileExistsError(target_path)
        fs.mkdirs(fs.makeQualified(hadoop_path).getParent())
        if not fs.rename(self._path_class(staging_path), hadoop_path):
            raise OSError(f"could not rename {staging_path} to {target_path}")

    def write_json(self, path: str, content: Any) -> None:
        """Create a small JSON file."""
        self.write_text(path, json.dumps(content, indent=2))

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file atomically."""
        folder, _, name = path.rpartition("/")
        staging_path = f"{folder or '.'}/_{name}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_path, path)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        """Read and parse a small JSON file."""
        return json.loads(self.read_text(path))

    def pin(self, path: str, settings: dict[str, Any]) -> None:
        """Save ``settings`` on first use; on later calls, raise if they differ from those saved."""
        if not self.exists(path):
            self.write_json(path, settings)
            return
        stored = self.read_json(path)
        requested = json.loads(json.dumps(settings))
        changed_keys = sorted(
            key for key in requested if stored.get(key) != requested[key]
        )
        if changed_keys:
            raise ValueError(
                f"cannot continue with another {', '.join(changed_keys)}; see {path}"
            )

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path


class ScratchFolder(Files):
    """A new, uniquely named folder under ``parent``. Only these folders support deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark)
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(self.path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = self._locate(self.path)
        fs.delete(hadoop_path, True)
