"""Single-writer tables stored as one Parquet folder per run or batch.

Writes are atomic: each folder is staged under a hidden name and then renamed. Writing a batch that
already exists is a no-op, which makes job retries and micro-batch replays idempotent.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession

from understudy.sources.files import Files, ScratchFolder
from understudy.sources.workspace import get_compressed_writer


@contextmanager
def published(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``path`` on success."""
    staging = ScratchFolder(spark, dirname(path), "_pending")
    try:
        yield f"{staging.path}/content"
        staging.publish(f"{staging.path}/content", path)
    finally:
        staging.remove()


def write_if_absent(df: DataFrame, path: str) -> bool:
    """Write ``df`` atomically. Return False without writing if ``path`` already exists."""
    if Files(df.sparkSession).exists(path):
        return False
    with published(df.sparkSession, path) as staging_path:
        get_compressed_writer(df).parquet(staging_path)
    return True


class AppendOnlyTable:
    """An append-only table that stores each batch in a folder named after its label."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def labels(self) -> list[str]:
        """Return the sorted labels of all batches."""
        return Files(self.spark).names(self.path)

    def add(self, label: str, df: DataFrame) -> bool:
        """Append ``df`` atomically. Return False if a batch with this label already exists."""
        return write_if_absent(df, f"{self.path}/{label}")

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self.spark.read.parquet(self.path, recursiveFileLookup=True)


class VersionedTable:
    """A table that writes a full snapshot for each change and keeps old versions as backups."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def latest(self) -> int:
        """Return the latest version number (starting at 1), or 0 if there are no versions."""
        return max(map(int, Files(self.spark).names(self.path)), default=0)

    def add(self, df: DataFrame) -> None:
        """Commit ``df`` as a new version. A failed write leaves the table unchanged."""
        with published(self.spark, f"{self.path}/{self.latest() + 1}") as staging_path:
            get_compressed_writer(df).parquet(staging_path)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the latest by default."""
        return self.spark.read.parquet(f"{self.path}/{version or self.latest()}")
