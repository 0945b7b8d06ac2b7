"""Working directories on shared storage that all executors can reach and that survives their loss."""

import atexit
import re
import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from understudy.sources.files import ScratchFolder

# Snappy only compresses long repeated sequences, which are rare in text, hashes and pseudonyms.
_CODEC = "zstd"
_CODEC_SETTING = "spark.sql.parquet.compression.codec"


def get_compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that uses zstd, unless the session configures a Parquet codec."""
    codec = df.sparkSession.conf.get(_CODEC_SETTING, None) or _CODEC
    return df.write.option("compression", codec)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a local session gets a temporary one.

    That one may come to hold personal data, so it goes when the process ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="understudy-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def create_output_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder under the shared folder for output that is kept after the job ends."""
    return ScratchFolder(spark, get_shared_folder(spark), prefix).path


def store(df: DataFrame, path: str) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back to truncate lineage and avoid recomputing."""
    get_compressed_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Staging area for a job's intermediate tables, deleted on exit because they may hold PII."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = ScratchFolder(spark, get_shared_folder(spark), "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        """Return a unique path inside the scratch folder."""
        return f"{self._folder.path}/{uuid.uuid4().hex}"

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` until the job ends, and read it back in the job's own session."""
        get_compressed_writer(df).parquet(path := self.new_path())
        return self._spark.read.schema(df.schema).parquet(path)

    def stage_parts(
        self, df: DataFrame, partition_col: str, num_partitions: int
    ) -> list[DataFrame]:
        """Stage ``df`` and return one DataFrame per ``partition_col`` value, numbered from 0."""
        get_compressed_writer(df).partitionBy(partition_col).parquet(
            path := self.new_path()
        )
        folders = [f"{path}/{partition_col}={i}" for i in range(num_partitions)]
        for folder in folders:
            self._folder.make_folder(folder)
        schema = df.drop(partition_col).schema
        return [self._spark.read.schema(schema).parquet(folder) for folder in folders]

    def stage_measured(
        self, df: DataFrame, agg_expr: str = "count(*)"
    ) -> tuple[DataFrame, Any]:
        """Stage ``df`` and return it with the value of ``agg_expr``, observed during the write."""
        observation = Observation()
        staged_df = self.stage(
            df.observe(observation, F.expr(f"{agg_expr} AS measure"))
        )
        return staged_df, observation.get["measure"]
