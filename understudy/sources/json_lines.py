"""Read document store exports in JSON Lines format."""

from pyspark.sql import DataFrame, SparkSession

_EXPORT_FILE_GLOB = "*.{json,jsonl,ndjson}*"
_FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B'))"


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``<collection>.json`` files as ``line_id``, ``collection_name`` and ``body``.

    Files may be compressed, and a collection may span several, as in ``orders.json.2.gz``.
    Line IDs are determined by the file splits, so they are stable across task retries.
    """
    return spark.read.text(folder, pathGlobFilter=_EXPORT_FILE_GLOB).selectExpr(
        "monotonically_increasing_id() AS line_id",
        rf"regexp_replace({_FILE_NAME_EXPR}, r'\.(nd)?json.*', '') AS collection_name",
        "value AS body",
    )
