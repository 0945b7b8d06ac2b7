"""Create Spark sessions with the configuration that the jobs rely on."""

import logging

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A run overflows the default codegen cache of 100 classes, so many would be compiled twice.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording a call site for each column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_FALLBACK_CONF = {
    # Deduplication state holds one ID per change, so keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A task writes rows and notes to separate partitions; concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}
_SKEW_CONF_KEYS = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")

_REDACTION_CONF_KEY = "spark.sql.redaction.string.regex"
_KEY_LITERAL_PATTERN = "[0-9A-F]{128,}"


def build_session(app_name: str = "understudy", **overrides: str) -> SparkSession:
    """Get or create a session; Spark properties in ``overrides`` take precedence over defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=_DEFAULT_CONF | overrides)
        .getOrCreate()
    )
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Configure a session for the jobs, preserving existing settings. Jobs call this themselves.

    Redacts secret keys in query plan output and defaults the state store to RocksDB.
    """
    for conf_key, value in _FALLBACK_CONF.items():
        if spark.conf.get(conf_key, None) is None:
            spark.conf.set(conf_key, value)
    redaction_regex = spark.conf.get(_REDACTION_CONF_KEY, None)
    if _KEY_LITERAL_PATTERN not in (redaction_regex or ""):
        spark.conf.set(
            _REDACTION_CONF_KEY,
            (
                f"{redaction_regex}|{_KEY_LITERAL_PATTERN}"
                if redaction_regex
                else _KEY_LITERAL_PATTERN
            ),
        )
        for conf_key in _SKEW_CONF_KEYS:
            if spark.conf.get(conf_key).lower() != "true":
                log.warning(
                    "%s is off, so a common name or text will be joined in one task",
                    conf_key,
                )
