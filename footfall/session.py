"""SparkSession setup for the CLI. Library functions work with any session they are given."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STREAMING = "org.apache.spark.sql.execution.streaming"

# Applied only when not already set by the cluster or `spark-submit`.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
LOCAL_MODE_DEFAULTS = {
    "spark.sql.shuffle.partitions": "8",
    # On a local file system, the default manager spawns several processes per file rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
# Streaming state per host or URL outgrows the heap, so use RocksDB and checkpoint only the changes.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with log analysis defaults and optional config `overrides`.

    The Spark UI is disabled unless enabled in `overrides`.
    """
    options = {"spark.ui.enabled": "false", **(overrides or {})}
    spark = SparkSession.builder.appName("footfall").config(map=options).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    mode_defaults = LOCAL_MODE_DEFAULTS if is_local_mode(spark) else {}
    for key, value in (SQL_DEFAULTS | mode_defaults).items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
