"""Session helpers: a tuned builder and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that matter for every job in this package: adaptive execution
# (coalescing, skew-join splitting), UTC session time, no UI server.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (seen post ids, running counts) lives in RocksDB on
    # local disk rather than on the JVM heap, so it can outgrow memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "sieve",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with this package's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Jobs that cut lineage or write intermediate
    tables put them here, never in a machine-local temporary folder. When
    the session names none, a folder under the session's warehouse
    directory (the cluster's table storage) is set and used.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        path = f"{warehouse}/_sieve_checkpoints"
        spark.sparkContext.setCheckpointDir(path)
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, path: str) -> str:
    """Set the checkpoint folder to ``path`` only when none is set yet."""
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(path)
        spark.conf.set("spark.checkpoint.dir", path)
    return checkpoint_dir(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/sieve-{name}-{uuid.uuid4().hex[:12]}"
