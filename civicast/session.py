"""Session helpers: a tuned local session for tests and scripts, and the
shared storage locations that jobs write to."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day boundaries, adaptive execution with
# skew-join splitting and partition coalescing, Arrow for pandas batches.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

WAREHOUSE_CONF = "civicast.warehouse.dir"


def build_session(master: str = "local[*]", app_name: str = "civicast",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster, pass `master=None` and size `shuffle_partitions` to the data
    (roughly input bytes / 128 MB for the event aggregations)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads `spark.checkpoint.dir` from the session. When it is unset, a
    local session gets a fresh private folder; on a cluster that is an error."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster can reach")
    import tempfile
    local = tempfile.mkdtemp(prefix="civicast-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for tables, models and logs that jobs write.

    `civicast.warehouse.dir` when set, else a `civicast-warehouse` folder
    inside the checkpoint folder, so every executor sees the same files."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return os.path.join(checkpoint_dir(spark), "civicast-warehouse")
