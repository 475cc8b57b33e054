"""Spark session settings and the shared folder where jobs write snapshots.

Jobs never update a table in place: each writes a new snapshot folder under
the cluster's shared checkpoint folder (`spark.checkpoint.dir`).  Writing a
result and reading it back also cuts a long lineage, so a lost executor
recomputes from the snapshot instead of from the raw inputs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpoint files of running totals are removed once their data is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app: str = "leadflow",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None,
                  **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for (UTC, adaptive execution).

    `driver_memory` only takes effect when this call starts the JVM (local runs).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a local master without the setting a private folder is created, as a
    test session would; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="leadflow-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def snapshot_path(spark: SparkSession, name: str) -> str:
    """A new, never reused folder for one written table."""
    return f"{checkpoint_root(spark)}/leadflow/{name}-{uuid.uuid4().hex}"

