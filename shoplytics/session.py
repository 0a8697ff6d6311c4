"""Session helpers: a tuned SparkSession and the shared folder jobs write to."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_PACKAGE_FOLDER = "shoplytics"


def build_session(app_name: str = "shoplytics", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a SparkSession with the settings these jobs assume.

    Adaptive execution re-plans joins and coalesces or splits shuffle
    partitions at run time; the session zone is UTC because every time in
    the data is UTC.  Each job also computes zone-independent epoch values,
    so results do not depend on this setting.  Streaming state lives in
    RocksDB, which keeps large state off the JVM heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Tables, stream checkpoints and stores written by the jobs live below
    it, so every executor sees them and they survive executor loss.  Only
    a local-mode session without the setting gets a fresh temporary
    folder of its own; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="shoplytics-")
    sc.setCheckpointDir(folder)
    return folder


def table_dir(spark: SparkSession, name: str) -> str:
    """The lasting folder of a result table, the same for every application that shares storage."""
    return "/".join([shared_dir(spark), _PACKAGE_FOLDER, "tables", name])


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared folder that belongs to this application run."""
    app = spark.sparkContext.applicationId
    return "/".join([shared_dir(spark), _PACKAGE_FOLDER, app, *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below this run's folder."""
    return run_dir(spark, *parts, uuid.uuid4().hex)

