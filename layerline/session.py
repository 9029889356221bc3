"""Session settings shared by every job."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

SCAN_SETTING, SCAN_MB = "spark.sql.files.maxPartitionBytes", 32
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on.

    Timestamps in the data carry no zone, and ``ingested_at`` / ``processed_at`` are
    wall-clock stamps, so the session zone is fixed to UTC. AQE re-plans shuffles at
    runtime (coalescing small partitions, splitting skewed ones).

    Dropping repeated lines keeps the distinct lines of a scan task in memory, where they
    take some 16 times their size in Parquet. So tasks read at most ``SCAN_MB`` each.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    in_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    spark.conf.set(SCAN_SETTING, str(min(in_bytes(spark.conf.get(SCAN_SETTING)), SCAN_MB << 20)))
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder shared by the cluster for checkpoints and intermediate tables.

    The folder the session names in ``spark.checkpoint.dir`` (or the one passed to
    ``setCheckpointDir``); tables kept there outlive the session, so a restarted job
    finds what an earlier run wrote. Only when no folder is set - a local session -
    a fresh one is made and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not (sc.master == "local" or sc.master.startswith("local[")):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    made = tempfile.mkdtemp(prefix="layerline-")
    sc.setCheckpointDir(made)
    return made


def lake_root(spark: SparkSession, name: str = "lake") -> str:
    """A folder under the shared root for layer tables written by jobs."""
    root = shared_root(spark)
    path = os.path.join(root, name) if "://" not in root else root.rstrip("/") + "/" + name
    return path


def materialize(df):
    """Cut the lineage of a small intermediate table that several branches reuse.

    A reliable checkpoint in the shared folder: the table is computed once, survives
    the loss of an executor, and later plans read it instead of recomputing. The shuffle
    files that led to it are removed at once, not at some later garbage collection.
    """
    spark = df.sparkSession
    shared_root(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # A new DataFrame, as one keeps the setting it was made under.
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
