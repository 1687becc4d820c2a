"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "tripweather", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings every job here relies on.

    Adaptive execution coalesces small shuffles and splits skewed join
    partitions at run time; the session zone is UTC so that instants in
    the weather and request tables are read the same everywhere.  Trip
    times are wall-clock ``TIMESTAMP_NTZ`` values and never converted.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> None:
    """Apply the session settings the jobs need to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    checkpoint_dir(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach);
    only a local session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="tripweather-ckpt-")
    sc.setCheckpointDir(configured)
    return configured


_RUN_ID = uuid.uuid4().hex[:12]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for tables this process writes, under the checkpoint folder.

    Each process gets its own run folder, so nothing written by an earlier
    run is ever touched; callers that want a lasting store pass a path.
    """
    base = checkpoint_dir(spark).rstrip("/")
    return "/".join([base, f"tripweather-{_RUN_ID}", *parts])


def data_key(data_dir: str) -> str:
    """Short stable name for a data folder, used to keep stores apart."""
    return hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
