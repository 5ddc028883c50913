"""Session helpers: a configured local session and the shared folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RESULTS_CONF = "vesselrisk.results.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "vesselrisk",
                  driver_memory: str = "16g") -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UTC clock, Arrow batches, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Left on, Spark 4.1 gave wrong results above a union: events merged from two tables got wrong zones.
        .config("spark.sql.unionOutputPartitioning", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    A session on this machine alone may do without the setting and gets a new local folder; on a
    cluster a folder of one machine would lose data, so there the setting is required.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and (not sc.master.startswith("local") or sc.master.startswith("local-cluster")):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="vesselrisk-"))
    return sc.getCheckpointDir()


def results_dir(spark: SparkSession) -> str:
    """Shared folder for result tables: the `vesselrisk.results.dir` setting, else under the checkpoint folder."""
    configured = spark.conf.get(RESULTS_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/vesselrisk-results"


def fresh_run_dir(spark: SparkSession, label: str) -> str:
    """A new, never-used folder for one run's tables under the shared results folder."""
    return f"{results_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a tables folder."""
    return os.path.join(base_dir, f"{name}.parquet")
