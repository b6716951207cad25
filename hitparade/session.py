"""Session construction and the shared work folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def build_session(app_name: str = "hitparade", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, UI off, checkpoints cleaned."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.ui.enabled": "false",
        # Numbering and graph rounds checkpoint to the shared folder; let Spark delete
        # those files once the checkpointed data is no longer referenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables, quarantine tables and streaming state below
    it, so it must be reachable from every executor (HDFS, S3, a shared mount).
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context_dir = spark.sparkContext.getCheckpointDir()
    if context_dir:
        return os.path.dirname(context_dir.rstrip("/"))
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def work_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([work_root(spark), "hitparade", *parts])
