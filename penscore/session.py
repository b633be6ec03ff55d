"""Session settings and the shared working folder of the scoring jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: zone-free timestamps, runtime re-planning with
# skew handling, partition-wise summary upserts and exactly-once file commits.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "penscore", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings (used by the command-line jobs)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


# Most bytes that one task reads: of shuffled partitions that are joined into one, and of
# files. Columns of ids and dates compress well: Spark's defaults of 64 and 128 MB take
# many times that memory when sorted or grouped.
TASK_INPUT = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.files.maxPartitionBytes": "32m",
}


def apply_job_conf(spark: SparkSession) -> None:
    """Settings that change write behaviour or bound a task's memory; applied by every job.

    Sizes that the session has set itself stay.
    """
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for key, size in TASK_INPUT.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session's settings."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return d.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the shared checkpoint folder for one run."""
    return f"{checkpoint_dir(spark)}/penscore/{purpose}/{uuid.uuid4().hex}"
