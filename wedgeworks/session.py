"""Session helpers: the shared scratch location and the settings the plans assume."""

from __future__ import annotations

import uuid

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Settings the plans are designed for. Adaptive execution re-plans joins from measured
# sizes and splits skewed partitions; partitions should be sized so one task's share of
# a shuffle fits executor memory at the target scale.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def start_session(name: str, checkpoint_dir: str | None = None) -> SparkSession:
    """The session of a command-line run: the recommended settings, and a shared folder.

    Settings given on the command line of ``spark-submit`` win, and so does a session that is
    running already. ``checkpoint_dir`` serves where ``spark.checkpoint.dir`` is unset.
    """
    running = SparkSession.getActiveSession()
    builder = SparkSession.builder.appName(name)
    if running is None:
        given = SparkConf()
        builder = builder.config(map={k: v for k, v in RECOMMENDED_CONF.items() if not given.contains(k)})
    spark = running or builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data: ``spark.checkpoint.dir``.

    Falls back to the directory set with ``SparkContext.setCheckpointDir``. Fails when
    neither is set: a machine-local temporary folder is not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location below the shared folder for one run's intermediate data."""
    return f"{shared_dir(spark)}/wedgeworks/{name}-{uuid.uuid4().hex}"
