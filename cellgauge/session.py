"""Spark session settings.

Jobs that cut lineage write to the cluster's ``spark.checkpoint.dir``, which
must name storage that every executor and the Spark driver share.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# splitting, and no web UI.  The smaller minimum partition size lets adaptive
# execution keep several writers for a small load that fans out into many
# (date, radio) folders; large shuffles are sized by the advisory size as usual.
# Checkpoint files of data no longer referenced are removed by Spark, so
# long-running streams that checkpoint per micro-batch do not pile them up.
DEFAULT_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "cellgauge", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate results that the executors and the Spark driver share.

    It is ``spark.checkpoint.dir``.  A session on one machine that names none gets a new temporary
    folder; on a cluster, executors couldn't read one, so an error is raised.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def cut(data: DataFrame) -> DataFrame:
    """Compute ``data`` once and keep it in the shared folder, where it outlives lost executors."""
    shared_folder(data.sparkSession)
    return data.checkpoint()
