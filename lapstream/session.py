"""Session-level settings the jobs rely on: the shared work folder and sensible defaults."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings worth having on any session that runs these jobs. Adaptive execution re-plans joins at
# runtime from measured sizes (broadcasting a side only when its shuffle output is below
# autoBroadcastJoinThreshold, otherwise keeping the sort-merge join), splits skewed partitions
# and coalesces small ones toward the advisory size. Input splits and shuffle partitions of about
# 256 MB keep tasks well inside executor memory while holding the task count of a 100 TB scan
# near 400,000; set spark.sql.shuffle.partitions to roughly shuffled bytes / 256 MB and let
# adaptive execution merge what turns out smaller.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
}


def with_recommended_conf(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED_CONF` to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their work tables, stream checkpoints and DataFrame checkpoints there, so that a
    lost executor or a restarted driver finds them again. On a cluster the folder must be
    configured; only a local-mode session without one gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        # In local mode every task runs on this machine, so a local folder is shared by all.
        folder = tempfile.mkdtemp(prefix="lapstream-")
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/lapstream/{label}-{uuid.uuid4().hex[:12]}"
