"""Session settings and the shared scratch area used by multi-step jobs.

Jobs that must cut lineage or stage a rewrite (upserts, stream sinks, exports)
write under the folder the cluster names in ``spark.checkpoint.dir``. Every
job run takes a fresh, uniquely named sub-folder there, so runs never clear or
reuse each other's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs assume: UTC wall-clock for every date and hour
# bucket, adaptive execution for runtime re-planning and skew handling.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Tasks sort and group their rows in memory, so a larger table is read and shuffled in more parts, not in larger ones.
SMALL_PARTS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def build_session(master: str | None = None, app_name: str = "marquee", **conf: str) -> SparkSession:
    """Create or get a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; all lakehouse times are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_small_parts(spark: SparkSession) -> None:
    """Bound the rows of a task, unless the session has part sizes of its own."""
    for name, value in SMALL_PARTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only
    a local-mode session without one gets a private temporary folder, so that
    tests and notebooks work; a cluster session without it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/marquee/{purpose}/{uuid.uuid4().hex}"


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder this process created in the current run."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
