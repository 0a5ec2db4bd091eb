"""Session set-up and shared folders."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

UTC = "UTC"

# Settings every job relies on: UTC calendar, adaptive execution with skew
# handling, Arrow for the few Python stages.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": UTC,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "stratus",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Build (or get) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All calendar fields are defined in UTC; pin the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from ``spark.checkpoint.dir``.

    Jobs write their outputs, quarantine tables and streaming progress below
    it, so every executor can reach them and they survive executor loss. Where
    it is unset they use the warehouse folder, unless that is a local folder of
    each machine of a cluster.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
        if not re.match(r"local(\[|$)", spark.sparkContext.master) and re.match("file:|/", qualified(spark, path)):
            raise ValueError("Set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return path.rstrip("/")


def qualified(spark: SparkSession, path: str) -> str:
    """The full path with its file system, the same from any working folder when it was absolute."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def source_tag(spark: SparkSession, source: str) -> str:
    """A short name for one input folder."""
    return hashlib.sha1(qualified(spark, source).encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input folder."""
    return f"{shared_dir(spark)}/stratus/{job}/{source_tag(spark, source)}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Set ``spark.checkpoint.dir`` to ``fallback`` only when it is unset."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback
