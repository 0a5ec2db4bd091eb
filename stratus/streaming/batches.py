"""Exactly-once micro-batch outputs without deleting anything.

Each attempt at a micro-batch writes a new folder
``<folder>/batch_id=<id>/attempt=<uuid>``; Spark marks a finished write with
``_SUCCESS``. A batch replayed after a restart carries the same id and input
rows: when an attempt of it is already committed the replay writes nothing,
and a partial folder left by a failed attempt is simply ignored by readers,
which take exactly one committed attempt per batch id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def committed_attempts(spark: SparkSession, folder: str) -> list[str]:
    """One committed attempt folder per batch id (the first in name order)."""
    if not path_exists(spark, folder):
        return []
    pattern, fs = _fs(spark, f"{folder}/batch_id=*/attempt=*/_SUCCESS")
    statuses = fs.globStatus(pattern) or []
    chosen: dict[str, str] = {}
    for st in statuses:
        attempt = st.getPath().getParent()
        batch = attempt.getParent().getName()
        path = attempt.toString()
        if batch not in chosen or path < chosen[batch]:
            chosen[batch] = path
    return sorted(chosen.values())


def write_batch_once(df: DataFrame, folder: str, batch_id: int) -> None:
    """Commit one micro-batch's rows to a new attempt folder, unless already committed."""
    spark = df.sparkSession
    batch_dir = f"{folder}/batch_id={batch_id}"
    pattern, fs = _fs(spark, f"{batch_dir}/attempt=*/_SUCCESS")
    if path_exists(spark, batch_dir) and (fs.globStatus(pattern) or []):
        return
    df.write.mode("errorifexists").parquet(f"{batch_dir}/attempt={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All committed batches of a folder (empty with ``schema`` when none exist yet)."""
    paths = committed_attempts(spark, folder)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(*paths)
