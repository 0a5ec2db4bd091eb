"""Intermediate results, stored where every executor can read them again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stratus.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path in the cluster's shared storage."""
    return f"{shared_dir(spark)}/stratus/interim/{name}-{uuid.uuid4().hex}"


def store(frame: DataFrame, name: str) -> DataFrame:
    """Write a result once and read it back.

    Later steps then start from files instead of recomputing the plan, also
    after executors are lost.
    """
    spark = frame.sparkSession
    path = new_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files or folders that a pattern matches, in order of their names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])
