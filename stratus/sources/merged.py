"""Tables that are updated in place: a merge rewrites only the parts that it touches.

Rows lie in parts named by ``part_of``. A merge reads the parts that its rows fall into,
writes their new content to a folder of its own and then a new list of all parts. The
list is small, has one row per part and is written last, so readers see the table
before or after a merge, never between. Replaced folders stay for a retention job.
One job at a time may merge into a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from stratus.sources.stored import matching_paths


def _parts(spark: SparkSession, folder: str) -> tuple[int, dict[str, str]]:
    """Number of merges so far, and the folder of each part."""
    lists = matching_paths(spark, f"{folder}/lists/*/_SUCCESS")
    if not lists:
        return 0, {}
    latest = lists[-1].removesuffix("/_SUCCESS")
    return (int(latest.rpartition("/")[2].split("-")[0]),
            {r["part"]: r["path"] for r in spark.read.parquet(latest).collect()})  # one row a part


def _read(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_merged(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The table's current rows; empty before the first merge."""
    return _read(spark, sorted(_parts(spark, folder)[1].values()), schema)


def merge_rows(rows: DataFrame, folder: str, keys: list[str], order: list[str], part_of: Column) -> None:
    """Merge ``rows`` into the table: per key, the row that is greatest by ``order`` stays.

    ``part_of`` follows from the keys. Merging the same rows again changes nothing.
    """
    spark = rows.sparkSession
    merges, parts = _parts(spark, folder)
    touched = [r[0] for r in rows.select(part_of.cast("string")).distinct().collect()]  # at most all parts
    if not touched:
        return
    old = _read(spark, [parts[p] for p in touched if p in parts], rows.schema)
    rest = [c for c in rows.columns if c not in {*keys, *order}]
    best = (old.unionByName(rows).groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("best"))
            .select(*keys, "best.*").select(*rows.columns).withColumn("part", part_of.cast("string")))
    data = f"{folder}/data/{uuid.uuid4().hex}"
    best.hint("rebalance", "part").write.partitionBy("part").parquet(data)
    parts |= {p: f"{data}/part={p}" for p in touched}
    (spark.createDataFrame(sorted(parts.items()), "part string, path string").coalesce(1)
     .write.parquet(f"{folder}/lists/{merges + 1:012d}-{uuid.uuid4().hex}"))
