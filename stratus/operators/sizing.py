"""Spreading small inputs over tasks, and distributed global ranking."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from stratus.sources.stored import store

# A task can sort this many rows in memory, also wide ones.
ROWS_PER_TASK = 500_000


def parallelism(spark) -> int:
    """The session's shuffle parallelism (``spark.sql.shuffle.partitions``)."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str, rows: int = 0) -> DataFrame:
    """Hash-partition an input by ``keys`` before a large fan-out or a Python stage.

    Adaptive execution merges the shuffle output of a small table into very
    few partitions, so an explode or per-group Python stage fed by it would
    run in one task. An explicit partition count is kept as given, and the
    key partitioning also serves later joins and groupings on those keys.
    ``rows`` tells how many rows the following steps work on, where they can be
    many: the number of tasks then grows with them, so that their sorts stay in memory.
    """
    return df.repartition(max(parallelism(df.sparkSession), math.ceil(rows / ROWS_PER_TASK)), *keys)


def growing(df: DataFrame) -> DataFrame:
    """Mark a side of a join whose rows grow with the requests or series, so that it is never broadcast.

    Spark judges a side by the size of the files behind it. Compressed files, and
    rows that an explode multiplies, are many times larger in the memory of the
    driver, which has to hold whatever is broadcast.
    """
    return df.hint("merge")


def spread_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Like :func:`spread`, but only when the input has fewer partitions than the parallelism.

    A scan of many files is already parallel; repartitioning it would add a
    full shuffle of its bytes for nothing.
    """
    n = parallelism(df.sparkSession)
    return df.repartition(n, *keys) if df.rdd.getNumPartitions() < n else df


def global_dense_rank(df: DataFrame, names: list[str], ties: list[str], rank_col: str = "rank") -> DataFrame:
    """Dense rank over the whole frame (ascending, nulls last) without a single-task window.

    The rows are sorted across the cluster by ``names`` and then ``ties``, which
    spread rows of equal rank over tasks, and stored in that order. Each
    partition ranks its own rows; its offset is the number of ranks in the
    partitions before it, where a rank that runs on over a boundary counts once.
    """
    rank_of = F.struct(*names)
    ordered = store(df.orderBy(*[F.col(n).asc_nulls_last() for n in [*names, *ties]])
                    .withColumn("_id", F.monotonically_increasing_id()), "ranked")
    within = Window.partitionBy("_part").orderBy("_id")
    new = ~rank_of.eqNullSafe(F.lag(rank_of).over(within)) | (F.row_number().over(within) == 1)
    ranked = (ordered.withColumn("_part", F.shiftright("_id", 33)).withColumn("_new", new.cast("long"))
              .withColumn("_own", F.sum("_new").over(within.rowsBetween(Window.unboundedPreceding, 0))))
    parts = ranked.groupBy("_part").agg(
        F.max("_own").alias("_ranks"), F.min_by(rank_of, "_id").alias("_first"), F.max_by(rank_of, "_id").alias("_last"))
    order = Window.orderBy("_part")  # one row per partition
    runs_on = F.coalesce(F.col("_first").eqNullSafe(F.lag("_last").over(order))
                         & (F.row_number().over(order) > 1), F.lit(False)).cast("long")
    offsets = parts.withColumn("_runs_on", runs_on).select("_part", (
        F.sum(F.col("_ranks") - F.col("_runs_on")).over(order) - F.col("_ranks")).alias("_before"))
    return (ranked.join(F.broadcast(offsets), "_part")
            .select(*df.columns, (F.col("_before") + F.col("_own")).cast("int").alias(rank_col)))
