"""Exact duplicates through an extendible hash index on shared files.

Texts are equal when they are identical after lower-casing A to Z. The index
holds one entry per distinct text. A directory of hash prefixes says which
bucket owns an entry: a bucket over its capacity splits, and the directory
doubles as often as that takes. Tasks own ranges of buckets and write them as
sorted files, so later look-ups read only the files of their key range.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus.llm.text import lower_ascii
from stratus.sources.stored import new_folder, store
from stratus.sources.tables import read_table

BUCKET_CAPACITY = 50_000
DOUBLINGS = 4


def _prefix(key: str, depth: int):
    """The leading ``depth`` bits of a 64-bit hash."""
    return F.shiftrightunsigned(F.col(key), 64 - depth)


def bucket_directory(keys: DataFrame, capacity: int = BUCKET_CAPACITY) -> tuple[DataFrame, int]:
    """The directory of an index over ``keys`` (column ``key``, a 64-bit hash).

    Returns one row per directory slot (``slot``, ``bucket``) and the global
    depth. The first depth would fit all entries if they fell evenly. Each
    doubling then splits the buckets that are still over capacity; the slots of
    the others go on sharing one bucket. Entries that no prefix can part stay
    together in an overfull bucket, as a chain.
    """
    entries = keys.count()
    first = max(1, math.ceil(math.log2(max(entries, 1) / capacity + 1)))
    depth = first + DOUBLINGS
    slots = keys.groupBy(_prefix("key", depth).alias("slot")).count()
    bucket = F.lit(None).cast("long")
    for local in range(depth, first - 1, -1):
        own = F.shiftrightunsigned("slot", depth - local)
        filled = F.sum("count").over(Window.partitionBy(own))
        # A bucket is named by its first slot, which also orders buckets by key.
        fits = (filled <= capacity) if local < depth else F.lit(True)
        bucket = F.when(fits, F.shiftleft(own, depth - local)).otherwise(bucket)
    return slots.select("slot", bucket.alias("bucket")), depth


def _in_buckets(rows: DataFrame, directory: DataFrame, depth: int) -> DataFrame:
    """Each row with the bucket that the directory names for its key."""
    return rows.withColumn("slot", _prefix("key", depth)).join(directory, "slot").drop("slot")


def build_index(texts: DataFrame, directory: DataFrame, depth: int) -> DataFrame:
    """Write the index of ``texts`` (``id``, ``key``, ``text``) and return its entries.

    One entry per distinct text: ``bucket``, ``key``, ``link`` (place in the chain
    of different texts that share a key), ``digest``, ``keep_id`` (largest id) and
    ``group_size``. A bucket groups its rows by key and text, which compares bytes, so a
    hash collision never merges texts; copies collapse before they are shuffled.
    """
    entries = (_in_buckets(texts, directory, depth).groupBy("bucket", "key", "text")
               .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
               .select("bucket", "key", F.sha2("text", 256).alias("digest"), "keep_id", "group_size"))
    chain = Window.partitionBy("bucket", "key").orderBy("digest")
    path = new_folder(texts.sparkSession, "exact-index")
    (store(entries, "entries").withColumn("link", F.row_number().over(chain))
     .repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key", "link")
     .write.parquet(path))
    return texts.sparkSession.read.parquet(path)


def find_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """One row per document: which copy of its text stays.

    Columns: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the
    lower-cased text). A null text counts as empty. Of equal texts the row with
    the largest id stays; of rows that repeat both id and text, one stays. Rows
    without an id lose against rows with one. No rows give no rows; other
    columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), lower_ascii(F.col(text_column)).alias("text")).select(
        "id", F.xxhash64("text").alias("key"), "text")
    rows = store(texts.select("id", "key", F.sha2("text", 256).alias("digest")).groupBy("id", "key", "digest").count(), "keys")
    directory, depth = bucket_directory(rows.select("key").distinct(), capacity)
    directory = store(directory, "directory")  # so that its size is known when rows look up their bucket
    copies = build_index(texts, directory, depth).where("group_size > 1").select(
        "bucket", "key", "digest", "keep_id", "group_size")
    return (_in_buckets(rows, directory, depth).join(copies, ["bucket", "key", "digest"], "left")
            .select("id", "digest", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"),
                    F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
                    .alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"))
            .select(F.col("id").alias(id_column), "keep_id", "group_size",
                    (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    found = find_exact_duplicates(docs, id_column, text_column)
    # Every row of an id and text is alike here, so both together name a row.
    kept = found.where("kept").select(
        F.coalesce(F.col(id_column), F.lit(-1)).alias("__id"), F.col("text_sha256").alias("__digest"))
    marked = docs.withColumns({
        "__id": F.coalesce(F.col(id_column), F.lit(-1)),
        "__digest": F.sha2(lower_ascii(F.col(text_column)), 256)})
    return (marked.join(kept, ["__id", "__digest"], "left_semi")
            .dropDuplicates(["__id", "__digest"]).select(*docs.columns))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return find_exact_duplicates(read_table(spark, base_dir, "documents"))
