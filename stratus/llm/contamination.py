"""Benchmark items inside training documents, by MinHash containment search.

Similarity search compares sets of like size, so a test item of forty words
would vanish inside a document of ten thousand. Containment asks only how much
of the item is there. Items are parted by size, and each size class gets the
signature length that it needs: an item of n shingles of which a share c must be
found can miss at most n - ceil(c n) of them, so of its n - ceil(c n) + 1
smallest hashes at least one is in every document that holds it. No match is
lost, and documents are probed with a small table. Candidates are then verified
by counting all the item's shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus.llm.text import run_hashes, text_or_empty
from stratus.sources.stored import store
from stratus.sources.tables import read_table

WORDS = 5
CONTAINMENT = 75


def _words(text: Column) -> Column:
    """Lower-case words: runs of letters and digits."""
    return F.filter(F.split(F.lower(text_or_empty(text)), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(frame: DataFrame) -> DataFrame:
    """Hashes of five-word runs of ``text``; shorter texts count as one run."""
    return run_hashes(frame.select("id", _words(F.col("text")).alias("words")),
                      "words", WORDS, "at", "shingle", whole_when_short=True).select("id", "shingle")


def _size_class(size: Column) -> Column:
    """Sizes from one power of two up to the next share a class."""
    return F.floor(F.log2(size)).cast("int")


def item_signatures(items: DataFrame, containment: int = CONTAINMENT) -> DataFrame:
    """Every item shingle with its rank by hash and whether the signature has it.

    Columns: ``item``, ``shingle``, ``size`` (of the item), ``size_class`` and
    ``signed``. The signature is as long as the largest size of the class needs.
    """
    shingles = _shingles(items).distinct()
    sizes = shingles.groupBy("id").agg(F.count(F.lit(1)).alias("size"))
    largest = F.expr("shiftleft(2, size_class) - 1")
    length = largest - F.ceil(largest * containment / 100) + 1
    by_hash = Window.partitionBy("id").orderBy("shingle")
    return (shingles.join(sizes, "id").withColumn("size_class", _size_class(F.col("size")))
            .select(F.col("id").alias("item"), "shingle", "size", "size_class",
                    (F.row_number().over(by_hash) <= length).alias("signed")))


def find_contamination(docs: DataFrame, items: DataFrame, containment: int = CONTAINMENT,
                       id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per document and item that it contains.

    Columns: the document's id, the item's id, ``n_found`` and ``n_shingles`` of the
    item, and their ratio ``containment``, at least ``containment`` per cent. Null or
    empty texts match nothing. An item of fewer than five words is found only in
    a document that consists of these words. Repeated items or documents are
    reported once; rows without an id are left out. No rows give no rows.
    """
    texts = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signatures = store(item_signatures(items.where(F.col(item_column).isNotNull()).select(
        F.col(item_column).alias("id"), F.col(item_text_column).alias("text")), containment), "signatures")
    candidates = store(_shingles(texts).join(signatures.where("signed").select("item", "shingle"), "shingle")
                       .select("id", "item").distinct(), "candidates")
    suspects = texts.join(candidates.select("id").distinct(), "id", "left_semi")
    found = (_shingles(suspects).join(signatures, "shingle").select("id", "item", "size", "shingle").distinct()
             .groupBy("id", "item", "size").agg(F.count(F.lit(1)).alias("n_found")))
    return (found.join(candidates, ["id", "item"], "left_semi")
            .where(F.col("n_found") * 100 >= F.col("size") * containment)
            .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "n_found",
                    F.col("size").alias("n_shingles"), (F.col("n_found") / F.col("size")).alias("containment")))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    found = find_contamination(docs, items, id_column=id_column).select(id_column).distinct()
    return docs.join(found, id_column, "left_anti").select(*docs.columns)


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in any document."""
    return find_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
