"""Quality rules whose limits follow from the documents themselves.

A few counts describe each text. Their shares per word are summarised in quantile
sketches, one for each language and source, and a document goes when a share lies
far outside the range usual there. Sketches merge, so the same ones also describe a
whole language, which stands in for sources with few documents.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.text import text_or_empty
from stratus.sources.stored import store
from stratus.sources.tables import read_table

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PCT = 50
# A share is unusual this many spreads beyond the middle half of its group.
REACH = 3.0
# Groups with fewer documents take the limits of their language, then those of all.
MIN_GROUP = 100
# Size of the sketches: ranks are then right to about 0.3% of a group.
SKETCH_K = 1024

# Each share with the least spread that counts, so that uniform groups allow some variety.
# Only the word length is limited on both sides.
SHARES = {
    "word_length": ("word_chars", 0.5),
    "symbols": ("n_symbols", 0.05),
    "dup_lines": ("n_dup_lines", 0.02),
    "repeat_words": ("n_repeat_words", 0.1),
}


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _per_word(count: str) -> Column:
    return F.try_divide(count, "n_words")


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a run of three that occurs more than once."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    times = Counter(runs)
    covered = end = 0
    for start, run in enumerate(runs):
        if times[run] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def duplicate_lines(text: str) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def count_texts(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        words = text.encode("utf-8", "replace").split()  # at ASCII white space only
        rows.append((len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
                     duplicate_lines(text), repeated_words(words)))
    return pd.DataFrame(rows, columns=COUNTS)


def _limits(sketches: DataFrame, *keys: str) -> DataFrame:
    """Lowest and highest usual share in each group of ``keys``, one column ``limits`` of structs."""
    found = []
    for name, (_, least) in SHARES.items():
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(rank)) for rank in (0.25, 0.75))
        reach = REACH * F.greatest(high - low, F.lit(least))
        lowest = low - reach if name == "word_length" else F.lit(float("-inf"))
        found.append(F.struct(lowest.alias("lowest"), (high + reach).alias("highest")).alias(name))
    return sketches.where(F.kll_sketch_get_n_double("symbols") >= MIN_GROUP).select(*keys, F.struct(*found).alias("limits"))


def _merge(sketches: DataFrame, *keys: str) -> DataFrame:
    return sketches.groupBy(*keys).agg(*[F.kll_merge_agg_double(name, F.lit(SKETCH_K)).alias(name) for name in SHARES])


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  language_column: str = "lang", source_column: str = "source") -> DataFrame:
    """One row per document: its counts and whether it stays.

    Columns: the id, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and ``kept``. Texts under fifty
    words or with more than half of their words in repeated runs fail outright, and so
    do null and empty texts. The limits for the others come from all documents that
    didn't fail. A null language or source is a group of its own. Rows that repeat an id
    are judged one by one, no rows give no rows, other columns are ignored. Sketches
    round ranks at random, so a share right at a limit can fall on either side of it.
    """
    count_text = F.pandas_udf(count_texts, ", ".join(f"{name} long" for name in COUNTS))
    counts = store(docs.select(
        F.col(id_column).alias("id"), text_or_empty(F.col(language_column)).alias("language"),
        text_or_empty(F.col(source_column)).alias("source"), count_text(text_or_empty(F.col(text_column))).alias("counts"))
        .select("id", "language", "source", "counts.*"), "text-counts")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words"))
    counts = counts.withColumn("base_failed", failed)
    sketches = store(counts.where("NOT base_failed").groupBy("language", "source").agg(
        *[F.kll_sketch_agg_double(_per_word(count), F.lit(SKETCH_K)).alias(name) for name, (count, _) in SHARES.items()]),
        "share-sketches")
    languages = _merge(sketches, "language")
    everywhere = _limits(_merge(languages)).select(F.col("limits").alias("overall"))
    usual = (sketches.select("language", "source")
             .join(_limits(sketches, "language", "source"), ["language", "source"], "left")
             .join(_limits(languages, "language").withColumnRenamed("limits", "wider"), "language", "left")
             .select("language", "source", F.coalesce("limits", "wider", everywhere.scalar()).alias("limits")))
    unusual = reduce(or_, [(_per_word(count) < F.col(f"limits.{name}.lowest")) | (_per_word(count) > F.col(f"limits.{name}.highest"))
                           for name, (count, _) in SHARES.items()])
    return counts.join(usual, ["language", "source"], "left").select(
        F.col("id").alias(id_column), *COUNTS, "base_failed",
        (~F.col("base_failed") & ~F.coalesce(unusual, F.lit(False))).alias("kept"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality verdict on every document."""
    return judge_quality(read_table(spark, base_dir, "documents"))
