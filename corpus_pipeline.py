"""Prepares a training corpus: five stages, each writing what it keeps.

STAGES lists the stages in order. Each takes (spark, docs, sf_dir) and returns a
DataFrame; all but the last return the columns of documents. Null and empty texts have
no language and go in the first stage. A null language or source counts as a value of
its own, and no documents give no documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.llm.contamination import drop_contaminated
from stratus.llm.exact_duplicates import drop_exact_duplicates
from stratus.llm.language import drop_unidentified
from stratus.llm.mixing import mix_documents
from stratus.llm.near_duplicates import drop_near_duplicates
from stratus.sources.stored import store
from stratus.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told."""
    return drop_unidentified(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix domains, languages and sources to their target weights."""
    return mix_documents(docs)


STAGES = [
    ("language", identify_language),
    ("exact duplicates", remove_copies),
    ("near duplicates", remove_near_copies),
    ("contamination", remove_benchmark_leaks),
    ("mixture", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
