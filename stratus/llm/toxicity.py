"""Toxicity as a graded severity, by cumulative-link ordinal regression.

Grades are ordered, from 0 for clean texts on; there are as many as the labels have
values. One weight per text feature serves all grades, and ordered thresholds part
them, so the model says that more of the same makes a text more severe. The result is
the expected grade.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.sources.stored import store
from stratus.sources.tables import read_table

# Rows of labelled documents that the model is fitted on, about.
SAMPLE = 12_000
FEATURES = 1000
LEAST_DOCUMENTS = 5
LEAST_Z = 5.0
PREFIXES = (4, 5, 6, 7)
STEPS = 300
RIDGE = 1e-5
CACHED_WORDS = 500_000


def word_features(word: str) -> list[str]:
    """A word's features: itself, and its beginnings, which catch inflected forms."""
    return [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) >= n)]


def words(text: str | None) -> set[str]:
    return set(re.findall(r"\w+", (text or "").lower()))


class Model(NamedTuple):
    """Feature weights, and the score above which each next grade begins."""

    weights: dict[str, float]
    thresholds: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_ordinal(counts: np.ndarray, grades: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds that maximise the ordinal likelihood (Adam steps)."""
    n, width = counts.shape
    # Thresholds are the first one and the logarithms of the steps between them.
    values = np.concatenate([np.zeros(width), [1.0], np.zeros(levels - 2)])
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        gaps = np.exp(values[width + 1:])
        thresholds = values[width] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = counts @ values[:width]
        below = _sigmoid(np.append(thresholds, np.inf)[grades] - score)
        under = np.where(grades > 0, _sigmoid(np.concatenate([[-np.inf], thresholds])[grades] - score), 0.0)
        share = np.maximum(below - under, 1e-9)
        up, down = below * (1 - below) / share, under * (1 - under) / share
        by_threshold = np.array([down[grades == k + 1].sum() - up[grades == k].sum() for k in range(levels - 1)]) / n
        slope = np.concatenate([counts.T @ (up - down) / n + RIDGE * values[:width], [by_threshold.sum()],
                                [gaps[k] * by_threshold[k + 1:].sum() for k in range(levels - 2)]])
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        values -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return values[:width], values[width] + np.concatenate([[0.0], np.cumsum(np.exp(values[width + 1:]))])


def _emit_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(i, toxic, f) for i, toxic, text in zip(batch["id"], batch["toxic"], batch["text"])
                for f in {f for w in words(text) for f in word_features(w)}]
        yield pd.DataFrame(rows, columns=["id", "toxic", "feature"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on about ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic``: 0 for clean, and one or more rising values
    for toxic. Features are words and word beginnings that toxic documents hold far
    more often than others.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = sample / max(labels.count(), 1)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # about ``sample`` rows
    found = store(rows.select(F.col("doc_id").alias("id"), "toxic", "text").mapInPandas(
        _emit_features, "id long, toxic int, feature string"), "toxicity-features")
    documents = found.groupBy("id").agg(F.max("toxic").alias("toxic")).toPandas().set_index("id")["toxic"]
    n, toxic = len(documents), int((documents > 0).sum())
    if not 0 < toxic < n:
        return Model({}, np.array([np.inf]))
    expected = F.col("n") * toxic / n
    best = (found.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("toxic") > 0).alias("bad"))
            .where(F.col("bad") >= LEAST_DOCUMENTS)
            .withColumn("z", (F.col("bad") - expected) / F.sqrt(expected * (1 - toxic / n)))
            .where((F.col("z") >= LEAST_Z) & (F.col("bad") > F.col("n") / 2))
            .orderBy(F.desc("z"), "feature").limit(FEATURES))
    names = [r["feature"] for r in best.select("feature").collect()]
    if not names:
        return Model({}, np.array([np.inf]))
    hits = found.join(F.broadcast(best.select("feature")), "feature").select("id", "feature").toPandas()
    counts = np.zeros((n, len(names)), np.float32)
    counts[documents.index.get_indexer(hits["id"]), pd.Index(names).get_indexer(hits["feature"])] = 1
    values, grades = np.unique(documents.to_numpy(), return_inverse=True)
    weights, thresholds = fit_ordinal(counts, grades, len(values))
    return Model(dict(zip(names, weights)), thresholds)


def _scorer(model: Model) -> Callable:
    class Known(dict):
        """The model's features in each word, remembered while there is room."""

        def __missing__(self, word: str) -> tuple:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = value = tuple(f for f in word_features(word) if f in model.weights)
            return value

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Known()
        for batch in batches:
            scores = np.array([sum(model.weights[f] for f in {f for w in words(text) for f in known[w]})
                               for text in batch["text"]], dtype=float)
            above = _sigmoid(scores[:, None] - model.thresholds)
            yield pd.DataFrame({"id": batch["id"], "severity": above.sum(axis=1),
                                "grade": (above >= 0.5).sum(axis=1), "toxic": above[:, 0] >= 0.5})
    return score


def score_toxicity(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``severity`` (expected grade), ``grade`` and ``toxic``.

    Null and empty texts get the score of a text without features. Repeated rows
    are each returned; no rows give no rows; other columns are ignored.
    """
    kind = dict(docs.dtypes)[id_column]
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInPandas(
        _scorer(model), f"id {kind}, severity double, grade int, toxic boolean").withColumnRenamed("id", id_column)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The severity of every document, by a model fitted on the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    return score_toxicity(docs, fit_toxicity(docs, read_table(spark, base_dir, "labels")))
