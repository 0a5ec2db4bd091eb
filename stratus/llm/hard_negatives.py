"""Hard negatives for training embeddings, found by the threshold algorithm.

An anchor's score with a row is their inner product. Rows lie in blocks, and a block
lists its rows once per dimension, ordered by that component. For an anchor, the
lists are read side by side, each from the end that its sign favours, and every row
met is scored in full. No unread row can score more than the anchor does with the
components last read, so reading stops once that sum is below the worst score
still wanted (Fagin, Lotem and Naor, 2001).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.operators.sizing import parallelism
from stratus.sources.stored import store

# Rows whose lists a task holds at once, and anchors it looks up in them.
BLOCK_ROWS = 32_768
BLOCK_ANCHORS = 8_192
FIRST_DEPTH = 32
# Scaled components are held within this size, so that scores fit 64 bits.
LARGEST = 2 ** 26


class SortedLists:
    """The rows of one block, with a list of them per dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.ascending = np.argsort(vectors, axis=0)

    def best(self, anchor: np.ndarray, wanted: np.ndarray, windows: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores (lowest, highest): places and scores of its ``k`` best ``wanted`` rows.

        Of equal scores, the smaller id is better.
        """
        n = len(self.ids)
        up, down = np.flatnonzero(anchor >= 0), np.flatnonzero(anchor < 0)
        met = np.zeros(n, bool)
        scores = np.zeros(n, np.int64)
        read, depth = 0, min(FIRST_DEPTH, n)
        while True:
            now = met.copy()
            now[self.ascending[n - depth:n - read, up]] = True
            now[self.ascending[read:depth, down]] = True
            fresh = np.flatnonzero(now & ~met)
            scores[fresh] = self.vectors[fresh] @ anchor
            met = now
            places = np.flatnonzero(met & wanted)
            places = places[np.lexsort((-self.ids[places], scores[places]))]  # worst first
            found = scores[places]
            starts = np.searchsorted(found, windows[:, 0], "left")
            ends = np.searchsorted(found, windows[:, 1], "right")
            unread = (self.vectors[self.ascending[n - depth, up], up] @ anchor[up]
                      + self.vectors[self.ascending[depth - 1, down], down] @ anchor[down])
            # The kth score of a window, or its lowest while fewer rows are known.
            full = ends - starts >= k
            worst = np.where(full, found[np.where(full, ends - k, 0)] if len(found) else 0, windows[:, 0])
            if depth == n or np.all(unread < worst):
                return [(chosen := places[max(start, end - k):end][::-1], scores[chosen]) for start, end in zip(starts, ends)]
            read, depth = depth, min(2 * depth, n)


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, groups: int, per_block, schema: str) -> DataFrame:
    """Every group of anchors against every block of rows, each pair in one task."""
    n = max(parallelism(rows.sparkSession), min(blocks * groups, 10_000))
    left = (rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
            .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).repartition(n, "block", "group"))
    right = (anchors.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).repartition(n, "block", "group"))

    def run(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asked):
            width = max(map(len, [*block["vector"], *asked["vector"]]))
            lists = SortedLists(block["id"].to_numpy(), block["label"].to_numpy(), _matrix(block["vector"], width))
            for anchor, vector in zip(asked.itertuples(index=False), _matrix(asked["vector"], width)):
                found += per_block(lists, anchor, vector)
        return pd.DataFrame(found, columns=[part.split()[0] for part in schema.split(", ")])

    return left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInPandas(run, schema)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(matrix, vectors):
        row[:len(vector)] = vector
    return matrix


def _first(found: DataFrame, k: int, keys: list[str], score: str, row_id: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low_pct: int = 30, high_pct: int = 90, scale: int = 256, id_column: str = "vec_id",
                        vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """The hardest usable negatives of every anchor and positive.

    An anchor's positives are the ``positives`` best other rows with its label. For each,
    the ``negatives`` best rows with another label are returned whose score is between
    ``low_pct`` and ``high_pct`` percent of the positive's: closer ones may be wrongly
    labelled. Equal scores go by the smaller id. Components are multiplied by ``scale``
    and rounded down, so scores are whole numbers.

    Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``,
    ``negative_score``. Rows take no part without an id, a label or a vector, or with a
    component that is null or not finite. Of rows that repeat an id, the one with the
    smallest label, then vector, counts. Shorter vectors count as ending in zeros, and
    components beyond 2**26 after scaling as that. Anchors without positives or
    negatives give no rows, nor do empty tables; other columns are ignored.
    """
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(F.greatest(F.least(
        x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"))
    usable = store(
        rows.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & vector.isNotNull() & finite)
        .select(F.col(id_column).cast("long").alias("id"), F.struct(
            F.col(label_column).alias("label"), scaled.alias("vector"), is_anchor.alias("anchor")).alias("row"))
        .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "scaled-vectors")
    # Aliases, as both frames meet again in one cogroup.
    anchors = usable.where("anchor").select(*[F.col(c).alias(c) for c in ("id", "label", "vector")])
    usable = usable.drop("anchor")
    blocks = max(parallelism(rows.sparkSession), math.ceil(usable.count() / BLOCK_ROWS))
    groups = max(1, math.ceil(anchors.count() / BLOCK_ANCHORS))

    def best_positives(lists: SortedLists, anchor, vector: np.ndarray) -> list[tuple]:
        wanted = (lists.labels == anchor.label) & (lists.ids != anchor.id)
        everything = np.array([[np.iinfo(np.int64).min, np.iinfo(np.int64).max]])
        (places, scores), = lists.best(vector, wanted, everything, positives)
        return [(anchor.id, i, s) for i, s in zip(lists.ids[places], scores)]

    def best_negatives(lists: SortedLists, anchor, vector: np.ndarray) -> list[tuple]:
        scores = np.array([p["positive_score"] for p in anchor.positives], np.int64)
        windows = np.column_stack([-(-low_pct * scores // 100), high_pct * scores // 100])
        windows[windows[:, 0] > windows[:, 1]] = np.iinfo(np.int64).max  # of negative scores: nothing
        found = lists.best(vector, lists.labels != anchor.label, windows, negatives)
        return [(anchor.id, p["positive_id"], p["positive_score"], i, s) for p, (places, negative) in zip(anchor.positives, found)
                for i, s in zip(lists.ids[places], negative)]

    near = _search(usable, anchors, blocks, groups, best_positives, "anchor_id long, positive_id long, positive_score long")
    chosen = store(_first(near, positives, ["anchor_id"], "positive_score", "positive_id").groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")
    asked = anchors.join(chosen, anchors["id"] == chosen["anchor_id"]).select("id", "label", "vector", "positives")
    far = _search(usable, asked, blocks, groups, best_negatives,
                  "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(far, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
