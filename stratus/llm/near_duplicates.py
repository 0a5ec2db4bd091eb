"""Near duplicates through a forest of sorted MinHash orders.

Each document has a MinHash signature, cut into several labels. For every label
the documents are sorted by it, so those that share the longest label prefix
stand next to each other. Neighbours become candidates, at whatever depth the
region is dense: where few documents share a first value that alone will do,
where thousands do the order goes by the deeper ones. Every region also has a
hub, the document most like all others, with which each of them is compared.
Candidates therefore grow with the documents and not with the pairs of a group,
and full shingle sets confirm every link.

Where many documents share most of their text, as forms and licences do, that
text fills the labels, and the order says little about the rest. Documents with a
hub are therefore signed again without the shingles they share with it, and sorted
by each value of that signature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.components import connected_components
from stratus.sources.stored import store
from stratus.sources.tables import read_table

WORDS = 5
SIMILARITY = 75
TREES = 12
DEPTH = 6
HASHES = TREES * DEPTH
# Values that the orders without the shared text go by.
OWN_DEPTH = 3
# Five standard deviations of the estimate below the similarity sought.
LEAST_ESTIMATE = 0.5
CACHED_WORDS = 500_000
MIX = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.random.default_rng(20240501).integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """Hashes of words, remembered while there is room."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """The sorted distinct hashes of a text's five-word shingles.

    Words are runs of other characters than ASCII white space, with A to Z
    lower-cased. Fewer than five words count as one shingle, none as no shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    found = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    runs = max(len(words) - WORDS + 1, 1)
    mixed = np.full(runs, min(len(words), WORDS), np.uint64)
    for k in range(min(len(words), WORDS)):
        mixed = (mixed ^ found[k:k + runs]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(values: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each hash function."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(values), 2048):
        np.minimum(least, (values[start:start + 2048, None] * FACTORS).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(">u4")


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for batch in batches:
        rows = []
        for text in batch["text"]:
            values = shingles(text, hashes)
            least = signature(values)
            rows.append((len(values), xxhash.xxh3_128_digest(values.tobytes()), least.tobytes(),
                         (least & 255).astype(np.uint8).tobytes()))
        yield pd.DataFrame({"id": batch["id"], **dict(zip(
            ("n_shingles", "digest", "labels", "sketch"), zip(*rows) if rows else ((),) * 4))})


def _hub(sketches: np.ndarray) -> int:
    """The row that agrees most with all others."""
    slots = sketches.astype(np.int64) + np.arange(sketches.shape[1]) * 256
    return int(np.bincount(slots.ravel(), minlength=256 * sketches.shape[1])[slots].sum(axis=1).argmax())


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Candidate links among documents that come sorted by tree and label."""
    carried = None
    for batch in batches:
        if carried is not None:
            batch = pd.concat([carried, batch], ignore_index=True)
        if len(batch) < 2:
            carried = batch
            continue
        ids = batch["id"].to_numpy()
        labels = np.column_stack([batch["tree"].to_numpy(np.int64), np.frombuffer(
            b"".join(batch["label"]), ">u4").reshape(len(batch), DEPTH)])
        sketches = np.frombuffer(b"".join(batch["sketch"]), np.uint8).reshape(len(batch), HASHES)
        shared = np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1) - 1
        left, right, hubs = [], [], []
        for step in (1, 2):
            near = np.flatnonzero((shared[:len(shared) - step + 1] >= 1) & (shared[step - 1:] >= 1))
            left += [near, near + step]
            right += [near + step, near]
            hubs += [np.zeros(2 * len(near), bool)]
        regions = set()
        for depth in range(1, DEPTH + 1):
            cuts = np.concatenate([[0], np.flatnonzero(shared < depth) + 1, [len(batch)]])
            for start, end in zip(cuts[:-1], cuts[1:]):
                if end - start > 3 and (start, end) not in regions:
                    regions.add((start, end))
                    hub = start + _hub(sketches[start:end])
                    left.append(np.arange(start, end))
                    right.append(np.full(end - start, hub))
                    hubs.append(np.ones(end - start, bool))
        left, right, hubs = map(np.concatenate, (left, right, hubs))
        alike = np.empty(len(left))
        for start in range(0, len(left), 65536):
            part = slice(start, start + 65536)
            alike[part] = (sketches[left[part]] == sketches[right[part]]).mean(axis=1)
        kept = (alike >= LEAST_ESTIMATE) & (left != right)
        yield pd.DataFrame({"a": ids[left[kept]], "b": ids[right[kept]],
                            "score": alike[kept] + hubs[kept]}).groupby(["a", "b"], as_index=False).max()
        # The last region may go on in the next batch: its end and its hub do too.
        cuts = np.flatnonzero(shared < 1)
        region = cuts[-1] + 1 if len(cuts) else 0
        keep = {len(batch) - 2, len(batch) - 1}
        if len(batch) - region > 3:
            keep.add(region + _hub(sketches[region:]))
        carried = batch.iloc[sorted(keep)]


def _confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whether the full shingle sets of pairs are alike enough, and signatures of what only one has."""
    hashes, last, known = WordHashes(), None, None
    for batch in batches:
        linked, signed = [], []
        for a, b, own, one, other in zip(*(batch[x] for x in ("a", "b", "own", "text_a", "text_b"))):
            if a != last:
                last, known = a, shingles(one, hashes)
            found = shingles(other, hashes)
            common = np.intersect1d(known, found, assume_unique=True)
            linked.append(100 * len(common) >= SIMILARITY * (len(known) + len(found) - len(common)))
            rests = [(i, np.setdiff1d(x, common, assume_unique=True)) for i, x in ((a, known), (b, found)) if i in own]
            signed.append([{"id": i, "labels": signature(x).tobytes()} for i, x in rests if len(x)])
        yield batch[["a", "b"]].assign(linked=np.array(linked, bool), signed=pd.Series(signed, batch.index, object))


def compare_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) with ``linked``: whether the documents share enough of their shingles.

    ``own`` lists the ids among the two that are to be signed without the shingles
    that both have; ``signed`` has these signatures. Texts and pairs both grow with
    the corpus, so they are always dealt by id and neither is broadcast, however
    small a run may be.
    """
    pairs = pairs.hint("merge")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().hint("merge")
    texts = texts.join(involved, "id", "left_semi")
    both = (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a"))
    return both.select("a", "b", "own", "text_a", "text_b").mapInPandas(
        _confirm, "a long, b long, linked boolean, signed array<struct<id long, labels binary>>")


def _own_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs within two rows that share the first value, among rows sorted by order and label."""
    carried = None
    for batch in batches:
        if carried is not None:
            batch = pd.concat([carried, batch], ignore_index=True)
        ids, order = batch["id"].to_numpy(), batch["place"].to_numpy()
        first = np.frombuffer(b"".join(batch["label"]), ">u4").reshape(len(batch), OWN_DEPTH)[:, 0]
        pairs = [np.empty((0, 2), np.int64)]
        for step in (1, 2):
            near = np.flatnonzero((first[step:] == first[:-step]) & (order[step:] == order[:-step]))
            pairs.append(np.column_stack([ids[near], ids[near + step]]))
        pairs = np.unique(np.sort(np.concatenate(pairs), axis=1), axis=0)
        yield pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})
        carried = batch.iloc[-2:]


def own_links(signed: DataFrame) -> DataFrame:
    """Pairs (``a`` < ``b``) of documents that are alike in what they don't share with their hubs."""
    rows = signed.select("id", F.expr("concat(labels, labels)").alias("labels"),
                         F.explode(F.sequence(F.lit(0), F.lit(HASHES - 1))).alias("place"))
    ordered = (rows.select("place", F.expr(f"substring(labels, 1 + 4 * place, {4 * OWN_DEPTH})").alias("label"), "id")
               .repartitionByRange("place", "label", "id").sortWithinPartitions("place", "label", "id"))
    return ordered.mapInPandas(_own_neighbours, "a long, b long").where("a < b").distinct()


def candidate_links(signed: DataFrame) -> DataFrame:
    """Pairs that stand together in one of the sorted orders, each from both sides."""
    width = 4 * DEPTH
    trees = signed.select("id", "sketch", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "labels")
    ordered = (trees.select("tree", F.expr(f"substring(labels, 1 + {width} * tree, {width})").alias("label"),
                            "id", "sketch")
               .repartitionByRange("tree", "label", "id").sortWithinPartitions("tree", "label", "id"))
    return (ordered.mapInPandas(_neighbours, "a long, b long, score double")
            .groupBy("a", "b").agg(F.max("score").alias("score")))


def find_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the group of near duplicates it belongs to.

    Columns: the id, ``n_shingles``, ``component_id`` (smallest id reachable over
    links) and ``kept`` (whether that is the document itself). Two documents are
    linked when their sets of five-word shingles have a Jaccard similarity of
    0.75 or more. Documents without words are linked with nothing. Documents
    with equal sets are searched as one. Rows without an id are left out, as
    nothing could name them; repeated rows are each returned. No rows give no
    rows; other columns are ignored.

    First every document's best candidate is confirmed, its region's hub where
    it has one; then all candidates whose ends are still apart, with those from the
    orders without the text shared with hubs.
    """
    texts = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = store(texts.mapInPandas(
        _sign, "id long, n_shingles long, digest binary, labels binary, sketch binary"), "signatures")
    classes = store(signed.where("n_shingles > 0").groupBy("digest", "labels", "sketch")
                    .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "classes")
    pairs = store(candidate_links(classes), "candidates")
    hub = F.when(F.col("score") >= 1 + LEAST_ESTIMATE, F.col("a"))
    best = (pairs.groupBy("a").agg(F.max_by("b", F.struct("score", F.negative("b"))).alias("b"), F.max("score").alias("score"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), hub.alias("own"))
            .groupBy("a", "b").agg(F.collect_set("own").alias("own")))
    compared = store(compare_pairs(best, texts), "compared")
    links = compared.where("linked").select("a", "b")
    groups = connected_components(links)
    more = own_links(compared.select(F.inline("signed")))
    apart = (pairs.where("a < b").select("a", "b").union(more).distinct()
             .join(groups.toDF("a", "group_a"), "a", "left").join(groups.toDF("b", "group_b"), "b", "left")
             .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b"))
    apart = store(apart.join(compared.select("a", "b"), ["a", "b"], "left_anti")
                  .withColumn("own", F.array().cast("array<long>")), "apart")
    if not apart.isEmpty():
        more = store(compare_pairs(apart, texts).where("linked").select("a", "b"), "confirmed")
        if not more.isEmpty():
            groups = connected_components(links.union(more))
    members = (classes.where("copies > 1").select("digest", F.col("id").alias("first")))
    return (signed.select("id", "n_shingles", "digest").join(members, "digest", "left")
            .withColumn("first", F.coalesce("first", "id"))
            .join(groups.toDF("first", "component_id"), "first", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.coalesce("component_id", "first").alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without near duplicates, one of each group, with all columns.

    Rows without an id stay.
    """
    dropped = find_near_duplicates(docs, id_column, text_column).where("not kept").select(id_column).distinct()
    # The dropped ids grow with the corpus: deal both sides by id, at any size.
    return docs.join(dropped.hint("merge"), id_column, "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near duplicates among all documents."""
    return find_near_duplicates(read_table(spark, base_dir, "documents"))
