"""Language identification by fusing several kinds of evidence.

The text gives a likelihood per language from its letter trigrams. A declared
language, the address's suffix and the host add what they say about it. How far
each can be trusted is learned from the data by grouped aggregation: how often
documents whose text is in a language declare another, or lie under a suffix. A
host's prior leans on its parent domain's, and that on the whole collection's,
the more so the fewer documents it has. Bayes' rule combines them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.sources.stored import store
from stratus.sources.tables import read_table

BUCKETS = 1 << 15
SAMPLE_PER_LANGUAGE = 1000
# Counted for every trigram besides those found in a language.
UNSEEN = 0.1
# Trigrams overlap and repeat, so a text counts as this many at most.
EFFECTIVE_TRIGRAMS = 60
SMOOTHING = 20.0
# Evidence from outside the text may be wrong for any one document.
LEAST_SHARE = 0.02
LEAST_PROBABILITY = 0.5


def trigrams(text: str | None) -> np.ndarray:
    """Bucket numbers of the text's byte trigrams, with A to Z lower-cased.

    Digits, punctuation and white space count as one separator.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    letters = np.where((raw >= 128) | ((raw >= 97) & (raw <= 122)), raw, 32).astype(np.uint32)
    if not (letters != 32).any():
        return np.empty(0, np.int64)
    letters = np.concatenate([[32], letters, [32]]).astype(np.uint32)
    letters = letters[np.concatenate([[True], (letters[1:] != 32) | (letters[:-1] != 32)])]
    mixed = (letters[:-2] * np.uint32(65599) + letters[1:-1]) * np.uint32(65599) + letters[2:]
    return ((mixed * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int64)


class Trigrams(NamedTuple):
    """Log probabilities of trigrams per language, stored for the pairs that occur.

    The languages of a bucket, and how much likelier it is there than an unseen one,
    stand from its start to the next bucket's.
    """

    unseen: np.ndarray
    starts: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def score(self, found: np.ndarray) -> np.ndarray:
        """The log likelihood of the trigrams ``found`` in each language."""
        counts = np.bincount(found, minlength=1)
        used = np.flatnonzero(counts)
        sizes = self.starts[used + 1] - self.starts[used]
        places = np.arange(sizes.sum()) + np.repeat(self.starts[used] - (np.cumsum(sizes) - sizes), sizes)
        return len(found) * self.unseen + np.bincount(
            self.languages[places], self.gains[places] * np.repeat(counts[used], sizes), len(self.unseen))


def _count(languages: list[str]) -> Callable:
    numbers = {language: k for k, language in enumerate(languages)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, weights = [np.empty(0, np.int64)], [np.empty(0)]
            for language, text in zip(batch["language"], batch["text"]):
                found = trigrams(text)
                keys.append(numbers[language] * BUCKETS + found)
                # One long text must not outweigh the others.
                weights.append(np.full(len(found), 1 / max(1.0, len(found) / 1000)))
            used, places = np.unique(np.concatenate(keys), return_inverse=True)
            yield pd.DataFrame({"language": used // BUCKETS, "bucket": used % BUCKETS,
                                "n": np.bincount(places, np.concatenate(weights), len(used))})
    return count


def fit_trigrams(texts: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], Trigrams | None]:
    """The languages of (``language``, ``text``) rows, and the model of their trigrams.

    The fit uses at most about ``sample`` rows of each language, chosen by a hash.
    """
    sizes = {r["language"]: r["count"] for r in
             texts.where("language IS NOT NULL").groupBy("language").count().collect()}
    if not sizes:
        return [], None
    languages = sorted(sizes)
    shares = F.from_json(F.lit(json.dumps({x: min(1.0, sample / n) for x, n in sizes.items()})), "map<string,double>")
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    counts = (texts.where(chance < F.try_element_at(shares, F.col("language")))
              .mapInPandas(_count(languages), "language int, bucket int, n double")
              .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas().sort_values(["bucket", "language"]))
    # Languages that no text with letters is in can't be told.
    written, numbers = np.unique(counts["language"], return_inverse=True)
    total = np.bincount(numbers, counts["n"], len(written)) + UNSEEN * BUCKETS
    return [languages[k] for k in written], Trigrams(
        np.log(UNSEEN / total), np.searchsorted(counts["bucket"], np.arange(BUCKETS + 1)),
        numbers, np.log1p(counts["n"].to_numpy() / UNSEEN))


def _likelihood(model: Trigrams) -> Callable:
    def likelihood(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch.pop("text"):
                found = trigrams(text)
                rows.append(model.score(found) * min(1.0, EFFECTIVE_TRIGRAMS / max(len(found), 1)))
            yield batch.assign(likelihood=rows)
    return likelihood


def identify_languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       declared: Column | None = None, host: Column | None = None,
                       parent: Column | None = None, suffix: Column | None = None,
                       sample: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """One row per document: its most probable language.

    ``declared`` is the language that the markup or the record names; it also
    labels the rows that the trigram model is fitted on. Only its primary language
    counts, so en-US and en_gb are both en. ``host``, its ``parent``
    domain and the address ``suffix`` are optional. Returns the id, ``declared``,
    ``text_language`` (by text alone, null without letters), ``language``,
    ``probability`` and ``accepted``. A document is rejected when it has no letters
    or no language reaches a probability of one half. Missing evidence counts as
    none. Each repeated row is returned; no rows give no rows.
    """
    none = F.lit(None).cast("string")
    given = {"declared": declared, "host": host, "parent": parent, "suffix": suffix}
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), *[
        F.nullif(F.lower(F.trim(none if c is None else c)), F.lit("")).alias(k) for k, c in given.items()])
    # Private names such as x-klingon keep their prefix.
    rows = rows.withColumn("declared", F.nullif(F.regexp_extract("declared", r"^((?:[ix][-_])?[^-_\s.,;:@/]+)", 1), F.lit("")))
    languages, model = fit_trigrams(rows.select(F.col("declared").alias("language"), "text"), sample)
    if not languages:
        return rows.select(F.col("id").alias(id_column), "declared", none.alias("text_language"),
                           none.alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("accepted"))
    n = len(languages)
    scored = rows.mapInPandas(_likelihood(model), (
        "id " + dict(rows.dtypes)["id"] + ", declared string, host string, parent string, suffix string, likelihood array<double>"))
    best = F.array_position("likelihood", F.array_max("likelihood")).cast("int") - 1
    scored = store(scored.withColumn("best", F.when(F.array_min("likelihood") < 0, best)), "likelihoods")

    def counts(*keys: str) -> DataFrame:
        by = scored.where("best IS NOT NULL").groupBy(*keys, "best").count()
        return by.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("best", "count"))).alias("found")).select(
            *keys, F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.coalesce(
                F.try_element_at("found", i), F.lit(0)).cast("double")).alias("counts"))

    def shares(frame: DataFrame, towards: str, name: str) -> DataFrame:
        total = F.aggregate("counts", F.lit(0.0), lambda a, x: a + x)
        smoothed = F.zip_with("counts", F.coalesce(towards, "overall"), lambda c, p: (c + SMOOTHING * p) / (total + SMOOTHING))
        return frame.withColumn(name, smoothed).drop("counts", towards if towards != "overall" else "")

    everything = counts().select(F.transform("counts", lambda c: (c + 1.0) / (
        F.aggregate("counts", F.lit(0.0), lambda a, x: a + x) + n)).alias("overall"))
    overall = [float(x) for x in (everything.first() or [[1.0 / n] * n])[0]]
    flat = F.array(*[F.lit(x) for x in overall])
    parents = shares(counts("parent").where("parent IS NOT NULL").withColumn("overall", flat), "overall", "parent_share").drop("overall")
    hosts = counts("host", "parent").where("host IS NOT NULL").join(parents, "parent", "left").withColumn("overall", flat)
    hosts = shares(hosts, "parent_share", "host_share").select("host", F.col("parent").alias("__parent"), "host_share")

    def evidence(key: str) -> DataFrame:
        """How much more often a value goes with each language than with all."""
        own = shares(counts(key).where(F.col(key).isNotNull()).withColumn("overall", flat), "overall", "share")
        return own.select(key, F.zip_with("share", "overall", lambda s, o: F.greatest(s, F.lit(LEAST_SHARE)) / o).alias(f"{key}_odds"))

    known = (scored.join(hosts, (scored["host"] == hosts["host"]) & scored["parent"].eqNullSafe(hosts["__parent"]), "left")
             .drop(hosts["host"]).drop("__parent")
             .join(evidence("declared"), "declared", "left").join(evidence("suffix"), "suffix", "left"))
    score = F.col("likelihood")
    for odds in (F.coalesce("host_share", flat), F.col("declared_odds"), F.col("suffix_odds")):
        odds = F.coalesce(odds, F.array_repeat(F.lit(1.0), n))
        score = F.zip_with(score, odds, lambda s, o: s + F.log(o))
    names = F.array(*[F.lit(x) for x in languages])
    top = F.array_max("score")
    probability = 1 / F.aggregate("score", F.lit(0.0), lambda a, s: a + F.exp(s - top))
    return (known.withColumn("score", score).select(
        F.col("id").alias(id_column), "declared", F.get(names, F.col("best")).alias("text_language"),
        F.element_at(names, F.array_position("score", top).cast("int")).alias("language"),
        probability.alias("probability"))
        .withColumn("accepted", F.col("text_language").isNotNull() & (F.col("probability") >= LEAST_PROBABILITY)))


def identify_page_languages(pages: DataFrame, **options) -> DataFrame:
    """Languages of web pages, from text, markup, address suffix and host."""
    markup = F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]{2,3})", 1)
    host = F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1)
    bare = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>|&\w+;", " ")
    return identify_languages(
        pages.select("page_id", bare.alias("text"), markup.alias("markup"), host.alias("host")), "page_id", "text",
        declared=F.col("markup"), host=F.col("host"), parent=F.substring_index("host", ".", -2),
        suffix=F.substring_index("host", ".", -1), **options)


def identify_document_languages(docs: DataFrame) -> DataFrame:
    """Languages of documents, with their source in the place of a host."""
    return identify_languages(docs, declared=F.col("lang"), host=F.col("source"))


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The documents whose language could be told, with all their columns."""
    rejected = identify_document_languages(docs).where("not accepted").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_document_languages(read_table(spark, base_dir, "documents"))
