"""Repeated passages inside documents, by sliding spans of sentences.

Every run of several consecutive sentences is hashed. A run that occurs more than
once, in any document, stays where it comes first; elsewhere its sentences go.
A run has at least three sentences and twenty words, so that stock phrases and
strings of one-word sentences don't count as passages.

Text without ends of sentences, or with very long ones, is cut further: after words
picked by their hash, which are the same in every copy of a passage, whatever
stands before it.
"""

from __future__ import annotations

import re

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.text import text_or_empty
from stratus.sources.stored import store
from stratus.sources.tables import read_table

SENTENCES = 3
WORDS = 20
# Sentences with more words are cut, on average after every eighth.
LONGEST = 12
CUT_EVERY = 8
CACHED_WORDS = 500_000

ENDS = re.compile(r"(?<=\n)(?!\s)|(?<=[.!?]\s)(?!\s)")
SPACED_WORDS = re.compile(r"\s*\S+\s*")


class CutWords(dict):
    """Whether a long sentence is cut after a word, remembered while there is room."""

    def __missing__(self, word: str) -> bool:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word.strip().encode("utf-8", "replace")) % CUT_EVERY == 0
        return value


def cut_sentences(text: str, cuts: CutWords) -> list[tuple[str, int]]:
    """The sentences of a text, each with its number of words. Together they are the whole text."""
    found = []
    for sentence in ENDS.split(text):
        size = len(sentence.split())
        if size <= LONGEST:
            found.append((sentence, size))
            continue
        words = SPACED_WORDS.findall(sentence)
        start = 0
        for end, word in enumerate(words, 1):
            if end - start == LONGEST or cuts[word] or end == size:
                found.append(("".join(words[start:end]), end - start))
                start = end
    return found


def spans(parts: list[tuple[str, int]], sentences: int, words: int) -> list[tuple[int, int, int]]:
    """Start, end and hash of the runs that are long enough and no longer than needed.

    These are, for each sentence, the shortest run that starts with it and the
    shortest that ends with it, so a repeated passage is covered up to both its ends.
    In order of their ends, each run once.
    """
    bare = [part.strip() for part, _ in parts]
    places = set()
    start = held = 0
    for end, (_, size) in enumerate(parts, 1):
        held += size
        # Longer ones first; the last is the shortest to this end, unless an earlier end had it.
        while end - start >= sentences and held >= words:
            places.add((end, start))
            held -= parts[start][1]
            start += 1
        if start:
            places.add((end, start - 1))
    return [(start, end, xxhash.xxh3_64_intdigest("\n".join(bare[start:end]).encode("utf-8", "replace")) - (1 << 63))
            for end, start in sorted(places)]


def remove_repeated_passages(docs: DataFrame, sentences: int = SENTENCES, words: int = WORDS,
                             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its text without passages that came before.

    Columns: the id, ``n_sentences``, ``n_removed`` (sentences) and ``text``. First
    means the smallest id, then the earliest place; of spans that overlap their own
    repeats the later ones go too. White space between sentences doesn't matter.
    Texts with fewer than ``sentences`` sentences or ``words`` words stay as they
    are. Rows without an id lose only what they repeat themselves; null texts count
    as empty. Rows that repeat an id don't count as repeats of each other. No rows
    give no rows.

    Only ids and hashes are joined; the texts' own tasks find the spans again.
    """
    @F.pandas_udf("array<long>")
    def find_spans(texts: pd.Series) -> pd.Series:
        cuts = CutWords()
        return pd.Series([list({span for *_, span in spans(cut_sentences(t, cuts), sentences, words)}) for t in texts],
                         dtype=object)

    @F.pandas_udf("n_sentences int, n_removed int, text string")
    def without(texts: pd.Series, earlier: pd.Series) -> pd.DataFrame:
        cuts = CutWords()
        rows = []
        for text, known in zip(texts, earlier):
            parts = cut_sentences(text, cuts)
            known = set() if known is None else set(known)
            removed = set()
            for start, end, span in spans(parts, sentences, words):
                if span in known:
                    removed.update(range(start, end))
                known.add(span)
            kept = "".join(part for k, (part, _) in enumerate(parts) if k not in removed)
            rows.append((len(parts), len(removed), kept))
        return pd.DataFrame(rows, columns=["n_sentences", "n_removed", "text"])

    texts = docs.select(F.col(id_column).alias("id"), text_or_empty(F.col(text_column)).alias("text"))
    found = store(texts.where("id IS NOT NULL").select("id", F.explode(find_spans("text")).alias("span")), "spans")
    first = (found.groupBy("span").agg(F.min("id").alias("first"), F.max("id").alias("last"))
             .where("first != last").select("span", "first"))
    earlier = (found.join(first, "span").where("id != first")
               .groupBy("id").agg(F.collect_set("span").alias("earlier")))  # at most the document's own spans
    return (texts.join(earlier, "id", "left").select("id", without("text", "earlier").alias("kept"))
            .select(F.col("id").alias(id_column), "kept.*"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the passages they repeat."""
    return remove_repeated_passages(read_table(spark, base_dir, "documents"))
