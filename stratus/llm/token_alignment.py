"""Aligning the tokens that two tokenizers make of the same text.

One tokenizer is a byte-level BPE, the other a sentencepiece model. Both cover the
bytes of a text in order, and where tokens of both end at the same byte a group ends.
Every token points to the one that overlaps it and reaches farthest to the right.
Following these pointers, doubled in each step, leads all tokens of a group to its
last one, which labels the group.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratus.sources.stored import store
from stratus.sources.tables import read_table

# Characters of text whose tokens a task holds at once, apart from the last document.
CHUNK_CHARS = 2_000_000
# Byte-level BPE splits text by this published pattern first.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder's pattern search fails on longer runs of white space.
LONG_SPACE = re.compile(r"\s{10000}")
DOCUMENT = ("id long, chunk string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "links binary, pairs array<struct<pair: long, times: long>>")


class ByteTokens:
    """A byte-level BPE, read from its JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        special = {token["content"] for token in stored["added_tokens"]}
        # Printable bytes stand for themselves, the others for characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
        ids = {bytes(byte[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
        self.bytes = dict(zip(ids.values(), ids))
        # Merging by rank is merging by id here: ids follow the order of the merges.
        self.fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ids, special_tokens={})
        self.path = path

    @cached_property
    def plain(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> list[int]:
        text = " " + text
        if LONG_SPACE.search(text):
            return self.plain.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceTokens:
    """A sentencepiece model, which puts a space before each text itself."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.encode = model.encode
        self.bytes = {i: bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
                      else model.id_to_piece(i).replace("▁", " ").encode()
                      for i in range(model.get_piece_size()) if not model.is_control(i) and not model.is_unknown(i)}


class Side:
    """A tokenizer with its tokens' bytes and lengths by id, and their ids as text before each separator."""

    def __init__(self, tokens: ByteTokens | PieceTokens, last: str):
        self.encode = tokens.encode
        self.bytes = [tokens.bytes.get(i, b"") for i in range(max(tokens.bytes) + 1)]
        self.sizes = np.array([len(b) for b in self.bytes])
        self.written = np.array([[f"{i}{mark}" for i in range(len(self.bytes))] for mark in (",", last)], dtype=object)


def load_sides(byte_level: str, pieces: str) -> tuple[Side, Side]:
    return Side(ByteTokens(byte_level), "|"), Side(PieceTokens(pieces), ";")


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of both sides, the last A token of its group. Given are the places where tokens end."""
    n = len(ends_a)
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    # Where both end together, the A token is the last one and points to itself.
    follow = np.concatenate([np.where(ends_b[over_a] == ends_a, np.arange(n), n + over_a), over_b])
    while not np.array_equal(farther := follow[follow], follow):
        follow = farther
    return follow[:n], follow[n:]


def align(texts: list[str], a: Side, b: Side) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """The alignment of each text, and the id pairs of all links: pairs, and each link's place among these.

    Per text: numbers of A and B tokens, groups and links, and the groups' hash.
    """
    tokens = []
    for text in texts:
        ids_a, ids_b = a.encode(text), b.encode(text)
        whole = (" " + text).encode("utf-8", "replace")
        same = text and all(b"".join([side.bytes[i] for i in ids]) == whole for side, ids in ((a, ids_a), (b, ids_b)))
        tokens.append((np.array(ids_a if same else [], np.int64), np.array(ids_b if same else [], np.int64)))
    ids_a, ids_b = (np.concatenate(side) for side in zip(*tokens))
    if not len(ids_a):
        return [(0, 0, 0, 0, "")] * len(texts), np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends_a, ends_b = np.cumsum(a.sizes[ids_a]), np.cumsum(b.sizes[ids_b])
    last_a, last_b = group_ends(ends_a, ends_b)
    closes_a = last_a == np.arange(len(ids_a))
    closes_b = ends_b == ends_a[last_b]
    # Two tokens overlap in one stretch, which ends where the next token of either side does.
    stretches = np.union1d(ends_a, ends_b)
    linked = (ids_a[np.searchsorted(ends_a, stretches)] << 32) | ids_b[np.searchsorted(ends_b, stretches)]
    pairs, links = np.unique(linked, return_inverse=True)
    # Groups in writing: a group's A tokens come after all tokens of earlier groups, then its B tokens.
    written = np.empty(len(ids_a) + len(ids_b), object)
    written[np.arange(len(ids_a)) + np.searchsorted(last_b, last_a)] = a.written[closes_a.astype(int), ids_a]
    written[np.arange(len(ids_b)) + last_b + 1] = b.written[closes_b.astype(int), ids_b]
    rows, from_a, from_b, from_link = [], 0, 0, 0
    groups = np.concatenate([[0], np.cumsum(closes_a)])
    for own_a, own_b in tokens:
        to_a, to_b = from_a + len(own_a), from_b + len(own_b)
        to_link = int(np.searchsorted(stretches, ends_a[to_a - 1], "right")) if to_a else 0
        digest = hashlib.sha256("".join(written[from_a + from_b:to_a + to_b])[:-1].encode()).hexdigest() if len(own_a) else ""
        rows.append((len(own_a), len(own_b), int(groups[to_a] - groups[from_a]), to_link - from_link, digest))
        from_a, from_b, from_link = to_a, to_b, to_link
    return rows, pairs, links


def chunks(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The rows in turn, as many at a time as hold ``CHUNK_CHARS``."""
    start = held = 0
    for end, size in enumerate(frame["text"].str.len(), 1):
        held += size
        if held >= CHUNK_CHARS or end == len(frame):
            yield frame.iloc[start:end]
            start, held = end, 0


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per document: how the tokens of both tokenizers align.

    ``byte_level`` is the JSON file of a byte-level BPE (A), ``pieces`` a sentencepiece
    model (B); every executor must find both under these paths. Columns: the id,
    ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (overlapping tokens), ``n_best``
    (links whose pair of ids is the most frequent for its B id in all documents, ties
    included), ``count_sum`` (frequency of the pair, over links) and ``groups_sha256``.

    Texts are read with a space before them. Null and empty texts have no tokens, nor
    have texts that a tokenizer changes; their numbers are 0 and the hash is ''. Rows
    that repeat an id are aligned one by one, no rows give no rows, other columns are
    ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = load_sides(byte_level, pieces)
        for batch in batches:
            for chunk in chunks(batch):
                rows, pairs, links = align(chunk["text"].tolist(), a, b)
                out = pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
                out["id"], out["chunk"] = chunk["id"].array, uuid.uuid4().hex
                parts = np.split(links.astype(np.uint32), np.cumsum(out["n_links"])[:-1])
                out["links"] = [zlib.compress(part.tobytes(), 1) for part in parts]
                out["pairs"] = None
                times = np.bincount(links, minlength=len(pairs))
                out.at[0, "pairs"] = [{"pair": p, "times": t} for p, t in zip(pairs.tolist(), times.tolist())]
                yield out

    def look_up(documents: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("place")
        frequency, best = known["frequency"].to_numpy(np.int64), known["best"].to_numpy(bool)
        links = [np.frombuffer(zlib.decompress(part), np.uint32) for part in documents.pop("links")]
        return documents.drop(columns="chunk").assign(n_best=[int(best[part].sum()) for part in links],
                                count_sum=[int(frequency[part].sum()) for part in links])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    aligned = store(texts.mapInPandas(run, DOCUMENT), "aligned-tokens")
    pairs = aligned.where("pairs IS NOT NULL").select("chunk", F.posexplode("pairs").alias("place", "found")).select(
        "chunk", "place", "found.*")
    frequencies = (pairs.groupBy("pair").agg(F.sum("times").alias("frequency"))
                   .withColumn("most", F.max("frequency").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))))
                   .select("pair", "frequency", (F.col("frequency") == F.col("most")).alias("best")))
    known = pairs.join(frequencies, "pair").select(F.col("chunk").alias("chunk"), "place", "frequency", "best")
    numbers = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return (aligned.drop("pairs").groupBy("chunk").cogroup(known.groupBy("chunk"))
            .applyInPandas(look_up, f"id long, {numbers}").withColumnRenamed("id", id_column))


def token_alignment(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The tokens of all documents, aligned. ``tokenizers``: the models' folder, else that in TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, base_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                        os.path.join(folder, "piece_bpe_32k.model"))
