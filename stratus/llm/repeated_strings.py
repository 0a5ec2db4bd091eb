"""Removal of long strings that occur more than once, by suffix arrays.

A byte goes when a 400-byte string that covers it also starts anywhere else.
Suffix arrays find such strings, but one over a whole corpus fits no machine. So
all strings are dealt to groups by their content: each belongs to its anchor, the
200-byte string inside it with the smallest hash. Equal strings have equal
anchors and meet in one group. Neighbouring strings share an anchor and travel
together, as one fragment of text; copies of a fragment count as one.

In each group a suffix array over 32-byte blocks, counted from the anchor, shows
which stretches repeat. A repeated string holds at least eleven whole blocks, so
none is missed, and hashes of the 400-byte strings there tell where each repeat
begins and ends.

Where very many fragments share an anchor, as around a passage that a large part of
the corpus quotes, Spark halves them by content first. The strings that reach further
back from the anchor have more text before it in common, the others more text after
it, so each half is grouped by that longer common text. Halves that are alike or stand
alone are settled by counting, and the rest is halved again until groups are small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.suffixes import suffix_array
from stratus.sources.stored import store
from stratus.sources.tables import read_table

LENGTH = 400
ANCHOR = 200
BLOCK = 32
WHOLE_BLOCKS = (LENGTH - BLOCK + 1) // BLOCK
# Positions of one stretch of text fit the low bits beside an anchor's hash.
STRETCH = 1 << 22
BATCH = 4_000
BASE = 0x9E3779B97F4A7C15
CODES = np.random.default_rng(20240502).integers(1, 1 << 63, 256, dtype=np.uint64)
# Fragments of one anchor that a task searches at once; larger groups are halved first.
CROWD = 10_000
FRAGMENT = "row long, key long, fragment long, start long, size int, anchor int"
PIECE = "key long, fragment long, anchor int, content binary"
PIECE_COLUMNS = ("key", "fragment", "anchor", "content")


class StringHashes:
    """Hashes of all strings of one length in a text, from running sums."""

    _powers = np.ones(1, np.uint64)
    _inverse = np.ones(1, np.uint64)

    def __init__(self, text: np.ndarray):
        n = len(text) + 1
        if len(StringHashes._powers) < n:
            size = 1 << n.bit_length()
            for name, base in (("_powers", BASE), ("_inverse", pow(BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(StringHashes, name, np.multiply.accumulate(steps))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(CODES[text] * self._powers[:n - 1], dtype=np.uint64)])

    def at(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * self._inverse[starts]
        found ^= found >> np.uint64(32)
        return found * np.uint64(0xD6E8FEB86659FD93)

    def all(self, length: int) -> np.ndarray:
        found = (self.sums[length:] - self.sums[:-length]) * self._inverse[:len(self.sums) - length]
        found ^= found >> np.uint64(32)
        return found * np.uint64(0xD6E8FEB86659FD93)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if span < width else values


def fragments(text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut a text's strings into fragments of equal anchor.

    Returns the anchor's hash, the fragment's hash, start and size, and where in it the
    anchor begins. The strings of a fragment start from its start on.
    """
    found = []
    low = np.uint64(STRETCH * 2 - 1)
    for begin in range(0, len(text) - LENGTH + 1, STRETCH):
        part = text[begin:begin + STRETCH + LENGTH - 1]
        hashes = StringHashes(part)
        grams = hashes.all(ANCHOR)
        anchor = (_smallest((grams & ~low) | np.arange(len(grams), dtype=np.uint64), LENGTH - ANCHOR + 1) & low).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        end = np.append(first[1:], len(anchor)) + LENGTH - 1
        size = end - first
        found.append((grams[anchor[first]], hashes.at(first, end) ^ size.astype(np.uint64), first + begin, size,
                      anchor[first] - first))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.uint64),) * 5


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parts = [fragments(_bytes(text)) for text in batch["text"]]
        key, fragment, start, size, anchor = map(np.concatenate, zip(*parts)) if parts else (np.empty(0, np.uint64),) * 5
        yield pd.DataFrame({"row": np.repeat(batch["row"].to_numpy(), [len(p[0]) for p in parts]),
                            "key": key.view(np.int64), "fragment": fragment.view(np.int64),
                            "start": start.astype(np.int64), "size": size.astype(np.int32), "anchor": anchor.astype(np.int32)})


def _fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The texts of the wanted fragments of each document."""
    for batch in batches:
        for text, wanted in zip(batch["text"], batch["wanted"]):
            raw = _bytes(text).tobytes()
            yield pd.DataFrame([(w["key"], w["fragment"], w["anchor"], raw[w["start"]:w["start"] + w["size"]]) for w in wanted],
                               columns=["key", "fragment", "anchor", "content"])


def repeated_starts(contents: list[bytes], phases: np.ndarray) -> np.ndarray:
    """Which places of the joined ``contents`` begin a string that begins elsewhere too."""
    text = np.frombuffer(b"".join(contents), np.uint8)
    sizes = np.array([*map(len, contents)])
    begins = np.cumsum(sizes) - sizes
    counts = (sizes - phases) // BLOCK
    owner = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = begins[owner] + phases[owner] + number * BLOCK
    hashes = StringHashes(text)
    _, symbols, times = np.unique(hashes.at(places, places + BLOCK), return_inverse=True, return_counts=True)
    # Blocks without a copy end a stretch; only stretches long enough matter.
    copied = times[symbols] > 1
    cuts = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (copied[1:] != copied[:-1]), [True]]))
    stretches = [(a, b) for a, b in zip(cuts[:-1], cuts[1:]) if copied[a] and b - a >= WHOLE_BLOCKS]
    repeated = np.zeros(len(text), bool)
    if not stretches:
        return repeated
    order, blocks = [], []
    for a, b in stretches:
        order += [*(symbols[a:b] + 2).tolist(), 1]
        blocks += [*range(a, b), -1]
    order[-1] = 0
    symbols, blocks = np.array(order), np.array(blocks)
    suffixes = np.array(suffix_array(order))
    suffixes = suffixes[suffixes + WHOLE_BLOCKS < len(symbols)]
    alike = np.ones(len(suffixes) - 1, bool)
    for k in range(WHOLE_BLOCKS):
        one, other = symbols[suffixes[1:] + k], symbols[suffixes[:-1] + k]
        alike &= (one == other) & (one > 1)
    shared = blocks[suffixes[np.concatenate([alike, [False]]) | np.concatenate([[False], alike])]]
    # A string that holds these blocks starts less than a block before the first.
    starts = (places[shared][:, None] - np.arange(BLOCK)).ravel()
    inside = np.repeat(owner[shared], BLOCK)
    starts = np.unique(starts[(starts >= begins[inside]) & (starts + LENGTH <= (begins + sizes)[inside])])
    _, which, times = np.unique(hashes.at(starts, starts + LENGTH), return_inverse=True, return_counts=True)
    repeated[starts[times[which] > 1]] = True
    return repeated


def _find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated stretches of fragments that come sorted by group."""
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        contents = rows["content"].tolist()
        repeated = repeated_starts(contents, rows["anchor"].to_numpy(np.int64) % BLOCK)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated.view(np.int8), [0]])))
        begins = np.cumsum([0, *map(len, contents)])
        first, last = edges[::2], edges[1::2]
        owner = np.searchsorted(begins, first, "right") - 1
        return pd.DataFrame({"key": rows["key"].to_numpy()[owner], "fragment": rows["fragment"].to_numpy()[owner],
                             "first": first - begins[owner] + rows["first"].to_numpy()[owner],
                             "last": last - 1 - begins[owner] + LENGTH + rows["first"].to_numpy()[owner]})

    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BATCH:
            rows = pd.concat(held, ignore_index=True)
            group = rows["group"].to_numpy()
            ends = np.flatnonzero(group[1:] != group[:-1]) + 1
            start = 0
            for end in ends:
                if end - start >= BATCH or end == ends[-1]:
                    yield search(rows.iloc[start:end])
                    start = end
            held = [rows.iloc[start:]]
    if held and sum(map(len, held)):
        yield search(pd.concat(held, ignore_index=True))


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, repeats in zip(batch["text"], batch["repeats"]):
            raw = _bytes(text)
            change = np.zeros(len(raw) + 1, np.int32)
            if repeats is not None:
                for r in repeats:
                    change[min(r["first"], len(raw))] += 1
                    change[min(r["last"], len(raw))] -= 1
            gone = np.cumsum(change[:-1]) > 0
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            kept = raw[~gone].tobytes()
            rows.append((len(raw), int(gone.sum()), runs, kept))
        yield pd.DataFrame({"id": batch["id"], **dict(zip(("n_bytes", "n_removed", "n_spans", "kept"), zip(*rows) if rows else ((),) * 4))})


def _row(id_column: str, text_column: str) -> Column:
    """A number for each document: its id, or a hash of its text where it has none."""
    return F.coalesce(F.col(id_column).cast("long"), F.xxhash64(text_column))


def in_company(rows: DataFrame, group: str, by: str) -> DataFrame:
    """The rows whose group has others, with ``members``: how many rows it has.

    A group's rows are dealt to up to 64 shares by a hash of column ``by``. Its count
    is sent to just the shares in use, so a group with a large part of all rows never
    meets in one task.
    """
    rows = rows.withColumn("share", F.pmod(F.xxhash64(by), F.lit(64)).cast("int"))
    counts = rows.groupBy(group).agg(F.count(F.lit(1)).alias("members"), F.expr("bit_or(shiftleft(1L, share))").alias("used"))
    dealt = counts.where("members > 1").select(
        group, "members", F.explode(F.expr("filter(sequence(0, 63), share -> getbit(used, share) = 1)")).alias("share"))
    return rows.join(dealt, [group, "share"]).drop("share")


def halve(pieces: DataFrame) -> DataFrame:
    """Part each piece's strings by how many bytes they have before the anchor.

    ``low`` and ``high`` bound that number. ``group`` is a hash of the text that all
    strings of a half have in common, so equal strings stay in one group.
    """
    middle = F.expr("int((low + high + 1) / 2)")
    bounds = F.array(F.struct(F.col("low"), (middle - 1).alias("high")), F.struct(middle.alias("low"), F.col("high")))
    parted = pieces.withColumn("half", F.explode(bounds)).withColumns({"low": F.col("half.low"), "high": F.col("half.high")})
    return (parted.withColumns({"begin": F.greatest(F.col("anchor") - F.col("high"), F.lit(0)),
                                "end": F.least(F.col("anchor") - F.col("low"), F.octet_length("content") - LENGTH)})
            .where("low <= high and begin <= end")
            .select("key", "fragment", (F.col("first") + F.col("begin")).alias("first"), (F.col("anchor") - F.col("begin")).alias("anchor"),
                    "low", "high", (F.col("end") - F.col("begin") + LENGTH).alias("size"),
                    F.xxhash64("low", "high", F.expr(f"substring(content, anchor - low + 1, {LENGTH} - high + low)")).alias("group"),
                    F.expr(f"substring(content, begin + 1, end - begin + {LENGTH})").alias("content"))
            .withColumn("digest", F.xxhash64("content")))


def part_crowds(pieces: DataFrame, crowd: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Halve the fragments of crowded anchors until at most ``crowd`` different ones are left in a group.

    Returns the groups still to be searched and the stretches found to repeat on the
    way. At the last, eighth halving every piece is one string, and counting settles it.
    """
    groups, repeats = [], []
    pieces = pieces.select("*", F.lit(0).cast("long").alias("first"), F.lit(0).alias("low"), F.lit(LENGTH - ANCHOR).alias("high"))
    while True:
        halves = store(halve(pieces), "halved-fragments")
        alike = store(halves.groupBy("group", "digest").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "fragment", "first")).alias("one")), "alike-fragments")
        repeats.append(halves.join(alike.where("n > 1").select("group", "digest"), ["group", "digest"])
                       .select("key", "fragment", "first", (F.col("first") + F.col("size")).alias("last")))
        members = in_company(alike, "group", "digest").select("group", "one.*", "members")
        open_pieces = halves.join(members, ["group", "key", "fragment", "first"])
        groups.append(open_pieces.where(F.col("members") <= crowd).select("group", "first", *PIECE_COLUMNS))
        if members.where(F.col("members") > crowd).isEmpty():
            return groups, repeats
        pieces = open_pieces.where(F.col("members") > crowd).select("first", "low", "high", *PIECE_COLUMNS)


def remove_repeated_strings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", crowd: int = CROWD) -> DataFrame:
    """One row per document: its UTF-8 bytes without those that repeat.

    Columns: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``
    (the remaining bytes). Strings are judged on the input, never cross documents,
    and may overlap their own copies. Null texts count as empty, and texts of fewer
    than 400 bytes stay whole. Repeated rows are copies of one another. No rows
    give no rows; other columns are ignored. ``crowd`` bounds the fragments that one
    task compares at once and doesn't change the result.
    """
    texts = docs.select(_row(id_column, text_column).alias("row"), F.col(id_column).alias("id"),
                        F.col(text_column).alias("text"))
    cut = store(texts.select("row", "text").where(F.octet_length("text") >= LENGTH).mapInPandas(_cut, FRAGMENT), "fragments")
    shared = store(in_company(cut, "key", "row").drop("members"), "shared-fragments")
    distinct = store(shared.groupBy("key", "fragment").agg(
        F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in ("row", "start", "size", "anchor")]), "distinct-fragments")
    several = store(in_company(distinct, "key", "fragment"), "unlike-fragments")

    def pieces(chosen: DataFrame) -> DataFrame:
        wanted = (chosen.groupBy("row")
                  .agg(F.collect_list(F.struct("key", "fragment", "start", "size", "anchor")).alias("wanted")))
        return texts.select("row", "text").join(wanted, "row").select("text", "wanted").mapInPandas(_fetch, PIECE)

    groups = pieces(several.where(F.col("members") <= crowd)).select(
        F.col("key").alias("group"), F.lit(0).cast("long").alias("first"), *PIECE_COLUMNS)
    settled = []
    crowded = several.where(F.col("members") > crowd)
    if not crowded.isEmpty():
        parted, settled = part_crowds(pieces(crowded), crowd)
        groups = reduce(DataFrame.union, parted, groups)
    found = groups.repartition("group").sortWithinPartitions("group").mapInPandas(
        _find, "key long, fragment long, first long, last long")
    whole = distinct.where("n > 1").select("key", "fragment", F.lit(0).cast("long").alias("first"), F.col("size").cast("long").alias("last"))
    parts = store(reduce(DataFrame.union, settled, found.union(whole)), "repeats")
    repeats = (shared.join(parts, ["key", "fragment"])
               .select("row", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))
               .groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("repeats")))
    kind = dict(docs.dtypes)[id_column]
    return (texts.join(repeats, "row", "left").select("id", "text", "repeats")
            .mapInPandas(_remove, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("id", id_column))


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of each document without repeated strings, as counts and a digest."""
    return remove_repeated_strings(read_table(spark, base_dir, "documents")).withColumn(
        "kept_sha256", F.sha2("kept", 256)).drop("kept")
