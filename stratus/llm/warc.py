"""Web pages to and from WARC archives.

Each page becomes a record of a gzipped WARC 1.1 file; pages whose payload
another page has too become revisit records that refer to it. Spark's text writer
produces the files: a record is one long line that ends in two line breaks.

Reading verifies the chain of record boundaries. The record magic may also occur
inside a payload, so tasks first note every place that looks like a record, with
the place where its successor would start. Pointer jumping from the start of
each file then marks those places that the chain really reaches.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.text import text_or_empty
from stratus.sources.stored import new_folder, store
from stratus.sources.tables import read_table

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
MAGIC = b"WARC/1.1\r\n"
END = "\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("path string, start long, next long, page_id string, record_type string, refers_to string, "
          "url string, payload_bytes long, payload_digest string")


def _base32(hexadecimal: Column) -> Column:
    """Base32 of a 40-digit hexadecimal digest: every five digits give four letters."""
    letters = []
    for start in range(1, 41, 5):
        bits = F.conv(F.substring(hexadecimal, start, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(ALPHABET), F.shiftright(bits, shift).bitwiseAND(F.lit(31)) + 1, F.lit(1))
                    for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def archive_records(pages: DataFrame, captured: str) -> DataFrame:
    """One WARC record per page (column ``record``), without its closing line breaks."""
    rows = pages.select(
        F.col("page_id").cast("string").alias("name"), "page_id",
        F.regexp_replace(text_or_empty(F.col("url")), r"[\x00-\x20\x7F]", "").alias("url"),
        text_or_empty(F.col("html")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    first = (rows.groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    rows = rows.join(first, "digest", "left")
    revisit = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    return rows.withColumn("block", block).select(F.concat(
        F.lit(f"WARC/1.1\r\nWARC-Date: {captured}\r\nWARC-Record-ID: <urn:page:"), F.coalesce("name", F.lit("")),
        F.lit(">\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {REVISIT}\r\nWARC-Refers-To: <urn:page:"),
                                 F.col("original"), F.lit(">"))).otherwise(""),
        F.lit("\r\nWARC-Target-URI: "), F.col("url"), F.lit("\r\nWARC-Payload-Digest: sha1:"), _base32(F.col("digest")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block"),
        F.lit(END), F.col("block")).alias("record"))


def write_archives(pages: DataFrame, path: str, captured: str | None = None) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files below ``path``.

    Null texts count as empty. Of equal payloads the page with the largest id is
    the response, and so are rows that repeat it. Each partition becomes one
    file, which a task can read whole.
    """
    captured = captured or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    archive_records(pages, captured).write.option("lineSep", END).option("compression", "gzip").text(path)


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Everything in the files that looks like a record."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            if content.startswith(b"\x1f\x8b"):
                content = gzip.decompress(content)
            found = []
            for match in re.finditer(re.escape(MAGIC), content):
                start, head = match.start(), content.find(b"\r\n\r\n", match.end())
                lines = content[match.end():head].decode("utf-8", "replace").split("\r\n") if head > 0 else []
                fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
                if not fields.get("content-length", "").isdecimal():
                    continue
                body, length = head + 4, int(fields["content-length"])
                http = content.find(b"\r\n\r\n", body, body + length) + 4
                payload = content[http:body + length] if http > 3 else b""
                size, digest = len(payload), b32encode(hashlib.sha1(payload).digest()).decode()
                if fields.get("warc-type") == "revisit":  # the page it refers to has the payload
                    full = re.search(rb"(?i)\r\ncontent-length: *(\d+)", content[body:http])
                    size = int(full[1]) if full else None
                    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
                page, other = (re.sub(r"^<urn:page:|>$", "", fields.get(k, "")) or None
                               for k in ("warc-record-id", "warc-refers-to"))
                found.append((path, start, body + length + 4, page, fields.get("warc-type"), other,
                              fields.get("warc-target-uri"), size, digest))
            yield pd.DataFrame(found, columns=[x.split()[0] for x in RECORD.split(", ")])


def _reachable(candidates: pd.DataFrame) -> pd.DataFrame:
    """The places of one file that its chain of records passes, by pointer jumping."""
    candidates = candidates.sort_values("start", ignore_index=True)
    starts = candidates["start"].to_numpy()
    end = len(starts)
    after = np.searchsorted(starts, candidates["next"])
    known = np.append(starts, -1)[after] == candidates["next"].to_numpy()
    jump = np.append(np.where(known, after, end), end)
    reached = np.zeros(end + 1, bool)
    reached[0] = end > 0 and starts[0] == 0
    while (jump[:end] != end).any():  # each round doubles both the marked stretch and the jumps
        reached[jump[reached]] = True
        jump = jump[jump]
    reached[jump[reached]] = True
    return candidates.loc[reached[:end], ["path", "start"]]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files below ``path``, one row each.

    Text that looks like a record but lies inside another one is left out. Per
    file, only the offsets of records meet in one task.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    found = store(files.mapInPandas(_records, RECORD), "warc-records")
    chain = found.select("path", "start", "next").groupBy("path").applyInPandas(_reachable, "path string, start long")
    return found.join(chain, ["path", "start"], "left_semi").drop("path", "start", "next")


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    path = new_folder(spark, "warc")
    write_archives(read_table(spark, base_dir, "pages"), path)
    return read_archives(spark, path).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long"), "url")
