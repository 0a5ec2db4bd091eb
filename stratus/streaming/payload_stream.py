"""Continuous hourly payload ingest.

Landed documents are read as a file stream. Each micro-batch is parsed and
flattened (the same operators as the batch ingest) and merged into the
observation table: per site and hour, the latest request wins. The merge rewrites
only the months and sites that the batch touches, so neither it nor reading
slows down as batches add up. The winner doesn't depend on arrival order, and a
batch that is replayed after a restart changes nothing. Quarantined documents go to
folders keyed by the batch id; progress lives in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratus.schemas import POINT_PAYLOADS, WIDE_OBSERVATIONS
from stratus.sources import payloads as pl
from stratus.sources.merged import merge_rows, read_merged
from stratus.streaming.batches import read_batches, write_batch_once

# Sites are dealt over so many parts a month.
SITE_PARTS = 8
UPDATE_COLUMNS = ["site_id", "ts", "requested_at", "payload_id", "location_name", "lat", "lon"]


def _update_schema(codes):
    from pyspark.sql import types as T
    fields = [T.StructField("site_id", T.LongType()), T.StructField("ts", T.TimestampType()),
              T.StructField("requested_at", T.TimestampType()),
              T.StructField("payload_id", T.LongType()),
              T.StructField("location_name", T.StringType()),
              T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())]
    fields += [T.StructField(c, T.DoubleType()) for _, c in codes]
    return T.StructType(fields)


QUARANTINE_SCHEMA = "payload_id bigint, site_id bigint, grain string, requested_at timestamp, reason string"


def start_payload_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                         codes: list[tuple[str, str]], file_glob: str = "*.parquet",
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the ingest stream; returns the StreamingQuery."""
    reader = spark.readStream.schema(POINT_PAYLOADS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(landing_dir)
    cols = [c for _, c in codes]

    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = pl.parse_documents(batch, "hourly")
        rows = pl.hourly_rows(docs, codes)
        best = pl.latest_per_key(rows, ["site_id", "ts"],
                                 ["requested_at", "payload_id", "location_name", "lat", "lon",
                                  *cols])
        part = F.concat_ws("-", F.date_format("ts", "yyyyMM"), F.pmod(F.xxhash64("site_id"), F.lit(SITE_PARTS)))
        merge_rows(best.select(*UPDATE_COLUMNS, *cols), f"{out_dir}/observations", ["site_id", "ts"],
                   ["requested_at", "payload_id", "location_name", "lat", "lon"], part)
        write_batch_once(pl.quarantine(docs), f"{out_dir}/quarantine", batch_id)

    writer = (source.writeStream.foreachBatch(handle)
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def observation_table(spark: SparkSession, out_dir: str, codes) -> DataFrame:
    """The current observations: the latest update per (site, hour)."""
    rows = read_merged(spark, f"{out_dir}/observations", _update_schema(codes))
    return rows.select("site_id", "location_name", "lat", "lon", "ts", *[c for _, c in codes])


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA).dropDuplicates(
        ["payload_id"])


__all__ = ["start_payload_stream", "observation_table", "quarantined", "WIDE_OBSERVATIONS"]
