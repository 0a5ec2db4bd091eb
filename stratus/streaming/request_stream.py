"""Continuous activity assessment against the current forecast table.

Requests arrive as a file stream; the forecast, hazard rules and keywords are
static tables. Ranking the nearest forecast locations needs a window that
Structured Streaming does not run on an unbounded stream, so each
micro-batch is assessed as a bounded DataFrame inside ``foreachBatch`` with
exactly the batch operators. Verdicts and rejected requests land in folders
keyed by the batch id (written once, see ``write_batch_once``); progress is
kept in the checkpoint. A verdict depends only on its request and the static
tables, so a retry yields the same verdict and the answer table keeps one per
request id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stratus.operators import requests as rq
from stratus.operators import risk as rk
from stratus.operators import spatial as sp
from stratus.schemas import REQUESTS
from stratus.streaming.batches import read_batches, write_batch_once

ANSWER_SCHEMA = ("request_id bigint, family string, worst_severity int, risk_level string, "
                 "suitable boolean, concerns array<string>, recommendation string, "
                 "batch_id bigint")
REJECT_SCHEMA = "request_id bigint, reasons array<string>, batch_id bigint"
FIELDS = ["request_id", "location_name", "latitude", "longitude", "start_ts", "end_ts",
          "duration_hours", "activity_type"]


def assess_batch(requests: DataFrame, candidates: DataFrame, rules: DataFrame,
                 keywords: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(verdicts, rejected) for a bounded frame of requests."""
    checked = rq.validate_requests(requests)
    rejected = checked.filter(~F.col("valid")).select("request_id", "reasons")
    valid = rk.classify_activity(checked.filter("valid").select(*FIELDS), keywords)
    interp = sp.interpolate(sp.nearest_candidates(valid, candidates))
    verdicts = rk.assess(rk.hourly_hazards(interp, valid, rules), valid)
    return verdicts, rejected


def start_request_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                         forecasts: DataFrame, rules: DataFrame, keywords: DataFrame,
                         file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                         available_now: bool = True):
    reader = spark.readStream.schema(REQUESTS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(landing_dir)
    candidates = sp.valid_forecasts(forecasts)

    def handle(batch: DataFrame, batch_id: int) -> None:
        verdicts, rejected = assess_batch(batch, candidates, rules, keywords)
        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        write_batch_once(verdicts.select("*", tag), f"{out_dir}/answers", batch_id)
        write_batch_once(rejected.select("*", tag), f"{out_dir}/rejected", batch_id)

    writer = (source.writeStream.foreachBatch(handle)
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _first_per_request(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("request_id").orderBy("batch_id")
    return (df.withColumn("_n", F.row_number().over(w)).filter("_n = 1")
            .drop("_n", "batch_id"))


def answers(spark: SparkSession, out_dir: str) -> DataFrame:
    """One verdict per request id: the first batch that answered it."""
    return _first_per_request(read_batches(spark, f"{out_dir}/answers", ANSWER_SCHEMA))


def rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    return _first_per_request(read_batches(spark, f"{out_dir}/rejected", REJECT_SCHEMA))
