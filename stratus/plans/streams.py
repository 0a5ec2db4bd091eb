"""Streaming jobs over a landing folder (the table folder itself)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.plans.ingest import fetched_codes
from stratus.session import job_dir, use_utc
from stratus.sources.tables import Tables, table_path
from stratus.streaming import payload_stream, request_stream


def _landing(spark: SparkSession, base_dir: str, table: str) -> tuple[str, str]:
    """The folder and file pattern that a table's files land under.

    A table is a folder of part files or, when small, one file beside others.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, table))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (str(path), "*.parquet") if files.getFileStatus(path).isDirectory() else (base_dir, f"{table}*.parquet")


def stream_ingest_payloads(spark: SparkSession, base_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest every landed payload file, resuming from the last committed batch."""
    use_utc(spark)
    codes = fetched_codes(Tables(spark, base_dir).param_codes)
    out = f"{job_dir(spark, 'stream_ingest_payloads', base_dir)}/log"
    folder, pattern = _landing(spark, base_dir, "point_payloads")
    q = payload_stream.start_payload_stream(spark, folder, out, codes, file_glob=pattern,
                                            max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return payload_stream.observation_table(spark, out, codes)


def stream_assess_requests(spark: SparkSession, base_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Assess every landed request file against the current forecast."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    out = f"{job_dir(spark, 'stream_assess_requests', base_dir)}/log"
    folder, pattern = _landing(spark, base_dir, "activity_requests")
    q = request_stream.start_request_stream(
        spark, folder, out, t.forecast_hours, t.hazard_rules, t.activity_keywords,
        file_glob=pattern, max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return request_stream.answers(spark, out).select(
        "request_id", "family", "worst_severity", "risk_level", "suitable", "concerns")
