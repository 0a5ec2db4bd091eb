"""A gridded store read where it lies: a folder per variable, a file per chunk.

A file holds a chunk's bytes alone. Its name tells the rest:
``{chunk_id}_{first hour as yyyyMMddHH}_{hours}_{south}_{west}_{step}_{rows}_{columns}.{codec}``,
with codec ``raw`` or ``zlib``. Other files are ignored.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F

from stratus.operators.sizing import spread
from stratus.sources.grid import Box, _decode, _selection, prune_chunks

# Task code of this module travels with the job, so executors need no copy of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NAME = r"^\d+_\d{10}_\d+_[-.\d]+_[-.\d]+_[.\d]+_\d+_\d+\.(raw|zlib)$"
DAY_SCHEMA = "chunk_id bigint, lat double, lon double, rain_date date, first_hour int, hours array<float>, reason string"


def chunk_name() -> F.Column:
    """The file name of a chunk, from the columns of a chunk table."""
    return F.concat(F.concat_ws("_", "chunk_id", F.date_format("time_start", "yyyyMMddHH"), "n_time", *[
        F.col(c).cast("decimal(12,6)") for c in ("lat_start", "lon_start", "step_deg")], "n_lat", "n_lon"), F.lit("."), "codec")


def read_chunk_files(spark: SparkSession, folder: str, variable: str, box: Box) -> DataFrame:
    """The chunks of ``variable`` that can meet the box, as rows of a chunk table.

    Names are judged before any file is opened, so files outside the box are never read.
    """
    files = spark.read.format("binaryFile").load(f"{folder}/{variable}")
    name = F.col("_metadata.file_name")
    stem = F.regexp_replace(name, r"\.[a-z]+$", "")
    fields = [("chunk_id", "bigint"), ("time_start", None), ("n_time", "int"), ("lat_start", "double"), ("lon_start", "double"),
              ("step_deg", "double"), ("n_lat", "int"), ("n_lon", "int")]
    parts = [F.try_to_timestamp(F.split_part(stem, F.lit("_"), F.lit(i)), F.lit("yyyyMMddHH")).alias(c) if kind is None
             else F.split_part(stem, F.lit("_"), F.lit(i)).try_cast(kind).alias(c) for i, (c, kind) in enumerate(fields, 1)]
    chunks = files.where(name.rlike(NAME)).select(
        F.lit(variable).alias("variable"), *parts, F.regexp_extract(name, r"\.([a-z]+)$", 1).alias("codec"), F.col("content").alias("data"))
    return prune_chunks(chunks, variable, box)


def days_of_cells(chunks: DataFrame, box: Box) -> DataFrame:
    """One row per chunk, selected cell and day with its hourly values; a bad chunk gives one row with its reason."""
    def run(batches):
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                arr, reason = _decode(row)
                if reason:
                    yield pd.DataFrame({"chunk_id": [row.chunk_id], "lat": np.nan, "lon": np.nan, "rain_date": None, "first_hour": 0,
                                        "hours": None, "reason": reason})
                    continue
                hours, lats, lons, t_ok, la_ok, lo_ok = _selection(row, box)
                for day in hours[t_ok].normalize().unique() if la_ok.any() and lo_ok.any() else ():
                    chosen = t_ok & (hours.normalize() == day)
                    values = arr[chosen][:, la_ok][:, :, lo_ok].astype("f4")
                    y, x = np.meshgrid(lats[la_ok], lons[lo_ok], indexing="ij")
                    yield pd.DataFrame({"chunk_id": row.chunk_id, "lat": y.ravel(), "lon": x.ravel(), "rain_date": day.date(),
                                        "first_hour": hours[chosen][0].hour, "hours": list(values.reshape(len(values), -1).T), "reason": None})
    return chunks.mapInPandas(run, DAY_SCHEMA)


def daily_rain(days: DataFrame) -> DataFrame:
    """Rain of each cell and day. Where chunks overlap, an hour takes the known value of the greatest chunk id.

    Rows travel with a day's hours packed, once; both groupings then use that layout.
    """
    cell = ["lat", "lon", "rain_date"]
    known = F.when(F.col("value").isNotNull() & ~F.isnan("value"), F.struct("chunk_id", F.col("value").cast("double").alias("value")))
    hours = (spread(days.where("reason IS NULL"), *cell, rows=days.count() * 24)
             .select(*cell, "chunk_id", "first_hour", F.posexplode("hours").alias("place", "value"))
             .groupBy(*cell, (F.col("first_hour") + F.col("place")).alias("hour")).agg(F.max(known).alias("last")))
    return hours.groupBy(*cell).agg(F.sum("last.value").alias("rain_mm"), F.count("last.value").alias("valid_hours"),
                                    F.count(F.lit(1)).alias("all_hours"))
