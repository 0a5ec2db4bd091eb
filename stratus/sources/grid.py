"""Gridded hourly fields stored as compressed (time, lat, lon) chunks.

A chunk row carries its origin, step and shape plus a little-endian float32
array in C order, raw or zlib-compressed. Chunks are first pruned by their
metadata columns (pushed into the Parquet scan), then decoded in parallel with
NumPy inside ``mapInPandas``: only the bytes of chunks that can intersect the
requested box and time range are read and inflated.
"""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, functions as F

from stratus.operators.sizing import spread_scan

# Task code of this module travels with the job, so executors need no copy
# of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_SCHEMA = "chunk_id bigint, ts timestamp, lat double, lon double, value double"
PARTIAL_SCHEMA = ("chunk_id bigint, ts timestamp, value_sum double, valid_cells bigint, "
                  "all_cells bigint, reason string")
BOX_SCHEMA = ("chunk_id bigint, box_id bigint, turn int, ts timestamp, value_sum double, valid_cells bigint, "
              "all_cells bigint")
BOXES_AT_ONCE = 1000


class Box:
    """Inclusive bounds; ``None`` leaves a side open."""

    def __init__(self, lat_min=None, lat_max=None, lon_min=None, lon_max=None,
                 time_from=None, time_to=None):
        self.lat_min, self.lat_max = lat_min, lat_max
        self.lon_min, self.lon_max = lon_min, lon_max
        self.time_from = _ts(time_from, end=False)
        self.time_to = _ts(time_to, end=True)


def _ts(value, end: bool):
    """A bound as a UTC timestamp; a date-only end covers the whole day."""
    if value is None:
        return None
    text = str(value)
    t = pd.Timestamp(text)
    t = t.tz_localize("UTC") if t.tzinfo is None else t.tz_convert("UTC")
    if end and len(text) <= 10:
        t = t + pd.Timedelta(days=1) - pd.Timedelta(microseconds=1)
    return t


def prune_chunks(chunks: DataFrame, variable: str, box: Box) -> DataFrame:
    """Chunks of ``variable`` whose extent can meet the box (metadata only)."""
    c = chunks.filter(F.col("variable") == variable)
    span_end = F.timestamp_add("HOUR", F.col("n_time") - 1, F.col("time_start"))
    lat_end = F.col("lat_start") + (F.col("n_lat") - 1) * F.col("step_deg")
    lon_end = F.col("lon_start") + (F.col("n_lon") - 1) * F.col("step_deg")
    eps = 1e-6
    if box.time_from is not None:
        c = c.filter(span_end >= F.lit(box.time_from.to_pydatetime()))
    if box.time_to is not None:
        c = c.filter(F.col("time_start") <= F.lit(box.time_to.to_pydatetime()))
    if box.lat_min is not None:
        c = c.filter(lat_end >= box.lat_min - eps)
    if box.lat_max is not None:
        c = c.filter(F.col("lat_start") <= box.lat_max + eps)
    if box.lon_min is not None:
        c = c.filter(lon_end >= box.lon_min - eps)
    if box.lon_max is not None:
        c = c.filter(F.col("lon_start") <= box.lon_max + eps)
    return c


def _decode(row) -> tuple[np.ndarray | None, str | None]:
    shape = (int(row.n_time), int(row.n_lat), int(row.n_lon))
    data = bytes(row.data)
    if row.codec == "zlib":
        try:
            data = zlib.decompress(data)
        except zlib.error:
            return None, "decompress_error"
    elif row.codec != "raw":
        return None, "unknown_codec"
    if len(data) != shape[0] * shape[1] * shape[2] * 4:
        return None, "size_mismatch"
    return np.frombuffer(data, dtype="<f4").reshape(shape).astype(np.float64), None


def _selection(row, box: Box):
    """Selected time, latitude and longitude indexes and coordinates of one chunk."""
    t0 = pd.Timestamp(row.time_start)
    t0 = t0.tz_localize("UTC") if t0.tzinfo is None else t0.tz_convert("UTC")
    hours = t0 + pd.to_timedelta(np.arange(int(row.n_time)), unit="h")
    lats = np.round(row.lat_start + np.arange(int(row.n_lat)) * row.step_deg, 4)
    lons = np.round(row.lon_start + np.arange(int(row.n_lon)) * row.step_deg, 4)
    t_ok = np.ones(len(hours), bool)
    if box.time_from is not None:
        t_ok &= hours >= box.time_from
    if box.time_to is not None:
        t_ok &= hours <= box.time_to
    la_ok = np.ones(len(lats), bool)
    if box.lat_min is not None:
        la_ok &= lats >= box.lat_min
    if box.lat_max is not None:
        la_ok &= lats <= box.lat_max
    lo_ok = np.ones(len(lons), bool)
    if box.lon_min is not None:
        lo_ok &= lons >= box.lon_min
    if box.lon_max is not None:
        lo_ok &= lons <= box.lon_max
    return hours, lats, lons, t_ok, la_ok, lo_ok


def _naive_utc(values) -> pd.Series:
    return pd.Series(pd.to_datetime(values, utc=True)).dt.tz_localize(None)


def hourly_partials(chunks: DataFrame, box: Box) -> DataFrame:
    """Per chunk and hour: sum and count of valid cells and count of all selected cells.

    The area mean is reduced inside the decoding task, so a chunk of
    24 x lat x lon cells leaves it as 24 small rows. A bad chunk yields one
    row with its reason and no hour.
    """
    def run(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                arr, reason = _decode(row)
                if reason:
                    out.append((row.chunk_id, pd.NaT, np.nan, 0, 0, reason))
                    continue
                hours, _, _, t_ok, la_ok, lo_ok = _selection(row, box)
                if not (t_ok.any() and la_ok.any() and lo_ok.any()):
                    continue
                sub = arr[t_ok][:, la_ok][:, :, lo_ok]
                valid = ~np.isnan(sub)
                sums = np.where(valid, sub, 0.0).sum(axis=(1, 2))
                counts = valid.sum(axis=(1, 2))
                n_all = int(la_ok.sum() * lo_ok.sum())
                for h, s, c in zip(hours[t_ok], sums, counts):
                    out.append((row.chunk_id, h, float(s), int(c), n_all, None))
            frame = pd.DataFrame(out, columns=["chunk_id", "ts", "value_sum", "valid_cells",
                                               "all_cells", "reason"])
            frame["ts"] = _naive_utc(frame["ts"])
            yield frame
    return spread_scan(chunks, "chunk_id").mapInPandas(run, PARTIAL_SCHEMA)


def decode_cells(chunks: DataFrame, box: Box) -> DataFrame:
    """One row per selected cell and hour; NaN cells become null. Bad chunks are skipped."""
    def run(batches):
        for pdf in batches:
            parts = []
            for row in pdf.itertuples(index=False):
                arr, reason = _decode(row)
                if reason:
                    continue
                hours, lats, lons, t_ok, la_ok, lo_ok = _selection(row, box)
                if not (t_ok.any() and la_ok.any() and lo_ok.any()):
                    continue
                sub = arr[t_ok][:, la_ok][:, :, lo_ok]
                hh, yy, xx = np.meshgrid(np.arange(t_ok.sum()), lats[la_ok], lons[lo_ok],
                                         indexing="ij")
                vals = sub.ravel()
                parts.append(pd.DataFrame({
                    "chunk_id": row.chunk_id,
                    "ts": pd.DatetimeIndex(hours[t_ok])[hh.ravel()],
                    "lat": yy.ravel(), "lon": xx.ravel(),
                    "value": vals.astype("float64")}))
            if parts:
                frame = pd.concat(parts, ignore_index=True)
                frame["ts"] = _naive_utc(frame["ts"])
                yield frame
    return spread_scan(chunks, "chunk_id").mapInPandas(run, CELL_SCHEMA)


def _crossing_tiles(low: Column, high: Column) -> Column:
    """The whole degrees that a stretch of latitude or longitude touches."""
    return F.sequence(F.floor(low).cast("int"), F.floor(high).cast("int"))


def boxes_by_chunk(chunks: DataFrame, boxes: DataFrame) -> DataFrame:
    """The boxes that can meet each chunk, as lists of at most ``BOXES_AT_ONCE``, from positions alone.

    ``boxes`` has ``box_id``, ``lat_min``, ``lat_max``, ``lon_min`` and ``lon_max``; longitudes can
    pass 180 on either side.
    """
    def tiles(rows: DataFrame, *kept: str) -> DataFrame:
        return (rows.select(*kept, F.explode(_crossing_tiles(F.col("lat_min") - 1e-3, F.col("lat_max") + 1e-3)).alias("y"),
                            _crossing_tiles(F.col("lon_min") - 1e-3, F.col("lon_max") + 1e-3).alias("xs"))
                .withColumn("x", F.explode("xs")).drop("xs").withColumn("x", F.pmod("x", F.lit(360))))

    extent = chunks.select("chunk_id", F.col("lat_start").alias("lat_min"), F.col("lon_start").alias("lon_min"),
                           (F.col("lat_start") + (F.col("n_lat") - 1) * F.col("step_deg")).alias("lat_max"),
                           (F.col("lon_start") + (F.col("n_lon") - 1) * F.col("step_deg")).alias("lon_max")).distinct()
    box = F.struct("box_id", "lat_min", "lat_max", "lon_min", "lon_max").alias("box")
    pairs = (tiles(extent, "chunk_id").join(tiles(boxes.select("*", box), "box"), ["y", "x"])
             .select("chunk_id", "box").distinct())
    place = F.row_number().over(Window.partitionBy("chunk_id").orderBy("box.box_id"))
    return (pairs.withColumn("list", F.floor(place / BOXES_AT_ONCE)).groupBy("chunk_id", "list")
            .agg(F.collect_list("box").alias("boxes")).drop("list"))


def _running_sums(values: np.ndarray) -> np.ndarray:
    """Sums of all cells before each latitude and longitude, per hour."""
    return np.pad(values.cumsum(axis=1).cumsum(axis=2), ((0, 0), (1, 0), (1, 0)))


def box_means(chunks: DataFrame, boxes: DataFrame) -> DataFrame:
    """Hourly mean over the cells of every box: ``box_id``, ``ts``, ``area_mean``, ``valid_cells``, ``all_cells``.

    A chunk is decoded once for up to ``BOXES_AT_ONCE`` boxes. Its running sums give any
    box within it from four corners. Longitudes 360 degrees apart are the same.
    """
    def run(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                arr, reason = _decode(row)
                if reason:
                    continue
                hours, lats, lons, *_ = _selection(row, Box())
                valid = ~np.isnan(arr)
                # Rainy cells are counted as well: sums of a dry box can differ from zero in their last digits.
                sums, counts, wet = (_running_sums(x) for x in (np.where(valid, arr, 0.0), valid.astype(np.int64),
                                                                (valid & (arr != 0)).astype(np.int64)))
                for box in row.boxes:
                    south, north = np.searchsorted(lats, np.round(box["lat_min"], 4)), np.searchsorted(lats, np.round(box["lat_max"], 4), "right")
                    for turn in (-360, 0, 360):
                        west = np.searchsorted(lons, np.round(box["lon_min"] + turn, 4))
                        east = np.searchsorted(lons, np.round(box["lon_max"] + turn, 4), "right")
                        if south >= north or west >= east:
                            continue
                        total, known, rainy = (x[:, north, east] - x[:, south, east] - x[:, north, west] + x[:, south, west]
                                               for x in (sums, counts, wet))
                        out.append(pd.DataFrame({
                            "chunk_id": row.chunk_id, "box_id": box["box_id"], "turn": turn, "ts": hours,
                            "value_sum": np.where(rainy > 0, total, 0.0), "valid_cells": known,
                            "all_cells": (north - south) * (east - west)}))
            if out:
                frame = pd.concat(out, ignore_index=True)
                frame["ts"] = _naive_utc(frame["ts"])
                yield frame

    parts = (chunks.join(boxes_by_chunk(chunks, boxes), "chunk_id").mapInPandas(run, BOX_SCHEMA)
             .dropDuplicates(["chunk_id", "box_id", "turn", "ts"]))  # repeated chunks
    total = parts.groupBy("box_id", "ts").agg(*[F.sum(c).alias(c) for c in ("value_sum", "valid_cells", "all_cells")])
    return total.select("box_id", "ts", F.when(F.col("valid_cells") > 0, F.col("value_sum") / F.col("valid_cells")).alias("area_mean"),
                        "valid_cells", "all_cells")


def values_at_places(chunks: DataFrame, places: DataFrame) -> DataFrame:
    """The values of the cells that hold each place: ``place_id``, ``ts``, ``value``, without NaN.

    ``places`` has ``place_id``, ``lat`` and ``lon``. A cell reaches half a step to each side
    and includes its lower edges. Only chunks near a place are decoded. Where chunks overlap,
    the one with the greatest id counts. Longitudes 360 degrees apart are the same.
    """
    def run(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                arr, reason = _decode(row)
                if reason:
                    continue
                hours, lats, lons, *_ = _selection(row, Box())
                half = row.step_deg / 2
                for box in row.boxes:
                    lat, lon = ((box[f"{c}_min"] + box[f"{c}_max"]) / 2 for c in ("lat", "lon"))
                    y = _holding(lats, half, lat)
                    x = np.concatenate([_holding(lons, half, lon + turn) for turn in (-360, 0, 360)])
                    if len(y) and len(x):
                        out.append(pd.DataFrame({"chunk_id": row.chunk_id, "place_id": box["box_id"], "ts": hours,
                                                 "value": arr[:, y[0], x[0]]}).dropna(subset="value"))
            if out:
                frame = pd.concat(out, ignore_index=True)
                frame["ts"] = _naive_utc(frame["ts"])
                yield frame

    step = chunks.select(F.max("step_deg")).scalar()
    edges = [(F.round(c, 4) + sign * step).alias(f"{c}_{side}") for c in ("lat", "lon") for sign, side in ((-1, "min"), (1, "max"))]
    boxes = places.where("lat IS NOT NULL AND lon IS NOT NULL").select(F.col("place_id").alias("box_id"), *edges).distinct()
    found = chunks.join(boxes_by_chunk(chunks, boxes), "chunk_id").mapInPandas(
        run, "chunk_id bigint, place_id bigint, ts timestamp, value double")
    return (found.groupBy("place_id", "ts").agg(F.max(F.struct("chunk_id", "value")).alias("last"))
            .select("place_id", "ts", "last.value"))


def _holding(cells: np.ndarray, half: float, at: float) -> np.ndarray:
    """Which cells of one axis hold a coordinate, at four decimals."""
    at = np.round(at, 4)
    return np.flatnonzero((np.round(cells - half, 4) <= at) & (at < np.round(cells + half, 4)))


def area_mean(partials: DataFrame) -> DataFrame:
    """Hourly unweighted mean of valid cells over all chunks.

    Repeated chunks produce identical partial rows; they are collapsed on
    (chunk_id, ts) before the final sum, on the small partial rows rather
    than on the chunk bytes.
    """
    good = partials.filter(F.col("reason").isNull()).dropDuplicates(["chunk_id", "ts"])
    out = good.groupBy("ts").agg(F.sum("value_sum").alias("s"),
                                 F.sum("valid_cells").alias("valid_cells"),
                                 F.sum("all_cells").alias("all_cells"))
    mean = F.when(F.col("valid_cells") > 0, F.col("s") / F.col("valid_cells"))
    return out.select("ts", mean.alias("precip_mean_mm"),
                      F.col("valid_cells").cast("bigint"), F.col("all_cells").cast("bigint"))


def bad_chunks(partials: DataFrame) -> DataFrame:
    return (partials.filter(F.col("reason").isNotNull())
            .select("chunk_id", "reason").dropDuplicates(["chunk_id"]))


def subset_grid(chunks: DataFrame, variable: str, box: Box) -> DataFrame:
    """One variable cut to a box and time range, one row per cell and hour."""
    pruned = prune_chunks(chunks, variable, box).dropDuplicates(["chunk_id"])
    return decode_cells(pruned, box).select("ts", "lat", "lon", "value")
