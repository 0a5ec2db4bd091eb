"""Forecast maps and means over boxes, against brute force. All places, forecasts and chunks are made up."""

from __future__ import annotations

import math
import random
import zlib
from datetime import datetime, timedelta

import numpy as np
import pytest

from stratus.functions.geo import haversine_km_py
from stratus.operators.areas import forecast_map, grid_points
from stratus.plans import serving
from stratus.sources.grid import box_means
from tests.conftest import data_dir

START = datetime(2026, 1, 1)
PLACES = [(0.2, 179.9), (0.9, -179.7), (0.4, 178.2), (88.9, 12.3), (-33.3, 151.2)]


def test_grid_points_cover_every_circle(spark):
    places = spark.createDataFrame(PLACES, "lat double, lon double")
    got = {(r["lat"], r["lon"]) for r in grid_points(places).collect()}
    every = [(y / 2, x / 2) for y in range(-180, 181) for x in range(-360, 360) if abs(y) < 180 or x == 0]
    near = {p for p in every if any(haversine_km_py(*p, *q) <= 300 for q in PLACES)}
    assert near <= got <= set(every) and len(got) < 3 * len(near)


def test_map_equals_brute_force(spark):
    r = random.Random(4)
    rows = [(lat, lon, "wind", START + timedelta(hours=h), None if r.random() < 0.2 else r.uniform(0, 9), 1.0, 2.0, 0.5)
            for lat, lon in PLACES[:4] for h in range(3)]
    frame = spark.createDataFrame(rows * 2, "lat double, lon double, parameter string, forecast_timestamp timestamp, "
                                  "forecast_value double, prediction_interval_lower double, prediction_interval_upper double, "
                                  "standard_error double")
    got = {(x["lat"], x["lon"], x["forecast_timestamp"]): x for x in forecast_map(frame).collect()}
    every = {(x["lat"], x["lon"]) for x in grid_points(frame.select("lat", "lon")).collect()}
    want = 0
    for lat, lon in every:
        for hour in {row[3] for row in rows}:
            near = sorted((haversine_km_py(lat, lon, a, b), v) for a, b, _, t, v, *_ in rows if t == hour and v is not None)[:3]
            near = [x for x in near if x[0] <= 300]
            if near:
                want += 1
                x = got[lat, lon, hour]
                weights = [1 / d ** 2 for d, _ in near]
                assert x["n_points"] == len(near) and math.isclose(x["nearest_km"], near[0][0])
                assert math.isclose(x["forecast_value"], sum(w * v for w, (_, v) in zip(weights, near)) / sum(weights))
    assert want == len(got)


def test_one_place_is_found_without_reading_the_map(spark):
    published = serving.publish_forecast_map(spark, data_dir("sf0.001"))
    place = published.select("lat", "lon").first()
    rows = serving.forecast_at(spark, place["lat"] + 0.1, place["lon"] - 0.1)
    assert sorted(rows.collect()) == sorted(published.where((published.lat == place["lat"]) & (published.lon == place["lon"])).collect())
    assert "EqualTo(tile," in rows._jdf.queryExecution().toString()  # so Parquet skips blocks by their range of tiles
    spans = spark.table(serving.MAP_TABLE).selectExpr("tile", "_metadata.file_path AS file").groupBy("file").agg({"tile": "max"})
    assert spans.count() == 1 or rows.select("_metadata.file_path").distinct().count() == 1


@pytest.mark.parametrize("codec", ["raw", "zlib"])
def test_box_means(spark, codec):
    r = np.random.default_rng(6)
    chunks, cells = [], []
    for k, (lat, lon) in enumerate([(10.0, 178.9), (10.0, -180.0), (10.5, -180.0), (-5.0, 30.0)]):
        data = np.where(r.random((2, 5, 12)) < 0.4, 0, r.random((2, 5, 12)) * 9).astype("<f4")
        data[r.random(data.shape) < 0.1] = np.nan
        if k == 3:
            data[:] = 0.0
            data[0, 4, 11] = 0.1  # outside the boxes, before which the rest adds up to zero
        cells += [(t, round(lat + i / 10, 4), round(lon + j / 10, 4), float(data[t, i, j])) for t, i, j in np.ndindex(data.shape)]
        packed = data.tobytes() if codec == "raw" else zlib.compress(data.tobytes())
        chunks += [(k, "rain", START, 2, lat, lon, 0.1, 5, 12, codec, bytearray(packed))] * (1 + k % 2)
    chunks.append((9, "rain", START, 2, 10.0, 178.9, 0.1, 5, 12, codec, bytearray(b"cut")))
    boxes = [(1, 10.1, 10.3, 179.5, 180.4), (2, 10.1, 10.3, -180.5, -179.6), (3, 9.0, 11.0, 178.0, 182.0), (4, -5.0, -4.7, 30.0, 31.0),
             (5, 50.0, 51.0, 0.0, 1.0)]
    got = {(x["box_id"], x["ts"]): x for x in box_means(
        spark.createDataFrame(chunks, "chunk_id long, variable string, time_start timestamp, n_time int, lat_start double, "
                              "lon_start double, step_deg double, n_lat int, n_lon int, codec string, data binary"),
        spark.createDataFrame(boxes, "box_id long, lat_min double, lat_max double, lon_min double, lon_max double")).collect()}
    assert {b for b, _ in got} == {1, 2, 3, 4}
    for box, south, north, west, east in boxes[:4]:
        for t in range(2):
            inside = [v for hour, lat, lon, v in cells if hour == t and south <= lat <= north
                      and any(west <= round(lon + turn, 4) <= east for turn in (-360, 0, 360))]
            known = [v for v in inside if not math.isnan(v)]
            x = got[box, START + timedelta(hours=t)]
            assert (x["all_cells"], x["valid_cells"]) == (len(inside), len(known))
            assert math.isclose(x["area_mean"], sum(known) / len(known), rel_tol=1e-12) and (any(known) or x["area_mean"] == 0)
