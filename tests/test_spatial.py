"""Distance, cell join, nearest-k and interpolation against brute force."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from stratus.functions.geo import haversine_km_py
from stratus.operators import spatial as sp
from stratus.plans import serving
from tests.conftest import data_dir


def test_haversine_known_distances(spark):
    df = spark.createDataFrame([(7.07, 125.61, 6.987, 125.273), (8.7, 124.75, 10.32, 123.90)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(sp.haversine_km("a", "b", "c", "d")).collect()]
    assert round(got[0], 2) == 38.32
    assert abs(got[1] - haversine_km_py(8.7, 124.75, 10.32, 123.90)) < 1e-9


def test_cell_join_equals_brute_force_including_poles_and_antimeridian(spark):
    # Made-up stations and requests spread over the globe, with points near
    # both poles and on both sides of the antimeridian.
    stations = [(lat, lon) for lat in (-89.5, -60.0, -3.0, 0.0, 45.0, 88.9, 89.9)
                for lon in (-179.9, -179.0, -100.0, 0.0, 90.0, 179.2, 179.95)]
    requests = [(i, lat, lon) for i, (lat, lon) in enumerate(
        [(-89.9, 10.0), (89.0, -170.0), (0.0, 179.99), (0.5, -179.99), (45.1, 0.1), (-3.0, 179.5),
         (60.0, 179.9), (-60.0, -179.5), (88.0, 0.0)])]
    st = spark.createDataFrame(stations, "lat double, lon double")
    rq = spark.createDataFrame(requests, "request_id long, latitude double, longitude double")
    for radius in (300.0, 1000.0):
        got = {(r.request_id, r.lat, r.lon) for r in sp.request_stations(rq, st, radius).collect()}
        want = {(i, a, b) for i, la, lo in requests for a, b in stations
                if haversine_km_py(la, lo, a, b) <= radius}
        assert got == want


def test_idw_example_and_exact_limit(spark):
    rows = [(1, "p", 0, 1.0, 0.0, 10.0, 1.0), (1, "p", 0, 2.0, 0.0, 20.0, 2.0),
            (1, "p", 0, 4.0, 0.0, 30.0, 4.0), (2, "p", 0, 0.01, 0.0, 5.0, 0.01),
            (2, "p", 0, 0.02, 1.0, 9.0, 0.02)]
    df = spark.createDataFrame(rows, "request_id long, parameter string, t long, lat double, "
                                     "lon double, forecast_value double, distance_km double")
    df = df.withColumns({"forecast_timestamp": F.timestamp_seconds("t"),
                         "prediction_interval_lower": F.col("forecast_value") - 1,
                         "prediction_interval_upper": F.col("forecast_value") + 1,
                         "standard_error": F.lit(1.0)})
    out = {r.request_id: r for r in sp.interpolate(sp.nearest_k(df)).collect()}
    assert math.isclose(out[1].forecast_value, 16.875 / 1.3125, rel_tol=1e-12)
    assert out[1].method == "idw" and out[1].n_points == 3
    # Exactly 0.01 km is not an exact match.
    assert out[2].method == "idw"


def test_two_phase_nearest_equals_full_ranking(spark):
    base = data_dir("odd")
    requests, candidates = serving.serving_inputs(spark, base)
    cols = ["request_id", "parameter", "forecast_timestamp", "rank", "lat", "lon",
            "forecast_value", "distance_km", "is_exact"]
    fast = sp.nearest_candidates(requests, candidates).select(*cols).toPandas()
    full = sp.nearest_k(sp.radius_join(requests, candidates)).select(*cols).toPandas()
    key = cols[:4]
    pd.testing.assert_frame_equal(fast.sort_values(key).reset_index(drop=True),
                                  full.sort_values(key).reset_index(drop=True))


def test_invalid_nearest_value_is_replaced_for_that_hour_only(spark):
    # Made-up forecast: four stations; the nearest holds the sentinel at 01:00.
    rows = []
    for h in range(3):
        for i, lat in enumerate([7.0, 7.1, 7.2, 7.3]):
            v = -999.0 if (i == 0 and h == 1) else float(10 * (i + 1))
            rows.append((h * 3600, lat, 125.0, "temperature", v, v - 1, v + 1, 0.9, 1.0))
    fc = spark.createDataFrame(rows, "t long, lat double, lon double, parameter string, "
                                     "forecast_value double, prediction_interval_lower double, "
                                     "prediction_interval_upper double, confidence_level double, "
                                     "standard_error double").withColumn(
        "forecast_timestamp", F.timestamp_seconds("t"))
    req = spark.createDataFrame([(1, 6.99, 125.0, 0, 7200)],
                                "request_id long, latitude double, longitude double, s long, e long")
    req = req.select("request_id", "latitude", "longitude",
                     F.timestamp_seconds("s").alias("start_ts"), F.timestamp_seconds("e").alias("end_ts"))
    got = sp.nearest_candidates(req, sp.valid_forecasts(fc)).orderBy("forecast_timestamp", "rank")
    by_hour = {}
    for r in got.collect():
        by_hour.setdefault(r.forecast_timestamp.hour if hasattr(r.forecast_timestamp, "hour") else 0,
                           []).append(r.lat)
    lats = [v for _, v in sorted(by_hour.items())]
    assert lats[0] == [7.0, 7.1, 7.2]
    assert lats[1] == [7.1, 7.2, 7.3]
    assert lats[2] == [7.0, 7.1, 7.2]


def test_requests_are_not_broadcast(spark):
    places = spark.range(20).select(F.col("id").alias("request_id"), F.col("id").cast("double").alias("latitude"),
                                    F.lit(0.0).alias("longitude"))
    stations = spark.range(20).select(F.col("id").cast("double").alias("lat"), F.lit(0.0).alias("lon"))
    plan = sp.request_stations(places, stations)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan


def test_requests_of_a_neighbourhood_share_the_values_of_its_stations(spark, monkeypatch):
    """Made-up requests in one place: a station's values are dealt once per share, also where a place has several."""
    requests = spark.range(40).selectExpr("id AS request_id", "0.1D * (id % 7) AS latitude", "0.2D AS longitude",
                                          "timestamp_seconds(3600 * (id % 3)) AS start_ts", "timestamp_seconds(18000) AS end_ts")
    candidates = spark.range(48).selectExpr(
        "double(id DIV 12) / 3 AS lat", "0D AS lon", "if(id % 2 = 0, 'wind', 'humidity') AS parameter",
        "timestamp_seconds(3600 * (id % 12 DIV 2)) AS forecast_timestamp", "double(id) AS forecast_value",
        "0D AS prediction_interval_lower", "1D AS prediction_interval_upper", "1D AS standard_error")
    want = sorted(map(tuple, sp.nearest_k(sp.radius_join(requests, candidates)).select(
        "request_id", "parameter", "forecast_timestamp", "rank", "lat", "forecast_value").collect()))
    for rows_per_task in (sp.ROWS_PER_TASK, 100):
        monkeypatch.setattr(sp, "ROWS_PER_TASK", rows_per_task)
        near = sp.nearest_candidates(requests, candidates)
        plan = near._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan[:plan.index("hashpartitioning(share")]  # read from the top down
        assert want == sorted(map(tuple, near.select(
            "request_id", "parameter", "forecast_timestamp", "rank", "lat", "forecast_value").collect()))
