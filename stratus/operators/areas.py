"""Values by area: forecasts on a regular grid of places, and rainfall compared between areas."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from stratus.functions.geo import EARTH_RADIUS_KM, KM_PER_DEGREE
from stratus.functions.values import is_valid
from stratus.operators import spatial as sp
from stratus.schemas import FORECAST_KEY, SERIES_KEY

AREA_DEGREES = (1, 4, 16)
POINTS_PER_DEGREE = 2
MAP_COLUMNS = [*SERIES_KEY, "forecast_timestamp", "forecast_value", "lower", "upper", "n_points", "nearest_km"]


def grid_points(places: DataFrame, radius_km: float = sp.RADIUS_KM) -> DataFrame:
    """The grid points that can lie within ``radius_km`` of a place, each once.

    They are whole multiples of half a degree, with longitudes from -180 up to but
    excluding 180, and longitude 0 alone at a pole.
    """
    n, around = POINTS_PER_DEGREE, 360 * POINTS_PER_DEGREE
    reach = radius_km / KM_PER_DEGREE + 1e-6
    top, bottom = F.least(F.col("lat") + reach, F.lit(90.0)), F.greatest(F.col("lat") - reach, F.lit(-90.0))
    rows = F.sequence(F.ceil(bottom * n).cast("int"), F.floor(top * n).cast("int"))
    # The widest point of the circle; one that holds a pole takes every longitude.
    ratio = math.sin(radius_km / EARTH_RADIUS_KM) / F.cos(F.radians("lat"))
    wide = F.when((F.abs("lat") + reach < 90) & (ratio < 1), F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) + 1e-6).otherwise(180.0)
    columns = F.sequence(F.ceil((F.col("lon") - wide) * n).cast("int"), F.floor((F.col("lon") + wide) * n).cast("int"))
    found = places.select(columns.alias("columns"), F.explode(rows).alias("y")).select("y", F.explode("columns").alias("x"))
    at_pole = F.abs("y") == 90 * n
    x = F.when(at_pole, 0).otherwise(F.pmod(F.col("x") + around // 2, F.lit(around)) - around // 2)
    return found.select("y", x.alias("x")).distinct().select((F.col("y") / n).alias("lat"), (F.col("x") / n).alias("lon"))


def map_tile(lat: Column, lon: Column) -> Column:
    """A grid point's place along a curve that keeps near places together: the bits of both coordinates in turn."""
    y = F.round((lat + 90) * POINTS_PER_DEGREE).cast("long")
    x = F.round((lon + 180) * POINTS_PER_DEGREE).cast("long")
    return sum((F.shiftleft(F.shiftright(y, bit).bitwiseAND(1), 2 * bit + 1)
                + F.shiftleft(F.shiftright(x, bit).bitwiseAND(1), 2 * bit) for bit in range(10)), F.lit(0).cast("long"))


def forecast_map(forecasts: DataFrame) -> DataFrame:
    """Every forecast hour interpolated at all grid points within reach of a forecast location."""
    candidates = sp.valid_forecasts(forecasts)
    span = candidates.agg(F.min("forecast_timestamp").alias("start_ts"), F.max("forecast_timestamp").alias("end_ts"))
    points = grid_points(candidates.select("lat", "lon").distinct())
    asked = points.select(map_tile(F.col("lat"), F.col("lon")).alias("request_id"), F.col("lat").alias("latitude"),
                          F.col("lon").alias("longitude"), span.select("start_ts").scalar().alias("start_ts"),
                          span.select("end_ts").scalar().alias("end_ts"))
    found = sp.interpolate(sp.nearest_candidates(asked, candidates))
    named = points.select(map_tile(F.col("lat"), F.col("lon")).alias("request_id"), "lat", "lon")
    return found.join(named, "request_id").withColumnRenamed("min_distance_km", "nearest_km").select(
        *MAP_COLUMNS, F.col("request_id").alias("tile"))


def compare_area_rainfall(forecasts: DataFrame, sizes: tuple[int, ...] = AREA_DEGREES) -> DataFrame:
    """Forecast rain per day and square area, at several sizes, with the wettest areas ranked first.

    Each size is a multiple of the one before, so larger areas add up smaller ones.
    Means are rounded to 1e-9 mm, so that the order of adding can't split a tie.
    """
    rain = (forecasts.where((F.col("parameter") == "precipitation") & is_valid("forecast_value"))
            .select(*FORECAST_KEY, "forecast_date", "forecast_value").dropDuplicates(FORECAST_KEY))
    days = rain.groupBy("lat", "lon", "forecast_date").agg(F.sum("forecast_value").alias("total"))
    # Longitude 180 is -180.
    east = F.when(F.col("lon") >= 180, F.col("lon") - 360).otherwise(F.col("lon"))
    parts = days.select(F.col("lat").alias("area_lat"), east.alias("area_lon"), "forecast_date", F.lit(1).cast("long").alias("locations"),
                        "total", F.col("total").alias("most"))
    levels = []
    for size in sizes:
        corner = [(F.floor(F.col(c) / size) * size).cast("int").alias(c) for c in ("area_lat", "area_lon")]
        parts = parts.groupBy(*corner, "forecast_date").agg(
            F.sum("locations").alias("locations"), F.sum("total").alias("total"), F.max("most").alias("most"))
        levels.append(parts.select(F.lit(size).alias("size_deg"), "*"))
    areas = levels[0]
    for level in levels[1:]:
        areas = areas.unionByName(level)
    areas = areas.withColumn("mean_rain_mm", F.round(F.col("total") / F.col("locations"), 9))
    by_day = Window.partitionBy("size_deg", "forecast_date").orderBy(F.desc("mean_rain_mm"))  # one row an area, so bounded
    return areas.select("size_deg", "area_lat", "area_lon", "forecast_date", "locations", "mean_rain_mm",
                        F.col("most").alias("max_rain_mm"), F.dense_rank().over(by_day).cast("int").alias("day_rank"))
