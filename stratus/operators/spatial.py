"""Point forecasts at arbitrary coordinates: radius join, nearest-k and IDW.

A whole table of requests is answered in one plan:

1. Requests meet *distinct forecast locations* (stations) through an
   equi-join on coarse grid cells; the exact great-circle test runs once per
   (request, station) pair, never once per forecast row.
2. Each pair is expanded to the whole hours of its time range (clipped to the
   hours the forecast covers), so the time condition becomes an equi-join on
   (lat, lon, hour) with a residual range filter.
3. The three nearest candidates per (request, parameter, hour) are kept with a
   ranked window (Spark plans a partial group limit before the shuffle), and
   inverse-distance weighting is one aggregate over them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from stratus.functions.calendar import truncate_hour
from stratus.functions.geo import EARTH_RADIUS_KM, KM_PER_DEGREE, haversine_km
from stratus.functions.values import is_valid
from stratus.operators.sizing import ROWS_PER_TASK, growing, spread
from stratus.sources.stored import store
from stratus.schemas import FORECAST_KEY, PARAMETERS

RADIUS_KM = 300.0
K_NEAREST = 3
EXACT_KM = 0.01
IDW_POWER = 2

CANDIDATE_COLUMNS = ["lat", "lon", "parameter", "forecast_timestamp", "forecast_value",
                     "prediction_interval_lower", "prediction_interval_upper",
                     "standard_error"]


def valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Forecast rows with a real value, repeats included: the interpolation candidates."""
    return forecasts.select(*CANDIDATE_COLUMNS).filter(is_valid("forecast_value"))


def needed_forecasts(requests: DataFrame, candidates: DataFrame, pairs: DataFrame) -> DataFrame:
    """The candidates that any request can use, each once, stored for further steps.

    The requests' time span reaches the scan as a filter, so other dates are
    skipped, and only locations near a request pass. Removing repeats and
    everything after it work on these rows alone.
    """
    span = requests.agg(F.min("start_ts").alias("t0"), F.max("end_ts").alias("t1"))
    return store(candidates
                 .filter(F.col("forecast_timestamp").between(span.select("t0").scalar(), span.select("t1").scalar()))
                 .join(pairs.select("lat", "lon").distinct(), ["lat", "lon"], "left_semi")
                 .dropDuplicates(FORECAST_KEY), "near-forecasts")


def _cell_size_deg(radius_km: float) -> float:
    return float(max(1, math.ceil(radius_km / KM_PER_DEGREE)))


def _station_cells(stations: DataFrame, cell: float) -> DataFrame:
    n_lat, n_lon = int(math.ceil(180 / cell)), int(math.ceil(360 / cell))
    lat_cell = F.least(F.greatest(F.floor((F.col("lat") + 90) / cell), F.lit(0)), F.lit(n_lat - 1))
    lon_cell = F.pmod(F.floor((F.col("lon") + 180) / cell), F.lit(n_lon))
    return stations.withColumns({"cell_lat": lat_cell.cast("int"), "cell_lon": lon_cell.cast("int")})


def _request_cells(req: DataFrame, radius_km: float, cell: float) -> DataFrame:
    """Every grid cell a request's search circle can touch.

    Latitude spans +-radius; longitude spans the widest point of the spherical
    cap, asin(sin(r/R) / cos(lat)), wrapped across the antimeridian. A cap
    holding a pole takes every longitude cell.
    """
    n_lat, n_lon = int(math.ceil(180 / cell)), int(math.ceil(360 / cell))
    dlat = radius_km / KM_PER_DEGREE
    lat = F.col("latitude")
    lon = F.col("longitude")
    lat_lo = F.greatest(F.floor((lat - dlat + 90) / cell), F.lit(0))
    lat_hi = F.least(F.floor((lat + dlat + 90) / cell), F.lit(n_lat - 1))
    ratio = F.lit(math.sin(radius_km / EARTH_RADIUS_KM)) / F.cos(F.radians(lat))
    polar = (lat + dlat >= 90) | (lat - dlat <= -90) | (ratio >= 0.999999)
    dlon = F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) + F.lit(1e-6)
    lon_lo = F.floor((lon - dlon + 180) / cell)
    lon_hi = F.floor((lon + dlon + 180) / cell)
    all_lon = polar | (lon_hi - lon_lo + 1 >= n_lon)
    lon_cells = F.when(all_lon, F.sequence(F.lit(0), F.lit(n_lon - 1))).otherwise(
        F.transform(F.sequence(lon_lo.cast("int"), lon_hi.cast("int")),
                    lambda x: F.pmod(x, F.lit(n_lon))))
    return (req.withColumn("cell_lat", F.explode(F.sequence(lat_lo.cast("int"), lat_hi.cast("int"))))
            .withColumn("cell_lon", F.explode(lon_cells)))


def request_stations(requests: DataFrame, stations: DataFrame,
                     radius_km: float = RADIUS_KM) -> DataFrame:
    """(request, station) pairs within ``radius_km`` (inclusive), with distance.

    ``requests`` needs request_id, latitude, longitude; ``stations`` lat, lon.
    """
    cell = _cell_size_deg(radius_km)
    st = _station_cells(stations.select("lat", "lon").distinct(), cell)
    rq = _request_cells(requests.select("request_id", "latitude", "longitude"), radius_km, cell)
    pairs = growing(rq).join(st, ["cell_lat", "cell_lon"])
    dist = haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    return (pairs.withColumn("distance_km", dist)
            .filter(F.col("distance_km") <= radius_km)
            .select("request_id", "lat", "lon", "distance_km"))


def radius_join(requests: DataFrame, candidates: DataFrame,
                radius_km: float = RADIUS_KM) -> DataFrame:
    """Every valid forecast row within the radius and inside [start_ts, end_ts].

    ``requests``: request_id, latitude, longitude, start_ts, end_ts.
    ``candidates``: output of :func:`valid_forecasts`.
    """
    requests = spread(requests, "request_id")
    stations = candidates.select("lat", "lon").distinct()
    pairs = request_stations(requests, stations, radius_km)
    candidates = needed_forecasts(requests, candidates, pairs)
    span = candidates.agg(F.min("forecast_timestamp").alias("t0"),
                          F.max("forecast_timestamp").alias("t1"))
    t0 = span.select("t0").scalar()
    t1 = span.select("t1").scalar()
    win = requests.select("request_id", "start_ts", "end_ts")
    pair_hours = (pairs.join(growing(win), "request_id")
                  .withColumn("hour", F.explode(_request_hours(t0, t1))))
    cand = candidates.withColumn("hour", truncate_hour("forecast_timestamp"))
    joined = growing(pair_hours).join(cand, ["lat", "lon", "hour"])
    return (joined.filter(F.col("forecast_timestamp").between(F.col("start_ts"), F.col("end_ts")))
            .select("request_id", "lat", "lon", "parameter", "forecast_timestamp",
                    "forecast_value", "prediction_interval_lower", "prediction_interval_upper",
                    "standard_error", "distance_km"))


def _request_hours(t0, t1) -> F.Column:
    lo = truncate_hour(F.greatest(F.col("start_ts"), t0))
    hi = truncate_hour(F.least(F.col("end_ts"), t1))
    return F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).otherwise(
        F.array().cast("array<timestamp>"))


def nearest_candidates(requests: DataFrame, candidates: DataFrame, radius_km: float = RADIUS_KM,
                       k: int = K_NEAREST, exact_km: float = EXACT_KM) -> DataFrame:
    """The k nearest valid candidates per (request, parameter, hour), exactly.

    A station is *complete* in an hour when it holds every timestamp that any
    station holds there, for each parameter present. Each request meets its k
    nearest stations in all its hours, and the stations further away only in
    the hours where one of these k is not complete. Work therefore grows with k
    rather than with the number of stations in range, except where values are
    missing. Requests of one neighbourhood are dealt together, so a station's
    values go there once and not once per request; a ``share`` of them is small
    enough for a task, and later steps on a request reuse that.

    Output: the rows of :func:`nearest_k`.
    """
    requests = spread(requests, "request_id")
    stations = candidates.select("lat", "lon").distinct()
    pairs = store(request_stations(requests, stations, radius_km), "near-locations")
    candidates = needed_forecasts(requests, candidates, pairs)
    cand = candidates.withColumn("hour", truncate_hour("forecast_timestamp"))
    gaps = _incomplete_hours(pairs.select("lat", "lon").distinct(), cand)
    by_request = Window.partitionBy("request_id")
    pairs = (pairs.withColumn("station_rank", F.row_number().over(
        by_request.orderBy(F.round("distance_km", 9), "lat", "lon")))
        .withColumn("n_in", F.count(F.lit(1)).over(by_request)))
    further = (growing(pairs.filter((F.col("station_rank") <= k) & (F.col("n_in") > k)).select("request_id", "lat", "lon"))
               .join(gaps, ["lat", "lon"]).groupBy("request_id")
               .agg(F.array_distinct(F.flatten(F.collect_list("gap_hours"))).alias("gap_hours")))
    span = candidates.agg(F.min("forecast_timestamp").alias("t0"),
                          F.max("forecast_timestamp").alias("t1"))
    every = _request_hours(span.select("t0").scalar(), span.select("t1").scalar())
    asked, n_rows = _shares(requests, F.size(every), k * len(PARAMETERS), _cell_size_deg(radius_km))
    hours = F.when(F.col("station_rank") <= k, every).otherwise(F.array_intersect(every, "gap_hours"))
    located = store(pairs.join(growing(asked), "request_id").join(growing(further), "request_id", "left")
                    .where((F.col("station_rank") <= k) | F.col("gap_hours").isNotNull())
                    .select("share", "request_id", "lat", "lon", "distance_km", "start_ts", "end_ts", "station_rank", "gap_hours"),
                    "located-requests")
    values = cand.groupBy("lat", "lon", "hour").agg(F.collect_list(F.struct(
        "parameter", "forecast_timestamp", "forecast_value", "prediction_interval_lower",
        "prediction_interval_upper", "standard_error")).alias("values"))
    place = ["share", "lat", "lon", "hour"]
    needed = spread(located, "share").select("share", "lat", "lon", F.explode(hours).alias("hour")).distinct()
    sent = growing(needed).join(values, ["lat", "lon", "hour"]).select("share", "lat", "lon", F.array("hour").alias("hours"), "values")
    # A join would deal both sides anew by all its keys, so requests find their values by a window.
    rows = spread(located.withColumn("hours", hours).drop("station_rank", "gap_hours").unionByName(sent, allowMissingColumns=True),
                  "share", rows=n_rows).withColumn("hour", F.explode("hours")).drop("hours")
    joined = (rows.withColumn("values", F.first("values", ignorenulls=True).over(Window.partitionBy(*place)))
              .where(F.col("distance_km").isNotNull())
              .select("share", "request_id", "lat", "lon", "distance_km", "start_ts", "end_ts", F.inline("values"))
              .filter(F.col("forecast_timestamp").between(F.col("start_ts"), F.col("end_ts")))
              .drop("start_ts", "end_ts"))
    return nearest_k(joined, k, exact_km)


def _shares(requests: DataFrame, n_hours: F.Column, rows_per_hour: int, cell: float) -> tuple[DataFrame, int]:
    """The requests' times with the ``share`` that each is dealt by, and the rows of all.

    A share has requests of one cell of ``cell`` degrees, a part of them where they are many.
    """
    at = requests.withColumns({"cell_lat": F.floor(F.col("latitude") / cell), "cell_lon": F.floor(F.col("longitude") / cell)})
    cells = store(at.groupBy("cell_lat", "cell_lon").agg((F.sum(n_hours) * rows_per_hour).alias("cell_rows")), "request-cells")
    part = F.pmod(F.xxhash64("request_id"), F.greatest(F.ceil(F.col("cell_rows") * 2 / ROWS_PER_TASK), F.lit(1)))
    asked = at.join(F.broadcast(cells), ["cell_lat", "cell_lon"])  # a globe has only so many cells
    return (asked.select("request_id", "start_ts", "end_ts", F.xxhash64("cell_lat", "cell_lon", part).alias("share")),
            cells.agg(F.sum("cell_rows")).first()[0] or 0)


def _by_hour(rows: DataFrame) -> list[str]:
    """The key of a request's parameter and hour, led by the share that rows are dealt by, if any."""
    return [*[c for c in rows.columns if c == "share"], "request_id", "parameter", "forecast_timestamp"]


def _incomplete_hours(stations: DataFrame, cand: DataFrame) -> DataFrame:
    """``gap_hours`` per station: hours in which it lacks a value that another station has."""
    per_cell = cand.groupBy("parameter", "hour").agg(F.count_distinct("forecast_timestamp").alias("n_cell"))
    needed = per_cell.groupBy("hour").agg(F.count(F.lit(1)).alias("n_params"))
    complete = (cand.groupBy("lat", "lon", "parameter", "hour").agg(F.count(F.lit(1)).alias("n_station"))
                .join(per_cell, ["parameter", "hour"]).filter(F.col("n_station") == F.col("n_cell"))
                .groupBy("lat", "lon", "hour").agg(F.count(F.lit(1)).alias("n_complete"))
                .join(needed, "hour").filter(F.col("n_complete") == F.col("n_params"))
                .groupBy("lat", "lon").agg(F.collect_list("hour").alias("complete")))
    present = needed.select(F.collect_list("hour")).scalar()
    none = F.array().cast("array<timestamp>")
    return (stations.join(complete, ["lat", "lon"], "left")
            .select("lat", "lon", F.array_except(present, F.coalesce("complete", none)).alias("gap_hours"))
            .filter(F.size("gap_hours") > 0))


def nearest_k(joined: DataFrame, k: int = K_NEAREST, exact_km: float = EXACT_KM) -> DataFrame:
    """The k nearest candidates per (request, parameter, hour), ties by lat, lon.

    Distances are rounded to 1e-9 km for ranking only, so equal distances that
    differ in their last bits still fall back to the lat/lon tie-break.
    """
    group = _by_hour(joined)
    w = Window.partitionBy(*group).orderBy(F.round("distance_km", 9), "lat", "lon")
    top = joined.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    first = F.min(F.when(F.col("rank") == 1, F.col("distance_km"))).over(Window.partitionBy(*group))
    return top.withColumn("is_exact", first < exact_km).withColumn("rank", F.col("rank").cast("int"))


def interpolate(nearest: DataFrame, power: int = IDW_POWER) -> DataFrame:
    """Inverse-distance weighting per (request, parameter, hour).

    An exact group copies its rank-1 row; a single row is copied as the
    nearest point; otherwise each of value, bounds and standard error is
    sum(w*x)/sum(w) over rows where x is not null, with w = 1/d^power
    (Shepard 1968). Non-exact groups have every distance >= the exact limit,
    so the weights never divide by zero.
    """
    d = F.col("distance_km")
    w = F.when(d > 0, F.lit(1.0) / F.pow(d, F.lit(float(power))))
    fields = {"forecast_value": "forecast_value", "lower": "prediction_interval_lower",
              "upper": "prediction_interval_upper", "standard_error": "standard_error"}
    aggs = [F.count(F.lit(1)).alias("n_points"),
            F.max("is_exact").alias("is_exact"),
            F.min(F.struct("rank", *[F.col(c).alias(k) for k, c in fields.items()])).alias("first"),
            F.sort_array(F.collect_list(d)).alias("distances_km"),
            F.min(d).alias("min_distance_km"), F.max(d).alias("max_distance_km")]
    for name, c in fields.items():
        x = F.col(c)
        aggs.append(F.sum(F.when(x.isNotNull(), w * x)).alias(f"_num_{name}"))
        aggs.append(F.sum(F.when(x.isNotNull(), w)).alias(f"_den_{name}"))
    g = nearest.groupBy(*_by_hour(nearest)).agg(*aggs)
    copy = F.col("is_exact") | (F.col("n_points") == 1)
    method = (F.when(F.col("is_exact"), F.lit("exact_match"))
              .when(F.col("n_points") == 1, F.lit("nearest_point")).otherwise(F.lit("idw")))
    out = {name: F.when(copy, F.col(f"first.{name}")).otherwise(
        F.try_divide(F.col(f"_num_{name}"), F.col(f"_den_{name}"))) for name in fields}
    return g.select("request_id", "parameter", "forecast_timestamp", *[out[n].alias(n) for n in fields],
                    method.alias("method"), F.col("n_points").cast("int"), "distances_km",
                    "min_distance_km", "max_distance_km")


def confidence_band(nearest_km) -> F.Column:
    c = F.col(nearest_km) if isinstance(nearest_km, str) else nearest_km
    return (F.when(c.isNull(), F.lit("none")).when(c < 1, F.lit("high"))
            .when(c < 50, F.lit("medium")).when(c < 200, F.lit("low"))
            .otherwise(F.lit("very_low")))


def interpolation_quality(interpolated: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request: selected-distance range, group count, interpolation flag, confidence.

    Left join from the requests, so a request with no forecast in range is kept
    with ``success`` false.
    """
    q = interpolated.groupBy("request_id").agg(*_distance_totals(F.count(F.lit(1))))
    return _with_quality(requests.select("request_id").join(growing(q), "request_id", "left"))


def _distance_totals(count: F.Column) -> list[F.Column]:
    return [count.alias("record_count"), F.min("min_distance_km").alias("nearest_raw"),
            F.max("max_distance_km").alias("furthest_raw"),
            F.bool_or(F.col("method") != "exact_match").alias("interpolation_used")]


def _with_quality(totals: DataFrame, *more: str) -> DataFrame:
    return totals.select(
        "request_id",
        (F.coalesce(F.col("record_count"), F.lit(0)) > 0).alias("success"),
        F.coalesce(F.col("record_count"), F.lit(0)).cast("bigint").alias("record_count"),
        F.round("nearest_raw", 2).alias("nearest_km"),
        F.round("furthest_raw", 2).alias("furthest_km"),
        "interpolation_used",
        confidence_band("nearest_raw").alias("confidence"),
        "nearest_raw", "furthest_raw", *more)


def interpolation_notes(quality: DataFrame) -> DataFrame:
    """Distance warnings and the message for each request's confidence band."""
    return quality.select("request_id", *_notes())


def _notes() -> list[F.Column]:
    near, far = F.col("nearest_raw"), F.col("furthest_raw")
    warnings = F.array_compact(F.array(
        F.when(near > 500, F.lit("extreme_distance")).when(near > 300, F.lit("large_distance")),
        F.when((far > 200) & (far - near > 100), F.lit("spread")),
    ))
    note = F.when(F.col("success") & ~F.col("interpolation_used"), F.lit("exact")).otherwise(
        F.col("confidence"))
    return [warnings.alias("warnings"), note.alias("note")]


def request_stats(interpolated: DataFrame) -> DataFrame:
    """Min, max and mean (2 decimals) of the interpolated values per request and parameter."""
    return interpolated.groupBy("request_id", "parameter").agg(*_statistics())


def _statistics() -> list[F.Column]:
    v = F.col("forecast_value")
    return [F.round(F.min(v), 2).alias("min_value"), F.round(F.max(v), 2).alias("max_value"),
            F.round(F.avg(v), 2).alias("mean_value"), F.count(v).alias("value_count")]


def series_by_parameter(interpolated: DataFrame) -> DataFrame:
    """Chart data: the time-ordered interpolated series per request and parameter."""
    return interpolated.groupBy("request_id", "parameter").agg(_points())


def _points() -> F.Column:
    point = F.struct(F.col("forecast_timestamp").alias("timestamp"),
                     F.col("forecast_value").alias("value"), "lower", "upper", "standard_error")
    return F.sort_array(F.collect_list(point)).alias("points")


def rain_presence(interpolated: DataFrame) -> DataFrame:
    """Hours with non-zero interpolated rain, and the peak rate, per request."""
    v = F.col("forecast_value")
    return (interpolated.filter(F.col("parameter") == "precipitation")
            .groupBy("request_id")
            .agg(F.count_if(v.isNotNull() & (v != 0)).alias("rain_hours"),
                 F.max(v).alias("peak_mm")))


def point_answers(requests: DataFrame, interpolated: DataFrame) -> DataFrame:
    """The full answer per request: quality, notes, statistics and chart series.

    All of it comes from one pass over the interpolated hours: first per
    request and parameter, then per request.
    """
    per = interpolated.groupBy("request_id", "parameter").agg(
        F.count(F.lit(1)).alias("hours"), F.min("min_distance_km").alias("min_distance_km"),
        F.max("max_distance_km").alias("max_distance_km"), F.max("method").alias("method"), *_statistics(), _points())
    found = per.groupBy("request_id").agg(
        *_distance_totals(F.sum("hours")),
        F.map_from_entries(F.sort_array(F.collect_list(F.struct(
            "parameter", F.struct("min_value", "max_value", "mean_value", "value_count"))))).alias("statistics"),
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("parameter", "points")))).alias("series"))
    answers = _with_quality(requests.select("request_id").join(growing(found), "request_id", "left"), "statistics", "series")
    return answers.select(*[c for c in answers.columns if c not in ("statistics", "series")], *_notes(), "statistics", "series")
