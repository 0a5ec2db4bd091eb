"""Point-forecast serving jobs: requests answered from the forecast table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratus.operators import areas as ar
from stratus.operators import requests as rq
from stratus.operators import spatial as sp
from stratus.plans.ingest import DATABASE
from stratus.session import job_dir, use_utc
from stratus.sources import sinks
from stratus.sources.tables import Tables

MAP_TABLE = f"{DATABASE}.forecast_map"

REQUEST_FIELDS = ["request_id", "location_name", "latitude", "longitude", "start_ts",
                  "end_ts", "duration_hours", "activity_type"]


def serving_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Valid requests and the interpolation candidates."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    requests = rq.valid_requests(t.activity_requests).select(*REQUEST_FIELDS)
    candidates = sp.valid_forecasts(t.forecast_hours)
    return requests, candidates


def interpolated_hours(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    requests, candidates = serving_inputs(spark, base_dir)
    nearest = sp.nearest_candidates(requests, candidates)
    return requests, sp.interpolate(nearest)


def compare_area_rainfall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast rain of neighbourhoods, districts and regions, day by day."""
    use_utc(spark)
    return ar.compare_area_rainfall(Tables(spark, base_dir).forecast_hours)


def publish_forecast_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the forecast on a half-degree grid, in place of the old map.

    Near places lie together in the files, so :func:`forecast_at` reads only a few of them.
    """
    use_utc(spark)
    found = (ar.forecast_map(Tables(spark, base_dir).forecast_hours)
             .repartitionByRange("tile").sortWithinPartitions("tile", "parameter", "forecast_timestamp"))
    sinks.publish_table(spark, found, f"{job_dir(spark, 'publish_forecast_map', base_dir)}/table", MAP_TABLE)
    return spark.table(MAP_TABLE).select(*ar.MAP_COLUMNS)


def forecast_at(spark: SparkSession, lat: float, lon: float) -> DataFrame:
    """The published map at the grid point nearest to a place."""
    n = ar.POINTS_PER_DEGREE
    y, x = round(lat * n), (round(lon * n) + 180 * n) % (360 * n) - 180 * n
    tile = spark.range(1).select(ar.map_tile(F.lit(y / n), F.lit(0.0 if abs(y) == 90 * n else x / n))).first()[0]
    return spark.table(MAP_TABLE).where(F.col("tile") == tile).select(*ar.MAP_COLUMNS)


def validate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, base_dir)
    return rq.validate_requests(t.activity_requests).select(
        "request_id", "start_ts", "end_ts", "duration_hours", "valid", "reasons")


def search_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    queries = t.activity_requests.select(F.col("location_name").alias("query"))
    return rq.search_locations(t.sites, queries)


def radius_join(spark: SparkSession, base_dir: str) -> DataFrame:
    requests, candidates = serving_inputs(spark, base_dir)
    return sp.radius_join(requests, candidates)


def nearest_k(spark: SparkSession, base_dir: str) -> DataFrame:
    requests, candidates = serving_inputs(spark, base_dir)
    return sp.nearest_candidates(requests, candidates).select(
        "request_id", "parameter", "forecast_timestamp", "rank", "lat", "lon",
        "forecast_value", "distance_km", "is_exact")


def interpolate_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    _, interp = interpolated_hours(spark, base_dir)
    return interp.select("request_id", "parameter", "forecast_timestamp", "forecast_value",
                         "lower", "upper", "standard_error", "method", "n_points",
                         "distances_km")


def point_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """One answer per valid request; failed requests are kept with success false."""
    requests, interp = interpolated_hours(spark, base_dir)
    return sp.interpolation_quality(interp, requests).select(
        "request_id", "success", "record_count", "nearest_km", "furthest_km",
        "interpolation_used", "confidence")


def point_forecast_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full answer: quality plus warnings, per-parameter statistics and series."""
    requests, interp = interpolated_hours(spark, base_dir)
    return sp.point_answers(requests, interp)


def interpolation_notes(spark: SparkSession, base_dir: str) -> DataFrame:
    requests, interp = interpolated_hours(spark, base_dir)
    return sp.interpolation_notes(sp.interpolation_quality(interp, requests))


def request_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    _, interp = interpolated_hours(spark, base_dir)
    return sp.request_stats(interp)


def series_by_parameter(spark: SparkSession, base_dir: str) -> DataFrame:
    _, interp = interpolated_hours(spark, base_dir)
    return sp.series_by_parameter(interp)


def rain_presence(spark: SparkSession, base_dir: str) -> DataFrame:
    _, interp = interpolated_hours(spark, base_dir)
    return sp.rain_presence(interp)


# Reference SQL (DuckDB dialect) for the serving queries; the tests run it
# over the same tables and compare. Distance is the same haversine formula.
_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2})?Z?$"


def _parse_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{_TIME_PATTERN}') THEN "
            f"timezone('UTC', try_strptime(replace(replace({col}, 'Z', ''), 'T', ' '), "
            f"['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])) END")


CHECKED_REQUESTS_CTE = f"""
r0 AS (SELECT * FROM activity_requests
       QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY submitted_at) = 1),
r1 AS (SELECT *, {_parse_sql('start_time')} AS start_ts, {_parse_sql('end_time')} AS end_ts FROM r0),
checked AS (
  SELECT *, list_filter([
      CASE WHEN location_name IS NULL OR latitude IS NULL OR longitude IS NULL OR start_time IS NULL
                OR end_time IS NULL OR activity_type IS NULL THEN 'missing_field' END,
      CASE WHEN latitude IS NOT NULL AND NOT (latitude BETWEEN -90 AND 90) THEN 'latitude_range' END,
      CASE WHEN longitude IS NOT NULL AND NOT (longitude BETWEEN -180 AND 180) THEN 'longitude_range' END,
      CASE WHEN (start_time IS NOT NULL AND start_ts IS NULL)
                OR (end_time IS NOT NULL AND end_ts IS NULL) THEN 'bad_time' END,
      CASE WHEN end_ts <= start_ts THEN 'end_not_after_start' END], lambda x: x IS NOT NULL) AS reasons,
    CAST(trunc((epoch(end_ts) - epoch(start_ts)) / 3600) AS BIGINT) AS duration_hours
  FROM r1),
req AS (SELECT * FROM checked WHERE len(reasons) = 0)"""

VALIDATE_REQUESTS_SQL = f"""
WITH {CHECKED_REQUESTS_CTE}
SELECT request_id, start_ts, end_ts, duration_hours, len(reasons) = 0 AS valid, reasons FROM checked"""

SEARCH_LOCATIONS_SQL = """
WITH q AS (SELECT DISTINCT location_name AS query FROM activity_requests WHERE location_name IS NOT NULL),
m AS (SELECT q.query, s.* FROM q JOIN sites s ON contains(lower(s.name), lower(q.query))),
r AS (SELECT *, row_number() OVER (PARTITION BY query ORDER BY site_id) AS rank,
             count(*) OVER (PARTITION BY query) AS match_count FROM m)
SELECT query, CAST(rank AS INTEGER) AS rank, site_id, name, lat, lon, site_type, match_count
FROM r WHERE rank <= 5"""

RADIUS_CTE = CHECKED_REQUESTS_CTE + """,
f AS (SELECT DISTINCT lat, lon, parameter, forecast_timestamp, forecast_value, prediction_interval_lower,
             prediction_interval_upper, standard_error FROM forecast_hours
      WHERE forecast_value IS NOT NULL AND NOT isnan(forecast_value) AND forecast_value > -900),
j AS (SELECT q.request_id, f.*,
        2 * 6371.0 * asin(sqrt(least(pow(sin((radians(f.lat) - radians(q.latitude)) / 2), 2)
          + cos(radians(q.latitude)) * cos(radians(f.lat))
            * pow(sin((radians(f.lon) - radians(q.longitude)) / 2), 2), 1.0))) AS distance_km
      FROM req q JOIN f ON f.forecast_timestamp BETWEEN q.start_ts AND q.end_ts),
rj AS (SELECT * FROM j WHERE distance_km <= 300),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id, parameter, forecast_timestamp
                                        ORDER BY round(distance_km, 9), lat, lon) AS rank FROM rj),
nk AS (SELECT *, min(CASE WHEN rank = 1 THEN distance_km END)
                   OVER (PARTITION BY request_id, parameter, forecast_timestamp) < 0.01 AS is_exact
       FROM ranked WHERE rank <= 3),
interp AS (
  SELECT request_id, parameter, forecast_timestamp, count(*) AS n, bool_or(is_exact) AS is_exact,
    first(forecast_value ORDER BY rank) AS v1, first(prediction_interval_lower ORDER BY rank) AS l1,
    first(prediction_interval_upper ORDER BY rank) AS u1, first(standard_error ORDER BY rank) AS s1,
    sum(forecast_value / distance_km ^ 2) FILTER (WHERE forecast_value IS NOT NULL)
      / sum(1 / distance_km ^ 2) FILTER (WHERE forecast_value IS NOT NULL) AS vw,
    sum(prediction_interval_lower / distance_km ^ 2) FILTER (WHERE prediction_interval_lower IS NOT NULL)
      / sum(1 / distance_km ^ 2) FILTER (WHERE prediction_interval_lower IS NOT NULL) AS lw,
    sum(prediction_interval_upper / distance_km ^ 2) FILTER (WHERE prediction_interval_upper IS NOT NULL)
      / sum(1 / distance_km ^ 2) FILTER (WHERE prediction_interval_upper IS NOT NULL) AS uw,
    sum(standard_error / distance_km ^ 2) FILTER (WHERE standard_error IS NOT NULL)
      / sum(1 / distance_km ^ 2) FILTER (WHERE standard_error IS NOT NULL) AS sw,
    list_sort(list(distance_km)) AS distances_km, min(distance_km) AS dmin, max(distance_km) AS dmax
  FROM nk GROUP BY 1, 2, 3),
ip AS (
  SELECT request_id, parameter, forecast_timestamp,
    CASE WHEN is_exact OR n = 1 THEN v1 ELSE vw END AS forecast_value,
    CASE WHEN is_exact OR n = 1 THEN l1 ELSE lw END AS lower,
    CASE WHEN is_exact OR n = 1 THEN u1 ELSE uw END AS upper,
    CASE WHEN is_exact OR n = 1 THEN s1 ELSE sw END AS standard_error,
    CASE WHEN is_exact THEN 'exact_match' WHEN n = 1 THEN 'nearest_point' ELSE 'idw' END AS method,
    CAST(n AS INTEGER) AS n_points, distances_km, dmin, dmax
  FROM interp),
quality AS (
  SELECT q.request_id, count(ip.request_id) > 0 AS success, count(ip.request_id) AS record_count,
    min(ip.dmin) AS near_raw, max(ip.dmax) AS far_raw, bool_or(ip.method <> 'exact_match') AS used
  FROM req q LEFT JOIN ip USING (request_id) GROUP BY q.request_id)"""

RADIUS_JOIN_SQL = f"""
WITH {RADIUS_CTE}
SELECT request_id, lat, lon, parameter, forecast_timestamp, forecast_value, prediction_interval_lower,
       prediction_interval_upper, standard_error, distance_km FROM rj"""

NEAREST_K_SQL = f"""
WITH {RADIUS_CTE}
SELECT request_id, parameter, forecast_timestamp, CAST(rank AS INTEGER) AS rank, lat, lon,
       forecast_value, distance_km, is_exact FROM nk"""

INTERPOLATE_FORECAST_SQL = f"""
WITH {RADIUS_CTE}
SELECT request_id, parameter, forecast_timestamp, forecast_value, lower, upper, standard_error,
       method, n_points, distances_km FROM ip"""

POINT_FORECAST_SQL = f"""
WITH {RADIUS_CTE}
SELECT request_id, success, record_count, round(near_raw, 2) AS nearest_km, round(far_raw, 2) AS furthest_km,
       used AS interpolation_used,
       CASE WHEN near_raw IS NULL THEN 'none' WHEN near_raw < 1 THEN 'high' WHEN near_raw < 50 THEN 'medium'
            WHEN near_raw < 200 THEN 'low' ELSE 'very_low' END AS confidence
FROM quality"""

INTERPOLATION_NOTES_SQL = f"""
WITH {RADIUS_CTE}
SELECT request_id,
  list_filter([CASE WHEN near_raw > 500 THEN 'extreme_distance' WHEN near_raw > 300 THEN 'large_distance' END,
               CASE WHEN far_raw > 200 AND far_raw - near_raw > 100 THEN 'spread' END], lambda x: x IS NOT NULL)
    AS warnings,
  CASE WHEN success AND NOT used THEN 'exact'
       WHEN near_raw IS NULL THEN 'none' WHEN near_raw < 1 THEN 'high' WHEN near_raw < 50 THEN 'medium'
       WHEN near_raw < 200 THEN 'low' ELSE 'very_low' END AS note
FROM quality"""

REQUEST_STATS_SQL = f"""
WITH {RADIUS_CTE}
SELECT request_id, parameter, round(min(forecast_value), 2) AS min_value,
       round(max(forecast_value), 2) AS max_value, round(avg(forecast_value), 2) AS mean_value,
       count(forecast_value) AS value_count
FROM ip GROUP BY 1, 2"""

RAIN_PRESENCE_SQL = f"""
WITH {RADIUS_CTE}
SELECT request_id, count_if(forecast_value IS NOT NULL AND forecast_value <> 0) AS rain_hours,
       max(forecast_value) AS peak_mm
FROM ip WHERE parameter = 'precipitation' GROUP BY request_id"""

COMPARE_AREA_RAINFALL_SQL = """
WITH rain AS (
  SELECT DISTINCT forecast_timestamp, lat, lon, forecast_date, forecast_value FROM forecast_hours
  WHERE parameter = 'precipitation' AND forecast_value IS NOT NULL AND NOT isnan(forecast_value) AND forecast_value > -900),
days AS (SELECT lat, CASE WHEN lon >= 180 THEN lon - 360 ELSE lon END AS lon, forecast_date, sum(forecast_value) AS total
         FROM rain GROUP BY 1, 2, 3),
areas AS (
  SELECT size_deg, CAST(floor(lat / size_deg) * size_deg AS INTEGER) AS area_lat,
         CAST(floor(lon / size_deg) * size_deg AS INTEGER) AS area_lon, forecast_date, count(*) AS locations,
         round(avg(total), 9) AS mean_rain_mm, max(total) AS max_rain_mm
  FROM days, (VALUES (1), (4), (16)) s(size_deg) GROUP BY 1, 2, 3, 4)
SELECT *, CAST(dense_rank() OVER (PARTITION BY size_deg, forecast_date ORDER BY mean_rain_mm DESC) AS INTEGER) AS day_rank
FROM areas"""
