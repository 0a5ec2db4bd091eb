"""Report and data-quality jobs over the observation and forecast tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import observations as ob
from stratus.operators import reports as rp
from stratus.session import use_utc
from stratus.sources.tables import Tables


def _t(spark: SparkSession, base_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, base_dir)


def drop_sentinels(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.drop_sentinels(_t(spark, base_dir).forecast_hours)


def parameter_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.parameter_summary(_t(spark, base_dir).forecast_hours)


def forecast_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.forecast_summary(_t(spark, base_dir).forecast_hours)


def calendar_day_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.calendar_day_summary(_t(spark, base_dir).forecast_hours)


def location_daily_outlook(spark: SparkSession, base_dir: str,
                           as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    return rp.location_daily_outlook(_t(spark, base_dir).forecast_hours, as_of)


def hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.hourly_profile(_t(spark, base_dir).forecast_hours)


def uncertainty_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.uncertainty_ranking(_t(spark, base_dir).forecast_hours)


def lead_day_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.lead_day_summary(_t(spark, base_dir).forecast_hours)


def top_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.top_alerts(_t(spark, base_dir).forecast_hours, threshold=5.0, n=10)


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.preview_rows(_t(spark, base_dir).forecast_hours, n=10)


def forecast_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """The busiest city's forecast for a day and a half."""
    return rp.forecast_slice(_t(spark, base_dir).forecast_hours, lat=-3.2175, lon=114.5632,
                             start="2026-01-03 06:00:00", end="2026-01-04 18:00:00")


def recurring_slot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saturday mornings, 8 to 9 o'clock UTC."""
    return rp.recurring_slot(_t(spark, base_dir).forecast_hours, weekday=7, hour_from=8, hour_to=9)


def approx_forecast_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.approx_forecast_percentiles(_t(spark, base_dir).forecast_hours)


def forecast_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.forecast_validity(_t(spark, base_dir).forecast_hours)


def join_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.join_parameters(_t(spark, base_dir).forecast_hours,
                              ["precipitation", "temperature", "humidity"])


def rain_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.rain_risk(_t(spark, base_dir).forecast_hours)


def heat_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.heat_risk(_t(spark, base_dir).forecast_hours)


def cycling_advice(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.cycling_advice(_t(spark, base_dir).forecast_hours)


def comfort_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.comfort_bands(_t(spark, base_dir).forecast_hours)


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return ob.dataset_summary(t.weather_obs, t.forecast_hours)


def coverage_check(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return ob.coverage_check(t.weather_obs, t.forecast_hours)


def missing_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return ob.missing_dates(_t(spark, base_dir).weather_obs)


def value_range_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return ob.value_range_check(_t(spark, base_dir).weather_obs, "precipitation_mm", 0.0, 500.0)


def calendar_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return ob.calendar_columns(_t(spark, base_dir).weather_obs)


def time_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return ob.distinct_time_features(_t(spark, base_dir).weather_obs).select(
        "ts", "ts_unix", "hour_of_day", "day_of_week", "day_of_year", "month")


def training_window(spark: SparkSession, base_dir: str, as_of: str = "2026-01-01") -> DataFrame:
    return ob.training_window(_t(spark, base_dir).weather_obs, as_of)


def current_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return ob.current_observations(_t(spark, base_dir).weather_obs)


def training_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return ob.training_series(_t(spark, base_dir).weather_obs)


def site_daily_rain_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return ob.site_daily_rain(t.weather_obs, t.sites)


# Reference SQL (DuckDB dialect) stating what several reports return; the
# tests run it over the same tables and compare. Times are read in UTC.
VALID = "forecast_value IS NOT NULL AND NOT isnan(forecast_value) AND forecast_value > -900"
DISTINCT_FORECASTS = "(SELECT DISTINCT * FROM forecast_hours)"

DROP_SENTINELS_SQL = f"SELECT * FROM forecast_hours WHERE {VALID}"

PARAMETER_SUMMARY_SQL = f"""
SELECT parameter, count(forecast_value) AS value_count,
       count(DISTINCT (lat, lon)) AS locations, avg(forecast_value) AS mean_value,
       min(forecast_value) AS min_value, max(forecast_value) AS max_value
FROM {DISTINCT_FORECASTS} WHERE {VALID} GROUP BY parameter"""

FORECAST_SUMMARY_SQL = f"""
SELECT parameter, min(forecast_timestamp) AS first_ts, max(forecast_timestamp) AS last_ts,
       avg(forecast_value) AS mean_value, min(forecast_value) AS min_value,
       max(forecast_value) AS max_value, stddev_samp(forecast_value) AS stddev_value,
       count(DISTINCT (lat, lon)) AS locations
FROM {DISTINCT_FORECASTS} WHERE {VALID} GROUP BY parameter"""

CALENDAR_DAY_SUMMARY_SQL = f"""
SELECT parameter, CAST(forecast_timestamp AT TIME ZONE 'UTC' AS DATE) AS forecast_date,
       avg(forecast_value) AS mean_value, max(forecast_value) AS max_value,
       dayname(min(forecast_timestamp AT TIME ZONE 'UTC')) || ', ' ||
       monthname(min(forecast_timestamp AT TIME ZONE 'UTC')) || ' ' ||
       strftime(min(forecast_timestamp AT TIME ZONE 'UTC'), '%d') AS day_label
FROM {DISTINCT_FORECASTS} WHERE {VALID} GROUP BY 1, 2"""

LOCATION_DAILY_OUTLOOK_SQL = f"""
SELECT parameter, CAST(forecast_timestamp AT TIME ZONE 'UTC' AS DATE) AS forecast_date, lat, lon,
       avg(forecast_value) AS mean_value, max(forecast_value) AS max_value
FROM {DISTINCT_FORECASTS}
WHERE {VALID}
  AND forecast_timestamp AT TIME ZONE 'UTC' >= TIMESTAMP '2026-01-01 00:00:00'
  AND forecast_timestamp AT TIME ZONE 'UTC' < TIMESTAMP '2026-01-08 00:00:00'
GROUP BY 1, 2, 3, 4"""

HOURLY_PROFILE_SQL = f"""
SELECT parameter, CAST(hour(forecast_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       avg(forecast_value) AS mean_value, count(forecast_value) AS value_count,
       CASE WHEN hour(forecast_timestamp AT TIME ZONE 'UTC') BETWEEN 6 AND 11 THEN 'morning'
            WHEN hour(forecast_timestamp AT TIME ZONE 'UTC') BETWEEN 18 AND 23 THEN 'evening'
       END AS period
FROM {DISTINCT_FORECASTS} WHERE {VALID} GROUP BY 1, 2, 5"""

UNCERTAINTY_RANKING_SQL = f"""
WITH a AS (
  SELECT parameter, avg(standard_error) AS mean_standard_error,
         avg(prediction_interval_upper - prediction_interval_lower) AS mean_interval_width
  FROM {DISTINCT_FORECASTS}
  WHERE {VALID} AND prediction_interval_lower IS NOT NULL AND prediction_interval_upper IS NOT NULL
  GROUP BY parameter)
SELECT parameter, mean_standard_error, mean_interval_width, mean_interval_width / 2 AS mean_margin,
       CAST(rank() OVER (ORDER BY mean_standard_error DESC) AS INTEGER) AS rank
FROM a"""

LEAD_DAY_SUMMARY_SQL = f"""
WITH t0 AS (SELECT min(epoch(forecast_timestamp)) AS t0 FROM forecast_hours),
d AS (SELECT parameter, forecast_value,
             CAST(floor((epoch(forecast_timestamp) - t0) / 86400) AS BIGINT) AS day_num
      FROM {DISTINCT_FORECASTS}, t0 WHERE {VALID})
SELECT parameter, day_num, avg(forecast_value) AS mean_value, max(forecast_value) AS max_value
FROM d WHERE day_num BETWEEN 0 AND 13 GROUP BY 1, 2"""

TOP_ALERTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY forecast_value DESC, forecast_timestamp, lat, lon) AS INTEGER)
         AS alert_rank, forecast_timestamp, lat, lon, forecast_value
FROM (SELECT DISTINCT * FROM forecast_hours) f
WHERE parameter = 'precipitation' AND NOT isnan(forecast_value) AND forecast_value > 5.0
ORDER BY alert_rank LIMIT 10"""

PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY lat, lon, parameter, forecast_timestamp) AS INTEGER)
         AS row_num, *
FROM (SELECT DISTINCT * FROM forecast_hours) f ORDER BY row_num LIMIT 10"""

FORECAST_SLICE_SQL = f"""
SELECT parameter, forecast_timestamp, forecast_value, prediction_interval_lower,
       prediction_interval_upper, standard_error
FROM {DISTINCT_FORECASTS}
WHERE lat = -3.2175 AND lon = 114.5632 AND {VALID}
  AND forecast_timestamp AT TIME ZONE 'UTC'
      BETWEEN TIMESTAMP '2026-01-03 06:00:00' AND TIMESTAMP '2026-01-04 18:00:00'"""

RECURRING_SLOT_SQL = f"""
SELECT lat, lon, parameter, forecast_timestamp, forecast_value
FROM {DISTINCT_FORECASTS}
WHERE {VALID} AND dayofweek(forecast_timestamp AT TIME ZONE 'UTC') + 1 = 7
  AND hour(forecast_timestamp AT TIME ZONE 'UTC') BETWEEN 8 AND 9"""

FORECAST_VALIDITY_SQL = """
SELECT lat, lon, parameter, count(*) AS row_count,
       count_if(forecast_value IS NULL OR isnan(forecast_value)) AS null_values,
       count_if(forecast_value <= -900) AS sentinel_values,
       count_if(prediction_interval_lower > prediction_interval_upper) AS inverted_bounds,
       count(*) = 336 AND count_if(forecast_value IS NULL OR isnan(forecast_value)) = 0
         AND count_if(prediction_interval_lower > prediction_interval_upper) = 0 AS passed
FROM forecast_hours GROUP BY 1, 2, 3"""

JOIN_PARAMETERS_SQL = """
WITH d AS (SELECT DISTINCT lat, lon, forecast_timestamp, parameter, forecast_value FROM forecast_hours)
SELECT p.lat, p.lon, p.forecast_timestamp, p.forecast_value AS precipitation,
       t.forecast_value AS temperature, h.forecast_value AS humidity
FROM d p
JOIN d t ON t.lat = p.lat AND t.lon = p.lon AND t.forecast_timestamp = p.forecast_timestamp
        AND t.parameter = 'temperature'
JOIN d h ON h.lat = p.lat AND h.lon = p.lon AND h.forecast_timestamp = p.forecast_timestamp
        AND h.parameter = 'humidity'
WHERE p.parameter = 'precipitation'"""

RAIN_RISK_SQL = f"""
SELECT lat, lon, forecast_timestamp, forecast_value,
       CASE WHEN NOT ({VALID}) THEN NULL
            WHEN forecast_value > 2.5 THEN 'HIGH_RAIN_RISK'
            WHEN forecast_value > 0.5 THEN 'LIGHT_RAIN_POSSIBLE'
            ELSE 'NO_RAIN_EXPECTED' END AS rain_risk
FROM {DISTINCT_FORECASTS} WHERE parameter = 'precipitation'"""

HEAT_RISK_SQL = """
WITH d AS (SELECT DISTINCT lat, lon, forecast_timestamp, parameter, forecast_value FROM forecast_hours),
j AS (
  SELECT t.lat, t.lon, t.forecast_timestamp, t.forecast_value AS temperature,
         h.forecast_value AS humidity,
         CASE WHEN t.forecast_value IS NOT NULL AND NOT isnan(t.forecast_value) AND t.forecast_value > -900
               AND h.forecast_value IS NOT NULL AND NOT isnan(h.forecast_value) AND h.forecast_value > -900
              THEN t.forecast_value + 0.5 * h.forecast_value / 100.0 * (t.forecast_value - 14.0) END
           AS heat_index
  FROM d t JOIN d h ON t.lat = h.lat AND t.lon = h.lon AND t.forecast_timestamp = h.forecast_timestamp
  WHERE t.parameter = 'temperature' AND h.parameter = 'humidity')
SELECT *, CASE WHEN heat_index IS NULL THEN NULL WHEN heat_index > 41 THEN 'EXTREME_DANGER'
               WHEN heat_index > 39 THEN 'DANGER' WHEN heat_index > 32 THEN 'EXTREME_CAUTION'
               WHEN heat_index > 27 THEN 'CAUTION' ELSE 'SAFE' END AS heat_risk
FROM j"""

CYCLING_ADVICE_SQL = """
WITH d AS (SELECT DISTINCT lat, lon, forecast_timestamp, parameter, forecast_value FROM forecast_hours),
j AS (
  SELECT r.lat, r.lon, r.forecast_timestamp, r.forecast_value AS precipitation,
         w.forecast_value AS wind, t.forecast_value AS temperature
  FROM d r
  JOIN d w ON w.lat = r.lat AND w.lon = r.lon AND w.forecast_timestamp = r.forecast_timestamp
          AND w.parameter = 'wind'
  JOIN d t ON t.lat = r.lat AND t.lon = r.lon AND t.forecast_timestamp = r.forecast_timestamp
          AND t.parameter = 'temperature'
  WHERE r.parameter = 'precipitation')
SELECT *, CASE
  WHEN precipitation IS NULL OR isnan(precipitation) OR precipitation <= -900
    OR wind IS NULL OR isnan(wind) OR wind <= -900
    OR temperature IS NULL OR isnan(temperature) OR temperature <= -900 THEN NULL
  WHEN precipitation > 1 THEN 'UNSAFE_RAIN' WHEN wind > 12 THEN 'UNSAFE_WIND'
  WHEN temperature > 35 OR temperature < 15 THEN 'UNCOMFORTABLE_TEMP'
  ELSE 'SAFE_FOR_CYCLING' END AS advice
FROM j"""

COMFORT_BANDS_SQL = f"""
SELECT lat, lon, parameter, forecast_timestamp, forecast_value,
  CASE WHEN NOT ({VALID}) THEN NULL
       WHEN parameter = 'precipitation' THEN CASE WHEN forecast_value < 1 THEN 'Light'
            WHEN forecast_value < 5 THEN 'Moderate' ELSE 'Heavy' END
       WHEN parameter = 'temperature' THEN CASE WHEN forecast_value < 25 THEN 'Cool'
            WHEN forecast_value < 30 THEN 'Warm' ELSE 'Hot' END
       WHEN parameter = 'humidity' THEN CASE WHEN forecast_value < 70 THEN 'Comfortable'
            WHEN forecast_value < 85 THEN 'Humid' ELSE 'Very Humid' END
       ELSE 'OK' END AS band
FROM {DISTINCT_FORECASTS}"""

DATASET_SUMMARY_SQL = """
SELECT 'weather_obs' AS table_name, count(*) AS row_count, count(DISTINCT (lat, lon)) AS distinct_locations,
       CAST((count(precipitation_mm) > 0)::INT + (count(temperature_2m_c) > 0)::INT
          + (count(windspeed_10m_ms) > 0)::INT + (count(humidity_2m_pct) > 0)::INT
          + (count(solar_radiation_wm2) > 0)::INT + (count(cloud_cover_pct) > 0)::INT AS BIGINT)
         AS distinct_parameters,
       min(ts) AS first_time, max(ts) AS last_time
FROM weather_obs
UNION ALL
SELECT 'forecast_hours', count(*), count(DISTINCT (lat, lon)), count(DISTINCT parameter),
       min(forecast_timestamp), max(forecast_timestamp)
FROM forecast_hours"""

COVERAGE_CHECK_SQL = """
WITH locs AS (SELECT DISTINCT lat, lon FROM weather_obs),
n AS (SELECT count(*) AS n FROM locs),
params(parameter, column_name) AS (VALUES ('precipitation', 'precipitation_mm'),
  ('temperature', 'temperature_2m_c'), ('wind', 'windspeed_10m_ms'),
  ('humidity', 'humidity_2m_pct'), ('solar_radiation', 'solar_radiation_wm2'),
  ('cloud_cover', 'cloud_cover_pct')),
d AS (SELECT DISTINCT forecast_timestamp, lat, lon, parameter FROM forecast_hours),
rows_ AS (SELECT parameter, count(*) AS forecast_rows FROM d GROUP BY parameter),
cov AS (SELECT parameter, count(*) AS covered_locations
        FROM (SELECT DISTINCT parameter, lat, lon FROM d) x
        WHERE (lat, lon) IN (SELECT (lat, lon) FROM locs) GROUP BY parameter),
nulls AS (
  SELECT 'precipitation_mm' AS column_name, count_if(precipitation_mm IS NULL) AS null_values FROM weather_obs
  UNION ALL SELECT 'temperature_2m_c', count_if(temperature_2m_c IS NULL) FROM weather_obs
  UNION ALL SELECT 'windspeed_10m_ms', count_if(windspeed_10m_ms IS NULL) FROM weather_obs
  UNION ALL SELECT 'humidity_2m_pct', count_if(humidity_2m_pct IS NULL) FROM weather_obs
  UNION ALL SELECT 'solar_radiation_wm2', count_if(solar_radiation_wm2 IS NULL) FROM weather_obs
  UNION ALL SELECT 'cloud_cover_pct', count_if(cloud_cover_pct IS NULL) FROM weather_obs)
SELECT p.parameter, coalesce(r.forecast_rows, 0) AS forecast_rows,
       coalesce(c.covered_locations, 0) AS covered_locations, n.n * 336 AS expected_rows,
       nl.null_values,
       coalesce(r.forecast_rows, 0) = n.n * 336 AND coalesce(c.covered_locations, 0) = n.n AS passed
FROM params p CROSS JOIN n LEFT JOIN rows_ r USING (parameter) LEFT JOIN cov c USING (parameter)
LEFT JOIN nulls nl USING (column_name)"""

MISSING_DATES_SQL = """
WITH days AS (SELECT DISTINCT site_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS d FROM weather_obs),
span AS (SELECT site_id, min(d) AS d0, max(d) AS d1 FROM days GROUP BY site_id),
every AS (SELECT site_id, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS d FROM span)
SELECT site_id, d AS missing_date FROM every
WHERE (site_id, d) NOT IN (SELECT (site_id, d) FROM days)"""

VALUE_RANGE_CHECK_SQL = """
SELECT 'precipitation_mm' AS column_name, min(precipitation_mm) AS min_value,
       max(precipitation_mm) AS max_value, avg(precipitation_mm) AS mean_value,
       count_if(precipitation_mm < 0) AS below_count, count_if(precipitation_mm > 500) AS above_count,
       count_if(precipitation_mm < 0) = 0 AND count_if(precipitation_mm > 500) < 10 AS passed
FROM weather_obs WHERE precipitation_mm IS NOT NULL AND NOT isnan(precipitation_mm)"""

CALENDAR_COLUMNS_SQL = """
SELECT ts, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS obs_date,
       CAST(hour(ts AT TIME ZONE 'UTC') AS BIGINT) AS obs_hour,
       CAST(dayofweek(ts AT TIME ZONE 'UTC') + 1 AS BIGINT) AS day_of_week,
       dayname(ts AT TIME ZONE 'UTC') AS day_name
FROM (SELECT DISTINCT ts FROM weather_obs)"""

TIME_FEATURES_SQL = """
SELECT ts, CAST(epoch(ts) AS BIGINT) AS ts_unix,
       CAST(hour(ts AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       CAST(dayofweek(ts AT TIME ZONE 'UTC') + 1 AS INTEGER) AS day_of_week,
       CAST(dayofyear(ts AT TIME ZONE 'UTC') AS INTEGER) AS day_of_year,
       CAST(month(ts AT TIME ZONE 'UTC') AS INTEGER) AS month
FROM (SELECT DISTINCT ts FROM weather_obs)"""

TRAINING_WINDOW_SQL = """
SELECT site_id, DATE '2022-12-01' AS window_start, DATE '2025-12-31' AS window_end,
       count_if(ts AT TIME ZONE 'UTC' >= TIMESTAMP '2022-12-01 00:00:00'
                AND ts AT TIME ZONE 'UTC' < TIMESTAMP '2026-01-01 00:00:00') AS rows_in_window
FROM weather_obs GROUP BY site_id"""

SITE_DAILY_RAIN_COMPARE_SQL = """
WITH cur AS (SELECT * FROM weather_obs
             QUALIFY row_number() OVER (
               PARTITION BY site_id, ts
               ORDER BY fetched_at DESC, location_name DESC NULLS LAST, lat DESC NULLS LAST,
                        lon DESC NULLS LAST, precipitation_mm DESC NULLS LAST,
                        temperature_2m_c DESC NULLS LAST, windspeed_10m_ms DESC NULLS LAST,
                        humidity_2m_pct DESC NULLS LAST, solar_radiation_wm2 DESC NULLS LAST,
                        cloud_cover_pct DESC NULLS LAST) = 1),
daily AS (SELECT site_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS obs_date,
                 sum(precipitation_mm) AS rain_mm, count(*) AS valid_hours
          FROM cur WHERE precipitation_mm IS NOT NULL AND NOT isnan(precipitation_mm)
                     AND precipitation_mm > -900
          GROUP BY 1, 2)
SELECT d.site_id, trim(s.name) AS name, d.obs_date, d.rain_mm, d.valid_hours,
       CAST(dense_rank() OVER (PARTITION BY d.obs_date ORDER BY round(d.rain_mm, 9) DESC) AS INTEGER) AS day_rank
FROM daily d LEFT JOIN sites s USING (site_id)"""
