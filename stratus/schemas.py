"""Table schemas and the weather-parameter catalog."""

from __future__ import annotations

from pyspark.sql import types as T

# The six fetched weather parameters, in catalog order:
# (source code, parameter key, observation column, unit).
PARAMETERS = [
    ("PRECTOTCORR", "precipitation", "precipitation_mm", "mm/h"),
    ("T2M", "temperature", "temperature_2m_c", "C"),
    ("WS10M", "wind", "windspeed_10m_ms", "m/s"),
    ("RH2M", "humidity", "humidity_2m_pct", "%"),
    ("ALLSKY_SFC_SW_DWN", "solar_radiation", "solar_radiation_wm2", "W/m2"),
    ("CLOUD_AMT", "cloud_cover", "cloud_cover_pct", "%"),
]
PARAMETER_KEYS = [p[1] for p in PARAMETERS]
MEASURE_COLUMNS = [p[2] for p in PARAMETERS]
KEY_TO_COLUMN = {p[1]: p[2] for p in PARAMETERS}
CODE_ORDER = [p[0] for p in PARAMETERS]

# Missing measurements are stored as this value by the point API.
SENTINEL = -999.0
# Values at or below this floor are treated as missing.
SENTINEL_FLOOR = -900.0
# Two-sided 90% normal quantile used for the prediction intervals.
Z90 = 1.6448536
HORIZON_HOURS = 336

OBSERVATIONS = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("ts", T.TimestampType()),
    *[T.StructField(c, T.DoubleType()) for c in MEASURE_COLUMNS],
    T.StructField("fetched_at", T.TimestampType()),
])

WIDE_OBSERVATIONS = T.StructType([f for f in OBSERVATIONS.fields if f.name != "fetched_at"])

FORECASTS = T.StructType([
    T.StructField("forecast_timestamp", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("forecast_value", T.DoubleType()),
    T.StructField("prediction_interval_lower", T.DoubleType()),
    T.StructField("prediction_interval_upper", T.DoubleType()),
    T.StructField("confidence_level", T.DoubleType()),
    T.StructField("standard_error", T.DoubleType()),
    T.StructField("forecast_date", T.DateType()),
    T.StructField("forecast_hour", T.LongType()),
    T.StructField("day_of_week", T.LongType()),
    T.StructField("day_name", T.StringType()),
])
FORECAST_COLUMNS = [f.name for f in FORECASTS.fields]
FORECAST_KEY = ["forecast_timestamp", "lat", "lon", "parameter"]
SERIES_KEY = ["lat", "lon", "parameter"]

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("activity_type", T.StringType()),
])

POINT_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("grain", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("start_key", T.StringType()),
    T.StructField("end_key", T.StringType()),
    T.StructField("body", T.StringType()),
])

GRID_CHUNKS = T.StructType([
    T.StructField("chunk_id", T.LongType()),
    T.StructField("variable", T.StringType()),
    T.StructField("time_start", T.TimestampType()),
    T.StructField("n_time", T.IntegerType()),
    T.StructField("lat_start", T.DoubleType()),
    T.StructField("lon_start", T.DoubleType()),
    T.StructField("step_deg", T.DoubleType()),
    T.StructField("n_lat", T.IntegerType()),
    T.StructField("n_lon", T.IntegerType()),
    T.StructField("codec", T.StringType()),
    T.StructField("data", T.BinaryType()),
])
