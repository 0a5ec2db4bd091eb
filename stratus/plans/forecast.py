"""Forecasting jobs: training series to models to the published forecast table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stratus.functions.calendar import unix_hours
from stratus.operators import forecasting as fc
from stratus.operators import observations as ob
from stratus.operators import regression as rg
from stratus.operators.reports import forecast_calendar
from stratus.plans.ingest import DATABASE, fetched_codes
from stratus.plans.registers import point_models, series_register
from stratus.schemas import FORECAST_COLUMNS, HORIZON_HOURS, KEY_TO_COLUMN, MEASURE_COLUMNS, SERIES_KEY
from stratus.session import job_dir, use_utc
from stratus.sources import payloads as pl
from stratus.sources import sinks
from stratus.sources.stored import store
from stratus.sources.tables import Tables, read_table

LEVELS = (0.5, 0.8, 0.9, 0.95, 0.99)


def _training(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return ob.training_series(read_table(spark, base_dir, "weather_obs"))


def regularize_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return fc.regularize_series(_training(spark, base_dir))


def hourly_seasonal_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return fc.hourly_seasonal_profile(regularize_series(spark, base_dir))


def ar1_residual_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return fc.ar1_residual_forecast(regularize_series(spark, base_dir))


def _stored_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model of every series, fitted only where the observations have changed."""
    return series_register(spark, base_dir, _training(spark, base_dir))[0]


def train_forecasters(spark: SparkSession, base_dir: str) -> DataFrame:
    """One model per location and parameter; the model table is stored."""
    return _stored_models(spark, base_dir).select(
        "lat", "lon", "parameter", "n_hours", "first_ts", "last_ts", "status", "aic", "variance")


def fit_forecaster(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted models: order, coefficients and forecast state per series."""
    return _stored_models(spark, base_dir).select(
        "lat", "lon", "parameter", "status", "p", "d", "q", "phi", "theta", "curves", "variance", "interval_variance", "aic", "n_hours", "first_ts", "last_ts")


def evaluate_forecaster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training metrics per series: order, innovation variance, log-likelihood, AIC."""
    return _stored_models(spark, base_dir).select(
        "lat", "lon", "parameter", "status",
        F.format_string("ARIMA(%d,%d,%d)", "p", "d", "q").alias("order"),
        "p", "d", "q", "variance", "loglik", "aic", "n_hours")


def publish_unified_forecast(spark: SparkSession, base_dir: str,
                             horizon: int = HORIZON_HOURS) -> DataFrame:
    """Forecast every series ``horizon`` hours ahead into the date-partitioned serving table."""
    return _publish(spark, base_dir, _stored_models(spark, base_dir), horizon)


def _publish(spark: SparkSession, base_dir: str, models: DataFrame, horizon: int = HORIZON_HOURS) -> DataFrame:
    steps = fc.forecast_models(models, horizon).select(*FORECAST_COLUMNS)
    out = job_dir(spark, "publish_unified_forecast", base_dir)
    table = f"{DATABASE}.unified_forecast"
    steps = (steps.repartitionByRange("forecast_date", "lat", "lon")
             .sortWithinPartitions("forecast_date", "lat", "lon", "parameter",
                                   "forecast_timestamp"))
    sinks.publish_table(spark, steps, f"{out}/table", table, partition_by=["forecast_date"])
    published = spark.table(table).select(*FORECAST_COLUMNS)
    n_rows = published.count()
    n_series = models.count()
    if n_rows != n_series * horizon:
        raise RuntimeError(f"forecast holds {n_rows} rows, expected {n_series} x {horizon}")
    return published


def monthly_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge landed documents into the observations, refit every series, publish the forecast."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    out = job_dir(spark, "monthly_refresh", base_dir)
    docs = pl.parse_documents(t.point_payloads, "hourly")
    pl.quarantine(docs).write.parquet(sinks.new_version_path(f"{out}/quarantine"))
    merged = ob.merge_landed(t.weather_obs, pl.landed_observations(docs, fetched_codes(t.param_codes)))
    table = f"{DATABASE}.refreshed_observations"
    sinks.publish_table(spark, merged, f"{out}/table", table)
    current = spark.table(table).where(F.col("ts") >= F.to_timestamp(F.lit(ob.TRAINED_SINCE)))
    values = ob.series_values(current, current.count(), "from_document")
    models, _ = series_register(spark, base_dir, values, "monthly")
    published = _publish(spark, base_dir, models)
    # Led by the number that series are dealt by, so that the hours are not dealt anew.
    key = [F.xxhash64("lat", "lon").alias("place"), *SERIES_KEY]
    hours = (values.groupBy(*key, unix_hours("ts").alias("hour")).agg(F.bool_or("from_document").alias("landed"))
             .groupBy("place", *SERIES_KEY).agg(F.count(F.lit(1)).alias("trained_hours"), F.count_if("landed").alias("landed_hours"))
             .drop("place"))
    return published.join(hours, SERIES_KEY).select(
        *SERIES_KEY, "forecast_timestamp", "forecast_value", "standard_error", "prediction_interval_lower",
        "prediction_interval_upper", "confidence_level", "trained_hours", "landed_hours")


def refresh_changed_series(spark: SparkSession, base_dir: str, obs: DataFrame) -> DataFrame:
    """Refit the series that changed since the last run over ``base_dir`` and publish all forecasts.

    Series without a change keep their model, and so their forecast. Returns what changed.
    """
    use_utc(spark)
    models, changes = series_register(spark, base_dir, ob.training_series(obs), "changed")
    _publish(spark, base_dir, models)
    return changes


def forecast_at_levels(spark: SparkSession, base_dir: str, levels: Sequence[float] = LEVELS) -> DataFrame:
    """Every series' forecast with bounds at several levels."""
    return fc.forecast_at_levels(_stored_models(spark, base_dir), levels)


def extreme_weather_odds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of unusually high hours per place, parameter and day of the year."""
    return ob.extreme_weather_odds(_training(spark, base_dir))


def backtest_point_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and store the point regressors without the last two weeks, then score those with the stored models."""
    rows = rg.feature_rows(_current(spark, base_dir))
    cut = rows.where(F.coalesce(*MEASURE_COLUMNS).isNotNull()).select(F.max("ts_unix") - HORIZON_HOURS * 3600).scalar()
    rows = store(rows.withColumn("held_out", F.col("ts_unix") > cut), "split-features")
    fitted, held = rows.where("NOT held_out"), rows.where("held_out")
    counts = rows.groupBy("held_out").agg(*[F.count(c).alias(c) for c in MEASURE_COLUMNS]).collect()  # two rows
    parameters = [p for p, c in KEY_TO_COLUMN.items() if len(counts) == 2 and all(r[c] for r in counts)]
    if not parameters:
        return spark.createDataFrame([], "parameter string, train_rows bigint, holdout_rows bigint, rmse double, mean_rmse double")
    folder = sinks.new_version_path(f"{job_dir(spark, 'backtest_point_models', base_dir)}/models")
    rg.store_models(rg.fit_regressors(fitted, parameters), folder)

    def rmse(guess: Column) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("value") - guess, F.lit(2))))

    scores = []
    for p, model in rg.load_models(folder, parameters).items():
        train = rg.labelled(fitted, p)
        known = model.transform(rg.labelled(held, p)).withColumn("mean", train.select(F.avg("value")).scalar())
        scores.append(known.agg(F.count(F.lit(1)).alias("holdout_rows"), rmse(F.col("prediction")).alias("rmse"),
                                rmse(F.col("mean")).alias("mean_rmse"))
                      .select(F.lit(p).alias("parameter"), train.select(F.count(F.lit(1))).scalar().alias("train_rows"),
                              "holdout_rows", "rmse", "mean_rmse"))
    return store(reduce(DataFrame.union, scores), "point-errors")


def holdout_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    return fc.holdout_backtest(_training(spark, base_dir))


def future_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return ob.future_frame(read_table(spark, base_dir, "weather_obs"))


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current observations that models are trained on."""
    use_utc(spark)
    since = F.to_timestamp(F.lit(ob.TRAINED_SINCE))
    return ob.current_observations(read_table(spark, base_dir, "weather_obs").where(F.col("ts") >= since))


def fit_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six point regressors, fitted unless stored ones are up to date; returns their training metrics."""
    return point_models(spark, base_dir, _current(spark, base_dir))[1]


def predict_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the future frame with the point regressors; one table per parameter is written."""
    models, _ = point_models(spark, base_dir, _current(spark, base_dir))
    frame = future_frame(spark, base_dir)
    preds = forecast_calendar(rg.predict_points(models, frame))
    out = job_dir(spark, "predict_points", base_dir)
    for p in models:
        sinks.publish_table(spark, preds.filter(F.col("parameter") == p).drop("parameter"),
                            f"{out}/{p}", f"{DATABASE}.point_predictions_{p}")
    parts = [spark.table(f"{DATABASE}.point_predictions_{p}")
             .withColumn("parameter", F.lit(p)) for p in models]
    out_df = parts[0]
    for part in parts[1:]:
        out_df = out_df.unionByName(part)
    return out_df.select("lat", "lon", "forecast_timestamp", "parameter", "forecast_value",
                         "forecast_date", "forecast_hour", "day_of_week", "day_name")


# Reference SQL (DuckDB dialect) for the preparation and baseline queries;
# the tests run it over the same tables and compare.
CURRENT_CTE = """
cur AS (
  SELECT * FROM weather_obs
  QUALIFY row_number() OVER (
    PARTITION BY site_id, ts
    ORDER BY fetched_at DESC, location_name DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST,
             precipitation_mm DESC NULLS LAST, temperature_2m_c DESC NULLS LAST,
             windspeed_10m_ms DESC NULLS LAST, humidity_2m_pct DESC NULLS LAST,
             solar_radiation_wm2 DESC NULLS LAST, cloud_cover_pct DESC NULLS LAST) = 1)"""

CURRENT_OBSERVATIONS_SQL = f"WITH {CURRENT_CTE} SELECT * FROM cur"

TRAINING_CTE = CURRENT_CTE + """,
long AS (
  SELECT lat, lon, 'precipitation' AS parameter, ts, precipitation_mm AS value FROM cur
  UNION ALL SELECT lat, lon, 'temperature', ts, temperature_2m_c FROM cur
  UNION ALL SELECT lat, lon, 'wind', ts, windspeed_10m_ms FROM cur
  UNION ALL SELECT lat, lon, 'humidity', ts, humidity_2m_pct FROM cur
  UNION ALL SELECT lat, lon, 'solar_radiation', ts, solar_radiation_wm2 FROM cur
  UNION ALL SELECT lat, lon, 'cloud_cover', ts, cloud_cover_pct FROM cur),
train AS (
  SELECT * FROM long
  WHERE ts >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
    AND value IS NOT NULL AND NOT isnan(value) AND value > -900),
hrs AS (SELECT lat, lon, parameter, CAST(epoch(ts) // 3600 AS BIGINT) AS h, avg(value) AS v
        FROM train GROUP BY 1, 2, 3, 4),
span AS (SELECT lat, lon, parameter, min(h) AS h0, max(h) AS h1 FROM hrs GROUP BY 1, 2, 3),
spine AS (SELECT lat, lon, parameter, unnest(generate_series(h0, h1)) AS h FROM span),
joined AS (
  SELECT s.lat, s.lon, s.parameter, s.h, x.v,
    last_value(CASE WHEN x.v IS NOT NULL THEN s.h END IGNORE NULLS) OVER w_prev AS hp,
    last_value(x.v IGNORE NULLS) OVER w_prev AS vp,
    first_value(CASE WHEN x.v IS NOT NULL THEN s.h END IGNORE NULLS) OVER w_next AS hn,
    first_value(x.v IGNORE NULLS) OVER w_next AS vn
  FROM spine s LEFT JOIN hrs x USING (lat, lon, parameter, h)
  WINDOW w_prev AS (PARTITION BY s.lat, s.lon, s.parameter ORDER BY s.h
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_next AS (PARTITION BY s.lat, s.lon, s.parameter ORDER BY s.h
                    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
reg AS (
  SELECT lat, lon, parameter, h,
         CASE WHEN v IS NOT NULL THEN v ELSE vp + (vn - vp) * (h - hp) / (hn - hp) END AS value,
         v IS NULL AS filled
  FROM joined)"""

TRAINING_SERIES_SQL = f"WITH {TRAINING_CTE} SELECT lat, lon, parameter, ts, value FROM train"

REGULARIZE_SERIES_SQL = f"""
WITH {TRAINING_CTE}
SELECT lat, lon, parameter, to_timestamp(h * 3600) AS ts, value, filled FROM reg"""

HOURLY_SEASONAL_PROFILE_SQL = f"""
WITH {TRAINING_CTE}
SELECT lat, lon, parameter, CAST(h % 24 AS INTEGER) AS hour_of_day, avg(value) AS season_mean,
       count(*) AS n_hours
FROM reg GROUP BY 1, 2, 3, 4"""

AR1_RESIDUAL_FORECAST_SQL = f"""
WITH {TRAINING_CTE},
prof AS (SELECT lat, lon, parameter, h % 24 AS hod, avg(value) AS sm FROM reg GROUP BY 1, 2, 3, 4),
res AS (SELECT r.lat, r.lon, r.parameter, r.h, r.value, r.value - p.sm AS r
        FROM reg r JOIN prof p ON p.lat = r.lat AND p.lon = r.lon AND p.parameter = r.parameter
                              AND p.hod = r.h % 24),
pairs AS (SELECT *, lag(r) OVER (PARTITION BY lat, lon, parameter ORDER BY h) AS rp,
                 lag(h) OVER (PARTITION BY lat, lon, parameter ORDER BY h) AS hp FROM res),
fit AS (
  SELECT lat, lon, parameter,
         coalesce(regr_slope(CASE WHEN h - hp = 1 THEN r END, CASE WHEN h - hp = 1 THEN rp END), 0.0) AS phi,
         max(h) AS h_last, arg_max(r, h) AS r_last, avg(value) AS mean_value
  FROM pairs GROUP BY 1, 2, 3),
fit2 AS (
  SELECT f.*, coalesce((SELECT avg(pow(p.r - f.phi * p.rp, 2)) FROM pairs p
                        WHERE p.lat = f.lat AND p.lon = f.lon AND p.parameter = f.parameter
                          AND p.h - p.hp = 1), 0.0) AS sigma2
  FROM fit f),
steps AS (SELECT f.*, unnest(generate_series(1, 336)) AS lead FROM fit2 f),
out AS (
  SELECT s.lat, s.lon, s.parameter, to_timestamp((s.h_last + s.lead) * 3600) AS forecast_timestamp,
         CAST(s.lead AS INTEGER) AS lead,
         coalesce(p.sm, s.mean_value) + pow(s.phi, s.lead) * s.r_last AS forecast_value,
         sqrt(s.sigma2 * CASE WHEN abs(s.phi * s.phi - 1) < 1e-12 THEN s.lead
                              ELSE (1 - pow(s.phi * s.phi, s.lead)) / (1 - s.phi * s.phi) END)
           AS standard_error,
         s.phi
  FROM steps s LEFT JOIN prof p ON p.lat = s.lat AND p.lon = s.lon AND p.parameter = s.parameter
                               AND p.hod = (s.h_last + s.lead) % 24)
SELECT lat, lon, parameter, forecast_timestamp, lead, forecast_value, standard_error,
       forecast_value - 1.6448536 * standard_error AS prediction_interval_lower,
       forecast_value + 1.6448536 * standard_error AS prediction_interval_upper,
       0.9 AS confidence_level, phi
FROM out"""

FUTURE_FRAME_SQL = """
WITH t AS (SELECT max(ts) AS t FROM weather_obs),
locs AS (SELECT DISTINCT lat, lon FROM weather_obs)
SELECT lat, lon, t + to_hours(CAST(h AS BIGINT)) AS forecast_timestamp, CAST(h AS INTEGER) AS lead
FROM locs, t, generate_series(1, 336) g(h)"""

EXTREME_WEATHER_ODDS_SQL = f"""
WITH {TRAINING_CTE},
t AS (SELECT lat, lon, parameter, quantile_disc(value, 0.9) AS threshold FROM train GROUP BY 1, 2, 3)
SELECT lat, lon, parameter, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day, threshold,
       count(DISTINCT year(ts)) AS years, count(*) AS hours,
       count(*) FILTER (WHERE value > threshold) AS extreme_hours,
       100.0 * count(*) FILTER (WHERE value > threshold) / count(*) AS probability_pct, avg(value) AS mean_value
FROM train JOIN t USING (lat, lon, parameter) GROUP BY 1, 2, 3, 4, 5, 6"""
