"""Reports over the forecast table.

All of them first collapse exact repeats (rows equal on the forecast key are
copies), then run as partial + final aggregations, so only per-group partial
states cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stratus.functions.calendar import (
    utc_date, utc_day_name, utc_day_of_week, utc_hour, utc_month_name,
)
from stratus.functions.values import is_valid
from stratus.schemas import FORECAST_COLUMNS, FORECAST_KEY, HORIZON_HOURS, PARAMETER_KEYS


def distinct_forecasts(fc: DataFrame) -> DataFrame:
    return fc.dropDuplicates(FORECAST_KEY)


def valid_rows(fc: DataFrame, floor: float = -900.0) -> DataFrame:
    """Distinct forecast rows whose value is real."""
    return distinct_forecasts(fc).filter(is_valid("forecast_value", floor))


def drop_sentinels(fc: DataFrame, floor: float = -900.0) -> DataFrame:
    """Every row (repeats kept) with a real forecast value; nothing else is looked at."""
    return fc.filter(is_valid("forecast_value", floor)).select(*FORECAST_COLUMNS)


def _locations(df: DataFrame) -> F.Column:
    return F.count_distinct("lat", "lon")


def parameter_summary(fc: DataFrame) -> DataFrame:
    v = F.col("forecast_value")
    return valid_rows(fc).groupBy("parameter").agg(
        F.count(v).alias("value_count"), _locations(fc).alias("locations"),
        F.avg(v).alias("mean_value"), F.min(v).alias("min_value"), F.max(v).alias("max_value"))


def forecast_summary(fc: DataFrame) -> DataFrame:
    v = F.col("forecast_value")
    return valid_rows(fc).groupBy("parameter").agg(
        F.min("forecast_timestamp").alias("first_ts"), F.max("forecast_timestamp").alias("last_ts"),
        F.avg(v).alias("mean_value"), F.min(v).alias("min_value"), F.max(v).alias("max_value"),
        F.stddev_samp(v).alias("stddev_value"), _locations(fc).alias("locations"))


def calendar_day_summary(fc: DataFrame) -> DataFrame:
    v = F.col("forecast_value")
    day = utc_date("forecast_timestamp")
    first = F.min("forecast_timestamp")
    label = F.concat(utc_day_name(first), F.lit(", "), utc_month_name(first), F.lit(" "),
                     F.lpad(F.dayofmonth(utc_date(first)).cast("string"), 2, "0"))
    return valid_rows(fc).groupBy("parameter", day.alias("forecast_date")).agg(
        F.avg(v).alias("mean_value"), F.max(v).alias("max_value"), label.alias("day_label"))


def location_daily_outlook(fc: DataFrame, as_of: str = "2026-01-01 00:00:00",
                           days: int = 7) -> DataFrame:
    """Daily mean and max per location over [as_of, as_of + days)."""
    v = F.col("forecast_value")
    start = F.to_timestamp(F.lit(as_of))
    end = start + F.expr(f"INTERVAL {int(days)} DAYS")
    ts = F.col("forecast_timestamp")
    rows = fc.filter((ts >= start) & (ts < end))
    return valid_rows(rows).groupBy(
        "parameter", utc_date("forecast_timestamp").alias("forecast_date"), "lat", "lon").agg(
        F.avg(v).alias("mean_value"), F.max(v).alias("max_value"))


def hourly_profile(fc: DataFrame) -> DataFrame:
    v = F.col("forecast_value")
    h = utc_hour("forecast_timestamp").cast("int")
    out = valid_rows(fc).groupBy("parameter", h.alias("hour_of_day")).agg(
        F.avg(v).alias("mean_value"), F.count(v).alias("value_count"))
    period = (F.when(F.col("hour_of_day").between(6, 11), F.lit("morning"))
              .when(F.col("hour_of_day").between(18, 23), F.lit("evening")))
    return out.withColumn("period", period)


def uncertainty_ranking(fc: DataFrame) -> DataFrame:
    """Parameters ranked by mean standard error (1 = most uncertain).

    The ranking window runs over one row per parameter, after aggregation.
    """
    rows = valid_rows(fc).filter(F.col("prediction_interval_lower").isNotNull()
                                 & F.col("prediction_interval_upper").isNotNull())
    width = F.col("prediction_interval_upper") - F.col("prediction_interval_lower")
    agg = rows.groupBy("parameter").agg(
        F.avg("standard_error").alias("mean_standard_error"),
        F.avg(width).alias("mean_interval_width"))
    return (agg.withColumn("mean_margin", F.col("mean_interval_width") / 2)
            .withColumn("rank", F.rank().over(Window.orderBy(F.desc("mean_standard_error")))
                        .cast("int")))


def lead_day_summary(fc: DataFrame, days: int = 14) -> DataFrame:
    """Mean and max per parameter and lead day, counted from the table's first hour.

    The first hour is a scalar subquery (one partial + final aggregate), not an
    unpartitioned window that would pull every row into one task.
    """
    t0 = fc.select(F.min("forecast_timestamp")).scalar()
    elapsed = F.unix_seconds("forecast_timestamp") - F.unix_seconds(t0)
    day_num = F.floor(elapsed / F.lit(86400)).cast("bigint")
    v = F.col("forecast_value")
    return (valid_rows(fc).withColumn("day_num", day_num)
            .filter(F.col("day_num").between(0, days - 1))
            .groupBy("parameter", "day_num")
            .agg(F.avg(v).alias("mean_value"), F.max(v).alias("max_value")))


def top_alerts(fc: DataFrame, threshold: float = 5.0, n: int = 10,
               parameter: str = "precipitation") -> DataFrame:
    """The n highest values above the threshold (a distributed take-ordered)."""
    v = F.col("forecast_value")
    rows = (distinct_forecasts(fc.filter(F.col("parameter") == parameter))
            .filter(v.isNotNull() & ~F.isnan(v) & (v > threshold)))
    top = rows.orderBy(F.desc("forecast_value"), "forecast_timestamp", "lat", "lon").limit(n)
    w = Window.orderBy(F.desc("forecast_value"), "forecast_timestamp", "lat", "lon")
    return top.select(F.row_number().over(w).cast("int").alias("alert_rank"),
                      "forecast_timestamp", "lat", "lon", "forecast_value")


def preview_rows(fc: DataFrame, n: int = 10) -> DataFrame:
    order = ["lat", "lon", "parameter", "forecast_timestamp"]
    top = distinct_forecasts(fc).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_num"),
                      *FORECAST_COLUMNS)


def forecast_slice(fc: DataFrame, lat: float, lon: float, start: str, end: str,
                   parameters: list[str] | None = None) -> DataFrame:
    params = parameters or PARAMETER_KEYS
    ts = F.col("forecast_timestamp")
    rows = fc.filter((F.col("lat") == lat) & (F.col("lon") == lon)
                     & F.col("parameter").isin(params)
                     & ts.between(F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))))
    return valid_rows(rows).select("parameter", "forecast_timestamp", "forecast_value",
                                   "prediction_interval_lower", "prediction_interval_upper",
                                   "standard_error")


def recurring_slot(fc: DataFrame, weekday: int = 7, hour_from: int = 8,
                   hour_to: int = 9) -> DataFrame:
    ts = "forecast_timestamp"
    rows = fc.filter((utc_day_of_week(ts) == weekday) & utc_hour(ts).between(hour_from, hour_to))
    return valid_rows(rows).select("lat", "lon", "parameter", ts, "forecast_value")


def approx_forecast_percentiles(fc: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th percentile and location count per parameter.

    ``percentile_approx`` keeps a mergeable quantile sketch per partition
    (relative rank error 1/accuracy) and ``approx_count_distinct`` a
    HyperLogLog++ sketch, so no group is sorted or held whole.
    """
    v = F.col("forecast_value")
    return valid_rows(fc).groupBy("parameter").agg(
        F.count(v).alias("n"),
        F.percentile_approx(v, 0.5, accuracy).alias("p50"),
        F.percentile_approx(v, 0.9, accuracy).alias("p90"),
        F.approx_count_distinct(F.xxhash64("lat", "lon"), 0.02).alias("approx_locations"))


def forecast_validity(fc: DataFrame, horizon: int = HORIZON_HOURS) -> DataFrame:
    v = F.col("forecast_value")
    out = fc.groupBy("lat", "lon", "parameter").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(v.isNull() | F.isnan(v)).alias("null_values"),
        F.count_if(v <= -900).alias("sentinel_values"),
        F.count_if(F.col("prediction_interval_lower") > F.col("prediction_interval_upper"))
        .alias("inverted_bounds"))
    return out.withColumn("passed", (F.col("row_count") == horizon)
                          & (F.col("null_values") == 0) & (F.col("inverted_bounds") == 0))


def join_parameters(fc: DataFrame, parameters: list[str]) -> DataFrame:
    """Parameters side by side per (lat, lon, hour), only where all are present.

    One conditional aggregate replaces the chain of self-joins: a single
    shuffle on the location-hour key, with copies collapsing in the max.
    """
    p = F.col("parameter")
    aggs = []
    for name in parameters:
        aggs.append(F.max(F.when(p == name, F.col("forecast_value"))).alias(name))
        aggs.append(F.max(p == name).alias(f"_has_{name}"))
    out = (fc.filter(p.isin(parameters))
           .groupBy("lat", "lon", "forecast_timestamp").agg(*aggs))
    present = F.lit(True)
    for name in parameters:
        present = present & F.col(f"_has_{name}")
    return out.filter(present).select("lat", "lon", "forecast_timestamp", *parameters)


def _valid_value(name: str) -> F.Column:
    return F.when(is_valid(name), F.col(name))


def rain_risk(fc: DataFrame) -> DataFrame:
    rows = join_parameters(fc, ["precipitation"])
    v = _valid_value("precipitation")
    risk = (F.when(v > 2.5, F.lit("HIGH_RAIN_RISK")).when(v > 0.5, F.lit("LIGHT_RAIN_POSSIBLE"))
            .when(v.isNotNull(), F.lit("NO_RAIN_EXPECTED")))
    return rows.select("lat", "lon", "forecast_timestamp",
                       F.col("precipitation").alias("forecast_value"), risk.alias("rain_risk"))


def heat_risk(fc: DataFrame) -> DataFrame:
    rows = join_parameters(fc, ["temperature", "humidity"])
    t, rh = _valid_value("temperature"), _valid_value("humidity")
    hi = t + F.lit(0.5) * rh / F.lit(100.0) * (t - F.lit(14.0))
    rows = rows.withColumn("heat_index", hi)
    h = F.col("heat_index")
    label = (F.when(h > 41, F.lit("EXTREME_DANGER")).when(h > 39, F.lit("DANGER"))
             .when(h > 32, F.lit("EXTREME_CAUTION")).when(h > 27, F.lit("CAUTION"))
             .when(h.isNotNull(), F.lit("SAFE")))
    return rows.select("lat", "lon", "forecast_timestamp", "temperature", "humidity",
                       "heat_index", label.alias("heat_risk"))


def cycling_advice(fc: DataFrame) -> DataFrame:
    rows = join_parameters(fc, ["precipitation", "wind", "temperature"])
    r, w, t = _valid_value("precipitation"), _valid_value("wind"), _valid_value("temperature")
    advice = (F.when(r.isNull() | w.isNull() | t.isNull(), F.lit(None).cast("string"))
              .when(r > 1, F.lit("UNSAFE_RAIN")).when(w > 12, F.lit("UNSAFE_WIND"))
              .when((t > 35) | (t < 15), F.lit("UNCOMFORTABLE_TEMP"))
              .otherwise(F.lit("SAFE_FOR_CYCLING")))
    return rows.select("lat", "lon", "forecast_timestamp", "precipitation", "wind",
                       "temperature", advice.alias("advice"))


def comfort_bands(fc: DataFrame) -> DataFrame:
    v = F.when(is_valid("forecast_value"), F.col("forecast_value"))
    p = F.col("parameter")
    band = (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(p == "precipitation", F.when(v < 1, "Light").when(v < 5, "Moderate")
                  .otherwise("Heavy"))
            .when(p == "temperature", F.when(v < 25, "Cool").when(v < 30, "Warm").otherwise("Hot"))
            .when(p == "humidity", F.when(v < 70, "Comfortable").when(v < 85, "Humid")
                  .otherwise("Very Humid"))
            .otherwise(F.lit("OK")))
    return distinct_forecasts(fc).select("lat", "lon", "parameter", "forecast_timestamp",
                                         "forecast_value", band.alias("band"))


def forecast_calendar(df: DataFrame, ts: str = "forecast_timestamp") -> DataFrame:
    """Calendar columns of a forecast timestamp, in UTC."""
    return df.withColumns({
        "forecast_date": utc_date(ts),
        "forecast_hour": utc_hour(ts).cast("bigint"),
        "day_of_week": utc_day_of_week(ts).cast("bigint"),
        "day_name": utc_day_name(ts),
    })
