"""Operators over the hourly observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stratus.functions.calendar import (
    utc_date, utc_day_name, utc_day_of_week, utc_hour,
)
from stratus.functions.values import is_valid
from stratus.operators.sizing import spread
from stratus.schemas import HORIZON_HOURS, MEASURE_COLUMNS, PARAMETERS, SERIES_KEY

# Series are trained on values from here on.
TRAINED_SINCE = "2022-01-01 00:00:00"
OBS_COLUMNS = ["site_id", "location_name", "lat", "lon", "ts", *MEASURE_COLUMNS, "fetched_at"]


def current_observations(obs: DataFrame) -> DataFrame:
    """One row per (site_id, ts): the row with the latest ``fetched_at``.

    A max over a struct led by ``fetched_at`` needs its rows sorted by key. They
    are dealt by hour first, over as many tasks as they need: a part of a
    compressed file holds more rows than a task can sort in memory. Ties on
    ``fetched_at`` fall through to the other fields, so the pick is deterministic.
    """
    rest = [c for c in OBS_COLUMNS if c not in ("site_id", "ts", "fetched_at")]
    latest = F.max(F.struct("fetched_at", *rest)).alias("r")
    out = spread(obs.select(*OBS_COLUMNS), "ts", rows=obs.count()).groupBy("site_id", "ts").agg(latest)
    return out.select("site_id", *[F.col(f"r.{c}").alias(c) for c in rest[:3]], "ts",
                      *[F.col(f"r.{c}").alias(c) for c in rest[3:]],
                      F.col("r.fetched_at").alias("fetched_at"))


def merge_landed(obs: DataFrame, landed: DataFrame) -> DataFrame:
    """Stored and landed rows as one: per (site_id, ts) the row fetched last, whole.

    ``landed`` has the same columns; at equal times its row wins. ``from_document``
    tells where a row comes from. Like :func:`current_observations`, this deals the
    rows before they are sorted; the stored ones tell over how many tasks.
    """
    rows = (obs.select(*OBS_COLUMNS, F.lit(False).alias("from_document"))
            .unionByName(landed.select(*OBS_COLUMNS, F.lit(True).alias("from_document"))))
    order = ["fetched_at", "from_document"]
    rest = [c for c in OBS_COLUMNS if c not in ("site_id", "ts", "fetched_at")]
    latest = (spread(rows, "ts", rows=obs.count())
              .groupBy("site_id", "ts").agg(F.max(F.struct(*order, *rest)).alias("r")))
    return latest.select("site_id", "ts", "r.*").select(*OBS_COLUMNS, "from_document")


def training_window_bounds(as_of: str, years: int = 3) -> tuple[F.Column, F.Column]:
    """[first day of the month ``years`` before the previous month, end of previous month]."""
    d = F.to_date(F.lit(as_of))
    end = F.date_sub(F.trunc(d, "month"), 1)
    start = F.add_months(F.trunc(end, "month"), -12 * years)
    return start, end


def training_window(obs: DataFrame, as_of: str = "2026-01-01", years: int = 3) -> DataFrame:
    start, end = training_window_bounds(as_of, years)
    ts = F.col("ts")
    lo = F.to_timestamp(start)
    hi = F.to_timestamp(F.date_add(end, 1))
    return obs.groupBy("site_id").agg(
        F.count_if((ts >= lo) & (ts < hi)).alias("rows_in_window")).select(
        "site_id", start.alias("window_start"), end.alias("window_end"), "rows_in_window")


def training_series(obs: DataFrame, since: str = TRAINED_SINCE) -> DataFrame:
    """Long rows (lat, lon, parameter, ts, value) from the current fetch, valid values only.

    The wide rows are dealt by place before each becomes six, so whatever is
    done per series afterwards needs no shuffle of the long rows.
    """
    current = current_observations(obs.filter(F.col("ts") >= F.to_timestamp(F.lit(since))))
    return series_values(current, obs.count())


def series_values(current: DataFrame, n_rows: int, *extra: str) -> DataFrame:
    """:func:`long_values` of about ``n_rows`` wide rows, dealt by place first."""
    return long_values(spread(current.select("lat", "lon", "ts", *MEASURE_COLUMNS, *extra), F.xxhash64("lat", "lon"),
                              rows=n_rows * len(PARAMETERS)), *extra)


def long_values(current: DataFrame, *extra: str) -> DataFrame:
    """The valid values of wide rows, one a row: one ``stack`` in a single scan."""
    stack = ", ".join(f"'{key}', {col}" for _, key, col, _ in PARAMETERS)
    long = current.select("lat", "lon", "ts", *extra,
                          F.expr(f"stack({len(PARAMETERS)}, {stack}) as (parameter, value)"))
    return long.filter(is_valid("value")).select("lat", "lon", "parameter", "ts", "value", *extra)


def extreme_weather_odds(series: DataFrame, share_pct: int = 90) -> DataFrame:
    """How often each series passed its own threshold on each day of the year.

    The threshold is the smallest value that at least ``share_pct`` per cent of the
    series' values don't exceed, found exactly by ranking them.
    """
    # Led by the number that series are dealt by, so that the windows need no further shuffle.
    key = ["place", *SERIES_KEY]
    every = Window.partitionBy(*key)
    upto = F.count(F.lit(1)).over(every.orderBy("value"))  # equal values included
    series = (series.withColumn("place", F.xxhash64("lat", "lon"))
              .withColumn("reached", F.when(upto * 100 >= F.count(F.lit(1)).over(every) * share_pct, F.col("value")))
              .withColumn("threshold", F.min("reached").over(every)))
    day = utc_date("ts")
    out = (series
           .groupBy(*key, F.month(day).alias("month"), F.dayofmonth(day).alias("day"), "threshold")
           .agg(F.count_distinct(F.year(day)).alias("years"), F.count(F.lit(1)).alias("hours"),
                F.count_if(F.col("value") > F.col("threshold")).alias("extreme_hours"),
                F.avg("value").alias("mean_value")))
    return out.select(*SERIES_KEY, "month", "day", "threshold", "years", "hours", "extreme_hours",
                      (F.col("extreme_hours") * 100.0 / F.col("hours")).alias("probability_pct"), "mean_value")


def missing_dates(obs: DataFrame, keys: tuple = ("site_id",)) -> DataFrame:
    """Dates between each series' first and last day that have no row at all."""
    keys = list(keys)
    days = obs.select(*keys, utc_date("ts").alias("obs_date")).distinct()
    span = days.groupBy(*keys).agg(F.min("obs_date").alias("d0"), F.max("obs_date").alias("d1"))
    every = span.select(*keys, F.explode(F.sequence("d0", "d1")).alias("obs_date"))
    return (every.join(days, [*keys, "obs_date"], "left_anti")
            .withColumnRenamed("obs_date", "missing_date"))


def value_range_check(obs: DataFrame, column: str = "precipitation_mm", lo: float = 0.0,
                      hi: float = 500.0, max_extremes: int = 10) -> DataFrame:
    v = F.col(column)
    rows = obs.filter(v.isNotNull() & ~F.isnan(v))
    out = rows.agg(F.min(v).alias("min_value"), F.max(v).alias("max_value"),
                   F.avg(v).alias("mean_value"), F.count_if(v < lo).alias("below_count"),
                   F.count_if(v > hi).alias("above_count"))
    return out.select(F.lit(column).alias("column_name"), "*").withColumn(
        "passed", (F.col("below_count") == 0) & (F.col("above_count") < max_extremes))


def calendar_columns(obs: DataFrame) -> DataFrame:
    ts = obs.select("ts").distinct()
    return ts.select("ts", utc_date("ts").alias("obs_date"),
                     utc_hour("ts").cast("bigint").alias("obs_hour"),
                     utc_day_of_week("ts").cast("bigint").alias("day_of_week"),
                     utc_day_name("ts").alias("day_name"))


def time_features(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Numeric time features for the point regressors."""
    return df.withColumns({
        "ts_unix": F.unix_seconds(ts),
        "hour_of_day": utc_hour(ts).cast("int"),
        "day_of_week": utc_day_of_week(ts).cast("int"),
        "day_of_year": F.dayofyear(utc_date(ts)).cast("int"),
        "month": F.month(utc_date(ts)).cast("int"),
    })


def distinct_time_features(obs: DataFrame) -> DataFrame:
    return time_features(obs.select("ts").distinct())


def site_daily_rain(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """Observed daily rain per site and each site's dense rank within the day."""
    cur = current_observations(obs)
    v = F.col("precipitation_mm")
    daily = (cur.filter(is_valid(v))
             .groupBy("site_id", utc_date("ts").alias("obs_date"))
             .agg(F.sum(v).alias("rain_mm"), F.count(v).alias("valid_hours")))
    names = sites.select("site_id", F.trim(F.col("name")).alias("name"))
    # Sums are ranked at 1e-9 mm so that summation order cannot split a tie.
    w = Window.partitionBy("obs_date").orderBy(F.round("rain_mm", 9).desc())
    return (daily.join(names, "site_id", "left")
            .withColumn("day_rank", F.dense_rank().over(w).cast("int"))
            .select("site_id", "name", "obs_date", "rain_mm", "valid_hours", "day_rank"))


def dataset_summary(obs: DataFrame, fc: DataFrame) -> DataFrame:
    o = obs.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("lat", "lon").alias("distinct_locations"),
        sum(F.when(F.count(c) > 0, 1).otherwise(0) for c in MEASURE_COLUMNS)
        .cast("bigint").alias("distinct_parameters"),
        F.min("ts").alias("first_time"), F.max("ts").alias("last_time"))
    f = fc.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("lat", "lon").alias("distinct_locations"),
        F.count_distinct("parameter").alias("distinct_parameters"),
        F.min("forecast_timestamp").alias("first_time"),
        F.max("forecast_timestamp").alias("last_time"))
    return (o.select(F.lit("weather_obs").alias("table_name"), "*")
            .unionByName(f.select(F.lit("forecast_hours").alias("table_name"), "*")))


def coverage_check(obs: DataFrame, fc: DataFrame, horizon: int = HORIZON_HOURS) -> DataFrame:
    """Forecast coverage of every observed location and parameter, and observed nulls."""
    spark = obs.sparkSession
    locs = obs.select("lat", "lon").distinct()
    n_locs = locs.select(F.count(F.lit(1))).scalar()
    params = spark.createDataFrame([(k, c) for _, k, c, _ in PARAMETERS],
                                   "parameter string, column_name string")
    dist = fc.dropDuplicates(["forecast_timestamp", "lat", "lon", "parameter"])
    rows = dist.groupBy("parameter").agg(F.count(F.lit(1)).alias("forecast_rows"))
    covered = (dist.select("parameter", "lat", "lon").distinct()
               .join(locs, ["lat", "lon"], "left_semi")
               .groupBy("parameter").agg(F.count(F.lit(1)).alias("covered_locations")))
    nulls = obs.agg(*[F.count_if(F.col(c).isNull()).alias(c) for _, _, c, _ in PARAMETERS])
    stack = ", ".join(f"'{c}', {c}" for _, _, c, _ in PARAMETERS)
    nulls = nulls.select(F.expr(f"stack({len(PARAMETERS)}, {stack}) as (column_name, null_values)"))
    out = (params.join(rows, "parameter", "left").join(covered, "parameter", "left")
           .join(nulls, "column_name", "left"))
    fr = F.coalesce(F.col("forecast_rows"), F.lit(0)).cast("bigint")
    cl = F.coalesce(F.col("covered_locations"), F.lit(0)).cast("bigint")
    expected = (n_locs * F.lit(horizon)).cast("bigint")
    return out.select("parameter", fr.alias("forecast_rows"), cl.alias("covered_locations"),
                      expected.alias("expected_rows"),
                      F.col("null_values").cast("bigint").alias("null_values"),
                      ((fr == expected) & (cl == n_locs)).alias("passed"))


def future_frame(obs: DataFrame, horizon: int = HORIZON_HOURS) -> DataFrame:
    """Every observed location times the ``horizon`` hours after the table's last hour."""
    t_last = obs.select(F.max("ts")).scalar()
    leads = F.sequence(F.lit(1), F.lit(horizon))
    return (obs.select("lat", "lon").distinct()
            .select("lat", "lon", F.explode(leads).alias("lead"))
            .select("lat", "lon",
                    F.timestamp_add("HOUR", F.col("lead"), t_last).alias("forecast_timestamp"),
                    F.col("lead").cast("int")))
