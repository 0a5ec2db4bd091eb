"""Regular series, AR(1) baseline and the ARIMA jobs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from stratus.operators import sizing
from stratus.operators.observations import current_observations, extreme_weather_odds, merge_landed, training_series
from stratus.plans import forecast
from stratus.schemas import MEASURE_COLUMNS
from tests.conftest import data_dir


def _series(spark, values, start="2025-01-01 00:00:00"):
    """A made-up hourly series for the tests."""
    t0 = pd.Timestamp(start)
    rows = [(1.0, 2.0, "temperature", t0 + pd.Timedelta(hours=h), v) for h, v in values]
    return spark.createDataFrame(pd.DataFrame(rows, columns=["lat", "lon", "parameter", "ts", "value"]))


def test_published_forecast_shape(spark):
    out = forecast.publish_unified_forecast(spark, data_dir("sf0.01")).toPandas()
    models = forecast.train_forecasters(spark, data_dir("sf0.01")).toPandas()
    assert len(out) == len(models) * 336
    assert out.forecast_value.notna().all() and (out.standard_error > 0).all()
    assert np.allclose(out.prediction_interval_upper - out.forecast_value,
                       1.6448536 * out.standard_error)
    s = out.sort_values(["lat", "lon", "parameter", "forecast_timestamp"])
    steps = s.groupby(["lat", "lon", "parameter"]).standard_error.diff().dropna()
    assert (steps >= -1e-9).all()
    assert (out.forecast_hour == out.forecast_timestamp.dt.hour).all()


def test_holdout_backtest_passes(spark):
    out = forecast.holdout_backtest(spark, data_dir("sf0.01")).toPandas()
    assert len(out) == 6
    assert out.coverage.between(0.80, 0.97).all(), out
    assert (out.mae <= 1.1 * out.naive_mae).all(), out


def _observations(spark):
    """Made-up hourly observations of two places."""
    return spark.range(200).selectExpr(
        "id % 2 AS site_id", "'made up' AS location_name", "double(id % 2) AS lat", "1D AS lon",
        "timestamp_seconds(1735689600 + 3600 * (id DIV 2)) AS ts", *[f"double(id % 7) AS {c}" for c in MEASURE_COLUMNS],
        "timestamp_seconds(1767225600) AS fetched_at")


def test_tasks_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 50)
    assert training_series(_observations(spark)).rdd.getNumPartitions() == 24


def test_observations_are_dealt_before_they_are_sorted(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    obs = _observations(spark)
    for latest in (current_observations(obs), merge_landed(obs, obs)):
        plan = latest._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and plan.index("Exchange") > plan.rindex("Sort ")  # read from the bottom up
        assert latest.rdd.getNumPartitions() == -(-obs.count() // 10)
