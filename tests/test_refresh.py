"""Jobs around the monthly run: load report, combined documents, refresh, levels, audit."""

from __future__ import annotations

import json
from datetime import datetime

import duckdb
import numpy as np

from stratus.operators import observations as ob
from stratus.operators.replies import audit_verdicts
from stratus.plans import forecast, ingest
from tests.conftest import data_dir


def test_load_report_counts(spark):
    path = f"{data_dir('odd')}/weather_obs.parquet"
    ingest.load_report(spark, data_dir("odd"))
    got = ingest.load_report(spark, data_dir("odd")).toPandas().set_index("column_name")
    assert got.position.tolist() == list(range(1, 13)) and (got.size_bytes > 0).all()
    rows, nulls, invalid = duckdb.sql(
        f"SELECT count(*), count(*) FILTER (temperature_2m_c IS NULL), "
        f"count(*) FILTER (isnan(temperature_2m_c) OR temperature_2m_c <= -900) FROM '{path}'").fetchall()[0]
    assert (got.row_count == rows).all()
    assert got.loc["temperature_2m_c", ["null_count", "invalid_count"]].tolist() == [nulls, invalid]
    assert got.loc["ts"].isna()["invalid_count"]


def test_combined_documents_keep_every_hour(spark):
    got = ingest.combine_locations(spark, data_dir("odd")).toPandas()
    docs = duckdb.sql(f"SELECT DISTINCT payload_id, body FROM '{data_dir('odd')}/point_payloads.parquet' "
                      "WHERE grain = 'hourly'").fetchall()
    want = 0
    for _, body in docs:
        try:
            parameters = json.loads(body)["properties"]["parameter"]
            want += len(next(iter(parameters.values())))
        except (ValueError, TypeError, KeyError, StopIteration):
            continue
    assert len(got) == want and not got.duplicated(["payload_id", "ts"]).any()


def test_landed_rows_replace_whole_rows(spark):
    schema = "site_id long, location_name string, lat double, lon double, ts timestamp, " + ", ".join(
        f"{c} double" for c in ob.MEASURE_COLUMNS) + ", fetched_at timestamp"
    early, late = datetime(2025, 1, 1), datetime(2025, 2, 1)

    def row(site, value, fetched):
        return (site, "made up", 1.0, 2.0, early, value, *[value] * (len(ob.MEASURE_COLUMNS) - 1), fetched)

    stored = spark.createDataFrame([row(1, 1.0, early), row(2, 2.0, late), row(3, 3.0, late)], schema)
    landed = spark.createDataFrame([row(1, None, late), row(2, 9.0, early), row(3, 7.0, late)], schema)
    got = {r["site_id"]: (r["temperature_2m_c"], r["from_document"]) for r in ob.merge_landed(stored, landed).collect()}
    assert got == {1: (None, True), 2: (2.0, False), 3: (7.0, True)}


def test_monthly_refresh(spark):
    got = forecast.monthly_refresh(spark, data_dir("sf0.001")).toPandas()
    series = got.groupby(["lat", "lon", "parameter"])
    assert len(got) and (series.size() == 336).all()
    assert got.forecast_value.notna().all() and (got.landed_hours <= got.trained_hours).all()
    assert (got.landed_hours > 0).any()


def test_levels_widen_the_bands(spark):
    got = forecast.forecast_at_levels(spark, data_dir("sf0.001")).toPandas()
    key = ["lat", "lon", "parameter", "forecast_timestamp"]
    width = got.assign(w=got.prediction_interval_upper - got.prediction_interval_lower).sort_values(
        [*key, "confidence_level"])
    assert (width.groupby(key).w.diff().dropna() >= 0).all()
    ninety = width[width.confidence_level == 0.9]
    assert np.allclose(ninety.w, 2 * 1.6448536 * ninety.standard_error)
    assert (got.confidence_interval_lower == got.prediction_interval_lower).all()


def test_stored_point_models_beat_the_mean(spark):
    got = forecast.backtest_point_models(spark, data_dir("sf0.01")).toPandas().set_index("parameter")
    assert len(got) == 6 and (got.rmse <= 1.25 * got.mean_rmse).all(), got
    assert (got.rmse < got.mean_rmse)[["temperature", "solar_radiation"]].all(), got


def test_audit_finds_plans_wrongly_called_safe(spark):
    # Replies made up for the test.
    replies = [(1, 10, '{"suitable": true, "risk_level": "low"}'), (2, 10, '{"suitable": false, "risk_level": "High"}'),
               (3, 11, '{"suitable": false, "risk_level": "medium"}'), (4, 12, '{"suitable": true}'), (5, 10, "no idea"),
               (5, 10, "no idea"), (6, None, '{"suitable": true}')]
    rules = [(10, False, "very_high"), (11, True, "low"), (12, None, None)]
    got = {r["response_id"]: (r["outcome"], r["risk_gap"]) for r in audit_verdicts(
        spark.createDataFrame(replies, "response_id long, request_id long, text string"),
        spark.createDataFrame(rules, "request_id long, suitable boolean, risk_level string")).collect()}
    assert got == {1: ("unsafe_miss", -3), 2: ("agree", None), 3: ("overcautious", 1), 4: ("not_judged", None),
                   5: ("no_verdict", None), 6: ("not_judged", None)}
