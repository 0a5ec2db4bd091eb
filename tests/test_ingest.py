"""Payload flattening, grid decoding and sinks against plain-Python readings."""

from __future__ import annotations

import json
import zlib

import numpy as np
import pandas as pd

from stratus.plans import ingest
from stratus.schemas import FORECASTS
from stratus.session import job_dir
from stratus.sources import grid as gd, sinks
from tests.conftest import data_dir

CODES = [("PRECTOTCORR", "precipitation_mm"), ("T2M", "temperature_2m_c"),
         ("WS10M", "windspeed_10m_ms"), ("RH2M", "humidity_2m_pct"),
         ("ALLSKY_SFC_SW_DWN", "solar_radiation_wm2"), ("CLOUD_AMT", "cloud_cover_pct")]


def _payloads(folder):
    return pd.read_parquet(data_dir(folder) + "/point_payloads.parquet")


def _hourly_brute_force(pdf: pd.DataFrame) -> pd.DataFrame:
    best = {}
    for r in pdf[pdf.grain == "hourly"].itertuples():
        try:
            doc = json.loads(r.body)
        except json.JSONDecodeError:
            continue
        params = (doc.get("properties") or {}).get("parameter") if isinstance(doc, dict) else None
        if not params:
            continue
        first = next((c for c, _ in CODES if c in params), None)
        if first is None:
            continue
        for key in params[first]:
            ts = pd.Timestamp(key[:4] + "-" + key[4:6] + "-" + key[6:8] + " " + key[8:10] + ":00")
            row = (r.location_name, r.lat, r.lon,
                   *[(params.get(c) or {}).get(key) for c, _ in CODES])
            rank = (pd.Timestamp(r.requested_at).value, r.payload_id)
            k = (r.site_id, ts)
            if k not in best or rank > best[k][0]:
                best[k] = (rank, row)
    rows = [(k[0], v[1][0], v[1][1], v[1][2], k[1], *v[1][3:]) for k, v in best.items()]
    return pd.DataFrame(rows, columns=["site_id", "location_name", "lat", "lon", "ts",
                                       *[c for _, c in CODES]])


def test_hourly_payloads_match_python(spark):
    for folder in ("sf0.01", "odd"):
        got = ingest.ingest_point_payloads(spark, data_dir(folder)).toPandas()
        want = _hourly_brute_force(_payloads(folder))
        key = ["site_id", "ts"]
        got = got.sort_values(key).reset_index(drop=True)
        want = want.sort_values(key).reset_index(drop=True)
        assert len(got) == len(want)
        assert (got["ts"].values == want["ts"].values.astype(got["ts"].dtype)).all()
        for _, c in CODES:
            assert np.allclose(got[c].astype(float), want[c].astype(float), equal_nan=True)


def test_daily_precipitation_matches_python(spark):
    pdf = _payloads("odd")
    best = {}
    for r in pdf[pdf.grain == "daily"].itertuples():
        try:
            params = json.loads(r.body)["properties"]["parameter"]
        except (json.JSONDecodeError, KeyError, TypeError):
            continue
        for key, v in (params.get("PRECTOTCORR") or {}).items() if params else []:
            k = (r.site_id, pd.Timestamp(f"{key[:4]}-{key[4:6]}-{key[6:8]}").date())
            rank = (pd.Timestamp(r.requested_at).value, r.payload_id)
            if k not in best or rank > best[k][0]:
                best[k] = (rank, v)
    got = {(r.site_id, r.obs_date): r.precipitation_mm
           for r in ingest.ingest_daily_precipitation(spark, data_dir("odd")).collect()}
    assert got == {k: v[1] for k, v in best.items()}


def _grid_brute_force(folder):
    chunks = pd.read_parquet(data_dir(folder) + "/grid_chunks.parquet").drop_duplicates("chunk_id")
    sums, valid, total = {}, {}, {}
    for r in chunks.itertuples():
        raw = bytes(r.data)
        if r.codec == "zlib":
            try:
                raw = zlib.decompress(raw)
            except zlib.error:
                continue
        if len(raw) != r.n_time * r.n_lat * r.n_lon * 4:
            continue
        arr = np.frombuffer(raw, "<f4").reshape(r.n_time, r.n_lat, r.n_lon).astype(float)
        for t in range(r.n_time):
            ts = pd.Timestamp(r.time_start).tz_convert("UTC").tz_localize(None) + pd.Timedelta(hours=t)
            cells = arr[t]
            sums[ts] = sums.get(ts, 0.0) + np.nansum(cells)
            valid[ts] = valid.get(ts, 0) + int((~np.isnan(cells)).sum())
            total[ts] = total.get(ts, 0) + cells.size
    return {ts: (sums[ts] / valid[ts] if valid[ts] else None, valid[ts], total[ts]) for ts in sums}


def test_grid_area_mean_matches_numpy(spark):
    for folder in ("sf0.01", "odd"):
        got = {pd.Timestamp(r.ts): (r.precip_mean_mm, r.valid_cells, r.all_cells)
               for r in ingest.ingest_grid_chunks(spark, data_dir(folder)).collect()}
        want = _grid_brute_force(folder)
        assert got.keys() == want.keys()
        for ts, (m, v, a) in want.items():
            gm, gv, ga = got[ts]
            assert (gv, ga) == (v, a)
            assert (gm is None and m is None) or abs(gm - m) < 1e-9


def test_subset_grid_box_and_date_end(spark):
    chunks = spark.read.parquet(data_dir("sf0.01") + "/grid_chunks.parquet")
    box = gd.Box(lat_min=-41.0, lat_max=-40.5, time_from="2025-12-31", time_to="2025-12-31")
    cells = gd.subset_grid(chunks, "precipitation", box).toPandas()
    assert len(cells) > 0
    assert cells.lat.between(-41.0, -40.5).all()
    assert (cells.ts.dt.date == pd.Timestamp("2025-12-31").date()).all()
    assert cells.ts.dt.hour.max() == 23
    assert not cells.duplicated(["ts", "lat", "lon"]).any()


def test_exports_and_loads_round_trip(spark):
    base = data_dir("odd")
    stored = spark.read.parquet(base + "/forecast_hours.parquet")
    for job in (ingest.export_forecasts_csv, ingest.materialize_forecast):
        back = job(spark, base)
        assert [f.name for f in back.schema.fields] == [f.name for f in FORECASTS.fields]
        assert back.count() == stored.count()
        assert back.exceptAll(stored.select(*back.columns)).count() == 0
    again = ingest.materialize_forecast(spark, base)
    assert again.count() == stored.count()
    obs = spark.read.parquet(base + "/weather_obs.parquet")
    loaded = ingest.load_observations(spark, base)
    loaded = ingest.load_observations(spark, base)
    assert loaded.count() == obs.count()
    assert loaded.exceptAll(obs).count() == 0


def test_the_current_export_is_found_by_name(spark):
    folder = job_dir(spark, "export_forecasts_csv", data_dir("sf0.001"))
    found = []
    for _ in range(2):
        rows = ingest.export_forecasts_csv(spark, data_dir("sf0.001"))
        found.append(sinks.current_version(spark, folder))
        assert all(found[-1] in f for f in rows.inputFiles())
    assert found[0] != found[1]
