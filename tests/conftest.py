"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from stratus.session import build_session, ensure_checkpoint_dir
from stratus.sources.tables import WEATHER_TABLES

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="stratus-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="stratus-test-ckpt-"))
    yield session


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in WEATHER_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(value):
    if isinstance(value, np.ndarray):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    if isinstance(value, dict):
        return tuple((k, _plain(v)) for k, v in value.items())
    return value


def normalize(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object:
            sample = s.dropna()
            first = sample.iloc[0] if len(sample) else None
            if isinstance(first, pd.Timestamp) or hasattr(first, "isoformat") and not isinstance(first, str):
                out[c] = pd.to_datetime(s, utc=True).dt.tz_localize(None)
            else:
                out[c] = s.map(_plain)
        if pd.api.types.is_datetime64_any_dtype(out[c].dtype):
            out[c] = out[c].astype("datetime64[us]")
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                        atol: float = 1e-6, rtol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = normalize(actual).sort_values(keys, kind="mergesort").reset_index(drop=True)
    e = normalize(expected).sort_values(keys, kind="mergesort").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            ok = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"column {c} differs at rows {np.where(~ok)[0][:5]}: " \
                             f"{xv[~ok][:5]} vs {yv[~ok][:5]}"
        else:
            xs = x.map(_none_if_missing)
            ys = y.map(_none_if_missing)
            diff = [i for i, (p, q) in enumerate(zip(xs, ys)) if not _same(p, q, atol)]
            assert not diff, f"column {c} differs at rows {diff[:5]}: " \
                             f"{[xs[i] for i in diff[:3]]} vs {[ys[i] for i in diff[:3]]}"


def _none_if_missing(v):
    if isinstance(v, (tuple, list, np.ndarray)):
        return v
    try:
        return None if pd.isna(v) else v
    except (TypeError, ValueError):
        return v


def _same(p, q, atol) -> bool:
    if p is None or q is None:
        return p is None and q is None
    if isinstance(p, tuple) and isinstance(q, tuple):
        return len(p) == len(q) and all(_same(u, v, atol) for u, v in zip(p, q))
    if isinstance(p, float) or isinstance(q, float):
        try:
            return bool(np.isclose(float(p), float(q), atol=atol, rtol=1e-9, equal_nan=True))
        except (TypeError, ValueError):
            return False
    if hasattr(p, "item") and not isinstance(p, (str, bytes)):
        p = p.item()
    if hasattr(q, "item") and not isinstance(q, (str, bytes)):
        q = q.item()
    return p == q or str(p) == str(q)
