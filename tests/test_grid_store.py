"""Chunk files read where they lie. All chunks are made up."""

from __future__ import annotations

import zlib
from datetime import date

import numpy as np

from stratus.plans.ingest import load_grid_store
from stratus.sources.grid import Box
from stratus.sources.grid_store import read_chunk_files


def test_daily_rain_from_chunk_files(spark, tmp_path):
    folder = tmp_path / "precipitation"
    folder.mkdir()
    r = np.random.default_rng(3)
    hours: dict[tuple, float] = {}
    for chunk, first, south in ((1, 18, 10.0), (2, 20, 10.1), (10, 22, -3.0)):  # 12 hours each, over midnight
        data = (r.random((12, 2, 3)) * 5).astype("<f4")
        data[r.random(data.shape) < 0.3] = np.nan
        data[:, 0, 0] = np.nan
        packed = zlib.compress(data.tobytes()) if chunk == 2 else data.tobytes()
        (folder / f"{chunk}_20251201{first}_12_{south:.6f}_-20.500000_0.100000_2_3.{'zlib' if chunk == 2 else 'raw'}").write_bytes(packed)
        for (t, i, j), v in np.ndenumerate(data):
            key = (round(south + i / 10, 4), round(-20.5 + j / 10, 4), date(2025, 12, 1 + (first + t) // 24), (first + t) % 24)
            hours[key] = hours.get(key, np.nan) if np.isnan(v) else float(v)
    (folder / "4_2025120100_12_10.000000_-20.500000_0.100000_2_3.zlib").write_bytes(b"broken")
    (folder / "notes.txt").write_text("no chunk")
    want: dict[tuple, list] = {}
    for (*cell, _), v in hours.items():
        want.setdefault(tuple(cell), []).append(v)
    got = {(x["lat"], x["lon"], x["rain_date"]): x for x in load_grid_store(spark, str(tmp_path)).collect()}
    assert got.keys() == want.keys()
    for cell, values in want.items():
        known = [v for v in values if not np.isnan(v)]
        assert (got[cell]["valid_hours"], got[cell]["all_hours"]) == (len(known), len(values))
        assert got[cell]["rain_mm"] is None if not known else np.isclose(got[cell]["rain_mm"], sum(known))


def test_files_outside_the_box_are_not_opened(spark, tmp_path):
    folder = tmp_path / "precipitation"
    folder.mkdir()
    data = np.ones((1, 1, 1), "<f4").tobytes()
    near, far = (folder / f"{i}_2025120100_1_{lat}_5.0_0.1_1_1.raw" for i, lat in ((1, 10.0), (2, 50.0)))
    near.write_bytes(data)
    far.write_bytes(data)
    chunks = read_chunk_files(spark, str(tmp_path), "precipitation", Box(lat_max=20))
    far.unlink()  # made above; the listing still has it, so opening it would fail
    assert [x["chunk_id"] for x in chunks.select("chunk_id", "data").collect()] == [1]
