"""Stored models are fitted again only where their input has changed. All series are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from stratus import session
from stratus.schemas import MEASURE_COLUMNS
from stratus.session import source_tag

START = datetime(2025, 1, 1)


def series(spark, changes=(), places=(1.0, 2.0, 3.0), hours=100):
    """Series of ``hours`` values; ``changes`` maps (place, hour) to another value or None to leave it out."""
    changes = dict(changes)
    rows = [(p, 0.0, "wind", START + timedelta(hours=h), changes.get((p, h), p + h % 24 + h % 7))
            for p in places for h in range(hours)]
    return spark.createDataFrame([r for r in rows if r[4] is not None],
                                 "lat double, lon double, parameter string, ts timestamp, value double")


def test_folders_and_names(spark, monkeypatch, tmp_path):
    tag = source_tag(spark, "/data/weather")
    monkeypatch.chdir(tmp_path)
    assert source_tag(spark, "/data/weather") == source_tag(spark, "file:/data/weather") == tag

    class Unset:
        """A cluster's session without a shared folder."""
        conf = type("Conf", (), {"get": staticmethod(lambda key, default=None: {
            "spark.sql.warehouse.dir": "file:/home/me/warehouse"}.get(key, default))})
        sparkContext = type("Context", (), {
            "master": "spark://host:7077", "getCheckpointDir": staticmethod(lambda: None),
            "_jvm": spark.sparkContext._jvm, "_jsc": spark.sparkContext._jsc})

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(Unset)
    Unset.sparkContext.master = "local[4]"
    assert session.shared_dir(Unset) == "file:/home/me/warehouse"
