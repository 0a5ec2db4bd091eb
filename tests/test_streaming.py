"""Streams stopped and restarted part-way give the batch result, nothing lost or doubled."""

from __future__ import annotations

import os
import tempfile

from stratus.plans import ingest
from stratus.plans.ingest import fetched_codes
from stratus.sources.tables import read_table
from stratus.streaming import payload_stream
from tests.conftest import data_dir


def _land_in_parts(spark, table, base, parts, landing):
    df = read_table(spark, base, table)
    shuffled = df.union(df.limit(3)).orderBy(df.columns[0]).repartition(parts, df.columns[0])
    shuffled.write.parquet(landing + "/part_src")
    files = sorted(f for f in os.listdir(landing + "/part_src") if f.endswith(".parquet"))
    return [os.path.join(landing, "part_src", f) for f in files]


def test_payload_stream_survives_restart(spark):
    base = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="stratus-stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    files = _land_in_parts(spark, "point_payloads", base, 3, work)
    codes = fetched_codes(read_table(spark, base, "param_codes"))
    out = os.path.join(work, "out")
    half = len(files) // 2
    for f in files[:half]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    payload_stream.start_payload_stream(spark, landing, out, codes, max_files_per_trigger=1) \
        .awaitTermination()
    for f in files[half:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    payload_stream.start_payload_stream(spark, landing, out, codes, max_files_per_trigger=1) \
        .awaitTermination()
    got = payload_stream.observation_table(spark, out, codes)
    want = ingest.ingest_point_payloads(spark, base)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
