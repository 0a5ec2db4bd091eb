"""Odd documents, chunks, series and tables that the jobs must survive. All inputs are made up for the tests."""

from __future__ import annotations

import json
import shutil
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from conftest import data_dir
from stratus.operators.replies import extract_json
from stratus.operators.sizing import global_dense_rank
from stratus.plans import ingest, streams
from stratus.sources import payloads
from stratus.sources.grid import Box, bad_chunks, decode_cells, hourly_partials
from stratus.sources.sinks import export_json
from stratus.sources.stored import new_folder


def test_document_validity(spark):
    good = '{"properties": {"parameter": {"T2M": {"2025010100": "5.5", "2025010101": 6, "2025010102": "x"}}}}'
    bodies = {1: good, 2: good + " trailing", 3: good.replace('"', "'"), 4: good[:-3], 5: '{"messages": []}',
              6: '{"properties": {"parameter": {}}}', 7: good + good, 8: "", 9: good + ', "x": 1', 10: good + ", 1", 11: good + "], [1"}
    docs = spark.createDataFrame([(k, "hourly", b) for k, b in bodies.items()], "payload_id long, grain string, body string")
    got = {r["payload_id"]: r for r in payloads.parse_documents(docs, "hourly").collect()}
    assert got[1]["params"] == {"T2M": {"2025010100": 5.5, "2025010101": 6.0, "2025010102": None}}
    assert {k: r["reason"] for k, r in got.items()} == {
        1: None, 2: "invalid_json", 3: "invalid_json", 4: "invalid_json", 5: "no_parameters", 6: "empty_parameters",
        **dict.fromkeys(range(7, 12), "invalid_json")}


def test_batch_of_bad_chunks(spark):
    chunks = spark.createDataFrame(
        [(k, "precip", datetime(2025, 1, 1), 24, 0.0, 0.0, 0.1, 2, 2, "raw", bytearray(b"cut")) for k in range(3)],
        "chunk_id long, variable string, time_start timestamp, n_time int, lat_start double, lon_start double, "
        "step_deg double, n_lat int, n_lon int, codec string, data binary")
    assert bad_chunks(hourly_partials(chunks, Box())).count() == 3
    assert decode_cells(chunks, Box()).count() == 0


def test_replies(spark):
    mixed = '{"suitable": true}, "tomorrow": {"suitable": false}'
    texts = {5: mixed, 1: '[{"a":1}] and [{"b":2}]', 2: '{"suitable": true, "suitable": false, "risk_level": 3}',
             3: 'x {"risk_level": "low"} y {"a": 1}', 4: 'Say {"risk_level": "low", "o": {"p": [1]}} so.'}
    got = {r["response_id"]: r for r in extract_json(
        spark.createDataFrame(list(texts.items()), "response_id long, text string")).collect()}
    assert got[1]["parse_error"] and got[3]["parse_error"] and got[5]["parse_error"]
    assert (got[2]["suitable"], got[2]["risk_level"], got[2]["keys"]) == (False, None, ["risk_level", "suitable"])
    assert (got[4]["risk_level"], got[4]["keys"]) == ("low", ["o", "risk_level"])


def test_exported_objects_have_all_members(spark):
    path = new_folder(spark, "export-test")
    export_json(spark.createDataFrame([(1, None), (2, "é")], "request_id long, risk_level string"), path)
    lines = [json.loads(r["value"]) for r in spark.read.text(path).collect()]
    assert sorted(lines, key=lambda x: x["request_id"]) == [
        {"request_id": 1, "risk_level": None}, {"request_id": 2, "risk_level": "é"}]


def test_rank_with_many_ties(spark):
    rows = [(None if k % 7 == 0 else k % 3, k) for k in range(500)]
    got = global_dense_rank(spark.createDataFrame(rows, "a int, k int").repartition(8), ["a"], ["k"]).collect()
    assert {(r["a"], r["rank"]) for r in got} == {(0, 1), (1, 2), (2, 3), (None, 4)}
    assert len(got) == 500


def test_stream_reads_tables_stored_as_folders(spark, tmp_path):
    source = data_dir("sf0.001")
    for name in ("param_codes", "activity_keywords"):
        shutil.copy(f"{source}/{name}.parquet", tmp_path)
    spark.read.parquet(f"{source}/point_payloads.parquet").repartition(3).write.parquet(f"{tmp_path}/point_payloads.parquet")
    streamed = streams.stream_ingest_payloads(spark, str(tmp_path))
    batch = ingest.ingest_point_payloads(spark, source)
    assert streamed.count() == batch.count() > 0
    assert streamed.select(*batch.columns).exceptAll(batch).count() == 0
