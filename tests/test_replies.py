"""JSON salvage against a plain-Python reading of the same rules."""

from __future__ import annotations

import json
import re

from stratus.operators.replies import extract_json
from tests.conftest import data_dir

PATTERNS = [("json_fence", r"```json\s*(\{.*\})\s*```"), ("bare_fence", r"```\s*(\{.*\})\s*```"),
            ("braces", r"(\{.*\})")]


def _python_reading(text: str):
    for name, pattern in PATTERNS:
        m = re.search(pattern, text, re.DOTALL)
        if not m:
            continue
        try:
            obj = json.loads(m.group(1))
        except json.JSONDecodeError:
            continue
        if isinstance(obj, dict):
            def typed(key, kind):
                v = obj.get(key)
                return v if isinstance(v, kind) and not (kind is str and isinstance(v, bool)) else None
            suitable = obj.get("suitable") if isinstance(obj.get("suitable"), bool) else None
            return (name, False, suitable, typed("risk_level", str), typed("recommendation", str),
                    tuple(sorted(obj)), None)
    return ("none", True, None, None, None, (), text)


def _compare(spark, df):
    got = {r.response_id: (r.source, r.parse_error, r.suitable, r.risk_level, r.recommendation,
                           tuple(r.keys), r.summary) for r in extract_json(df).collect()}
    want = {r.response_id: _python_reading(r.text) for r in df.collect()}
    assert got == want


def test_extract_json_matches_python_on_replies(spark):
    _compare(spark, spark.read.parquet(data_dir("sf0.01") + "/model_replies.parquet"))


def test_extract_json_edge_cases(spark):
    # Made-up replies covering each salvage path.
    texts = [
        'Intro\n```json\n{"suitable": true, "risk_level": "low"}\n```\nbye',
        'Intro\n```\n{"suitable": false, "recommendation": "Go early"}\n```',
        'prose {"risk_level": "high", "suitable": "yes"} more prose',
        'two objects {"a": 1} and {"b": 2}',
        'no json here at all',
        '```json\n{"cut": [1, 2\n```',
        'text {"k": "caf\\u00e9", "n": 1} then {any} tail',
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "response_id long, text string")
    _compare(spark, df)
