"""Hard negatives against brute force, on vectors made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from stratus.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, row string"


def expected(rows, every):
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a, (label, vector) in usable.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, w)), i, other) for i, (other, w) in usable.items() if i != a)
        for ps, p, _ in [s for s in scores if s[2] == label][:5]:
            rest = [(i, -s) for s, i, other in scores if other != label and 30 * -ps <= 100 * -s <= 90 * -ps][:10]
            found |= {(a, p, k, i, -ps, s) for k, (i, s) in enumerate(rest, 1)}
    return found


def mined(spark, rows, every):
    frame = spark.createDataFrame([(*row, "x", None) for row in rows], SCHEMA)
    got = mine_hard_negatives(frame, F.col("vec_id") % every == 0).collect()
    assert len(set(got)) == len(got)
    return set(map(tuple, got))


@pytest.mark.parametrize("dimensions", [1, 3, 16])
def test_equals_brute_force(spark, dimensions):
    r = random.Random(dimensions)
    centres = [[r.uniform(-1, 1) for _ in range(dimensions)] for _ in range(4)]
    rows = [(i, [x / 8 + r.gauss(0, 0.1) for x in centres[i % 4]], r.choice([i % 4, i % 5])) for i in range(1500)]
    rows += [(2000 + i, rows[3][1], 3 if i % 2 else 1) for i in range(300)]  # many equal rows
    rows += [(5000, [0.0] * dimensions, 1), (5010, [-x for x in rows[3][1]], 2)]
    assert mined(spark, rows, 20) == expected(rows, 20)


def test_odd_rows(spark):
    good = [(i, [0.1 * i, 0.2], i % 2) for i in range(8)]
    odd = [(10, None, 1), (20, [0.1, None], 1), (30, [0.1, math.nan], 0), (40, [math.inf, 0.1], 0), (50, [0.1, 0.1], None),
           (None, [0.1, 0.1], 1), (60, [], 0)]
    assert mined(spark, good + odd, 1) == expected(good + odd, 1)
    assert mined(spark, [*good, good[3]], 1) == expected(good, 1)  # a repeated row counts once
    assert mined(spark, [], 1) == set()
    assert mined(spark, [(0, [1e30, 1.0], 1), (1, [1e30, 1.0], 1), (2, [1.0, 1.0], 2)], 1) == set()
