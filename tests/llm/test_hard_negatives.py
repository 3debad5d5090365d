"""Hard-negative mining against brute force, on vectors made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsift.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string, block string"  # the last two clash with names used inside


def made_up_rows(n: int, width: int = 5) -> list[tuple]:
    rng = random.Random(3)
    vector = lambda: [float(np.float32(rng.choice([rng.uniform(-1, 1), 0.5, 0.25, 0.0]))) for _ in range(width)]
    rows = [(i, rng.choice([0, 0, 0, 1, 2, 3]), vector()) for i in range(n)]
    rows += [(i, label, rows[i % 7][2]) for i, (_, label, _) in enumerate(rows[:60], n)]  # equal vectors: ties
    rows += [(9000, None, vector()), (9050, 1, None), (9100, 1, [1.0, None, 0.0]), (9150, 1, [1.0, math.nan]), (9200, 1, [math.inf]), (None, 1, vector())]
    rows += [(9250, 1, [0.5, 0.5]), (9300, 1, []), (9350, 77, vector()), rows[50], rows[50]]  # short, empty, alone, repeated
    return [(*row, "x", "y") for row in rows]


def brute_force(rows: list[tuple]) -> list[tuple]:
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows
             if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for anchor in (i for i in whole if i % 50 == 0):
        label, own = whole[anchor]
        ranked = sorted((-sum(x * y for x, y in zip(own, v)), i, other == label) for i, (other, v) in whole.items() if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2]][:5]:
            inside = [(s, i) for s, i, same in ranked if not same and 50 * -score <= 100 * -s <= 95 * -score]
            found += [(anchor, positive, n, i, -score, -s) for n, (s, i) in enumerate(inside[:3], 1)]
    return sorted(found)


def test_strassen_equals_the_plain_product():
    rng = np.random.default_rng(5)
    for rows, inner, columns, top in ((1, 1, 1, 9), (33, 35, 37, 9), (70, 64, 131, 1 << 20), (67, 130, 66, 1 << 28), (0, 40, 40, 9)):
        a, b = rng.integers(-top, top, (rows, inner)), rng.integers(-top, top, (inner, columns))
        assert (hard_negatives.product(a, b) == a @ b).all()


@pytest.mark.parametrize("sizes", [(1024, 4096), (4, 30)])
def test_equals_brute_force(spark, monkeypatch, sizes):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", sizes[0])
    monkeypatch.setattr(hard_negatives, "CANDIDATE_BLOCK", sizes[1])
    rows = made_up_rows(500)
    got = hard_negatives.mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0)
    want = brute_force(rows)
    assert len(want) > 50 and sorted(map(tuple, got.collect())) == want


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_negatives(none, F.col("vec_id") % 50 == 0).count() == 0
