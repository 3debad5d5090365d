"""Distributed ordinals against plain Python numbering, with a hot group."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from jobsift.operators import sequence


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    # One group holds about a third of the rows.
    return [(0 if rnd.random() < 0.34 else rnd.randint(1, 40), rnd.randint(0, 10_000), i) for i in range(n)]


def test_ordinal_is_dense_in_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g long, v long, id long")
    got = {r.id: r.seq for r in sequence.ordinal(df, ["v", "id"], "seq", partitions=7).collect()}
    want = {r[2]: i for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[2])), 1)}
    assert got == want


def test_ordinal_start(spark):
    df = spark.createDataFrame([(5,), (3,), (9,)], "k long")
    got = sorted((r.k, r.n) for r in sequence.ordinal(df, ["k"], "n", start=101, partitions=2).collect())
    assert got == [(3, 101), (5, 102), (9, 103)]


def test_prefix_offsets(spark):
    rows = [(i, (i * 7) % 5) for i in range(200)]
    df = spark.createDataFrame(rows, "k long, w long")
    got = {r.k: r.off for r in sequence.prefix_offsets(df, ["k"], "w", "off", partitions=6).collect()}
    running, want = 0, {}
    for k, w in sorted(rows):
        want[k] = running
        running += w
    assert got == want


def test_grouped_ordinal_with_hot_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g long, v long, id long")
    out = sequence.grouped_ordinal(df, ["g"], [F.col("v").desc(), F.col("id").asc()], "rank", partitions=9)
    got = {r.id: r.rank for r in out.collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        for i, r in enumerate(members, 1):
            want[r[2]] = i
    assert got == want
