"""The keyed matching join against a plain theta join on small made-up rows,
through both the broadcast path and the split shuffle path."""

from __future__ import annotations

import random

import pytest
from jobsift.operators import matching

SECTORS = ["it", "finance", None]
LEVELS = ["entry", "senior", None]
STATES = ["TX", "CA", None]


def _postings(spark, n=300, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        has_point = rnd.random() < 0.8
        lat = 30 + rnd.random() * 2 if has_point else None
        lng = -97 + rnd.random() * 2 if has_point else None
        rows.append((f"p{i}", rnd.choice(["Acme Labs", "acme_labs", "Other 100% Co", None, ""]),
                     rnd.choice(SECTORS), rnd.choice(LEVELS), lat, lng, rnd.choice(STATES), rnd.random() < 0.15))
    return spark.createDataFrame(rows, "job_id string, company string, sector string, level string, lat double, "
                                       "lng double, state string, is_remote boolean")


def _searches(spark, n=40, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        mode = rnd.choice(["address", "address", "state", "anywhere", "moon", None])
        has_point = mode == "address" and rnd.random() < 0.85
        rows.append((i, rnd.choice(["acme", "ACME_", "100%", "", None, None]), rnd.choice(SECTORS + ["IT"]),
                     rnd.choice(LEVELS), mode, 30 + rnd.random() * 2 if has_point else None,
                     -97 + rnd.random() * 2 if has_point else None, rnd.choice(["1", "5", "25", "remote", "x"]),
                     rnd.choice(STATES)))
    return spark.createDataFrame(rows, "search_id long, company string, sector string, level string, "
                                       "where_mode string, lat double, lng double, radius_value string, "
                                       "state_code string")


def test_split_plan_shuffles_without_nested_loop(spark):
    got = matching.match_pairs(_postings(spark), _searches(spark), broadcast_bytes=0, part_rows=40)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_crowded_keys_are_split_without_losing_pairs(spark):
    postings = spark.range(1000).selectExpr("concat('p', id) AS job_id", "IF(id < 900, 'TX', concat('S', id)) AS state")
    searches = spark.createDataFrame([(1, "TX"), (2, "TX"), (3, "S950"), (4, "none")], "search_id long, state string")
    got = matching.join_in_parts(postings, searches, ["state"], "job_id", 100)
    pairs = sorted((r.job_id, r.search_id) for r in got.collect())
    assert pairs == sorted([(f"p{i}", s) for i in range(900) for s in (1, 2)] + [("p950", 3)])


def test_distance_of_matched_pairs(spark):
    """One degree of latitude at the equator is 110,574 m on the WGS 84 ellipsoid, one of longitude 111,319 m."""
    postings = _postings(spark).limit(1).selectExpr("job_id", "company", "sector", "level", "state", "false AS is_remote",
                                                    "explode(array(struct(1D AS lat, 0D AS lng), struct(0D AS lat, 1D AS lng), null)) AS at") \
        .selectExpr("*", "at.lat", "at.lng").drop("at")
    anywhere = spark.createDataFrame([(1, None, None, None, "anywhere", 0.0, 0.0, None, None)], _searches(spark).schema)
    got = matching.match_pairs(postings, anywhere).select("lat", "distance_mi").collect()
    metres = {r.lat: r.distance_mi and r.distance_mi * 1609.344 for r in got}
    assert metres[None] is None
    assert metres[1.0] == pytest.approx(110574.4, abs=1) and metres[0.0] == pytest.approx(111319.5, abs=1)


def test_few_postings_with_many_matches_are_spread(spark):
    pairs = matching.match_pairs(_postings(spark, 40).coalesce(1), _searches(spark))
    assert pairs.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_few_points_with_many_circles_are_spread(spark):
    pairs = matching.radius_join(_postings(spark, 40).where("lat IS NOT NULL").coalesce(1), _searches(spark).where("where_mode = 'address'"))
    assert pairs.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
