"""Versions that still hold erased users are retired; results kept for the map and the matches table."""

from __future__ import annotations

import math
import tempfile

import pytest
from helpers import rows_of

from jobsift.operators import ranking
from jobsift.plans import table_jobs
from jobsift.plans.store import Snapshots, read_version, versions
from jobsift.sources.tables import read_table


def test_no_readable_version_holds_an_erased_user(spark, data_root):
    folder, store = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="erased-")
    users, searches, matches = (read_table(spark, folder, name) for name in ("users", "searches", "matches"))
    first = searches.agg({"user_id": "min"}).first()[0]
    old = Snapshots(spark, store, "old")
    for name, df in {"users": users, "matches": matches, "searches": searches.where(f"user_id <> {first}"), "jobs": users.select("email")}.items():
        old.write(df, name)
    old.write(read_table(spark, folder, "notifications").where(f"user_id = {first}").selectExpr("*", "to_date(created_at) AS day"), "digests", ["day"])
    for _ in range(2):  # erasing again finds nobody and retires nothing more
        table_jobs.erase_users_job(spark, folder, ids=users.where(f"user_id = {first}").select("user_id"), store=store)
        assert [name for run, name in versions(spark, store) if run == "old"] == ["jobs", "searches"]
    for run, name in versions(spark, store):
        table = read_version(spark, run, name, store)
        assert "user_id" not in table.columns or table.where(f"user_id = {first}").count() == 0
    with pytest.raises(ValueError):
        read_version(spark, "old", "users", store)


def test_new_matches_are_added_and_stored_ones_stay(spark, data_root):
    folder = f"{data_root}/sf0.01"
    stored, found = read_table(spark, folder, "matches"), table_jobs.match_jobs_job(spark, folder)
    got = table_jobs.append_matches_job(spark, folder, store=tempfile.mkdtemp(prefix="append-"))
    known = {(r.job_id, r.search_id) for r in stored.collect()}
    new = [(f"{r.job_id}#{r.search_id}", r.job_id, r.search_id) for r in found.collect() if (r.job_id, r.search_id) not in known]
    columns = ["match_id", "job_id", "search_id"]
    assert new and rows_of(got, columns) == sorted([*rows_of(stored, columns), *new], key=repr)
    assert rows_of(got.join(stored, "match_id", "left_semi")) == rows_of(stored.select(*got.columns))


def test_a_map_has_a_closed_ring_and_the_first_results_with_a_point(spark):
    searches = spark.createDataFrame([(1, "address", 40.0, -75.0, "10"), (2, "address", None, 1.0, "10"), (3, "state", 1.0, 1.0, "10"), (4, "address", 0.0, 0.0, "remote")],
                                     "search_id long, where_mode string, lat double, lng double, radius_value string")
    results = spark.createDataFrame([(1, n, None if n % 3 == 0 else 40 + n / 1000, -75.0) for n in range(1, 51)], "search_id long, rank int, lat double, lng double")
    got = {r.search_id: r for r in ranking.geofence_geometry(searches, results).collect()}
    assert set(got) == {1, 4} and got[4].pins == []
    assert [p.lat for p in got[1].pins] == [round(40 + n / 1000, 5) for n in range(1, 51) if n % 3][:20]
    ring = got[1].ring
    assert len(ring) == 37 and ring[0] == ring[-1]
    for point in ring:  # every point lies ten miles from the centre
        miles = 3958.8 * math.radians(math.hypot(point.lat - 40, (point.lng + 75) * math.cos(math.radians(40))))
        assert abs(miles - 10) < 0.01
