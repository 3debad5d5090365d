"""Physical plans: no nested-loop joins and no Python evaluation on the hot paths."""

from __future__ import annotations

import pytest

from jobsift.operators import maintenance
from jobsift.plans import jobs as J
from jobsift.plans import table_jobs as TJ


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [J.search_results_job, J.radius_join_job, TJ.match_jobs_job, J.dedupe_postings_job,
                                 J.notification_feed_job])
def test_no_nested_loop(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.01"))
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("job", [J.search_results_job, J.radius_join_job, J.pair_distances_job])
def test_no_python_in_matching(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.01"))
    assert "EvalPython" not in plan


def test_flagship_prunes_and_pushes_down(spark, data_root):
    df = J.search_results_job(spark, f"{data_root}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(fetched_at" in plan
    assert "raw_payload" not in plan and "description" not in plan


def test_new_pairs_are_compared_with_stored_matches_without_a_shuffle(spark, tmp_path):
    matches = spark.createDataFrame([("a:1", 1), ("a:1", 2), ("a:9", 1)], "job_id string, search_id long")
    found = spark.createDataFrame([("a:1", 1, 0.5), ("a:1", 3, None), ("a:2", 1, 2.0)], "job_id string, search_id long, distance_mi double")
    found.write.parquet(str(tmp_path / "found"))
    found = spark.read.parquet(str(tmp_path / "found"))
    new = maintenance.new_pairs(matches, found, "2025-07-01 00:00:00", found.select("job_id").distinct())
    assert sorted(r.match_id for r in new.collect()) == ["a:1#3", "a:2#1"]
    pairs = _plan(new).split("BroadcastExchange")[0]
    assert "BroadcastHashJoin" in pairs and "Exchange hashpartitioning" not in pairs


def test_cycles_write_alerts_without_shuffling_the_new_matches(spark, tmp_path):
    details = "title string, company string, location_name string"
    new = spark.createDataFrame([("a:1#1", "a:1", 1, 0.25, "Nurse", "Lumen", None), ("a:1#2", "a:1", 2, None, "Nurse", "Lumen", None)],
                                f"match_id string, job_id string, search_id long, distance_mi double, {details}")
    new.write.parquet(str(tmp_path / "new"))
    searches = spark.createDataFrame([(1, 7, "near"), (2, 8, "far")], "search_id long, user_id long, name string")
    alerts = maintenance.alerts_of(spark.read.parquet(str(tmp_path / "new")), searches)
    assert sorted((r.user_id, r.message) for r in alerts.collect()) == [
        (7, "Nurse @ Lumen (0.2 mi) matches your search: near"), (8, "Nurse @ Lumen matches your search: far")]
    plan = _plan(alerts)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
