"""The flagship results job against a brute-force theta join in DuckDB."""

from __future__ import annotations

from helpers import duck_rows, rows_of

from jobsift.operators import ranking
from jobsift.plans import jobs as J

COLS = ["search_id", "rank", "job_id", "source", "title", "company", "location_name", "is_remote", "posted_at",
        "distance_mi"]


def test_search_results_match_theta_join(spark, duck, data_root):
    got = rows_of(J.search_results_job(spark, f"{data_root}/sf0.01"), COLS)
    want = duck_rows(duck, ranking.search_results_sql())
    assert len(got) == len(want)
    assert got == want


def test_plan_has_no_nested_loop(spark, data_root):
    df = J.search_results_job(spark, f"{data_root}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
