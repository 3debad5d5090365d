"""Each job against its reference SQL, run in DuckDB over the same tables.

Runs on the regular sf0.01 tables and on the copy with nulls, repeats and odd
values.
"""

from __future__ import annotations

import os

import duckdb
import pytest
from helpers import duck_rows, rows_of

from jobsift.operators import employers, maintenance, matching, ranking, reports, searches
from jobsift.plans import jobs as J
from jobsift.plans import table_jobs as TJ

CASES = {
    "jobs_by_source": (J.jobs_by_source_job, reports.JOBS_BY_SOURCE_SQL),
    "sector_breakdown": (J.sector_breakdown_job, reports.SECTOR_BREAKDOWN_SQL),
    "geo_coverage": (J.geo_coverage_job, reports.GEO_COVERAGE_SQL),
    "freshness_buckets": (J.freshness_buckets_job, reports.FRESHNESS_BUCKETS_SQL),
    "state_breakdown": (J.state_breakdown_job, reports.STATE_BREAKDOWN_SQL),
    "signup_metrics": (J.signup_metrics_job, reports.SIGNUP_METRICS_SQL),
    "signup_report": (J.signup_report_job, reports.SIGNUP_REPORT_SQL),
    "platform_totals": (J.platform_totals_job, reports.PLATFORM_TOTALS_SQL),
    "search_ownership": (J.search_ownership_job, reports.SEARCH_OWNERSHIP_SQL),
    "inspect_report": (J.inspect_report_job, reports.INSPECT_REPORT_SQL),
    "dedupe_postings": (J.dedupe_postings_job, ranking.DEDUPE_POSTINGS_SQL),
    "notification_feed": (J.notification_feed_job, ranking.NOTIFICATION_FEED_SQL),
    "recent_jobs": (J.recent_jobs_job, ranking.RECENT_JOBS_SQL),
    "list_searches": (J.list_searches_job, ranking.LIST_SEARCHES_SQL),
    "search_results": (J.search_results_job, ranking.search_results_sql()),
    "fresh_jobs": (J.fresh_jobs_job, matching.FRESH_JOBS_SQL),
    "filter_jobs": (J.filter_jobs_job, matching.FILTER_JOBS_SQL),
    "filter_location": (J.filter_location_job, matching.filter_location_sql()),
    "pair_distances": (J.pair_distances_job, matching.pair_distances_sql()),
    "radius_join": (J.radius_join_job, matching.radius_join_sql()),
    "build_alerts": (TJ.build_alerts_job, maintenance.BUILD_ALERTS_SQL),
    "delete_notifications": (TJ.delete_notifications_job, maintenance.DELETE_NOTIFICATIONS_SQL),
    "delete_searches": (TJ.delete_searches_job, maintenance.DELETE_SEARCHES_SQL),
    "purge_jobs": (TJ.purge_jobs_job, maintenance.PURGE_JOBS_SQL),
    "erase_users": (TJ.erase_users_job, maintenance.ERASE_USERS_SQL),
    "record_first_seen": (TJ.record_first_seen_job, maintenance.RECORD_FIRST_SEEN_SQL),
    "migrate_legacy_searches": (TJ.migrate_legacy_searches_job, searches.MIGRATE_LEGACY_SEARCHES_SQL),
    "watched_companies": (TJ.watched_companies_job, searches.WATCHED_COMPANIES_SQL),
    "load_table": (TJ.load_table_job, searches.LOAD_TABLE_SQL),
    "employer_directory": (TJ.employer_directory_job, employers.EMPLOYER_DIRECTORY_SQL),
    "validate_searches": (TJ.validate_searches_job, searches.VALIDATE_SEARCHES_SQL),
    "target_locations": (TJ.target_locations_job, searches.TARGET_LOCATIONS_SQL),
    "search_coverage": (J.search_coverage_job, ranking.search_coverage_sql()),
    "pay_benchmark": (J.pay_benchmark_job, reports.PAY_BENCHMARK_SQL),
    "daily_digest": (TJ.daily_digest_job, maintenance.DAILY_DIGESTS_SQL),
    "widen_searches": (J.widen_searches_job, ranking.widen_searches_sql()),
    "repeated_alerts": (J.repeated_alerts_job, ranking.REPEATED_ALERTS_SQL),
    "user_retention": (TJ.user_retention_job, reports.user_retention_sql(maintenance.RECORD_FIRST_SEEN_SQL)),
    "create_searches": (TJ.create_searches_job, searches.CREATE_SEARCHES_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            c.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return c


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, con, folder, name):
    job, sql = CASES[name]
    got = rows_of(job(spark, folder), places=5)
    want = duck_rows(con, sql, places=5)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:3]
