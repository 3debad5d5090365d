"""Runnable jobs: each reads the stored tables from a folder and returns a DataFrame.

Every function takes `(spark, tables_dir)`, where `tables_dir` holds one Parquet
table per name (`jobs.parquet`, `searches.parquet`, ...). Jobs that maintain
tables also write the next version of each table they change (see `store`).
Parameters that a deployment would pass (as_of, filters, keys) have keyword
defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..operators import matching, ranking, reports
from ..sources.tables import read_table

DEFAULT_AS_OF = "2025-07-01 00:00:00"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# --- matching and results ---------------------------------------------------------


def search_results_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, k: int = 50) -> DataFrame:
    """For every saved search, the k newest distinct fresh matching postings."""
    return ranking.search_results(_t(spark, tables_dir, "jobs"), _t(spark, tables_dir, "searches"), as_of, k)


def search_coverage_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per saved search, how many fresh postings match it before and after deduplication: too few, or too many to read."""
    return ranking.search_coverage(_t(spark, tables_dir, "jobs"), _t(spark, tables_dir, "searches"), as_of)


def widen_searches_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What each search that finds nothing would find with one filter dropped or its area widened."""
    return ranking.widen_searches(_t(spark, tables_dir, "jobs"), _t(spark, tables_dir, "searches"), as_of)


def radius_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every posting with coordinates against every address search's circle."""
    jobs = _t(spark, tables_dir, "jobs").filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    fences = _t(spark, tables_dir, "searches").filter(
        (F.col("where_mode") == "address") & F.col("lat").isNotNull() & F.col("lng").isNotNull()
    )
    return matching.radius_join(jobs, fences)


def pair_distances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geodesic miles between each stored match's posting and search point."""
    return matching.pair_distances(
        _t(spark, tables_dir, "matches"), _t(spark, tables_dir, "jobs"), _t(spark, tables_dir, "searches")
    )


FILTER_JOBS_CASES = [("a", "health", None, "senior"), ("b", None, "it", None), ("c", "", None, None)]


def filter_jobs_job(spark: SparkSession, tables_dir: str, cases=tuple(FILTER_JOBS_CASES)) -> DataFrame:
    """Postings passing optional company, sector and level filters, per parameter case."""
    jobs = _t(spark, tables_dir, "jobs")
    parts = [
        matching.filter_jobs(jobs, company, sector, level).select(F.lit(case).alias("case_id"), "job_id")
        for case, company, sector, level in cases
    ]
    return _union_all(parts)


FILTER_LOCATION_CASES = [
    ("a", "address", 36.8, -119.4, "25", None),
    ("b", "address", 40.7, -74.0, "remote", None),
    ("c", "state", None, None, None, "TX"),
    ("d", "address", None, None, "5", None),
]


def filter_location_job(spark: SparkSession, tables_dir: str, cases=tuple(FILTER_LOCATION_CASES)) -> DataFrame:
    """Postings passing a search's location rule, per parameter case."""
    jobs = _t(spark, tables_dir, "jobs")
    parts = [
        matching.filter_location(jobs, mode, lat, lng, radius, state).select(F.lit(case).alias("case_id"), "job_id")
        for case, mode, lat, lng, radius, state in cases
    ]
    return _union_all(parts)


def fresh_jobs_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: int = 3) -> DataFrame:
    """Postings fetched within the last `days` days before as_of."""
    return matching.fresh_jobs(_t(spark, tables_dir, "jobs"), as_of, days).select("job_id", "fetched_at")


def dedupe_postings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy postings collapsed to one survivor per title, employer and place."""
    return ranking.dedupe_postings(_t(spark, tables_dir, "jobs"))


def geofence_geometry_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ring, zoom and result pins for every address search with a point."""
    searches = _t(spark, tables_dir, "searches")
    ranked = ranking.search_results_ranked(_t(spark, tables_dir, "jobs"), searches, as_of)
    return ranking.geofence_geometry(searches, ranked.select("search_id", "rank", "lat", "lng"))


# --- listings ------------------------------------------------------------------------


def notification_feed_job(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Each user's k newest alerts with the raising search's name."""
    return ranking.notification_feed(_t(spark, tables_dir, "notifications"), _t(spark, tables_dir, "searches"), k)


def repeated_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts that told a user again about a job already alerted."""
    return ranking.repeated_alerts(_t(spark, tables_dir, "notifications"), _t(spark, tables_dir, "matches"), _t(spark, tables_dir, "jobs"))


RECENT_JOBS_CASES = [("all", None, None), ("federal", None, rules.FEDERAL)]


def recent_jobs_job(spark: SparkSession, tables_dir: str, cases=tuple(RECENT_JOBS_CASES), limit: int = 20) -> DataFrame:
    """The most recently fetched postings under optional filters, per case."""
    jobs = _t(spark, tables_dir, "jobs")
    cols = ["rank", "job_id", "source", "company", "title", "sector", "level", "state", "is_remote", "posted_at",
            "fetched_at"]
    parts = [
        ranking.recent_jobs(jobs, sector, source, limit).select(F.lit(case).alias("case_id"), *cols)
        for case, sector, source in cases
    ]
    return _union_all(parts)


def list_searches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's saved searches, newest first."""
    return ranking.list_searches(_t(spark, tables_dir, "searches"), _t(spark, tables_dir, "users"))


# --- reports -------------------------------------------------------------------------


def jobs_by_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored postings per feed."""
    return reports.jobs_by_source(_t(spark, tables_dir, "jobs"))


def sector_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings per feed and sector."""
    return reports.sector_breakdown(_t(spark, tables_dir, "jobs"))


def geo_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings with coordinates per feed."""
    return reports.geo_coverage(_t(spark, tables_dir, "jobs"))


def freshness_buckets_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cumulative counts of postings fetched within 1 hour, 1, 3 and 7 days."""
    return reports.freshness_buckets(_t(spark, tables_dir, "jobs"), as_of)


STATE_BREAKDOWN_CASES = [("all", None, None), ("adzuna_it", "it", rules.AGGREGATOR)]


def state_breakdown_job(spark: SparkSession, tables_dir: str, cases=tuple(STATE_BREAKDOWN_CASES)) -> DataFrame:
    """Postings per state, largest first, per filter case."""
    jobs = _t(spark, tables_dir, "jobs")
    parts = [
        reports.state_breakdown(jobs, sector, source).select(F.lit(case).alias("case_id"), "state", "n", "rank")
        for case, sector, source in cases
    ]
    return _union_all(parts)


def signup_metrics_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Account signup figures over users.created_at."""
    return reports.signup_metrics(_t(spark, tables_dir, "users"), "created_at", as_of)


def signup_report_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Signup figures for all accounts and for this product's users."""
    return reports.signup_report(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "signups"), as_of)


def platform_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures in one row."""
    return reports.platform_totals(
        _t(spark, tables_dir, "users"), _t(spark, tables_dir, "searches"), _t(spark, tables_dir, "jobs"),
        _t(spark, tables_dir, "matches"),
    )


def search_ownership_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active, archived and total searches per account."""
    return reports.search_ownership(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "searches"))


def inspect_report_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ingest diagnostics as tagged rows."""
    return reports.inspect_report(_t(spark, tables_dir, "jobs"), as_of)


def pay_benchmark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical annual pay per sector and seniority."""
    return reports.pay_benchmark(_t(spark, tables_dir, "jobs"))


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
