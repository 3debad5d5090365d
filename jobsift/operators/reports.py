"""Diagnostic and scoreboard reports over the stored tables.

Each report is one aggregate pass (partial + final aggregation), with the
look-back windows computed as conditional counts in the same scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import ts_lit
from . import ranking, sequence

NULL_LABEL = "(null)"


def _ts(as_of) -> Column:
    return ts_lit(as_of)


def _ago(as_of, interval: str) -> Column:
    return _ts(as_of) - F.expr(f"INTERVAL {interval}")


def jobs_by_source(jobs: DataFrame) -> DataFrame:
    """Stored postings per feed."""
    return jobs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))


def sector_breakdown(jobs: DataFrame) -> DataFrame:
    """Postings per feed and sector, NULL sectors shown as '(null)'."""
    sector = F.coalesce(F.col("sector"), F.lit(NULL_LABEL)).alias("sector")
    return jobs.groupBy("source", sector).agg(F.count(F.lit(1)).alias("n"))


def geo_coverage(jobs: DataFrame) -> DataFrame:
    """Postings with both coordinates per feed; a feed with none is absent."""
    return (
        jobs.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
        .groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    )


FRESHNESS_SPANS = [("1h", "1 HOURS"), ("1d", "1 DAYS"), ("3d", "3 DAYS"), ("7d", "7 DAYS")]


def freshness_buckets(jobs: DataFrame, as_of) -> DataFrame:
    """Cumulative counts of postings fetched strictly within 1 hour, 1, 3 and 7 days."""
    return jobs.agg(*[
        F.count_if(F.col("fetched_at") > _ago(as_of, span)).alias(f"last_{label}")
        for label, span in FRESHNESS_SPANS
    ])


def state_breakdown(jobs: DataFrame, sector: str | None = None, source: str | None = None) -> DataFrame:
    """Postings per state (NULL as '(null)') under optional filters, ranked by count."""
    out = jobs
    if sector:
        out = out.filter(F.col("sector") == F.lit(sector))
    if source:
        out = out.filter(F.col("source") == F.lit(source))
    state = F.coalesce(F.col("state"), F.lit(NULL_LABEL)).alias("state")
    counts = out.groupBy(state).agg(F.count(F.lit(1)).alias("n"))
    # One row per state: a small, bounded ranking.
    w = Window.orderBy(F.col("n").desc(), F.col("state").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def signup_metrics(df: DataFrame, ts_col: str, as_of) -> DataFrame:
    """Total rows, rows at or after as_of minus 24 hours, 7 and 30 days, and the latest time."""
    t = F.col(ts_col)
    return df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(t >= _ago(as_of, "24 HOURS")).alias("last_24h"),
        F.count_if(t >= _ago(as_of, "7 DAYS")).alias("last_7d"),
        F.count_if(t >= _ago(as_of, "30 DAYS")).alias("last_30d"),
        F.max(t).alias("latest"),
    )


def signup_report(users: DataFrame, signups: DataFrame, as_of) -> DataFrame:
    """Signup figures for all accounts and for this product's users."""
    return (
        signup_metrics(users, "created_at", as_of).select(F.lit("users").alias("scope"), "*")
        .unionByName(signup_metrics(signups, "first_seen_at", as_of).select(F.lit("signups").alias("scope"), "*"))
    )


def platform_totals(users: DataFrame, searches: DataFrame, jobs: DataFrame, matches: DataFrame) -> DataFrame:
    """One row: accounts, non-archived searches, stored postings, alerted matches.

    The four narrow projections are unioned and counted in one aggregate.
    """
    tag = F.col("_t")
    rows = (
        users.select(F.lit("u").alias("_t"))
        .unionByName(searches.filter(F.col("is_archived") == F.lit(False)).select(F.lit("s").alias("_t")))
        .unionByName(jobs.select(F.lit("j").alias("_t")))
        .unionByName(matches.filter(F.col("alerted_at").isNotNull()).select(F.lit("m").alias("_t")))
    )
    return rows.agg(
        F.count_if(tag == "u").alias("users"), F.count_if(tag == "s").alias("active_searches"),
        F.count_if(tag == "j").alias("jobs_total"), F.count_if(tag == "m").alias("alerts_fired"),
    )


def search_ownership(users: DataFrame, searches: DataFrame) -> DataFrame:
    """Per account: active, archived and total searches, zeros included."""
    counts = searches.groupBy("user_id").agg(
        F.count_if(F.col("is_archived") == F.lit(False)).alias("active"),
        F.count_if(F.col("is_archived") == F.lit(True)).alias("archived"),
    )
    out = users.select("user_id", "email").join(counts, "user_id", "left")
    active = F.coalesce(F.col("active"), F.lit(0)).cast("long")
    archived = F.coalesce(F.col("archived"), F.lit(0)).cast("long")
    return out.select("user_id", "email", active.alias("active"), archived.alias("archived"),
                      (active + archived).alias("total"))


def user_retention(first_seen: DataFrame, auth_events: DataFrame, as_of, app: str = "job_alerts") -> DataFrame:
    """Per month of first use and each month since, how many of those users registered or logged in, 0 included."""
    month = lambda c: F.trunc(F.col(c), "month").alias("month")
    began = first_seen.where(F.col("first_seen_at") < _ts(as_of)).select("user_id", month("first_seen_at")).withColumnRenamed("month", "cohort")
    active = auth_events.where((F.col("app") == app) & F.col("kind").isin("register", "login") & (F.col("at") < _ts(as_of))) \
        .select("user_id", month("at")).distinct()
    counts = began.join(active, "user_id").groupBy("cohort", "month").agg(F.count("*").alias("active"))
    last = F.trunc(_ago(as_of, "1 MICROSECOND"), "month")
    months = began.groupBy("cohort").agg(F.count("*").alias("users")).select(
        "cohort", F.explode(F.sequence("cohort", last, F.expr("INTERVAL 1 MONTH"))).alias("month"), "users")
    return months.join(counts, ["cohort", "month"], "left").select("cohort", "month", "users", F.coalesce("active", F.lit(0)).alias("active"))


def pay_benchmark(jobs: DataFrame) -> DataFrame:
    """Median annual pay per sector and level over the postings that state pay in dollars, near copies counted once.

    Medians come from counts: equal amounts are counted first, and running totals over the ordered amounts show which
    hold the middle places. So a sector with most of the postings is ordered by many tasks, not gathered in one.
    """
    paid = jobs.where("(salary_min IS NOT NULL OR salary_max IS NOT NULL) AND coalesce(salary_currency, 'USD') = 'USD'")
    once = ranking.dedupe(paid.select("job_id", "title", "company", "location_name", "posted_at", "sector", "level", "salary_min", "salary_max"))
    group = ["sector", "level"]
    labelled = once.select(*(F.coalesce(c, F.lit(NULL_LABEL)).alias(c) for c in group), "salary_min", "salary_max")
    pay = lambda kind, amount: F.struct(F.lit(kind).alias("kind"), amount.cast("double").alias("amount"))
    amounts = labelled.select(*group, F.explode(F.array(pay("rows", F.lit(None)), pay("min", F.col("salary_min")), pay("max", F.col("salary_max")))).alias("pay")) \
        .select(*group, "pay.*").where("kind = 'rows' OR amount IS NOT NULL")
    counted = amounts.groupBy(*group, "kind", "amount").agg(F.count("*").alias("n"))
    placed = sequence.prefix_offsets(counted, [*group, "kind", "amount"], "n", "before")
    totals = placed.groupBy(*group, "kind").agg(F.min("before").alias("start"), F.sum("n").alias("total"))
    middle = placed.join(totals, [*group, "kind"]).where("before - start <= total div 2 AND before - start + n > (total - 1) div 2")
    of = lambda kind: (F.min(F.when(F.col("kind") == kind, F.col("amount"))) + F.max(F.when(F.col("kind") == kind, F.col("amount")))) / 2
    return middle.groupBy(*group).agg(F.max(F.when(F.col("kind") == "rows", F.col("total"))).alias("postings"),
                                      of("min").alias("median_min"), of("max").alias("median_max"))


def inspect_report(jobs: DataFrame, as_of) -> DataFrame:
    """Ingest diagnostics as tagged rows: per source and sector, coordinates per
    source, cumulative freshness counts, and postings per state."""
    sector = sector_breakdown(jobs).select(
        F.lit("source_sector").alias("section"), F.col("source").alias("label_a"), F.col("sector").alias("label_b"), "n")
    coverage = geo_coverage(jobs).select(
        F.lit("geo").alias("section"), F.col("source").alias("label_a"), F.lit(None).cast("string").alias("label_b"), "n")
    fresh = freshness_buckets(jobs, as_of)
    fresh_rows = fresh.select(F.explode(F.array(*[
        F.struct(F.lit(label).alias("label_a"), F.col(f"last_{label}").alias("n")) for label, _ in FRESHNESS_SPANS
    ])).alias("r")).select(
        F.lit("freshness").alias("section"), F.col("r.label_a").alias("label_a"),
        F.lit(None).cast("string").alias("label_b"), F.col("r.n").alias("n"))
    states = jobs.groupBy(F.coalesce(F.col("state"), F.lit(NULL_LABEL)).alias("label_a")).agg(
        F.count(F.lit(1)).alias("n"))
    states = states.select(F.lit("state").alias("section"), "label_a", F.lit(None).cast("string").alias("label_b"), "n")
    return sector.unionByName(coverage).unionByName(fresh_rows).unionByName(states)


# Reference SQL for checking each report in another engine over the same tables
# (as_of 2025-07-01 00:00:00).
JOBS_BY_SOURCE_SQL = "SELECT source, count(*) AS n FROM jobs GROUP BY source"

SECTOR_BREAKDOWN_SQL = """
SELECT source, COALESCE(sector, '(null)') AS sector, count(*) AS n FROM jobs GROUP BY 1, 2
"""

GEO_COVERAGE_SQL = """
SELECT source, count(*) AS n FROM jobs WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY source
"""

FRESHNESS_BUCKETS_SQL = """
SELECT count(*) FILTER (WHERE fetched_at > TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 1 HOUR) AS last_1h,
       count(*) FILTER (WHERE fetched_at > TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 1 DAY) AS last_1d,
       count(*) FILTER (WHERE fetched_at > TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 3 DAY) AS last_3d,
       count(*) FILTER (WHERE fetched_at > TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 7 DAY) AS last_7d
FROM jobs
"""

STATE_BREAKDOWN_SQL = """
WITH c AS (
  SELECT 'all' AS case_id, COALESCE(state, '(null)') AS state, count(*) AS n FROM jobs GROUP BY 2
  UNION ALL
  SELECT 'adzuna_it', COALESCE(state, '(null)'), count(*) FROM jobs
  WHERE sector = 'it' AND source = 'adzuna' GROUP BY 2
)
SELECT case_id, state, n, row_number() OVER (PARTITION BY case_id ORDER BY n DESC, state) AS rank FROM c
"""

SIGNUP_METRICS_SQL = """
SELECT count(*) AS total,
       count(*) FILTER (WHERE created_at >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 24 HOUR) AS last_24h,
       count(*) FILTER (WHERE created_at >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 7 DAY) AS last_7d,
       count(*) FILTER (WHERE created_at >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 30 DAY) AS last_30d,
       max(created_at) AS latest
FROM users
"""

SIGNUP_REPORT_SQL = """
SELECT 'users' AS scope, count(*) AS total,
       count(*) FILTER (WHERE created_at >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 24 HOUR),
       count(*) FILTER (WHERE created_at >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 7 DAY),
       count(*) FILTER (WHERE created_at >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 30 DAY),
       max(created_at)
FROM users
UNION ALL
SELECT 'signups', count(*),
       count(*) FILTER (WHERE first_seen_at >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 24 HOUR),
       count(*) FILTER (WHERE first_seen_at >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 7 DAY),
       count(*) FILTER (WHERE first_seen_at >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 30 DAY),
       max(first_seen_at)
FROM signups
"""

PLATFORM_TOTALS_SQL = """
SELECT (SELECT count(*) FROM users) AS users,
       (SELECT count(*) FROM searches WHERE is_archived = false) AS active_searches,
       (SELECT count(*) FROM jobs) AS jobs_total,
       (SELECT count(*) FROM matches WHERE alerted_at IS NOT NULL) AS alerts_fired
"""

SEARCH_OWNERSHIP_SQL = """
SELECT u.user_id, u.email,
       count(s.search_id) FILTER (WHERE s.is_archived = false) AS active,
       count(s.search_id) FILTER (WHERE s.is_archived = true) AS archived,
       count(s.search_id) FILTER (WHERE s.is_archived IS NOT NULL) AS total
FROM users u LEFT JOIN searches s ON s.user_id = u.user_id
GROUP BY u.user_id, u.email
"""

INSPECT_REPORT_SQL = """
SELECT 'source_sector' AS section, source AS label_a, COALESCE(sector, '(null)') AS label_b, count(*) AS n
FROM jobs GROUP BY 2, 3
UNION ALL
SELECT 'geo', source, NULL, count(*) FROM jobs WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'freshness', b.label, NULL,
       (SELECT count(*) FROM jobs WHERE fetched_at > TIMESTAMP '2025-07-01 00:00:00' - b.span)
FROM (VALUES ('1h', INTERVAL 1 HOUR), ('1d', INTERVAL 1 DAY), ('3d', INTERVAL 3 DAY), ('7d', INTERVAL 7 DAY))
     AS b(label, span)
UNION ALL
SELECT 'state', COALESCE(state, '(null)'), NULL, count(*) FROM jobs GROUP BY 2
"""

PAY_BENCHMARK_SQL = """
SELECT COALESCE(sector, '(null)') AS sector, COALESCE(level, '(null)') AS level, count(*) AS postings,
       median(salary_min) AS median_min, median(salary_max) AS median_max
FROM (SELECT DISTINCT ON (lower(title), lower(COALESCE(company, '')), COALESCE(location_name, '')) *
      FROM jobs WHERE (salary_min IS NOT NULL OR salary_max IS NOT NULL) AND COALESCE(salary_currency, 'USD') = 'USD'
      ORDER BY lower(title), lower(COALESCE(company, '')), COALESCE(location_name, ''), posted_at DESC NULLS FIRST, job_id)
GROUP BY ALL
"""


def user_retention_sql(first_seen_sql: str) -> str:
    """Retention over a query giving user_id and first_seen_at (as_of 2025-07-01 00:00:00)."""
    return f"""
WITH began AS (SELECT user_id, CAST(date_trunc('month', first_seen_at) AS DATE) AS cohort FROM ({first_seen_sql})
               WHERE first_seen_at < TIMESTAMP '2025-07-01 00:00:00'),
     months AS (SELECT DISTINCT cohort, CAST(unnest(generate_series(cohort, DATE '2025-06-01', INTERVAL 1 MONTH)) AS DATE) AS month FROM began)
SELECT m.cohort, m.month, count(*) AS users, count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM auth_events e WHERE e.user_id = b.user_id AND e.app = 'job_alerts' AND e.kind IN ('register', 'login')
         AND date_trunc('month', e.at) = m.month AND e.at < TIMESTAMP '2025-07-01 00:00:00')) AS active
FROM months m JOIN began b ON b.cohort = m.cohort GROUP BY 1, 2
"""
