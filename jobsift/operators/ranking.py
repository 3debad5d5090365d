"""Deduplication, per-group top-k and ordered listings.

Per-group rankings use `row_number()` over a window partitioned by the group
with a `rank <= k` filter; Spark plans this with a partial window-group limit
before the shuffle, so a hot group (one search or user holding a large share of
rows) sends at most k rows per map task to its final task.

Deduplication is an aggregate (`min` of an ordering struct), which Spark
combines map-side, so a group holding many copies never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import geo, rules
from ..functions.columns import epoch_micros
from ..session import checkpointed
from . import joins, matching, sequence

# The searches that share a part of their results are split into groups of about this size.
PART_SEARCHES = 5_000


def _dedupe_key() -> list[Column]:
    return [
        F.lower(F.col("title")).alias("_d_title"),
        F.lower(F.coalesce(F.col("company"), F.lit(""))).alias("_d_company"),
        F.coalesce(F.col("location_name"), F.lit("")).alias("_d_place"),
    ]


def _survivor_order() -> list[Column]:
    """Ascending struct fields: undated first, then the latest date, then the smallest id."""
    return [
        F.col("posted_at").isNotNull().alias("_o_dated"),
        F.coalesce(-epoch_micros(F.col("posted_at")), F.lit(0)).alias("_o_newest"),
        F.col("job_id").alias("_o_id"),
    ]


def dedupe(df: DataFrame, within: list[str] | None = None, payload: list[str] | None = None) -> DataFrame:
    """One row per (within..., lower(title), lower(coalesce(company, '')),
    coalesce(location_name, '')): the undated posting wins, then the latest
    posted_at, then the smallest job_id. Adds `copies`, the group's row count."""
    within = within or []
    payload = payload or [c for c in df.columns if c not in within]
    keyed = df.select(*within, *_dedupe_key(), *_survivor_order(), *[F.col(c).alias(f"_p_{c}") for c in payload])
    best = F.min(F.struct(*[F.col(c) for c in ("_o_dated", "_o_newest", "_o_id")],
                          *[F.col(f"_p_{c}") for c in payload])).alias("_best")
    out = keyed.groupBy(*within, "_d_title", "_d_company", "_d_place").agg(best, F.count(F.lit(1)).alias("copies"))
    return out.select(*within, *[F.col(f"_best._p_{c}").alias(c) for c in payload], "copies")


def dedupe_postings(jobs: DataFrame) -> DataFrame:
    """Collapse near-copy postings sharing title, employer and place into one."""
    return dedupe(jobs.select("job_id", "title", "company", "location_name", "posted_at"))


def top_k(df: DataFrame, partition: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each partition by `order`."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def _fresh_postings(jobs: DataFrame, as_of, fresh_days: int, apart: str) -> DataFrame:
    """Fresh postings, near copies that pass the same searches as one row: the surviving posting as `row`, and their number.

    `_copies` names the group of near copies. Groups of several rows that pass the test `apart` have it as `_apart` too,
    the others have NULL there.
    """
    fresh = matching.fresh_jobs(jobs, as_of, fresh_days).select("*", F.col("company").isNull().alias("_unnamed"), *_dedupe_key(), *_survivor_order())
    row = F.struct("_o_dated", "_o_newest", "_o_id", "lat", "lng")
    alike = ["_unnamed", "sector", "level", "state", "lat", "lng", "is_remote"]
    key = ["_d_title", "_d_company", "_d_place"]
    rows = fresh.groupBy(*key, *alike).agg(F.min(row).alias("row"), F.count("*").alias("copies"))
    rows = rows.select("sector", "level", "state", "lat", "lng", "is_remote", "row", "copies", F.col("row._o_id").alias("job_id"),
                       F.when(~F.col("_unnamed"), F.col("_d_company")).alias("company"),
                       F.unhex(F.md5(F.to_json(F.struct(*key)))).alias("_copies"))
    rows = checkpointed(rows)  # read several times
    several = rows.groupBy("_copies").agg(F.expr(apart).alias("_test"), F.count("*").alias("_n")).where("_test AND _n > 1")
    return rows.join(several.select("_copies", F.col("_copies").alias("_apart")), "_copies", "left")


def _fresh_parts(jobs: DataFrame, searches: DataFrame, as_of, fresh_days: int, apart: str = "true", **join_opts) -> tuple[DataFrame, DataFrame]:
    """Fresh postings (see `_fresh_postings`) by the part of a search that they pass, and the parts of each search.

    What a search finds is the union of at most two parts that share no posting: remote postings, and those of its state or
    circle. Most parts are the same for many searches; each is evaluated once, so the work doesn't grow with postings times
    searches.
    """
    postings = _fresh_postings(jobs, as_of, fresh_days, apart)
    asked = matching.asked_keys(searches)
    area = F.when(F.col("_near").isNull(), F.col("_gk"))
    circle = F.struct("_near.lat", "_near.lng", "_near.radius_m")
    asked = asked.withColumn("part", F.unhex(F.md5(F.to_json(F.struct("s_company", "_sk", "_lk", area.alias("area"), circle.alias("circle"))))))
    parts = asked.select("part", "s_company", "_near", "_sk", "_lk", "_gk").distinct()
    return matching.keyed_join(postings, parts, **join_opts), asked.select("search_id", "s_lat", "s_lng", "part").distinct()


def _of_searches(members: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of parts for every search that has the part; a part of very many searches is split."""
    return matching.join_in_parts(members, rows, ["part"], "search_id", PART_SEARCHES).drop("part")


def _newest(rows: DataFrame, by: list[str], k: int) -> DataFrame:
    """The k newest distinct postings of each group, and all postings of near copies set `_apart`.

    The newest of a union are among the newest of its members, so this may be applied to any part of what a search finds.
    """
    distinct = rows.groupBy(*by, "_copies", "_apart").agg(F.min("row").alias("row"))
    return top_k(distinct, [*by, "_apart"], _newest_first(), k).drop("rank")


def _newest_first() -> list[Column]:
    return [F.col("row._o_dated").desc(), F.col("row._o_newest").asc(), F.col("row._o_id").asc()]


def search_results_ranked(jobs: DataFrame, searches: DataFrame, as_of, k: int = 50, fresh_days: int = 3, **join_opts) -> DataFrame:
    """Per search, the k newest distinct fresh matching postings: search_id, rank, job_id, their coordinates (used for map pins)
    and the distance rounded to 0.1 mile.

    Only the k newest of all postings that pass the same searches are compared with these. An undated posting replaces its dated
    near copies and then ranks last, so such copies are kept until a search's postings are complete.
    """
    found, members = _fresh_parts(
        jobs, searches, as_of, fresh_days, "min(row._o_dated) <> max(row._o_dated)",
        condense=lambda rows, by: _newest(rows, by, k), **join_opts)
    search = ["search_id", "s_lat", "s_lng"]
    distinct = _of_searches(members, _newest(found, ["part"], k)).groupBy(*search, "_copies").agg(F.min("row").alias("row"))
    ranked = top_k(distinct, ["search_id"], _newest_first(), k).select(*search, "rank", F.col("row._o_id").alias("job_id"), "row.lat", "row.lng")
    return ranked.withColumn("distance_mi", F.bround(geo.geodesic_mi("lat", "lng", "s_lat", "s_lng"), 1)).drop("s_lat", "s_lng")


def search_results(jobs: DataFrame, searches: DataFrame, as_of, k: int = 50, **join_opts) -> DataFrame:
    """For every saved search (alert level and archive flag ignored), the k newest
    distinct fresh postings that match it, ranked by posted_at (undated last)."""
    details = matching.fresh_jobs(jobs, as_of).select("job_id", "source", "title", "company", "location_name", "is_remote", "posted_at")
    return search_results_ranked(jobs, searches, as_of, k, **join_opts).join(details.dropDuplicates(["job_id"]), "job_id").select(
        "search_id", F.col("rank").cast("int").alias("rank"), "job_id", "source", "title", "company",
        "location_name", "is_remote", "posted_at", "distance_mi",
    )


def search_coverage(jobs: DataFrame, searches: DataFrame, as_of, fresh_days: int = 3, **join_opts) -> DataFrame:
    """Per search, its fresh matching postings and how many of them are distinct, as `dedupe` counts them; 0 and 0 if none match.

    Postings that pass the same searches are counted before they are compared with these. Near copies that differ in what
    searches ask for stay apart, so that each search counts them once.
    """
    sums = [F.sum("copies").alias("copies"), F.sum("groups").alias("groups")]
    found, members = _fresh_parts(
        jobs, searches, as_of, fresh_days,
        condense=lambda rows, by: rows.withColumn("groups", F.lit(1)).groupBy(*by, "_apart").agg(*sums), **join_opts)
    parts = _of_searches(members.select("search_id", "part"), found.groupBy("part", "_apart").agg(*sums))
    counts = parts.groupBy("search_id", "_apart").agg(*sums).groupBy("search_id").agg(
        F.sum("copies").alias("matching"), F.sum(F.when(F.col("_apart").isNull(), F.col("groups")).otherwise(1)).alias("distinct_postings"))
    return searches.select("search_id").join(counts, "search_id", "left").na.fill(0, ["matching", "distinct_postings"])


def widen_searches(jobs: DataFrame, searches: DataFrame, as_of, **join_opts) -> DataFrame:
    """For each search that matches no fresh posting, how many would match after each single change that applies to it: dropping its
    company, sector or level filter, the widest radius on offer, or no area at all."""
    found = search_coverage(jobs, searches, as_of, **join_opts)
    empty = checkpointed(searches.join(found.where("matching = 0"), "search_id", "left_semi"))
    narrow = (F.col("where_mode") == "address") & F.col("radius_value").isin("1", "5", "10")
    applies = {"company": F.col("company").isNotNull(), "sector": F.col("sector").isNotNull(), "level": F.col("level").isNotNull(),
               "radius": narrow, "anywhere": ~F.col("where_mode").eqNullSafe("anywhere")}
    changes = F.array_compact(F.array(*(F.when(test, F.lit(name)) for name, test in applies.items())))
    widened = empty.select("*", F.explode(changes).alias("change"))
    new = {"company": None, "sector": None, "level": None, "radius": "25", "anywhere": "anywhere"}
    column = {"radius": "radius_value", "anywhere": "where_mode"}
    widened = widened.withColumns({column.get(name, name): F.when(F.col("change") != name, F.col(column.get(name, name))).otherwise(F.lit(value))
                                   for name, value in new.items()})
    # Each changed search counts as one of its own.
    counted = search_coverage(jobs, widened.withColumn("search_id", F.struct("search_id", "change")), as_of, **join_opts)
    return counted.select("search_id.*", "matching")


def repeated_alerts(notifications: DataFrame, matches: DataFrame, jobs: DataFrame, part_rows: int = matching.DEFAULT_PART_ROWS) -> DataFrame:
    """Alerts about a posting, or a near copy of it, that the same user had already been alerted to.

    The first alert of a user and group of copies is found by an aggregate that Spark combines before the shuffle; a group with
    very many alerts is then compared with it in parts.
    """
    title, company, place = _dedupe_key()
    postings = jobs.select("job_id", F.col("title").isNull().alias("_untitled"), F.coalesce(title, F.lit("")).alias("_d_title"), company, place)
    raised = notifications.where(F.col("source_type") == rules.ALERT_SOURCE_TYPE).select(
        "notification_id", "user_id", "created_at", F.col("source_ref_id").alias("match_id"))
    alerts = raised.join(matches.select("match_id", "job_id"), "match_id").join(postings, "job_id").drop("match_id")
    group = ["user_id", "_untitled", "_d_title", "_d_company", "_d_place"]
    order = F.struct(F.col("created_at").isNull().alias("undated"), "created_at", "notification_id", "job_id")
    firsts = alerts.groupBy(*group).agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return matching.join_in_parts(alerts, firsts, group, "notification_id", part_rows).where("notification_id <> first.notification_id").select(
        "notification_id", "user_id", F.col("first.notification_id").alias("first_notification_id"),
        (F.col("job_id") == F.col("first.job_id")).alias("same_posting"))


def notification_feed(notifications: DataFrame, searches: DataFrame, k: int = 100) -> DataFrame:
    """Each user's k newest notifications (undated first) with the raising search's name."""
    ranked = top_k(
        notifications, ["user_id"],
        [F.col("created_at").desc_nulls_first(), F.col("notification_id").asc()], k,
    )
    names = searches.select(F.col("search_id").alias("_sid"), F.col("name").alias("_name"))
    # Alerts of other products often have no search; spread those instead of piling them up.
    out = joins.left_join_spread_nulls(ranked, names, "watchlist_id", "_sid")
    return out.select(
        "user_id", F.col("rank").cast("int").alias("rank"), "notification_id", "message", "created_at",
        "watchlist_id", F.coalesce(F.col("source_type"), F.lit("")).alias("source_type"), "source_ref_id",
        F.coalesce(F.col("_name"), F.lit("")).alias("name"),
    )


def _optional_eq(df: DataFrame, column: str, value: str | None) -> DataFrame:
    return df if value is None or value == "" else df.filter(F.col(column) == F.lit(value))


def recent_jobs(jobs: DataFrame, sector: str | None = None, source: str | None = None, limit: int = 20) -> DataFrame:
    """The most recently fetched postings (undated first) under optional filters."""
    filtered = _optional_eq(_optional_eq(jobs, "sector", sector), "source", source)
    order = [F.col("fetched_at").desc_nulls_first(), F.col("job_id").asc()]
    # A global top-k: each task keeps its own best `limit` rows before one small merge.
    best = filtered.orderBy(*order).limit(limit)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def list_searches(searches: DataFrame, users: DataFrame) -> DataFrame:
    """Each listed user's searches, newest first (undated first), archived included;
    a missing location mode reads as address."""
    mine = searches.join(users.select("user_id").distinct(), "user_id", "left_semi")
    ranked = sequence.grouped_ordinal(
        mine, ["user_id"], [F.col("created_at").desc_nulls_first(), F.col("search_id").asc()], "rank")
    mode = F.when(F.col("where_mode").isNull() | (F.col("where_mode") == ""), F.lit("address")).otherwise(F.col("where_mode"))
    return ranked.select(
        "user_id", F.col("rank").cast("int").alias("rank"), "search_id", "name", "company", "sector", "level",
        mode.alias("where_mode"), "state_code", "radius_value", "alert_level", "is_archived", "in_my_searches",
        "created_at",
    )


def geofence_geometry(searches: DataFrame, results: DataFrame, pins: int = 20) -> DataFrame:
    """Map geometry for each address search with a point: a 37-point ring, a zoom
    level, and the first `pins` ranked results that have coordinates.

    `results` holds search_id, rank, lat, lng (as from `search_results_ranked`).
    """
    fences = searches.filter(
        (F.col("where_mode") == "address") & F.col("lat").isNotNull() & F.col("lng").isNotNull()
    )
    r = F.coalesce(F.col("radius_value").try_cast("int"), F.lit(25))
    fences = fences.select(
        "search_id",
        geo.zoom_level(F.col("lat"), r).alias("zoom"),
        geo.ring_points(F.col("lat"), F.col("lng"), r).alias("ring"),
    )
    point = F.struct(F.col("rank").alias("rank"), F.bround("lat", 5).alias("lat"), F.bround("lng", 5).alias("lng"))
    pinned = (
        results.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
        .groupBy("search_id")
        .agg(F.slice(F.sort_array(F.collect_list(point)), 1, pins).alias("_pins"))
    )
    out = fences.join(pinned, "search_id", "left")
    empty = F.array().cast("array<struct<lat:double,lng:double>>")
    pins_col = F.coalesce(
        F.transform(F.col("_pins"), lambda p: F.struct(p["lat"].alias("lat"), p["lng"].alias("lng"))), empty
    )
    return out.select("search_id", F.col("zoom").cast("int").alias("zoom"), "ring", pins_col.alias("pins"))


# Reference SQL (plain theta join, DISTINCT ON, window rank) for checking
# search_results in another engine over the same tables.
SEARCH_RESULTS_SQL = """
WITH pairs AS (
  SELECT s.search_id, j.job_id, j.source, j.title, j.company, j.location_name, j.is_remote, j.posted_at,
         j.is_remote AS remote, s.where_mode, s.state_code, j.state,
         TRY_CAST(trim(COALESCE(NULLIF(s.radius_value, 'remote'), '25')) AS INTEGER) * 1609.344 AS radius_m,
         CASE WHEN s.lat IS NOT NULL AND s.lng IS NOT NULL AND j.lat IS NOT NULL AND j.lng IS NOT NULL
              THEN {dist} END AS d_m
  FROM jobs j, searches s
  WHERE (s.company IS NULL OR (j.company IS NOT NULL
         AND lower(j.company) LIKE lower('%' || s.company || '%') ESCAPE '\\'))
    AND (s.sector IS NULL OR j.sector = s.sector)
    AND (s.level IS NULL OR j.level = s.level)
    AND j.fetched_at > TIMESTAMP '{as_of}' - INTERVAL 3 DAY
), kept AS (
  SELECT * FROM pairs
  WHERE (where_mode = 'address' AND (remote OR COALESCE(d_m <= radius_m, false)))
     OR (where_mode = 'state' AND (remote OR state = state_code))
     OR where_mode = 'anywhere'
), dedup AS (
  SELECT DISTINCT ON (search_id, lower(title), lower(COALESCE(company, '')), COALESCE(location_name, '')) *
  FROM kept
  ORDER BY search_id, lower(title), lower(COALESCE(company, '')), COALESCE(location_name, ''),
           posted_at DESC NULLS FIRST, job_id
)
SELECT search_id, rank, job_id, source, title, company, location_name, is_remote, posted_at,
       round(d_m / 1609.344, 1) AS distance_mi
FROM (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY posted_at DESC NULLS LAST, job_id) AS rank
      FROM dedup)
WHERE rank <= 50
"""


# Fresh postings per search before and after deduplication, by testing every pair.
SEARCH_COVERAGE_SQL = SEARCH_RESULTS_SQL[:SEARCH_RESULTS_SQL.index("), dedup AS (")] + """)
SELECT s.search_id, count(k.job_id) AS matching,
       count(DISTINCT CASE WHEN k.job_id IS NOT NULL
             THEN {'t': lower(k.title), 'c': lower(COALESCE(k.company, '')), 'p': COALESCE(k.location_name, '')} END) AS distinct_postings
FROM searches s LEFT JOIN kept k ON k.search_id = s.search_id GROUP BY s.search_id
"""


def search_coverage_sql(as_of: str = "2025-07-01 00:00:00") -> str:
    return SEARCH_COVERAGE_SQL.replace("{dist}", geo.geodesic_m_plain_sql("j.lat", "j.lng", "s.lat", "s.lng")).replace("{as_of}", as_of)


def widen_searches_sql(as_of: str = "2025-07-01 00:00:00") -> str:
    """The counts of `search_coverage_sql` for searches with one change each, of those that match nothing."""
    coverage = search_coverage_sql(as_of)
    changes = {"company": ("NULL AS company", "company IS NOT NULL"), "sector": ("NULL AS sector", "sector IS NOT NULL"),
               "level": ("NULL AS level", "level IS NOT NULL"), "anywhere": ("'anywhere' AS where_mode", "where_mode <> 'anywhere'"),
               "radius": ("'25' AS radius_value", "where_mode = 'address' AND radius_value IN ('1', '5', '10')")}
    parts = [f"SELECT * REPLACE ({new}, search_id || ' {name}' AS search_id) FROM starved WHERE {applies}" for name, (new, applies) in changes.items()]
    return f"""
WITH starved AS (SELECT * FROM searches WHERE search_id IN (SELECT search_id FROM ({coverage}) WHERE matching = 0)),
     widened AS ({" UNION ALL ".join(parts)})
SELECT CAST(split_part(search_id, ' ', 1) AS BIGINT) AS search_id, split_part(search_id, ' ', 2) AS change, matching
FROM ({coverage.replace("searches s", "widened s")})
"""


def search_results_sql(as_of: str = "2025-07-01 00:00:00") -> str:
    return SEARCH_RESULTS_SQL.replace("{dist}", geo.geodesic_m_plain_sql("j.lat", "j.lng", "s.lat", "s.lng")).replace(
        "{as_of}", as_of)


# Reference SQL for the listings (as_of 2025-07-01 00:00:00).
DEDUPE_POSTINGS_SQL = """
SELECT job_id, title, company, location_name, posted_at, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY lower(title), lower(COALESCE(company, '')), COALESCE(location_name, '')
                               ORDER BY posted_at DESC NULLS FIRST, job_id) AS r,
         count(*) OVER (PARTITION BY lower(title), lower(COALESCE(company, '')), COALESCE(location_name, '')) AS copies
  FROM jobs)
WHERE r = 1
"""

NOTIFICATION_FEED_SQL = """
SELECT n.user_id, n.rank, n.notification_id, n.message, n.created_at, n.watchlist_id,
       COALESCE(n.source_type, '') AS source_type, n.source_ref_id, COALESCE(s.name, '') AS name
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS FIRST, notification_id) AS rank
      FROM notifications) n
LEFT JOIN searches s ON s.search_id = n.watchlist_id
WHERE n.rank <= 100
"""

RECENT_JOBS_SQL = """
SELECT * FROM (
  SELECT 'all' AS case_id, row_number() OVER (ORDER BY fetched_at DESC NULLS FIRST, job_id) AS rank,
         job_id, source, company, title, sector, level, state, is_remote, posted_at, fetched_at FROM jobs
  UNION ALL
  SELECT 'federal', row_number() OVER (ORDER BY fetched_at DESC NULLS FIRST, job_id),
         job_id, source, company, title, sector, level, state, is_remote, posted_at, fetched_at
  FROM jobs WHERE source = 'usajobs')
WHERE rank <= 20
"""

LIST_SEARCHES_SQL = """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS FIRST, search_id) AS rank,
       search_id, name, company, sector, level,
       CASE WHEN where_mode IS NULL OR where_mode = '' THEN 'address' ELSE where_mode END AS where_mode,
       state_code, radius_value, alert_level, is_archived, in_my_searches, created_at
FROM searches WHERE user_id IN (SELECT user_id FROM users)
"""

REPEATED_ALERTS_SQL = """
SELECT notification_id, user_id, first_notification_id, job_id = first_job AS same_posting FROM (
  SELECT n.notification_id, n.user_id, j.job_id, first_value(n.notification_id) OVER w AS first_notification_id, first_value(j.job_id) OVER w AS first_job
  FROM notifications n JOIN matches m ON m.match_id = n.source_ref_id JOIN jobs j ON j.job_id = m.job_id
  WHERE n.source_type = 'pv_job'
  WINDOW w AS (PARTITION BY n.user_id, lower(j.title), lower(COALESCE(j.company, '')), COALESCE(j.location_name, '')
               ORDER BY n.created_at NULLS LAST, n.notification_id))
WHERE notification_id <> first_notification_id
"""
