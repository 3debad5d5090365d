"""Table maintenance: upserts, appends, alerts, deletions and erasure.

Plain Parquet has no MERGE, UPDATE or DELETE. Inserts and updates are therefore kept as
the changed rows alone, and `replaced` puts them in the place of the stored ones, so that
what a job writes grows with its batch, not with the table. Deletions return the next
version of the whole table, an anti-join, because deleted rows must not stay in storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.columns import epoch_micros, ts_lit
from ..sources.tables import JOBS, MATCHES, NOTIFICATIONS
from . import matching

JOB_ATTRS = [f.name for f in JOBS.fields if f.name not in ("job_id", "source", "external_id", "fetched_at")]
KEY = ["source", "external_id"]
ALERT_DETAILS = ["title", "company", "location_name"]  # what an alert tells of a posting


def replaced(stored: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """The next version of a table: `changes` in the place of the stored rows with the same key, and new keys added."""
    return stored.join(changes.select(*key), key, "left_anti").select(*stored.columns).unionByName(changes.select(*stored.columns))


def upserted_jobs(jobs: DataFrame, batch: DataFrame, as_of, order: str = "seq", was: list[str] | None = None) -> DataFrame:
    """The rows that a batch of normalized postings changes in jobs, by (source, external_id), or adds to it.

    The batch row with the largest `order` value (arrival order) per key wins,
    combined map-side so a key repeated many times never gathers in one task; it
    overwrites every attribute (NULLs included) of a stored posting, which keeps
    its job_id; a new key is inserted once as source:external_id. The rows get
    fetched_at = as_of, and is_new is true for inserted keys. With `was`, the column of that name
    holds these columns of the stored row, NULL for an inserted key.
    """
    attrs = [c for c in JOB_ATTRS if c in batch.columns]
    winners = batch.groupBy(*KEY).agg(F.max_by(F.struct(*attrs), F.col(order)).alias("w")).select(*KEY, "w.*")
    before = [F.struct(*was).alias("was")] if was else []
    touched = winners.join(jobs.select(*KEY, F.col("job_id").alias("_old_id"), *before), KEY, "left").select(
        F.coalesce(F.col("_old_id"), F.concat(F.col("source"), F.lit(":"), F.col("external_id"))).alias("job_id"),
        *KEY, *attrs, ts_lit(as_of).alias("fetched_at"), F.col("_old_id").isNull().alias("is_new"),
        *(F.lit(None).cast(JOBS[c].dataType).alias(c) for c in JOB_ATTRS if c not in attrs), *(["was"] if was else []))
    return touched.select(*(f.name for f in JOBS.fields), "is_new", *(["was"] if was else []))


def upsert_jobs(jobs: DataFrame, batch: DataFrame, as_of, order: str = "seq") -> DataFrame:
    """The whole next jobs table after a batch, with is_new; see `upserted_jobs`."""
    return replaced(jobs.withColumn("is_new", F.lit(False)), upserted_jobs(jobs, batch, as_of, order), KEY)


def append_matches(matches: DataFrame, found: DataFrame, as_of) -> DataFrame:
    """Append unseen (job_id, search_id) pairs; stored pairs keep their values."""
    cols = [f.name for f in MATCHES.fields]
    return matches.select(*cols).unionByName(new_pairs(matches, found, as_of))


def alert_message(title: Column, company: Column, place: Column, distance: Column, search_name: Column) -> Column:
    """'{title or New job}[ @ company][ — place][ (d.d mi)] matches your search: {name}'."""
    def part(prefix: str, v: Column, suffix: str = "") -> Column:
        return F.when(v.isNotNull() & (v != ""), F.concat(F.lit(prefix), v, F.lit(suffix))).otherwise(F.lit(""))

    miles = F.expr("format_number(_alert_distance, '0.0')")
    return F.concat(
        F.when(title.isNotNull() & (title != ""), title).otherwise(F.lit("New job")),
        part(" @ ", company),
        part(" — ", place),
        F.when(distance.isNotNull(), F.concat(F.lit(" ("), miles, F.lit(" mi)"))).otherwise(F.lit("")),
        F.lit(" matches your search: "),
        F.coalesce(search_name, F.lit("")),
    )


def build_alerts(matches: DataFrame, jobs: DataFrame, searches: DataFrame, new_ids: DataFrame) -> DataFrame:
    """One alert per pending match of the given postings, for the search's owner."""
    pending = matches.filter(F.col("alerted_at").isNull()).join(new_ids.select("job_id").distinct(), "job_id", "left_semi")
    return alerts_of(pending.join(jobs.select("job_id", *ALERT_DETAILS), "job_id"), searches)


def alerts_of(pending: DataFrame, searches: DataFrame) -> DataFrame:
    """One alert per pending match, which comes with the ALERT_DETAILS of its posting, for the search's owner."""
    s = searches.select("search_id", "user_id", F.col("name").alias("_name"))
    rows = pending.join(matching.broadcast_if_small(s), "search_id").withColumn("_alert_distance", F.col("distance_mi"))
    return rows.select(
        F.col("match_id").alias("source_ref_id"), "user_id", F.col("search_id").alias("watchlist_id"),
        F.lit(rules.ALERT_SOURCE_TYPE).alias("source_type"),
        alert_message(*(F.col(c) for c in (*ALERT_DETAILS, "_alert_distance", "_name"))).alias("message"),
    )


def daily_digests(notifications: DataFrame, searches: DataFrame) -> DataFrame:
    """One digest for each search set to 'digest' and each day on which its owner got job alerts from it, with all of the
    day's messages, newest first. Alerts without a time are in no digest."""
    wanted = searches.where("alert_level = 'digest'").select("search_id", "user_id", "name")
    alerts = notifications.where((F.col("source_type") == rules.ALERT_SOURCE_TYPE) & F.col("created_at").isNotNull()) \
        .select(F.col("watchlist_id").alias("search_id"), "user_id", "created_at", "notification_id", "message")
    entry = F.struct((-epoch_micros(F.col("created_at"))).alias("newest"), "notification_id", "message")
    return alerts.join(wanted, ["search_id", "user_id"]).groupBy("search_id", F.to_date("created_at").alias("day"), "user_id", "name") \
        .agg(F.count("*").alias("alerts"), F.sort_array(F.collect_list(entry))["message"].alias("messages"))


def alert_notifications(notifications: DataFrame, alerts: DataFrame, as_of) -> DataFrame:
    """The alerts as rows to add to notifications.

    Their ids are unique and larger than every stored one: the largest stored id plus 1
    plus Spark's monotonically increasing id, which needs no shuffle. Write the result once and
    read it back, so that the ids are the same in every use.
    """
    top = notifications.agg(F.max("notification_id")).first()[0] or 0
    return alerts.select(
        (F.lit(int(top) + 1) + F.monotonically_increasing_id()).alias("notification_id"),
        "user_id", "watchlist_id", "message", "source_type", "source_ref_id", ts_lit(as_of).alias("created_at"),
    ).select(*(f.name for f in NOTIFICATIONS.fields))


def recorded_alerts(notes: DataFrame) -> DataFrame:
    """Written notifications as (match_id, user_id, watchlist_id, message, alerted_at)."""
    return notes.select(F.col("source_ref_id").alias("match_id"), "user_id", "watchlist_id", "message",
                        F.col("created_at").alias("alerted_at"))


def stamp_alerted(matches: DataFrame, alerts: DataFrame, as_of) -> DataFrame:
    """Matches named by the alerts get alerted_at = as_of; others keep theirs."""
    stamped = alerts.select(F.col("source_ref_id").alias("match_id"), F.lit(True).alias("_hit")).distinct()
    return matches.join(stamped, "match_id", "left").withColumn(
        "alerted_at", F.when(F.col("_hit"), ts_lit(as_of)).otherwise(F.col("alerted_at"))
    ).select(*[f.name for f in MATCHES.fields])


def stamp_notified(pending: DataFrame, searches: DataFrame, as_of) -> DataFrame:
    """Pending matches of known postings as they stand after `build_alerts` has gone over them: those whose search exists have been
    alerted at as_of. The searches tell this without another look at the alerts, which may be very many."""
    known = searches.select("search_id", F.lit(True).alias("_hit")).distinct()
    return pending.join(matching.broadcast_if_small(known), "search_id", "left").withColumn(
        "alerted_at", F.when(F.col("_hit"), ts_lit(as_of)).otherwise(F.col("alerted_at"))
    ).select(*[f.name for f in MATCHES.fields])


def new_pairs(matches: DataFrame, found: DataFrame, as_of, postings: DataFrame | None = None, also: list[str] = []) -> DataFrame:
    """Found (job_id, search_id, distance_mi) pairs not yet stored, as match rows, with the columns `also` of the pairs.

    `postings` may name all postings that were matched, if no pair was found twice. Only stored matches of these can repeat a
    pair, and new postings have few or none. The pairs, which may be very many, are then not shuffled.
    """
    if postings is not None:
        stored = matches.select("job_id", "search_id").join(postings.select("job_id"), "job_id", "left_semi")
        return match_rows(found.join(matching.broadcast_if_small(stored), ["job_id", "search_id"], "left_anti"), as_of, also)
    new = found.join(matches.select("job_id", "search_id"), ["job_id", "search_id"], "left_anti")
    return match_rows(new.dropDuplicates(["job_id", "search_id"]), as_of, also)


def match_rows(pairs: DataFrame, as_of, also: list[str] = []) -> DataFrame:
    """(job_id, search_id, distance_mi) pairs as rows of the matches table, alerts pending."""
    return pairs.select(
        F.concat(F.col("job_id"), F.lit("#"), F.col("search_id").cast("string")).alias("match_id"),
        "job_id", F.col("search_id").cast("long").alias("search_id"), F.col("distance_mi").cast("double"),
        ts_lit(as_of).alias("matched_at"), F.lit(None).cast("timestamp_ntz").alias("alerted_at"), *also,
    )


def delete_searches(searches: DataFrame, matches: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Owner-scoped delete of searches (both search_id and user_id must match),
    cascading to their matches; notifications stay.

    Returns (next_searches, next_matches, removed) with removed rows tagged by table.
    """
    k = keys.select("search_id", "user_id").distinct()
    gone = searches.join(k, ["search_id", "user_id"], "left_semi")
    gone_ids = gone.select("search_id")
    next_searches = searches.join(k, ["search_id", "user_id"], "left_anti")
    gone_matches = matches.join(gone_ids, "search_id", "left_semi")
    next_matches = matches.join(gone_ids, "search_id", "left_anti")
    removed = gone.select(F.lit("searches").alias("table_name"), F.col("search_id").cast("string").alias("row_id")) \
        .unionByName(gone_matches.select(F.lit("matches").alias("table_name"), F.col("match_id").alias("row_id")))
    return next_searches, next_matches, removed


def delete_notifications(notifications: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Owner-scoped delete; unknown or foreign keys do nothing. Returns (next, removed)."""
    k = keys.select("notification_id", "user_id").distinct()
    removed = notifications.join(k, ["notification_id", "user_id"], "left_semi")
    return notifications.join(k, ["notification_id", "user_id"], "left_anti"), removed.select("notification_id", "user_id")


def erase_users(users: DataFrame, notifications: DataFrame, searches: DataFrame, matches: DataFrame,
                signups: DataFrame, ids: DataFrame | None = None, emails: DataFrame | None = None) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Remove users found by id or email with their notifications, searches, those
    searches' matches and signup rows. Returns {table: (next, removed)}."""
    found = None
    if ids is not None:
        found = users.join(ids.select("user_id").distinct(), "user_id", "left_semi").select("user_id")
    if emails is not None:
        by_mail = users.join(emails.select("email").distinct(), "email", "left_semi").select("user_id")
        found = by_mail if found is None else found.unionByName(by_mail)
    found = found.distinct()
    gone_searches = searches.join(found, "user_id", "left_semi").select("search_id")

    def split(df: DataFrame, key: DataFrame, on: str) -> tuple[DataFrame, DataFrame]:
        return df.join(key, on, "left_anti"), df.join(key, on, "left_semi")

    return {
        "users": split(users, found, "user_id"),
        "notifications": split(notifications, found, "user_id"),
        "searches": split(searches, found, "user_id"),
        "matches": split(matches, gone_searches, "search_id"),
        "signups": split(signups, found, "user_id"),
    }


def purge_jobs(jobs: DataFrame, matches: DataFrame, source: str = rules.AGGREGATOR, prefix: str = "wake island"
               ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Delete one feed's postings whose lowered location starts with `prefix`
    (taken literally), and their matches. NULL locations stay.

    Returns (next_jobs, next_matches, removed_jobs, removed_matches).
    """
    hit = (F.col("source") == F.lit(source)) & F.lower(F.col("location_name")).startswith(F.lit(prefix))
    hit = F.coalesce(hit, F.lit(False))
    removed_jobs = jobs.filter(hit)
    gone = removed_jobs.select("job_id")
    return (jobs.filter(~hit), matches.join(gone, "job_id", "left_anti"), removed_jobs,
            matches.join(gone, "job_id", "left_semi"))


def record_first_seen(signups: DataFrame, searches: DataFrame, auth_events: DataFrame, users: DataFrame,
                      app: str = "job_alerts") -> DataFrame:
    """The next signups table: known times kept, then a backfill from each user's
    earliest search, then the first registration or login in this product."""
    known_users = users.select("user_id").distinct()
    existing = signups.join(known_users, "user_id", "left_semi").select(
        "user_id", "first_seen_at", F.lit("existing").alias("origin"))
    from_searches = searches.join(known_users, "user_id", "left_semi").groupBy("user_id").agg(
        F.min("created_at").alias("first_seen_at")).select("user_id", "first_seen_at", F.lit("searches").alias("origin"))
    events = auth_events.filter((F.col("app") == app) & F.col("kind").isin("register", "login"))
    from_events = events.join(known_users, "user_id", "left_semi").groupBy("user_id").agg(
        F.min("at").alias("first_seen_at")).select("user_id", "first_seen_at", F.lit("events").alias("origin"))
    backfill = from_searches.join(existing.select("user_id"), "user_id", "left_anti")
    have = existing.select("user_id").unionByName(backfill.select("user_id"))
    later = from_events.join(have, "user_id", "left_anti")
    return existing.unionByName(backfill).unionByName(later)


def removal_counts(parts: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """One row per table: rows removed and rows left, each in one aggregate pass."""
    out = None
    for name, (left, removed) in parts.items():
        tagged = removed.select(F.lit(True).alias("_gone")).unionByName(left.select(F.lit(False).alias("_gone")))
        row = tagged.agg(F.count_if(F.col("_gone")).alias("removed"), F.count_if(~F.col("_gone")).alias("remaining"))
        row = row.select(F.lit(name).alias("table_name"), "removed", "remaining")
        out = row if out is None else out.unionByName(row)
    return out


# Reference SQL for checking maintenance jobs in another engine over the same tables.
BUILD_ALERTS_SQL = """
SELECT m.match_id AS source_ref_id, s.user_id, m.search_id AS watchlist_id, 'pv_job' AS source_type,
       COALESCE(NULLIF(j.title, ''), 'New job')
       || CASE WHEN COALESCE(j.company, '') <> '' THEN ' @ ' || j.company ELSE '' END
       || CASE WHEN COALESCE(j.location_name, '') <> '' THEN ' — ' || j.location_name ELSE '' END
       || CASE WHEN m.distance_mi IS NOT NULL THEN ' (' || printf('%.1f', m.distance_mi) || ' mi)' ELSE '' END
       || ' matches your search: ' || COALESCE(s.name, '') AS message
FROM matches m JOIN jobs j ON j.job_id = m.job_id JOIN searches s ON s.search_id = m.search_id
WHERE m.alerted_at IS NULL
"""

DAILY_DIGESTS_SQL = """
SELECT s.search_id, CAST(n.created_at AS DATE) AS day, s.user_id, s.name, count(*) AS alerts,
       list(n.message ORDER BY n.created_at DESC, n.notification_id) AS messages
FROM notifications n JOIN searches s ON s.search_id = n.watchlist_id AND s.user_id = n.user_id
WHERE n.source_type = 'pv_job' AND n.created_at IS NOT NULL AND s.alert_level = 'digest'
GROUP BY ALL
"""

DELETE_NOTIFICATIONS_SQL = """
SELECT notification_id, user_id FROM notifications WHERE notification_id % 10 = 0
"""

DELETE_SEARCHES_SQL = """
SELECT 'searches' AS table_name, CAST(search_id AS VARCHAR) AS row_id FROM searches WHERE search_id % 7 = 3
UNION ALL
SELECT 'matches', match_id FROM matches WHERE search_id IN (SELECT search_id FROM searches WHERE search_id % 7 = 3)
"""

PURGE_JOBS_SQL = """
WITH gone AS (SELECT job_id FROM jobs WHERE source = 'adzuna' AND starts_with(lower(location_name), 'remote'))
SELECT 'jobs' AS table_name, (SELECT count(*) FROM gone) AS removed,
       (SELECT count(*) FROM jobs) - (SELECT count(*) FROM gone) AS remaining
UNION ALL
SELECT 'matches', (SELECT count(*) FROM matches WHERE job_id IN (SELECT job_id FROM gone)),
       (SELECT count(*) FROM matches WHERE job_id NOT IN (SELECT job_id FROM gone))
"""

ERASE_USERS_SQL = """
WITH ids AS (SELECT user_id FROM users WHERE user_id % 97 = 0
             OR email = (SELECT email FROM users ORDER BY user_id LIMIT 1)),
     gone_s AS (SELECT search_id FROM searches WHERE user_id IN (SELECT user_id FROM ids))
SELECT 'users' AS table_name, count(*) FILTER (WHERE user_id IN (SELECT user_id FROM ids)) AS removed,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM ids)) AS remaining FROM users
UNION ALL
SELECT 'notifications', count(*) FILTER (WHERE user_id IN (SELECT user_id FROM ids)),
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM ids)) FROM notifications
UNION ALL
SELECT 'searches', count(*) FILTER (WHERE user_id IN (SELECT user_id FROM ids)),
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM ids)) FROM searches
UNION ALL
SELECT 'matches', count(*) FILTER (WHERE search_id IN (SELECT search_id FROM gone_s)),
       count(*) FILTER (WHERE search_id NOT IN (SELECT search_id FROM gone_s)) FROM matches
UNION ALL
SELECT 'signups', count(*) FILTER (WHERE user_id IN (SELECT user_id FROM ids)),
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM ids)) FROM signups
"""

RECORD_FIRST_SEEN_SQL = """
WITH known AS (SELECT DISTINCT user_id FROM users),
     existing AS (SELECT user_id, first_seen_at, 'existing' AS origin FROM signups
                  WHERE user_id IN (SELECT user_id FROM known)),
     backfill AS (SELECT user_id, min(created_at) AS first_seen_at, 'searches' AS origin FROM searches
                  WHERE user_id IN (SELECT user_id FROM known)
                    AND user_id NOT IN (SELECT user_id FROM existing) GROUP BY user_id),
     ev AS (SELECT user_id, min("at") AS first_seen_at, 'events' AS origin FROM auth_events
            WHERE app = 'job_alerts' AND kind IN ('register', 'login')
              AND user_id IN (SELECT user_id FROM known)
              AND user_id NOT IN (SELECT user_id FROM existing)
              AND user_id NOT IN (SELECT user_id FROM backfill) GROUP BY user_id)
SELECT * FROM existing UNION ALL SELECT * FROM backfill UNION ALL SELECT * FROM ev
"""
