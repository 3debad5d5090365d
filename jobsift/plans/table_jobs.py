"""Runnable maintenance, search, employer and cycle jobs.

Each function takes `(spark, tables_dir)`, reads the stored tables from that
folder, writes the next version of every table it changes under the session's
snapshot folder (see `store`), and returns a DataFrame describing what it did.
Keys and parameters a deployment passes in (which users to erase, which
searches to delete, as_of) are keyword arguments; the defaults pick keys from
the tables themselves so a job can be exercised on any copy of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..operators import employers as emp
from ..operators import maintenance, normalize, renewal, reports, searches as search_ops
from ..sources import geocoder
from ..sources.tables import load_table, read_table, table_path
from . import cycle
from .store import Snapshots, retire_versions

DEFAULT_AS_OF = "2025-07-01 00:00:00"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geocoder.build_gazetteer(_t(spark, tables_dir, "geocode_responses"))


def _batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted postings of all landed responses, with their arrival order."""
    fields = normalize.feed_fields(_t(spark, tables_dir, "feed_responses"), _gazetteer(spark, tables_dir))
    return normalize.accepted(fields).drop("item_v").withColumn("_arrival", normalize.arrival_key())


# --- postings, matches, alerts -------------------------------------------------------------


def upsert_jobs_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Merge all landed postings into jobs: writes the changed and new rows and returns the next jobs table with is_new."""
    jobs = _t(spark, tables_dir, "jobs")
    changed = Snapshots(spark, store).write(maintenance.upserted_jobs(jobs, _batch(spark, tables_dir), as_of, order="_arrival"),
                                            cycle.CHANGES["jobs"])
    return maintenance.replaced(jobs.withColumn("is_new", F.lit(False)), changed, maintenance.KEY).drop("raw_payload")


def _new_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What matching reads of the landed batch's new postings."""
    # Only the columns matching reads travel through the shuffle that picks the last repeat.
    batch = _batch(spark, tables_dir).select(
        "source", "external_id", "company", "sector", "level", "lat", "lng", "state", "is_remote", "_arrival")
    fresh = cycle.new_postings(batch, _t(spark, tables_dir, "jobs"), order="_arrival")
    return fresh.withColumn("job_id", F.concat(F.col("source"), F.lit(":"), F.col("external_id")))


def match_jobs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every new posting of the landed batch against every alerting search."""
    return cycle.match_new_postings(_new_postings(spark, tables_dir), _t(spark, tables_dir, "searches"))


def append_matches_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Add the pairs found for the landed batch to matches: writes the new pairs and returns the next matches table."""
    matches, snaps = _t(spark, tables_dir, "matches"), Snapshots(spark, store)
    postings = snaps.write(_new_postings(spark, tables_dir), "new_postings")
    found = cycle.match_new_postings(postings, _t(spark, tables_dir, "searches").dropDuplicates(["search_id"]))
    new = snaps.write(maintenance.new_pairs(matches, found, as_of, postings), cycle.CHANGES["matches"])
    return matches.unionByName(new)


def build_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for every pending match, every stored posting counting as new."""
    jobs = _t(spark, tables_dir, "jobs")
    return maintenance.build_alerts(_t(spark, tables_dir, "matches"), jobs, _t(spark, tables_dir, "searches"),
                                    jobs.select("job_id"))


def record_alerts_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Store the pending alerts as notifications and stamp their matches."""
    matches, snaps = _t(spark, tables_dir, "matches"), Snapshots(spark, store)
    notes = snaps.write(maintenance.alert_notifications(_t(spark, tables_dir, "notifications"), build_alerts_job(spark, tables_dir), as_of),
                        cycle.CHANGES["notifications"])
    alerted = matches.join(notes.select(F.col("source_ref_id").alias("match_id")), "match_id", "left_semi")
    snaps.write(maintenance.stamp_alerted(alerted, notes, as_of), cycle.CHANGES["matches"])
    return snaps.write(maintenance.recorded_alerts(notes), "recorded_alerts")


def daily_digest_job(spark: SparkSession, tables_dir: str, day: str | None = None, store: str | None = None,
                     run_id: str | None = None) -> DataFrame:
    """Gather the alerts of searches set to 'digest' into one digest per search and day.

    The digests table has a folder for each day. With `day`, only that day is made anew, in the run given by `run_id`;
    other days stay as they are. Returns the whole table.
    """
    notes = _t(spark, tables_dir, "notifications")
    if day:
        notes = notes.where(F.to_date("created_at") == F.lit(day).cast("date"))
    return Snapshots(spark, store, run_id).replace_parts(maintenance.daily_digests(notes, _t(spark, tables_dir, "searches")), "digests", ["day"])


def ingest_cycle_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """One ingest cycle over all landed responses; returns per-feed counts."""
    tables = cycle.CycleTables(
        _t(spark, tables_dir, "jobs"), _t(spark, tables_dir, "searches"), _t(spark, tables_dir, "matches"),
        _t(spark, tables_dir, "notifications"))
    result = cycle.run_cycle(_t(spark, tables_dir, "feed_responses"), tables, as_of, Snapshots(spark, store),
                             _gazetteer(spark, tables_dir))
    return result.metrics


def refresh_reports_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, store: str | None = None,
                        counts: DataFrame | None = None) -> DataFrame:
    """One ingest cycle with every diagnostic and headline figure before and after it; stores the counts that the next one goes on from."""
    tables = cycle.CycleTables(*(_t(spark, tables_dir, name) for name in ("jobs", "searches", "matches", "notifications")))
    report, _, _ = cycle.refresh_reports(_t(spark, tables_dir, "feed_responses"), tables, _t(spark, tables_dir, "users"), as_of,
                                         Snapshots(spark, store), _gazetteer(spark, tables_dir), counts)
    return report


def renormalize_jobs_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Write the next jobs table with every posting mapped anew from its kept source item."""
    renewed = renewal.renormalize_jobs(_t(spark, tables_dir, "jobs"), _gazetteer(spark, tables_dir))
    return Snapshots(spark, store).write(renewed, "jobs").drop("raw_payload")


def refresh_matches_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Write the next matches table, in line with current postings and searches; returns what became of each match."""
    snaps = Snapshots(spark, store)
    changes = snaps.write(renewal.refresh_matches(_t(spark, tables_dir, "matches"), _t(spark, tables_dir, "jobs"), _t(spark, tables_dir, "searches"), as_of),
                          "match_changes", partition_by=["change"])
    snaps.write(changes.where("change <> 'removed'").drop("change"), "matches")
    return changes


def seed_search_locations_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                              store: str | None = None) -> DataFrame:
    """Load aggregator postings for the places of new valid address searches."""
    seeded, _ = cycle.seed_locations(_t(spark, tables_dir, "search_requests"), _t(spark, tables_dir, "feed_responses"),
                                     _t(spark, tables_dir, "jobs"), as_of, Snapshots(spark, store))
    return seeded


# --- searches ----------------------------------------------------------------------------------


def validate_searches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_ops.validation_report(search_ops.validate_searches(_t(spark, tables_dir, "search_requests")))


def create_searches_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Store valid requests as new searches and load the postings landed for their places; one outcome row per request."""
    outcomes, _, created = search_ops.create_searches(
        _t(spark, tables_dir, "search_requests"), _t(spark, tables_dir, "searches"))
    snaps = Snapshots(spark, store)
    snaps.write(created, "new_searches")
    cycle.seed_locations(_t(spark, tables_dir, "search_requests"), _t(spark, tables_dir, "feed_responses"),
                         _t(spark, tables_dir, "jobs"), as_of, snaps)
    return snaps.write(outcomes, "search_request_outcomes")


def apply_search_patches_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Apply all patches; returns the written next searches table."""
    next_searches, refused = search_ops.apply_search_patches(
        _t(spark, tables_dir, "searches"), _t(spark, tables_dir, "search_patches"))
    snaps = Snapshots(spark, store)
    snaps.write(refused, "refused_patches")
    return snaps.write(next_searches, "searches")


def migrate_legacy_searches_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    out = Snapshots(spark, store).write(search_ops.migrate_legacy_searches(_t(spark, tables_dir, "searches")), "searches")
    return out.select("search_id", "radius_value", "where_mode")


def watched_companies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_ops.watched_companies(_t(spark, tables_dir, "searches"))


def target_locations_job(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return search_ops.target_locations(_t(spark, tables_dir, "searches"), n)


def slug_candidates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_ops.slug_candidates(search_ops.watched_companies(_t(spark, tables_dir, "searches")))


def plan_fetch_targets_job(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return search_ops.plan_fetch_targets(_t(spark, tables_dir, "searches"), n)


def load_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read searches as stored before where_mode and state_code existed, into the current schema."""
    old = spark.read.parquet(table_path(tables_dir, "searches")).drop("where_mode", "state_code")
    return load_table(old, "searches").select("search_id", "where_mode", "state_code", "radius_value")


# --- deletions ------------------------------------------------------------------------------------


def delete_searches_job(spark: SparkSession, tables_dir: str, keys: DataFrame | None = None,
                        store: str | None = None) -> DataFrame:
    """Owner-scoped deletion of searches, cascading to matches. Default keys: searches
    with search_id % 7 = 3 with their owner, and % 7 = 5 with a wrong owner."""
    searches = _t(spark, tables_dir, "searches")
    if keys is None:
        keys = searches.filter(F.col("search_id") % 7 == 3).select("search_id", "user_id").unionByName(
            searches.filter(F.col("search_id") % 7 == 5).select("search_id", (F.col("user_id") + 1).alias("user_id")))
    next_s, next_m, removed = maintenance.delete_searches(searches, _t(spark, tables_dir, "matches"), keys)
    snaps = Snapshots(spark, store)
    snaps.write(next_s, "searches")
    snaps.write(next_m, "matches")
    return snaps.write(removed, "removed_rows")


def delete_notifications_job(spark: SparkSession, tables_dir: str, keys: DataFrame | None = None,
                             store: str | None = None) -> DataFrame:
    """Owner-scoped deletion of alerts. Default keys: ids divisible by 10 with their
    owner, and ids ending in 5 with a wrong owner."""
    notes = _t(spark, tables_dir, "notifications")
    if keys is None:
        keys = notes.filter(F.col("notification_id") % 10 == 0).select("notification_id", "user_id").unionByName(
            notes.filter(F.col("notification_id") % 10 == 5).select(
                "notification_id", (F.col("user_id") + 1).alias("user_id")))
    next_n, removed = maintenance.delete_notifications(notes, keys)
    snaps = Snapshots(spark, store)
    snaps.write(next_n, "notifications")
    return snaps.write(removed, "removed_notifications")


# Written tables with rows of users, and those that know them by their searches only.
USER_TABLES = ["users", "notifications", "new_notifications", "recorded_alerts", "searches", "new_searches", "search_request_outcomes", "signups",
               "digests", "removed_notifications", "refused_patches"]
SEARCH_TABLES = ["matches", "new_matches", "matches_changes", "match_changes"]


def erase_users_job(spark: SparkSession, tables_dir: str, ids: DataFrame | None = None,
                    emails: DataFrame | None = None, store: str | None = None) -> DataFrame:
    """Erase users by id or email with everything they own, and retire the versions in the store that still hold
    them. Default keys: user ids divisible by 97 and the email of the user with the smallest id."""
    users = _t(spark, tables_dir, "users")
    if ids is None and emails is None:
        ids = users.filter(F.col("user_id") % 97 == 0).select("user_id")
        emails = users.orderBy("user_id").limit(1).select("email")
    parts = maintenance.erase_users(users, _t(spark, tables_dir, "notifications"), _t(spark, tables_dir, "searches"),
                                    _t(spark, tables_dir, "matches"), _t(spark, tables_dir, "signups"), ids, emails)
    snaps = Snapshots(spark, store)
    written = {name: (snaps.write(left, name), removed) for name, (left, removed) in parts.items()}
    retire_versions(spark, parts["users"][1].select("user_id"), USER_TABLES, snaps.run_id, store)
    retire_versions(spark, parts["searches"][1].select("search_id"), SEARCH_TABLES, snaps.run_id, store)
    return maintenance.removal_counts(written)


def purge_jobs_job(spark: SparkSession, tables_dir: str, source: str = rules.AGGREGATOR, prefix: str = "remote",
                   store: str | None = None) -> DataFrame:
    """Delete one feed's postings whose location starts with a prefix, with their matches."""
    next_j, next_m, gone_j, gone_m = maintenance.purge_jobs(
        _t(spark, tables_dir, "jobs"), _t(spark, tables_dir, "matches"), source, prefix)
    snaps = Snapshots(spark, store)
    next_j = snaps.write(next_j, "jobs", partition_by=["source"])
    next_m = snaps.write(next_m, "matches")
    return maintenance.removal_counts({"jobs": (next_j, gone_j), "matches": (next_m, gone_m)})


def record_first_seen_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    out = maintenance.record_first_seen(
        _t(spark, tables_dir, "signups"), _t(spark, tables_dir, "searches"), _t(spark, tables_dir, "auth_events"),
        _t(spark, tables_dir, "users"))
    return Snapshots(spark, store).write(out, "signups")


def user_retention_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether users come back, per month of first use."""
    first_seen = maintenance.record_first_seen(*(_t(spark, tables_dir, name) for name in ("signups", "searches", "auth_events", "users")))
    return reports.user_retention(first_seen, _t(spark, tables_dir, "auth_events"), as_of)


# --- employers -------------------------------------------------------------------------------


def employer_directory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return emp.employer_directory(_t(spark, tables_dir, "employers"))


def resolve_employers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = _t(spark, tables_dir, "jobs").select(F.col("company").alias("name")).filter(F.col("name").isNotNull())
    return emp.resolve_employers(names, emp.merge_directory(_t(spark, tables_dir, "employers")))


def employer_demand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many searches watch each directory employer and how many postings it has: which boards to fetch first."""
    return emp.employer_demand(_t(spark, tables_dir, "employers"), _t(spark, tables_dir, "searches"), _t(spark, tables_dir, "jobs"))


def careers_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = _t(spark, tables_dir, "jobs").select(F.col("company").alias("name")).filter(F.col("name").isNotNull())
    return emp.careers_links(names, emp.merge_directory(_t(spark, tables_dir, "employers")))



def refused_patches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each search patch that changed nothing, with the reason: unknown search or
    owner, a bad level, radius, mode, state or alert level, or a column assigned twice."""
    _, refused = search_ops.apply_search_patches(_t(spark, tables_dir, "searches"), _t(spark, tables_dir, "search_patches"))
    return refused
