"""Posting versions against a walk through the announcements, and digests remade for one day."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from itertools import groupby

from helpers import rows_of

from jobsift.operators.history import VERSIONED, posting_history
from jobsift.plans import feed_jobs, table_jobs

ITEM = "job_id string, fetched_at timestamp_ntz, seq long, title string, salary_min double, posted_at timestamp_ntz"


def walked(rows):
    """Versions of (job_id, fetched_at, seq, values) rows by going through each posting's announcements in order."""
    found = []
    for job, items in groupby(sorted(rows, key=lambda r: r[:3]), key=lambda r: r[0]):
        latest = {r[1]: r[3] for r in items}  # the last of several at one time
        runs = [(says, [at for at, _ in run]) for says, run in groupby(latest.items(), key=lambda r: r[1])]
        for n, (says, times) in enumerate(runs, 1):
            found.append((job, n, times[0], runs[n][1][0] if n < len(runs) else None, times[-1], *says))
    return sorted(found, key=repr)


def test_versions_equal_a_walk_whatever_the_order_of_landing(spark):
    rng, start = random.Random(4), dt.datetime(2025, 6, 1)
    rows = [(f"s:{rng.randrange(12)}", start + dt.timedelta(hours=rng.randrange(40)), seq, rng.choice(["a", "A", "", None]), rng.choice([1.0, None]),
             rng.choice([None, start])) for seq in range(900)]
    rows += rows[:200]  # responses landed twice
    rng.shuffle(rows)
    items = spark.createDataFrame(rows, ITEM).repartition(5)
    whole = items.select("*", *(items.title.substr(1, 0).alias(c) for c in VERSIONED if c not in items.columns))
    got = posting_history(whole)
    want = walked([(job, at, seq, tuple(values)) for job, at, seq, *values in rows])
    assert rows_of(got, ["job_id", "version", "valid_from", "valid_to", "last_seen", "title", "salary_min", "posted_at"]) == want
    assert posting_history(whole.limit(0)).count() == 0


def test_history_of_landed_feeds(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = f"{data_root}/{folder}"
        postings = feed_jobs.normalize_feed_pages_job(spark, tables)
        got = feed_jobs.posting_history_job(spark, tables)
        assert got.where("valid_to IS NULL").count() == got.select("job_id").distinct().count() == postings.select("job_id").distinct().count()
        later = got.selectExpr("job_id", "version - 1 AS version", "valid_from AS next_from")
        assert got.join(later, ["job_id", "version"], "left").where("NOT valid_to <=> next_from OR last_seen >= valid_to OR last_seen < valid_from").count() == 0


def test_one_day_of_digests_is_remade_alone(spark, data_root, tmp_path):
    tables, store = f"{data_root}/sf0.01", tempfile.mkdtemp(prefix="digests-")
    whole = rows_of(table_jobs.daily_digest_job(spark, tables, store=store, run_id="live"))
    day = whole[len(whole) // 2][1]
    spark.read.parquet(f"{tables}/searches.parquet").write.parquet(str(tmp_path / "searches.parquet"))
    changed = spark.read.parquet(f"{tables}/notifications.parquet").selectExpr("* EXCEPT (message)", "'new' AS message")
    changed.write.parquet(str(tmp_path / "notifications.parquet"))
    again = rows_of(table_jobs.daily_digest_job(spark, str(tmp_path), str(day), store, "live"))
    assert [r for r in again if r[1] != day] == [r for r in whole if r[1] != day]
    assert [(*r[:5], ("new",) * r[4]) for r in whole if r[1] == day] == [r for r in again if r[1] == day]
    assert rows_of(table_jobs.daily_digest_job(spark, tables, str(day), store, "live")) == whole
