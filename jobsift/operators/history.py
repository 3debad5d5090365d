"""Versions of postings over time.

The postings table holds what a posting says now. Here every announcement counts: of each
posting, unbroken runs of announcements with equal values become versions with the time
from which and until which they held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..session import checkpointed
from ..sources import feeds
from . import normalize

# The columns whose change makes a new version.
VERSIONED = ["title", "company", "sector", "level", "location_name", "lat", "lng", "state", "is_remote", "salary_min", "salary_max",
             "description", "url", "posted_at"]


def posting_history(items: DataFrame, order: str = "seq") -> DataFrame:
    """One row for each version of each posting (job_id), numbered from 1 by time.

    `items` are accepted feed items with the `fetched_at` of their response. They count in the order of `fetched_at`,
    whatever the order in which responses landed; of several at the same time the one with the largest `order` counts, so
    landing a response again changes nothing. NULL equals NULL, text is compared exactly, and a return to earlier values
    is a new version. `valid_to` is the start of the next version, NULL for the latest.

    After the first aggregate, which Spark combines before the shuffle, a posting has one row for each time it was fetched,
    so a posting repeated within a pull never gathers in one task.
    """
    seen = items.groupBy("job_id", "fetched_at").agg(F.max_by(F.struct(*VERSIONED), F.col(order)).alias("says"))
    by_time = Window.partitionBy("job_id").orderBy("fetched_at")
    first = seen.select("*", F.lag("says").over(by_time).alias("said"), F.lag("fetched_at").over(by_time).alias("seen_before"),
                        F.max("fetched_at").over(Window.partitionBy("job_id")).alias("latest")).where("NOT says <=> said")
    return first.select(
        "job_id", F.row_number().over(by_time).alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(by_time).alias("valid_to"),
        F.coalesce(F.lead("seen_before").over(by_time), "latest").alias("last_seen"), "says.*")


def closed_postings(feed_responses: DataFrame) -> DataFrame:
    """Board postings that a later listing of their board no longer holds, with the time of that listing as `closed_at`.

    A board always lists all its openings. Only usable responses are listings, an empty one included, so a failed request
    closes nothing; those of one slug at the same time count as one. A posting that is back in the latest listing is open.
    """
    listings = feeds.board_responses(feed_responses).where("scope IS NOT NULL")
    items = listings.select("source", F.col("scope").alias("slug"), "fetched_at", "company", F.explode_outer("_items").alias("item_v"))
    # Listings without items keep a row with no posting. Written once, as the times and the postings are both read from it.
    seen = checkpointed(normalize.board_fields(items).select("slug", "fetched_at", "external_id").distinct())
    times = seen.select("slug", "fetched_at").distinct().select(
        "slug", F.col("fetched_at").alias("last_listed"), F.lead("fetched_at").over(Window.partitionBy("slug").orderBy("fetched_at")).alias("closed_at"))
    held = seen.where("external_id IS NOT NULL").groupBy("slug", "external_id").agg(
        F.min("fetched_at").alias("first_listed"), F.max("fetched_at").alias("last_listed"))
    return held.join(times.where("closed_at IS NOT NULL"), ["slug", "last_listed"]).select(
        "slug", F.concat(F.lit(rules.BOARD + ":"), "external_id").alias("job_id"), "first_listed", "last_listed", "closed_at")
