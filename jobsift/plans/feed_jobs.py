"""Runnable feed jobs: landed responses -> items -> postings, and the geocoder tables.

Each function takes `(spark, tables_dir)` and returns a DataFrame. The per-rule
jobs (sectors, levels, states, dates, pay, coordinates, descriptions) apply one
classifier to what the feeds actually delivered, so a rule change can be
reviewed against real inputs before it ships.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import classify, location, rules, text
from ..functions.columns import py_strip, vtext
from ..operators import history, joins, normalize
from ..sources import feeds, geocoder
from ..sources.tables import read_table
from .store import Snapshots
from ..session import checkpointed


def _responses(spark: SparkSession, tables_dir: str, source: str | None = None) -> DataFrame:
    """The landed responses; with `source`, the scan reads that feed's bodies only."""
    landed = read_table(spark, tables_dir, "feed_responses")
    return landed if source is None else landed.where(F.col("source") == source)


def gazetteer_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geocoder.build_gazetteer(read_table(spark, tables_dir, "geocode_responses"))


def _fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.feed_fields(_responses(spark, tables_dir), gazetteer_of(spark, tables_dir))


ITEM_KEY = ["source", "pull_id", "scope_rank", "page", "pos"]


# --- scans -----------------------------------------------------------------------------


def scan_federal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item of the federal pages each pull read."""
    return feeds.scan_federal(_responses(spark, tables_dir, rules.FEDERAL))


def scan_aggregator_job(spark: SparkSession, tables_dir: str, stop_on: str = "normalized") -> DataFrame:
    """One row per item of the aggregator pages each (pull, place) read."""
    return feeds.scan_aggregator(_responses(spark, tables_dir, rules.AGGREGATOR), stop_on)


def scan_boards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per posting of each watched company's usable board response."""
    return feeds.scan_boards(_responses(spark, tables_dir, rules.BOARD))


def resolve_boards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first slug per board request whose response is a board object."""
    return feeds.resolve_boards(_responses(spark, tables_dir, rules.BOARD))


def unreadable_responses_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Write the quarantine of landed responses that can't be read, each with its reason."""
    found = feeds.unreadable_responses(_responses(spark, tables_dir))
    return Snapshots(spark, store).write(found, "unreadable_responses")


# --- normalizers -------------------------------------------------------------------------

_COMMON = ["source", "external_id", "title", "company", "sector", "level", "location_name", "lat", "lng", "state",
           "is_remote"]


def normalize_federal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Federal items in the common posting schema."""
    f = normalize.accepted(normalize.federal_fields(feeds.federal_items(_responses(spark, tables_dir, rules.FEDERAL))))
    return f.select("pull_id", "page", "pos", *_COMMON, "salary_min", "salary_max", "salary_currency", "description",
                    "url", "posted_at")


def normalize_aggregator_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregator items in the common posting schema."""
    f = normalize.accepted(normalize.aggregator_fields(feeds.aggregator_items(_responses(spark, tables_dir, rules.AGGREGATOR))))
    return f.select("pull_id", "scope_rank", "page", "pos", *_COMMON, "salary_min", "salary_max", "description",
                    "url", "posted_at")


def normalize_boards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board postings in the common posting schema, with gazetteer coordinates."""
    f = normalize.accepted(normalize.board_fields(feeds.board_items(_responses(spark, tables_dir, rules.BOARD)),
                                                  gazetteer_of(spark, tables_dir)))
    return f.select("pull_id", "company_queried", "pos", *_COMMON, "description", "url", "posted_at")


def rejected_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that cannot become postings, each with its reason."""
    return normalize.rejected_items(_fields(spark, tables_dir))


def union_feeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag union of the accepted postings of all feeds, in arrival order."""
    accepted = normalize.accepted(_fields(spark, tables_dir)).drop("item_v").transform(checkpointed)
    return normalize.with_arrival_order(accepted).select(
        "seq", "source", "external_id", "pull_id", "title", "company", "sector", "level", "state", "is_remote",
        "posted_at")


def normalize_feed_pages_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """All landed responses as one table of postings in arrival order.

    What can't become a posting is stored beside it with a reason: items in `rejected_items`, bodies in
    `unreadable_responses`. Every item is normalized once, into the table `items`.
    """
    snapshots, responses = Snapshots(spark, store), _responses(spark, tables_dir)
    items = snapshots.write(normalize.for_storage(normalize.feed_fields(responses, gazetteer_of(spark, tables_dir))), "items")
    snapshots.write(normalize.rejected_items(items), "rejected_items")
    snapshots.write(feeds.unreadable_responses(responses), "unreadable_responses")
    return normalize.with_arrival_order(normalize.accepted(items)).select("seq", "job_id", *normalize.POSTING_COLUMNS)


def posting_history_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Write every version of each announced posting, which the postings table overwrites."""
    items = normalize.accepted(_fields(spark, tables_dir)).withColumn("arrival", normalize.arrival_key())
    kept = items.select("job_id", "fetched_at", "arrival", *history.VERSIONED)
    return Snapshots(spark, store).write(history.posting_history(kept, order="arrival"), "posting_history")


def closed_postings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board postings that have closed, though searches still show them."""
    return history.closed_postings(_responses(spark, tables_dir, rules.BOARD))


def pull_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where reading each landed pull stopped, why, and how many landed pages were left unread."""
    return feeds.pull_report(_responses(spark, tables_dir))


# --- per-rule jobs -----------------------------------------------------------------------


def sector_by_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = feeds.federal_items(_responses(spark, tables_dir, rules.FEDERAL))
    codes = items.select(vtext("item_v", "$.MatchedObjectDescriptor.JobCategory[0].Code").alias("code")).distinct()
    return codes.select("code", classify.sector_by_series("code").alias("sector"))


def sector_by_tag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = feeds.aggregator_items(_responses(spark, tables_dir, rules.AGGREGATOR))
    tags = items.select(vtext("item_v", "$.category.tag").alias("tag")).distinct()
    return tags.select("tag", classify.sector_by_tag("tag").alias("sector"))


def sector_by_department_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = feeds.board_items(_responses(spark, tables_dir, rules.BOARD))
    depts = items.select(vtext("item_v", "$.departments[0].name").alias("department")).distinct()
    return depts.select("department", classify.sector_by_department("department").alias("sector"))


def level_by_grade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = feeds.federal_items(_responses(spark, tables_dir, rules.FEDERAL))
    titles = items.select(vtext("item_v", "$.MatchedObjectDescriptor.PositionTitle").alias("title")).distinct()
    return titles.select("title", classify.level_by_grade("title").alias("level"))


def level_by_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    responses = _responses(spark, tables_dir)
    items = feeds.aggregator_items(responses).unionByName(feeds.board_items(responses))
    titles = items.select(py_strip(vtext("item_v", "$.title")).alias("title")).distinct()
    return titles.select("title", classify.level_by_keywords("title").alias("level"))


def resolve_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    responses = _responses(spark, tables_dir)
    fed = normalize.accepted(normalize.federal_fields(feeds.federal_items(responses)))
    agg = normalize.accepted(normalize.aggregator_fields(feeds.aggregator_items(responses)))
    pairs = fed.select("location_name", F.col("state_hint").alias("hint")).unionByName(
        agg.select("location_name", F.col("state_hint").alias("hint"))).distinct()
    return pairs.select("location_name", "hint", location.resolve_state("location_name", "hint").alias("state"))


def _item_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.feed_fields(_responses(spark, tables_dir))


def flag_remote_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _item_fields(spark, tables_dir).select(*ITEM_KEY, "is_remote")


def annualize_salary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _item_fields(spark, tables_dir).filter(F.col("source").isin(rules.FEDERAL, rules.AGGREGATOR))
    return f.select(*ITEM_KEY, "salary_min", "salary_max")


def clean_descriptions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _item_fields(spark, tables_dir).select(*ITEM_KEY, "description")


def clean_coordinates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _item_fields(spark, tables_dir).filter(F.col("source").isin(rules.FEDERAL, rules.AGGREGATOR))
    return f.select(*ITEM_KEY, "lat", "lng", location.has_geometry("lat", "lng").alias("has_geometry"))


def parse_posted_at_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    values = _item_fields(spark, tables_dir).select(F.col("date_text").alias("value")).distinct()
    return values.select("value", text.parse_posted_at("value").alias("posted_at"),
                         text.posted_at_valid("value").alias("valid"))


# --- geocoder ------------------------------------------------------------------------------


def geocode_candidates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geocoder.geocode_candidates(read_table(spark, tables_dir, "geocode_responses"))


def build_gazetteer_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Write the gazetteer table."""
    return Snapshots(spark, store).write(gazetteer_of(spark, tables_dir), "gazetteer")


def attach_coordinates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board postings' coordinates from the gazetteer, and which places were never looked up."""
    jobs = read_table(spark, tables_dir, "jobs").filter(F.col("source") == rules.BOARD)
    g = gazetteer_of(spark, tables_dir).select(
        F.col("place_key").alias("_g_key"), F.col("lat").alias("g_lat"), F.col("lng").alias("g_lng"),
        F.lit(True).alias("known"))
    needs = (py_strip(F.col("location_name")) != "") & (F.col("is_remote") == F.lit(False))
    keyed = jobs.select("job_id", F.when(needs, normalize.place_key(F.col("location_name"))).alias("place_key"))
    out = joins.left_join_spread_nulls(keyed, g, "place_key", "_g_key")
    lookup = (
        F.when(F.col("place_key").isNull(), F.lit("skipped"))
        .when(F.col("known").isNull(), F.lit("unknown"))
        .when(F.col("g_lat").isNotNull() & F.col("g_lng").isNotNull(), F.lit("hit"))
        .otherwise(F.lit("miss"))
    )
    hit = lookup == "hit"
    return out.select("job_id", "place_key", lookup.alias("lookup"), F.when(hit, F.col("g_lat")).alias("lat"),
                      F.when(hit, F.col("g_lng")).alias("lng"))


def places_to_geocode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board places postings need that the gazetteer has never looked up."""
    items = normalize.accepted(normalize.board_fields(feeds.board_items(_responses(spark, tables_dir, rules.BOARD))))
    wanted = items.filter(F.col("place_key").isNotNull())
    known = gazetteer_of(spark, tables_dir).select("place_key")
    return wanted.join(known, "place_key", "left_anti").groupBy("place_key").agg(F.count(F.lit(1)).alias("postings"))



def geocode_retries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places whose latest stored geocoder lookup failed, to look up again."""
    return geocoder.failed_lookups(read_table(spark, tables_dir, "geocode_responses"))
