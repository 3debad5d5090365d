"""Landed feed responses -> one row per item.

`feed_responses` holds one landed HTTP response per requested page (see
`tables.FEED_RESPONSES`). A pull is one nationwide or per-place sequence of
pages, or the slug attempts for one watched company. Each body is parsed once
into a VARIANT, or item by item if it is too large for one; items stay VARIANT values (`item_v`) so that later field access
needs no re-parse, and scans also return the item as JSON text.

The responses are hash-partitioned once by `(source, pull_id)`. Dropping
re-landed copies, the per-pull paging windows and the board resolution all
group by a superset of those keys, so Spark reuses that one shuffle. A pull is
at most a handful of pages, so no partition key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.columns import is_object_sql, large_json_sql, sql, truthy_sql, vfield_sql, whole_json_sql
from ..session import accept_repeated_keys

ITEM_COLUMNS = ["source", "pull_id", "scope", "scope_rank", "page", "pos", "fetched_at", "company", "item_v"]


def landed(feed_responses: DataFrame) -> DataFrame:
    """Responses with re-landed copies dropped, partitioned by (source, pull_id).

    Each page is tagged with the shuffle partition it landed in. The tag is not
    deterministic, so Spark keeps the per-feed `source` filters above it instead
    of pushing them into the scan; the feeds' identical scan-and-shuffle subtrees
    are then reused (the executed plan shows one scan and reused exchanges) instead of
    the landed table being read once per feed.
    """
    accept_repeated_keys(feed_responses.sparkSession)
    # Identical copies share (source, pull_id), so they land in the same partition and
    # get the same tag; dropping duplicates with the tag included is unchanged, and
    # each feed's filter then sits below its own dedupe, above the shared shuffle.
    tagged = feed_responses.repartition("source", "pull_id").withColumn("_landing_part", F.spark_partition_id())
    deduped = tagged.dropDuplicates()
    # The tag is read (by a condition that always holds) so that it is not pruned away.
    return deduped.filter(F.col("_landing_part") >= 0).drop("_landing_part")


_LISTS = "struct<SearchResult:struct<SearchResultItems:array<variant>>,results:array<variant>,jobs:array<variant>>"


def _parsed(pages: DataFrame) -> DataFrame:
    """Add `_page`, the body as a VARIANT, and `_large`, the lists of items of a body that doesn't fit one. Both are NULL for a
    body that is not exactly one JSON value."""
    parsed = pages.withColumn("_page", sql(whole_json_sql("body")))
    return parsed.withColumn("_large", sql(f"CASE WHEN _page IS NULL AND body IS NOT NULL THEN {large_json_sql('body', _LISTS)} END"))


def _items(path: str) -> Column:
    return sql(f"CASE WHEN _page IS NOT NULL THEN try_variant_get(_page, '$.{path}', 'array<variant>') ELSE _large.{path} END")


def _paged(pages: DataFrame, group: list[str], items: Column, count: Column, page_size: int, cap: Column) -> DataFrame:
    """Keep the pages a pull actually read: pages 1..cap in order, stopping at the
    first missing, failed or empty page; a short page is kept and ends the pull."""
    p = pages.withColumn("_items", items)
    p = p.withColumn("_n", F.coalesce(count, F.lit(0)))
    p = p.filter((F.col("page") >= 1) & (F.col("page") <= cap))
    w = Window.partitionBy("source", *group).orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    full_before = F.coalesce(F.sum(F.when(F.col("_n") >= page_size, 1).otherwise(0)).over(w), F.lit(0))
    p = p.withColumn("_full_before", full_before)
    return p.filter((F.col("_n") >= 1) & (F.col("_full_before") == F.col("page") - 1)).drop("_full_before")


def _explode_items(pages: DataFrame) -> DataFrame:
    out = pages.select("*", F.posexplode("_items").alias("pos", "item_v"))
    if "company" not in out.columns:
        out = out.withColumn("company", F.lit(None).cast("string"))
    return out.select(*ITEM_COLUMNS)


def federal_items(feed_responses: DataFrame) -> DataFrame:
    """Items of the federal pages each pull read (internal form, item as VARIANT)."""
    pages = _parsed(landed(feed_responses).filter(F.col("source") == rules.FEDERAL))
    kept = _paged(pages, ["pull_id"], _items("SearchResult.SearchResultItems"), sql("array_size(_items)"), rules.FEDERAL_PAGE_SIZE,
                  F.lit(rules.FEDERAL_MAX_PAGES))
    return _explode_items(kept)


def has_item_id_sql(item: str) -> str:
    """An aggregator element counts as a posting when it is an object with an id."""
    return f"({is_object_sql(item)} AND {truthy_sql(vfield_sql(item, '$.id'))})"


def aggregator_items(feed_responses: DataFrame, stop_on: str = "normalized") -> DataFrame:
    """Items of the aggregator pages each (pull, place) read. A page counts its
    postings (`stop_on='normalized'`, the ingest cycle) or all its elements
    (`stop_on='raw'`, seeding) when testing for a short or empty page."""
    if stop_on not in ("normalized", "raw"):
        raise ValueError("stop_on must be 'normalized' or 'raw'")
    pages = _parsed(landed(feed_responses).filter(F.col("source") == rules.AGGREGATOR))
    count = sql("array_size(_items)" if stop_on == "raw" else f"array_size(filter(_items, x -> {has_item_id_sql('x')}))")
    cap = F.when(F.col("scope").isNull(), F.lit(rules.AGGREGATOR_MAX_PAGES_NATIONWIDE)).otherwise(
        F.lit(rules.AGGREGATOR_MAX_PAGES_PLACE))
    kept = _paged(pages, ["pull_id", "scope"], _items("results"), count, rules.AGGREGATOR_PAGE_SIZE, cap)
    return _explode_items(kept)


def board_responses(feed_responses: DataFrame) -> DataFrame:
    """Per (pull_id, company), the first slug attempt (by scope_rank) whose body is
    a JSON object with a 'jobs' key, whatever its value; others are passed over."""
    pages = _parsed(landed(feed_responses).filter(F.col("source") == rules.BOARD))
    is_board = f"({is_object_sql('_page')} AND {vfield_sql('_page', '$.jobs')} IS NOT NULL) OR _large.jobs IS NOT NULL"
    pages = pages.filter(sql(is_board)).withColumn("_items", _items("jobs"))
    # Slug positions are distinct within a request, so the smallest one is the first try.
    first = F.min_by(F.struct("scope_rank", "scope", "page", "fetched_at", "_items"), F.col("scope_rank")).alias("_first")
    return pages.groupBy("source", "pull_id", "company").agg(first).select("source", "pull_id", "company", "_first.*")


def board_items(feed_responses: DataFrame) -> DataFrame:
    """Postings of each watched company's chosen board response; no paging."""
    chosen = board_responses(feed_responses)
    return _explode_items(chosen.withColumn("page", F.coalesce(F.col("page"), F.lit(1))))


def unreadable_responses(feed_responses: DataFrame) -> DataFrame:
    """Responses whose body is not a JSON object, each with a reason; copies landed again count once."""
    accept_repeated_keys(feed_responses.sparkSession)
    parsed = _parsed(feed_responses.dropDuplicates())
    reason = F.when(F.col("body").isNull(), "no_body").when(F.col("_page").isNull() & F.col("_large").isNull(), "bad_json") \
        .when(F.col("_page").isNotNull() & ~sql(is_object_sql("_page")), "not_object")
    return parsed.withColumn("reason", reason).where("reason IS NOT NULL").select(
        "source", "pull_id", "scope", "scope_rank", "page", "company", "fetched_at", "reason", "body")


def pull_report(feed_responses: DataFrame) -> DataFrame:
    """Where reading each pull of the paged feeds stopped and why: at a page that is 'missing', 'failed', 'empty' or 'short', or at
    the page 'cap'. Short and last allowed pages are read themselves. Pages landed above that one were not read."""
    paged = F.col("source").isin(rules.FEDERAL, rules.AGGREGATOR)
    federal = F.col("source") == rules.FEDERAL
    pages = _parsed(landed(feed_responses).where(paged)).withColumn(
        "_items", F.when(federal, _items("SearchResult.SearchResultItems")).otherwise(_items("results")))
    elements = F.coalesce(sql("array_size(_items)"), F.lit(0))
    counted = F.when(federal, elements).otherwise(F.coalesce(sql(f"array_size(filter(_items, x -> {has_item_id_sql('x')}))"), F.lit(0)))
    size = F.when(federal, rules.FEDERAL_PAGE_SIZE).otherwise(rules.AGGREGATOR_PAGE_SIZE)
    state = F.when(F.col("_page").isNull() & F.col("_large").isNull(), "failed").when(counted == 0, "empty").when(counted < size, "short").otherwise("full")
    pull = ["source", "pull_id", "scope"]
    read = pages.select("source", "pull_id", F.when(~federal, F.col("scope")).alias("scope"), "page", F.struct(elements.alias("items"), state.alias("state")).alias("p"))
    read = read.groupBy(*pull, "page").agg(F.max("p").alias("p")).select(*pull, "page", "p.*")

    cap = F.when(federal, rules.FEDERAL_MAX_PAGES).when(F.col("scope").isNull(), rules.AGGREGATOR_MAX_PAGES_NATIONWIDE).otherwise(rules.AGGREGATOR_MAX_PAGES_PLACE)
    whole = Window.partitionBy(*pull)
    placed = read.withColumn("nth", F.count_if(F.col("page") >= 1).over(whole.orderBy("page")))
    stops = placed.withColumn("missing", F.count_if((F.col("page") >= 1) & (F.col("nth") == F.col("page"))).over(whole) + 1) \
        .withColumn("partial", F.min(F.when((F.col("page") >= 1) & (F.col("state") != "full"), F.col("page"))).over(whole)) \
        .withColumn("stop", F.least("missing", "partial", cap).cast("int"))
    at_stop = F.col("page") == F.col("stop")
    used = (F.col("page") >= 1) & ((F.col("page") < F.col("stop")) | at_stop & F.col("state").isin("short", "full"))
    reason = F.max(F.when(at_stop, F.when(F.col("state") == "full", "cap").otherwise(F.col("state"))))
    return stops.groupBy(*pull).agg(
        F.count_if(used).alias("pages_used"), F.coalesce(F.sum(F.when(used, F.col("items"))), F.lit(0)).cast("long").alias("items"),
        F.first("stop").alias("stop_page"), F.coalesce(reason, F.lit("missing")).alias("stop_reason"),
        F.count_if(F.col("page") > F.col("stop")).alias("unread_pages"))


def all_items(feed_responses: DataFrame) -> DataFrame:
    """Items of all three feeds in one internal frame."""
    return (
        federal_items(feed_responses)
        .unionByName(aggregator_items(feed_responses))
        .unionByName(board_items(feed_responses))
    )


# --- public scans ---------------------------------------------------------------


def scan_federal(feed_responses: DataFrame) -> DataFrame:
    return federal_items(feed_responses).select(
        "pull_id", "page", "pos", "fetched_at", F.to_json("item_v").alias("item"))


def scan_aggregator(feed_responses: DataFrame, stop_on: str = "normalized") -> DataFrame:
    return aggregator_items(feed_responses, stop_on).select(
        "pull_id", "scope", "scope_rank", "page", "pos", "fetched_at", F.to_json("item_v").alias("item"))


def scan_boards(feed_responses: DataFrame) -> DataFrame:
    return board_items(feed_responses).select(
        "pull_id", "company", F.col("scope").alias("slug"), "pos", "fetched_at", F.to_json("item_v").alias("item"))


def resolve_boards(feed_responses: DataFrame) -> DataFrame:
    return board_responses(feed_responses).select(
        "pull_id", "company", F.col("scope").alias("slug"), "scope_rank")
