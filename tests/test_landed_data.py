"""Landed data with faults: repeated keys, unreadable bodies, shared pull ids, half-written commits."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobsift.functions import text
from jobsift.operators import normalize
from jobsift.plans import feed_jobs as FJ
from jobsift.sources import feeds, geocoder
from jobsift.sources.tables import FEED_RESPONSES

AT = dt.datetime(2025, 1, 1)


def responses(spark, rows):
    """Made-up responses: (source, pull_id, company, body)."""
    return spark.createDataFrame([(s, p, None, 0, 1, c, AT, b) for s, p, c, b in rows], FEED_RESPONSES)


def test_repeated_key_costs_no_item(spark):
    body = '{"results": [{"id": "a", "title": "x", "title": "y"}, {"id": "b", "title": "z"}]}'
    got = feeds.scan_aggregator(responses(spark, [("adzuna", 1, None, body)])).orderBy("pos").collect()
    assert [r.item for r in got] == ['{"id":"a","title":"y"}', '{"id":"b","title":"z"}']


def test_unreadable_responses(spark):
    bodies = [None, "", '{"results": [', "[1]", '{"a": 1} x', ' {"a": 1, "a": 2} ', '{"status": 404}']
    got = feeds.unreadable_responses(responses(spark, [("adzuna", i, None, b) for i, b in enumerate(bodies)] * 2))
    assert sorted((r.pull_id, r.reason) for r in got.collect()) == [
        (0, "no_body"), (1, "bad_json"), (2, "bad_json"), (3, "not_object"), (4, "bad_json")]


BROKEN = ['{"results": [{"id": 1}]} trailing', '{"results": [{"id": 1}]}] junk', '{"results": [{"id": 1}]}, {"results": []}', '{"results": [{"id": 1}']


@pytest.mark.parametrize("body", BROKEN)
def test_a_body_is_read_whole_or_not_at_all(spark, body):
    for source, scan in (("adzuna", feeds.scan_aggregator), ("usajobs", feeds.scan_federal), ("greenhouse", feeds.scan_boards)):
        rows = responses(spark, [(source, 1, "Acme", body.replace("results", "jobs") if source == "greenhouse" else body)])
        assert scan(rows).count() == 0 and [r.reason for r in feeds.unreadable_responses(rows).collect()] == ["bad_json"]
    lookup = spark.createDataFrame([("Rome", AT, '{"status": "OK"} x')], "query string, fetched_at timestamp_ntz, body string")
    assert [r.error for r in geocoder.geocode_candidates(lookup).collect()] == ["lookup_failed"]


@pytest.mark.parametrize("items, size", [(140, 1_000_000), (2, 40_000_000)])
def test_pages_of_any_size_give_all_their_items(spark, tmp_path, items, size):
    text = f"array_join(transform(sequence(1, {items}), i -> concat('{{\"id\":', i, ',\"text\":\"', repeat('x', {size} * page), '\"}}')), ',')"
    page = responses(spark, [("adzuna", 1, None, None)]).withColumn("body", F.expr(f"concat('{{\"results\":[', {text}, ']}}')"))
    page.write.parquet(str(tmp_path / "landed"))
    page = spark.read.parquet(str(tmp_path / "landed"))
    got = feeds.scan_aggregator(page).agg(F.count("*"), F.min(F.length("item")), F.max("pos")).first()
    assert got[0] == items and got[1] > size and got[2] == items - 1
    assert feeds.unreadable_responses(page).count() == 0


def test_quarantine_is_stored(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.01"
    FJ.normalize_feed_pages_job(spark, tables, str(tmp_path))
    stored = lambda name: spark.read.parquet(f"{tmp_path}/run=*/{name}")
    assert stored("rejected_items").count() == FJ.rejected_items_job(spark, tables).count() > 0
    assert stored("unreadable_responses").count() == FJ.unreadable_responses_job(spark, tables).count() > 0


def test_shared_pull_id_gives_each_posting_its_own_seq(spark):
    board = '{"jobs": [{"id": %d, "title": "t"}, {"id": %d, "title": "t"}]}'
    rows = [("adzuna", 7, None, '{"results": [{"id": "a"}, {"id": "b"}]}'),
            ("greenhouse", 7, "Acme", board % (1, 2)), ("greenhouse", 7, "Beta", board % (3, 4))]
    got = normalize.normalize_feed_pages(responses(spark, rows)).orderBy("seq").collect()
    assert [r.seq for r in got] == [1, 2, 3, 4, 5, 6]
    assert [r.external_id for r in got] == ["a", "1", "3", "b", "2", "4"]


@pytest.mark.parametrize("job, source", [(FJ.scan_federal_job, "usajobs"), (FJ.sector_by_tag_job, "adzuna"), (FJ.scan_boards_job, "greenhouse")])
def test_one_feed_jobs_read_only_their_feed(spark, data_root, job, source):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert f"EqualTo(source,{source})" in plan


def test_slugs_and_retries(spark):
    names = spark.createDataFrame([("Café Bar",), ("a‿b",)], "name string")
    assert [r[0][0] for r in names.select(text.slug_candidates(F.col("name"))).collect()] == ["cafe-bar", "ab"]
    lookups = [("Oslo", '{"status": "ZERO_RESULTS"}'), ("Rome", '{"status": "OVER_QUERY_LIMIT"}'), ("Bern", None)]
    table = spark.createDataFrame([(q, AT, b) for q, b in lookups], "query string, fetched_at timestamp_ntz, body string")
    assert sorted(r[0] for r in geocoder.failed_lookups(table).collect()) == ["bern", "rome"]
