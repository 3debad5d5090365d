"""Hand-derived cases for every classifier and field rule.

All inputs below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from jobsift.functions import classify, location, text
from jobsift.operators import normalize


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_sector_by_series(spark):
    got = one_col(spark, ["810", "0801", "2091", "1144", None, "", "2210", "0185", "4102"], classify.sector_by_series)
    assert got == ["construction", "engineering", "transport", "retail", "government", "government", "it",
                   "social_services", "manufacturing"]


def test_sector_by_tag(spark):
    got = one_col(spark, [" IT-Jobs ", "travel-jobs", "it", None, "energy-oil-gas-jobs"], classify.sector_by_tag)
    assert got == ["it", "hospitality", "administration", "administration", "engineering"]


def test_sector_by_department(spark):
    got = one_col(spark, ["Sales Engineering", "Credit Risk", "IT", "People Operations", None, "Product Design"],
                  classify.sector_by_department)
    assert got == ["engineering", "it", "administration", "hr", "administration", "it"]


def test_level_by_grade(spark):
    got = one_col(spark, ["Director GS-07", "Clerk GS12", "Advisor GS 15", "Team Lead", "Budget Analyst (SES)",
                          "Network Specialist GS-13", None], classify.level_by_grade)
    assert got == ["entry", "mid", "executive", "senior", "executive", "senior", "mid"]


def test_grade_edges(spark):
    cases = {"Clerk GS-7": "entry", "Clerk GS-8": "mid", "Clerk gs 12": "mid", "Engineer GS-14": "senior", "Counsel GS-15": "executive",
             "Analyst ES-340": "executive", "Program Manager SES": "executive", "Adviser ES": "executive", "Nurse": "mid", "": "mid"}
    assert one_col(spark, list(cases), classify.level_by_grade) == list(cases.values())


def test_state_edges(spark):
    cases = {"Boise,ID": "ID", "Paris, FR": None, "  ": None, "new york city": "NY", "Kansas City, Missouri": "MO",
             "Arkansas": "AR", "Miami, fl": None, "Newark, NJ, USA": "NJ", "Georgian Bay": None}
    assert one_col(spark, list(cases), location.state_from_text) == list(cases.values())


def test_markup_edges(spark):
    cases = {"a<br>b": "a b", "&amp;lt;": "&lt;", " x \n\t y ": "x y", "1 < 2": "1 < 2", "<p>caf&eacute;</p>": "café"}
    assert one_col(spark, list(cases), lambda c: text.clean_description(F.col(c), markup=True)) == list(cases.values())


def test_level_by_keywords(spark):
    got = one_col(spark, ["Senior Internal Auditor", "Line Cook", "Team Lead", "CEO", "Staff Designer", ""],
                  classify.level_by_keywords)
    assert got == ["entry", "executive", "mid", "mid", "senior", "mid"]


def test_resolve_state(spark):
    got = one_col(spark, ["Reno, NV 89501", "West Virginia", "Delaware, Ohio", "Washington, D.C.", "Remote, US, TX",
                          "Virginia Beach, West Virginia", None], location.state_from_text)
    assert got == ["NV", "WV", "DE", "WA", None, "WV", None]
    df = spark.createDataFrame([("Reno", " nevada "), ("Austin", "Texas"), ("Austin, TX", "Nowhere")], "t string, h string")
    got = [r[0] for r in df.select(location.resolve_state("t", "h")).collect()]
    assert got == ["NV", "TX", "TX"]


def test_remote_rules_differ_by_feed(spark):
    df = spark.createDataFrame([("Remote Camp Nurse", "Nome, AK")], "t string, l string")
    row = df.select(location.remote_by_phrases("t", "l", "adzuna").alias("a"),
                    location.remote_by_phrases("t", "l", "greenhouse").alias("b")).first()
    assert (row.a, row.b) == (False, True)


def test_parse_posted_at(spark):
    vals = ["2024-01-22T09:30:00-05:00", "2024-01-20", "2024-01-21T08:00:00Z", "2024-02-30", "", "yesterday",
            "2024-01-22 09:30", "2024-01-22T09:30:00.123456+02"]
    got = one_col(spark, vals, text.parse_posted_at)
    assert got == [dt.datetime(2024, 1, 22, 9, 30), dt.datetime(2024, 1, 20), dt.datetime(2024, 1, 21, 8, 0), None,
                   None, None, dt.datetime(2024, 1, 22, 9, 30), dt.datetime(2024, 1, 22, 9, 30, 0, 123456)]


def test_descriptions(spark):
    long = "x" * 2001
    got = one_col(spark, ["&lt;b&gt;Hi", "<p>Draw &amp; ship</p>", "x" * 2000, long],
                  lambda c: text.clean_description(F.col(c), markup=True))
    assert got[:3] == ["<b>Hi", "Draw & ship", "x" * 2000]
    assert got[3] == "x" * 2000 + "…"


def test_slug_candidates(spark):
    got = one_col(spark, ["Acme Data Labs, Inc.", "Acme", "Lumen Inc.", "  "], lambda c: text.slug_candidates(F.col(c)))
    assert got == [["acme-data-labs", "acmedatalabs", "acme"], ["acme"], ["lumen"], []]


def _items(spark, source, items, company=None):
    rows = [(source, 1, None, 0, 1, i, dt.datetime(2024, 1, 31), company, json.dumps(it)) for i, it in enumerate(items)]
    df = spark.createDataFrame(
        rows, "source string, pull_id long, scope string, scope_rank int, page int, pos int, fetched_at timestamp_ntz, "
              "company string, item string")
    return df.withColumn("item_v", F.try_parse_json("item")).drop("item")


def test_coordinates_and_pay(spark):
    # Made-up aggregator items exercising the coordinate and pay rules.
    items = [
        {"id": "1", "latitude": 0, "longitude": 5, "salary_min": "20", "salary_max": "x"},
        {"id": "2", "latitude": "0.0", "longitude": 5, "salary_min": 20.0, "salary_max": None},
        {"id": "3", "latitude": 5, "longitude": "x"},
        {"id": "4", "latitude": "0", "longitude": ""},
        {"id": "5", "latitude": "12d", "longitude": 5},
    ]
    out = normalize.aggregator_fields(_items(spark, "adzuna", items)).orderBy("pos").collect()
    assert [(r.lat, r.lng) for r in out] == [(None, 5.0), (0.0, 5.0), (None, None), (None, None), (None, None)]
    assert [(r.salary_min, r.salary_max) for r in out[:2]] == [(20.0, None), (20.0, None)]
    # Federal: one bad bound nulls both; hourly pay is annualized.
    fed = [
        {"MatchedObjectId": "1", "MatchedObjectDescriptor": {"PositionRemuneration": [
            {"MinimumRange": "20", "MaximumRange": "x", "RateIntervalCode": "PA"}]}},
        {"MatchedObjectId": "2", "MatchedObjectDescriptor": {"PositionRemuneration": [
            {"MinimumRange": "25", "MaximumRange": "40", "RateIntervalCode": " PH"}]}},
    ]
    out = normalize.federal_fields(_items(spark, "usajobs", fed)).orderBy("pos").collect()
    assert [(r.salary_min, r.salary_max) for r in out] == [(None, None), (52000.0, 83200.0)]


def test_sample_items_of_each_feed(spark):
    # Made-up items, one per feed.
    federal = {"MatchedObjectId": "101", "MatchedObjectDescriptor": {
        "PositionID": "X-101", "PositionTitle": "Network Specialist GS-13",
        "OrganizationName": "Bureau of Samples", "DepartmentName": "Department of Examples",
        "PositionLocation": [{"LocationName": "Reno, Nevada", "CountrySubDivisionCode": "Nevada",
                              "Latitude": 39.53, "Longitude": -119.81}],
        "PositionLocationDisplay": "Reno", "JobCategory": [{"Code": "2210"}],
        "PositionRemuneration": [{"MinimumRange": "25", "MaximumRange": "40", "RateIntervalCode": "PH"}],
        "PublicationStartDate": "2024-01-20", "PositionURI": "https://example.org/101",
        "UserArea": {"Details": {"RemoteIndicator": False, "JobSummary": "Keep networks up."}}}}
    r = normalize.federal_fields(_items(spark, "usajobs", [federal])).first()
    assert (r.sector, r.level, r.state, r.is_remote, r.salary_min, r.salary_max) == (
        "it", "senior", "NV", False, 52000.0, 83200.0)
    aggregator = {"id": "202", "title": " Junior Analyst (WFH) ", "company": {"display_name": "Unknown"},
                  "location": {"display_name": "Austin, Travis County", "area": ["US", "Texas", "Austin"]},
                  "latitude": 30.27, "longitude": -97.74, "salary_min": 50000, "salary_max": "n/a",
                  "category": {"tag": "accounting-finance-jobs"}, "created": "2024-01-21T08:00:00Z",
                  "redirect_url": "https://example.org/202", "description": "Close the books."}
    r = normalize.aggregator_fields(_items(spark, "adzuna", [aggregator])).first()
    assert (r.company, r.sector, r.level, r.state, r.is_remote, r.salary_min, r.salary_max) == (
        "", "finance", "entry", "TX", True, 50000.0, None)
    board = {"id": 303, "internal_job_id": 9, "title": "Staff Designer", "company_name": None,
             "location": {"name": ""}, "offices": [{"name": "Denver, CO"}, {"location": "Boise, ID"}],
             "departments": [{"name": "Product Design"}], "content": "<p>Draw &amp; ship</p>",
             "absolute_url": "https://example.org/303", "updated_at": "2024-01-22T09:30:00-05:00",
             "first_published": None}
    r = normalize.board_fields(_items(spark, "greenhouse", [board], company="Acme")).first()
    assert (r.company, r.sector, r.level, r.location_name, r.state, r.description, r.posted_at) == (
        "Acme", "it", "senior", "Denver, CO, Boise, ID", "CO", "Draw & ship", dt.datetime(2024, 1, 22, 9, 30))


def test_rejects(spark):
    # Made-up items: not an object, no id, a bad date, and a good one.
    items = [["not", "an", "object"], {"title": "x"}, {"id": "1", "created": ""}, {"id": "2", "created": None}]
    out = normalize.aggregator_fields(_items(spark, "adzuna", items)).orderBy("pos").collect()
    assert [r.reject_reason for r in out] == ["bad_record", "missing_id", "bad_date", None]
