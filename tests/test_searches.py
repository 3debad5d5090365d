"""Saved-search validation, patches, demand lists and employer resolution.

All rows below are made up for the tests.
"""

from __future__ import annotations

import pytest

import datetime as dt

from jobsift.operators import employers, searches
from jobsift.plans import table_jobs as TJ
from jobsift.sources.tables import SEARCH_PATCHES, SEARCH_REQUESTS, SEARCHES

T0 = dt.datetime(2025, 1, 1)


def _requests(spark, rows):
    full = []
    for i, r in enumerate(rows, 1):
        full.append((i, 7, T0, "s", r.get("company"), r.get("sector"), r.get("level"), r.get("location_name"),
                     r.get("lat"), r.get("lng"), r.get("radius_value"), r.get("where_mode"), r.get("state_code"),
                     r.get("alert_level")))
    return spark.createDataFrame(full, SEARCH_REQUESTS)


def test_validate_searches(spark):
    reqs = _requests(spark, [
        {"radius_value": "50", "where_mode": "address", "lat": 1.0, "lng": 2.0},
        {"radius_value": "50", "where_mode": "state", "state_code": " tx "},
        {"alert_level": "loud", "radius_value": "remote"},
        {"where_mode": "moon"},
        {"where_mode": " Address ", "radius_value": "5"},
        {"where_mode": "address", "lat": 91.0, "lng": 0.0},
        {"where_mode": "state", "state_code": "ZZ"},
        {"where_mode": "anywhere", "level": "boss"},
        {"where_mode": "anywhere", "level": ""},
    ])
    out = {r.request_id: r for r in searches.validation_report(searches.validate_searches(reqs)).collect()}
    assert out[1].error == "bad_radius"
    assert (out[2].error, out[2].radius_value, out[2].state_code) == (None, "25", "TX")
    assert (out[3].error, out[3].where_mode, out[3].alert_level, out[3].radius_value) == (
        None, "anywhere", "realtime", "25")
    assert out[4].error == "bad_mode"
    assert out[5].error == "missing_point"
    assert out[6].error == "bad_lat"
    assert out[7].error == "bad_state"
    assert out[8].error == "bad_level"
    assert out[9].error is None


def _searches(spark, rows):
    return spark.createDataFrame(rows, SEARCHES)


def test_create_searches_numbers_after_existing(spark):
    existing = _searches(spark, [(10, 7, "x", None, None, None, None, None, None, "25", "anywhere", None, "realtime",
                                  False, False, T0)])
    reqs = _requests(spark, [{"where_mode": "anywhere"}, {"where_mode": "moon"}, {"where_mode": "state",
                                                                                  "state_code": "CA"}])
    outcomes, nxt, _ = searches.create_searches(reqs, existing)
    got = sorted((r.request_id, r.search_id, r.error) for r in outcomes.collect())
    assert got == [(1, 11, None), (2, None, "bad_mode"), (3, 12, None)]
    assert nxt.count() == 3


def _patch(spark, rows):
    full = []
    for r in rows:
        full.append((r["search_id"], r["user_id"], r["seq"], r.get("name"), r.get("company"), r.get("sector"),
                     r.get("level"), r.get("location_name"), r.get("lat"), r.get("lng"), r.get("radius_value"),
                     r.get("where_mode"), r.get("state_code"), r.get("alert_level"), r.get("is_archived"),
                     r.get("in_my_searches")))
    return spark.createDataFrame(full, SEARCH_PATCHES)


def test_patches_apply_in_order_and_refuse_bad_ones(spark):
    base = _searches(spark, [
        (1, 7, "a", None, None, None, None, None, None, "25", "state", "TX", "realtime", False, False, T0),
        (2, 7, "b", None, None, None, "Reno", 39.5, -119.8, "25", "address", None, "realtime", False, False, T0),
    ])
    patches = _patch(spark, [
        {"search_id": 1, "user_id": 7, "seq": 1, "radius_value": "5"},            # address, no point, state cleared
        {"search_id": 1, "user_id": 7, "seq": 2, "alert_level": "loud"},          # refused
        {"search_id": 2, "user_id": 8, "seq": 3, "name": "stolen"},               # wrong owner: refused
        {"search_id": 2, "user_id": 7, "seq": 4, "where_mode": "state", "lat": 1.0},  # assigns lat twice: refused
        {"search_id": 2, "user_id": 7, "seq": 5, "name": "first"},
        {"search_id": 2, "user_id": 7, "seq": 6, "name": "second", "is_archived": True},
        {"search_id": 2, "user_id": 7, "seq": 7, "radius_value": "remote"},
    ])
    nxt, refused = searches.apply_search_patches(base, patches)
    rows = {r.search_id: r for r in nxt.collect()}
    assert (rows[1].where_mode, rows[1].radius_value, rows[1].state_code, rows[1].alert_level) == (
        "address", "5", None, "realtime")
    assert (rows[2].name, rows[2].is_archived, rows[2].where_mode, rows[2].radius_value, rows[2].lat,
            rows[2].location_name) == ("second", True, "anywhere", "25", None, None)
    reasons = sorted((r.seq, r.error) for r in refused.collect())
    assert reasons == [(2, "bad_alert_level"), (3, "not_found"), (4, "conflicting_fields")]


def test_target_locations(spark):
    rows = []
    for i, (loc, mode, state, alert) in enumerate([
        ("Austin, TX, USA", "address", None, "realtime"), ("austin, tx", "address", None, "realtime"),
        ("austin, tx", "address", None, "realtime"), ("Reno, NV, United States", "address", None, "off"),
        (None, "state", "DC", "realtime"), (None, "state", "DC", "digest"), (None, "state", "VI", "realtime"),
    ], 1):
        rows.append((i, 1, "s", None, None, None, loc, None, None, "25", mode, state, alert, False, False, T0))
    got = [(r.rank, r.place, r.tier, r.searches) for r in searches.target_locations(_searches(spark, rows), 3).collect()]
    assert got == [(1, "austin, tx", "address", 2), (2, "District Of Columbia", "state", 2),
                   (3, "U.S. Virgin Islands", "state", 1)]


def test_resolve_employers_first_keyword_wins(spark):
    directory = spark.createDataFrame([
        ("ge", 1, ["ge"]), ("gm", 2, ["general motors"]),
    ], "key string, position int, keywords array<string>")
    names = spark.createDataFrame([("General Motors",), ("GM Corp.",), ("Nobody",), ("",)], "name string")
    got = dict((r.name, r.key) for r in employers.resolve_employers(names, directory).collect())
    assert got == {"General Motors": "ge", "GM Corp.": "gm", "Nobody": None, "": None}


def test_careers_link_fallback(spark):
    directory = spark.createDataFrame([("ge", 1, "GE", "https://ge.example", "ge.example", ["ge"])],
                                      "key string, position int, name string, url string, domain string, "
                                      "keywords array<string>")
    names = spark.createDataFrame([(" o'neil & sons/co~*x ",), ("Big GE Shop",)], "name string")
    out = {r.name: r for r in employers.careers_links(names, directory).collect()}
    miss = out[" o'neil & sons/co~*x "]
    assert miss.found is False and miss.source == "google_fallback"
    assert miss.display_name == "O'Neil & Sons/Co~*X"
    assert miss.url == "https://www.google.com/search?q=o%27neil%20%26%20sons/co~%2Ax%20careers"
    hit = out["Big GE Shop"]
    assert (hit.found, hit.display_name, hit.logo_url) == (
        True, "GE", "https://www.google.com/s2/favicons?domain=ge.example&sz=128")


def test_migrate_is_idempotent(spark):
    base = _searches(spark, [(1, 7, "a", None, None, None, None, None, None, "remote", "address", None, "realtime",
                              False, False, T0)])
    once = searches.migrate_legacy_searches(base)
    twice = searches.migrate_legacy_searches(once)
    assert once.collect() == twice.collect()
    assert once.first().where_mode == "anywhere"


def test_watched_companies_trim_spaces_only(spark):
    base = _searches(spark, [
        (1, 7, "a", " Lumen ", None, None, None, None, None, "25", "anywhere", None, "realtime", False, False, T0),
        (2, 7, "a", "lumen", None, None, None, None, None, "25", "anywhere", None, "realtime", False, False, T0),
        (3, 7, "a", "\tLumen", None, None, None, None, None, "25", "anywhere", None, "realtime", False, False, T0),
        (4, 7, "a", "Hidden", None, None, None, None, None, "25", "anywhere", None, "off", False, False, T0),
        (5, 7, "a", "   ", None, None, None, None, None, "25", "anywhere", None, "realtime", False, False, T0),
    ])
    got = sorted(r.company for r in searches.watched_companies(base).collect())
    assert got == ["\tLumen", "Lumen", "lumen"]


@pytest.mark.parametrize("patch, want", [
    ({"where_mode": " STATE ", "state_code": " tx "}, ("state", "25", None, None, "TX")),
    ({"where_mode": " Anywhere "}, ("anywhere", "25", None, None, None)),
    ({"radius_value": "10"}, ("address", "10", 39.5, "Reno", None)),
    ({"radius_value": "11"}, ("address", "25", 39.5, "Reno", None)),
    ({"where_mode": "nowhere", "name": "x"}, ("address", "25", 39.5, "Reno", None)),
    ({"state_code": "ZZ"}, ("address", "25", 39.5, "Reno", None)),
])
def test_single_patches(spark, patch, want):
    base = _searches(spark, [(2, 7, "b", None, None, None, "Reno", 39.5, -119.8, "25", "address", None, "realtime", False, False, T0)])
    row = searches.apply_search_patches(base, _patch(spark, [{"search_id": 2, "user_id": 7, "seq": 1, **patch}]))[0].first()
    assert (row.where_mode, row.radius_value, row.lat, row.location_name, row.state_code) == want


def test_creating_searches_loads_postings_for_their_places(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    seeded = {r.job_id for r in TJ.seed_search_locations_job(spark, folder, store=str(tmp_path / "seeded")).collect() if r.is_new}
    TJ.create_searches_job(spark, folder, store=str(tmp_path / "created"))
    stored = spark.read.parquet(str(tmp_path / "created" / "run=*" / "jobs_changes")).select("job_id")
    before = spark.read.parquet(f"{folder}/jobs.parquet").select("job_id")
    assert seeded and {r.job_id for r in stored.subtract(before).collect()} == seeded
