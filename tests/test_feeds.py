"""Feed scans and normalizers against the plain-Python statement of the rules,
on the regular tables and on the copy with nulls, repeats and odd values."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from jobsift.plans import feed_jobs as FJ

POSTING = ["external_id", "title", "company", "sector", "level", "location_name", "lat", "lng", "state", "is_remote",
           "salary_min", "salary_max", "description", "url", "posted_at"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    name = request.param
    return f"{data_root}/{name}"


def canon(x):
    """JSON value with every number as a float, so 0 and 0.0 compare equal as parsed JSON."""
    if isinstance(x, bool) or x is None or isinstance(x, str):
        return x
    if isinstance(x, (int, float)):
        return float(x)
    if isinstance(x, list):
        return [canon(v) for v in x]
    return {k: canon(v) for k, v in x.items()}


def dump(x) -> str:
    return json.dumps(canon(x), sort_keys=True)


def _items(rows):
    return sorted((r["pull_id"], r["page"], r["pos"], dump(r["item"])) for r in rows)


def test_geocode_retries(spark, folder):
    lookups = pd.read_parquet(f"{folder}/geocode_responses.parquet")
    latest = {}
    for query, at, body in zip(lookups["query"], lookups["fetched_at"], lookups["body"]):
        if key := query.strip().lower():
            latest[key] = max(latest.get(key, (at, False, "")), (at, body is not None, body or ""))
    answered = ('"status": "OK"', '"status": "ZERO_RESULTS"', '"status":"OK"', '"status":"ZERO_RESULTS"')
    want = sorted(key for key, (_, _, body) in latest.items() if not any(status in body for status in answered))
    assert sorted(r.place_key for r in FJ.geocode_retries_job(spark, folder).collect()) == want
