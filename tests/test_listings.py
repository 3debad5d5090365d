"""Reading of pulls and closing of board postings against walks through made-up responses, and demand for employers."""

from __future__ import annotations

import datetime as dt
import json
import random

from jobsift.functions import rules
from jobsift.operators import employers
from jobsift.operators.history import closed_postings
from jobsift.sources import feeds

RESPONSE = "source string, pull_id long, scope string, scope_rank int, page int, company string, fetched_at timestamp_ntz, body string"
START = dt.datetime(2025, 6, 1)


def test_pulls_stop_where_a_walk_through_their_pages_stops(spark, monkeypatch):
    for name, value in {"FEDERAL_PAGE_SIZE": 3, "AGGREGATOR_PAGE_SIZE": 3, "FEDERAL_MAX_PAGES": 4, "AGGREGATOR_MAX_PAGES_NATIONWIDE": 5, "AGGREGATOR_MAX_PAGES_PLACE": 2}.items():
        monkeypatch.setattr(rules, name, value)
    rng, rows, want = random.Random(3), [], {}
    for pull in range(240):
        source, scope = rng.choice([("usajobs", None), ("adzuna", None), ("adzuna", "Rome, GA")])
        cap = 4 if source == "usajobs" else 5 if scope is None else 2
        pages = {}
        for page in range(rng.randrange(2), 8):
            kind = rng.choices(["full", "short", "empty", "failed", "null", "missing", "ids"], [20, 1, 1, 1, 1, 1, 1])[0]
            items = [{"id": n + 1} for n in range({"full": 3, "short": 2, "ids": 3}.get(kind, 0))]
            if kind == "ids":
                items[0] = "no posting"  # counts for the federal feed only
            body = {"SearchResult": {"SearchResultItems": items}} if source == "usajobs" else {"results": items}
            if kind != "missing":
                text = None if kind == "null" else json.dumps(body) + (" {" if kind == "failed" else "")
                rows += [(source, pull, scope, 0, page, None, START, text)] * rng.choice([1, 1, 2])
                pages[page] = "failed" if text is None or kind == "failed" else (len(items), sum(isinstance(i, dict) or source == "usajobs" for i in items))
        if not pages:
            continue
        used = total = 0
        for page in range(1, 10):
            state = pages.get(page, "missing")
            if not isinstance(state, str):
                elements, counted = state
                state = "empty" if counted == 0 else "short" if counted < 3 else "cap" if page == cap else "full"
                if state != "empty":
                    used, total = used + 1, total + elements
            if state != "full":
                break
        want[source, pull, scope] = (used, total, page, state, sum(p > page for p in pages))
    got = {tuple(r[:3]): tuple(r[3:]) for r in feeds.pull_report(spark.createDataFrame(rows, RESPONSE).repartition(3)).collect()}
    assert got == want and {w[3] for w in want.values()} == {"missing", "failed", "empty", "short", "cap"}


def test_postings_missing_from_a_later_listing_are_closed(spark):
    rng, rows, listings = random.Random(5), [], {}
    for pull in range(120):
        slug, at = rng.choice(["acme", "Acme", "zeta", None]), START + dt.timedelta(hours=rng.randrange(25))
        ids = rng.sample(range(1, 7), rng.randrange(4))
        body = rng.choices([json.dumps({"jobs": [{"id": i, "updated_at": rng.choice(["2025-01-01", "never"])} for i in ids] + [5]}), '{"jobs": null}',
                            '{"status": 404}', "{", None], [8, 1, 1, 1, 1])[0]
        rows += [("greenhouse", pull, slug, 0, None, "Acme", at, body)] * rng.choice([1, 2])
        if slug and body and '"jobs"' in body:
            listings.setdefault(slug, {}).setdefault(at, set()).update(f"greenhouse:{i}" for i in (ids if "id" in body else []))
    want = set()
    for slug, held in listings.items():
        for job in set().union(*held.values()):
            times = [at for at in sorted(held) if job in held[at]]
            later = [at for at in sorted(held) if at > times[-1]]
            if later:
                want.add((slug, job, times[0], times[-1], later[0]))
    df = spark.createDataFrame(rows, RESPONSE)
    got = [tuple(r) for r in closed_postings(df.repartition(3)).collect()]
    assert want and set(got) == want and len(got) == len(want)
    assert closed_postings(df.limit(0)).count() == 0 and feeds.pull_report(df.limit(0)).count() == 0


def test_demand_counts_every_spelling_once(spark):
    directory = spark.createDataFrame([(1, "base", "acme", "Acme", "u", "d", ["acme", "ac"], None), (2, "base", "zeta", "Zeta", "u", "d", ["zeta"], None),
                                       (3, "extra", "acme", "Acme Two", "u", "d", ["acme"], None), (4, "extra", "idle", "Idle", "u", "d", [], None)],
                                      "ordinal int, layer string, key string, name string, url string, domain string, keywords array<string>, sectors array<string>")
    names = ["Acme", " ACME Inc ", "acme", "the zeta group", "acme zeta", "", " ", None, "%", "other"]
    searches = spark.createDataFrame([(n, level) for n in names for level in ("realtime", "off", "digest")], "company string, alert_level string")
    jobs = spark.createDataFrame([(n,) for n in names * 3], "company string")
    assert sorted(map(tuple, employers.employer_demand(directory, searches, jobs).collect())) == [("acme", "Acme Two", 8, 12), ("idle", "Idle", 0, 0), ("zeta", "Zeta", 2, 3)]
