"""Searches that share a part of their results: the part is evaluated once, and copies across parts still collapse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from jobsift.operators import ranking

AS_OF = "2025-07-01 00:00:00"
SEARCH = "search_id long, company string, sector string, level string, where_mode string, lat double, lng double, radius_value string, state_code string"
JOB = ("job_id string, source string, title string, company string, sector string, level string, location_name string, lat double, lng double, "
       "state string, is_remote boolean, posted_at timestamp_ntz, fetched_at timestamp_ntz")


def _jobs(spark, rows):
    return spark.createDataFrame([(i, "adzuna", title, "Acme", "it", None, "Reno", 30.0, -97.0, "TX", remote, day and dt.datetime(2025, 6, day),
                                   dt.datetime(2025, 6, 30)) for i, title, remote, day in rows], JOB)


def test_a_shared_part_is_evaluated_once(spark):
    jobs = _jobs(spark, [(f"j{n}", f"Clerk {n}", n % 2 == 0, 1) for n in range(10)])
    searches = spark.createDataFrame([(n, None, None, None, "state", None, None, None, "TX") for n in range(200)], SEARCH)
    found, members = ranking._fresh_parts(jobs, searches, AS_OF, 3)
    assert found.count() == 10 and members.count() == 400
    assert {tuple(r) for r in ranking.search_coverage(jobs, searches, AS_OF).collect()} == {(n, 10, 10) for n in range(200)}


def test_copies_in_both_parts_of_a_search_collapse(spark):
    """The undated remote copy of the clerk replaces the newest local one and so ranks last."""
    jobs = _jobs(spark, [("a", "Clerk", False, 20), ("b", "Clerk", True, None), ("c", "Nurse", False, 5), ("d", "Cook", True, 6), ("e", "cook", True, 7)])
    searches = spark.createDataFrame([(1, None, None, None, "state", None, None, None, "TX"), (2, "acme", "it", None, "address", 30.0, -97.0, "5", None),
                                      (3, None, None, None, "anywhere", None, None, None, None), (4, None, None, None, "address", None, None, "5", None),
                                      (5, None, "law", None, "anywhere", None, None, None, None)], SEARCH)
    ranks = {}
    for r in sorted(ranking.search_results(jobs, searches, AS_OF, k=2).collect()):
        ranks.setdefault(r.search_id, []).append((r.job_id, r.distance_mi))
    assert ranks == {1: [("e", None), ("c", None)], 2: [("e", 0.0), ("c", 0.0)], 3: [("e", None), ("c", None)], 4: [("e", None), ("b", None)]}
    counts = {r.search_id: (r.matching, r.distinct_postings) for r in ranking.search_coverage(jobs, searches, AS_OF).collect()}
    assert counts == {1: (5, 3), 2: (5, 3), 3: (5, 3), 4: (3, 2), 5: (0, 0)}


def test_only_the_newest_postings_of_a_point_meet_circles(spark):
    """However many postings share a point, each circle is compared with the k newest distinct ones or with their counts."""
    jobs = _jobs(spark, [(f"j{n:03}", f"Clerk {n}", False, n % 28 + 1) for n in range(300)])
    searches = spark.createDataFrame([(n, None, None, None, "address", 30.0 + n / 10000, -97.0, "5", None) for n in range(20)], SEARCH)
    newest, _ = ranking._fresh_parts(jobs, searches, AS_OF, 3, condense=lambda rows, by: ranking._newest(rows, by, 4))
    assert newest.count() == 20 * 4
    assert {(r.search_id, r.matching, r.distinct_postings) for r in ranking.search_coverage(jobs, searches, AS_OF).collect()} == {(n, 300, 300) for n in range(20)}


def test_an_undated_copy_in_another_sector_counts_where_it_matches(spark):
    """The newest clerk has an undated copy in law: it ranks last for searches of any sector and stays the newest in it."""
    jobs = _jobs(spark, [("a", "Clerk", False, 20), ("b", "Clerk", False, None), ("c", "Nurse", False, 5), ("d", "Cook", False, 6), ("e", "cook", False, 7)])
    jobs = jobs.withColumn("sector", F.when(F.col("job_id").isin("b", "d"), "law").otherwise(F.col("sector")))
    searches = spark.createDataFrame([(1, None, None, None, "address", 30.0, -97.0, "5", None), (2, None, "it", None, "address", 30.0, -97.0, "5", None),
                                      (3, None, None, None, "state", None, None, None, "TX")], SEARCH)
    for small in (1 << 26, 0):
        ranks = {}
        for r in sorted(ranking.search_results(jobs, searches, AS_OF, k=2, broadcast_bytes=small).collect()):
            ranks.setdefault(r.search_id, []).append(r.job_id)
        assert ranks == {1: ["e", "c"], 2: ["a", "e"], 3: ["e", "c"]}
        counts = {r.search_id: (r.matching, r.distinct_postings) for r in ranking.search_coverage(jobs, searches, AS_OF, broadcast_bytes=small).collect()}
        assert counts == {1: (5, 3), 2: (3, 3), 3: (5, 3)}
