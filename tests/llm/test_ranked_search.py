"""Ranked search against scoring every pair, on texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from jobsift.llm.ranked_search import search

SCHEMA = "doc_id long, text string, score string, query string"  # the last two clash with names used inside
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def made_up_texts(n: int) -> list[str | None]:
    rng = random.Random(11)
    words = [f"w{i}" for i in range(80)] + ["Élan", "élan", "中文", "ABC", "abc", "x1"]
    heavy = [1 / (i + 1) for i in range(len(words))]
    texts: list[str | None] = [None, "", " ,;\x7f{|}\n", "w1", "abc-ABC_abc", "w70 " * 4000, " w3 w4"]
    texts += [rng.choice(" ,.\n").join(rng.choices(words, heavy, k=rng.randrange(1, 60))) for _ in range(n)]
    return texts + texts[7:60] + texts[7:60]  # copies: equal scores


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs: list[tuple], queries: list[tuple], best: int) -> list[tuple]:
    counts = [(i, Counter(terms(t))) for i, t, *_ in docs]
    n, size = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in queries:
        scored = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n // size
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) & set(c))
            if score > 0 and i is not None:
                scored.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:best], 1)]
    return sorted(found)


@pytest.mark.parametrize("best, query_chars", [(50, 1 << 24), (3, 1 << 24), (5, 200)])
def test_equals_scoring_every_pair(spark, best, query_chars):
    texts = made_up_texts(700)
    docs = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "w1 w2", "x", "y"), (9, texts[9], "x", "y")]
    queries = [(i, t) for i, t in enumerate(texts[3:40])] + [(100, None), (101, ""), (102, "unknown terms"), (7, texts[10])]
    got = search(spark.createDataFrame(docs, SCHEMA).repartition(3), spark.createDataFrame(queries, "item_id long, text string"), best, query_chars)
    assert sorted(map(tuple, got.collect())) == brute_force(docs, queries, best)


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a b", "x", "y")], SCHEMA), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(docs.limit(0), queries).count() == search(docs, queries.limit(0)).count() == 0
