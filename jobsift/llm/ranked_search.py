"""Ranked lexical search: the best documents for each of many queries, without scoring every pair.

A document is a sparse vector with one coordinate for each query term it holds, and so is a
query; the score is their inner product. Each task orders its documents by the length of their
vectors and takes them in buckets, longest first. For a query whose best documents so far are
known, whole buckets are skipped if even a vector of their greatest length, pointing the same
way, would score too low. Inside a bucket, the exact share of the query's heaviest terms plus
the most that the other coordinates can add leaves few documents. Only these are scored, in
whole numbers, so that rounding never changes a rank.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from .text import limit_batches, read_corpus

BEST = 50
QUERY_CHARS = 1 << 24  # text of the queries searched for at a time; each such block reads the documents again
SATURATION, LENGTH_SHARE = 20, 50  # how soon repeats stop counting, and how much the length of a document does, in hundredths
UNIT = 1_000_000_000
FOCUS = 0.5  # share of a query's squared length that its heaviest terms must cover
SLACK = 1 + 1e-9  # bounds are computed in doubles and must never be too low
# Letters A-Z become small; all other ASCII characters but letters and digits separate terms.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def split_terms(text: str | None) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split() if text else []


class Counts(NamedTuple):
    """The known terms of some texts: each text's number of terms, and one entry for each term that a text holds."""
    sizes: np.ndarray
    text: np.ndarray
    term: np.ndarray
    times: np.ndarray


def count_terms(texts: pd.Series, numbers: dict[bytes, int]) -> Counts:
    sizes, keys = [], [np.zeros(0, np.int64)]
    for i, text in enumerate(texts):
        terms = split_terms(text)
        sizes.append(len(terms))
        found = np.fromiter(map(numbers.get, terms, repeat(-1)), np.int64, len(terms))
        keys.append(found[found >= 0] + i * len(numbers))
    entries, times = np.unique(np.concatenate(keys), return_counts=True)
    return Counts(np.array(sizes, np.int64), *np.divmod(entries, max(1, len(numbers))), times)


class Search:
    """Finds the best documents of one task for a block of queries."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, best: int):
        """`queries` holds the terms of each query, `weights` the weight of every term."""
        self.best = best
        self.queries = [terms[np.argsort(-weights[terms], kind="stable")] for terms in queries]
        self.roots = np.sqrt(weights)
        squares = [np.cumsum(weights[terms], dtype=float) for terms in self.queries]
        self.lengths = np.array([math.sqrt(s[-1]) if len(s) else 0.0 for s in squares])
        self.focus = [int(np.searchsorted(s, FOCUS * s[-1])) + 1 if len(s) else 0 for s in squares]
        self.rest = np.array([math.sqrt(max(0.0, s[-1] - s[n - 1])) if len(s) else 0.0 for s, n in zip(squares, self.focus)])
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]  # scores and ids, best first
        self.least = np.ones(len(queries))  # the score that a document must reach

    def add(self, ids: np.ndarray, lengths: np.ndarray, text: np.ndarray, term: np.ndarray, value: np.ndarray, score: np.ndarray) -> None:
        """One bucket: ids and vector lengths of its documents, and their entries: document, term, coordinate, and share of a score."""
        order = np.argsort(term, kind="stable")
        text, term, value, score = text[order], term[order], value[order], score[order]
        starts = np.searchsorted(term, np.arange(len(self.roots) + 1))
        for q in np.flatnonzero(self.lengths * lengths.max(initial=0.0) * SLACK >= self.least):
            terms, n = self.queries[q], self.focus[q]
            part, used = np.zeros(len(ids)), np.zeros(len(ids))
            for t in terms[:n]:
                at = slice(starts[t], starts[t + 1])
                part[text[at]] += self.roots[t] * value[at]
                used[text[at]] += value[at] ** 2
            most = part + self.rest[q] * np.sqrt(np.maximum(0.0, lengths ** 2 * SLACK - used))
            if (most * SLACK >= self.least[q]).any():
                self._keep(q, np.flatnonzero(most * SLACK >= self.least[q]), ids, text, score, starts)

    def _keep(self, q: int, rows: np.ndarray, ids: np.ndarray, text: np.ndarray, score: np.ndarray, starts: np.ndarray) -> None:
        total = np.zeros(len(ids), np.int64)
        for t in self.queries[q]:
            at = slice(starts[t], starts[t + 1])
            total[text[at]] += score[at]
        rows = rows[total[rows] >= self.least[q]]
        scores, docs = np.concatenate((self.found[q][0], total[rows])), np.concatenate((self.found[q][1], ids[rows]))
        order = np.lexsort((docs, -scores))[:self.best]
        self.found[q] = scores[order], docs[order]
        if len(order) == self.best:
            self.least[q] = scores[order[-1]]


def _search_block(docs: DataFrame, queries: list[Row], best: int) -> DataFrame:
    """(query, doc_id, score) of the best documents, `query` being a place in `queries`; some more than `best` a query."""
    terms = [list(dict.fromkeys(split_terms(row["text"]))) for row in queries]
    numbers = {term: i for i, term in enumerate(dict.fromkeys(t for own in terms for t in own))}

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding, texts, size = np.zeros(len(numbers), np.int64), 0, 0
        for batch in batches:
            counts = count_terms(batch["text"], numbers)
            holding += np.bincount(counts.term, minlength=len(numbers))
            texts, size = texts + int((counts.sizes > 0).sum()), size + int(counts.sizes.sum())
        yield pd.DataFrame({"term": np.arange(-2, len(numbers)), "n": np.concatenate(([texts, size], holding))})

    totals = {row["term"]: row["n"] for row in docs.select("text").mapInPandas(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    texts, size = totals.get(-2, 0), totals.get(-1, 0)
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * totals.get(i, 0) + 1))) for i in range(len(numbers))], np.int64)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = count_terms(batch["text"], numbers)
            long = 100 - LENGTH_SHARE + LENGTH_SHARE * counts.sizes * texts // max(1, size)
            share = UNIT * counts.times // (1000 * counts.times + SATURATION * long[counts.text])
            squares = np.bincount(counts.text, weights[counts.term] * share.astype(float) ** 2, len(batch))
            cuts = np.searchsorted(counts.text, np.arange(1, len(batch)))
            pieces = [[part.tobytes() for part in np.split(column, cuts)] for column in (counts.term.astype(np.int32), share)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "length": np.sqrt(squares), "terms": pieces[0], "shares": pieces[1]})

    def searched(buckets: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = Search([np.array([numbers[t] for t in own], np.int64) for own in terms], weights, best)
        for rows in buckets:
            term, share = (np.frombuffer(b"".join(rows[c]), kind) for c, kind in (("terms", np.int32), ("shares", np.int64)))
            text = np.repeat(np.arange(len(rows)), [len(t) // 4 for t in rows["terms"]])
            search.add(rows["doc_id"].to_numpy(np.int64), rows["length"].to_numpy(), text, term, search.roots[term] * share, weights[term] * share)
        scores, ids = map(np.concatenate, zip(*search.found))
        yield pd.DataFrame({"query": np.repeat(np.arange(len(terms)), [len(own) for own, _ in search.found]), "doc_id": ids, "score": scores})

    lengths = docs.where("doc_id IS NOT NULL").mapInPandas(vectors, "doc_id long, length double, terms binary, shares binary").where("length > 0")
    return lengths.sortWithinPartitions(F.desc("length")).mapInPandas(searched, "query int, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, best: int = BEST, query_chars: int = QUERY_CHARS) -> DataFrame:
    """(item_id, rank, doc_id, score) of the `best` highest-scoring rows of `docs` (doc_id, text) for each row of `queries`
    (item_id, text), all that score above 0 if there are fewer.

    Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased. A query's terms count once each. Rare terms weigh
    more; repeats in a document count less and less, and the less the longer the document is. Equal scores rank by doc_id.
    Rows without a doc_id are left out of the ranks but count in the statistics. Rows that repeat are documents, or queries,
    of their own. Null and empty texts match nothing. The queries pass through the driver in blocks of about
    `query_chars` characters, or one query if it is longer.
    """
    limit_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    size = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, found = size // query_chars + 1, []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        if rows:
            names = queries.sparkSession.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)], "query int, item_id long")
            order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
            ranked = _search_block(docs, rows, best).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            found.append(ranked.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, found) if found else queries.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents closest to each benchmark item, where copies of the item would stand first."""
    return search(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "benchmark"))
