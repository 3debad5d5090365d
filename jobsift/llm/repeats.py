"""Repeated passages: remove every word covered by a 20-word window seen earlier in the corpus.

Comparing every window of a corpus exactly would shuffle more data than the corpus
holds. So windows are first counted in a count-min sketch: each task sketches its own
documents, the sketches add up, and a window whose estimate is one is certainly unique.
Only the other windows are then grouped exactly. An estimate is never too low, so no
repeated window is lost.

The sketch is one row of 2^48 counters, of which only those in use are stored, so it grows
with the corpus instead of filling up. A window counts in the cell of its anchor, the
smallest hash among the word runs inside it. Equal windows have equal anchors, and
neighbouring windows mostly share theirs, so a document touches one cell for about seven
windows.

Both steps answer per document: counts and first owners are aggregated by hash and sent
to one owning document, never to all documents sharing a passage, so a passage found in
a third of the corpus costs each task one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import NULL_ID, limit_batches, read_corpus, split_words

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
CELL_BITS = 48
_MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd multiplier that spreads the bits of a hash


def _runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` consecutive hashes, built by doubling."""
    def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        mixed = (a ^ (a >> np.uint64(29))) * _MIX + b
        return (mixed ^ (mixed >> np.uint64(32))) * _MIX

    out, have, power, size = None, 0, hashes, 1
    while True:
        if length & size:
            out = power if out is None else joined(out[:len(hashes) - have - size + 1], power[have:])
            have += size
        if have == length:
            return out
        power = joined(power[:-size], power[size:])
        size *= 2


def _least(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of each run of `length` consecutive values."""
    size = 1
    while 2 * size <= length:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = length - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


class Windows:
    """The windows of one text: for each start a sketch cell and an exact hash of 96 bits in two parts."""

    def __init__(self, words: list[bytes], length: int):
        self.n_words, self.length = len(words), length
        if len(words) < length:
            self.cells = self.exact = np.zeros(0, np.int64)
            self.check = np.zeros(0, np.int32)
            return
        halves = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64).reshape(-1, 2)
        run = min(ANCHOR_WORDS, length)
        anchors = _least(_runs(halves[:, 0], run), length - run + 1)
        self.cells = (anchors & np.uint64((1 << CELL_BITS) - 1)).view(np.int64)
        self.exact = _runs(halves[:, 0], length).view(np.int64)
        self.check = (_runs(halves[:, 1], length) >> np.uint64(32)).astype(np.uint32).view(np.int32)

    def suspects(self, single: np.ndarray | None) -> np.ndarray:
        """Flags the windows that other documents may hold too: all but those whose cell counts one document."""
        return np.ones(len(self.cells), bool) if single is None else ~np.isin(self.cells, single)

    def repeated(self, single: np.ndarray | None, owned: np.ndarray | None) -> np.ndarray:
        """Flags the windows that start earlier too, in this text or in a smaller document."""
        first = np.zeros(len(self.exact), bool)
        first[np.unique(self.exact, return_index=True)[1]] = True
        return ~first | (self.suspects(single) & ~np.isin(self.exact, [] if owned is None else owned))

    def covered(self, windows: np.ndarray) -> np.ndarray:
        """Flags the words inside the flagged windows."""
        edges = np.zeros(self.n_words + 1, np.int64)
        starts = np.flatnonzero(windows)
        edges[starts] += 1
        edges[starts + self.length] -= 1
        return np.cumsum(edges[:-1]) > 0


def _listed(owners: DataFrame, name: str) -> DataFrame:
    return owners.groupBy("id").agg(F.collect_list("hash").alias(name))


def _concatenated(parts: list[tuple], names: tuple[str, ...]) -> pd.DataFrame:
    return pd.DataFrame({name: np.concatenate(arrays) for name, arrays in zip(names, zip(*parts))}, columns=names)


def remove_repeats(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """`docs` with the repeated words taken out of `text`, and n_words and n_removed (long) added.

    A word goes if it lies in a window of `length` words that also starts earlier: in a document with a
    smaller doc_id, or further up in the same one. Windows are judged on the texts as they came in. A text
    that loses words comes back as its kept words joined by single spaces; any other text is unchanged.

    A null text has no words and stays null. A null doc_id counts as the greatest. Rows that share a doc_id
    never remove each other's words. Other columns pass through, but incoming columns named n_words and
    n_removed are replaced.
    """
    limit_batches(docs.sparkSession)
    docs = docs.drop("n_words", "n_removed")
    columns = [f"c{i}" for i in range(len(docs.columns))]  # own names, so that no other column can clash
    doc_id, text = (columns[docs.columns.index(c)] for c in ("doc_id", "text"))
    rows = docs.toDF(*columns).withColumn("id", F.coalesce(F.col(doc_id).cast("long"), F.lit(NULL_ID)))

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [(np.zeros(0, np.int64),) * 2]
            for own, words in zip(batch["id"], map(split_words, batch[text])):
                cells = np.unique(Windows(words, length).cells)
                parts.append((cells, np.full(len(cells), own)))
            yield _concatenated(parts, ("hash", "id"))

    sketch = rows.select("id", text).mapInPandas(sketched, "hash long, id long") \
        .groupBy("hash").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    marked = rows.join(_listed(sketch.where("n = 1"), "single"), "id", "left")

    def suspected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64))]
            for own, words, single in zip(batch["id"], map(split_words, batch[text]), batch["single"]):
                windows = Windows(words, length)
                at = np.flatnonzero(windows.suspects(single))
                at = at[np.unique(windows.exact[at], return_index=True)[1]]
                parts.append((windows.exact[at], windows.check[at], np.full(len(at), own)))
            yield _concatenated(parts, ("hash", "check", "id"))

    owners = marked.mapInPandas(suspected, "hash long, check int, id long") \
        .groupBy("hash", "check").agg(F.min("id").alias("id"))

    @F.pandas_udf("text string, n_words long, n_removed long")
    def kept(texts: pd.Series, singles: pd.Series, owned: pd.Series) -> pd.DataFrame:
        out = []
        for value, single, own in zip(texts, singles, owned):
            words = split_words(value)
            windows = Windows(words, length)
            gone = windows.covered(windows.repeated(single, own))
            n = int(gone.sum())
            out.append((b" ".join(compress(words, ~gone)).decode() if n else value, len(words), n))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    # Marked so that Spark judges a text once, also when a filter uses the result.
    judged = marked.join(_listed(owners, "owned"), "id", "left").withColumn("kept", kept.asNondeterministic()(text, "single", "owned"))
    return judged.select(*(F.col("kept.text" if c == text else c).alias(name) for c, name in zip(columns, docs.columns)),
                         "kept.n_words", "kept.n_removed")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses to earlier copies, and the SHA-256 of its kept words."""
    found = remove_repeats(read_corpus(spark, tables_dir).select("doc_id", "text"))
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(words), 256).alias("kept_sha256"))
