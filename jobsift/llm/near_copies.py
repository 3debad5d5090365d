"""Near-duplicate documents: SimHash fingerprints joined through Golay-code keys.

Each whole text gets a 64-bit fingerprint of its word shingles. Distinct
fingerprints within a few bits of each other meet under fuzzy hash keys, are
checked exactly, and are gathered into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from . import golay
from .components import connected_components
from .text import NULL_ID, limit_batches, read_corpus, split_words

SHINGLE_WORDS = 4
MAX_BITS = golay.MAX_DISTANCE
HASH_SEED = 42
CROWDED = 1 << 12  # fingerprints with one key from which the key is divided


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint: a bit is set if it is set in over half of the hashes of the text's shingles.

    A-Z are lower-cased; repeated shingles count each time. A text with fewer words than a shingle is one
    shingle; a text without words (or null) has fingerprint 0.
    """
    words = split_words(text)
    if not words:
        return 0
    joined = b" ".join(words).lower()
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], HASH_SEED) for a, b in
                       zip(starts, ends[shingle_words - 1:].tolist() or [ends[-1]])], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):  # 64 bytes a shingle at a time
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def document_key() -> tuple[Column, Column]:
    """What tells documents apart, even if their doc_id is null or repeated: doc_id (NULL_ID if null) and text_hash."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc_id"), F.xxhash64("text").alias("text_hash")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, print) for every row of `docs`; a null doc_id becomes NULL_ID; other columns are not read."""
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows[["doc_id", "text_hash"]].assign(print=[simhash(t, shingle_words) for t in rows["text"]])

    limit_batches(docs.sparkSession)
    return docs.select(*document_key(), "text").mapInPandas(of, "doc_id long, text_hash long, print long")


def _forest(prints: np.ndarray) -> list[np.ndarray]:
    """Links, at most one for each print, that connect distinct prints wherever steps of at most 4 bits do.

    Each print is compared only with those that nothing has reached yet, so a dense group costs little.
    """
    left, reached, links = prints[1:], [prints[:1]], []
    while reached:
        for one in reached.pop():
            near = np.bitwise_count(left ^ one) <= MAX_BITS
            if near.any():
                links.append(np.stack((np.full(near.sum(), one), left[near])))
                reached.append(left[near])
                left = left[~near]
        if not reached and len(left):
            reached, left = [left[:1]], left[1:]
    return links


def connect(prints: np.ndarray) -> list[np.ndarray]:
    """Links that connect the prints of one key. Of a crowded key only prints that agree in a fifth of the bits in which any differ are
    compared: at most 4 differing bits leave one fifth equal."""
    if len(prints) <= CROWDED:
        return _forest(prints)
    differing = np.flatnonzero([np.any((prints ^ prints[0]) >> b & 1) for b in range(64)])
    links = []
    for fifth in np.array_split(differing, MAX_BITS + 1):
        values = prints & np.bitwise_or.reduce(np.left_shift(1, fifth), initial=0)
        order = np.argsort(values, kind="stable")
        for group in np.split(prints[order], np.flatnonzero(np.diff(values[order])) + 1):
            links += _forest(group)
    return links


def _connected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links among the prints of each key, for rows in the order of the keys; a key may go on in the next batch."""
    def linked(parts: list[pd.DataFrame]) -> pd.DataFrame:
        key, prints = (np.concatenate([rows[c] for rows in parts]) for c in ("key", "print"))
        groups = np.split(prints, np.flatnonzero(np.diff(key)) + 1)
        links = np.concatenate([np.zeros((2, 0), np.int64), *(link for group in groups for link in connect(group))], axis=1)
        return pd.DataFrame({"a": links.max(0), "b": links.min(0)}).drop_duplicates()

    held: list[pd.DataFrame] = []
    for rows in batches:
        last = rows["key"] == rows["key"].iat[-1]
        if not last.all() or (held and held[-1]["key"].iat[-1] != rows["key"].iat[0]):
            yield linked([*held, rows[~last]])
            held = []
        held.append(rows[last])
    if held:
        yield linked(held)


def near_prints(prints: DataFrame) -> DataFrame:
    """Links (a, b), a > b, that connect the distinct fingerprints of column `print` as all pairs within 4 bits would.

    Fingerprints within 4 bits share a key. The rows are sorted by key, and each key gives at most a few links for each of its
    fingerprints, however many of them are near each other. A task holds the fingerprints of one key at a time, 16 bytes each.
    """
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), 5000):
                own = rows["print"].to_numpy(np.int64)[at:at + 5000]
                row, key = golay.block_keys(own)
                yield pd.DataFrame({"key": key, "print": own[row]})

    in_key = Window.partitionBy("key").orderBy("print")
    alone = F.lag("print").over(in_key).isNull() & F.lead("print").over(in_key).isNull()
    shared = prints.mapInPandas(keys, "key long, print long").withColumn("alone", alone).where("NOT alone").select("key", "print")
    return shared.mapInPandas(_connected, "a long, b long").distinct()


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id, text_hash, is_first) for every row of `docs`.

    `fingerprint` is written as 16 hexadecimal digits. `component_id` is the smallest doc_id that links of at
    most 4 differing bits reach. Equal fingerprints are joined once, not pair by pair. `is_first` marks one
    document of each group, by doc_id and the hash of its text. Null and empty texts share fingerprint 0 and link
    like any others; a null doc_id never names a group unless it is alone; repeated rows come back as often as
    they came, all of them first or none; an empty table gives an empty result.
    """
    found = checkpointed(fingerprints(docs, shingle_words))
    prints = checkpointed(found.groupBy("print").agg(F.min(F.struct("doc_id", "text_hash")).alias("least")))
    links = checkpointed(near_prints(prints.select("print")))
    groups = checkpointed(connected_components(links))
    linked = prints.join(groups, F.col("print") == F.col("node"))
    names = linked.groupBy("component").agg(F.min("least").alias("linked"))
    named = linked.join(names, "component").select("print", "linked")
    known = prints.join(named, "print", "left").select("print", F.coalesce("linked", "least").alias("first"))
    real_id = lambda doc_id: F.nullif(F.col(doc_id), F.lit(NULL_ID))
    return found.join(known, "print").select(
        real_id("doc_id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        real_id("first.doc_id").alias("component_id"), "text_hash",
        (F.struct("doc_id", "text_hash") == F.col("first")).alias("is_first"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-copy group of every document."""
    return near_copy_groups(read_corpus(spark, tables_dir))
