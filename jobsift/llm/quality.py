"""Text quality from compression.

Two zstandard dictionaries are trained, one on texts labelled good and one on texts
labelled bad. A text resembles the class whose dictionary shrinks it more. The
normalised difference of the two compressed sizes becomes a probability by a rising
curve fitted on labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import excerpts, read_corpus, split_hash

SAMPLE_DOCS = 2000  # labelled documents taken per class: half for the dictionary, half for the curve
SAMPLE_CHARS, SAMPLE_PIECES = 2000, 8  # characters taken from each, in pieces from all over the text
DICTIONARY_BYTES = 1 << 16
CHUNK_BYTES = 1 << 11  # compressed on their own, so that the dictionary matters as much in long texts
THRESHOLD = 0.3


class Model(NamedTuple):
    good: bytes
    bad: bytes
    differences: np.ndarray  # points of the calibration curve, ascending
    probabilities: np.ndarray


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)


def size_difference(text: str | None, good: bytes, bad: bytes) -> float:
    """How much smaller the good dictionary makes the text than the bad one, as a share of both sizes."""
    data = (text or "").encode()
    chunks = [data[at:at + CHUNK_BYTES] for at in range(0, len(data), CHUNK_BYTES)]
    sizes = [sum(len(shrink(chunk)) for chunk in chunks) for shrink in (_compressor(good).compress, _compressor(bad).compress)]
    return (sizes[1] - sizes[0]) / max(1, sum(sizes))


def fit_curve(values: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising curve closest to the labels: neighbours whose means fall are merged until none do."""
    groups: list[list[float]] = []  # weight, weighted labels, weighted values
    for i in np.argsort(values, kind="stable"):
        groups.append([weights[i], weights[i] * labels[i], weights[i] * values[i]])
        while len(groups) > 1 and groups[-2][1] * groups[-1][0] >= groups[-1][1] * groups[-2][0]:
            last = groups.pop()
            groups[-1] = [a + b for a, b in zip(groups[-1], last)]
    weight, label, value = np.array(groups).T
    return value / weight, (label + 0.5) / (weight + 1)


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model | None:
    """A model from the texts of `docs` and the column `quality` (1 good, 0 bad) of `labels`, joined on doc_id.

    Takes at most `sample_docs` documents of each class, chosen by a hash of their id, and of each at most SAMPLE_CHARS
    characters from all over its text; the curve keeps the classes' true proportion. Null texts and labels are left
    out. Rows that share a doc_id count as one text. None if a class has fewer than 16 texts.
    """
    known = labels.where("quality IN (0, 1)").select("doc_id", "quality")
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    place = F.xxhash64("doc_id").alias("place")
    good, bad = (known.where(F.col("quality") == q).select("quality", "doc_id", place).distinct().orderBy("place", "doc_id").limit(sample_docs) for q in (1, 0))
    found = docs.where("text IS NOT NULL").join(good.union(bad), "doc_id").groupBy("quality", "place", "doc_id") \
        .agg(F.min(excerpts(F.col("text"), SAMPLE_CHARS, SAMPLE_PIECES)).alias("text")).collect()
    texts = {q: [r["text"] for r in sorted(found) if r["quality"] == q] for q in (1, 0)}
    if min(map(len, texts.values())) < 16:
        return None
    good, bad = (zstandard.train_dictionary(DICTIONARY_BYTES, [t.encode() for t in texts[q][::2]]).as_bytes() for q in (1, 0))
    unseen = {q: np.array([size_difference(t, good, bad) for t in texts[q][1::2]]) for q in (1, 0)}
    values, marks = np.concatenate([unseen[1], unseen[0]]), np.repeat([1.0, 0.0], [len(unseen[1]), len(unseen[0])])
    weights = np.where(marks == 1, counts[1] / len(unseen[1]), counts[0] / len(unseen[0])) * len(values) / (counts[0] + counts[1])
    return Model(good, bad, *fit_curve(values, marks, weights))


def score(text: Column, model: Model | None) -> Column:
    """The probability that a text is good. A null or empty text scores like one that both dictionaries shrink
    alike. Without a model every text scores 0.5."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.array([size_difference(t, model.good, model.bad) for t in texts], float)
            yield pd.Series(np.interp(found, model.differences, model.probabilities))

    return of(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labelled ones."""
    docs = read_corpus(spark, tables_dir)
    held_out = F.coalesce(split_hash(F.col("doc_id"), 5) == 0, F.lit(False))
    model = train(docs, read_corpus(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
