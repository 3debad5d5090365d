"""Packing texts into padded batches with the least padding.

Texts are cut and measured in the tokens a model reads. The lengths of all pieces form
one histogram. Dynamic programming over it finds the bucket lengths that waste the
fewest padding tokens. Inside a bucket, pieces are dealt into batches of a fixed budget
of padded tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.store import Snapshots
from .text import limit_batches, read_corpus
from .token_counts import load_encoding

VOCABULARY = "byte_bpe_50k.tiktoken"  # in the folder that TOKENIZER_DIR names
MAX_TOKENS = 2048  # longer texts are cut into pieces of at most this length
LEAST_TOKENS = 8  # a shorter piece could be too short for a single character
BUCKETS = 16
BATCH_TOKENS = 1 << 15  # padded tokens in a batch
GROUP_BATCHES = 64  # batches dealt together; the last batch of each group may be short


def bucket_lengths(lengths: list[int], counts: list[int], buckets: int = BUCKETS) -> list[int]:
    """At most `buckets` lengths, the greatest of `lengths` included, to which rounding up wastes least.

    With `lengths` ascending, the waste of a bucket from after i up to j is lengths[j] * pieces - tokens. Each
    added bucket extends the best splits so far; for every j the best i is found over all splits at once.
    """
    length = np.array(lengths, np.int64)
    pieces = np.concatenate(([0], np.cumsum(counts)))
    tokens = np.concatenate(([0], np.cumsum(length * np.array(counts, np.int64))))
    waste = np.concatenate(([0.0], np.full(len(length), np.inf)))
    choices = []
    for _ in range(min(buckets, len(length))):
        best, choice = np.zeros(len(length) + 1), np.zeros(len(length) + 1, int)
        for j in range(1, len(length) + 1):
            total = waste[:j] + length[j - 1] * (pieces[j] - pieces[:j]) - (tokens[j] - tokens[:j])
            choice[j] = total.argmin()
            best[j] = total[choice[j]]
        waste = best
        choices.append(choice)
    ends, j = [], len(length)
    for choice in reversed(choices):
        if j:
            ends.append(int(length[j - 1]))
            j = choice[j]
    return ends[::-1]


@lru_cache(maxsize=4)
def _token_table(vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """For each token its bytes, and whether it is a space with the start of a word."""
    encoding = load_encoding(vocabulary)
    tokens = [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
    after = [t[1:].decode(errors="ignore")[:1] if t[:1] == b" " else "" for t in tokens]
    return np.array([len(t) for t in tokens]), np.array([bool(c) and not c.isspace() for c in after])


def cut_text(text: str | None, max_tokens: int, vocabulary: str) -> list[tuple[int, int, str]]:
    """(tokens before, tokens, text) of the pieces of a text, each counted as it reads on its own.

    Cuts fall before the space in front of a word, where they leave the tokens on both sides as they are. A
    stretch without such a place is cut between characters, and its pieces are counted anew.
    """
    if not text or not text.strip(" \t\n\v\f\r"):
        return []
    encode = load_encoding(vocabulary).encode_ordinary
    tokens = encode(text)
    if len(tokens) <= max_tokens:
        return [(0, len(tokens), text)]
    sizes, begins_word = _token_table(vocabulary)
    ends = np.concatenate(([0], np.cumsum(sizes[tokens])))
    words = np.concatenate(([0], np.flatnonzero(begins_word[tokens])))
    raw = text.encode()

    def character(at: int) -> int:
        """The last token up to `at` that starts with a whole character."""
        while at < len(tokens) and raw[ends[at]] & 0xC0 == 0x80:
            at -= 1
        return at

    pieces, before, start, start_exact = [], 0, 0, True
    while start < len(tokens):
        stop = min(start + max_tokens, len(tokens))
        exact = stop == len(tokens)
        if not exact:
            word = int(words[np.searchsorted(words, stop, "right") - 1])
            exact = word > start
            stop = word if exact else character(stop)
        piece, n = raw[ends[start]:ends[stop]].decode(), stop - start
        if not (start_exact and exact):
            while (n := len(encode(piece))) > max_tokens:
                stop, exact = character(stop - (n - max_tokens)), False
                piece = raw[ends[start]:ends[stop]].decode()
        pieces.append((before, n, piece))
        before, start, start_exact = before + n, stop, exact
    return pieces


def pack(docs: DataFrame, max_tokens: int = MAX_TOKENS, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS,
         vocabulary: str | None = None) -> DataFrame:
    """(doc_id, first_token, n_tokens, text, bucket, batch, slot): all text of `docs`, each part in exactly one row.

    A text of up to `max_tokens` tokens is one piece, unchanged; a longer one is cut. `first_token` counts the
    tokens of the pieces before. `bucket` is the length a piece is padded to, `batch` names its batch and `slot`
    its place there, from 0. A null text or one without words has no piece. Rows of repeated documents are pieces
    of their own. Other columns are not read.

    Tokens are those of the rank file `vocabulary`, which every executor must be able to open. The pieces are
    written to the session's shared folder once, so that no text is split into tokens twice.
    """
    if max_tokens < LEAST_TOKENS:
        raise ValueError(f"max_tokens must be at least {LEAST_TOKENS}")
    spark, path = docs.sparkSession, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    limit_batches(spark)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *piece) for i, text in enumerate(batch.column("text").to_pylist()) for piece in cut_text(text, max_tokens, path)]
            row, first, n, text = zip(*found) if found else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(first, pa.int64()), pa.array(n, pa.int64()), pa.array(text, pa.string())],
                ["doc_id", "first_token", "n_tokens", "text"])

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    sized = Snapshots(spark).write(
        docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, first_token long, n_tokens long, text string"), "pieces")
    histogram = sized.groupBy(F.col("n_tokens").alias("length")).agg(F.count("*").alias("n")).orderBy("length").collect()  # max_tokens rows at most
    ends = bucket_lengths([r["length"] for r in histogram], [r["n"] for r in histogram], buckets) or [max_tokens]
    slots = [max(1, batch_tokens // end) for end in ends]
    held = [sum(r["n"] for r in histogram if low < r["length"] <= end) for low, end in zip([0, *ends], ends)]
    groups = [-(-n // (s * GROUP_BATCHES)) or 1 for n, s in zip(held, slots)]

    def of_bucket(values: list[int]):
        """The value belonging to the first bucket that holds the piece."""
        found = F.lit(values[-1])
        for end, value in reversed(list(zip(ends[:-1], values[:-1]))):
            found = F.when(F.col("n_tokens") <= end, value).otherwise(found)
        return found

    place = F.xxhash64("doc_id", "first_token", "text")
    dealt = sized.withColumns({"bucket": of_bucket(ends), "group": F.pmod(place, of_bucket(groups)), "per_batch": of_bucket(slots)})
    order = Window.partitionBy("bucket", "group").orderBy(F.xxhash64(place), "doc_id", "first_token")
    at = F.row_number().over(order) - 1
    return dealt.withColumn("at", at).select(
        "doc_id", "first_token", "n_tokens", "text", "bucket",
        F.concat_ws("-", "bucket", "group", F.expr("at div per_batch")).alias("batch"), F.expr("at % per_batch").alias("slot"))


def packed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch and slot of every piece of every document."""
    return pack(read_corpus(spark, tables_dir)).drop("text")
