"""Token totals kept up to date by changes, never by recounting the corpus.

A change holds a document as it was and as it is now. Counting both sides with opposite
signs covers inserts, deletes and revisions alike, and the signed counts of a batch add
up to one small table by source, language and tokenizer version. A commit stores that
table once per batch name; totals are the sum over all committed batches.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ("source", "lang", "tokenizer")
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"
# How the byte-pair vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(path), special_tokens={})


def bpe_counter(path: str) -> Callable[[Column], Column]:
    """Counts tokens by the rank file at `path`, which every executor must be able to open. Null has none."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encoding = load_encoding(path)
        return pd.Series([len(encoding.encode_ordinary(t)) if t else 0 for t in texts], dtype="int64")

    return count


def signed_totals(changes: DataFrame, tokenizer: str, count: Callable[[Column], Column]) -> DataFrame:
    """The change of the totals that `changes` (before, after) bring, by source, language and tokenizer version.

    `before` and `after` are structs of source, lang and text: a null `before` is an insert, a null `after` a
    delete, and two values are a revision, which may also move a document between sources or languages. Null
    sources and languages are groups of their own. Groups whose totals don't change are left out.
    """
    sides = F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("doc")), F.struct(F.lit(1).alias("sign"), F.col("after").alias("doc")))
    rows = changes.select(F.explode(sides).alias("side")).where("side.doc IS NOT NULL") \
        .select("side.sign", "side.doc.source", "side.doc.lang", count(F.col("side.doc.text")).alias("n"))
    return rows.groupBy("source", "lang").agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("n")).alias("tokens")) \
        .where("documents <> 0 OR tokens <> 0").select("source", "lang", F.lit(tokenizer).alias("tokenizer"), "documents", "tokens")


class TokenLedger:
    """Committed batches under one folder on storage that all executors share.

    A batch is written to a folder of its own, then a marker file named after the batch is created, which names
    the folder. Creating the marker succeeds once only: a batch committed again, by a retry or by another
    writer, changes nothing, and a folder without a marker is never read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def committed(self) -> DataFrame:
        """(batch, folder) of every committed batch."""
        markers = f"{self.root}/commits"
        if not self._files.exists(self._path(markers)):
            return self.spark.createDataFrame([], "batch string, folder string")
        return self.spark.read.schema("batch string, folder string").json(markers)

    def commit(self, batch: str, totals: DataFrame) -> bool:
        """Store a batch's signed totals. Returns False, changing nothing, if the batch is committed already."""
        marker = self._path(f"{self.root}/commits/{base64.urlsafe_b64encode(batch.encode()).decode()}.json")
        if self._files.exists(marker):
            return False
        folder = uuid.uuid4().hex
        totals.coalesce(1).write.parquet(f"{self.root}/batches/folder={folder}")
        line = self.spark.range(1).select(F.to_json(F.struct(F.lit(batch).alias("batch"), F.lit(folder).alias("folder")))).first()[0]
        try:
            out = self._files.create(marker, False)
        except Exception:
            if self._files.exists(marker):  # another writer was first
                return False
            raise
        out.write(bytearray((line + "\n").encode()))
        out.close()
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer version over all committed batches."""
        batches = self.committed()
        if batches.isEmpty():
            return self.spark.createDataFrame([], TOTALS)
        stored = self.spark.read.schema(f"{TOTALS}, folder string").parquet(f"{self.root}/batches")
        return stored.join(batches.select("folder"), "folder", "left_semi").groupBy(*KEYS) \
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 OR tokens <> 0")
