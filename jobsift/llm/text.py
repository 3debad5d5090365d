"""Reading the corpus and splitting texts, shared by the corpus operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NULL_ID = 2**63 - 1  # where a null document id sorts: after every real one


BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1000


def limit_batches(spark: SparkSession) -> None:
    """Hand whole texts to Python workers in small batches, so that their memory stays small. A session that
    already asks for smaller batches keeps them."""
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))


def read_corpus(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def split_words(text: str | None) -> list[bytes]:
    """The words of `text` in UTF-8; none for a null text. `bytes.split` cuts at exactly the six white-space
    characters above, unlike `str.split`, which also cuts at Unicode spaces."""
    return text.encode().split() if text else []


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def split_hash(doc_id: Column, parts: int) -> Column:
    """Which of `parts` folds a document falls in, from its id alone."""
    return F.crc32(doc_id.cast("string")) % parts


def excerpts(text: Column, chars: int, pieces: int) -> Column:
    """At most `chars` characters of a text, in `pieces` pieces spread evenly over all of it; a text that is no longer comes back whole."""
    start = lambda i: F.floor(F.length(text).cast("long") * i / pieces).cast("int")
    piece = lambda i: F.substring(text, start(i) + 1, F.least(start(i + 1) - start(i), F.lit(chars // pieces)))
    return F.when(F.length(text) <= chars, text).otherwise(F.array_join(F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), piece), " "))
