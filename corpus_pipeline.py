"""The corpus pipeline: from raw documents to padded training batches.

Each stage takes the documents that the stage before it kept. `run` applies them in
order and writes every stage's result to the session's shared folder, so that a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.language import UNKNOWN, identify, reference_texts
from jobsift.llm.mixing import mix_documents
from jobsift.llm.near_copies import document_key, near_copy_groups
from jobsift.llm.packing import pack
from jobsift.llm.repeats import remove_repeats
from jobsift.llm.text import NULL_ID, read_corpus
from jobsift.plans.store import Snapshots


def _changed(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of the documents table, with the length of the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no known language (null, or without letters) and set `lang` to the predicted language."""
    found = docs.withColumn("lang", identify(F.col("text"), reference_texts(docs))["lang_pred"])
    return found.where(F.col("lang") != UNKNOWN).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, once: the one with the smallest doc_id. Different texts
    stay even if they share a doc_id or have none."""
    groups = near_copy_groups(docs)
    first = groups.where("is_first").select(F.coalesce("doc_id", F.lit(NULL_ID)).alias("doc_id"), "text_hash").distinct()
    rows = docs.select(*document_key(), F.struct("*").alias("doc"))
    return rows.join(first, ["doc_id", "text_hash"]).dropDuplicates(["doc_id", "text_hash"]).select("doc.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out the words of passages that an earlier document holds; a document left without words goes."""
    kept = remove_repeats(docs).where("n_words > n_removed")
    return _changed(kept, docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by their sources' weights: some twice, some not at all."""
    return _changed(mix_documents(docs), docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the texts into pieces and lay them out in padded batches."""
    return pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("mix", mix_sources),
    ("pack", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in `sf_dir` and return the packed batches."""
    docs, store = read_corpus(spark, sf_dir), Snapshots(spark)
    for name, stage in STAGES:
        docs = store.write(stage(spark, docs, sf_dir), name)
    return docs
