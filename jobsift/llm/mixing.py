"""Mixing sources to target weights.

Each source's documents lie end to end on a line of words, in an order that a hash
shuffles. A source gives the words from the start of its line up to its target,
beginning again at the end of the line. The line is cut into blocks, and a splitting
tree deals them to output shards: at each node a multivariate hypergeometric draw
decides how many blocks of each source go left, so every shard is a fair sample and
the quotas stay exact. Documents stay whole, but for the one at which a source stops.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sequence import prefix_offsets
from .text import WORD_PATTERN, read_corpus, word_count

WEIGHTS = (5, 2, 1)  # of the sources in code-point order, repeating
SHARE = 1.5  # words of the mix, as a multiple of the words of all sources
MOST_PASSES = 2  # how often a document may be taken
BLOCK_WORDS = 1 << 14
SHARD_BLOCKS = 1 << 8
SEED = 42


def share_out(sizes: list[int], weights: list[float], total: float, most_passes: int = MOST_PASSES) -> list[float]:
    """Target of each source: `total` shared by weight, where a source stops at `most_passes` times its size
    and its excess is shared again by weight among the others."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit >= most_passes * sizes[i]}
        for i in full or open_:
            targets[i] = float(most_passes * sizes[i]) if full else weights[i] * unit
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def shard_quotas(blocks: np.ndarray, shards: int, shard: int, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """(first block, number of blocks) of each source in one shard, found by walking down the splitting tree.

    Every walk repeats the draws of the nodes it passes, so shards agree without speaking to each other.
    """
    first, left_over, low, high = np.zeros_like(blocks), blocks.copy(), 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        draws = int(left_over.sum()) * (middle - low) // (high - low)
        node = np.random.default_rng([seed, low, high])
        left = node.multivariate_hypergeometric(left_over, draws, method="marginals")
        if shard < middle:
            left_over, high = left, middle
        else:
            first, left_over, low = first + left, left_over - left, middle
    return first, left_over


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """(doc_id, source, size, copies, source_size, target, draws) for each distinct document of `docs`.

    `size` is the number of words. `draws` lists, for each time the document is taken, the shard, the words
    taken and a shuffled position in the shard. Rows equal in doc_id, source and size count as `copies` of one
    document and share its draws. A null source is a source of its own, the last. A null text has no words;
    a document without words is never drawn. The table of sources, one row each, passes through the driver.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "source", word_count(F.col("text")).alias("size")) \
        .groupBy("doc_id", "source", "size").agg(F.count("*").alias("copies")).withColumn("words", F.col("size") * F.col("copies"))
    order = [F.col("source").asc_nulls_last(), F.xxhash64("doc_id", F.lit(SEED)), "doc_id", "size"]
    line = prefix_offsets(rows, order, "words", "place")
    sources = line.groupBy("source").agg(F.sum("words").alias("source_size")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["source_size"] for r in sources]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes))
    blocks = np.array([-(-round(t) // BLOCK_WORDS) for t in targets], np.int64)
    shards = max(1, round(int(blocks.sum()) / SHARD_BLOCKS))

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                for k, (first, n) in enumerate(zip(*shard_quotas(blocks, shards, int(shard)))):
                    yield pd.DataFrame({"source_no": k, "block": np.arange(first, first + n), "shard": shard})

    spark = docs.sparkSession
    dealt_blocks = spark.range(shards).mapInPandas(dealt, "source_no int, block long, shard long")
    starts = np.cumsum([0, *sizes]).tolist()
    facts = spark.createDataFrame([(r["source"], k, sizes[k], starts[k], targets[k]) for k, r in enumerate(sources)],
                                  "source string, source_no int, source_size long, starts long, target double")
    placed = line.join(facts, line["source"].eqNullSafe(facts["source"])).drop(facts["source"])
    passes = placed.withColumn("pass", F.explode(F.array(*map(F.lit, range(MOST_PASSES))))) \
        .withColumn("at", F.col("place") - F.col("starts") + F.col("pass") * F.col("source_size")) \
        .withColumn("taken", F.least("words", F.round("target").cast("long") - F.col("at"))) \
        .withColumn("block", F.when(F.col("taken") > 0, F.expr(f"at div {BLOCK_WORDS}"))
                    .otherwise(-1 - F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32))))  # no such block: spreads the rows left out
    draw = F.struct("shard", F.expr("taken div copies").alias("words"), F.xxhash64("doc_id", "pass").alias("position"))
    return passes.join(dealt_blocks, ["source_no", "block"], "left") \
        .groupBy("doc_id", "source", "size", "copies", "source_size", "target") \
        .agg(F.sort_array(F.collect_list(F.when(F.col("shard").isNotNull(), draw))).alias("draws"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """The mix itself: a row of `docs` for each time it is drawn, with its `shard` added; each shard is shuffled.

    A document at which its source stops keeps only its first words. An incoming column `shard` is replaced.
    """
    docs = docs.drop("shard")
    names = [f"c{i}" for i in range(len(docs.columns))]  # own names, so that no other column can clash
    doc_id, source, text = (names[docs.columns.index(c)] for c in ("doc_id", "source", "text"))
    rows = docs.toDF(*names).withColumn("words", word_count(F.col(text)))
    plan = plan_mix(docs, weights, share).where("size(draws) > 0").select("doc_id", "source", "size", "draws")
    same = F.col(doc_id).cast("long").eqNullSafe(F.col("doc_id")) & F.col(source).eqNullSafe(F.col("source"))
    drawn = rows.join(plan, same & (F.col("words") == F.col("size"))).select(*names, "words", F.explode("draws").alias("draw"))
    head = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)), 1, F.col("draw.words").cast("int")), " ")
    mixed = drawn.withColumn(text, F.when(F.col("draw.words") < F.col("words"), head).otherwise(F.col(text)))
    return mixed.repartition("draw.shard").sortWithinPartitions("draw.shard", "draw.position") \
        .select(*(F.col(c).alias(name) for c, name in zip(names, docs.columns)), F.col("draw.shard").alias("shard"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the standard mix takes."""
    plan = plan_mix(read_corpus(spark, tables_dir))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, draw: total + draw["words"])
    return plan.select("doc_id", "size", "source_size", "target", taken.alias("taken"),
                       F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")).drop("copy")
