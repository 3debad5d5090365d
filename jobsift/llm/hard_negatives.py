"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Every anchor is compared with every row. The rows lie in blocks, and a task takes one block of
anchors and one of candidates at a time, so no task holds more than two blocks and their scores.
A tile of scores is one product of integer matrices by Strassen's recursion. Of each tile only the
best few rows of every anchor are kept; such short lists merge into the best over all tiles.

The positives come first, from products of rows with the same label only. They set the windows of
scores in which the second pass looks for negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed

SCALE = 256  # integer steps per unit of a component
ANCHOR_BLOCK, CANDIDATE_BLOCK = 1 << 10, 1 << 12  # rows, on average
LEAF = 32  # matrices this narrow are multiplied directly
EXACT_DOUBLE = 1 << 53  # doubles hold every whole number up to here
POSITIVES, NEGATIVES = 5, 3
WINDOW = (50, 95)  # score of a negative in hundredths of its positive's, from and to
LOWEST = np.iinfo(np.int64).min


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two integer matrices; in doubles, which are faster, where no sum can leave their exact range."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < EXACT_DOUBLE:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices from seven products of their quarters. Odd sides are padded with zeros."""
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return _direct(a, b)
    a, b = np.pad(a, ((0, rows % 2), (0, inner % 2))), np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1, p2, p3 = product(a11 + a22, b11 + b22), product(a21 + a22, b11), product(a11, b12 - b22)
    p4, p5 = product(a22, b21 - b11), product(a11 + a12, b22)
    p6, p7 = product(a21 - a11, b11 + b12), product(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the k highest allowed scores of each row, fewer if there are fewer. The first column wins a tie."""
    left, every = np.where(allowed, scores, LOWEST), np.arange(len(scores))
    rows, columns = [], []
    for _ in range(min(k, scores.shape[1])):
        at = left.argmax(1)
        found = left[every, at] > LOWEST
        rows.append(every[found])
        columns.append(at[found])
        left[every, at] = LOWEST
    return np.concatenate(rows or [every[:0]]), np.concatenate(columns or [every[:0]])


def integer_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, vector) with every component x as floor(scale * x), leaving out rows that can't be compared: those
    with a null id, label or vector, or with a null or non-finite component. Of rows that share an id one stays, the
    smallest by label and vector."""
    parts = F.transform(F.col("embedding"), lambda x: x.cast("double"))
    usable = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable)
    vector = F.transform(parts, lambda x: F.floor(x * scale))
    return rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("vector")) \
        .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def _matrix(rows: pd.Series, width: int, fill: int) -> bytes:
    """Lists of whole numbers as the rows of a matrix, short ones ending in `fill`."""
    out = np.full((len(rows), width), fill, np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out.tobytes()


def _blocks(rows: DataFrame, count: int, name: str, lists: tuple[str, ...] = ("vector",)) -> DataFrame:
    """`rows` dealt into `count` blocks by a hash of their ids: a row for each block, with its ids in ascending order, its
    labels, and each column of `lists` as a matrix. Short vectors end in zeros, as their missing components count."""
    def packed(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("vec_id")
        flat = {c: [block[c].to_numpy(np.int64).tobytes()] for c in ("vec_id", "label")}
        return pd.DataFrame({name: [int(block[name].iloc[0])], **flat,
                             **{c: [_matrix(block[c], max(map(len, block[c])), 0 if c == "vector" else -1)] for c in lists}})

    schema = f"{name} long, vec_id binary, label binary, " + ", ".join(f"{c} binary" for c in lists)
    dealt = rows.select("vec_id", "label", *lists, F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(name))
    return dealt.groupBy(name).applyInPandas(packed, schema)


def _tiles(anchors: DataFrame, candidates: DataFrame, blocks: int) -> DataFrame:
    """Every block of anchors, its columns named a_..., beside every block of candidates, a pair a row."""
    own = [F.col(c).alias(f"a_{c}") for c in anchors.columns]
    sides = anchors.select(*own, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    return sides.repartition(blocks, "block").join(candidates.repartition(blocks, "block"), "block")


def _of_tiles(mine: Callable[..., Iterator[pd.DataFrame]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Hands each tile to `mine` as matrices: ids, labels and vectors of the anchors, those of the candidates, and the
    anchors' positives if they are known."""
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tile in batch.to_dict("records"):
                arrays = {c: np.frombuffer(v, np.int64) for c, v in tile.items() if isinstance(v, bytes)}
                a, b = arrays["a_vector"].reshape(len(arrays["a_vec_id"]), -1), arrays["vector"].reshape(len(arrays["vec_id"]), -1)
                width = min(a.shape[1], b.shape[1])  # what only one side has meets zeros
                yield from mine(arrays["a_vec_id"], arrays["a_label"], a[:, :width], arrays["vec_id"], arrays["label"], b[:, :width].T,
                                arrays.get("a_positives"))
    return of


def _best_of_all(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The k best rows of each key over all tiles, numbered by `rank`. Every task cuts its own lists before they are exchanged."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(embeddings: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where `anchors`, a condition
    on vec_id, holds.

    `embeddings` has vec_id, label and embedding; see `integer_vectors` for rows that take no part. A score is the inner
    product of two integer vectors. The positives of an anchor are its `positives` highest-scoring other rows of the same label. For each, the
    negatives are the `negatives` highest-scoring rows of other labels whose score lies in the window, given in
    hundredths of the positive's score; a positive with a score below zero has none. Ties go to the smaller vec_id. All of them are
    returned where there are fewer. An empty table gives an empty result.
    """
    def same_label(own, own_labels, a, ids, labels, b, _):
        for label in np.intersect1d(own_labels, labels):
            mine, theirs = np.flatnonzero(own_labels == label), np.flatnonzero(labels == label)
            scores = product(a[mine], b[:, theirs])
            rows, columns = best(scores, own[mine][:, None] != ids[theirs], positives)
            yield pd.DataFrame({"anchor_id": own[mine][rows], "other_id": ids[theirs][columns], "score": scores[rows, columns]})

    def in_window(own, own_labels, a, ids, labels, b, known):
        scores, differs = product(a, b), own_labels[:, None] != labels
        pairs = known.reshape(len(own), -1, 2)
        for nth in range(pairs.shape[1]):
            positive, reached = pairs[:, nth].T
            low, high = -(-window[0] * reached // 100), window[1] * reached // 100
            rows, columns = best(scores, differs & (scores >= low[:, None]) & (scores <= high[:, None]), negatives)
            yield pd.DataFrame({"anchor_id": own[rows], "positive_id": positive[rows], "positive_score": reached[rows],
                                "other_id": ids[columns], "score": scores[rows, columns]})

    vectors = checkpointed(integer_vectors(embeddings))
    asking = vectors.where(anchors)
    blocks, own_blocks = (max(1, -(-rows.count() // size)) for rows, size in ((vectors, CANDIDATE_BLOCK), (asking, ANCHOR_BLOCK)))
    candidates = checkpointed(_blocks(vectors, blocks, "block"))

    near = _tiles(_blocks(asking, own_blocks, "part"), candidates, blocks) \
        .mapInPandas(_of_tiles(same_label), "anchor_id long, other_id long, score long")
    known = _best_of_all(near, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("vec_id")) \
        .agg(F.flatten(F.collect_list(F.array("other_id", "score"))).alias("positives"))
    hard = _tiles(_blocks(asking.join(known, "vec_id"), own_blocks, "part", ("vector", "positives")), candidates, blocks) \
        .mapInPandas(_of_tiles(in_window), "anchor_id long, positive_id long, positive_score long, other_id long, score long")
    return _best_of_all(hard, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
