"""Connected components of a link table, by alternating star contractions.

Each step replaces a node's links by links to its smallest neighbour, so chains
shorten geometrically and hubs never gather their members in one row. Every
step is written to the shared checkpoint folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One contraction over links (a, b) with a > b. Large star: each node ties its greater neighbours to the
    smallest node it knows. Small star: it ties itself and its smaller neighbours to the smallest of them."""
    if large:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("root"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a > b").union(least)
    return moved.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b): the smallest node reachable from it.

    Links may repeat, point either way or join a node to itself; a node that only has links to itself
    is its own component. Null ends are ignored.
    """
    ends = links.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b")
    now = checkpointed(ends.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while state != (state := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        now = checkpointed(_star(_star(now, large=True), large=False))
    found = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    alone = ends.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(found, "node", "left_anti")
    return found.union(alone.withColumn("component", F.col("node"))) \
        .union(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()) \
        .distinct()
