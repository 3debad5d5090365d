"""Dense 1-based ordinals over a whole table without a single-partition window.

`row_number()` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted on the ordering keys, each
row gets its position inside its partition, and a per-partition offset (one
row per partition, so its size is bounded by the partition count) is added.
The sorted, tagged rows are checkpointed to the shared checkpoint folder so
that the counts and the rows come from the same materialization.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def ordinal(df: DataFrame, order: list[Column | str], name: str = "seq", start: int | Column = 1,
            partitions: int | None = None) -> DataFrame:
    """Add `name` = start + the row's position under `order` (keys must be unique)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono"))
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total is a tiny single-task window.
    offsets = counts.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_part", F.coalesce(F.col("_off"), F.lit(0)).alias("_off"))
    out = tagged.join(F.broadcast(offsets), "_part")
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return out.withColumn(name, (start_col + F.col("_off") + local).cast("long")).drop("_part", "_mono", "_off")


def prefix_offsets(df: DataFrame, order: list[Column | str], weight: str, name: str = "_offset",
                   partitions: int | None = None) -> DataFrame:
    """Add `name` = the sum of `weight` over all rows ordered before this one.

    Meant for small per-group tables (one row per page, per pull): rows are range
    partitioned on `order`, each partition computes its running sum, and one
    offset per partition (a table bounded by the partition count) is added.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).select("*", F.spark_partition_id().alias("_part"))
    ranged = ranged.checkpoint(eager=True)
    w = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(w), F.lit(0)))
    totals = ranged.groupBy("_part").agg(F.sum(weight).alias("_tot"))
    # One row per partition: the running total is a tiny single-task window.
    part_off = totals.withColumn(
        "_poff", F.coalesce(F.sum("_tot").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0))).select("_part", "_poff")
    out = local.join(F.broadcast(part_off), "_part")
    return out.withColumn(name, (F.col("_poff") + F.col("_local")).cast("long")).drop("_part", "_poff", "_local")


def grouped_ordinal(df: DataFrame, group: list[str], order: list[Column | str], name: str = "rank",
                    partitions: int | None = None) -> DataFrame:
    """Add `name` = 1-based position of each row within its group under `order`
    (the group's rows ordered by `order`, whose keys must be unique per group).

    A window partitioned by the group would put a hot group, one user with a
    third of all rows say, into a single task. Here the rows are range
    partitioned on (group, order), so a hot group spans many partitions; each
    row's rank is its position inside its partition plus the group's rows in
    earlier partitions, from a table with one row per (partition, group).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group, *order]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = ranged.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono"))
    tagged = tagged.checkpoint(eager=True)
    firsts = tagged.groupBy("_part", *group).agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # At most one row per partition for any group, so this window stays small.
    w = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    out = tagged.join(firsts, ["_part", *group], "inner")
    rank = F.col("_before") + (F.col("_mono") - F.col("_first")) + 1
    return out.withColumn(name, rank.cast("long")).drop("_part", "_mono", "_first", "_before")
