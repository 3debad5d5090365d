"""Left joins whose left key is often NULL.

A hash shuffle sends every row with a NULL key to the same partition, so a left
join where many left rows have no key (postings without a place, alerts without
a search, names without a directory entry) would pile them into one task. Here
a NULL left key is replaced by a hash of its row that can never match a real
key. A retried task gives the same hash, so no row is lost or repeated. This spreads those rows evenly and still leaves them unmatched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Real keys are compared as text; no real key starts with this character.
_NO_MATCH_PREFIX = "\u0000"


def left_join_spread_nulls(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """`left` left-joined to `right` on left_key = right_key, NULL left keys spread
    over all partitions. The right key column is dropped from the result."""
    plain = [name for name, kind in left.dtypes if "variant" not in kind and "map" not in kind]
    spread = F.when(F.col(left_key).isNull(),
                    F.concat(F.lit(_NO_MATCH_PREFIX), F.xxhash64(*plain).cast("string"))
                    ).otherwise(F.col(left_key).cast("string"))
    lk = left.withColumn("_jk", spread)
    rk = right.withColumn("_jk", F.col(right_key).cast("string")).drop(right_key)
    return lk.join(rk, "_jk", "left").drop("_jk")
