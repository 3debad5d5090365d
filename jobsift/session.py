"""A SparkSession configured for these jobs.

Adaptive query execution re-plans joins and splits skewed partitions at run
time; the session time zone is pinned so that text timestamps and zoneless
timestamps agree. On a cluster, pass the cluster's own master and shared
checkpoint folder; locally, a checkpoint folder is only set when none is given.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

BASE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "jobsift",
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**BASE_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if not spark.conf.get("spark.checkpoint.dir", None) and master.startswith("local"):
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="jobsift-ckpt-"))
    if spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key, the last value winning, as JSON parsers commonly do. By default Spark reads
    no part of a body that holds such an object."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`), else a
    folder under the SQL warehouse, which a cluster keeps on shared storage."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_jobsift_checkpoints"
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make `DataFrame.checkpoint` usable: point the context at the shared folder
    when it has no checkpoint directory yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize `df` once in the shared checkpoint folder, cutting its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
