"""Where jobs write the next version of a table.

Plain Parquet has no MERGE, UPDATE or DELETE, so every maintenance job
computes the next snapshot of a table and writes it to a new folder. The
folders live under the cluster's shared checkpoint directory
(`spark.checkpoint.dir`), which every executor can reach; writing a snapshot
also cuts the lineage, so a lost executor recomputes from the written files,
not from the raw inputs.

Old versions stay until the storage's cleanup removes them. An erasure therefore lists those that
still hold erased rows in a register of retired versions; they can't be read through this module
any more, and the register tells the cleanup which folders to delete first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir


def store_root(spark: SparkSession, root: str | None = None) -> str:
    """The folder that holds written snapshots: `root` if given, else
    `<shared folder>/jobsift`."""
    if root:
        return root.rstrip("/")
    return shared_dir(spark) + "/jobsift"


class Snapshots:
    """Writes the next versions of tables for one run under a fresh folder."""

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        self.run_id = run_id or uuid.uuid4().hex
        self.base = f"{store_root(spark, root)}/run={self.run_id}"

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write `df` as the next version of table `name` and read it back with the
        same columns in the same order. `partition_by` lays the table out in one
        folder per value, so readers filtering on it skip the other folders."""
        path = self.path(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path).select(*df.columns)

    def replace_parts(self, df: DataFrame, name: str, partition_by: list[str]) -> DataFrame:
        """Write `df` into table `name`, replacing only the partitions that `df` has rows for, and read the table back."""
        path = self.path(name)
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)


def versions(spark: SparkSession, root: str | None = None) -> list[tuple[str, str]]:
    """(run, table) of every version that was written whole and isn't retired."""
    base = store_root(spark, root)
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/run=*/*/_SUCCESS")
    files = marks.getFileSystem(spark._jsc.hadoopConfiguration())
    written = {(f.getPath().getParent().getParent().getName()[len("run="):], f.getPath().getParent().getName()) for f in files.globStatus(marks) or []}
    register = f"{base}/retired_versions"
    if files.exists(spark._jvm.org.apache.hadoop.fs.Path(register)):
        written -= {(r.run, r.table_name) for r in spark.read.schema("run string, table_name string").parquet(register).distinct().collect()}
    return sorted(written)


def read_version(spark: SparkSession, run_id: str, name: str, root: str | None = None) -> DataFrame:
    """Table `name` as run `run_id` wrote it. Retired versions are refused."""
    if (run_id, name) not in versions(spark, root):
        raise ValueError(f"run {run_id} has no readable version of {name}")
    return spark.read.parquet(f"{store_root(spark, root)}/run={run_id}/{name}")


def retire_versions(spark: SparkSession, keys: DataFrame, tables: list[str], but_not: str, root: str | None = None) -> None:
    """Retire the versions of `tables` that hold any of `keys`, a DataFrame of one bigint column that all of them have; those
    that run `but_not` wrote stay. All versions are searched in one pass over that column."""
    base, column = store_root(spark, root), keys.columns[0]
    paths = [f"{base}/run={run}/{name}" for run, name in versions(spark, root) if name in tables and run != but_not]
    if not paths:
        return
    part = lambda n: F.regexp_extract("_metadata.file_path", "/run=([^/]+)/([^/]+)/", n)
    rows = spark.read.schema(f"{column} long").option("recursiveFileLookup", "true").parquet(*paths)
    held = rows.select(column, part(1).alias("run"), part(2).alias("table_name")).join(keys.distinct(), column, "left_semi")
    held.select("run", "table_name").distinct().coalesce(1).write.mode("append").parquet(f"{base}/retired_versions")
