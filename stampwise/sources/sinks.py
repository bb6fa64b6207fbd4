"""Writers: idempotent appends and versioned snapshots.

Parquet tables cannot be updated in place, so a changed table is written as
a new version next to the old one, and an append first removes keys already
present so that rerunning a load adds nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampwise.session import new_output_path


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def append_new(df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()) -> DataFrame:
    """Append rows whose keys are not yet in the table at ``path``.

    Only the partitions the new rows fall in are read: their values (a few
    days per load) are collected and filter the existing table, which prunes
    its folders at listing time. Dynamic partition pruning would not help
    here, since it never prunes the right side of an anti-join.
    """
    spark = df.sparkSession
    fresh = df
    if path_exists(spark, path):
        parts = [c for c in partition_by if c not in keys]
        existing = spark.read.schema(df.schema).parquet(path)
        if len(partition_by) == 1:
            col = partition_by[0]
            touched = [r[0] for r in df.select(col).distinct().collect()]
            known = [v for v in touched if v is not None]
            cond = F.col(col).isin(known) if known else F.lit(False)
            if len(known) < len(touched):
                cond = cond | F.col(col).isNull()
            existing = existing.filter(cond)
        elif partition_by:
            existing = existing.join(df.select(*partition_by).distinct(), list(partition_by), "left_semi")
        fresh = df.join(existing.select(*keys, *parts), [*keys, *parts], "left_anti")
    if partition_by:
        # Rebalance on the partition columns: each output folder is written by
        # few tasks, and adaptive execution splits a folder that holds a large
        # share of the rows (a busy day) over several tasks.
        fresh = fresh.hint("rebalance", *partition_by)
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(fresh.schema).parquet(path)


def with_appended(df: DataFrame, path: str) -> DataFrame:
    """``df`` and what earlier runs appended to the table at ``path``, if it exists."""
    spark = df.sparkSession
    return df.unionByName(spark.read.schema(df.schema).parquet(path)) if path_exists(spark, path) else df


def write_version(df: DataFrame, base: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version folder under ``base`` and return its path.

    Earlier versions stay readable until a retention step retires them, so a
    job never overwrites the version it is reading.
    """
    path = f"{base.rstrip('/')}/version-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_out(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then neither recompute it nor lose it with an executor, and Spark knows its size when it plans joins.
    """
    spark = df.sparkSession
    path = new_output_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def older_versions(spark: SparkSession, base: str, keep: str) -> list[str]:
    """The version folders under ``base`` other than ``keep``: the copies to retire after an erasure.

    Nothing is deleted here; the folders are listed so the owner of the
    storage retires them under its own retention process.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    keep_name = keep.rstrip("/").rsplit("/", 1)[-1]
    return sorted(
        status.getPath().toString() for status in fs.listStatus(root)
        if status.getPath().getName().startswith("version-") and status.getPath().getName() != keep_name
    )


def run_id() -> str:
    return uuid.uuid4().hex
