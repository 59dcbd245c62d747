"""Parquet stores that are updated by key, safely and repeatably, without
deleting anything.

Spark cannot overwrite a path it is reading in the same job, a job may be
stopped between two writes, and a store handed to the library belongs to
its owner, so nothing here removes files. Two layouts are used:

* **append-only tables** (``append_new``): rows are appended after an anti
  join on their key, so a rerun after a stop appends nothing twice;
* **versioned tables** (``replace_by_key``): every change is written as a
  new ``version=N`` folder holding the complete new content of each
  partition it touches. Readers (``read_latest``) keep, per partition, the
  rows of its newest version. A version counts once its marker file is
  there, which is written last; what a stopped write left is never read,
  and its number isn't used again.

Merged results are cut from their lineage with ``checkpoint()`` (in the
session's shared checkpoint folder) before they are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.session import cut_lineage

VERSION = "version"
MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one visible data file."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return False
    root_depth = len(hpath.toUri().getPath().rstrip("/").split("/"))
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        segments = files.next().getPath().toUri().getPath().split("/")[root_depth:]
        if not any(seg.startswith(("_", ".")) for seg in segments):
            return True
    return False


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if exists(spark, path) else None


# Append-only tables ------------------------------------------------------------

def append_new(spark: SparkSession, incoming: DataFrame, path: str, key_cols: list[str],
               partition_cols: list[str] | None = None) -> DataFrame:
    """Append only rows whose key is not stored yet and return them. After a
    stop, running again appends nothing twice."""
    stored = read_or_none(spark, path)
    fresh = incoming if stored is None else incoming.join(stored.select(*key_cols), key_cols, "left_anti")
    fresh = cut_lineage(fresh, required=True)
    writer = fresh.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    return fresh


# Versioned tables ------------------------------------------------------------------

def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Numbers of all versions in order, and whether each is complete."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return {}
    names = {status.getPath().getName(): status.getPath() for status in fs.listStatus(hpath) if status.isDirectory()}
    numbers = sorted(int(name.split("=", 1)[1]) for name in names if name.startswith(f"{VERSION}="))
    return {n: fs.exists(_fs(spark, f"{names[f'{VERSION}={n}'].toString()}/{MARKER}")[1]) for n in numbers}


def read_latest(spark: SparkSession, path: str, partition_cols: list[str]) -> DataFrame | None:
    """Current content: per partition, the rows of its newest version."""
    versions = [n for n, complete in _versions(spark, path).items() if complete and exists(spark, f"{path.rstrip('/')}/{VERSION}={n}")]
    if not versions:
        return None
    every = spark.read.option("basePath", path).option("mergeSchema", "true").parquet(
        *[f"{path.rstrip('/')}/{VERSION}={v}" for v in versions])
    if partition_cols:
        newest = every.groupBy(*partition_cols).agg(F.max(VERSION).alias(VERSION))
        every = every.join(newest, [*partition_cols, VERSION], "left_semi")
    else:
        every = every.where(F.col(VERSION) == F.lit(versions[-1]))
    return every.drop(VERSION)


def read_unversioned(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of the Parquet files that lie in ``path`` itself, outside all versions."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    files = [status.getPath().toString() for status in fs.listStatus(hpath)
             if status.isFile() and status.getPath().getName().endswith(".parquet")]
    return spark.read.parquet(*files) if files else None


def write_version(spark: SparkSession, content: DataFrame, path: str, partition_cols: list[str]) -> int:
    """Write ``content`` as the next version; returns its number."""
    version = max(_versions(spark, path), default=0) + 1
    writer = content.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    folder = f"{path.rstrip('/')}/{VERSION}={version}"
    writer.parquet(folder)
    fs, marker = _fs(spark, f"{folder}/{MARKER}")
    fs.create(marker).close()
    return version


def replace_by_key(spark: SparkSession, incoming: DataFrame, path: str, partition_cols: list[str],
                   key_cols: list[str]) -> int:
    """Upsert whole rows: each partition ``incoming`` touches gets a new
    version holding its stored rows whose key is not incoming plus the
    incoming rows. Partitions not touched are neither read nor written."""
    stored = read_latest(spark, path, partition_cols)
    if stored is not None:
        kept = stored
        if partition_cols:
            kept = kept.join(incoming.select(*partition_cols).distinct(), partition_cols, "left_semi")
        kept = kept.join(incoming.select(*key_cols).distinct(), key_cols, "left_anti")
        # New columns are allowed: rows carried over get nulls in them.
        merged = kept.unionByName(incoming, allowMissingColumns=True)
    else:
        merged = incoming
    merged = cut_lineage(merged, required=True)
    if partition_cols:
        merged = merged.hint("rebalance", *partition_cols)
    return write_version(spark, merged, path, partition_cols)


def replace_partitions(spark: SparkSession, content: DataFrame, path: str, partition_cols: list[str]) -> int:
    """New version holding exactly the partitions present in ``content``."""
    return write_partitions(spark, cut_lineage(content, required=True), path, partition_cols)


def write_partitions(spark: SparkSession, content: DataFrame, path: str, partition_cols: list[str]) -> int:
    """``replace_partitions`` for content that doesn't come from ``path`` and is
    needed only once, so that no intermediate copy of it is written."""
    return write_version(spark, content.hint("rebalance", *partition_cols), path, partition_cols)
