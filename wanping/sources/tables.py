"""Versioned Parquet tables with atomic replacement.

A table folder holds one sub-folder per committed version, named so that
names sort by commit time. Spark's committer writes `_SUCCESS` last, so a
version without it is an unfinished write and is never read. Replacing a
table writes a new version; readers switch to it in one step, and nothing is
deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of `path` and the path as a Hadoop Path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed version folders of a table, oldest first."""
    fs, root = file_system(spark, table_dir)
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith("v-"):
            if fs.exists(p.suffix("/_SUCCESS")):
                names.append(p.getName())
    return [f"{table_dir.rstrip('/')}/{n}" for n in sorted(names)]


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    versions = committed_versions(spark, table_dir)
    return versions[-1] if versions else None


def replace_table(df: DataFrame, table_dir: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet", options: dict | None = None) -> str:
    """Write `df` as the table's new current version and return its path."""
    name = f"v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{table_dir.rstrip('/')}/{name}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.options(**(options or {})).format(fmt).save(path)
    return path


def read_current(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    """The current version of a table, or None if it has none."""
    path = current_version(spark, table_dir)
    if path is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
