"""Input tables: where they live and how they are read.

Every job reads Parquet tables named below from one root folder. Reads are
lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "sale_records", "broker_listings", "feed_a_responses", "feed_b_pages",
    "metro_exits", "district_shapes", "valuation_requests", "budget_requests",
    "feed_a_pages", "feed_b_api_responses", "feed_b_saved_pages",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Tables whose rows carry raw text (HTML pages, JSON responses, free-text
# listing fields) that the jobs parse at some CPU cost per row.
PARSED_TABLES = ("broker_listings", "feed_a_responses", "feed_b_pages", "feed_a_pages", "feed_b_api_responses", "feed_b_saved_pages")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from `root`; raw-text tables are spread over the cores."""
    df = spark.read.parquet(table_path(root, name))
    return spread(df) if name in PARSED_TABLES else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a thin scan over the session's cores before per-row parsing.

    A table stored as a few large, unsplittable row groups scans in only a
    few tasks, so the text parsing that follows would use a few cores. When
    the scan has fewer splits than the session has cores, rows are dealt
    round-robin to one partition per core. A large table already scans in
    many splits and is left as it is, without a shuffle. Filters and column
    pruning still reach the scan through the repartition.
    """
    cores = max(int(df.sparkSession.sparkContext.defaultParallelism), 1)
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def source_row_id() -> Column:
    """A stable id of the input row: file hash in the high bits, row index low.

    It does not depend on partitioning or scheduling, so reruns over the same
    files give the same ids.
    """
    file_part = F.pmod(F.xxhash64(F.col("_metadata.file_path")), F.lit(1 << 30))
    return (file_part * F.lit(1 << 32) + F.col("_metadata.row_index")).cast("bigint")


def read_listings(spark: SparkSession, root: str) -> DataFrame:
    """broker_listings with `listing_id`, a stable id per input row."""
    df = spark.read.parquet(table_path(root, "broker_listings"))
    return spread(df.withColumn("listing_id", source_row_id()))
