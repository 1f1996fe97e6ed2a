"""First sightings of broker B serials while crawl rows arrive.

Arriving rows are appended by Spark's file sink, which commits each micro-batch
once. Reading picks the first row of each serial in crawl order, so an earlier
page that arrives late still wins, as in the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanping.operators import listings as L
from wanping.streaming.common import prepare, run_until_drained

COLUMNS = ["source", "district", "listing_ref", "page_no", "pos", "title", "price_wan", "scraped_at"]


def run_dedup_stream(spark: SparkSession, rows_stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Append the broker's rows that have arrived; later runs with the same folders go on from there."""
    prepare(spark)
    rows = rows_stream.where(F.col("source") == "broker_b").select(*COLUMNS)
    run_until_drained(rows.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir))


def first_seen_from_outputs(spark: SparkSession, out_dir: str) -> DataFrame:
    return L.first_seen(spark.read.parquet(out_dir))
