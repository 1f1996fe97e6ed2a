"""Incremental sale loading: every arriving registration is checked and appended, and the newest report of a record counts.

Spark's file sink commits each micro-batch once, so a restart neither loses nor
doubles rows. A record reported again, corrected or spoilt, moves between the
sale table and the quarantine by itself, since both are read from the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanping.operators import sales as S
from wanping.streaming.common import prepare, run_until_drained


def checked_sales(sales: DataFrame) -> DataFrame:
    """Sales in the table's layout, with the time of the report and the required columns that failed."""
    return S.decoded_sales(sales, ["reported_at"]).withColumn("failed_columns", S.failed_columns())


def run_sale_load_stream(spark: SparkSession, sales_stream: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Append what has arrived; later runs with the same folders go on from there."""
    prepare(spark)
    run_until_drained(checked_sales(sales_stream).writeStream.format("parquet").option("path", table_dir)
                      .option("checkpointLocation", checkpoint_dir))


def upsert_sale_batch(spark: SparkSession, sales: DataFrame, table_dir: str, buckets: int = 8) -> None:
    """Append one batch without a stream, in at most `buckets` files; the newest report of a record counts here too."""
    prepare(spark)
    checked_sales(sales).coalesce(buckets).write.mode("append").parquet(table_dir)


def _newest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The last report of each record; of several at one time, always the same one."""
    rows = spark.read.parquet(table_dir)
    order = F.struct("reported_at", F.xxhash64(*rows.columns))
    return rows.groupBy("record_id").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "record_id"]), order).alias("row")).select(
        "record_id", "row.*")


def loaded_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    return _newest(spark, table_dir).where(F.size("failed_columns") == 0).select(*S.SALE_COLUMNS)


def quarantined_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    return _newest(spark, table_dir).where(F.size("failed_columns") > 0).select("record_id", "failed_columns")
