"""Running totals over whole tables, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wanping.session import checkpoint_root


def running_totals(rows: DataFrame, keys: list[str], order: list[Column | str], amount: str) -> DataFrame:
    """`rows` with `total`: the sum of `amount` over the rows of the same keys, up to and with this one, in `order`.

    Rows are dealt by range, so a large group is spread over many tasks; each task adds up its own part and starts from the
    sum of the parts before it. No two rows may be equal in both keys and order, and keys must not be NULL.
    """
    checkpoint_root(rows.sparkSession)
    dealt = rows.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    parts = dealt.groupBy(*keys, "_part").agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(*keys, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return dealt.withColumn("_own", F.sum(amount).over(within)).join(starts, [*keys, "_part"]).withColumn(
        "total", F.col("_start") + F.col("_own")).drop("_part", "_own", "_start")
