"""Exact medians of many groups at once, also where one group holds most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 1000  # approximate percentiles are off by at most one row in so many
BROADCAST_GROUPS = 20_000


def grouped_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """keys, n and `median` of each group: the middle value, or the mean of the middle two.

    Approximate percentiles, summed up in each task, bracket the middle of every group. Only the distinct values inside the
    brackets, about one row in a hundred, are then put in order; those below are counted. Rows with a NULL value don't
    count. Keys must not be NULL.
    """
    rows = rows.select(*keys, F.col(value).cast("double").alias("value")).where(F.col("value").isNotNull())
    around = [0.5 - 5 / ACCURACY, 0.5 + 5 / ACCURACY]
    brackets = rows.groupBy(*keys).agg(F.percentile_approx("value", around, ACCURACY).alias("around"), F.count(F.lit(1)).alias("n"))
    if brackets.count() <= BROADCAST_GROUPS:
        brackets = F.broadcast(brackets)
    low, high = F.col("around")[0], F.col("around")[1]
    # All values below the bracket fall together as NULL, which sorts first.
    counted = rows.join(brackets, keys).where(F.col("value") <= high).groupBy(
        *keys, "n", F.when(F.col("value") >= low, F.col("value")).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    upto = F.sum("rows").over(Window.partitionBy(*keys).orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    placed = counted.withColumn("upto", upto)
    middle = [F.min(F.when(F.col("upto") > place, F.col("value"))) for place in (F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2))]
    return placed.groupBy(*keys, "n").agg(((middle[0] + middle[1]) / 2).alias("median"))


STEPS = 64  # price levels within a factor of e
FEW = 50  # from one more row on, the middle two lie between the 49th and the 51st percentile


def rolling_medians(rows: DataFrame, keys: list[str], time: str, value: str, reach: int) -> DataFrame:
    """keys, `time`, n and `median` over the rows of the same keys whose time is at most `reach` away.

    There is a row for each time at which the keys occur. `time` is a whole number, `value` positive, and keys are not NULL.
    Rows are first counted by levels of their value, which brackets every median. Values that lie outside the brackets of
    all the medians they count for are then only counted, so few are put in order, and rows are never copied to all the
    times they count for.
    """
    at = [*keys, "time"]
    near = Window.partitionBy(*keys).orderBy("time").rangeBetween(-reach, reach)
    # Dealt once, for both the levels and the values.
    rows = rows.select(*keys, F.col(time).alias("time"), F.col(value).cast("double").alias("value")).where(
        "value is not null and time is not null").repartition(*at).withColumn("level", F.floor(F.log("value") * STEPS))

    levels = rows.groupBy(*at, "level").agg(F.count(F.lit(1)).alias("rows"))
    n = F.sum("rows").over(near)
    around = F.percentile("level", [0.49, 0.51], F.col("rows")).over(near)
    brackets = levels.select(
        *at, F.when(n > FEW, around[0]).otherwise(F.min("level").over(near)).alias("low"),
        F.when(n > FEW, around[1]).otherwise(F.max("level").over(near)).alias("high")).distinct()
    brackets = brackets.select(*at, F.min("low").over(near).alias("low"), F.max("high").over(near).alias("high"))

    inside = F.when(F.col("level") < F.col("low"), 0.0).when(F.col("level") > F.col("high"), float("inf")).otherwise(F.col("value"))
    # A row of brackets stands for many values: hashing these few saves sorting all values for the join.
    counted = rows.join(brackets.hint("shuffle_hash"), at).groupBy(*at, inside.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        *keys, F.col("time").alias(time), F.sum("rows").over(near).alias("n"),
        F.percentile("value", 0.5, F.col("rows")).over(near).alias("median")).distinct()
