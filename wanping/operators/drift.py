"""How far the values in requests have moved from those that models learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wanping.operators.running import running_totals


def distribution_shift(asked: DataFrame, known: DataFrame) -> DataFrame:
    """ym, feature, n_requests, n_sales, `shift` and `outside_share`, from asked (ym, feature, value) and known (feature, value).

    `shift` is the largest gap between the two shares of values up to any x. Between two neighbouring asked values only the
    known share moves, and only upwards, so the gap is largest at an asked value or just below one: known values need no
    row for each month. Values are finite and repeated ones are counted first, so common ones are no large group.
    """
    asked = asked.groupBy("ym", "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    known = known.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    asked = running_totals(asked, ["ym", "feature"], ["value"], "n")
    both = known.unionByName(asked.select("feature", "value", F.lit(0).cast("long").alias("n"))).groupBy("feature", "value").agg(F.sum("n").alias("n"))
    ranks = running_totals(both, ["feature"], ["value"], "n").select(
        "feature", "value", F.col("total").alias("upto"), (F.col("total") - F.col("n")).alias("below"))
    sizes = asked.groupBy("ym", "feature").agg(F.sum("n").alias("n_requests")).join(
        known.groupBy("feature").agg(F.sum("n").alias("n_sales")), "feature", "left").fillna(0, ["n_sales"])
    some = F.nullif(F.col("n_sales"), F.lit(0))
    at = F.abs(F.col("total") / F.col("n_requests") - F.col("upto") / some)
    before = F.abs((F.col("total") - F.col("n")) / F.col("n_requests") - F.col("below") / some)
    outside = F.when((F.col("upto") == 0) | (F.col("below") == F.col("n_sales")), F.col("n")).otherwise(0)
    return asked.join(ranks, ["feature", "value"]).join(sizes, ["ym", "feature"]).groupBy("ym", "feature", "n_requests", "n_sales").agg(
        F.max(F.greatest(at, before)).alias("shift"), F.when(F.col("n_sales") > 0, F.sum(outside) / F.col("n_requests")).alias("outside_share"))
