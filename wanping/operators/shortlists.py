"""The dearest adverts that each buyer can afford, found by their places in a price list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wanping.operators.running import running_totals

AREA = ["district", "band"]
ADVERT = ["data_source", "listing_ref", "house_type", "building_area", "total_price"]


def dearest_affordable(requests: DataFrame, adverts: DataFrame, k: int) -> DataFrame:
    """request_id, rank and the ADVERT columns of each request's first `k` adverts in its district and band.

    `requests` has request_id, district, band and budget, `adverts` district, band and the ADVERT columns, no row twice. Order
    is by price, then area, the largest first, then by source, reference and type, NULL last.

    Budgets are sorted into the price lists. The number of adverts before a budget tells which places it can afford, so a
    request meets its own `k` adverts alone, whatever the size of its district. Equal budgets, and those between the same
    two adverts, are answered once.
    """
    budgets = requests.select(*AREA, F.col("budget").alias("total_price")).distinct().withColumn("one", F.lit(0))
    order = [F.desc("total_price"), F.asc("one"), F.desc("building_area"), *[F.asc_nulls_last(c) for c in ADVERT[:3]]]
    listed = running_totals(adverts.withColumn("one", F.lit(1)).unionByName(budgets, allowMissingColumns=True), AREA, order, "one")
    places = listed.where("one = 1").withColumnRenamed("total", "place").drop("one")
    budgets = listed.where("one = 0").select(*AREA, F.col("total_price").alias("budget"), F.col("total").alias("dearer"))
    rank = F.explode(F.sequence(F.lit(1), F.lit(k))).alias("rank")
    lists = budgets.select(*AREA, "dearer").distinct().select("*", rank).withColumn("place", F.col("dearer") + F.col("rank")).join(
        places, [*AREA, "place"]).drop("place")
    return requests.join(budgets.join(lists, [*AREA, "dearer"]), [*AREA, "budget"]).select("request_id", "rank", *ADVERT)
