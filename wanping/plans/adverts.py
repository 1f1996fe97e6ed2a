"""Jobs on single adverts: where they lie, and which of them a buyer can afford."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wanping import constants as K
from wanping.catalog import read_listings, read_table
from wanping.functions.numbers import is_finite
from wanping.functions.text import strip_ws
from wanping.operators import listings as L
from wanping.operators.medians import grouped_medians
from wanping.operators.requests import area_band
from wanping.operators.shortlists import ADVERT, dearest_affordable

OUTSIDE_CITY = "新北市"


def named_district(address: Column, district: Column) -> Column:
    """The first of the city's districts named in the address, else the advert's own; NULL outside the city."""
    own = strip_ws(district)
    named = F.coalesce(*[F.when(F.contains(address, F.lit(d)), d) for d in K.DISTRICTS], F.when(own.isin(*K.DISTRICTS), own))
    return F.when(~F.contains(address, F.lit(OUTSIDE_CITY)), named)


def longest_road(addresses: DataFrame, roads: DataFrame) -> DataFrame:
    """district, address and the longest `road` of the district that the address contains; ties go to the first in text order.

    Addresses are cut into pieces as long as some road's name, and pieces equal to a name are looked up, so no address is
    held against all roads.
    """
    lengths = F.array(*[F.lit(r[0]) for r in roads.select(F.length("road")).distinct().collect()]).cast("array<int>")
    size = F.length("address")
    pieces = F.flatten(F.transform(F.filter(lengths, lambda n: n <= size), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda at: F.substring(F.col("address"), at, n))))
    cut = addresses.select("district", "address", F.explode(F.array_distinct(pieces)).alias("road"))
    return cut.join(roads, ["district", "road"]).groupBy("district", "address").agg(
        F.min(F.struct(-F.length("road"), "road"))["road"].alias("road"))


def middle_points(sales: DataFrame, keys: list[str]) -> DataFrame:
    """keys with the median latitude and longitude of their sales."""
    parts = [grouped_medians(sales, keys, c).select(*keys, F.col("median").alias(c)) for c in ("latitude", "longitude")]
    return parts[0].join(parts[1], keys)


def place_adverts(spark: SparkSession, root: str) -> DataFrame:
    """Every advert with its own position, or that of the sales on its road or else in its district; `located_by` says which."""
    sales = read_table(spark, root, "sale_records").where(is_finite(F.col("latitude")) & is_finite(F.col("longitude"))).select(
        strip_ws(F.col("district")).alias("district"), "road", "latitude", "longitude").where(F.col("district").isin(*K.DISTRICTS))
    on_roads = sales.where(F.col("road") != "")
    own = is_finite(F.col("latitude")) & is_finite(F.col("longitude"))
    text = F.coalesce("address", F.lit(""))
    adverts = read_table(spark, root, "broker_listings").select(
        "source", "listing_ref", F.col("address").alias("stated"), text.alias("address"), own.alias("own"), "latitude", "longitude",
        F.when(~own, named_district(text, F.col("district"))).alias("district"))
    unplaced = adverts.where("district is not null").select("district", "address").distinct()
    by_road = longest_road(unplaced, on_roads.select("district", "road").distinct()).join(
        middle_points(on_roads, ["district", "road"]), ["district", "road"]).drop("road")
    by_district = F.broadcast(middle_points(sales, ["district"])).alias("d")
    found = unplaced.join(by_road.alias("r"), ["district", "address"], "left").join(by_district, "district").select(
        "district", "address", F.when(F.col("r.latitude").isNotNull(), "road").otherwise("district").alias("rule"),
        *[F.coalesce(f"r.{c}", f"d.{c}").alias(f"found_{c}") for c in ("latitude", "longitude")])
    placed = adverts.join(found, ["district", "address"], "left")
    return placed.select(
        "source", "listing_ref", F.col("stated").alias("address"),
        *[F.when(F.col("own"), F.col(c)).otherwise(F.col(f"found_{c}")).alias(c) for c in ("latitude", "longitude")],
        F.when(F.col("own"), "own").otherwise(F.coalesce("rule", F.lit("none"))).alias("located_by"))


def shortlist_adverts(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The `k` dearest adverts each budget request can afford in its district and area band."""
    def usable(rows: DataFrame, price: str, area: str) -> DataFrame:
        sound = [is_finite(F.col(c)) & (F.col(c) > 0) for c in (price, area)]
        rows = rows.withColumn("district", strip_ws(F.col("district"))).withColumn("band", area_band(F.col(area)))
        return rows.where(sound[0] & sound[1] & F.col("district").isin(*K.DISTRICTS))

    requests = usable(read_table(spark, root, "budget_requests"), "budget", "area").select("request_id", "district", "band", "budget")
    adverts = usable(L.consolidate(read_listings(spark, root)), "total_price", "building_area")
    return dearest_affordable(requests, adverts.select("district", "band", *ADVERT).distinct(), k)


PLACE_ADVERTS_SQL = r"""
WITH names AS (SELECT * FROM (VALUES (1, '中山區'), (2, '中正區'), (3, '信義區'), (4, '內湖區'), (5, '北投區'), (6, '南港區'), (7, '士林區'),
                                     (8, '大同區'), (9, '大安區'), (10, '文山區'), (11, '松山區'), (12, '萬華區')) t(code, name)),
sales AS (
  SELECT name AS district, road, latitude, longitude FROM sale_records JOIN names ON regexp_replace(district, '^\s+|\s+$', '', 'g') = name
  WHERE isfinite(latitude) AND isfinite(longitude)),
roads AS (SELECT district, road, median(latitude) AS lat, median(longitude) AS lon FROM sales WHERE road <> '' GROUP BY ALL),
districts AS (SELECT district, median(latitude) AS lat, median(longitude) AS lon FROM sales GROUP BY ALL),
adverts AS (
  SELECT row_number() OVER () AS id, source, listing_ref, address, latitude, longitude,
         coalesce(isfinite(latitude) AND isfinite(longitude), false) AS own,
         CASE WHEN NOT contains(address, '新北市') THEN
           coalesce((SELECT arg_min(name, code) FROM names WHERE contains(address, name)),
                    (SELECT name FROM names WHERE name = regexp_replace(district, '^\s+|\s+$', '', 'g'))) END AS place
  FROM broker_listings),
best AS (
  SELECT id, arg_min(lat, (-length(road), road)) AS lat, arg_min(lon, (-length(road), road)) AS lon
  FROM adverts JOIN roads ON place = district AND contains(address, road) GROUP BY id)
SELECT source, listing_ref, address,
       CASE WHEN own THEN latitude ELSE coalesce(b.lat, d.lat) END AS latitude,
       CASE WHEN own THEN longitude ELSE coalesce(b.lon, d.lon) END AS longitude,
       CASE WHEN own THEN 'own' WHEN b.lat IS NOT NULL THEN 'road' WHEN d.lat IS NOT NULL THEN 'district' ELSE 'none' END AS located_by
FROM adverts LEFT JOIN best b USING (id) LEFT JOIN districts d ON place = d.district
"""
