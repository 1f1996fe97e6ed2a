"""Geography jobs: stations, exits, polygons and point lookups."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanping.catalog import read_table
from wanping.operators import geo as G
from wanping.operators import sales as S
from wanping.session import fresh_path


def station_centres(spark: SparkSession, root: str) -> DataFrame:
    """Station positions as the mean of their exits."""
    return G.station_centres(read_table(spark, root, "metro_exits"))


def nearest_station_sales(spark: SparkSession, root: str) -> DataFrame:
    """Nearest station of each sale, filling missing station distances."""
    sales = read_table(spark, root, "sale_records").select("record_id", "latitude", "longitude", "distance_to_mrt")
    stations = G.station_centres(read_table(spark, root, "metro_exits"))
    near = G.nearest_station(sales, stations)
    return near.select("record_id", "station", "station_m",
                       F.coalesce(F.col("distance_to_mrt"), F.col("station_m")).alias("distance_to_mrt"))


def nearest_exit_requests(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle distance from each valuation request to its nearest exit."""
    req = read_table(spark, root, "valuation_requests").select("request_id", "latitude", "longitude")
    return G.nearest_exit(req, read_table(spark, root, "metro_exits")).select("request_id", "exit_name", "distance_m")


def district_polygons(spark: SparkSession, root: str) -> DataFrame:
    """Named district polygons with bounding boxes, in file order."""
    return G.district_polygons(read_table(spark, root, "district_shapes")).orderBy("ordinal")


def polygon_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Area and area centroid of each named district polygon."""
    return G.polygon_centroids(G.district_polygons(read_table(spark, root, "district_shapes")))


def locate_districts(spark: SparkSession, root: str) -> DataFrame:
    """District polygon containing each valuation request's point."""
    req = read_table(spark, root, "valuation_requests").select("request_id", "latitude", "longitude")
    polys = G.district_polygons(read_table(spark, root, "district_shapes"))
    return G.locate_district(req, polys, out="district").select("request_id", "district")


def locate_sale_districts(spark: SparkSession, root: str) -> DataFrame:
    """Each sale's containing polygon against its decoded district flags."""
    sales = read_table(spark, root, "sale_records").select(
        "record_id", "latitude", "longitude", S.decode_district_flags().alias("flag_district"))
    polys = G.district_polygons(read_table(spark, root, "district_shapes"))
    located = G.locate_district(sales, polys, out="polygon_district")
    mismatch = (F.col("polygon_district").isNotNull() & F.col("flag_district").isNotNull()
                & (F.col("polygon_district") != "未知區域") & (F.col("polygon_district") != F.col("flag_district")))
    return located.select("record_id", "polygon_district", "flag_district", F.coalesce(mismatch, F.lit(False)).alias("mismatch"))


def write_exit_dictionary(exits: DataFrame, path: str) -> str:
    """Write exits as UTF-8 JSON lines keyed 出入口名稱, lat, lon (nulls kept)."""
    records = exits.select(F.col("exit_name").alias("出入口名稱"), F.col("latitude").alias("lat"),
                           F.col("longitude").alias("lon"))
    records.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return path


def export_exit_dictionary(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Export the exits as JSON records and return the records read back."""
    out = path or fresh_path(spark, "exit_dictionary")
    write_exit_dictionary(read_table(spark, root, "metro_exits"), out)
    back = spark.read.schema("`出入口名稱` string, lat double, lon double").json(out)
    return back.select(F.col("出入口名稱").alias("exit_name"), "lat", "lon")


def dictionary_json(pairs) -> str:
    """A JSON name-to-code object, Chinese text unescaped."""
    return json.dumps(dict(pairs), ensure_ascii=False)


_STATION_SQL = r"""
  SELECT CASE WHEN strpos(s, '站') > 0 THEN substr(s, 1, strpos(s, '站')) ELSE s END AS station, latitude, longitude
  FROM (SELECT regexp_replace(exit_name, '^(台北市|新北市)', '') AS s, latitude, longitude FROM metro_exits)
"""

STATION_CENTRES_SQL = f"""
SELECT station,
  avg(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN latitude END) AS latitude,
  avg(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN longitude END) AS longitude,
  count(*) AS exits
FROM ({_STATION_SQL}) GROUP BY station
"""

NEAREST_STATION_SALES_SQL = f"""
WITH st AS (SELECT * FROM ({STATION_CENTRES_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT s.record_id, st.station,
         sqrt((st.latitude - s.latitude) * (st.latitude - s.latitude) + (st.longitude - s.longitude) * (st.longitude - s.longitude)) AS d
  FROM sale_records s, st WHERE isfinite(s.latitude) AND isfinite(s.longitude)
), best AS (
  SELECT record_id, arg_min(station, (d, station)) AS station, min(d) AS d FROM pairs GROUP BY record_id
)
SELECT s.record_id, b.station, b.d * 111320 AS station_m, coalesce(s.distance_to_mrt, b.d * 111320) AS distance_to_mrt
FROM sale_records s LEFT JOIN best b USING (record_id)
"""

POLYGON_CENTROIDS_SQL = """
WITH r AS (SELECT ordinal, tname AS district, rings[1] AS ring FROM district_shapes WHERE tname <> ''),
e AS (SELECT ordinal, district, ring[i].lon AS x0, ring[i].lat AS y0, ring[i + 1].lon AS x1, ring[i + 1].lat AS y1
      FROM r, range(1, len(ring)) t(i)),
s AS (SELECT ordinal, district, sum(x0 * y1 - x1 * y0) / 2 AS a,
             sum((x0 + x1) * (x0 * y1 - x1 * y0)) AS cx, sum((y0 + y1) * (x0 * y1 - x1 * y0)) AS cy
      FROM e GROUP BY ordinal, district)
SELECT ordinal, district, abs(a) AS area, cx / (6 * a) AS centroid_lon, cy / (6 * a) AS centroid_lat FROM s
"""
