import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck
from wanping.operators import geo as G
from wanping.plans import geo as P


@pytest.mark.parametrize("name,sql", [
    ("station_centres", P.STATION_CENTRES_SQL),
    ("nearest_station_sales", P.NEAREST_STATION_SALES_SQL),
    ("polygon_centroids", P.POLYGON_CENTROIDS_SQL),
])
def test_geo_jobs_match_reference_sql(spark, medium, name, sql):
    assert_same(getattr(P, name)(spark, medium), duck(medium), sql)


def test_station_names(spark):
    # Made-up exit names in the formats the exit table uses.
    df = spark.createDataFrame([("台北市中山站出口5",), ("台北車站M1",), ("臺北市X站1號出口",), ("青杉站",), ("無站名",)],
                               "exit_name string")
    got = [r[0] for r in df.select(G.station_name(F.col("exit_name"))).collect()]
    assert got == ["中山站", "台北車站", "臺北市X站", "青杉站", "無站"]


def test_nearest_station_golden_and_ties(spark):
    st = spark.createDataFrame([("B站", 25.0, 121.5, 1), ("A站", 25.0, 121.5, 1)],
                               "station string, latitude double, longitude double, exits long")
    pts = spark.createDataFrame([(1, 25.003, 121.504), (2, None, 121.5), (3, float("nan"), 121.5)],
                                "id int, latitude double, longitude double")
    got = {r["id"]: (r["station"], r["station_m"]) for r in G.nearest_station(pts, st).collect()}
    assert got[1][0] == "A站" and abs(got[1][1] - 556.6) < 0.01
    assert got[2] == (None, None) and got[3] == (None, None)


def test_grid_search_equals_broadcast_search(spark, small):
    stations = G.station_centres(spark.read.parquet(f"{small}/metro_exits.parquet"))
    pts = spark.read.parquet(f"{small}/sale_records.parquet").select("record_id", "latitude", "longitude")
    a = {r["record_id"]: (r["station"], r["station_m"]) for r in G.nearest_station(pts, stations).collect()}
    b = {r["record_id"]: (r["station"], r["station_m"])
         for r in G._nearest_station_by_grid(pts, stations.where(F.col("latitude").isNotNull()),
                                             "latitude", "longitude").collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0]
        assert (a[k][1] is None and b[k][1] is None) or abs(a[k][1] - b[k][1]) < 1e-9


def test_nearest_exit_matches_brute_force(spark, small):
    exits = spark.read.parquet(f"{small}/metro_exits.parquet")
    req = spark.read.parquet(f"{small}/valuation_requests.parquet").select("request_id", "latitude", "longitude")
    got = {r["request_id"]: (r["exit_name"], r["distance_m"]) for r in G.nearest_exit(req, exits).collect()}
    ex = [(r[0], r[1], r[2]) for r in exits.where(F.col("latitude").isNotNull()).collect()]

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        return 2 * 6371000 * math.atan2(math.sqrt(x), math.sqrt(1 - x))

    for rid, lat, lon in req.collect():
        if lat is None or lon is None or math.isnan(lat) or math.isnan(lon):
            assert got[rid] == (None, None)
            continue
        best = min((hav(lat, lon, e[1], e[2]), e[0], e[1], e[2]) for e in ex)
        assert got[rid][0] == best[1] and abs(got[rid][1] - best[0]) < 1e-6


def test_no_exits_gives_default_distance(spark):
    exits = spark.createDataFrame([], "exit_name string, latitude double, longitude double")
    pts = spark.createDataFrame([(1, 25.0, 121.5)], "id int, latitude double, longitude double")
    r = G.nearest_exit(pts, exits).first()
    assert r["exit_name"] is None and r["distance_m"] == 5000.0


def _square(ordinal, name, x0, y0, x1, y1):
    ring = [{"lon": x0, "lat": y0}, {"lon": x1, "lat": y0}, {"lon": x1, "lat": y1}, {"lon": x0, "lat": y1},
            {"lon": x0, "lat": y0}]
    return (ordinal, name, "Polygon", [ring])


def test_locate_boundaries_gaps_and_order(spark):
    # Two squares sharing the edge lon = 1, and an L-shape with a notch.
    l_ring = [{"lon": 2.0, "lat": 0.0}, {"lon": 4.0, "lat": 0.0}, {"lon": 4.0, "lat": 1.0}, {"lon": 3.0, "lat": 1.0},
              {"lon": 3.0, "lat": 2.0}, {"lon": 2.0, "lat": 2.0}, {"lon": 2.0, "lat": 0.0}]
    shapes = spark.createDataFrame(
        [_square(1, "甲區", 0.0, 0.0, 1.0, 1.0), _square(2, "乙區", 1.0, 0.0, 2.0, 1.0), (3, "丙區", "Polygon", [l_ring]),
         _square(4, "", 10.0, 10.0, 11.0, 11.0)],
        "ordinal int, tname string, geometry_type string, rings array<array<struct<lon:double,lat:double>>>")
    polys = G.district_polygons(shapes)
    pts = spark.createDataFrame([(1, 0.5, 0.5), (2, 0.5, 1.0), (3, 1.5, 2.5), (4, 1.5, 3.5), (5, 0.0, 0.0),
                                 (6, None, 1.0), (7, 10.5, 10.5)], "id int, latitude double, longitude double")
    got = {r["id"]: r["located_district"] for r in G.locate_district(pts, polys).collect()}
    assert got == {1: "甲區", 2: "未知區域", 3: "丙區", 4: "未知區域", 5: "未知區域", 6: None, 7: "未知區域"}


def test_centroid_of_unit_square(spark):
    shapes = spark.createDataFrame([_square(1, "甲區", 0.0, 0.0, 2.0, 1.0)],
                                   "ordinal int, tname string, geometry_type string, "
                                   "rings array<array<struct<lon:double,lat:double>>>")
    r = G.polygon_centroids(G.district_polygons(shapes)).first()
    assert r["area"] == 2.0 and r["centroid_lon"] == 1.0 and r["centroid_lat"] == 0.5


def test_exit_dictionary_round_trip(spark, small, tmp_path):
    out = str(tmp_path / "exits")
    P.write_exit_dictionary(spark.read.parquet(f"{small}/metro_exits.parquet"), out)
    text = "".join(p.read_text(encoding="utf-8") for p in (tmp_path / "exits").glob("part-*"))
    assert "出入口名稱" in text and "\\u" not in text and '"lat":null' in text
    back = spark.read.json(out).count()
    assert back == spark.read.parquet(f"{small}/metro_exits.parquet").count()


def test_exit_grid_search_equals_broadcast_search(spark, small, monkeypatch):
    exits = spark.read.parquet(f"{small}/metro_exits.parquet")
    req = spark.read.parquet(f"{small}/valuation_requests.parquet").select("request_id", "latitude", "longitude")
    a = {r["request_id"]: (r["exit_name"], r["distance_m"]) for r in G.nearest_exit(req, exits).collect()}
    monkeypatch.setattr(G, "BROADCAST_DIMENSION_LIMIT", 0)
    b = {r["request_id"]: (r["exit_name"], r["distance_m"]) for r in G.nearest_exit(req, exits).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0]
        assert (a[k][1] is None and b[k][1] is None) or abs(a[k][1] - b[k][1]) < 1e-6


def test_exit_grid_search_far_points_and_antimeridian(spark, monkeypatch):
    # Made-up exits and points: far apart, at high latitude and on both sides of longitude 180.
    exits = spark.createDataFrame([("東站", 25.0, 121.5), ("極站", 70.0, 20.0), ("西站", 10.0, 179.99),
                                   ("換日站", 10.0, -179.995)], "exit_name string, latitude double, longitude double")
    pts = spark.createDataFrame([(1, 25.001, 121.5), (2, 69.0, 25.0), (3, 10.0, -179.999), (4, 10.0, 179.999),
                                 (5, -40.0, -70.0), (6, float("nan"), 1.0)], "id int, latitude double, longitude double")
    a = {r["id"]: (r["exit_name"], r["distance_m"]) for r in G.nearest_exit(pts, exits).collect()}
    monkeypatch.setattr(G, "BROADCAST_DIMENSION_LIMIT", 0)
    b = {r["id"]: (r["exit_name"], r["distance_m"]) for r in G.nearest_exit(pts, exits).collect()}
    assert a[3][0] == "換日站" and a[4][0] == "換日站"
    for k in a:
        assert a[k][0] == b[k][0]
        assert (a[k][1] is None and b[k][1] is None) or abs(a[k][1] - b[k][1]) < 1e-6


def test_polygon_grid_lookup_equals_broadcast_lookup(spark, small, monkeypatch):
    polys = P.district_polygons(spark, small)
    pts = spark.read.parquet(f"{small}/sale_records.parquet").select("record_id", "latitude", "longitude")
    a = {r["record_id"]: r["located_district"] for r in G.locate_district(pts, polys).collect()}
    monkeypatch.setattr(G, "BROADCAST_DIMENSION_LIMIT", 0)
    b = {r["record_id"]: r["located_district"] for r in G.locate_district(pts, polys, cell=0.02).collect()}
    assert a == b and len(set(a.values())) > 2


def test_polygon_grid_lookup_edges_and_gaps(spark, monkeypatch):
    monkeypatch.setattr(G, "BROADCAST_DIMENSION_LIMIT", 0)
    l_ring = [{"lon": 2.0, "lat": 0.0}, {"lon": 4.0, "lat": 0.0}, {"lon": 4.0, "lat": 1.0}, {"lon": 3.0, "lat": 1.0},
              {"lon": 3.0, "lat": 2.0}, {"lon": 2.0, "lat": 2.0}, {"lon": 2.0, "lat": 0.0}]
    shapes = spark.createDataFrame(
        [_square(1, "甲區", 0.0, 0.0, 1.0, 1.0), _square(2, "乙區", 1.0, 0.0, 2.0, 1.0), (3, "丙區", "Polygon", [l_ring])],
        "ordinal int, tname string, geometry_type string, rings array<array<struct<lon:double,lat:double>>>")
    polys = G.district_polygons(shapes)
    pts = spark.createDataFrame([(1, 0.5, 0.5), (2, 0.5, 1.0), (3, 1.5, 2.5), (4, 1.5, 3.5), (5, 0.0, 0.0),
                                 (6, None, 1.0), (7, 10.5, 10.5)], "id int, latitude double, longitude double")
    got = {r["id"]: r["located_district"] for r in G.locate_district(pts, polys, cell=0.3).collect()}
    assert got == {1: "甲區", 2: "未知區域", 3: "丙區", 4: "未知區域", 5: "未知區域", 6: None, 7: "未知區域"}
