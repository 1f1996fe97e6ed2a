"""Rolling totals and medians, shortlists, positions, price map and drift. All rows are made up for the tests."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from conftest import duck
from wanping.operators import geo as G
from wanping.operators.drift import distribution_shift
from wanping.operators.medians import rolling_medians
from wanping.operators.running import running_totals
from wanping.operators.shortlists import dearest_affordable
from wanping.plans import adverts as A
from wanping.plans.models import FULL_PARAMS


def test_running_totals_of_a_large_group(spark):
    rows = [("large", i, i % 7) for i in range(5000)] + [("small", 3, 2), ("small", 1, 5)]
    random.Random(1).shuffle(rows)
    got = running_totals(spark.createDataFrame(rows, "k string, at int, n int"), ["k"], [F.desc("at")], "n").collect()
    assert len(got) == len(rows)
    totals = {(r["k"], r["at"]): r["total"] for r in got}
    so_far = 0
    for i in reversed(range(5000)):
        so_far += i % 7
        assert totals["large", i] == so_far
    assert totals["small", 3] == 2 and totals["small", 1] == 7


def test_rolling_medians_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [("large", rng.randint(1, 40), rng.lognormvariate(4, 0.3)) for _ in range(4000)] + [("same", m, 7.0) for m in (1, 1, 9, 30)]
    rows += [("wide", m, v) for m, v in [(5, 1e-9), (6, 1e9), (40, 3.0), (5, None)]]
    got = rolling_medians(spark.createDataFrame(rows, "k string, month int, v double"), ["k"], "month", "v", 12).collect()
    want = {}
    for k, month in {(k, m) for k, m, v in rows if v is not None}:
        near = [v for other, m, v in rows if other == k and abs(m - month) <= 12 and v is not None]
        want[k, month] = (len(near), statistics.median(near))
    assert {(r["k"], r["month"]): (r["n"], r["median"]) for r in got} == want


def test_rolling_medians_count_rows_without_copying_them(spark):
    """Two price levels far apart around the size from which brackets are narrow; NULLs and repeated rows as ever."""
    rows = [(f"{n}", 1 + i % 9, 10.0 if i < n // 2 else 1000.0) for n in (49, 50, 51, 52, 53) for i in range(n)]
    got = rolling_medians(spark.createDataFrame([*rows, (None, 1, 5.0), ("50", None, 5.0), ("50", 1, None), ("one", 3, 2.0), ("one", 3, 2.0)],
                                                "k string, month int, v double"), ["k"], "month", "v", 12)
    assert {(r["k"], r["n"], r["median"]) for r in got.collect()} == {
        ("49", 49, 1000.0), ("50", 50, 505.0), ("51", 51, 1000.0), ("52", 52, 505.0), ("53", 53, 1000.0), ("one", 2, 2.0)}
    assert got.count() == 5 * 9 + 1
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "SortMergeJoin" not in plan


def test_shortlist_equals_brute_force(spark):
    rng = random.Random(4)
    adverts = {("a", 1, rng.choice(["broker_a", "broker_b"]), rng.choice([None, "X1", "X2"]), rng.choice([None, "公寓", "大樓"]),
                float(rng.randint(5, 8)), float(rng.randint(1, 60))) for _ in range(600)} | {("b", 2, "broker_c", "Y", None, 20.0, 30.0)}
    requests = [(i, "a", 1, float(rng.randint(0, 70))) for i in range(80)] + [(100, "b", 2, 30.0), (101, "b", 2, 29.9), (102, "b", 1, 99.0)]
    requests += [(200 + i, "a", 1, 40.0) for i in range(50)]
    where = "district string, band int"
    got = {}
    for r in dearest_affordable(
            spark.createDataFrame(requests, f"request_id bigint, {where}, budget double"),
            spark.createDataFrame(list(adverts), f"{where}, data_source string, listing_ref string, house_type string, building_area double, total_price double"),
            7).orderBy("request_id", "rank").collect():
        assert r["rank"] == len(got.setdefault(r["request_id"], [])) + 1
        got[r["request_id"]].append(tuple(r)[2:])

    def order(a):
        return -a[4], -a[3], *[(x is None, x or "") for x in a[:3]]

    for i, district, band, budget in requests:
        assert got.get(i, []) == sorted((a[2:] for a in adverts if a[:2] == (district, band) and a[6] <= budget), key=order)[:7]


def test_shortlist_job_keeps_limits(spark, small):
    rows = A.shortlist_adverts(spark, small, 3).join(spark.read.parquet(f"{small}/budget_requests.parquet"), "request_id")
    assert rows.count() > 0
    assert rows.where("rank > 3 or total_price > budget or (area < 15) <> (building_area < 15)").count() == 0


def test_longest_road_wins(spark):
    roads = spark.createDataFrame([("d", "中山路"), ("d", "中山路一段"), ("d", "乙路"), ("d", "甲路"), ("e", "中山路一段100號")], "district string, road string")
    addresses = [("d", "中山路一段100號"), ("d", "甲路乙路"), ("d", "路"), ("d", ""), ("e", "中山路一段")]
    got = A.longest_road(spark.createDataFrame(addresses, "district string, address string"), roads).collect()
    assert {tuple(r) for r in got} == {("d", addresses[0][1], "中山路一段"), ("d", addresses[1][1], min("甲路", "乙路"))}


def test_shift_of_moved_and_missing_features(spark):
    asked = [("2026-01", "age", float(v)) for v in (1, 1, 2, 9)] + [("2026-02", "age", 5.0), ("2026-02", "rooms", 2.0)]
    known = [("age", float(v)) for v in (1, 2, 3, 4)]
    got = distribution_shift(spark.createDataFrame(asked, "ym string, feature string, value double"),
                             spark.createDataFrame(known, "feature string, value double")).collect()
    assert {tuple(r) for r in got} == {("2026-01", "age", 4, 4, 0.25, 0.25), ("2026-02", "age", 1, 4, 1.0, 1.0), ("2026-02", "rooms", 1, 0, None, None)}


@pytest.mark.parametrize("query, sql", [(A.place_adverts, A.PLACE_ADVERTS_SQL),
                                        ])
def test_jobs_equal_their_sql(spark, small, query, sql):
    got, want = (sorted(map(tuple, rows), key=repr) for rows in (query(spark, small).collect(), duck(small).execute(sql).fetchall()))
    assert len(got) == len(want) > 0
    for a, b in zip(got, want):
        assert a == pytest.approx(b)


def test_spots_lie_strictly_inside(spark):
    corners = [(0.0, 0.0), (0.003, 0.0), (0.003, 0.004), (0.0, 0.004), (0.0, 0.0)]
    shape = spark.createDataFrame([(1, "甲", [[(float(x), float(y)) for x, y in corners]])],
                                  "ordinal int, tname string, rings array<array<struct<lon double, lat double>>>")
    got = {(r["lat_e3"], r["lon_e3"]) for r in G.spots_inside(G.district_polygons(shape)).collect()}
    assert got == {(lat, lon) for lat in (1, 2, 3) for lon in (1, 2)}
