import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck
from wanping.operators import trends as T
from wanping.plans import trends as P

ORACLES = [
    ("market_trends", P.MARKET_TRENDS_SQL),
    ("monthly_mean_price", P.MONTHLY_MEAN_PRICE_SQL),
    ("monthly_growth_rounded_first", P.MONTHLY_GROWTH_ROUNDED_FIRST_SQL),
    ("growth_ranking_latest", P.GROWTH_RANKING_LATEST_SQL),
    ("growth_strength", P.GROWTH_STRENGTH_SQL),
    ("growth_heat_matrix", P.GROWTH_HEAT_MATRIX_SQL),
    ("available_months", P.AVAILABLE_MONTHS_SQL),
    ("sale_year_months", P.SALE_YEAR_MONTHS_SQL),
    ("trends_for_district", P.TRENDS_FOR_DISTRICT_SQL),
    ("district_unit_price_trends", P.DISTRICT_UNIT_PRICE_TRENDS_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES)
def test_trend_jobs_match_reference_sql(spark, medium, name, sql):
    assert_same(getattr(P, name)(spark, medium), duck(medium), sql)


def _sales(spark, rows):
    schema = "record_id bigint, district string, transaction_ym string, total_price double"
    return spark.createDataFrame(rows, schema)


def test_growth_bridges_gaps_and_first_month_is_null(spark):
    df = _sales(spark, [(1, "中山區", "11501", 100.0), (2, "中山區", "11502", 110.0), (3, "中山區", "11504", 99.0)])
    got = {r["ym"]: r["mom_pct"] for r in T.market_trends(df).collect()}
    assert got == {"2026-01": None, "2026-02": 10.0, "2026-04": -10.0}


def test_round_first_differs_from_unrounded_growth(spark):
    df = _sales(spark, [(1, "大安區", "11501", 10.04), (2, "大安區", "11502", 10.16)])
    cur = {r["ym"]: r["mom_pct"] for r in T.market_trends(df).collect()}
    old = {r["ym"]: r["mom_pct"] for r in T.monthly_growth(T.monthly_mean_price(df, False), True).collect()}
    assert cur["2026-02"] == 1.2
    assert old["2026-02"] == 2.0


def test_ties_rank_in_zip_order(spark):
    df = _sales(spark, [(1, "中山區", "11501", 100.0), (2, "中山區", "11502", 105.0),
                        (3, "大同區", "11501", 200.0), (4, "大同區", "11502", 210.0)])
    ranks = {r["district"]: r["growth_rank"] for r in T.market_trends(df).where(F.col("ym") == "2026-02").collect()}
    assert ranks == {"大同區": 1, "中山區": 2}


def test_month_text_rules(spark):
    # Made-up month texts covering each parsing rule.
    rows = [(1, "x", "11502", 1.0), (2, "x", "11502.0", 1.0), (3, "x", "202602", 1.0), (4, "x", "11513", 1.0),
            (5, "x", "9912", 1.0), (6, "x", "1150215", 1.0), (7, "x", None, 1.0), (8, "x", "N/A", 1.0),
            (9, "x", " 11411 ", 1.0)]
    got = {r["record_id"]: (r["ym"], r["reason"]) for r in T.sale_year_months(_sales(spark, rows)).collect()}
    assert got == {1: ("2026-02", None), 2: ("2026-02", None), 3: ("2026-02", None), 4: ("2026-13", None),
                   5: (None, "bad_length"), 6: (None, "bad_length"), 7: (None, "null_text"),
                   8: (None, "not_numeric"), 9: ("2025-11", None)}


def test_padded_and_prefixed_districts(spark):
    df = _sales(spark, [(1, " 大安區 ", "11501", 100.0), (2, "台北市大安區", "11501", 300.0)])
    assert [(r["district"], r["n_sales"]) for r in T.monthly_mean_price(df).collect()] == [("大安區", 1)]
    assert T.monthly_mean_price(df, trim_district=False).count() == 0


def test_heat_grid_and_strength_laws(spark, small):
    grid = P.growth_heat_matrix(spark, small)
    months = P.market_trends(spark, small).select("ym").distinct().count()
    assert grid.count() == 12 * months
    bars = P.growth_strength(spark, small)
    assert bars.where((F.col("bar") < 0) | (F.col("bar") > 100)).count() == 0
    top = bars.where(F.col("mom_pct") != 0).groupBy("ym").agg(F.max("bar").alias("m"))
    assert top.where(F.abs(F.col("m") - 100) > 1e-9).count() == 0


def test_series_lists_all_twelve_districts(spark, small):
    rows = P.district_growth_series(spark, small).collect()
    assert len(rows) == 12
    for r in rows:
        yms = [p["ym"] for p in r["series"]]
        assert yms == sorted(yms) and r["n_months"] == len(yms)


def test_unit_price_trends_use_unit_price_and_skip_unusable_rows(spark):
    schema = "record_id bigint, district string, transaction_ym string, total_price double, unit_price double"
    df = spark.createDataFrame([
        (1, "松山區", "11501", 2000.0, 80.0), (2, " 松山區", "11501", 900.0, 60.0),
        (3, "松山區", "11502", 1000.0, 77.0), (4, "松山區", "11502", None, float("nan")),
        (5, "松山區", "11502", 1.0, 0.0), (6, "松山區", "115xx", 1.0, 50.0), (7, "外縣市", "11502", 1.0, 50.0),
    ], schema)
    got = {r["ym"]: (r["avg_unit_price"], r["n_sales"], r["mom_pct"], r["growth_rank"])
           for r in T.district_unit_price_trends(df).collect()}
    assert got == {"2026-01": (70.0, 2, None, None), "2026-02": (77.0, 1, 10.0, 1)}
