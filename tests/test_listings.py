import os

from pyspark.sql import functions as F

from wanping.functions import listing_text as L
from wanping.operators import listings as LO


def _one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_age_rules(spark):
    assert _one(spark, L.age_years, ["12.5年", "預售", "--", None, "11"]) == [12.5, None, None, None, 11.0]
    assert _one(spark, L.is_unknown_age, ["12.5年", "預售", "--", None]) == [False, True, True, False]


def test_layout_rules(spark):
    df = spark.createDataFrame([("3房2廳2衛1室",), (None,), ("2房1.5衛",), ("3房(室)2廳1衛",), ("3房2廳",)], "t string")
    a = [tuple(r) for r in df.select(*[v for v in L.layout_counts_a(F.col("t")).values()]).collect()]
    assert a[:3] == [(3, 2, 2, 1), (0, 0, 0, 0), (2, 0, 1, 0)]
    b = [tuple(r) for r in df.select(*[v for v in L.layout_counts_b(F.col("t")).values()]).collect()]
    assert b[3:] == [(3, 2, 1, 3), (None, 2, None, None)]


def test_floor_set_rules(spark):
    got = _one(spark, L.floor_set_a, ["3樓", "4-5", "1、4-5", "B1-2", "B2-B1", None, "-1", "頂樓", "3,5"])
    assert [tuple(g) for g in got] == [(3, 3, 1), (4, 5, 2), (1, 5, 3), (-1, 2, 3), (-2, -1, 2), (0, 0, 0),
                                       (-1, -1, 1), (None, None, None), (3, 5, 2)]


def test_floor_range_rules(spark):
    got = _one(spark, L.floor_range_b, ["3/4樓", "B1-2/2樓", "4-5/4樓", "5/4樓", "19/19樓", "3樓/4樓"])
    assert [tuple(g) for g in got] == [(0, 4, 3, 3, 1), (0, 2, -1, 2, 4), (1, 4, 4, 4, 1), (1, 4, 5, 4, 0),
                                       (0, None, None, None, None), (0, 4, None, None, None)]


def test_address_type_and_codes(spark):
    df = spark.createDataFrame([("台北市大安區復興南路",), ("板橋區文化路",)], "a string")
    d, s = L.split_address(F.col("a"))
    assert [tuple(r) for r in df.select(d, s).collect()] == [("大安區", "台北市復興南路"), ("", "板橋區文化路")]
    assert _one(spark, L.roc_district_from_address, ["台北市大安區復興南路", "新北市板橋區"]) == ["大安區", None]
    t = spark.createDataFrame([("大樓", "捷運套房"), ("住宅", "美寓"), ("店面", "金店")], "t string, n string")
    assert [r[0] for r in t.select(L.classify_type_b(F.col("t"), F.col("n"))).collect()] == ["套房", "大樓", ""]
    codes = _one(spark, lambda c: L.decode_single_code(L.type_codes(c)), ["['L']", "['A', 'L']", "['E']", "[]", "['A', 'A']"])
    assert codes == ["大樓", None, None, None, None]


def test_title_keywords_drop_matches_and_keep_null(spark):
    from wanping.functions.text import contains_any
    from wanping import constants as K
    got = _one(spark, lambda c: F.coalesce(contains_any(c, K.TITLE_EXCLUDE_WORDS), F.lit(False)),
               ["三房含車位", "溫馨三房", None])
    assert got == [True, False, False]


def test_exact_repeats_keep_one_row_even_when_hot(spark):
    rows = [(i, "x", None) for i in range(500)] + [(1000, "y", 1.0)]
    df = spark.createDataFrame(rows, "listing_id long, k string, v double")
    out = LO.drop_exact_repeats(df, ["k", "v"], "listing_id").collect()
    assert sorted((r["k"], r["listing_id"]) for r in out) == [("x", 0), ("y", 1000)]


def test_plain_floors_are_read_like_any_others(spark):
    """A leading space is dropped, but sends a text the long way round."""
    ends = [f"{mark}{n}" for mark in ("", "B", "-") for n in (0, 1, 2, 12, 999999999)]
    texts = ends + [f"{a}-{b}樓" for a in ends for b in ends]
    df = spark.createDataFrame([(t,) for t in texts], "t string").where(F.col("t").rlike(L._PLAIN_FLOORS))
    rows = df.select("t", L._plain_floor_set(F.col("t")).alias("short"), L.floor_set_a(F.concat(F.lit(" "), "t")).alias("long")).collect()
    assert len(rows) == len(texts)
    assert [r["t"] for r in rows if r["short"] != r["long"]] == []
