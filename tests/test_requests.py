from wanping.operators import requests as R

BUDGET = ("request_id bigint, mode string, budget double, district string, area double, house_age int, "
          "mrt_dist double, latitude double, longitude double, floor int, total_floors int")


def test_budget_validation(spark):
    df = spark.createDataFrame([
        (1, "scenario", 2000.0, "大安區", 20.0, 10, 500.0, None, None, None, None),
        (2, "band", 0.0, " 大安區 ", 0.0, -1, 500.0, 25.0, 121.5, 3, None),
        (3, "other", None, "某區", 10.0, 1, 500.0, None, None, None, None),
    ], BUDGET)
    got = {r["request_id"]: r for r in R.validate_budget(df).collect()}
    assert got[1]["valid"] and got[1]["latitude"] == 25.04 and got[1]["longitude"] == 121.53
    assert got[2]["errors"] == ["budget", "area", "age", "total_floors"] and got[2]["warnings"] == []
    assert got[3]["errors"] == ["mode", "budget"] and got[3]["warnings"] == ["district"]


def test_area_bands(spark):
    df = spark.createDataFrame([(i, "band", 1000.0, "大安區", a, 1, 1.0, None, None, 1, 5)
                                for i, a in enumerate([14.9, 15.0, 30.0, 0.0, None])], BUDGET)
    bands = {r["request_id"]: r["band"] for r in R.expand_area_bands(df).collect()}
    assert bands == {0: 1, 1: 2, 2: 3}
    counts = R.expand_area_bands(df).groupBy("request_id").count().collect()
    assert sorted(r["count"] for r in counts) == [2, 3, 3]
