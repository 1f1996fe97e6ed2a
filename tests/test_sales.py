import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck
from wanping.operators import sales as S
from wanping.plans import sales as P

ORACLES = [
    ("load_sale_records", P.LOADED_SALES_SQL),
    ("sale_load_rejects", P.SALE_LOAD_REJECTS_SQL),
    ("sale_month_index", P.SALE_MONTH_INDEX_SQL),
    ("floor_ratios", P.FLOOR_RATIOS_SQL),
    ("trim_unit_price_outliers", P.TRIM_UNIT_PRICE_OUTLIERS_SQL),
    ("time_series_folds", P.TIME_SERIES_FOLDS_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES)
def test_sale_jobs_match_reference_sql(spark, medium, name, sql):
    assert_same(getattr(P, name)(spark, medium), duck(medium), sql)


def test_load_and_rejects_partition_the_input(spark, small):
    loaded = P.load_sale_records(spark, small).select("record_id")
    rejects = P.sale_load_rejects(spark, small).select("record_id")
    total = spark.read.parquet(f"{small}/sale_records.parquet").count()
    both = loaded.unionByName(rejects)
    assert both.count() == total and both.distinct().count() == total


def test_trim_golden(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 10])], "id int, u double")
    kept = S.percentile_trim(df, "u").collect()
    assert sorted(r["u"] for r in kept) == [2.0, 3.0]
    assert abs(kept[0]["lo"] - 1.03) < 1e-12 and abs(kept[0]["hi"] - 9.79) < 1e-12


def test_exact_percentiles_with_a_hot_value(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(50, 10, 20000), np.full(10000, 42.0)])
    df = spark.createDataFrame([(float(v),) for v in vals], "u double")
    got = S.exact_percentiles(df, "u", [0.01, 0.5, 0.99], accuracy=100)
    want = np.percentile(vals, [1, 50, 99])
    assert np.allclose(got, want, rtol=0, atol=1e-9)


def test_approx_bounds_are_input_values_near_the_rank(spark, medium):
    approx = P.approx_trim_unit_price(spark, medium).select("lo", "hi").first()
    vals = np.sort(np.array([r[0] for r in P.sale_unit_prices(spark, medium).select("unit_price").collect()]))
    n = len(vals)
    for bound, p in ((approx["lo"], 0.01), (approx["hi"], 0.99)):
        ranks = np.nonzero(vals == bound)[0]
        assert len(ranks) > 0
        assert np.min(np.abs(ranks - (n - 1) * p)) <= 0.001 * n + 1


def test_folds_golden_fourteen_rows(spark):
    df = spark.createDataFrame([(i, i // 3) for i in range(14)], "record_id bigint, m int")
    folds = S.time_series_folds(df, "m", "record_id").groupBy("fold", "role").count().collect()
    sizes = {(r["fold"], r["role"]): r["count"] for r in folds}
    assert [sizes[(i, "train")] for i in range(5)] == [4, 6, 8, 10, 12]
    assert all(sizes[(i, "valid")] == 2 for i in range(5))


def test_floor_ratio_golden(spark):
    df = spark.createDataFrame([(1, 5, 10), (2, 5, 0), (3, -1, 10), (4, None, 10), (5, 12, 10)],
                               "record_id int, floor int, total_floor int")
    got = {r["record_id"]: r["floor_ratio"] for r in S.floor_ratios(df).collect()}
    assert got == {1: 0.5, 2: 1.0, 3: 0.0, 4: 0.5, 5: 1.0}


def test_all_zero_flags_decode_to_null(spark):
    from wanping import constants as K
    cols = ", ".join(f"{f} int" for f in K.DISTRICT_FLAGS)
    df = spark.createDataFrame([tuple([0] * 12), tuple([0, 1] + [0] * 10)], cols)
    got = [r[0] for r in df.select(S.decode_district_flags()).collect()]
    assert got == [None, "中正區"]


def test_exact_percentiles_narrow_a_wide_bracket_on_the_executors(spark, monkeypatch):
    import numpy as np

    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(50, 20, 20000), np.full(5000, 42.0), rng.uniform(0, 1e6, 50)])
    df = spark.createDataFrame([(float(v),) for v in vals], "u double")
    monkeypatch.setattr(S, "MAX_BRACKET_VALUES", 50)
    got = S.exact_percentiles(df, "u", [0.0, 0.01, 0.37, 0.5, 0.99, 1.0], accuracy=50)
    want = np.percentile(vals, [0, 1, 37, 50, 99, 100])
    assert np.allclose(got, want, rtol=0, atol=1e-9)
