"""Medians, nearest sales and price comparisons against brute force. All sales and requests are made up for the tests."""

import math
import random
import statistics

import numpy as np
import pytest

from conftest import duck
from wanping.operators.medians import grouped_medians
from wanping.operators.price_index import equal_home_index
from wanping.plans.trends import TREND_REVISIONS_SQL, trend_revisions


def test_medians_with_one_large_group(spark):
    rng = random.Random(1)
    groups = {"large": [rng.gauss(50, 9) for _ in range(30_001)], "same": [7.0] * 5000, "even": [4.0, 1.0, 9.0, 2.0], "one": [3.5],
              "two": [1.0, 2.0], "few": [round(rng.random(), 1) for _ in range(2000)], "steps": [1.0] * 1000 + [2.0] * 1000}
    rows = [(k, v, 0) for k, values in groups.items() for v in values] + [("one", None, 0)]
    df = spark.createDataFrame(rows, "g string, v double, n int").repartition(7)
    got = {r["g"]: (r["n"], r["median"]) for r in grouped_medians(df, ["g"], "v").collect()}
    assert got == {k: (len(v), statistics.median(v)) for k, v in groups.items()}
    assert grouped_medians(df.limit(0), ["g"], "v").count() == 0


def metres(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(min(h, 1.0)))


def test_index_equals_a_plain_regression(spark):
    rng = np.random.default_rng(4)
    n = 900
    rows = [(f"2025-{rng.integers(1, 7):02d}", f"d{rng.integers(3)}", f"k{rng.integers(2)}", *rng.normal(3, 1, 3).tolist(), int(rng.integers(2)))
            for _ in range(n)]
    rows = [(*r[:3], 0.1 * int(r[0][-1]) + 0.3 * int(r[1][1]) + 0.5 * r[3] - 0.2 * r[4] + float(rng.normal(0, 0.1)), *r[3:]) for r in rows]
    # A month whose only district is sold in no other month can't be compared.
    rows += [("2024-01", "alone", "k0", 5.0, 3.0, 1.0, 1.0, 0), ("2024-02", "alone", "k0", 6.0, 3.0, 1.0, 1.0, 0)]
    names = "ym string, district string, kind string, log_price double, log_area double, house_age double, floor_ratio double, has_parking int"
    got = {r["ym"]: r for r in equal_home_index(spark, spark.createDataFrame(rows, names).repartition(5)).collect()}
    levels = sorted({(i, r[i]) for r in rows for i in range(3)})
    X = np.array([[float(r[i] == v) for i, v in levels] + list(r[4:]) for r in rows])
    fit = np.linalg.lstsq(X, np.array([r[3] for r in rows]), rcond=None)[0]
    for ym, r in got.items():
        own = [x[3] for x in rows if x[0] == ym]
        assert r["n_sales"] == len(own)
        assert r["raw_index"] == pytest.approx(100 * np.exp(np.mean(own) - np.mean([x[3] for x in rows if x[0] == "2025-06"])))
        want = None if ym < "2025" else 100 * np.exp(fit[levels.index((0, ym))] - fit[levels.index((0, "2025-06"))])
        assert r["price_index"] == (want if want is None else pytest.approx(want))


def test_revisions_equal_their_sql(spark, small):
    got = sorted(map(tuple, trend_revisions(spark, small).collect()))
    want = sorted(duck(small).execute(TREND_REVISIONS_SQL).fetchall())
    assert len(got) == len(want) > 0
    assert all(a == pytest.approx(b) for a, b in zip(got, want))
