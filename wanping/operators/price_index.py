"""Price index of equal homes: how prices moved by month, free of changes in which homes were sold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEASURES = ("log_area", "house_age", "floor_ratio", "has_parking")
SCHEMA = "ym string, n_sales bigint, price_index double, raw_index double"


def equal_home_index(spark: SparkSession, sales: DataFrame) -> DataFrame:
    """ym, n_sales, `price_index` and `raw_index`, both 100 in the latest month.

    `sales` has ym, district, kind, log_price and the MEASURES, none NULL. One least-squares fit gives each month, district
    and kind a level of its own, beside a slope for each measure. Spark sums products for each month, district and kind;
    these few thousand rows hold all that the fit needs. A month that shares nothing with the latest one, so that the
    sales can't tell them apart, has a NULL price_index.
    """
    names = ("log_price", *MEASURES)
    centre = sales.agg(*[F.avg(c) for c in names]).first()
    if centre[0] is None:
        return spark.createDataFrame([], SCHEMA)
    x = [F.col(c) - F.lit(m) for c, m in zip(names, centre)]
    products = [F.sum(a * b) for i, a in enumerate(x) for b in x[i:]]
    groups = sales.groupBy("ym", "district", "kind").agg(F.count(F.lit(1)), *[F.sum(a) for a in x], *products).collect()
    levels = sorted({(part, r[part]) for r in groups for part in range(3)})
    place = {level: i for i, level in enumerate(levels)}
    k = len(names)
    size = len(levels) + k
    moments = np.zeros((size, size))
    upper = np.triu_indices(k)
    months: dict[str, np.ndarray] = {}
    for r in groups:
        n, sums = r[3], np.array(r[4:4 + k])
        own = [place[part, r[part]] for part in range(3)]
        moments[np.ix_(own, own)] += n
        moments[own, len(levels):] += sums
        moments[len(levels) + upper[0], len(levels) + upper[1]] += r[4 + k:]
        months[r[0]] = months.get(r[0], 0) + np.array([n, sums[0]])
    moments = np.triu(moments) + np.triu(moments, 1).T
    rest = np.delete(np.arange(size), len(levels))
    square, target = moments[np.ix_(rest, rest)], moments[rest, len(levels)]
    # Scaled to ones on the diagonal, so that small numbers aren't taken for zeros.
    scale = 1 / np.sqrt(np.maximum(np.diag(square), 1e-300))
    inverse = np.linalg.pinv(square * np.outer(scale, scale), rcond=1e-10, hermitian=True) * np.outer(scale, scale)
    found = inverse @ target
    last = max(months)
    rows = []
    for ym, (n, total) in sorted(months.items()):
        step = np.zeros(len(rest))
        step[place[0, ym]] += 1
        step[place[0, last]] -= 1
        told = np.abs(square @ (inverse @ step) - step).max() < 1e-6
        raw = 100 * np.exp(total / n - months[last][1] / months[last][0])
        rows.append((ym, int(n), float(100 * np.exp(found @ step)) if told else None, float(raw)))
    return spark.createDataFrame(rows, SCHEMA)
