import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from wanping.catalog import read_listings, read_table
from wanping.operators import geo as G
from wanping.operators import listings as L
from wanping.plans import models as PM
from wanping.session import fresh_path


@pytest.fixture(scope="module")
def synthetic(spark):
    # Made-up training rows: log price depends on area, age and a category.
    rng = np.random.default_rng(42)
    n = 3000
    area = rng.uniform(10, 60, n)
    age = rng.uniform(0, 50, n)
    cat = rng.integers(0, 12, n)
    y = 4.0 + 0.01 * area - 0.01 * age + 0.05 * cat + rng.normal(0, 0.2, n)
    rows = [(int(i), float(area[i]), float(age[i]), int(cat[i]), float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "id long, area double, age double, cat int, label double")


NAMES, CATEGORICAL = ["area", "age", "cat"], [False, False, True]


def test_dictionaries_read_each_table_once(spark, small, capsys):
    def scans(df):
        df.explain()
        return capsys.readouterr().out.count("FileScan parquet")

    sales, adverts = read_table(spark, small, "sale_records"), L.consolidate(read_listings(spark, small))
    stations = G.station_centres(read_table(spark, small, "metro_exits"))
    found = PM.category_dictionaries_from(sales, adverts, stations)
    assert scans(found) <= scans(sales) + scans(adverts.select("district", "latitude", "longitude"))


def test_the_training_table_prepares_its_rows_once(spark, small, monkeypatch):
    asked = []
    nearest = G.nearest_station
    monkeypatch.setattr(G, "nearest_station", lambda *args: asked.append(args) or nearest(*args))
    monkeypatch.setattr(PM, "work_path", lambda spark, *parts: fresh_path(spark, "-".join(parts)))
    PM.compute_training_table(spark, small)
    assert len(asked) == 2  # the sales and the adverts


def test_backtest_weighs_districts(spark, small):
    rows = PM.backtest_valuations(spark, small, params=PM.FULL_PARAMS | {"rounds": 20}).collect()
    total = next(r for r in rows if r["district"] is None)
    parts = [r for r in rows if r["district"] is not None]
    assert len(parts) > 1 and total["n_rows"] == sum(r["n_rows"] for r in parts)
    assert {r["train_rows"] for r in rows} == {total["train_rows"]} and total["train_rows"] > total["n_rows"]
    for name in ("mape", "coverage"):
        assert total[name] == pytest.approx(sum(r[name] * r["n_rows"] for r in parts) / total["n_rows"])


def test_later_passes_over_the_prepared_rows_read_only_their_columns(spark, small, capsys):
    PM.training_rows(spark, small).select("unit_price").agg(F.max("unit_price")).explain()
    schema = capsys.readouterr().out.split("ReadSchema: ")[1].splitlines()[0]
    assert "building_area" in schema and "dataset" not in schema and "row_id" not in schema
