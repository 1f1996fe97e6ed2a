"""Exports and stored tables: what is written is what is read, also on a second run."""

import os

from pyspark.sql import functions as F

from wanping.functions.listing_text import floor_set_a
from wanping.plans import models
from wanping.sources.tables import replace_table
from wanping.streaming.sale_load import loaded_sales, upsert_sale_batch


def test_floors_of_any_height(spark):
    cases = {
        "1200樓": (1200, 1200, 1), "4-5樓": (4, 5, 2), "1、4-5": (1, 5, 3), "B1-2": (-1, 2, 3), "B2-B1": (-2, -1, 2),
        "3,5": (3, 5, 2), "2-6,4-8": (2, 8, 7), "3,3": (3, 3, 1), "1-2000000": (1, 2000000, 2000000),
        "頂樓": (None, None, None), "": (0, 0, 0), None: (0, 0, 0),
    }
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", floor_set_a(F.col("t")).alias("f")).collect()
    assert {r["t"]: tuple(r["f"]) for r in rows} == cases


def test_dictionaries_are_stored_and_read_back(spark, small, tmp_path):
    path = str(tmp_path / "dictionaries")
    for _ in range(2):
        want = {tuple(r) for r in models.category_dictionaries(spark, small, path).select("kind", "code", "name").collect()}
    assert {tuple(r) for r in models.load_category_dictionaries(spark, small, path).collect()} == want
    turned = spark.createDataFrame([("district", '{"0": "甲", "1": "乙"}')], "kind string, json string")
    replace_table(turned, path, partition_by=["kind"], fmt="text")
    assert {tuple(r) for r in models.load_category_dictionaries(spark, small, path).collect()} == {("district", 0, "甲"), ("district", 1, "乙")}


def test_a_sale_delivered_twice_is_loaded_once(spark, small, tmp_path):
    sales = spark.read.parquet(os.path.join(small, "sale_records.parquet")).limit(40)
    upsert_sale_batch(spark, sales.unionByName(sales), str(tmp_path), buckets=4)
    once = loaded_sales(spark, str(tmp_path))
    assert once.count() == once.select("record_id").distinct().count() > 0
