from pyspark.sql import functions as F

from wanping.catalog import read_listings, read_table, spread
from wanping.functions.text import bind


def test_spread_deals_a_thin_scan_over_the_cores_and_keeps_every_row(spark, small):
    raw = spark.read.parquet(f"{small}/broker_listings.parquet")
    spread_rows = spread(raw)
    cores = spark.sparkContext.defaultParallelism
    assert spread_rows.rdd.getNumPartitions() >= min(cores, raw.rdd.getNumPartitions() * cores)
    assert sorted(map(tuple, spread_rows.collect()), key=repr) == sorted(map(tuple, raw.collect()), key=repr)


def test_spread_leaves_a_wide_scan_alone(spark):
    wide = spark.range(0, 1000, numPartitions=spark.sparkContext.defaultParallelism * 2)
    assert spread(wide) is wide


def test_listing_ids_are_unique_and_stable(spark, small):
    a = read_listings(spark, small).select("listing_id", "title").collect()
    b = read_listings(spark, small).select("listing_id", "title").collect()
    assert len({r[0] for r in a}) == len(a)
    assert sorted(a) == sorted(b)


def test_filters_reach_the_scan_through_the_spread(spark, small):
    df = read_table(spark, small, "feed_b_pages").where(F.col("page_no") == 1).select("page_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(page_no), EqualTo(page_no,1)]" in plan


def test_bind_evaluates_once_and_passes_nulls(spark):
    df = spark.createDataFrame([(2,), (None,)], "x int")
    got = df.select(bind(F.col("x") * 10, lambda v: F.struct((v + 1).alias("a"), (v - 1).alias("b"))).alias("s")).collect()
    assert [tuple(r["s"]) for r in got] == [(21, 19), (None, None)]
