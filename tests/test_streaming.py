from pyspark.sql import functions as F

from conftest import rows_of
from wanping.operators import trends as T
from wanping.streaming import dedup, sale_load, trends
from wanping.operators import listings as L


def _arrivals(spark, df, time_col, folder):
    out = f"{folder}/files"
    df.withColumn("arrival", F.year(time_col)).write.partitionBy("arrival").parquet(out)
    return (spark.readStream.schema(spark.read.parquet(out).schema).option("maxFilesPerTrigger", 2)
            .option("recursiveFileLookup", "true").parquet(out))


def test_trend_stream_equals_batch_and_resumes(spark, small, tmp_path):
    sales = spark.read.parquet(f"{small}/sale_records.parquet")
    stream = _arrivals(spark, sales, "reported_at", str(tmp_path))
    trends.run_trend_stream(spark, stream, str(tmp_path / "state"), str(tmp_path / "ckpt"))
    trends.run_trend_stream(spark, stream, str(tmp_path / "state"), str(tmp_path / "ckpt"))
    got = trends.trends_from_state(spark, str(tmp_path / "state"))
    assert rows_of(got.collect()) == rows_of(T.market_trends(sales).collect())


def test_dedup_stream_equals_batch(spark, small, tmp_path):
    rows = spark.read.parquet(f"{small}/broker_listings.parquet")
    stream = _arrivals(spark, rows, "scraped_at", str(tmp_path))
    dedup.run_dedup_stream(spark, stream, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    got = dedup.first_seen_from_outputs(spark, str(tmp_path / "out"))
    want = L.first_seen(rows.withColumn("listing_id", F.lit(0)))
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_newest_report_of_a_sale_counts(spark, small, tmp_path):
    from wanping.operators import sales as S
    sales = spark.read.parquet(f"{small}/sale_records.parquet")
    # Every tenth sale is reported again a day later: half of these lose their price, the others get one.
    again = sales.where("record_id % 10 = 0").withColumns({
        "reported_at": F.col("reported_at") + F.expr("interval 1 day"),
        "total_price": F.when(F.col("record_id") % 20 > 0, F.lit(5.0)), "unit_price": F.lit(1.0)})
    rows, table = f"{tmp_path}/in", f"{tmp_path}/table"
    for part in (again, sales, sales.where("record_id % 3 = 0")):
        part.write.mode("append").parquet(rows)
        stream = spark.readStream.schema(sales.schema).parquet(rows)
        for _ in range(2):
            sale_load.run_sale_load_stream(spark, stream, table, f"{tmp_path}/ckpt")
    passed, rejects = S.split_sale_load(sales.where("record_id % 10 > 0").unionByName(again))
    assert rows_of(sale_load.loaded_sales(spark, table).collect()) == rows_of(passed.collect())
    assert rows_of(sale_load.quarantined_sales(spark, table).collect()) == rows_of(rejects.collect())
