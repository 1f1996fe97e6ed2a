"""Market trends maintained from a stream of sale registrations.

The stateful part is a streaming aggregate of price sums and counts per
(district, ym). It has no watermark, so a registration that arrives 30
months after its sale month still updates its own month; the state is
bounded by 12 districts times the months observed. Each micro-batch writes
the complete aggregate as a new version; growth and ranks are derived from
it with the batch operators, so the result equals the batch job's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wanping.operators import trends as T
from wanping.sources.tables import read_current, replace_table
from wanping.streaming.common import prepare, run_until_drained


def run_trend_stream(spark: SparkSession, sales_stream: DataFrame, state_dir: str, checkpoint_dir: str) -> None:
    """Fold all available sale files into the (district, ym) aggregate table."""
    prepare(spark)
    agg = T.price_sums(T.trend_rows(sales_stream))
    writer = (agg.writeStream.outputMode("complete")
              .foreachBatch(lambda df, _: replace_table(df, state_dir))
              .option("checkpointLocation", checkpoint_dir))
    run_until_drained(writer)


def trends_from_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """market_trends rows from the aggregate table."""
    return T.rank_growth(T.monthly_growth(T.mean_from_sums(read_current(spark, state_dir))))
