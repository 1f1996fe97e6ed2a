"""Small plan-building helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wanping import constants as K


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row DataFrame to every row of `df`.

    Planned as a broadcast hash join on a constant key: the broadcast side is
    a single aggregate row, so its size is fixed.
    """
    key = "__scalar_key"
    right = F.broadcast(one_row.withColumn(key, F.lit(1)))
    return df.withColumn(key, F.lit(1)).join(right, key, "inner").drop(key)


def literal_position(c: Column, values) -> Column:
    """1-based position of `c` in a literal list, NULL when absent."""
    arr = F.array(*[F.lit(v) for v in values])
    pos = F.array_position(arr, c)
    return F.when(pos > 0, pos.cast("int"))


def zip_position(district: Column) -> Column:
    """Rank of a district in postal order (1 for 中正區)."""
    return literal_position(district, K.ZIP_ORDER)


def district_code(district: Column) -> Column:
    """Code 0..11 of a district name in code order, NULL when unknown."""
    return literal_position(district, K.DISTRICTS) - F.lit(1)


def district_dimension(spark: SparkSession) -> DataFrame:
    """The 12 districts with their code and postal position (a fixed table)."""
    rows = [(name, i, K.ZIP_ORDER.index(name) + 1) for i, name in enumerate(K.DISTRICTS)]
    return spark.createDataFrame(rows, "district string, code int, zip_pos int")


def is_known_district(c: Column) -> Column:
    return c.isin(*K.DISTRICTS)
