"""Sale-table jobs: load with quarantine, features, trims and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanping.catalog import read_table
from wanping.operators import sales as S
from wanping.session import work_path
from wanping.sources.tables import read_current, replace_table


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sale_records")


def load_sales_table(spark: SparkSession, sales: DataFrame, table_dir: str) -> dict:
    """Replace the sale table and its quarantine atomically; return counts.

    Rows failing the NOT NULL rules go to `<table_dir>/rejects` with the
    failed columns; the others become the new version of `<table_dir>/sales`.
    """
    passed, rejects = S.split_sale_load(sales)
    loaded_path = replace_table(passed, f"{table_dir}/sales")
    rejects_path = replace_table(rejects, f"{table_dir}/rejects")
    return {
        "sales": loaded_path,
        "rejects": rejects_path,
        "loaded": spark.read.parquet(loaded_path).count(),
        "rejected": spark.read.parquet(rejects_path).count(),
    }


def load_sale_records(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Load registered sales into the sale table; return the loaded table."""
    target = table_dir or work_path(spark, "tables")
    load_sales_table(spark, _sales(spark, root), target)
    return read_current(spark, f"{target}/sales")


def sale_load_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Sale rows the load refuses, with the columns that failed."""
    return S.split_sale_load(_sales(spark, root))[1]


def sale_month_index(spark: SparkSession, root: str) -> DataFrame:
    """Linear month index of each sale."""
    return S.sale_month_indexes(_sales(spark, root))


def floor_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Training floor ratio of each sale."""
    return S.floor_ratios(_sales(spark, root))


def sale_unit_prices(spark: SparkSession, root: str) -> DataFrame:
    sales = _sales(spark, root)
    return sales.select("record_id", S.unit_price(F.col("total_price"), F.col("building_area")).alias("unit_price")).where(
        F.col("unit_price").isNotNull() & (F.col("unit_price") > 0)
    )


def trim_unit_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Sales between the exact 1st and 99th percentiles of unit price."""
    return S.percentile_trim(sale_unit_prices(spark, root), "unit_price").select("record_id", "unit_price", "lo", "hi")


def approx_trim_unit_price(spark: SparkSession, root: str) -> DataFrame:
    """As the exact trim, with approximate percentile bounds."""
    return S.percentile_trim(sale_unit_prices(spark, root), "unit_price", approximate=True).select(
        "record_id", "unit_price", "lo", "hi")


def time_series_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five expanding time-ordered folds over the loaded sales."""
    sales = _sales(spark, root)
    passed, _ = S.split_sale_load(sales)
    months = S.sale_month_indexes(sales)
    rows = passed.select("record_id").join(months, "record_id")
    return S.time_series_folds(rows, "month_index", "record_id")


_DECODE_SQL = r"""
WITH d AS (
  SELECT record_id,
    CASE WHEN dist_zhongshan = 0 AND dist_zhongzheng = 0 AND dist_xinyi = 0 AND dist_neihu = 0 AND dist_beitou = 0
          AND dist_nangang = 0 AND dist_shilin = 0 AND dist_datong = 0 AND dist_daan = 0 AND dist_wenshan = 0
          AND dist_songshan = 0 AND dist_wanhua = 0 THEN NULL
     ELSE ['中山區','中正區','信義區','內湖區','北投區','南港區','士林區','大同區','大安區','文山區','松山區','萬華區'][
       list_position([dist_zhongshan, dist_zhongzheng, dist_xinyi, dist_neihu, dist_beitou, dist_nangang, dist_shilin,
                      dist_datong, dist_daan, dist_wenshan, dist_songshan, dist_wanhua],
                     greatest(dist_zhongshan, dist_zhongzheng, dist_xinyi, dist_neihu, dist_beitou, dist_nangang,
                              dist_shilin, dist_datong, dist_daan, dist_wenshan, dist_songshan, dist_wanhua))] END AS district,
    TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(transaction_ym, '^\s+|\s+$', '', 'g'),
                    '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN trunc(TRY_CAST(regexp_replace(transaction_ym, '^\s+|\s+$', '', 'g') AS DOUBLE)) END AS INTEGER) AS transaction_date,
    CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
    CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
    CASE WHEN isfinite(building_area) THEN building_area END AS building_area,
    CASE WHEN isfinite(land_area) THEN land_area END AS land_area,
    CASE WHEN isfinite(total_price) THEN total_price END AS total_price,
    CASE WHEN isfinite(unit_price) THEN unit_price END AS unit_price,
    has_parking, rooms, halls, bathrooms
  FROM sale_records
)
"""

LOADED_SALES_SQL = _DECODE_SQL + """
SELECT * FROM d WHERE district IS NOT NULL AND transaction_date IS NOT NULL AND latitude IS NOT NULL
  AND longitude IS NOT NULL AND building_area IS NOT NULL AND land_area IS NOT NULL AND total_price IS NOT NULL
  AND unit_price IS NOT NULL AND has_parking IS NOT NULL AND rooms IS NOT NULL AND halls IS NOT NULL
  AND bathrooms IS NOT NULL
"""

SALE_LOAD_REJECTS_SQL = _DECODE_SQL + """
, f AS (
  SELECT record_id, list_filter([
    CASE WHEN district IS NULL THEN 'district' END, CASE WHEN transaction_date IS NULL THEN 'transaction_date' END,
    CASE WHEN latitude IS NULL THEN 'latitude' END, CASE WHEN longitude IS NULL THEN 'longitude' END,
    CASE WHEN building_area IS NULL THEN 'building_area' END, CASE WHEN land_area IS NULL THEN 'land_area' END,
    CASE WHEN total_price IS NULL THEN 'total_price' END, CASE WHEN unit_price IS NULL THEN 'unit_price' END,
    CASE WHEN has_parking IS NULL THEN 'has_parking' END, CASE WHEN rooms IS NULL THEN 'rooms' END,
    CASE WHEN halls IS NULL THEN 'halls' END, CASE WHEN bathrooms IS NULL THEN 'bathrooms' END], lambda x: x IS NOT NULL) AS failed_columns
  FROM d
)
SELECT record_id, failed_columns FROM f WHERE len(failed_columns) > 0
"""

SALE_MONTH_INDEX_SQL = _DECODE_SQL.replace("AS INTEGER) AS transaction_date", "AS BIGINT) AS transaction_date") + """
SELECT record_id, CAST(coalesce(floor(transaction_date / 100) * 12 + ((transaction_date % 100) + 100) % 100, 0) AS INTEGER) AS month_index FROM d
"""

FLOOR_RATIOS_SQL = """
SELECT record_id, CASE WHEN floor IS NULL OR total_floor IS NULL THEN 0.5
  ELSE least(greatest(floor / CASE WHEN total_floor = 0 THEN 1 ELSE total_floor END, 0.0), 1.0) END AS floor_ratio
FROM sale_records
"""

TRIM_UNIT_PRICE_OUTLIERS_SQL = """
WITH u AS (
  SELECT record_id, total_price / building_area AS unit_price FROM sale_records
  WHERE isfinite(total_price) AND isfinite(building_area) AND building_area <> 0
), v AS (SELECT * FROM u WHERE unit_price > 0),
b AS (SELECT quantile_cont(unit_price, 0.01) AS lo, quantile_cont(unit_price, 0.99) AS hi FROM v)
SELECT record_id, unit_price, lo, hi FROM v, b WHERE unit_price BETWEEN lo AND hi
"""

TIME_SERIES_FOLDS_SQL = LOADED_SALES_SQL.replace("SELECT * FROM d WHERE", "SELECT d.record_id, CAST(coalesce(floor(transaction_date / 100) * 12 + ((transaction_date % 100) + 100) % 100, 0) AS INTEGER) AS month_index FROM d WHERE", 1)
TIME_SERIES_FOLDS_SQL = "WITH loaded AS (" + TIME_SERIES_FOLDS_SQL + """),
p AS (SELECT record_id, row_number() OVER (ORDER BY month_index, record_id) - 1 AS position FROM loaded),
n AS (SELECT count(*) AS n, count(*) // 6 AS t FROM loaded),
folds AS (SELECT unnest(range(5)) AS fold)
SELECT CAST(fold AS INTEGER) AS fold, record_id, position,
       CASE WHEN position < n - (5 - fold) * t THEN 'train' ELSE 'valid' END AS role
FROM p, n, folds WHERE position < n - (5 - fold) * t + t
"""
