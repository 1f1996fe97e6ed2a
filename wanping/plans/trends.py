"""Trend jobs over the sale table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wanping.catalog import read_table
from wanping.operators import trends as T


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sale_records")


def market_trends(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean sale price per district, growth and growth rank."""
    return T.market_trends(_sales(spark, root))


def monthly_mean_price(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded mean total price and sale count per district and month."""
    return T.monthly_mean_price(_sales(spark, root))


def monthly_growth_rounded_first(spark: SparkSession, root: str) -> DataFrame:
    """Older growth series: untrimmed districts, means rounded before growth."""
    return T.monthly_growth(T.monthly_mean_price(_sales(spark, root), trim_district=False), round_first=True)


def growth_ranking_latest(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """Districts ranked by growth in one month, by default the latest."""
    return T.growth_ranking(T.market_trends(_sales(spark, root)), month)


def growth_strength(spark: SparkSession, root: str) -> DataFrame:
    """Direction and relative bar length of each growth figure."""
    return T.growth_strength(T.market_trends(_sales(spark, root)))


def growth_heat_matrix(spark: SparkSession, root: str) -> DataFrame:
    """District by month growth grid with a heat value, gaps included."""
    return T.growth_heat_matrix(T.market_trends(_sales(spark, root)))


def district_growth_series(spark: SparkSession, root: str) -> DataFrame:
    """Month-ordered series per district of the 12, empty ones included."""
    return T.district_growth_series(T.market_trends(_sales(spark, root)))


def district_unit_price_trends(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean unit price (wan per ping) per district, growth and rank."""
    return T.district_unit_price_trends(_sales(spark, root))


def available_months(spark: SparkSession, root: str) -> DataFrame:
    """Distinct months with valid sales, marking the latest."""
    return T.available_months(_sales(spark, root))


def sale_year_months(spark: SparkSession, root: str) -> DataFrame:
    """Each sale's month as YYYY-MM or the reason it is unusable."""
    return T.sale_year_months(_sales(spark, root))


def trends_for_district(spark: SparkSession, root: str, district: str = "大安區") -> DataFrame:
    """The trend rows of one requested district."""
    return T.trends_for_district(T.market_trends(_sales(spark, root)), district)


# Shared DuckDB steps: parse the month number and keep rows usable for trends.
def trend_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How far late registrations moved each month's mean price: one row per month in which such sales were reported.

    Sales are summed per district, sale month and month of the report first, so the running sums cover few rows.
    """
    rows = T.trend_rows(read_table(spark, root, "sale_records"), carry=("reported_at",)).withColumn(
        "reported_ym", F.date_format("reported_at", "yyyy-MM"))
    month = F.substring("ym", 6, 2).try_cast("int")
    sums = rows.where(month.between(1, 12)).groupBy("district", "ym", "reported_ym").agg(
        F.count(F.lit(1)).alias("n_new"), F.sum(F.col("total_price").cast(T.PRICE_SUM_TYPE)).alias("new"))
    whole = Window.partitionBy("district", "ym")
    so_far = whole.orderBy("reported_ym").rowsBetween(Window.unboundedPreceding, 0)

    def number(ym: str) -> Column:
        return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int")

    def mean(w) -> Column:
        return F.sum("new").over(w).cast("double") / F.sum("n_new").over(w)

    return sums.select("district", "ym", "reported_ym", (number("reported_ym") - number("ym")).alias("months_late"), "n_new",
                       F.sum("n_new").over(so_far).alias("n_sales"), mean(so_far).alias("avg_price"),
                       (mean(so_far) / mean(whole)).alias("to_final"))


_TREND_BASE_SQL = r"""
WITH parsed AS (
  SELECT record_id, district, {value} AS total_price,
         regexp_replace(transaction_ym, '^\s+|\s+$', '', 'g') AS t
  FROM sale_records
), numbered AS (
  SELECT *, CASE WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 THEN CAST(trunc(TRY_CAST(t AS DOUBLE)) AS BIGINT) END AS d
  FROM parsed
), months AS (
  SELECT *, CASE WHEN length(CAST(d AS VARCHAR)) = 5
                   THEN CAST(CAST(substr(CAST(d AS VARCHAR), 1, 3) AS INTEGER) + 1911 AS VARCHAR) || '-' || substr(CAST(d AS VARCHAR), 4, 2)
                 WHEN length(CAST(d AS VARCHAR)) = 6
                   THEN substr(CAST(d AS VARCHAR), 1, 4) || '-' || substr(CAST(d AS VARCHAR), 5, 2) END AS ym
  FROM numbered
), kept AS (
  SELECT {district} AS district, ym, total_price FROM months
  WHERE ym IS NOT NULL AND total_price IS NOT NULL AND NOT isnan(total_price)
    AND isfinite(total_price) AND total_price > 0
    AND {district} IN ('中山區','中正區','信義區','內湖區','北投區','南港區','士林區','大同區','大安區','文山區','松山區','萬華區')
), monthly AS (
  SELECT district, ym, CAST(sum(CAST(total_price AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS mean_price,
         count(*) AS n_sales FROM kept GROUP BY district, ym
)
"""

_TRIMMED = r"regexp_replace(district, '^\s+|\s+$', '', 'g')"


def _base(district: str, value: str = "total_price") -> str:
    """The shared steps for a district expression and a value column."""
    return _TREND_BASE_SQL.format(district=district, value=value)


MONTHLY_MEAN_PRICE_SQL = _base(_TRIMMED) + """
SELECT district, ym, mean_price AS avg_price, n_sales FROM monthly
"""

_GROWTH_SQL = """
, growth AS (
  SELECT district, ym, round_even(mean_price * 10, 0) / 10 AS avg_price,
         {base} AS base,
         lag({base}) OVER (PARTITION BY district ORDER BY ym) AS prev
  FROM monthly
), g2 AS (
  SELECT district, ym, avg_price,
         CASE WHEN prev IS NOT NULL AND prev <> 0 THEN round_even((base - prev) / prev * 100 * 100, 0) / 100 END AS mom_pct
  FROM growth
)
"""

_ZIP_SQL = ("list_position(['中正區','大同區','中山區','松山區','大安區','萬華區',"
            "'信義區','士林區','北投區','內湖區','南港區','文山區'], district)")

MARKET_TRENDS_SQL = _base(_TRIMMED) + _GROWTH_SQL.format(base="mean_price") + f"""
SELECT district, ym, avg_price, mom_pct,
       CASE WHEN mom_pct IS NOT NULL THEN CAST(row_number() OVER (
         PARTITION BY ym ORDER BY (mom_pct IS NULL), mom_pct DESC, {_ZIP_SQL}) AS INTEGER) END AS growth_rank
FROM g2
"""

MONTHLY_GROWTH_ROUNDED_FIRST_SQL = (
    _base("district")
    + _GROWTH_SQL.format(base="round_even(mean_price * 10, 0) / 10")
    + "SELECT district, ym, avg_price, mom_pct FROM g2"
)

_TRENDS_CTE = "WITH trends AS (" + MARKET_TRENDS_SQL + ")"

GROWTH_RANKING_LATEST_SQL = _TRENDS_CTE + """
SELECT ym, growth_rank AS rank, district, mom_pct, avg_price FROM trends
WHERE mom_pct IS NOT NULL AND ym = (SELECT max(ym) FROM trends)
"""

GROWTH_STRENGTH_SQL = _TRENDS_CTE + """
SELECT district, ym, mom_pct,
       CASE WHEN mom_pct > 0 THEN 'up' WHEN mom_pct < 0 THEN 'down' ELSE 'flat' END AS direction,
       abs(mom_pct) / greatest(max(abs(mom_pct)) OVER (PARTITION BY ym), 0.01) * 100 AS bar
FROM trends WHERE mom_pct IS NOT NULL
"""

GROWTH_HEAT_MATRIX_SQL = _TRENDS_CTE + """
, grid AS (
  SELECT d.district, m.ym FROM (SELECT DISTINCT ym FROM trends) m,
    (SELECT unnest(['中山區','中正區','信義區','內湖區','北投區','南港區','士林區','大同區','大安區','文山區','松山區','萬華區']) AS district) d
)
SELECT g.district, g.ym, t.mom_pct,
       CASE WHEN t.mom_pct IS NOT NULL THEN least(greatest((t.mom_pct + 8) / 18, 0), 1) END AS heat
FROM grid g LEFT JOIN trends t ON g.district = t.district AND g.ym = t.ym
"""

AVAILABLE_MONTHS_SQL = _base(_TRIMMED) + """
, m AS (SELECT ym, count(*) AS n_sales FROM kept GROUP BY ym)
SELECT ym, ym = (SELECT max(ym) FROM m) AS is_latest, n_sales FROM m
"""

SALE_YEAR_MONTHS_SQL = _base(_TRIMMED) + """
SELECT m.record_id, m.ym,
       CASE WHEN s.transaction_ym IS NULL THEN 'null_text'
            WHEN m.d IS NULL THEN 'not_numeric'
            WHEN length(CAST(m.d AS VARCHAR)) NOT IN (5, 6) THEN 'bad_length' END AS reason
FROM months m JOIN sale_records s USING (record_id)
"""

DISTRICT_UNIT_PRICE_TRENDS_SQL = _base(_TRIMMED, "unit_price") + _GROWTH_SQL.format(base="mean_price") + f"""
SELECT g2.district, g2.ym, g2.avg_price AS avg_unit_price, monthly.n_sales, g2.mom_pct,
       CASE WHEN g2.mom_pct IS NOT NULL THEN CAST(row_number() OVER (
         PARTITION BY g2.ym ORDER BY (g2.mom_pct IS NULL), g2.mom_pct DESC, {_ZIP_SQL.replace("district", "g2.district")}
       ) AS INTEGER) END AS growth_rank
FROM g2 JOIN monthly USING (district, ym)
"""

TRENDS_FOR_DISTRICT_SQL = _TRENDS_CTE + """
SELECT * FROM trends WHERE district = '大安區'
"""

TREND_REVISIONS_SQL = _base(_TRIMMED) + """,
dated AS (SELECT record_id, strftime(reported_at, '%Y-%m') AS reported_ym FROM sale_records),
sales AS (
  SELECT """ + _TRIMMED + """ AS district, ym, total_price, reported_ym FROM months JOIN dated USING (record_id)
  WHERE TRY_CAST(ym[6:7] AS INTEGER) BETWEEN 1 AND 12 AND isfinite(total_price) AND total_price > 0
    AND """ + _TRIMMED + """ IN (SELECT tname FROM district_shapes WHERE tname <> '')),
steps AS (SELECT district, ym, reported_ym, count(*) AS n_new FROM sales GROUP BY ALL)
SELECT n.district, n.ym, n.reported_ym,
       CAST(n.reported_ym[1:4] AS INTEGER) * 12 + CAST(n.reported_ym[6:7] AS INTEGER)
         - CAST(n.ym[1:4] AS INTEGER) * 12 - CAST(n.ym[6:7] AS INTEGER) AS months_late,
       n.n_new, count(*) FILTER (s.reported_ym <= n.reported_ym) AS n_sales,
       avg(s.total_price) FILTER (s.reported_ym <= n.reported_ym) AS avg_price,
       avg(s.total_price) FILTER (s.reported_ym <= n.reported_ym) / avg(s.total_price) AS to_final
FROM steps n JOIN sales s USING (district, ym) GROUP BY ALL
"""
