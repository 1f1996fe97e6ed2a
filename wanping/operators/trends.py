"""Market trends: monthly mean sale price, month-over-month growth, rankings.

The expensive step is one partial-then-final hash aggregate from sale rows to
(district, month) rows. Everything after it (lag, ranking, grids) runs on
that small table, which is bounded by 12 districts times the months observed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wanping import constants as K
from wanping.functions.months import year_month_number, ym_failure, ym_from_number
from wanping.functions.numbers import is_finite, round_half_even
from wanping.functions.text import strip_ws
from wanping.operators.common import attach_scalars, zip_position


def sale_year_months(sales: DataFrame) -> DataFrame:
    """Each sale's month as 'YYYY-MM', or the reason it cannot be used."""
    d = year_month_number(F.col("transaction_ym"))
    return sales.select(
        "record_id",
        ym_from_number(d).alias("ym"),
        ym_failure(F.col("transaction_ym"), d).alias("reason"),
    )


def trend_rows(sales: DataFrame, trim_district: bool = True, value: str = "total_price", carry: tuple = ()) -> DataFrame:
    """Sale rows usable for trends: (district, ym, `value`) and the columns in `carry`.

    The month must parse, the value (total price by default) must be finite
    and positive, and the district (trimmed unless `trim_district` is false)
    one of the 12 names.
    """
    district = strip_ws(F.col("district")) if trim_district else F.col("district")
    rows = sales.select(
        district.alias("district"),
        ym_from_number(year_month_number(F.col("transaction_ym"))).alias("ym"),
        F.col(value), *carry,
    )
    return rows.where(
        F.col("ym").isNotNull()
        & is_finite(F.col(value))
        & (F.col(value) > 0)
        & F.col("district").isin(*K.DISTRICTS)
    )


# Prices are summed as decimals, so a month's sum, and hence its mean, does
# not depend on the order rows arrive in (batch, stream or any partitioning).
PRICE_SUM_TYPE = "decimal(38,10)"


def price_sums(rows: DataFrame, value: str = "total_price") -> DataFrame:
    """Exact sum of `value` and sale count per (district, ym)."""
    return rows.groupBy("district", "ym").agg(
        F.sum(F.col(value).cast(PRICE_SUM_TYPE)).alias("price_sum"), F.count(F.lit(1)).alias("n_sales"))


def mean_from_sums(sums: DataFrame) -> DataFrame:
    return sums.select("district", "ym", (F.col("price_sum").cast("double") / F.col("n_sales")).alias("avg_price"),
                       "n_sales")


def monthly_mean_price(sales: DataFrame, trim_district: bool = True) -> DataFrame:
    """Unrounded mean total price and sale count per (district, ym)."""
    return mean_from_sums(price_sums(trend_rows(sales, trim_district)))


def monthly_growth(monthly: DataFrame, round_first: bool = False, keep: tuple = ()) -> DataFrame:
    """Month-over-month growth against the district's previous observed month.

    mom_pct is rounded half-even to 2 places, from unrounded means unless
    `round_first`, in which case the means are rounded to 1 place first.
    avg_price is reported rounded to 1 place. Columns named in `keep` pass
    through.
    """
    rounded = round_half_even(F.col("avg_price"), 1)
    base = rounded if round_first else F.col("avg_price")
    w = Window.partitionBy("district").orderBy("ym")
    with_base = monthly.select("district", "ym", base.alias("_base"), rounded.alias("avg_price"), *keep)
    prev = F.lag("_base").over(w)
    mom = F.when(prev.isNotNull() & (prev != 0), round_half_even((F.col("_base") - prev) / prev * F.lit(100.0), 2))
    return with_base.select("district", "ym", "avg_price", *keep, mom.alias("mom_pct"))


def rank_growth(growth: DataFrame, keep: tuple = ()) -> DataFrame:
    """growth_rank within each month: 1 for the highest growth, ties in zip order."""
    w = Window.partitionBy("ym").orderBy(
        F.col("mom_pct").isNull(), F.col("mom_pct").desc(), zip_position(F.col("district"))
    )
    rank = F.when(F.col("mom_pct").isNotNull(), F.row_number().over(w))
    return growth.select("district", "ym", "avg_price", *keep, "mom_pct", rank.cast("int").alias("growth_rank"))


def market_trends(sales: DataFrame) -> DataFrame:
    """Monthly mean price, growth and growth rank per district and month."""
    return rank_growth(monthly_growth(monthly_mean_price(sales)))


def monthly_mean_unit_price(sales: DataFrame) -> DataFrame:
    """Unrounded mean unit price (wan per ping) and sale count per (district, ym)."""
    sums = price_sums(trend_rows(sales, value="unit_price"), value="unit_price")
    return mean_from_sums(sums).withColumnRenamed("avg_price", "avg_unit_price")


def district_unit_price_trends(sales: DataFrame) -> DataFrame:
    """Monthly mean unit price per district, growth and growth rank.

    The same rules as market_trends applied to unit price: a price per ping
    compares districts and months without the mix of home sizes sold, which
    moves the mean total price.
    """
    monthly = monthly_mean_unit_price(sales).withColumnRenamed("avg_unit_price", "avg_price")
    ranked = rank_growth(monthly_growth(monthly, keep=("n_sales",)), keep=("n_sales",))
    return ranked.withColumnRenamed("avg_price", "avg_unit_price")


def growth_ranking(trends: DataFrame, month: str | None = None) -> DataFrame:
    """Districts ranked by growth in one month (default: the greatest ym)."""
    ranked = trends.where(F.col("mom_pct").isNotNull())
    if month is None:
        latest = trends.agg(F.max("ym").alias("_month"))
        ranked = attach_scalars(ranked, latest).where(F.col("ym") == F.col("_month"))
    else:
        ranked = ranked.where(F.col("ym") == F.lit(month))
    return ranked.select(
        "ym", F.col("growth_rank").alias("rank"), "district", "mom_pct", "avg_price"
    )


def growth_strength(trends: DataFrame) -> DataFrame:
    """Direction of each growth figure and its bar length, scaled per month."""
    moves = trends.where(F.col("mom_pct").isNotNull())
    top = F.max(F.abs("mom_pct")).over(Window.partitionBy("ym"))
    direction = (
        F.when(F.col("mom_pct") > 0, "up").when(F.col("mom_pct") < 0, "down").otherwise("flat")
    )
    bar = F.abs("mom_pct") / F.greatest(top, F.lit(0.01)) * F.lit(100.0)
    return moves.select("district", "ym", "mom_pct", direction.alias("direction"), bar.alias("bar"))


def growth_heat_matrix(trends: DataFrame) -> DataFrame:
    """The 12 districts times every observed month, with growth and heat."""
    months = trends.select("ym").distinct()
    grid = months.select(F.explode(F.array(*[F.lit(d) for d in K.DISTRICTS])).alias("district"), "ym")
    cells = grid.join(trends.select("district", "ym", "mom_pct"), ["district", "ym"], "left")
    heat = F.least(F.greatest((F.col("mom_pct") + 8.0) / 18.0, F.lit(0.0)), F.lit(1.0))
    return cells.select("district", "ym", "mom_pct", F.when(F.col("mom_pct").isNotNull(), heat).alias("heat"))


def district_growth_series(trends: DataFrame) -> DataFrame:
    """One row per district of the 12 with its month-ordered series."""
    spark = trends.sparkSession
    point = F.struct(
        F.col("ym").alias("ym"), F.col("avg_price").alias("avg_price"), F.col("mom_pct").alias("mom_pct")
    )
    series = trends.groupBy("district").agg(F.sort_array(F.collect_list(point)).alias("series"))
    dims = spark.createDataFrame([(d, i) for i, d in enumerate(K.DISTRICTS)], "district string, code int")
    empty = F.array().cast("array<struct<ym:string,avg_price:double,mom_pct:double>>")
    joined = F.broadcast(dims).join(series, "district", "left")
    filled = F.coalesce(F.col("series"), empty)
    return joined.select(
        "district", F.size(filled).cast("int").alias("n_months"), filled.alias("series"), "code"
    ).orderBy("code").drop("code")


def available_months(sales: DataFrame) -> DataFrame:
    """Distinct months with valid sales, their sale counts and the latest."""
    months = trend_rows(sales).groupBy("ym").agg(F.count(F.lit(1)).alias("n_sales"))
    latest = months.agg(F.max("ym").alias("_latest"))
    return attach_scalars(months, latest).select(
        "ym", (F.col("ym") == F.col("_latest")).alias("is_latest"), "n_sales"
    )


def trends_for_district(trends: DataFrame, district: str) -> DataFrame:
    """market_trends rows of one district; the name is trimmed first."""
    name = district.strip()
    return trends.where(F.col("district") == F.lit(name))
