"""Sale-table rules: load checks, decoding, month and floor features, trims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wanping import constants as K
from wanping.functions.months import sale_month_index, year_month_number
from wanping.functions.numbers import finite, is_finite
from wanping.operators.common import attach_scalars

# Columns of the loaded sale table, in order.
SALE_COLUMNS = (
    "record_id", "district", "transaction_date", "latitude", "longitude",
    "building_area", "land_area", "total_price", "unit_price",
    "has_parking", "rooms", "halls", "bathrooms",
)
_DOUBLES = ("latitude", "longitude", "building_area", "land_area", "total_price", "unit_price")


def decode_district_flags(flags=K.DISTRICT_FLAGS, names=K.DISTRICTS) -> Column:
    """Name of the first flag holding the row's maximum; all flags 0 gives NULL."""
    arr = F.array(*[F.col(f) for f in flags])
    names_arr = F.array(*[F.lit(n) for n in names])
    all_zero = F.forall(arr, lambda x: x == 0)
    pos = F.array_position(arr, F.array_max(arr))
    return F.when(~all_zero & (pos > 0), F.element_at(names_arr, pos.cast("int")))


def decoded_sales(sales: DataFrame, extra=()) -> DataFrame:
    """Sale rows in the sale-table layout, before the NOT NULL checks.

    The district comes from the one-hot flags, the month number from the
    registered month text, and non-finite numbers become NULL. `extra`
    source columns are carried unchanged.
    """
    cols = [F.col("record_id"), decode_district_flags().alias("district"),
            year_month_number(F.col("transaction_ym")).try_cast("int").alias("transaction_date")]
    cols += [finite(F.col(c)).alias(c) for c in _DOUBLES]
    cols += [F.col(c) for c in ("has_parking", "rooms", "halls", "bathrooms", *extra)]
    return sales.select(*cols)


def failed_columns() -> Column:
    """Required columns that are NULL, in sale-table column order."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in SALE_COLUMNS]))


def split_sale_load(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that pass, rejects with the columns that failed)."""
    checked = decoded_sales(sales).withColumn("failed_columns", failed_columns())
    passed = checked.where(F.size("failed_columns") == 0).select(*SALE_COLUMNS)
    rejects = checked.where(F.size("failed_columns") > 0).select("record_id", "failed_columns")
    return passed, rejects


def sale_month_indexes(sales: DataFrame) -> DataFrame:
    """Linear month index of each sale from its registered month number."""
    return sales.select("record_id", sale_month_index(year_month_number(F.col("transaction_ym"))).alias("month_index"))


def training_floor_ratio(floor: Column, total: Column) -> Column:
    """floor / total with total 0 read as 1, clipped to [0, 1]; NULLs give 0.5."""
    t = F.when(total == 0, F.lit(1)).otherwise(total)
    ratio = F.least(F.greatest(floor / t, F.lit(0.0)), F.lit(1.0))
    return F.when(floor.isNull() | total.isNull(), F.lit(0.5)).otherwise(ratio)


def floor_ratios(sales: DataFrame) -> DataFrame:
    return sales.select("record_id", training_floor_ratio(F.col("floor"), F.col("total_floor")).alias("floor_ratio"))


def unit_price(total: Column, area: Column) -> Column:
    """total / area, NULL if either is missing or non-finite or the area is 0."""
    ok = is_finite(total) & is_finite(area) & (area != 0)
    return F.when(ok, total / area)


def log_label(unit: Column) -> Column:
    return F.when(unit.isNotNull() & (unit > -1), F.log1p(unit))


def _rank_values(values: DataFrame, col: str) -> DataFrame:
    """Distinct values with counts, for exact rank selection."""
    return values.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))


# Most distinct values one exact-percentile bracket may send to the driver;
# a bracket holding more is narrowed again on the executors first.
MAX_BRACKET_VALUES = 100_000


def exact_percentiles(values: DataFrame, col: str, probs, accuracy: int = 100000, max_rounds: int = 12) -> list[float]:
    """Exact linearly interpolated percentiles of a column, computed distributedly.

    An approximate pass brackets the two ranks around each target position
    (with a slack of a few times the approximation error, n/accuracy ranks);
    one aggregate counts the rows below and inside the bracket and estimates
    the distinct values inside. When those are few, they reach the driver
    with their counts (a value held by a third of all rows is one entry);
    otherwise the same search runs again inside the bracket, which shrinks it
    by about accuracy/10 per level. A bracket that misses its ranks is widened
    and the pass repeated. The column is kept meanwhile, so that no pass reads
    the rows behind it again.
    """
    values = values.select(col).persist()
    n = values.count()
    if n == 0:
        values.unpersist()
        return [None for _ in probs]
    out = []
    for p in probs:
        pos = (n - 1) * p
        k_lo = int(pos)
        k_hi = min(k_lo + 1, n - 1)
        v_lo, v_hi = _values_at_ranks(values, col, n, k_lo, k_hi, accuracy, max_rounds, 0)
        out.append(v_lo + (v_hi - v_lo) * (pos - k_lo))
    values.unpersist()
    return out


def _values_at_ranks(values: DataFrame, col: str, n: int, k_lo: int, k_hi: int, accuracy: int, max_rounds: int,
                     depth: int) -> tuple:
    """Values at 0-based ascending ranks k_lo and k_hi of `col` among n rows."""
    slack = max(2.0, 4.0 * n / accuracy)
    c = F.col(col)
    for _ in range(max_rounds):
        lo_p = max((k_lo - slack) / n, 0.0)
        hi_p = min((k_hi + 1 + slack) / n, 1.0)
        a, b = values.agg(F.percentile_approx(col, [lo_p, hi_p], accuracy)).first()[0]
        if lo_p == 0.0:
            a = values.agg(F.min(col)).first()[0]
        if hi_p == 1.0:
            b = values.agg(F.max(col)).first()[0]
        within = (c >= a) & (c <= b)
        below, m, distinct = values.agg(
            F.count(F.when(c < a, 1)), F.count(F.when(within, 1)), F.approx_count_distinct(F.when(within, c))
        ).first()
        if below > k_lo or below + m <= k_hi:
            slack *= 4
            continue
        inside_rows = values.where(within)
        if distinct > MAX_BRACKET_VALUES and m < n and depth < 8:
            return _values_at_ranks(inside_rows, col, m, k_lo - below, k_hi - below, accuracy, max_rounds, depth + 1)
        inside = _rank_values(inside_rows, col).orderBy(col).collect()
        seen, v_lo, v_hi = below, None, None
        for r in inside:
            nxt = seen + r["_n"]
            if v_lo is None and k_lo < nxt:
                v_lo = r[col]
            if k_hi < nxt:
                v_hi = r[col]
                break
            seen = nxt
        return v_lo, v_hi
    raise RuntimeError("could not bracket the percentile")


def percentile_trim(df: DataFrame, col: str, lo_p: float = 0.01, hi_p: float = 0.99,
                    approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Rows with lo <= col <= hi for the lo_p and hi_p percentiles of `col`.

    Exact bounds are linearly interpolated; approximate bounds are values of
    the input within about n/accuracy ranks of the exact position.
    """
    values = df.select(col).where(F.col(col).isNotNull())
    if approximate:
        bounds = values.agg(F.percentile_approx(col, [lo_p, hi_p], accuracy).alias("_b"))
        bounds = bounds.select(F.col("_b")[0].alias("lo"), F.col("_b")[1].alias("hi"))
        with_b = attach_scalars(df, bounds)
    else:
        lo, hi = exact_percentiles(values, col, [lo_p, hi_p])
        with_b = df.withColumn("lo", F.lit(lo).cast("double")).withColumn("hi", F.lit(hi).cast("double"))
    return with_b.where((F.col(col) >= F.col("lo")) & (F.col(col) <= F.col("hi")))


def global_positions(df: DataFrame, order_cols: list[str], partitions: int | None = None) -> DataFrame:
    """Add `position` 0..n-1 in the order of `order_cols`, without one big task.

    The rows are range-partitioned on the full sort key (so one hot key value
    is spread over many partitions) and checkpointed, which fixes the
    partitioning. Per-partition counts give each partition's offset; rows are
    numbered inside their own partition.
    """
    spark = df.sparkSession
    from wanping.session import checkpoint_root

    checkpoint_root(spark)
    n_parts = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = df.repartitionByRange(n_parts, *order_cols).checkpoint(eager=True)
    with_pid = ranged.withColumn("_pid", F.spark_partition_id())
    counts = with_pid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    numbered = with_pid.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order_cols))
    )
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn("position", (F.col("_off") + F.col("_rn") - 1).cast("bigint"))
        .drop("_pid", "_rn", "_off")
    )


def time_series_folds(rows: DataFrame, month_col: str, id_col: str, k: int = 5) -> DataFrame:
    """Expanding time-ordered folds: one row per (fold, row) taking part.

    With n rows sorted by (month, id) and t = n div (k + 1), fold i validates
    on the t rows from n - (k - i) * t and trains on all earlier rows.
    """
    positioned = global_positions(rows.select(month_col, id_col), [month_col, id_col])
    n = positioned.count()
    t = n // (k + 1)
    starts = [n - (k - i) * t for i in range(k)]
    folds = F.array(*[F.struct(F.lit(i).alias("fold"), F.lit(s).cast("bigint").alias("start")) for i, s in enumerate(starts)])
    taking = F.filter(folds, lambda f: F.col("position") < f["start"] + F.lit(t))
    exploded = positioned.select(id_col, "position", F.explode(taking).alias("f"))
    role = F.when(F.col("position") < F.col("f.start"), "train").otherwise("valid")
    return exploded.select(
        F.col("f.fold").cast("int").alias("fold"), F.col(id_col).alias("record_id"), "position", role.alias("role")
    )
