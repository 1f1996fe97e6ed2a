"""Sale-month rules: registered year-month numbers to text and month indexes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wanping.functions.text import parse_number, strip_ws


def year_month_number(raw: Column) -> Column:
    """The registered month text, trimmed, read as a number, truncated (bigint).

    `11502.0` gives 11502; text that is not a number gives NULL.
    """
    return parse_number(strip_ws(raw)).try_cast("bigint")


def ym_from_number(d: Column) -> Column:
    """'YYYY-MM' from a registered month number.

    Five digits are a ROC year (first three digits + 1911) and a month; six
    digits are a Gregorian year and month. Anything else gives NULL. Months
    are not validated, so 11513 gives 2026-13.
    """
    # The lambda binds the number text once, so the parsing above it is not
    # repeated in every branch.
    def fmt(s):
        roc = F.concat((F.substring(s, 1, 3).try_cast("int") + F.lit(1911)).cast("string"), F.lit("-"),
                       F.substring(s, 4, 2))
        greg = F.concat(F.substring(s, 1, 4), F.lit("-"), F.substring(s, 5, 2))
        return F.when(F.length(s) == 5, roc).when(F.length(s) == 6, greg)

    return F.transform(F.array(d.cast("string")), fmt)[0]


def ym_failure(raw: Column, d: Column) -> Column:
    """Why a month text gives no ym: null_text, not_numeric or bad_length."""
    s = d.cast("string")
    return (
        F.when(raw.isNull(), F.lit("null_text"))
        .when(d.isNull(), F.lit("not_numeric"))
        .when(~F.length(s).isin(5, 6), F.lit("bad_length"))
    )


def sale_month_index(d: Column) -> Column:
    """(d div 100) * 12 + d mod 100 with floor division; NULL d gives 0."""
    idx = F.floor(d / F.lit(100)) * F.lit(12) + F.pmod(d, F.lit(100))
    return F.coalesce(idx, F.lit(0)).try_cast("int")


def timestamp_month_index(ts: Column) -> Column:
    """(year - 1911) * 12 + month of a timestamp; 2026-03-08 gives 1383."""
    return ((F.year(ts) - F.lit(1911)) * F.lit(12) + F.month(ts)).cast("int")
