"""Text normalisation as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip sees it, plus the ideographic space.
_WS = "[\\s\\u00a0\\u3000\\u2000-\\u200b\\u2028\\u2029\\u202f\\u205f\\ufeff]"

# A decimal number, as text: optional sign, digits with optional fraction,
# optional exponent.
NUMBER_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def bind(value: Column, body) -> Column:
    """`body(v)` where `v` is `value` evaluated once per row.

    Column expressions are trees, so a value used several times would be
    computed several times; a one-element transform names it instead.
    """
    return F.transform(F.array(value), body)[0]


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode included."""
    return F.regexp_replace(c, f"^{_WS}+|{_WS}+$", "")


def parse_number(c: Column) -> Column:
    """Text to double; anything that is not a plain decimal number gives NULL.

    The text is referenced once (a failed match extracts '' and '' casts to
    NULL), so a long expression passed in is evaluated only once per row.
    """
    return F.regexp_extract(c, f"^({NUMBER_PATTERN[1:-1]})$", 1).try_cast("double")


def first_number(c: Column) -> Column:
    """The first `\\d+\\.?\\d*` in the text, as a double; NULL if none."""
    found = F.regexp_extract(c, "([0-9]+[.]?[0-9]*)", 1)
    return F.when(found != "", found.try_cast("double"))


def int_before(c: Column, unit: str) -> Column:
    """The integer written right before `unit` (e.g. 3 in 3房), else NULL.

    For a decimal such as 1.5衛 it takes the integer part, 1.
    """
    found = F.regexp_extract(c, f"([0-9]+)(?:[.][0-9]+)?{unit}", 1)
    return F.when(found != "", found.try_cast("int"))


def contains_any(c: Column, words) -> Column:
    """True when the text contains one of the words; NULL text gives NULL."""
    pattern = "|".join(words)
    return c.rlike(pattern)
