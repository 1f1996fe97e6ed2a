"""Stored broker B API responses: one row per listed item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanping import constants as K
from wanping.functions.text import contains_any, parse_number, strip_ws

# API field, column and whether it is a number.
FIELDS = (
    ("objName", "obj_name", False), ("price", "price", True), ("salePrice", "sale_price", True), ("style", "style", False),
    ("parking", "parking", False), ("lon", "lon", True), ("lat", "lat", True), ("landArea", "land_area", True),
    ("mainArea", "main_area", True), ("affiliatedArea", "affiliated_area", True), ("zipCode", "zip_code", False),
)
AGE = ("age", "age", True)


def _field(key: str, number: bool) -> Column:
    """A field of the object `item`. Numbers may be stored as text; text that is no number gives NULL."""
    found = F.try_variant_get("item", f"$.{key}", "string")
    return parse_number(strip_ws(found)) if number else found


def api_items(responses: DataFrame, fields: tuple = FIELDS) -> DataFrame:
    """One row per object in each response's item list; a body that is no JSON or lists nothing gives none."""
    items = F.try_variant_get(F.try_parse_json("body"), "$.data.buyHouseListDatas", "array<variant>")
    rows = responses.select("response_id", "district", F.posexplode(items).alias("pos", "item")).where(
        F.schema_of_variant("item").startswith("OBJECT"))
    return rows.select("response_id", (F.col("pos") + 1).cast("int").alias("item_pos"), "district",
                       *[_field(key, number).alias(name) for key, name, number in fields])


def residential(items: DataFrame) -> DataFrame:
    """Items whose style names no shop, office, land, parking space or the like; those without a style stay."""
    return items.where(~F.coalesce(contains_any(F.col("style"), K.STYLE_EXCLUDE_WORDS), F.lit(False)))
