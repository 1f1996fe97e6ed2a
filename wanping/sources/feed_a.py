"""Stored broker A search responses: JSON bodies to one row per object."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Declared schema of a broker A search response body.
RESPONSE_SCHEMA = (
    "status string, content struct<totalCnt: int, object: array<struct<"
    "address: string, latitude: double, longitude: double, age: string, areaBuilding: double, "
    "totalPrice: double, isParking: boolean, parking: array<string>, totalLayout: string, "
    "addLayout: string, totalfloor: string, floor: string, houselandtype: array<string>>>>"
)


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Responses with the parsed body in `_doc` (NULL when unparsable)."""
    return responses.withColumn("_doc", F.from_json(F.col("body"), RESPONSE_SCHEMA, {"mode": "PERMISSIVE"}))


def unparsable_count(responses: DataFrame) -> DataFrame:
    """One row: how many bodies failed to parse as JSON."""
    ok = F.try_parse_json(F.col("body")).isNotNull()
    return responses.agg(F.count_if(~ok).alias("unparsable"), F.count(F.lit(1)).alias("responses"))


def flatten_feed_a(responses: DataFrame) -> DataFrame:
    """One raw row per object among the first `totalCnt` of each response."""
    doc = parsed_responses(responses)
    objs = F.col("_doc.content.object")
    cnt = F.col("_doc.content.totalCnt")
    kept = F.when((cnt > 0) & objs.isNotNull(), F.slice(objs, 1, F.least(cnt, F.size(objs))))
    exploded = doc.select("response_id", "district", F.posexplode(kept).alias("_pos", "o"))
    o = F.col("o")
    return exploded.select(
        "response_id", (F.col("_pos") + 1).cast("int").alias("item_pos"), "district",
        o["address"].alias("address"), o["latitude"].alias("latitude"), o["longitude"].alias("longitude"),
        o["age"].alias("age"), o["areaBuilding"].alias("area_building"), o["totalPrice"].alias("total_price"),
        o["isParking"].alias("is_parking"),
        F.when(o["parking"].isNotNull(), F.size(o["parking"])).cast("int").alias("parking_count"),
        o["totalLayout"].alias("total_layout"), o["addLayout"].alias("add_layout"),
        o["totalfloor"].alias("total_floor"), o["floor"].alias("floor"), o["houselandtype"].alias("type_codes"),
    )


def response_item_counts(responses: DataFrame) -> DataFrame:
    """Per response, without exploding: whether it parses, the objects it
    delivers, the count it advertises, and the items flatten_feed_a keeps."""
    doc = parsed_responses(responses)
    objs = F.col("_doc.content.object")
    cnt = F.col("_doc.content.totalCnt")
    kept = F.when((cnt > 0) & objs.isNotNull(), F.least(cnt, F.size(objs))).otherwise(0)
    return doc.select(
        "response_id", "district", "fetched_at",
        F.try_parse_json(F.col("body")).isNull().alias("unparsable"),
        F.coalesce(F.size(objs), F.lit(0)).alias("delivered"), cnt.alias("advertised"), kept.alias("items"),
    )
