"""Request tables: defaults, validation, category codes, candidate layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wanping import constants as K
from wanping.functions.text import strip_ws


def with_valuation_defaults(req: DataFrame) -> DataFrame:
    """NULL request fields take the serving defaults."""
    out = req
    for name, value in K.VALUATION_DEFAULTS.items():
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value).cast(req.schema[name].dataType)))
    return out


def valuation_errors() -> Column:
    return F.array_compact(F.array(
        F.when(~F.coalesce(strip_ws(F.col("district")).isin(*K.DISTRICTS), F.lit(False)), F.lit("district")),
        F.when(F.col("building_area").isNull() | (F.col("building_area") <= 0), F.lit("area")),
        F.when(F.col("house_age") < 0, F.lit("age")),
        F.when(F.col("total_floors") <= 0, F.lit("total_floors")),
        F.when(~F.coalesce(F.col("house_type").isin(*K.TYPE_WORDS), F.lit(False)), F.lit("house_type")),
    ))


def budget_errors() -> Column:
    band = F.col("mode") == "band"
    return F.array_compact(F.array(
        F.when(~F.coalesce(F.col("mode").isin("scenario", "band"), F.lit(False)), F.lit("mode")),
        F.when(F.col("budget").isNull() | (F.col("budget") <= 0), F.lit("budget")),
        F.when(F.col("area").isNull() | (F.col("area") <= 0), F.lit("area")),
        F.when(F.col("house_age") < 0, F.lit("age")),
        F.when(F.coalesce(band, F.lit(False)) & (F.col("total_floors").isNull() | (F.col("total_floors") <= 0)),
               F.lit("total_floors")),
    ))


def validate_budget(req: DataFrame) -> DataFrame:
    errors = budget_errors()
    warnings = F.array_compact(F.array(
        F.when(~F.coalesce(strip_ws(F.col("district")).isin(*K.DISTRICTS), F.lit(False)), F.lit("district"))))
    lat0, lon0 = K.SCENARIO_DEFAULT_POINT
    return req.select(
        "request_id", (F.size(errors) == 0).alias("valid"), errors.alias("errors"), warnings.alias("warnings"),
        F.coalesce(F.col("latitude"), F.lit(lat0)).alias("latitude"),
        F.coalesce(F.col("longitude"), F.lit(lon0)).alias("longitude"),
    )


def category_codes(names: DataFrame) -> DataFrame:
    """Zero-based codes in code-point order of each kind's distinct non-NULL names.

    The window has one partition per kind; its size is the number of distinct
    names of that kind (districts or stations), not the number of rows.
    """
    distinct = names.where(F.col("name").isNotNull()).select("kind", "name").distinct()
    w = Window.partitionBy("kind").orderBy("name")
    return distinct.select("kind", "name", (F.row_number().over(w) - 1).cast("int").alias("code"))


def encode(df: DataFrame, name_col: Column, dictionary: DataFrame, kind: str, code_col: str, known_col: str) -> DataFrame:
    """Look a name up in a dictionary; Spark broadcasts it if its stored size allows."""
    d = dictionary.where(F.col("kind") == kind).select(F.col("name").alias("_name"), F.col("code").alias("_code"))
    keyed = df.withColumn("_lookup", name_col)
    joined = keyed.join(d, keyed["_lookup"] == d["_name"], "left")
    return joined.withColumn(code_col, F.coalesce(F.col("_code"), F.lit(0)).cast("int")).withColumn(
        known_col, F.col("_code").isNotNull()).drop("_lookup", "_name", "_code")


def _layout_structs(layouts):
    return F.array(*[
        F.struct(F.lit(i + 1).alias("pos"), F.lit(label).alias("layout"),
                 F.array(*[F.lit(x) for x in flags]).alias("type_flags"),
                 F.lit(r).alias("rooms"), F.lit(h).alias("halls"), F.lit(b).alias("bathrooms"))
        for i, (label, flags, r, h, b) in enumerate(layouts)
    ])


def expand_scenarios(req: DataFrame) -> DataFrame:
    """Each scenario-mode request times the four fixed layouts (a generator, not a join)."""
    lat0, lon0 = K.SCENARIO_DEFAULT_POINT
    rows = req.where(F.col("mode") == "scenario").select(
        "*", F.explode(_layout_structs(K.SCENARIO_LAYOUTS)).alias("_l"))
    return rows.select(
        "request_id", F.col("_l.pos").cast("int").alias("scenario_pos"), F.col("_l.layout").alias("layout"),
        F.col("_l.type_flags").alias("type_flags"), F.col("_l.rooms").alias("rooms"),
        F.col("_l.halls").alias("halls"), F.col("_l.bathrooms").alias("bathrooms"),
        F.lit(0.5).alias("floor_ratio"), F.lit(1).alias("has_parking"), F.lit(0).alias("station_enc"),
        F.coalesce(F.col("latitude"), F.lit(lat0)).alias("latitude"),
        F.coalesce(F.col("longitude"), F.lit(lon0)).alias("longitude"),
        *[F.col(c) for c in req.columns if c not in ("request_id", "latitude", "longitude", "mode", "floor")],
    )


def area_band(area: Column) -> Column:
    expr = None
    for band, lo, hi, _ in K.AREA_BANDS:
        cond = (area >= lo) & (area < hi)
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
    return expr


def expand_area_bands(req: DataFrame) -> DataFrame:
    """Each band-mode request with positive area times its band's layouts."""
    rows = req.where((F.col("mode") == "band") & (F.col("area") > 0)).withColumn("band", area_band(F.col("area")))
    by_band = F.create_map(*[x for band, _, _, layouts in K.AREA_BANDS
                             for x in (F.lit(band), _layout_structs(layouts))])
    exploded = rows.select("*", F.explode(F.element_at(by_band, F.col("band"))).alias("_l"))
    return exploded.select(
        "request_id", F.col("band").cast("int").alias("band"), F.col("_l.pos").cast("int").alias("band_pos"),
        F.col("_l.layout").alias("layout"), F.col("_l.type_flags").alias("type_flags"),
        F.col("_l.rooms").alias("rooms"), F.col("_l.halls").alias("halls"), F.col("_l.bathrooms").alias("bathrooms"),
        *[F.col(c) for c in req.columns if c not in ("request_id", "mode")],
    )


def district_centres(df: DataFrame, district: Column) -> DataFrame:
    """Latitude and longitude of the district centre; unknown gives the city default."""
    lat_map = F.create_map(*[x for d, (la, _) in K.DISTRICT_CENTRES.items() for x in (F.lit(d), F.lit(la))])
    lon_map = F.create_map(*[x for d, (_, lo) in K.DISTRICT_CENTRES.items() for x in (F.lit(d), F.lit(lo))])
    lat0, lon0 = K.UNKNOWN_CENTRE
    return df.withColumn("centre_latitude", F.coalesce(F.try_element_at(lat_map, district), F.lit(lat0))).withColumn(
        "centre_longitude", F.coalesce(F.try_element_at(lon_map, district), F.lit(lon0))).withColumn(
        "centre_known", F.try_element_at(lat_map, district).isNotNull())
