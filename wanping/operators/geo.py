"""Geography: metro stations and exits, district polygons, point lookups.

The dimensions here (about a hundred stations, a few hundred exits, a dozen
polygons) travel to every task after a size check, so the fact rows are
never shuffled: polygons as one broadcast array row, stations and exits
with a vectorised nearest-neighbour Pandas UDF. A dimension above the limit
goes through grid-cell equi-joins instead: nearest searches coarsen the grid
until each point's answer is provably final, and polygon lookup joins each
point to the polygons listed for its cell.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanping import constants as K
from wanping.functions.numbers import is_finite
from wanping.operators.common import attach_scalars

# Largest dimension that is broadcast as one array row.
BROADCAST_DIMENSION_LIMIT = 20000


def station_name(exit_name: Column) -> Column:
    """Exit name to station name: drop a leading 台北市/新北市, cut after the first 站."""
    s = F.regexp_replace(exit_name, "^(台北市|新北市)", "")
    cut = F.instr(s, "站")
    return F.when(cut > 0, F.substring(s, F.lit(1), cut)).otherwise(s)


def station_centres(exits: DataFrame) -> DataFrame:
    """Mean exit position per station, with the number of exit rows."""
    has = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return exits.groupBy(station_name(F.col("exit_name")).alias("station")).agg(
        F.avg(F.when(has, F.col("latitude"))).alias("latitude"),
        F.avg(F.when(has, F.col("longitude"))).alias("longitude"),
        F.count(F.lit(1)).alias("exits"),
    )


def _checked_size(dim: DataFrame) -> int:
    """Row count of a dimension about to be broadcast (one small job)."""
    return dim.count()


def nearest_station(points: DataFrame, stations: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Nearest station centre by Euclidean distance in degrees; ties by name.

    Adds `station` and `station_m` (degrees times 111,320). Points with a
    missing or non-finite coordinate get NULLs.
    """
    usable = stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    if _checked_size(usable) > BROADCAST_DIMENSION_LIMIT:
        return _nearest_station_by_grid(points, usable, lat, lon)
    dim = _sorted_dimension(usable.select("station", "latitude", "longitude").collect())
    best = _nearest_udf(points.sparkSession, dim, "degrees")(F.col(lat), F.col(lon))
    ok = is_finite(F.col(lat)) & is_finite(F.col(lon)) & F.lit(len(dim) > 0)
    out = points.withColumn("_best", F.when(ok, best))
    return out.withColumn("station", F.col("_best.name")).withColumn(
        "station_m", F.col("_best.d") * F.lit(K.METRES_PER_DEGREE)
    ).drop("_best")


# Largest distance matrix (points x dimension rows) one numpy step holds; it stays in a core's own cache.
_CELLS_PER_STEP = 32_768


def _sorted_dimension(rows) -> list:
    """(name, lat, lon) rows in the order that breaks distance ties: name, then
    coordinates with NaN last, as Spark orders them."""
    def key(r):
        return (r[0], math.isnan(r[1]), r[1] if not math.isnan(r[1]) else 0.0,
                math.isnan(r[2]), r[2] if not math.isnan(r[2]) else 0.0)
    return sorted(((r[0], float(r[1]), float(r[2])) for r in rows), key=key)


def _distances(plat: np.ndarray, plon: np.ndarray, dlat: np.ndarray, dlon: np.ndarray, metric: str) -> np.ndarray:
    """[points, dimension] distances, computed in the same order as the SQL forms."""
    if metric == "degrees":
        a = dlat[None, :] - plat[:, None]
        b = dlon[None, :] - plon[:, None]
        return np.sqrt(a * a + b * b)
    p1 = np.radians(plat)[:, None]
    p2 = np.radians(dlat)[None, :]
    half_phi = np.radians(dlat[None, :] - plat[:, None]) / 2
    half_lmb = np.radians(dlon[None, :] - plon[:, None]) / 2
    s_phi, s_lmb = np.sin(half_phi), np.sin(half_lmb)
    a = s_phi * s_phi + np.cos(p1) * np.cos(p2) * s_lmb * s_lmb
    return 2 * K.EARTH_RADIUS_M * np.arctan2(np.sqrt(a), np.sqrt(1.0 - a))


def _nearest_udf(spark, dim: list, metric: str):
    """Vectorised nearest-neighbour search over a small, size-checked dimension.

    The dimension (at most BROADCAST_DIMENSION_LIMIT rows) travels with the
    function; each Arrow batch of points is scored against it with numpy in
    steps of bounded size. The first minimum in the tie-break order wins;
    NaN distances rank after every number, as in Spark's ordering.
    """
    names = np.array([r[0] for r in dim], dtype=object)
    dlat = np.array([r[1] for r in dim], dtype=np.float64)
    dlon = np.array([r[2] for r in dim], dtype=np.float64)
    step = max(1, _CELLS_PER_STEP // max(len(dim), 1))

    @F.pandas_udf("name string, d double")
    def nearest(plat: pd.Series, plon: pd.Series) -> pd.DataFrame:
        n = len(plat)
        out_name = np.full(n, None, dtype=object)
        out_d = np.full(n, np.nan)
        if n == 0 or len(names) == 0:
            return pd.DataFrame({"name": out_name, "d": out_d})
        la = plat.to_numpy(dtype=np.float64, na_value=np.nan)
        lo = plon.to_numpy(dtype=np.float64, na_value=np.nan)
        for s0 in range(0, n, step):
            d = _distances(la[s0:s0 + step], lo[s0:s0 + step], dlat, dlon, metric)
            k = np.argmin(np.where(np.isnan(d), np.inf, d), axis=1)
            out_name[s0:s0 + step] = names[k]
            out_d[s0:s0 + step] = d[np.arange(len(k)), k]
        return pd.DataFrame({"name": out_name, "d": out_d})

    from wanping.session import ship_package

    ship_package(spark)
    return nearest


def _grid_settled(d: Column, plat: Column, cell: float, metric: str) -> Column:
    """True where no dimension row outside the point's 3 x 3 cell block can be
    nearer than `d`.

    Such a row differs from the point by more than one cell in latitude or in
    longitude. In degrees that puts it at least `cell` away. In metres a
    latitude gap of `cell` is at least R * cell (in radians) apart, and a
    longitude gap of `cell` with latitudes within one cell of the point is at
    least 2R asin(sqrt(cos(lat) cos(|lat| + cell)) sin(cell / 2)) apart; the
    smaller of the two bounds holds while cell <= 45 degrees. From 360 degrees
    up the block holds every row, so every point settles.
    """
    if metric == "degrees":
        return d < F.lit(cell)
    if cell >= 360.0:
        return F.lit(True)
    if cell > 45.0:
        return F.lit(False)
    c = math.radians(cell)
    far_lat = F.least(F.abs(plat) + F.lit(cell), F.lit(90.0))
    across = F.lit(2 * K.EARTH_RADIUS_M) * F.asin(
        F.sqrt(F.greatest(F.cos(F.radians(plat)) * F.cos(F.radians(far_lat)), F.lit(0.0))) * F.lit(math.sin(c / 2)))
    # A hair of slack keeps rounding in the distance from settling a point early.
    return d < F.least(F.lit(K.EARTH_RADIUS_M * c), across) * F.lit(1.0 - 1e-9)


def _nearest_by_grid(points: DataFrame, dim: DataFrame, lat: str, lon: str, metric: str,
                     cell: float = 0.01) -> DataFrame:
    """Exact nearest dimension row through grid-cell equi-joins, coarsening the grid.

    `dim` holds `_name`, `_slat`, `_slon`. Each row is copied to the 3 x 3
    cells around its own; a point joins the copies in its cell and keeps the
    least (distance, name, lat, lon). A point is settled once no row outside
    its block can beat that distance (see _grid_settled); the rest retry on a
    grid four times as coarse. For metres the dimension is also copied 360
    degrees east and west, so rows across the antimeridian are neighbours too.
    The search runs once per distinct finite (lat, lon), and the answers join
    back on the coordinates, so the fact rows need no id and are never
    copied; repeated coordinates (many sales in one building) are searched
    once. Adds `_best` (struct of d and name); NULL for points with a missing
    or non-finite coordinate. Dimension rows with a non-finite coordinate are
    never nearest here.
    """
    from wanping.session import checkpoint_root

    checkpoint_root(points.sparkSession)
    dim = dim.where(is_finite(F.col("_slat")) & is_finite(F.col("_slon")))
    if metric == "haversine":
        dim = dim.select("_name", "_slat", "_slon",
                         F.explode(F.array(F.lit(0.0), F.lit(360.0), F.lit(-360.0))).alias("_wrap"))
    else:
        dim = dim.select("_name", "_slat", "_slon", F.lit(0.0).alias("_wrap"))
    ok = is_finite(F.col(lat)) & is_finite(F.col(lon))
    todo = points.where(ok).select(F.col(lat).alias("_plat"), F.col(lon).alias("_plon")).distinct()
    found = None
    offs = F.array(F.lit(-1), F.lit(0), F.lit(1))
    shifts = F.flatten(F.transform(offs, lambda a: F.transform(offs, lambda b: F.struct(a.alias("di"), b.alias("dj")))))
    if metric == "degrees":
        d = F.sqrt((F.col("_slat") - F.col("_plat")) ** 2 + (F.col("_slon") - F.col("_plon")) ** 2)
    else:
        d = haversine_m(F.col("_plat"), F.col("_plon"), F.col("_slat"), F.col("_slon"))
    if dim.isEmpty():
        todo = todo.limit(0)
    while True:
        copies = dim.select(
            "_name", "_slat", "_slon",
            F.floor(F.col("_slat") / cell).alias("_sci"),
            F.floor((F.col("_slon") + F.col("_wrap")) / cell).alias("_scj"),
            F.explode(shifts).alias("_sh"),
        ).select("_name", "_slat", "_slon", (F.col("_sci") + F.col("_sh.di")).alias("_ci"),
                 (F.col("_scj") + F.col("_sh.dj")).alias("_cj"))
        cells = todo.withColumn("_ci", F.floor(F.col("_plat") / cell)).withColumn("_cj", F.floor(F.col("_plon") / cell))
        cand = cells.join(copies, ["_ci", "_cj"])
        best = cand.groupBy("_plat", "_plon").agg(
            F.min(F.struct(d.alias("d"), F.col("_name").alias("name"), F.col("_slat").alias("lat"),
                           F.col("_slon").alias("lon"))).alias("_best"))
        # Cells wider than the globe leave nothing outside. In plain degrees, any distance is met by some coarser grid.
        whole = metric == "haversine" and cell > 720
        settled = F.lit(True) if whole else _grid_settled(F.col("_best.d"), F.col("_plat"), cell, metric)
        # Reliable checkpoints keep each retry's plan from growing with the last.
        done = (best.where(settled)
                .select("_plat", "_plon",
                        F.struct(F.col("_best.d").alias("d"), F.col("_best.name").alias("name")).alias("_best"))
                .checkpoint(eager=True))
        found = done if found is None else found.unionByName(done)
        todo = todo.join(done.select("_plat", "_plon"), ["_plat", "_plon"], "left_anti").checkpoint(eager=True)
        if todo.isEmpty():
            break
        cell *= 4
    on = (F.col(lat) == F.col("_plat")) & (F.col(lon) == F.col("_plon")) & ok
    return points.join(found, on, "left").drop("_plat", "_plon")


def _nearest_station_by_grid(points: DataFrame, stations: DataFrame, lat: str, lon: str) -> DataFrame:
    """nearest_station for a station dimension too large to broadcast."""
    dim = stations.select(F.col("station").alias("_name"), F.col("latitude").alias("_slat"),
                          F.col("longitude").alias("_slon"))
    result = _nearest_by_grid(points, dim, lat, lon, "degrees")
    return result.withColumn("station", F.col("_best.name")).withColumn(
        "station_m", F.col("_best.d") * F.lit(K.METRES_PER_DEGREE)).drop("_best")


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres with Earth radius 6,371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.sin(dphi / 2) * F.sin(dphi / 2) + F.cos(p1) * F.cos(p2) * F.sin(dlmb / 2) * F.sin(dlmb / 2)
    return F.lit(2 * K.EARTH_RADIUS_M) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def nearest_exit(points: DataFrame, exits: DataFrame, lat: str = "latitude", lon: str = "longitude",
                 no_exit_m: float = 5000.0) -> DataFrame:
    """Nearest metro exit by haversine distance; ties by name, lat, lon.

    Adds `exit_name` and `distance_m`. With no exits the distance is
    `no_exit_m`; points with missing coordinates get NULLs.
    """
    usable = exits.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    if _checked_size(usable) > BROADCAST_DIMENSION_LIMIT:
        return _nearest_exit_by_grid(points, usable, lat, lon)
    dim = _sorted_dimension(usable.select("exit_name", "latitude", "longitude").collect())
    ok = is_finite(F.col(lat)) & is_finite(F.col(lon))
    if not dim:
        return points.select(*points.columns, F.lit(None).cast("string").alias("exit_name"),
                             F.when(ok, F.lit(no_exit_m)).alias("distance_m"))
    best = _nearest_udf(points.sparkSession, dim, "haversine")(F.col(lat), F.col(lon))
    out = points.withColumn("_best", F.when(ok, best))
    return out.select(*points.columns, F.col("_best.name").alias("exit_name"), F.col("_best.d").alias("distance_m"))


def _nearest_exit_by_grid(points: DataFrame, exits: DataFrame, lat: str, lon: str) -> DataFrame:
    """nearest_exit for an exit dimension too large to broadcast."""
    dim = exits.select(F.col("exit_name").alias("_name"), F.col("latitude").alias("_slat"),
                       F.col("longitude").alias("_slon"))
    result = _nearest_by_grid(points, dim, lat, lon, "haversine")
    return result.select(*points.columns, F.col("_best.name").alias("exit_name"),
                         F.col("_best.d").alias("distance_m"))


def district_polygons(shapes: DataFrame) -> DataFrame:
    """Named polygons in file order with their bounding boxes."""
    pts = F.flatten(F.col("rings"))
    named = shapes.where(F.col("tname").isNotNull() & (F.col("tname") != ""))
    return named.select(
        "ordinal", F.col("tname").alias("district"), "rings",
        F.array_min(F.transform(pts, lambda p: p["lon"])).alias("min_lon"),
        F.array_max(F.transform(pts, lambda p: p["lon"])).alias("max_lon"),
        F.array_min(F.transform(pts, lambda p: p["lat"])).alias("min_lat"),
        F.array_max(F.transform(pts, lambda p: p["lat"])).alias("max_lat"),
    )


# Even-odd crossing count and on-edge test over all rings of polygon `p`,
# for the point (px, py), as Spark SQL higher-order functions.
_CROSSINGS = """
aggregate(p.rings, 0, (acc, r) -> acc + size(filter(sequence(1, size(r) - 1), i ->
  ((r[i - 1].lat > py) != (r[i].lat > py)) AND
  (px < (r[i].lon - r[i - 1].lon) * (py - r[i - 1].lat) / (r[i].lat - r[i - 1].lat) + r[i - 1].lon))))
"""
_ON_EDGE = """
exists(p.rings, r -> exists(sequence(1, size(r) - 1), i ->
  ((r[i].lon - r[i - 1].lon) * (py - r[i - 1].lat) - (r[i].lat - r[i - 1].lat) * (px - r[i - 1].lon)) = 0
  AND px BETWEEN least(r[i - 1].lon, r[i].lon) AND greatest(r[i - 1].lon, r[i].lon)
  AND py BETWEEN least(r[i - 1].lat, r[i].lat) AND greatest(r[i - 1].lat, r[i].lat)))
"""


# Lowest-ordinal polygon of the array `_polys` that strictly contains (px, py).
_INSIDE = f"""
array_min(transform(filter(_polys, p ->
    px >= p.min_lon AND px <= p.max_lon AND py >= p.min_lat AND py <= p.max_lat
    AND ({_CROSSINGS}) % 2 = 1 AND NOT ({_ON_EDGE})),
  p -> struct(p.ordinal AS ordinal, p.district AS district)))
"""
_POLYGON_FIELDS = ["ordinal", "district", "rings", "min_lon", "max_lon", "min_lat", "max_lat"]


def locate_district(points: DataFrame, polygons: DataFrame, lat: str = "latitude", lon: str = "longitude",
                    out: str = "located_district", cell: float = 0.05) -> DataFrame:
    """Name of the lowest-ordinal polygon strictly containing each point.

    Points on an edge or vertex are inside no polygon. Outside every polygon
    gives 未知區域; a missing or NaN coordinate gives NULL. Up to
    BROADCAST_DIMENSION_LIMIT polygons travel to every task as one array row;
    more are listed per grid cell of side `cell` degrees that their bounding
    box covers, and each point joins the list of its own cell.
    """
    with_xy = points.withColumn("px", F.col(lon)).withColumn("py", F.col(lat))
    if _checked_size(polygons) <= BROADCAST_DIMENSION_LIMIT:
        arr = polygons.agg(F.collect_list(F.struct(*_POLYGON_FIELDS)).alias("_polys"))
        with_arr = attach_scalars(with_xy, arr)
    else:
        with_arr = _attach_cell_polygons(with_xy, polygons, cell)
    ok = is_finite(F.col("px")) & is_finite(F.col("py"))
    located = F.when(ok, F.coalesce(F.expr(_INSIDE)["district"], F.lit(K.UNKNOWN_DISTRICT)))
    return with_arr.withColumn(out, located).drop("_polys", "px", "py", "_ci", "_cj")


def _attach_cell_polygons(points: DataFrame, polygons: DataFrame, cell: float) -> DataFrame:
    """Join each point (px, py) to the array of polygons whose bounding box
    covers its grid cell (NULL where none does)."""
    span = lambda lo, hi: F.sequence(F.floor(F.col(lo) / cell), F.floor(F.col(hi) / cell))
    per_cell = (polygons.select(F.struct(*_POLYGON_FIELDS).alias("_p"), F.explode(span("min_lat", "max_lat")).alias("_ci"),
                                span("min_lon", "max_lon").alias("_cjs"))
                .select("_p", "_ci", F.explode("_cjs").alias("_cj"))
                .groupBy("_ci", "_cj").agg(F.collect_list("_p").alias("_polys")))
    ok = is_finite(F.col("px")) & is_finite(F.col("py"))
    keyed = points.withColumn("_ci", F.when(ok, F.floor(F.col("py") / cell))).withColumn(
        "_cj", F.when(ok, F.floor(F.col("px") / cell)))
    return keyed.join(per_cell, ["_ci", "_cj"], "left")


def polygon_centroids(polygons: DataFrame) -> DataFrame:
    """Shoelace area and area centroid of each polygon's first ring (degrees)."""
    ring = F.col("rings")[0]
    idx = F.sequence(F.lit(0), F.size(ring) - 2)

    def term(fn):
        return F.aggregate(F.transform(idx, fn), F.lit(0.0), lambda a, x: a + x)

    cross = lambda i: ring[i]["lon"] * ring[i + 1]["lat"] - ring[i + 1]["lon"] * ring[i]["lat"]
    a2 = term(cross)
    cx = term(lambda i: (ring[i]["lon"] + ring[i + 1]["lon"]) * cross(i))
    cy = term(lambda i: (ring[i]["lat"] + ring[i + 1]["lat"]) * cross(i))
    signed = a2 / 2
    return polygons.select(
        "ordinal", "district", F.abs(signed).alias("area"),
        (cx / (F.lit(6.0) * signed)).alias("centroid_lon"), (cy / (F.lit(6.0) * signed)).alias("centroid_lat"),
    )


def spots_inside(polygons: DataFrame) -> DataFrame:
    """lat_e3, lon_e3, latitude, longitude and district of all points strictly inside a polygon, a thousandth of a degree apart."""
    def steps(low: str, high: str) -> Column:
        return F.explode(F.sequence(F.floor(F.col(low) * 1000).cast("int"), F.ceil(F.col(high) * 1000).cast("int")))

    spots = polygons.select("min_lon", "max_lon", steps("min_lat", "max_lat").alias("lat_e3")).select(
        "lat_e3", steps("min_lon", "max_lon").alias("lon_e3")).distinct()
    spots = spots.withColumn("latitude", F.col("lat_e3") / 1000).withColumn("longitude", F.col("lon_e3") / 1000)
    return locate_district(spots, polygons, out="district").where(F.col("district") != K.UNKNOWN_DISTRICT)
