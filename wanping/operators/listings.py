"""Broker listing cleaning: per-broker rules, consolidation and deduplication.

Every step is a projection or filter except the duplicate removals, which are
hash aggregates with map-side combine, so a serial or a repeated row held by
a large share of the table still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanping import constants as K
from wanping.functions import listing_text as L
from wanping.functions.numbers import is_finite, truncate_int
from wanping.functions.text import contains_any, strip_ws

FEED_A_COLUMNS = (
    "district", "street", "house_age", "building_area", "total_price", "latitude", "longitude", "house_type",
    "rooms", "halls", "bathrooms", "extra_rooms", "start_floor", "max_floor", "floor_span", "has_extended",
    "parking_space",
)
FEED_B_COLUMNS = (
    "listing_ref", "district", "street", "title", "house_age", "building_area", "total_price", "house_type",
    "rooms", "halls", "bathrooms", "extra_rooms", "total_floors", "start_floor", "max_floor", "floor_span",
    "has_extended", "parking_space",
)
CONSOLIDATED_COLUMNS = (
    "data_source", "district", "street", "house_age", "building_area", "total_price", "house_type", "rooms",
    "halls", "bathrooms", "parking_space", "latitude", "longitude", "created_at", "updated_at",
)
# Columns carried beside the cleaned ones for later jobs.
CARRIED = ("listing_id", "created_at", "updated_at")


def _by_source(listings: DataFrame, source: str) -> DataFrame:
    return listings.where(F.col("source") == F.lit(source))


def feed_a_typed(rows: DataFrame) -> DataFrame:
    """Broker A rows with every cleaned column, before the row filters."""
    layout = L.layout_counts_a(F.col("layout_text"))
    # The parsed floors are one column first, so their fields share one parse.
    rows = rows.withColumn("_floors", L.floor_set_a(F.col("floor_text")))
    floors = F.col("_floors")
    return rows.select(
        *[F.col(c) for c in (*CARRIED, "listing_ref") if c in rows.columns],
        F.col("district"), F.col("address").alias("street"),
        L.age_years(F.col("age_text")).alias("house_age"),
        L.is_unknown_age(F.col("age_text")).alias("_unknown_age"),
        L.area_ping(F.col("area_text")).alias("building_area"),
        F.col("price_wan").alias("total_price"),
        "latitude", "longitude",
        L.decode_single_code(L.type_codes(F.col("type_text"))).alias("house_type"),
        *[v.cast("int").alias(k) for k, v in layout.items()],
        floors["start_floor"].alias("start_floor"), floors["max_floor"].alias("max_floor"),
        floors["floor_span"].alias("floor_span"),
        F.when(F.coalesce(F.col("add_layout"), F.lit("")) != "", 1).otherwise(0).alias("has_extended"),
        F.coalesce(F.col("parking_count"), F.lit(0)).cast("int").alias("parking_space"),
    )


def feed_a_keep(df: DataFrame) -> DataFrame:
    """Broker A row filters: one known type code, known age, rooms <= 40,
    positive area and price (NULL and NaN dropped)."""
    return df.where(
        F.col("house_type").isNotNull()
        & ~F.col("_unknown_age")
        & (F.col("rooms") <= 40)
        & is_finite(F.col("building_area")) & (F.col("building_area") > 0)
        & is_finite(F.col("total_price")) & (F.col("total_price") > 0)
    ).drop("_unknown_age")


def clean_feed_a(listings: DataFrame) -> DataFrame:
    """Cleaned broker A listings (repeated rows stay)."""
    return feed_a_keep(feed_a_typed(_by_source(listings, "broker_a")))


def feed_b_typed(rows: DataFrame) -> DataFrame:
    """Broker B rows with every cleaned column, before the row filters."""
    # Address and floor parses are columns first, so their fields share one parse.
    rows = rows.withColumn("_addr", L.address_parts(F.col("address"))).withColumn(
        "_floors", L.floor_range_b(F.col("floor_text")))
    district, street = F.col("_addr.district"), F.col("_addr.street")
    layout = L.layout_counts_b(F.col("layout_text"))
    floors = F.col("_floors")
    parking = F.coalesce(F.col("parking_text").isin(*K.PARKING_WORDS), F.lit(False))
    return rows.select(
        *[F.col(c) for c in CARRIED + ("latitude", "longitude", "page_id") if c in rows.columns],
        "listing_ref", district.alias("district"), street.alias("street"), "title",
        L.age_years(F.col("age_text")).alias("house_age"),
        L.area_ping(F.col("area_text")).alias("building_area"),
        F.col("price_wan").alias("total_price"),
        L.classify_type_b(F.col("type_text"), F.col("title")).alias("house_type"),
        *[v.cast("int").alias(k) for k, v in layout.items()],
        floors["total_floors"].alias("total_floors"), floors["start_floor"].alias("start_floor"),
        floors["max_floor"].alias("max_floor"), floors["floor_span"].alias("floor_span"),
        floors["has_extended"].alias("has_extended"),
        F.when(parking, 1).otherwise(0).alias("parking_space"),
    )


# Broker B cleaning rules in order: (name, predicate that removes the row).
def feed_b_rules() -> list[tuple[str, Column]]:
    title_hit = F.coalesce(contains_any(F.col("title"), K.TITLE_EXCLUDE_WORDS), F.lit(False))
    missing = (F.col("total_price").isNull() | F.isnan("total_price")
               | F.col("building_area").isNull() | F.isnan("building_area"))
    return [
        ("title_keyword", title_hit),
        ("duplicate", None),
        ("missing_value", missing),
        ("age", F.coalesce(F.col("house_age") <= -1, F.lit(False))),
        ("rooms", F.coalesce(F.col("rooms") > 10, F.lit(False))),
        ("non_positive", (F.col("building_area") <= 0) | (F.col("total_price") <= 0)),
    ]


def drop_exact_repeats(df: DataFrame, key_cols, keep_by: str | None = None) -> DataFrame:
    """One row per distinct value of `key_cols` (NULLs equal, NaN equal).

    Other columns come from the row with the smallest `keep_by`, found by a
    hash aggregate with partial aggregation on the map side.
    """
    others = [c for c in df.columns if c not in key_cols]
    if not others:
        return df.dropDuplicates(list(key_cols))
    order = [keep_by] + [c for c in others if c != keep_by] if keep_by else others
    picked = df.groupBy(*key_cols).agg(F.min(F.struct(*order)).alias("_kept"))
    return picked.select(*key_cols, *[F.col(f"_kept.{c}").alias(c) for c in others]).select(*df.columns)


def feed_b_apply_rules(typed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Apply the broker B rules in order to typed rows."""
    df = typed
    for name, removes in feed_b_rules():
        if name == "duplicate":
            if dedupe:
                df = drop_exact_repeats(df, list(FEED_B_COLUMNS), "listing_id" if "listing_id" in df.columns else None)
            continue
        df = df.where(~removes)
    return df


def clean_feed_b(listings: DataFrame) -> DataFrame:
    """Cleaned broker B listings."""
    return feed_b_apply_rules(feed_b_typed(_by_source(listings, "broker_b")))


def feed_b_cleaning_audit(listings: DataFrame) -> DataFrame:
    """Rows removed by each broker B rule, in rule order, in one aggregate.

    Each row is tagged with the first rule it fails; a repeat counts as a
    duplicate when an equal cleaned row survived the title rule before it.
    """
    typed = feed_b_typed(_by_source(listings, "broker_b"))
    rules = feed_b_rules()
    title = rules[0][1]
    # Rank copies among rows passing the title rule; copies after the first are duplicates.
    passing = typed.where(~title)
    counted = passing.groupBy(*FEED_B_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    kept = counted.select(*FEED_B_COLUMNS)
    dup_rows = counted.select(F.sum(F.col("_copies") - 1).alias("n"))
    after_dup = kept
    tags = F.lit(None).cast("string")
    for name, removes in reversed(rules[2:]):
        tags = F.when(removes, F.lit(name)).otherwise(tags)
    tail = after_dup.select(tags.alias("rule"))
    spark = listings.sparkSession
    total = typed.count()
    n_title = typed.where(title).count()
    n_dup = dup_rows.first()["n"] or 0
    tail_counts = {r["rule"]: r["n"] for r in tail.groupBy("rule").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = []
    left = total
    for pos, (name, _) in enumerate(rules, start=1):
        removed = n_title if name == "title_keyword" else n_dup if name == "duplicate" else tail_counts.get(name, 0)
        rows.append((pos, name, left, removed, left - removed))
        left -= removed
    return spark.createDataFrame(rows, "rule_pos int, rule string, rows_in bigint, rows_removed bigint, rows_left bigint")


def join_spread(left: DataFrame, right: DataFrame, left_key: str, right_key: str, row_id: str, most: int = 1000, parts: int = 64
                ) -> DataFrame:
    """Every pair of rows with equal keys, where a key common on both sides is dealt over `parts` tasks.

    Common keys hold more than one in `most` rows of `left`, so there are fewer than `most` of them. Their rows are
    dealt by the hash of `row_id`, and their rows in `right` are copied to each part.
    """
    counts = left.groupBy(left_key).agg(F.count(F.lit(1)).alias("n"))
    limit = max(left.count() // most, 10_000)
    common = [r[0] for r in counts.where((F.col("n") > limit) & F.col(left_key).isNotNull()).select(left_key).collect()]
    part = F.when(F.col(left_key).isin(common), F.pmod(F.xxhash64(row_id), F.lit(parts))).otherwise(0)
    copies = F.when(F.col(right_key).isin(common), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    dealt = right.withColumn("_copy", F.explode(copies))
    return left.withColumn("_part", part.cast("int")).join(
        dealt, (F.col(left_key) == F.col(right_key)) & (F.col("_part") == F.col("_copy"))).drop("_part", "_copy")


def merge_by_title(pages: DataFrame, items: DataFrame) -> DataFrame:
    """Typed broker B page rows paired with every API item of their title.

    The item gives position, age, price and parking. Pairs that are no home, lack any value or fail the broker's age and
    room rules are dropped; repeated page rows stay.
    """
    pages = pages.drop("latitude", "longitude", "house_age", "total_price", "parking_space")
    items = items.select(
        "obj_name", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), F.col("age").alias("house_age"),
        truncate_int(F.coalesce("sale_price", F.lit(0.0)), "bigint").alias("total_price"),
        F.coalesce(F.col("parking").isin(*K.PARKING_WORDS), F.lit(False)).cast("int").alias("parking_space"))
    pairs = join_spread(pages, items, "title", "obj_name", "listing_id")
    needed = [c for c in pairs.columns if c not in (*CARRIED, "listing_ref", "page_id")]
    doubles = [c for c, kind in pairs.dtypes if kind == "double"]
    whole = F.forall(F.array(*[F.col(c).isNotNull() for c in needed]), lambda x: x)
    finite = F.forall(F.array(*[is_finite(F.col(c)) for c in doubles]), lambda x: x)
    home = ~contains_any(F.col("title"), K.TITLE_EXCLUDE_WORDS)
    return pairs.where(home & whole & finite & (F.col("house_age") > -1) & (F.col("rooms") <= 10))


def broker_c_typed(rows: DataFrame) -> DataFrame:
    """Broker C rows in the consolidated layout: prices from TWD to wan."""
    layout = L.layout_counts_plain(F.col("layout_text"))
    return rows.select(
        *[F.col(c) for c in (*CARRIED, "listing_ref") if c in rows.columns],
        L.roc_district_from_address(F.col("address")).alias("district"),
        F.col("address").alias("street"),
        L.age_years(F.col("age_text")).alias("house_age"),
        L.area_ping(F.col("area_text")).alias("building_area"),
        (F.col("price_twd") / F.lit(10000.0)).alias("total_price"),
        F.col("type_text").alias("house_type"),
        *[v.cast("int").alias(k) for k, v in layout.items()],
        F.col("parking_count").cast("int").alias("parking_space"),
        "latitude", "longitude",
    )


def consolidate(listings: DataFrame) -> DataFrame:
    """The three brokers' cleaned rows, union by name, tagged by data_source.

    Carries `listing_id` and floor columns beside the consolidated columns.
    """
    a = clean_feed_a(listings).withColumn("data_source", F.lit("broker_a"))
    b = clean_feed_b(listings).withColumn("data_source", F.lit("broker_b"))
    c = broker_c_typed(_by_source(listings, "broker_c")).withColumn("data_source", F.lit("broker_c"))
    return a.unionByName(b, allowMissingColumns=True).unionByName(c, allowMissingColumns=True)


def first_seen(listings: DataFrame, keep_blank: bool = True) -> DataFrame:
    """First broker B advert per (district, trimmed serial) in crawl order.

    Order is (page_no, pos), then earliest scraped_at, then listing_id. The
    choice is a min over a struct in a hash aggregate with partial
    aggregation, so a serial seen millions of times costs no single task.
    """
    rows = _by_source(listings, "broker_b")
    serial = strip_ws(F.col("listing_ref"))
    blank = serial.isNull() | (serial == "")
    out_cols = ["district", "listing_ref", "page_no", "pos", "title", "price_wan", "scraped_at"]
    keyed = rows.withColumn("_serial", serial)
    named = keyed.where(~blank)
    order = ["page_no", "pos", "scraped_at", "listing_id"] if "listing_id" in rows.columns else ["page_no", "pos", "scraped_at"]
    rest = [c for c in out_cols if c not in order and c != "district"]
    picked = named.groupBy("district", "_serial").agg(F.min(F.struct(*order, *rest)).alias("_k"))
    firsts = picked.select("district", *[F.col(f"_k.{c}").alias(c) for c in out_cols if c != "district"])
    firsts = firsts.select(*out_cols)
    if keep_blank:
        return firsts.unionByName(keyed.where(blank).select(*out_cols))
    return firsts


def one_hot_flags(df: DataFrame) -> DataFrame:
    """dist_flags (12, code order) and type_flags (5) as 0/1 arrays."""
    dist = F.array(*[F.coalesce((F.col("district") == F.lit(d)).cast("int"), F.lit(0)) for d in K.DISTRICTS])
    types = F.array(*[F.coalesce((F.col("house_type") == F.lit(w)).cast("int"), F.lit(0)) for _, w in K.HOUSE_TYPES])
    return df.select("listing_id", dist.alias("dist_flags"), types.alias("type_flags"))
