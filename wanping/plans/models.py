"""Training table, quantile model training, the model store and model reports.

Training reads the sale table and the consolidated listings, builds the 19
features with Spark (station by broadcast nearest-neighbour, month indexes,
codes by broadcast dictionary joins, exact percentile trims), then fits the
quantile models that a job needs. Each model is stored by itself under the
session's checkpoint folder, keyed by an input fingerprint, so later jobs reuse
it instead of retraining.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from wanping import constants as K
from wanping.catalog import read_listings, read_table, table_path
from wanping.functions.months import sale_month_index, timestamp_month_index, year_month_number, ym_from_number
from wanping.functions.numbers import is_finite
from wanping.operators import boosting as Bt
from wanping.operators import geo as G
from wanping.operators import listings as L
from wanping.operators import models as Md
from wanping.operators import requests as Rq
from wanping.operators import sales as S
from wanping.operators.common import attach_scalars
from wanping.session import fresh_path, work_path
from wanping.sources.tables import current_version, replace_table

DATASETS = ("sale", "listing")
ALL_MODELS = [(dataset, alpha) for dataset in DATASETS for alpha in K.QUANTILES]

# What models are trained with unless a caller asks for less.
FULL_PARAMS = {"rounds": 1000, "learning_rate": 0.05, "depth": 5, "max_leaves": 31, "min_child": 20}


def _sale_rows(sales: DataFrame) -> DataFrame:
    """Rows passing the sale-table rules, with the training-only columns."""
    extra = ["house_age", "floor", "total_floor", "distance_to_mrt"] + [c for c, _ in K.HOUSE_TYPES]
    base = S.decoded_sales(sales, extra)
    ok = None
    for c in S.SALE_COLUMNS:
        cond = F.col(c).isNotNull()
        ok = cond if ok is None else ok & cond
    return base.where(ok)


def category_dictionaries_from(sale_rows: DataFrame, listing_rows: DataFrame, stations: DataFrame) -> DataFrame:
    """District and station code dictionaries (kind, name, code), from one pass over the rows."""
    columns = ["district", "latitude", "longitude"]
    return name_codes(G.nearest_station(sale_rows.select(columns).unionByName(listing_rows.select(columns)), stations))


def name_codes(near: DataFrame) -> DataFrame:
    """The dictionaries (kind, name, code) of rows that have their district and nearest station."""
    kinds = [F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("name")) for kind in ("district", "station")]
    return Rq.category_codes(near.select("district", "station").distinct().select(F.inline(F.array(*kinds))))


def sale_features(sale_rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Sale feature rows (names, not codes) for sales with finite coordinates."""
    s = sale_rows.where(is_finite(F.col("latitude")) & is_finite(F.col("longitude")))
    s = G.nearest_station(s, stations)
    return s.select(
        F.lit("sale").alias("dataset"), F.col("record_id").alias("row_id"), "district", "station",
        "building_area", "house_age", "rooms", "halls", "bathrooms", "has_parking",
        sale_month_index(F.col("transaction_date").cast("bigint")).alias("transaction_month"),
        "latitude", "longitude", Md.coord_interact(F.col("latitude"), F.col("longitude")).alias("coord_interact"),
        F.coalesce(F.col("distance_to_mrt"), F.col("station_m")).alias("distance_to_mrt"),
        S.training_floor_ratio(F.col("floor"), F.col("total_floor")).alias("floor_ratio"),
        *[F.col(c) for c, _ in K.HOUSE_TYPES], "total_price",
    )


def listing_features(listings: DataFrame, stations: DataFrame, latest: DataFrame) -> DataFrame:
    """Listing feature rows (names, not codes); `latest` is a one-row latest sale month."""
    near = G.nearest_station(listings, stations)
    near = attach_scalars(near, latest)
    total_floors = F.col("total_floors") if "total_floors" in near.columns else F.lit(None).cast("int")
    return near.select(
        F.lit("listing").alias("dataset"), F.col("listing_id").alias("row_id"), "district", "station",
        "building_area", "house_age", "rooms", "halls", "bathrooms",
        (F.coalesce(F.col("parking_space"), F.lit(0)) > 0).cast("int").alias("has_parking"),
        F.coalesce(timestamp_month_index(F.coalesce(F.col("updated_at"), F.col("created_at"))),
                   F.col("_latest_month")).alias("transaction_month"),
        "latitude", "longitude", Md.coord_interact(F.col("latitude"), F.col("longitude")).alias("coord_interact"),
        F.col("station_m").alias("distance_to_mrt"),
        S.training_floor_ratio(F.col("start_floor"), total_floors).alias("floor_ratio"),
        *Md.type_flag_columns(F.col("house_type")), "total_price", "data_source",
    )


def encode_names(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """District and station names to model codes by broadcast dictionary joins."""
    out = Rq.encode(rows, F.col("district"), dictionary, "district", "district_enc", "_dk")
    out = Rq.encode(out, F.col("station"), dictionary, "station", "mrt_cluster_enc", "_sk")
    return out.withColumn("district_enc", F.when(F.col("_dk"), F.col("district_enc"))).withColumn(
        "mrt_cluster_enc", F.when(F.col("_sk"), F.col("mrt_cluster_enc"))).drop("_dk", "_sk")


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Both datasets' training rows before the trim: features, price and unit price."""
    sales = read_table(spark, root, "sale_records")
    listings = L.consolidate(read_listings(spark, root))
    stations = G.station_centres(read_table(spark, root, "metro_exits"))
    s = sale_features(_sale_rows(sales), stations)
    latest = s.agg(F.max("transaction_month").alias("_latest_month"))
    lst = listing_features(listings, stations, latest).drop("data_source")
    # Adverts without a position train nothing, but their districts are in the dictionary, which is made from the same rows.
    # Stored as Parquet, each later pass reads only the columns that it needs.
    path = fresh_path(spark, "named-rows")
    s.unionByName(lst).write.parquet(path)
    named = spark.read.parquet(path)
    dictionary = stored_dictionary(spark, root, named)
    both = encode_names(named.where(is_finite(F.col("latitude")) & is_finite(F.col("longitude"))), dictionary)
    complete = None
    for c in list(K.FEATURES) + ["total_price"]:
        cond = F.col(c).isNotNull()
        if c not in ("district_enc", "mrt_cluster_enc"):
            cond = cond & ~F.isnan(F.col(c))
        complete = cond if complete is None else complete & cond
    both = both.where(complete & (F.col("building_area") > 0))
    return both.withColumn("unit_price", F.col("total_price") / F.col("building_area"))


def at_once(spark: SparkSession, run: Callable, items: Iterable) -> list:
    """The results of `run` for every item, called from threads of their own, so that the Spark jobs of all overlap."""
    with ThreadPoolExecutor() as pool:
        return list(pool.map(inheritable_thread_target(spark)(run), items))


def _stored(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table committed under `path`, made first if there is none; an interrupted write doesn't count."""
    found = current_version(spark, path) or replace_table(make(), path)
    return spark.read.parquet(found)


def stored_dictionary(spark: SparkSession, root: str, near: DataFrame | None = None) -> DataFrame:
    """category_dictionaries written once per input fingerprint and read back.

    `near` may give all sales and adverts with their nearest stations, if they are at hand.
    """
    path = work_path(spark, "dictionary", _input_key(spark, root))
    return _stored(spark, path, lambda: _dictionaries(spark, root) if near is None else name_codes(near))


def _input_key(spark: SparkSession, root: str, extra: dict | None = None) -> str:
    inputs = [table_path(root, n) for n in ("sale_records", "broker_listings", "metro_exits")]
    return Md.input_fingerprint(spark, inputs, extra or {})


def build_training_table(spark: SparkSession, root: str) -> DataFrame:
    """Training rows of both datasets, each trimmed to its 1%..99% unit-price band.

    The table is written once per input fingerprint under the checkpoint
    folder and read back afterwards, which also cuts the lineage of the
    cleaning and trimming plan.
    """
    path = work_path(spark, "training", _input_key(spark, root))
    return _stored(spark, path, lambda: compute_training_table(spark, root))


def compute_training_table(spark: SparkSession, root: str) -> DataFrame:
    """The training table as a plan (see build_training_table)."""
    rows = training_rows(spark, root)
    parts = at_once(spark, lambda ds: S.percentile_trim(rows.where(F.col("dataset") == ds), "unit_price").drop("lo", "hi"), DATASETS)
    table = parts[0].unionByName(parts[1])
    return table.withColumn("label", F.log1p(F.col("unit_price")))


def fit_models(spark: SparkSession, rows: DataFrame, alphas: list[float], params: dict) -> list[Bt.Model]:
    """The quantile models of one dataset's training rows, trained together on the same blocks."""
    binning = Bt.fit_binning(rows, K.FEATURES, [f in K.CATEGORICAL_FEATURES for f in K.FEATURES])
    blocks = Bt.row_blocks(rows.withColumn("_all", F.lit(True)), binning, "label", "row_id", ["_all"] * len(alphas), [])
    return Bt.train(spark, blocks, binning, alphas, Bt.Settings(**params))


def trained_models(spark: SparkSession, root: str, wanted: list[tuple[str, float]], params: dict | None = None
                   ) -> list[Bt.Model]:
    """The models for (dataset, alpha) pairs, from the store; those missing are trained first, all at once."""
    params = params or FULL_PARAMS
    key = _input_key(spark, root, params)
    paths = {w: work_path(spark, "models", key, f"{w[0]}-{w[1]}") for w in wanted}
    missing = [w for w in paths if current_version(spark, paths[w]) is None]

    def fit(dataset: str) -> None:
        rows = build_training_table(spark, root).where(F.col("dataset") == dataset)
        own = [w for w in missing if w[0] == dataset]
        for one, model in zip(own, fit_models(spark, rows, [alpha for _, alpha in own], params)):
            store_model(spark, model, paths[one])

    if missing:
        build_training_table(spark, root)
        at_once(spark, fit, sorted({dataset for dataset, _ in missing}))
    return [stored_model(spark, paths[w]) for w in wanted]


def store_model(spark: SparkSession, model: Bt.Model, path: str) -> None:
    """Save a model and name its folder in the table under `path`; only this commits it, so a lost save is never read."""
    folder = f"{path}/model-{uuid.uuid4().hex[:12]}"
    Md.save_model(spark, model, folder)
    replace_table(spark.createDataFrame([(folder,)], "folder string"), path)


def stored_model(spark: SparkSession, path: str) -> Bt.Model:
    return Md.load_model(spark, spark.read.parquet(current_version(spark, path)).first()[0])


def scored_training_rows(spark: SparkSession, root: str, params: dict | None = None, alphas: tuple = K.QUANTILES
                         ) -> DataFrame:
    """Training rows with `_p`, the raw predictions of their own dataset's models."""
    models = trained_models(spark, root, [(ds, a) for ds in DATASETS for a in alphas], params)
    table = build_training_table(spark, root)
    parts = [table.where(F.col("dataset") == ds).withColumn("_p", Md.predictor(own)(Md.features_array()))
             for ds, own in zip(DATASETS, (models[:len(alphas)], models[len(alphas):]))]
    return parts[0].unionByName(parts[1])


def train_quantile_models(spark: SparkSession, root: str, params: dict | None = None) -> DataFrame:
    """Fit report per (dataset, alpha): rows, rounds, pinball loss, coverage."""
    rounds = (params or FULL_PARAMS)["rounds"]
    each = F.posexplode(F.array(*[F.lit(a) for a in K.QUANTILES])).alias("_k", "alpha")
    scored = scored_training_rows(spark, root, params).select("dataset", "label", "_p", each)
    off = F.col("label") - F.col("_p")[F.col("_k")]
    return scored.groupBy("dataset", "alpha").agg(
        F.count(F.lit(1)).alias("n_rows"), F.lit(rounds).alias("rounds"),
        F.avg(F.greatest(F.col("alpha") * off, (F.col("alpha") - 1) * off)).alias("pinball_loss"),
        F.avg((off <= 0).cast("double")).alias("coverage"))


def training_mape(spark: SparkSession, root: str, params: dict | None = None) -> DataFrame:
    """P50 unit-price MAPE of each dataset on its own training rows."""
    scored = scored_training_rows(spark, root, params, (0.5,))
    err = F.abs(F.col("unit_price") - F.expm1(F.col("_p")[0])) / F.abs(F.col("unit_price"))
    return scored.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_rows"), F.avg(err).alias("mape"))


def score_training_rows(spark: SparkSession, root: str, params: dict | None = None) -> DataFrame:
    """P10/P50/P90 total prices of every training row, flagging crossed triples."""
    scored = scored_training_rows(spark, root, params)
    p = [F.expm1(F.col("_p")[k]) * F.col("building_area") for k in range(3)]
    return scored.select("dataset", "row_id", p[0].alias("p10"), p[1].alias("p50"), p[2].alias("p90")).withColumn(
        "crossed", ~((F.col("p10") <= F.col("p50")) & (F.col("p50") <= F.col("p90"))))


def top_feature_importance(spark: SparkSession, root: str, params: dict | None = None, k: int = 6) -> DataFrame:
    """The k features used in most splits of each dataset's P50 model."""
    models = trained_models(spark, root, [(ds, 0.5) for ds in DATASETS], params)
    rows = [(ds, name, int(c)) for ds, m in zip(DATASETS, models) for name, c in zip(K.FEATURES, m.split_counts())]
    df = spark.createDataFrame(rows, "dataset string, feature string, splits bigint")
    w = Window.partitionBy("dataset").orderBy(F.col("splits").desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "dataset", "rank", "feature", "splits")


def backtest_valuations(spark: SparkSession, root: str, months: int = 12, params: dict | None = None) -> DataFrame:
    """How well models of older sales price those of the latest months: one row a district, and one (NULL) for all.

    Trained on sales before the latest `months` observed sale months. The models are stored apart from those that serve.
    """
    params = params or FULL_PARAMS
    ym = ym_from_number(year_month_number(F.col("transaction_ym")))
    months_of = read_table(spark, root, "sale_records").select(F.col("record_id").alias("row_id"), ym.alias("ym")).where(
        F.substring("ym", 6, 2).try_cast("int").between(1, 12))
    rows = build_training_table(spark, root).where(F.col("dataset") == "sale").join(months_of, "row_id")
    latest = [r[0] for r in rows.select("ym").distinct().orderBy(F.desc("ym")).limit(months).collect()]
    older = rows.where(F.col("ym") < F.lit(min(latest, default=None)))
    paths = [work_path(spark, "models", _input_key(spark, root, params), f"before-last-{months}-{a}") for a in K.QUANTILES]

    missing = [k for k, path in enumerate(paths) if current_version(spark, path) is None]
    if missing:
        for k, model in zip(missing, fit_models(spark, older, [K.QUANTILES[k] for k in missing], params)):
            store_model(spark, model, paths[k])
    scored = rows.where(F.col("ym").isin(latest)).withColumn(
        "_p", F.transform(Md.predictor([stored_model(spark, p) for p in paths])(Md.features_array()), F.expm1))
    actual, p = F.col("unit_price"), F.col("_p")
    return scored.rollup("district").agg(
        F.lit(older.count()).alias("train_rows"), F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.abs(actual - p[1]) / actual).alias("mape"),
        F.avg(actual.between(p[0], p[2]).cast("double")).alias("coverage"))


def _dictionaries(spark: SparkSession, root: str) -> DataFrame:
    sales = read_table(spark, root, "sale_records")
    listings = L.consolidate(read_listings(spark, root))
    stations = G.station_centres(read_table(spark, root, "metro_exits"))
    return category_dictionaries_from(_sale_rows(sales), listings, stations)


def category_dictionaries(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """District and station code dictionaries used as model categories.

    Each is also exported as a JSON name-to-code object, as the new current
    version of the table under `path`.
    """
    path = path or work_path(spark, "dictionaries", hashlib.sha256(root.encode()).hexdigest()[:16])
    rows = _dictionaries(spark, root).persist()
    entries = F.sort_array(F.collect_list(F.struct("name", "code")))
    objects = rows.groupBy("kind").agg(F.to_json(F.map_from_entries(entries)).alias("json"))
    replace_table(objects, path, partition_by=["kind"], fmt="text")
    return rows


def load_category_dictionaries(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The stored dictionaries as rows of kind, code and name; exported first if none are stored.

    Objects with codes as keys and names as values are read alike.
    """
    path = path or work_path(spark, "dictionaries", hashlib.sha256(root.encode()).hexdigest()[:16])
    if current_version(spark, path) is None:
        category_dictionaries(spark, root, path)
    stored = spark.read.option("wholetext", True).text(current_version(spark, path))
    entries = stored.select("kind", F.explode(F.from_json(F.col("value"), "map<string,string>")).alias("key", "value"))
    by_code = F.min(F.col("key").try_cast("int").isNotNull()).over(Window.partitionBy("kind"))
    return entries.withColumn("by_code", by_code).select(
        "kind", F.when(F.col("by_code"), F.col("key")).otherwise(F.col("value")).cast("int").alias("code"),
        F.when(F.col("by_code"), F.col("value")).otherwise(F.col("key")).alias("name"))


def select_boosting_rounds(spark: SparkSession, root: str, max_rounds: int = 500, patience: int = 50,
                           learning_rate: float = 0.05, max_leaves: int = 31, depth: int = 5) -> DataFrame:
    """Choose the number of rounds by five expanding time-ordered folds of the sale P50 model."""
    table = build_training_table(spark, root).where(F.col("dataset") == "sale")
    positioned = S.global_positions(table, ["transaction_month", "row_id"])
    n = positioned.count()
    t = n // 6
    starts = [n - (5 - i) * t for i in range(5)]
    tr_cols, va_cols = [], []
    for i, s0 in enumerate(starts):
        positioned = positioned.withColumn(f"_tr{i}", (F.col("position") < s0).cast("int")).withColumn(
            f"_va{i}", ((F.col("position") >= s0) & (F.col("position") < s0 + t)).cast("int"))
        tr_cols.append(f"_tr{i}")
        va_cols.append(f"_va{i}")
    binning = Bt.fit_binning(positioned, K.FEATURES, [f in K.CATEGORICAL_FEATURES for f in K.FEATURES])
    blocks = Bt.row_blocks(positioned, binning, "label", "row_id", tr_cols, va_cols)
    settings = Bt.Settings(max_rounds, learning_rate, depth, max_leaves, patience=patience)
    logs = [m.log for m in Bt.train(spark, blocks, binning, [0.5] * 5, settings)]
    best = [log["best_round"] for log in logs]
    chosen = int(np.median(best)) if None not in best else None
    rows = [(i, starts[i], t, best[i], min(logs[i]["losses"], default=None), chosen) for i in range(5)]
    return spark.createDataFrame(rows, "fold int, train_rows bigint, valid_rows bigint, best_round int, "
                                       "valid_loss double, chosen_rounds int")
