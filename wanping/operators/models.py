"""Model features, the model store and scoring as Spark expressions."""

from __future__ import annotations

import hashlib
import json

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wanping import constants as K
from wanping.operators.boosting import Binning, Model, Tree
from wanping.session import ship_package


def features_array(cols=K.FEATURES) -> Column:
    """The model features as one array<double>, in model order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def features_array_from(cols) -> Column:
    """Given feature expressions, in model order, as one array<double>."""
    return F.array(*[c.cast("double") for c in cols])


def coord_interact(lat: Column, lon: Column) -> Column:
    return (lat - F.lit(K.ANCHOR_LAT)) * (lon - F.lit(K.ANCHOR_LON))


def type_flag_columns(house_type: Column) -> list[Column]:
    return [F.coalesce((house_type == F.lit(w)).cast("int"), F.lit(0)).alias(c) for c, w in K.HOUSE_TYPES]


def predictor(models: list[Model]):
    """A vectorised Pandas UDF: features array -> array with the prediction of each model.

    The models are shipped with the function; their size follows their rounds and bins, not the rows.
    """
    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def predict(features: pd.Series) -> pd.Series:
        if len(features) == 0:
            return pd.Series([], dtype=object)
        X = np.stack([np.asarray(f, dtype=np.float64) if f is not None else np.full(len(K.FEATURES), np.nan)
                      for f in features])
        return pd.Series(list(np.column_stack([m.predict(X) for m in models])))

    return predict


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """A Parquet table with one row per tree, and the bins and start value as JSON beside it."""
    trees = pa.table({
        "round": pa.array(range(len(model.trees)), pa.int32()),
        "masks": pa.array([t.masks.view(np.int32) for t in model.trees], pa.list_(pa.int32())),
        "leaf_values": pa.array([t.values for t in model.trees], pa.list_(pa.float64())),
        "splits": pa.array([t.splits for t in model.trees], pa.list_(pa.int32()))})
    spark.createDataFrame(trees).coalesce(1).write.parquet(f"{path}/trees")
    bins = model.binning
    meta = {"names": bins.names, "categorical": bins.categorical, "edges": bins.edges, "categories": bins.categories,
            "start": model.start}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(f"{path}/meta")


def load_model(spark: SparkSession, path: str) -> Model:
    meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    rows = spark.read.parquet(f"{path}/trees").orderBy("round").toArrow().combine_chunks()
    masks, values = (rows[c].combine_chunks().flatten().to_numpy().reshape(max(len(rows), 1), -1) for c in ("masks", "leaf_values"))
    trees = [Tree(m, v, s) for m, v, s in zip(masks.view(np.uint32), values, rows["splits"].to_pylist())]
    start = meta.pop("start")
    return Model(Binning(**meta), start, trees)


def input_fingerprint(spark: SparkSession, paths, params: dict) -> str:
    """Hash of input file sizes and times plus training parameters."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [json.dumps(params, sort_keys=True)]
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        for st in fs.globStatus(hp) or []:
            stack = [st]
            while stack:
                s = stack.pop()
                if s.isDirectory():
                    stack.extend(fs.listStatus(s.getPath()))
                else:
                    parts.append(f"{s.getPath().toString()}:{s.getLen()}:{s.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:16]
