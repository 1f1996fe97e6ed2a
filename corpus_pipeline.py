"""From raw documents to tokens: filter, remove copies and repeats, mix, encode.

Each stage takes (spark, docs, root) and works on all rows that the one before
it kept; every result but the last has the columns of `documents`. `run` writes
each stage's result and reads it again, so that a lost executor or a restart
never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanping.catalog import table_path
from wanping.llm import mixing, near_copies, repeats, tokens, toxicity
from wanping.session import fresh_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without documents scored as toxic."""
    return toxicity.drop_toxic(spark, docs, root)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """With one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """With texts free of passages that occur twice; all documents stay."""
    return repeats.without_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """With the documents drawn for a flatter mix of sources, languages and topics, some of them several times."""
    return mixing.sample_mixture(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    return tokens.encode_documents(docs, tokens.read_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeats", cut_repeats),
    ("mixture", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under `root`."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
