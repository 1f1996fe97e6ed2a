"""Toxicity scores from FTRL-proximal logistic regression over hashed words, word pairs and skip-pairs.

Each coordinate has a learning rate of its own that falls as it is seen, and
an L1 penalty leaves most weights at zero, so the trained model is a short
list of slots and weights that is sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wanping.catalog import table_path
from wanping.llm.text_arrays import blocks, sum_by_text, text_bytes, words
from wanping.session import ship_package

SLOT_BITS = 22
THRESHOLD = 0.7


@dataclass
class ToxicityModel:
    """Weights of the slots that have one, in slot order, and the constant term."""

    slots: np.ndarray
    weights: np.ndarray
    constant: float

    def table(self) -> np.ndarray:
        table = np.zeros(1 << SLOT_BITS, np.float32)
        table[self.slots] = self.weights
        return table


def features(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the words, neighbouring pairs and pairs with one word between, and the text that each is in."""
    found = words(data, starts)
    text, h = found.texts(), found.hashes
    parts, owners = [h], [text]
    for gap, factor in ((1, 0xD6E8FEB86659FD93), (2, 0xA0761D6478BD642F)):
        same = text[gap:] == text[:-gap]
        parts.append((h[:-gap] * np.uint64(factor) + h[gap:])[same])
        owners.append(text[gap:][same])
    slots = np.concatenate(parts) * np.uint64(0x9FB21C651E98DF25) >> np.uint64(64 - SLOT_BITS)
    return slots.astype(np.int64), np.concatenate(owners)


def train_ftrl(
    rows: list[np.ndarray], labels: np.ndarray, *, least_texts: int = 5, epochs: int = 8, alpha: float = 1.0,
    beta: float = 1.0, l1: float = 3.0, l2: float = 0.0,
) -> ToxicityModel:
    """Train on each text's set of slots, one text at a time in a fixed shuffled order.

    Slots seen in fewer than `least_texts` texts get no weight. Without rows
    the model gives every text 0.5.
    """
    z, n = np.zeros((1 << SLOT_BITS) + 1), np.zeros((1 << SLOT_BITS) + 1)
    last = 1 << SLOT_BITS  # the constant term, without a penalty
    order = np.random.default_rng(7)

    def weights(slots: np.ndarray) -> np.ndarray:
        own = z[slots]
        penalty = np.where(slots == last, 0.0, l1)
        return -np.sign(own) * np.maximum(np.abs(own) - penalty, 0) / ((beta + np.sqrt(n[slots])) / alpha + l2)

    texts = np.zeros(last + 1, np.int32)
    for r in rows:
        texts[r] += 1
    rows = [np.append(r[texts[r] >= least_texts], last) for r in rows]
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            slots = rows[i]
            w = weights(slots)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            seen = n[slots]
            now = seen + gradient * gradient
            z[slots] += gradient - (np.sqrt(now) - np.sqrt(seen)) / alpha * w
            n[slots] = now
    w = weights(np.arange(last + 1))
    kept = np.flatnonzero(w[:-1])
    return ToxicityModel(kept, w[kept].astype(np.float32), float(w[-1]))


def score_texts(table: np.ndarray, constant: float, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A probability for each text; a feature counts once for a text, however often it occurs."""
    slots, text = features(data, starts)
    own = table[slots]
    found = np.flatnonzero(own)
    keys = np.unique(text[found] << SLOT_BITS | slots[found])
    total = np.bincount(keys >> SLOT_BITS, table[keys & (1 << SLOT_BITS) - 1], len(starts) - 1)
    return 1 / (1 + np.exp(-np.clip(total + constant, -35, 35)))


def training_rows(docs: DataFrame, labels: DataFrame, allowed: Column, limit: int) -> DataFrame:
    """Text and label of at most `limit` labelled documents, the same ones on every run.

    A document labelled twice counts as toxic if one label says so. The chosen
    labels are `limit` narrow rows, so they are broadcast and no text is shuffled.
    """
    chosen = (
        labels.filter(allowed & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def train_model(docs: DataFrame, labels: DataFrame, allowed: Column, limit: int = 16_000) -> ToxicityModel:
    """Fit on at most `limit` labelled documents; `allowed` is a condition on doc_id.

    Tasks turn the chosen texts into sets of slots; one task then trains on
    these, some 100 MB at the default limit however large the corpus is.
    """
    ship_package(docs.sparkSession)

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch.column(1))
            for a, b in blocks(starts):
                own, text = features(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])
                keys = np.unique(text << SLOT_BITS | own)
                cuts = np.searchsorted(keys >> SLOT_BITS, np.arange(b - a + 1))
                keys = (keys & (1 << SLOT_BITS) - 1).astype(np.int32)
                sets = [keys[i:j].tobytes() for i, j in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(sets, pa.binary()), batch.column(2).slice(a, b - a)],
                    ["doc_id", "slots", "label"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, marks = [], []
        for batch in batches:
            rows.extend(np.frombuffer(x.as_py(), np.int32) for x in batch.column(0))
            marks.append(batch.column(1).to_numpy(zero_copy_only=False))
        model = train_ftrl(rows, np.concatenate(marks or [np.zeros(0)]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(model.slots, -1)), pa.array(np.append(model.weights, model.constant).astype(np.float64))],
            ["slot", "weight"])

    sets = training_rows(docs, labels, allowed, limit).mapInArrow(slots, "doc_id long, slots binary, label double")
    trained = (
        sets.repartition(1).sortWithinPartitions("doc_id", "slots").select("slots", "label")
        .mapInArrow(train, "slot long, weight double").toPandas().sort_values("slot")
    )
    if trained.empty:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0, np.float32), 0.0)
    slot, weight = trained["slot"].to_numpy(), trained["weight"].to_numpy()
    return ToxicityModel(slot[1:], weight[1:].astype(np.float32), float(weight[0]))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability, from 0 to 1, that each whole text is toxic. Null and empty texts get the constant term's."""

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = model.table()
        for column in columns:
            data, starts = text_bytes(column)
            parts = [
                score_texts(table, model.constant, data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])
                for a, b in blocks(starts)
            ]
            yield pa.array(np.concatenate(parts or [np.zeros(0)]))

    return score(text)


def held_out(doc_id: Column, folds: int = 3, fold: int = 1) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id as text falls in `fold`."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, from a model of those labelled and not held out."""
    docs = spark.read.parquet(table_path(root, "documents"))
    labels = spark.read.parquet(table_path(root, "labels"))
    model = train_model(docs, labels, ~held_out(F.col("doc_id")))
    return (
        docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """`docs` without the documents scored as toxic, all columns kept."""
    labels = spark.read.parquet(table_path(root, "labels"))
    model = train_model(docs, labels, ~held_out(F.col("doc_id")))
    return docs.filter(toxicity(docs["text"], model) < THRESHOLD)
