"""Language of a text by a string kernel with Nyström landmarks and kernel ridge regression.

Two texts are as alike as the sets of 2 to 5 byte strings that occur in them
(a blended spectrum kernel on presence, normalised by the sizes of the sets).
A few landmark texts of each language span the space in which one ridge
regression for each language against the rest is solved. Because the kernel is
a product of presence vectors, landmarks and regression fold into one matrix,
and a block of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wanping.catalog import table_path
from wanping.llm.text_arrays import LOWER, text_bytes
from wanping.session import ship_package

LENGTHS = (2, 3, 4, 5)
BINS = 1 << 15
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    matrix: np.ndarray  # BINS x languages


def presence(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each text, which bins its byte strings fall in."""
    flags = np.zeros((len(starts) - 1) * BINS, bool)
    data = LOWER[data].astype(np.uint64)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    row, n = text * BINS, len(data)
    code = data.copy()
    for length in range(2, max(LENGTHS) + 1):
        code = code[:n - length + 1] << np.uint64(8) | data[length - 1:]
        inside = text[:len(code)] == text[length - 1:]
        bins = (code * np.uint64(0x9E3779B97F4A7C15) + np.uint64(length)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - 15)
        flags[(row[:len(code)] + bins.astype(np.int64))[inside]] = True
    return flags.reshape(-1, BINS)


def scaled(flags: np.ndarray) -> np.ndarray:
    """Presence vectors of length 1; an empty one stays zero."""
    x = flags.astype(np.float32)
    return x / np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))


def train(bits: np.ndarray, languages: np.ndarray, landmarks: int = 40, ridge: float = 1e-3) -> LanguageModel:
    """Fit from presence vectors packed to bits; the first `landmarks` texts of each language are landmarks."""
    names = sorted(set(languages.tolist()))
    if not names:
        return LanguageModel([], np.zeros((BINS, 0), np.float32))
    marks = scaled(np.unpackbits(bits[np.concatenate([np.flatnonzero(languages == name)[:landmarks] for name in names])], axis=1))
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    sound = values > 1e-6 * values[-1]
    root = vectors[:, sound] / np.sqrt(values[sound])
    kernel = [scaled(np.unpackbits(bits[i:i + 256], axis=1)) @ marks.T for i in range(0, len(bits), 256)]
    z = np.concatenate(kernel) @ root
    own = np.array([languages == name for name in names]).T
    weight = 1 / (own @ own.sum(0))  # every language counts alike
    target = np.where(own, 1.0, -1.0)
    z1 = np.hstack([z, np.ones((len(z), 1))])  # with a constant, which is folded in by the texts' own length
    gram = z1.T @ (z1 * weight[:, None]) + ridge * np.eye(z1.shape[1])
    solved = np.linalg.solve(gram, z1.T @ (target * weight[:, None]))
    matrix = marks.T @ (root @ solved[:-1])
    return LanguageModel(names, np.vstack([matrix, solved[-1:]]).astype(np.float32))


def classify(model: LanguageModel, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the best language for each text, and its regression value brought from -1..1 to 0..1."""
    values = scaled(presence(data, starts)) @ model.matrix[:-1] + model.matrix[-1]
    best = values.argmax(1)
    return best, np.clip((1 + values[np.arange(len(best)), best].astype(np.float64)) / 2, 0, 1)


def few(starts: np.ndarray, texts: int = 64) -> Iterator[tuple[int, int]]:
    return ((a, min(a + texts, len(starts) - 1)) for a in range(0, len(starts) - 1, texts))


def train_model(docs: DataFrame, allowed: Column, limit: int = 4000) -> LanguageModel:
    """Fit on about `limit` documents, as many of each language and at least one, chosen by a hash of doc_id.

    `allowed` says which documents may be learned from. Their presence vectors
    reach the driver as bits, 4 KB for each, and bound the model's cost.
    """
    ship_package(docs.sparkSession)
    known = docs.filter(allowed & F.col("lang").isNotNull() & F.col("text").isNotNull())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    found = known.groupBy("lang").agg(F.count(F.lit(1)), F.min(draw)).collect()
    if not found:
        return train(np.zeros((0, BINS // 8), np.uint8), np.zeros(0, object))
    each = limit / len(found)
    share = F.create_map(*[F.lit(v) for name, n, first in found for v in (name, max(min(1.0, each / n), first))])

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch.column(1))
            for a, b in few(starts):
                flags = presence(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array([np.packbits(f).tobytes() for f in flags], pa.binary()),
                     batch.column(2).slice(a, b - a)], ["doc_id", "bits", "lang"])

    sample = known.filter(draw <= F.element_at(share, F.col("lang"))).select("doc_id", "text", "lang")
    rows = sorted(sample.mapInArrow(bits, "doc_id long, bits binary, lang string").collect(), key=lambda r: (r[0], r[2], r[1]))
    bits_of = np.frombuffer(b"".join(r[1] for r in rows), np.uint8).reshape(-1, BINS // 8)
    return train(bits_of, np.array([r[2] for r in rows], object))


def language(text: Column, model: LanguageModel) -> Column:
    """A struct of lang_pred and score for each whole text; `und` with score 0 if it is null or has no letter."""

    @F.arrow_udf("lang_pred string, score double")
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array(model.languages, object)
        for column in columns:
            data, starts = text_bytes(column)
            found = [classify(model, data[starts[a]:starts[b]], starts[a:b + 1] - starts[a]) for a, b in few(starts)]
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate([names[f[0]] for f in found] or [names[:0]]), pa.string()),
                 pa.array(np.concatenate([f[1] for f in found] or [np.zeros(0)]))], ["lang_pred", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the named languages of those not held out."""
    docs = spark.read.parquet(table_path(root, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = train_model(docs, ~held_out)
    found = docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
