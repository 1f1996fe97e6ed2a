"""How much more a text reads like a chosen kind of document than like the corpus.

Two word-pair models with one vocabulary are counted over all documents: one
of the target documents, one of everything. A document's score is the mean
difference of its words' losses (cross-entropy in nats) under the two; the
lower, the closer to the target. Every word and pair has a count of its own,
under a 63-bit hash.

Documents are handled in chunks, dealt by a hash of doc_id. A chunk sends each of
its different words and pairs once, with its own counts, to the range of hashes
that it falls in; the range adds up the counts of all chunks and sends the sums
back in the order of the keys. Texts are moved once, for counting and scoring.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanping.catalog import table_path
from wanping.llm.text_arrays import blocks, text_bytes, words
from wanping.session import ship_package

CHUNK_BYTES = 6 << 20  # bytes of text in a chunk, about; there are as many ranges of hashes as chunks

COUNTS = "chunk long, part long, size long, keys binary, n binary, n_target binary"
SUMS = "chunk long, part long, size long, n binary, n_target binary, different long, all_n long, all_n_target long"


def packed(x: np.ndarray) -> bytes:
    """Whole numbers as their lowest bytes, then their second ones and so on, up to the highest byte in use."""
    x = x.astype(np.uint64)
    width = (int(x.max(initial=0)).bit_length() + 7) // 8
    return x.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes, size: int) -> np.ndarray:
    out = np.zeros((size, 8), np.uint8)
    if size:
        planes = np.frombuffer(data, np.uint8).reshape(-1, size)
        out[:, :len(planes)] = planes.T
    return out.view(np.uint64).ravel()


def _keys(h: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words (odd), then of all pairs (even); and the place of each pair's first word."""
    follows = np.ones(len(h), bool)
    follows[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    before = np.flatnonzero(follows) - 1
    mix, one = np.uint64(0x9FB21C651E98DF25), np.uint64(1)
    pair = (h[before] * np.uint64(0xD6E8FEB86659FD93) + h[before + 1]) * mix
    return np.concatenate([h * mix | one, pair & ~one]), before


def _chunk_words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and how many each text has."""
    hashes, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for piece in texts.chunks:
        data, starts = text_bytes(piece)
        for a, b in blocks(starts):
            found = words(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])
            hashes.append(found.hashes)
            lengths.append(np.diff(found.first))
    return np.concatenate(hashes), np.concatenate(lengths)


def _count_chunk(ranges: int):
    """For a chunk's documents and the wanted ids among them: its counts, one row for each range of hashes."""
    def count(docs: pa.Table, wanted: pa.Table) -> pa.Table:
        if not len(docs):
            return _table([], COUNTS)
        h, lengths = _chunk_words(docs["text"])
        keys, before = _keys(h, lengths)
        target = np.repeat(np.isin(docs["doc_id"].to_numpy(), wanted["doc_id"].to_numpy()), lengths)
        target = np.concatenate([target, target[before + 1]])
        keys, inverse, n = np.unique(keys, return_inverse=True, return_counts=True)
        n_target = np.bincount(inverse[target], minlength=len(keys))
        part = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
        cuts = np.flatnonzero(np.diff(part, prepend=np.uint64(ranges)))
        rows = [(docs["chunk"][0].as_py(), int(part[a]), int(b - a), packed(np.diff(keys[a:b], prepend=np.uint64(0))),
                 packed(n[a:b]), packed(n_target[a:b])) for a, b in zip(cuts, np.append(cuts[1:], len(keys)))]
        return _table(rows, COUNTS)
    return count


def _table(rows: list[tuple], ddl: str) -> pa.Table:
    names, types = zip(*(x.split() for x in ddl.split(", ")))
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.table([pa.array(c, pa.binary() if t == "binary" else pa.int64()) for c, t in zip(columns, types)], list(names))


def _sum_range(table: pa.Table) -> pa.Table:
    """A range's counts over all chunks, for each chunk in the order of its keys.

    A row without a chunk holds how many words differ and how many there are, in all texts and in the target's.
    """
    asked = table.to_pylist()
    keys = np.concatenate([np.cumsum(unpacked(r["keys"], r["size"]), dtype=np.uint64) for r in asked])
    keys, inverse = np.unique(keys, return_inverse=True)
    word = keys & np.uint64(1) > 0
    totals, answers = [int(word.sum())], []
    ends = np.cumsum([r["size"] for r in asked])
    for name in ("n", "n_target"):
        own = np.concatenate([unpacked(r[name], r["size"]) for r in asked])
        sums = np.bincount(inverse, weights=own, minlength=len(keys)).astype(np.int64)
        totals.append(int(sums[word].sum()))
        answers.append([packed(sums[x]) for x in np.split(inverse, ends[:-1])])
    rows = [(r["chunk"], r["part"], r["size"], n, n_target, None, None, None) for r, n, n_target in zip(asked, *answers)]
    return _table(rows + [(None,) * 5 + tuple(totals)], SUMS)


def _losses(seen: np.ndarray, paired: np.ndarray, before: np.ndarray, everything: float) -> np.ndarray:
    """Losses of words: pairs weighed with single words, and these with an even spread."""
    chance = (seen + 0.5) / everything
    first = seen[before]
    trust = first / (first + 5.0)
    chance[before + 1] = trust * np.minimum(paired / np.maximum(first, 1), 1.0) + (1 - trust) * chance[before + 1]
    return -np.log(chance)


def _score_chunk(docs: pa.Table, sums: pa.Table) -> pa.Table:
    """Mean losses of a chunk's documents."""
    h, lengths = _chunk_words(docs["text"])
    keys, before = _keys(h, lengths)
    inverse = np.unique(keys, return_inverse=True)[1]
    text = np.repeat(np.arange(len(lengths)), lengths)
    rows = sums.sort_by("part").to_pylist()
    means = []
    for name in ("n_target", "n"):
        losses = np.zeros(0)
        if rows:
            counts = np.concatenate([unpacked(r[name], r["size"]) for r in rows])[inverse].astype(np.float64)
            losses = _losses(counts[:len(h)], counts[len(h):], before, rows[0][f"all_{name}"] + 0.5 * rows[0]["different"])
        means.append(pa.array(np.bincount(text, losses, len(lengths)) / np.maximum(lengths, 1), mask=lengths == 0))
    return pa.table([docs["doc_id"], pa.array(lengths), *means], ["doc_id", "n_words", "target_loss", "corpus_loss"])


def cross_entropy_differences(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Losses of every row of `docs` under the target's and the whole corpus's model.

    `target_ids` holds the doc_id of documents of the wanted kind. Returns
    doc_id, n_words, target_loss, corpus_loss (means for a word) and score,
    their difference. Texts without a word, null ones included, have null losses.
    """
    ship_package(docs.sparkSession)
    chunks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // CHUNK_BYTES + 1
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    chunk = F.pmod(F.xxhash64(doc_id), F.lit(chunks)).alias("chunk")
    dealt = docs.select(chunk, doc_id, "text").groupBy("chunk")
    wanted = target_ids.select(chunk, doc_id).where("doc_id is not null").groupBy("chunk")
    sums = dealt.cogroup(wanted).applyInArrow(_count_chunk(chunks), COUNTS).groupBy("part").applyInArrow(_sum_range, SUMS)
    names = ["different", "all_n", "all_n_target"]
    totals = sums.where("chunk is null").agg(*[F.sum(x).alias(x) for x in names])
    answers = sums.where("chunk is not null").drop(*names).crossJoin(F.broadcast(totals))
    scored = dealt.cogroup(answers.groupBy("chunk")).applyInArrow(
        _score_chunk, "doc_id long, n_words long, target_loss double, corpus_loss double")
    return scored.withColumn("score", F.col("target_loss") - F.col("corpus_loss"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """How close every document is to those labelled good and not toxic."""
    labels = spark.read.parquet(table_path(root, "labels"))
    return cross_entropy_differences(
        spark.read.parquet(table_path(root, "documents")), labels.filter("quality = 1 and coalesce(toxic, 0) = 0"))
