"""Nearest neighbours by cosine with a forest of hash prefixes.

Each tree gives every vector a string of sign bits of random projections. The
vectors that share a prefix with a query lie side by side in a tree's order. A
query starts from full strings and shortens the prefix in all trees at once
until the ranges together hold enough candidates, then meets these alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from wanping.catalog import table_path
from wanping.session import checkpoint_root, ship_package

BITS = 12
TOGETHER = 4096  # vectors that a task holds against as many queries at once


def _sides(width: int, trees: int) -> np.ndarray:
    return np.random.default_rng(5).standard_normal((width, trees * BITS)).astype(np.float32)


def _codes(vectors: np.ndarray, trees: int) -> np.ndarray:
    """The prefix string of each vector in each tree, as a number; the first bit is the highest."""
    bits = (vectors @ _sides(vectors.shape[1], trees) > 0).reshape(-1, trees, BITS)
    return bits @ (1 << np.arange(BITS)[::-1])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def distinct_vectors(vectors: DataFrame, most: int) -> DataFrame:
    """embedding, its smallest vec_id `v`, and the `most` smallest ids of its copies.

    Vectors that are null, zero, or hold a null or a number that isn't finite
    are left out. Copies are thinned before the shuffle, so one very common
    vector is no large group.
    """
    size = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    sound = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").filter(
        F.col("vec_id").isNotNull() & (F.coalesce(size, F.lit(0.0)) > 0) & (size < float("inf")))
    order = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return sound.withColumn("n", order).filter(F.col("n") <= most).groupBy("embedding").agg(
        F.min("vec_id").alias("v"), F.sort_array(F.collect_list("vec_id")).alias("ids"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, share: float = 0.75, least: int = 2000, trees: int = 16) -> DataFrame:
    """The `k` nearest other vectors of each query, nearest first, ties to the smaller vec_id.

    A query's ranges over all trees hold at least `share` of the number of
    vectors, and `least`: with vectors spread evenly in all directions, as in
    random data, near ones are hardly closer than others and a large share is
    needed; data with clusters does with far less. Returns query_id, rank, vec_id
    and score, the cosine in double precision. Vectors of different lengths are
    never compared.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    known = distinct_vectors(vectors, k + 1).checkpoint()
    asked = vectors.filter(is_query).select(F.col("vec_id").cast("long").alias("query_id"), "embedding").join(
        known.select("embedding", "v"), "embedding").select("query_id", "v").checkpoint()
    widths = {r[0]: r[1] for r in known.groupBy(F.size("embedding")).count().collect()}

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each vector and tree."""
        for batch in batches:
            codes = _codes(_matrix(batch.column(1)).astype(np.float32), trees)
            rows = np.repeat(np.arange(len(codes)), trees)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(np.arange(trees), len(codes))), pa.array(codes.ravel()), batch.column(0).take(pa.array(rows)),
                 batch.column(1).take(pa.array(rows))], ["tree", "code", "v", "embedding"])

    found = None
    for width, count in widths.items():
        own = known.filter(F.size("embedding") == width)
        forest = own.select("v", "embedding").mapInArrow(coded, "tree long, code long, v long, embedding array<float>")
        # How many vectors each full string has: a table of fixed size, trees x 4096.
        held = np.zeros((trees, 1 << BITS), np.int64)
        for tree, code, n in forest.groupBy("tree", "code").count().collect():
            held[tree, code] = n
        # Leaves: the top bits that keep a task's share of a tree small; crowded ones are dealt out further.
        top = int(min(BITS, max(0, np.ceil(np.log2(max(count, 1) / TOGETHER)))))
        parts = np.maximum(1, -(-held.reshape(trees, 1 << top, -1).sum(2) // (2 * TOGETHER)))
        n_asked = asked.select("v").distinct().count()
        query_parts = max(1, -(-n_asked // TOGETHER))
        found_here = _search(own, forest, asked, held, parts, top, query_parts, max(least, int(share * count)), trees, k)
        found = found_here if found is None else found.unionByName(found_here)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    pairs = found.distinct()
    by_query = Window.partitionBy("q").orderBy(F.desc("score"), "v")
    pairs = pairs.withColumn("n", F.row_number().over(by_query)).filter(F.col("n") <= k + 1)
    answers = asked.join(pairs, asked["v"] == pairs["q"]).select("query_id", pairs["v"], "score").join(known.select("v", "ids"), "v")
    answers = answers.select("query_id", "score", F.explode("ids").alias("vec_id")).filter("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(own, forest, asked, held, parts, top, query_parts, wanted, trees, k) -> DataFrame:
    """q, v and score of the best candidates of each query vector in each leaf."""
    sums = np.array([held.reshape(trees, 1 << x, -1).sum(2).repeat(1 << (BITS - x), axis=1) for x in range(BITS + 1)])

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each leaf that a query's ranges reach into."""
        for batch in batches:
            codes = _codes(_matrix(batch.column(1)).astype(np.float32), trees)
            totals = sums[:, np.arange(trees), codes].sum(2)  # by length of prefix and query
            length = np.where(totals >= wanted, np.arange(BITS + 1)[:, None], 0).max(0)
            rows: list[tuple[int, int, int, int, int]] = []
            for i, x in enumerate(length.tolist()):
                for tree in range(trees):
                    prefix = int(codes[i, tree]) >> (BITS - x)
                    first, last = (prefix << (top - x), (prefix + 1) << (top - x)) if x < top else (prefix >> (x - top), (prefix >> (x - top)) + 1)
                    rows.extend((i, tree, leaf, part, prefix << 8 | x) for leaf in range(first, last) for part in range(parts[tree, leaf]))
            at, tree, leaf, part, prefix = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x) for x in (tree, leaf, part, prefix)), batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at))],
                ["tree", "leaf", "part", "prefix", "q", "embedding"])

    def meet(key, vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(vectors) and len(queries):
            x, y = _matrix(vectors["embedding"].combine_chunks()), _matrix(queries["embedding"].combine_chunks())
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            y /= np.linalg.norm(y, axis=1, keepdims=True)
            code, v, q, prefix = vectors["code"].to_numpy(), vectors["v"].to_numpy(), queries["q"].to_numpy(), queries["prefix"].to_numpy()
            for a in range(0, len(y), 256):
                length = BITS - (prefix[a:a + 256] & 255)
                inside = code[None, :] >> length[:, None] == prefix[a:a + 256, None] >> 8
                score = np.where(inside, y[a:a + 256] @ x.T, -np.inf)
                some = min(k + 1, len(v))
                best = np.argpartition(-score, some - 1, axis=1)[:, :some]
                rows = np.repeat(np.arange(len(best)), some)
                best = best.ravel()
                real = np.isfinite(score[rows, best])
                rows, best = rows[real], best[real]
                out[0].append(q[a + rows])
                out[1].append(v[best])
                # Sums in one order, whatever the shape of the block, so equal pairs have equal scores.
                out[2].append(np.einsum("ij,ij->i", y[a + rows], x[best]))
        return pa.table({name: np.concatenate(part) for name, part in zip(("q", "v", "score"), out)})

    spread = F.array(*[F.array(*[F.lit(int(n)) for n in row]) for row in parts])
    leaf = F.shiftright("code", BITS - top)
    vectors = forest.withColumn("leaf", leaf).withColumn(
        "part", F.pmod(F.xxhash64("v"), F.get(F.get(spread, F.col("tree").cast("int")), F.col("leaf").cast("int"))))
    vectors = vectors.withColumn("query_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_parts - 1).cast("long"))))
    queries = own.join(asked.select("v").distinct(), "v", "left_semi").select("v", "embedding").mapInArrow(
        routed, "tree long, leaf long, part long, prefix long, q long, embedding array<float>")
    queries = queries.withColumn("query_part", F.pmod(F.xxhash64("q"), F.lit(query_parts)))
    key = ["tree", "leaf", "part", "query_part"]
    return vectors.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(meet, "q long, v long, score double")


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    return nearest(spark.read.parquet(table_path(root, "embeddings")), F.col("vec_id") % 50 == 0)
