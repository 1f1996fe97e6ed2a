"""Near-duplicate documents by MinHash with tensored bands, confirmed on full word sets.

A text is the set of its five-word runs. Two small collections of minhashes
are computed for it, and every pair of one value from each forms a table key:
100 keys take 40 minhashes where separate bands would take 400. Texts that
share a key are compared with the smallest document of that key, on their full
sets. Of what is then still apart within a group of candidates, every pair is
held against a bound on its overlap first, taken from 1024-bit sketches, so
that only pairs which may be linked are joined and confirmed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanping.catalog import table_path
from wanping.llm.components import components
from wanping.llm.text_arrays import blocks, mix, text_bytes, words
from wanping.session import checkpoint_root, fresh_path, ship_package

RUN = 5
SKETCH = 16  # 64-bit words
BLOCKS = 8  # that each group's comparisons are dealt over
VALUES = 10  # in each of the two collections
HASHES = 2  # minhashes in each value
NODES_TOGETHER = 5000  # that one task makes keys for: half a million of them

_random = np.random.default_rng(41)
_FACTORS = _random.integers(0, 1 << 63, RUN, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _random.integers(0, 1 << 64, (2 * VALUES, HASHES), dtype=np.uint64)
_TURNS = _random.integers(0, 1 << 63, (2 * VALUES, HASHES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its five-word runs; of all its words if they are fewer."""
    found = words(data, starts)
    h, first = found.hashes, found.first
    runs = np.zeros(max(len(h) - RUN + 1, 0), np.uint64)
    for i, factor in enumerate(_FACTORS):
        runs += h[i:len(runs) + i] * factor
    runs = mix(runs)
    sets = []
    for a, b in zip(first, first[1:]):
        if b - a >= RUN:
            sets.append(np.unique(runs[a:b - RUN + 1]))
        elif b > a:
            own = (h[a:b] * _FACTORS[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mix(np.array([own], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def numbered(docs: DataFrame) -> DataFrame:
    """`docs`, written once with a number for each row in `_row`: a doc_id may be missing or stand in several rows."""
    path = fresh_path(docs.sparkSession, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path, compression="zstd")
    return docs.sparkSession.read.parquet(path)


def signatures(rows: DataFrame) -> DataFrame:
    """_row, doc_id, n_shingles, two sums that tell sets apart, and the two collections of minhash values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch.column(1))
            for a, b in blocks(starts):
                sets = shingle_sets(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])
                sizes = np.array([len(s) for s in sets])
                full = sizes > 0
                every = np.concatenate(sets)
                first = (np.cumsum(sizes) - sizes)[full]
                values = np.zeros((b - a, 2 * VALUES), np.uint64)
                sums = np.zeros((2, b - a), np.uint64)
                if len(every):
                    for k in range(2 * VALUES):
                        own = np.zeros(len(first), np.uint64)
                        for mask, turn in zip(_MASKS[k], _TURNS[k]):
                            own = own * np.uint64(0x9E3779B97F4A7C15) + np.minimum.reduceat((every ^ mask) * turn, first)
                        values[full, k] = own
                    sums[0, full] = np.add.reduceat(every, first)
                    sums[1, full] = np.add.reduceat(mix(every), first)
                flat = pa.array(values.view(np.int64).ravel())
                lists = pa.FixedSizeListArray.from_arrays(flat, 2 * VALUES).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), batch.column(2).slice(a, b - a), pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums), lists],
                    ["_row", "doc_id", "n_shingles", "sum_a", "sum_b", "hashes"])

    return rows.select("_row", "text", F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(
        run, "_row long, doc_id long, n_shingles long, sum_a long, sum_b long, hashes array<long>")


def full_sets(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """_row, the whole shingle set as bytes, its size and its sketch, for the rows in `wanted`.

    A sketch has a bit for each value of a shingle's lowest bits, set if an odd
    number of shingles has it. Two sketches differ in no more bits than the sets
    differ in shingles.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch.column(1))
            for a, b in blocks(starts):
                sets = shingle_sets(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])
                odd = [np.bincount((s % np.uint64(SKETCH * 64)).astype(np.int64), minlength=SKETCH * 64) & 1 for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array([s.tobytes() for s in sets], pa.binary()),
                     pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([np.packbits(o).view(np.int64) for o in odd], pa.list_(pa.int64()))],
                    ["_row", "shingles", "size", "sketch"])

    texts = rows.select("_row", "text").join(wanted, "_row", "left_semi")
    return texts.mapInArrow(run, "_row long, shingles binary, size long, sketch array<long>")


def alike(percent: int):
    """Whether two sets given as bytes share `percent` of their union."""

    @F.arrow_udf("boolean")
    def check(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = 0
            if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                both = int((y[at] == x).sum())
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    return check


def near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Component of linked documents for every row of `docs`.

    Two rows are linked if their shingle sets share at least `percent` per cent
    of their union, whatever their doc_id. Returns doc_id, n_shingles,
    component_id (the smallest doc_id reachable, null if there is none) and kept
    (true for one row of each component, which has that doc_id). Texts without a
    word, null ones included, are linked with nothing. Two texts at exactly 75
    per cent meet in a key with a probability of 0.9995, and more likely the
    closer they are.
    """
    return _row_components(numbered(docs.select("doc_id", "text")), percent).drop("_row")


def _row_components(rows: DataFrame, percent: int = 75) -> DataFrame:
    """What `near_copies` returns, with the `_row` of each numbered row."""
    spark = rows.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    path = fresh_path(spark, "signatures")
    signatures(rows).write.parquet(path)
    signed = spark.read.parquet(path)
    same = ["n_shingles", "sum_a", "sum_b"]
    # Equal sets are one node from here on, however many copies there are.
    nodes = signed.filter("n_shingles > 0").groupBy(*same).agg(F.min_by("hashes", "_row").alias("hashes"), F.min("_row").alias("node"))
    nodes = nodes.select("node", "hashes").repartition(max(1, -(-signed.count() // NODES_TOGETHER))).checkpoint()

    pairs = [(i, j) for i in range(VALUES) for j in range(VALUES, 2 * VALUES)]
    keys = nodes.select("node", F.explode(F.array(*[F.xxhash64(F.lit(k), F.col("hashes")[i], F.col("hashes")[j]) for k, (i, j) in enumerate(pairs)])).alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last")).filter("leader < last")
    first = (
        keys.join(shared.select("key", "leader"), "key").filter("node > leader")
        .select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct().checkpoint()
    )
    wanted = first.select(F.explode(F.array("a", "b")).alias("_row")).distinct()
    path = fresh_path(spark, "shingles")
    full_sets(rows, wanted).write.parquet(path)
    sets = spark.read.parquet(path)

    def confirmed(candidates: DataFrame) -> DataFrame:
        left = sets.select(F.col("_row").alias("a"), F.col("shingles").alias("left"))
        right = sets.select(F.col("_row").alias("b"), F.col("shingles").alias("right"))
        return candidates.join(right, "b").join(left, "a").filter(alike(percent)("left", "right")).select("a", "b")

    links = confirmed(first).checkpoint()
    found = components(links)

    # Texts that share a key share its leader. Compare those that are still in different components.
    near = first.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("group")).distinct()
    grouped = near.join(found, "node", "left").select(
        "node", "group", F.coalesce("component", "node").alias("component"))
    apart = grouped.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    open_rows = grouped.join(apart.select("group"), "group").join(
        sets.select(F.col("_row").alias("node"), "size", "sketch"), "node").checkpoint()
    x = open_rows.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(BLOCKS))).alias("x")
    y = open_rows.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(BLOCKS - 1).cast("long")))).alias("y")
    differ = sum((F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(SKETCH)), F.lit(0))
    both = F.col("x.size") + F.col("y.size")
    rest = x.join(
        y, (F.col("x.group") == F.col("y.group")) & (F.col("x.block") == F.col("y.block"))
        & (F.col("x.node") < F.col("y.node")) & (F.col("x.component") != F.col("y.component"))
        & ((100 + percent) * (both - differ) >= 2 * percent * both)
    ).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    more = confirmed(rest).checkpoint()
    if not more.isEmpty():
        found = _joined(found, more)

    # The first row of a component is the one with the smallest doc_id; rows without one come last.
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row")
    members = signed.filter("n_shingles > 0").groupBy(*same).agg(F.min("_row").alias("node"), F.min(order).alias("first")).join(
        found, "node", "left").select(*same, "first", F.coalesce("component", "node").alias("component"))
    firsts = members.groupBy("component").agg(F.min("first").alias("first"))
    groups = members.drop("first").join(firsts, "component").select(
        *same, F.col("first.doc_id").alias("component_id"), F.col("first._row").alias("kept_row"))
    alone = F.col("n_shingles") == 0
    return (
        signed.join(groups, same, "left")
        .select("_row", "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
                (alone | (F.col("_row") == F.col("kept_row"))).alias("kept"))
    )


def _joined(found: DataFrame, more: DataFrame) -> DataFrame:
    """Components after more links: only components that these touch are looked at again."""
    of = found.select("node", "component")
    ends = more.join(of.withColumnsRenamed({"node": "a", "component": "of_a"}), "a", "left").join(
        of.withColumnsRenamed({"node": "b", "component": "of_b"}), "b", "left")
    merged = components(ends.select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))).withColumnsRenamed(
        {"node": "was", "component": "now"})
    moved = found.join(merged, found["component"] == merged["was"], "left").select("node", F.coalesce("now", "component").alias("component"))
    single = merged.join(found, merged["was"] == found["node"], "left_anti").select(F.col("was").alias("node"), F.col("now").alias("component"))
    return moved.unionByName(single)


def find_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_copies(spark.read.parquet(table_path(root, "documents")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """`docs` with one row of each component, all columns kept."""
    rows = numbered(docs)
    dropped = _row_components(rows).filter(~F.col("kept")).select("_row")
    return rows.join(dropped, "_row", "left_anti").select(*docs.columns)
