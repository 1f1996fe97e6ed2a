"""Resharding that moves the fewest bytes, by minimum-cost flow.

The sizes of the old shards and the capacities of the new ones form a small
flow problem whose solution says how many bytes go from each shard to each
other. Every old shard is a line of blocks, and the solution cuts these lines:
all of a block but the few that are cut moves or stays as a whole.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from wanping.catalog import table_path
from wanping.session import fresh_path

BLOCKS = 256  # in each shard
PARTS = 16  # files that hold most of a shard
ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def cheapest_flow(supply: list[int], capacity: list[int], cost: np.ndarray) -> np.ndarray:
    """Bytes from each old to each new shard, at the least sum of bytes times cost.

    Sends as much as fits along the cheapest path, which may take back earlier
    bytes, until all supply is placed. `capacity` must hold the supply.
    """
    old, new = len(supply), len(capacity)
    flow = np.zeros((old, new), dtype=object)
    left, room = list(supply), list(capacity)
    if sum(left) > sum(room):
        raise ValueError("the new shards can't hold the old ones")
    while any(left):
        far = [0.0 if left[i] else np.inf for i in range(old)] + [np.inf] * new
        came: list[int | None] = [None] * (old + new)
        changed = True
        while changed:
            changed = False
            for i in range(old):
                for j in range(new):
                    if far[i] + cost[i, j] < far[old + j] - 1e-9:
                        far[old + j], came[old + j], changed = far[i] + cost[i, j], i, True
                    if flow[i, j] and far[old + j] - cost[i, j] < far[i] - 1e-9:
                        far[i], came[i], changed = far[old + j] - cost[i, j], old + j, True
        end = min((j for j in range(new) if room[j]), key=lambda j: far[old + j])
        path, node = [], old + end
        while came[node] is not None:
            path.append((came[node], node))
            node = came[node]
        amount = min([left[node], room[end], *(flow[b, a - old] for a, b in path if a >= old)])
        for a, b in path:
            if a < old:
                flow[a, b - old] += amount
            else:
                flow[b, a - old] -= amount
        left[node] -= amount
        room[end] -= amount
    return flow


def _along(rows: DataFrame, shard: str, rank: str, value: Column) -> tuple[DataFrame, list]:
    """`before`: the sum of `value` over all rows ahead on the shard's line of blocks; and the sums of the blocks.

    Blocks are ordered by `rank`. Only their sums, at most some thousand rows,
    go to the driver; the rows of each block are summed up where they are.
    """
    sums = sorted(tuple(r) for r in rows.groupBy(shard, rank).agg(F.sum(value)).collect())
    starts, at = [], {}
    for s, r, n in sums:
        starts.append((s, r, at.get(s, 0)))
        at[s] = at.get(s, 0) + n
    if not starts:
        return rows.withColumn("before", F.lit(0).cast("long")), sums
    table = rows.sparkSession.createDataFrame(starts, "_shard int, _rank int, _start long")
    inside = Window.partitionBy(shard, rank).orderBy("doc_id", "text_crc32").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("_sum", F.sum(value).over(inside) - value).join(
        F.broadcast(table), (F.col(shard) == F.col("_shard")) & (F.col(rank) == F.col("_rank")))
    return placed.withColumn("before", F.col("_start") + F.col("_sum")).drop("_shard", "_rank", "_start", "_sum"), sums


def _level(rows: DataFrame, rank: Column, shards: int) -> DataFrame:
    """Rows with `shard` set anew, so that all shards have the same size but for the row at each cut."""
    placed, sums = _along(rows.withColumn("_rank_of", rank.cast("int")), "shard", "_rank_of", F.col("size"))
    sizes: dict[int, int] = {}
    for shard, _, n in sums:
        sizes[shard] = sizes.get(shard, 0) + n
    old = sorted(sizes)
    total = sum(sizes.values())
    capacity = [total // shards + (j < total % shards) for j in range(shards)]
    cost = np.array([[float(i != j) for j in range(shards)] for i in old]).reshape(len(old), shards)
    flow = cheapest_flow([sizes[i] for i in old], capacity, cost)
    cuts = []
    for k, i in enumerate(old):
        end = 0
        # What stays comes first on the line, so the same rows stay if a plan is made again.
        for j in sorted(range(shards), key=lambda j: (j != i, j)):
            if flow[k, j]:
                cuts.append((i, int(end), int(end + flow[k, j]), j))
                end += flow[k, j]
    if not cuts:
        return placed.drop("_rank_of", "before")
    table = rows.sparkSession.createDataFrame(cuts, "_old int, _from long, _to long, _new int")
    table = table.groupBy("_old").agg(F.sort_array(F.collect_list(F.struct("_to", "_new"))).alias("_cuts"))
    middle = F.col("before") + F.col("size") / 2
    moved = placed.join(F.broadcast(table), placed["shard"] == table["_old"])
    return moved.withColumn("shard", F.get(F.filter("_cuts", lambda c: c["_to"] > middle), F.lit(0))["_new"]).drop(
        "_rank_of", "before", "_old", "_cuts")


def _measures() -> list[Column]:
    """Size and checksum of a row's text."""
    return [(F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
            F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32")]


def _block(crc: str) -> Column:
    """The block that holds a row on its old shard's line."""
    return F.pmod(F.xxhash64("doc_id", crc), F.lit(BLOCKS))


def reshard(docs: DataFrame, old_shard: Column, shards: int = 24) -> DataFrame:
    """A new shard for every row of `docs`, with sizes near equal and the fewest bytes moved.

    `old_shard` is the number of the shard that holds a row now, from 0; there
    may be more or fewer of these than `shards`, some thousand at most. A row's
    size is its text's UTF-8 bytes (null: none) plus 8. Returns doc_id, size,
    text_crc32, law, shard, slot (from 0 without gaps in each shard),
    grown_shard (null) and old_shard. A first round cuts the lines of blocks; a
    second one levels what the rows at its cuts left uneven, by the smallest.
    """
    spark = docs.sparkSession
    narrow = docs.select(
        "doc_id", *_measures(), old_shard.cast("int").alias("old_shard")).withColumn("shard", F.col("old_shard"))

    def kept(df: DataFrame) -> DataFrame:
        path = fresh_path(spark, "shards")
        df.write.parquet(path)
        return spark.read.parquet(path)

    spread = _block("text_crc32")
    rows = kept(_level(kept(narrow), spread, shards))
    smallest_last = (63 - F.floor(F.log2("size"))) * 16 + spread % 16
    rows = kept(_level(rows, smallest_last, shards))
    placed, _ = _along(rows.withColumn("_rank_of", spread.cast("int")), "shard", "_rank_of", F.lit(1).cast("long"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("before").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def rewrite_shards(docs: DataFrame, plan: DataFrame, folder: str, old_shard: Column | None = None) -> list[int]:
    """Write the shards that gained or lost rows under `folder`, as shard=N; returns their numbers.

    Each row is written once, with its slot and old_shard, also where rows have
    equal doc_id and text: these take the places that the plan has for them in
    turn. Rows of shards that stay as they are aren't written. `plan` is read
    several times and must be stored or cached. Columns of `docs` named shard,
    slot or old_shard are replaced. With `old_shard`, as given to `reshard`,
    fewer and larger files are written.

    Most blocks go to one shard as a whole. So rows are dealt by the shard that
    takes most of their block, and texts find their places where they are
    written. The few rows that go elsewhere make small files of their own.
    """
    moved = plan.filter("shard <> old_shard")
    changed = sorted({r[0] for r in moved.select(F.explode(F.array("shard", "old_shard"))).distinct().collect()})
    new = ["shard", "slot", "old_shard"]
    block = ["_from", "_block"]
    key = ["_home", "_part", *block, "_id", "_none", "_crc"]

    def in_blocks(rows: DataFrame, crc: Column, shard: Column | None) -> DataFrame:
        shard = F.lit(0) if old_shard is None else shard.cast("int")
        return rows.withColumns({"_crc": crc, "_from": shard}).withColumn("_block", _block("_crc"))

    places = in_blocks(plan, F.col("text_crc32"), F.col("old_shard"))
    homes = places.groupBy(*block).agg(F.mode("shard", True).alias("_home"), F.bool_or(F.col("shard").isin(changed)).alias("_written"))
    homes = F.broadcast(homes.filter("_written").drop("_written"))  # a row for each block, however large

    def in_turn(rows: DataFrame, order: list[str]) -> DataFrame:
        rows = rows.join(homes, block).withColumns({
            "_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), "_none": F.col("doc_id").isNull(),
            "_part": F.pmod(F.hash("doc_id", "_crc"), F.lit(PARTS))})
        return rows.repartition("_home", "_part").withColumn("_turn", F.row_number().over(Window.partitionBy(*key).orderBy(*order)))

    places = in_turn(places, new).filter(F.col("shard").isin(changed)).select(*key, "_turn", *new)
    # Rows alike in doc_id and text may differ elsewhere: a fixed order gives each its place also when a task runs again.
    others = [c for c in docs.columns if c not in new]
    hashable = [c for c, kind in docs.dtypes if c in others and "map<" not in kind and "variant" not in kind]
    own = in_blocks(docs, _measures()[1], old_shard).drop(*new).withColumn("_order", F.xxhash64(*hashable))
    rows = in_turn(own, ["_order"])
    # The places are small next to the texts: hashing them saves sorting the texts once more.
    placed = rows.join(places.hint("shuffle_hash"), [*key, "_turn"]).select(*others, *new)
    # Both sides are dealt by the same part of the key. By default, Spark would deal the texts again because of the rest.
    conf = docs.sparkSession.conf
    before = conf.get(ALL_KEYS)
    conf.set(ALL_KEYS, "false")
    try:
        placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder, compression="zstd")
    finally:
        conf.set(ALL_KEYS, before)
    return changed


def apply_reshard(docs: DataFrame, old_shard: Column, shards: int = 24) -> DataFrame:
    """Plan new shards for `docs`, write those that change, and describe the layout that results.

    Returns the columns of `reshard`; size, text_crc32 and slot of rows in
    rewritten shards are read from the files written.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "plan")
    reshard(docs, old_shard, shards).write.parquet(path)
    plan = spark.read.parquet(path)
    folder = fresh_path(spark, "layout")
    changed = rewrite_shards(docs, plan, folder, old_shard)
    if not changed:
        return plan
    written = spark.read.parquet(folder).select(
        "doc_id", *_measures(), F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard")
    return plan.filter(~F.col("shard").isin(changed)).unionByName(written)


def reshard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents moved to 24 even shards, from a layout that keeps each source in one of 16."""
    return apply_reshard(spark.read.parquet(table_path(root, "documents")), F.pmod(F.xxhash64("source"), F.lit(16)))
