"""Clusters of vectors around moving centroids, in exact whole numbers.

The nearest centroid is found by the threshold algorithm. For each dimension
the centroids lie in a list sorted by their value. A vector reads all lists at
once, outward from its own value, and works out the full distance of each
centroid that it meets. No centroid still unread can be closer than the sum of
the squared gaps read last, so the search ends when this sum is strictly above
the best distance: then no unread centroid can even tie.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanping.catalog import table_path
from wanping.session import checkpoint_root, ship_package

FAR = 1 << 40  # beyond every component: ends each sorted list
LIMIT = (1 << 27) - 1  # keeps squared distances of up to 127 dimensions within a long


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; ties go to the smaller number."""
    count, width = centroids.shape
    dims = np.arange(width)
    order = np.pad(np.argsort(centroids, axis=0, kind="stable").T, ((0, 0), (1, 1)))
    values = np.pad(np.sort(centroids, axis=0).T, ((0, 0), (1, 1)), constant_values=((0, 0), (-FAR, FAR)))
    above = np.column_stack([np.searchsorted(values[d], vectors[:, d]) for d in dims])
    below = above - 1
    distance = np.full((len(vectors), count), np.iinfo(np.int64).max)
    active = np.arange(len(vectors))
    for _ in range(count):
        own, down, up = vectors[active], below[active], above[active]
        gap_down, gap_up = own - values[dims, down], values[dims, up] - own
        take_down = gap_down <= gap_up
        read = np.zeros((len(active), count), dtype=bool)
        read[np.arange(len(active))[:, None], order[dims, np.where(take_down, down, up)]] = True
        rows, met = np.nonzero(read & (distance[active] == np.iinfo(np.int64).max))
        distance[active[rows], met] = ((own[rows] - centroids[met]) ** 2).sum(axis=1)
        below[active] = down - take_down
        above[active] = up + ~take_down
        frontier = (np.minimum(gap_down, gap_up) ** 2).sum(axis=1)
        active = active[frontier <= distance[active].min(axis=1)]
        if not len(active):
            break
    return distance.argmin(axis=1), distance.min(axis=1)


def whole_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """vec_id and `v`, the components as floor(scale * x), of vectors with `width` finite components."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.compute.equal(pa.compute.list_value_length(batch.column(1)), width))
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
            sound = np.isfinite(x).all(axis=1)
            v = np.clip(np.floor(scale * x[sound]), -LIMIT, LIMIT).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(v) + 1, dtype=np.int32) * width), pa.array(v.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(sound)), lists], ["vec_id", "v"])

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(
        convert, "vec_id long, v array<int>")


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("v").flatten().to_numpy().astype(np.int64).reshape(-1, width)


def _totals(vectors: DataFrame, centroids: np.ndarray) -> dict[int, dict[int, int]]:
    """For each centroid: sums of its vectors' components (0 ...), their number (-1) and their distances (-2)."""
    width = centroids.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], int] = {}
        for batch in batches:
            v = _matrix(batch, width)
            nearest, distance = nearest_centroids(v, centroids)
            for c in np.unique(nearest).tolist():
                own = nearest == c
                parts = [*enumerate(v[own].sum(axis=0).tolist()), (-1, int(own.sum())), (-2, sum(distance[own].tolist()))]
                for part, value in parts:
                    found[c, part] = found.get((c, part), 0) + value
        yield pa.RecordBatch.from_arrays(
            [pa.array([c for c, _ in found], pa.int32()), pa.array([p for _, p in found], pa.int32()),
             pa.array([Decimal(x) for x in found.values()], pa.decimal128(38, 0))], ["cluster", "part", "value"])

    out: dict[int, dict[int, int]] = {}
    rows = vectors.mapInArrow(sums, "cluster int, part int, value decimal(38,0)")
    for cluster, part, value in rows.groupBy("cluster", "part").agg(F.sum("value")).collect():
        out.setdefault(cluster, {})[part] = int(value)
    return out


def cluster_vectors(vectors: DataFrame, count: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: int = 3
                    ) -> DataFrame:
    """vec_id, cluster and squared distance of every vector, with the cluster's and the whole inertia and its centroid's digest.

    Centroids start as the vectors whose ids have the smallest hashes, and move to the rounded-down mean of their
    vectors each round; one without vectors stays. With fewer vectors than centroids, each vector starts one.

    Vectors with a null or non-finite component, or of another width, are left out; a table without others gives no
    rows. Repeated rows each count and are returned. Rows without vec_id are assigned but start no centroid.
    Components beyond 2^27 after scaling count as 2^27, and an inertia too large for a long is null.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    whole = whole_vectors(vectors, width, scale).checkpoint()
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.filter("vec_id is not null").orderBy(rank, "v").limit(count).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid_sha256 string")
    centroids = np.array([r["v"] for r in first], dtype=np.int64)
    for _ in range(rounds):
        for c, sums in _totals(whole, centroids).items():
            centroids[c] = [sums[d] // sums[-1] for d in range(width)]
    inertia = {c: sums[-2] for c, sums in _totals(whole, centroids).items()}
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    most = np.iinfo(np.int64).max

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, distance = nearest_centroids(_matrix(batch, width), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(nearest.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    of_cluster = F.array(*[F.lit(x if (x := inertia.get(c, 0)) <= most else None).cast("long") for c in range(len(digests))])
    total = sum(inertia.values())
    return whole.mapInArrow(assign, "vec_id long, cluster int, distance long").select(
        "*", F.get(of_cluster, "cluster").alias("cluster_inertia"),
        F.lit(total if total <= most else None).cast("long").alias("inertia"),
        F.get(F.array(*[F.lit(d) for d in digests]), "cluster").alias("centroid_sha256"))


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings of 64 components in eight clusters."""
    return cluster_vectors(spark.read.parquet(table_path(root, "embeddings")))
