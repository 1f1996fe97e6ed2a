"""Connected components of a table of links, by alternating star contraction.

Each step is a grouped minimum and a join back, so a node with very many links
is pre-aggregated and split like any other skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wanping.session import checkpoint_root


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """Link a node's larger (or, if small, not larger) neighbours to its smallest one."""
    both = edges if small else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    near = both.join(least, "a")
    if small:
        moved = near.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    else:
        moved = near.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.filter("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """node, component for every node of `edges` (a, b): the smallest node reachable from it.

    Nulls and links of a node with itself are ignored; nodes without another
    link are left out. Each round is checkpointed, so the plan stays short and
    a lost executor costs one round at most.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct().checkpoint()
    while not _settled(edges):
        edges = _star(_star(edges, small=False), small=True).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, which has none itself."""
    ends = edges.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("a"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up > 1 or (up = 1 and down = 1)").isEmpty()
