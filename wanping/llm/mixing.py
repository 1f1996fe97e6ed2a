"""Mixing a corpus to target shares of source, language and topic by iterative proportional fitting.

Tokens are summed for each cell of the three traits. The cells' weights are
scaled to the target of one trait after the other until all hold at once.
Documents are then drawn by the weight of their cell, several times where it is
above 1, so that the drawn tokens have the target shares. Everything after the one
scan of the texts works on the cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from wanping.catalog import table_path
from wanping.session import checkpoint_root

TRAITS = ("source", "lang", "topic")


def topic(text: Column) -> Column:
    """A coarse topic by the first rule that holds: legal terms, contact details, markup or tables, else prose."""
    return (
        F.when(text.rlike(r"(?i)\b(licen[sc]e|copyright|warranty)\b"), "legal")
        .when(text.rlike(r"@\w+\.\w"), "contact")
        .when(text.rlike(r"[|<>{}] ?\w+ ?[|<>{}]"), "markup")
        .otherwise("prose")
    )


def raked(cells: DataFrame, shares: dict[str, dict[str, float]] | None = None, flatten: float = 0.7, closeness: float = 1e-3) -> DataFrame:
    """`cells` (source, lang, topic, tokens) with the weight that each token should have.

    `shares` gives target shares by trait and value. A trait without them aims at
    its own shares to the power of `flatten`, which takes from the large and
    gives to the small. Stops when the last pass changed no weight by more than
    `closeness` of it, or after 40 passes where targets contradict each other.
    """
    checkpoint_root(cells.sparkSession)
    cells = cells.filter("tokens > 0").withColumn("weighed", F.col("tokens").cast("double"))
    totals = cells.agg(F.sum("tokens").cast("double").alias("total"))
    cells = cells.crossJoin(F.broadcast(totals))
    for trait in TRAITS:
        own = F.sum("tokens").over(Window.partitionBy(trait)) / F.col("total")
        if shares and trait in shares:
            wanted = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in shares[trait].items() for x in kv]), F.col(trait)), F.lit(0.0))
        else:
            wanted = F.pow(own, F.lit(flatten))
        cells = cells.withColumn(f"aim_{trait}", wanted)
    for trait in TRAITS:  # shares add up to 1 over the values that occur
        values = cells.groupBy(trait).agg(F.first(f"aim_{trait}").alias("aim")).agg(F.sum("aim").alias(f"all_{trait}"))
        cells = cells.crossJoin(F.broadcast(values)).withColumn(f"aim_{trait}", F.col(f"aim_{trait}") / F.col(f"all_{trait}") * F.col("total")).drop(f"all_{trait}")
    cells = cells.checkpoint()
    for _ in range(10):
        for _ in range(4):
            cells = cells.withColumn("last", F.col("weighed"))
            for trait in TRAITS:
                now = F.sum("weighed").over(Window.partitionBy(trait))
                cells = cells.withColumn("weighed", F.when(now > 0, F.col("weighed") * F.col(f"aim_{trait}") / now).otherwise(0.0))
        cells = cells.checkpoint()
        change = cells.agg(F.max(F.abs(F.col("weighed") / F.col("last") - 1))).first()[0]
        if change is None or change <= closeness:
            break
    return cells.select(*TRAITS, (F.col("weighed") / F.col("tokens")).alias("weight"))


def _drawn(docs: DataFrame, shares: dict[str, dict[str, float]] | None, flatten: float, seed: int) -> DataFrame:
    """`docs` with a struct `_draw` of all that `mixture` returns besides doc_id."""
    rows = docs.withColumn("_draw", F.struct(
        F.coalesce("source", F.lit("")).alias("source"), F.coalesce("lang", F.lit("")).alias("lang"),
        topic(F.coalesce("text", F.lit(""))).alias("topic"),
        F.coalesce(F.regexp_count("text", F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long").alias("n_tokens")))
    cells = rows.select("_draw.*").groupBy(*TRAITS).agg(F.sum("n_tokens").alias("tokens"))
    weighed = raked(cells, shares, flatten).select(F.struct(*TRAITS).alias("_cell"), F.col("weight").alias("_weight"))
    part = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / float(1 << 53)
    weight = F.when(F.col("_draw.n_tokens") > 0, F.col("_weight")).otherwise(1.0)
    copies = (F.floor(weight) + (part < weight - F.floor(weight)).cast("int")).cast("int")
    return rows.join(weighed, F.struct(*[F.col(f"_draw.{t}").alias(t) for t in TRAITS]) == F.col("_cell"), "left").withColumn(
        "_draw", F.struct("_draw.*", weight.alias("weight"), F.least(weight, F.lit(1.0)).alias("probability"),
                          (copies > 0).alias("sampled"), copies.alias("copies"))).drop("_cell", "_weight")


def mixture(docs: DataFrame, shares: dict[str, dict[str, float]] | None = None, flatten: float = 0.7, seed: int = 17) -> DataFrame:
    """Weight and draw of every row of `docs`.

    Returns doc_id, source, lang, topic, n_tokens, weight (what each token of the
    cell should count), probability (of being drawn at all: the weight, 1 at
    most), sampled and copies (how often the row is drawn: the weight, rounded up
    or down at random so that its mean is the weight). A draw depends on doc_id
    and `seed` alone. Null traits are values of their own, written as ''.
    Documents without a word have weight 1 and are kept.
    """
    return _drawn(docs, shares, flatten, seed).select("doc_id", "_draw.*")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Calibrated weight and draw of every document."""
    return mixture(spark.read.parquet(table_path(root, "documents")))


def sample_mixture(docs: DataFrame, shares: dict[str, dict[str, float]] | None = None, flatten: float = 0.7, seed: int = 17) -> DataFrame:
    """The rows of `docs` as often as the mixture draws them, all columns kept."""
    drawn = _drawn(docs, shares, flatten, seed)
    return drawn.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_draw.copies")))).select(*docs.columns)
