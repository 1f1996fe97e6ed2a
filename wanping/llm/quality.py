"""Document quality: fixed rules on text statistics, then robust multivariate outliers.

Each language and source has its own centre and covariance of the transformed
statistics, estimated by the minimum covariance determinant: the half of the
rows that lie closest together decide, so junk can't widen the estimate that
should expose it. All steps are DataFrame expressions and grouped sums.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wanping.catalog import table_path
from wanping.session import checkpoint_root, fresh_path

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
STATISTICS = ("length", "word_length", "symbols", "repeats", "lines")
PAIRS = [(i, j) for j, i in combinations_with_replacement(range(len(STATISTICS)), 2)]  # i >= j
#: Median of the squared distance of normal vectors with five parts.
NORMAL_MEDIAN = 4.3515
#: Added to each variance: a statistic that is 0 nearly everywhere says little when it is small.
LEAST_VARIANCE = 0.05
BROADCAST_CELLS = 10_000  # languages and sources, at most, that travel to every task


def _replaced(text: Column, characters: str, by: str) -> Column:
    """One pass for each character, which costs far less than a lookup for each letter of the text."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(by))
    return text


def _without(text: Column, characters: str) -> Column:
    return F.length(_replaced(text, characters, ""))


def window_hashes(words: Column) -> Column:
    """A hash for each five neighbouring words; null if there are fewer."""
    return F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])))


def covered(ordered: Column) -> Column:
    """The words covered by windows that occur twice, given their hashes with their places in order.

    `ordered` must be a column: as an expression it would be evaluated for each element.
    """
    def equal(k: Column, w: Column) -> Column:
        return F.coalesce(F.get(ordered, k)["h"] == w["h"], F.lit(False))

    starts = F.sort_array(F.transform(F.filter(ordered, lambda w, k: equal(k - 1, w) | equal(k + 1, w)), lambda w: w["i"]))
    return F.aggregate(
        starts, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda s, at: F.struct(at.alias("last"), (s["n"] + F.least(F.lit(WINDOW), at - s["last"])).alias("n")),
        lambda s: s["n"])


def text_statistics(docs: DataFrame) -> DataFrame:
    """`docs` without its text, with counts of words, their characters, symbols, repeated lines and repeated words.

    A null text counts as an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(_replaced(text, SPACES[1:], " "), " "), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    counted = docs.select("doc_id", "lang", "source", text.alias("_text"), words.alias("_words"), lines.alias("_lines"))
    counted = counted.withColumn("_windows", window_hashes(F.col("_words")))
    counted = counted.withColumn("_ordered", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    return counted.select(
        "doc_id", "lang", "source",
        F.size("_words").cast("long").alias("n_words"),
        _without(F.col("_text"), SPACES).cast("long").alias("word_chars"),
        (F.length("_text") - _without(F.col("_text"), SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered(F.col("_ordered")), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _transformed(rows: DataFrame) -> DataFrame:
    """The statistics on scales where ordinary documents are spread evenly."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return rows.withColumns({
        "length": F.log(n),
        "word_length": 3 * F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n),
        "symbols": F.log1p(100 * F.col("n_symbols") / n),
        "repeats": F.log1p(100 * F.col("n_repeat_words") / n),
        "lines": F.log1p(F.col("n_dup_lines")),
    })


def _grouped(rows: DataFrame, least: int) -> DataFrame:
    """`group`: language and source; the language, then all, for what is in groups of fewer than `least` rows."""
    lang, source = F.coalesce("lang", F.lit("")), F.coalesce("source", F.lit(""))
    cells = rows.groupBy(lang.alias("l"), source.alias("s")).count()
    few = F.col("count") < least
    rest = cells.filter(few).groupBy("l").agg(F.sum("count").alias("of_lang"))
    cells = cells.join(rest, "l", "left").select(
        "l", "s", F.when(~few, F.to_json(F.array("l", "s"))).when(F.col("of_lang") >= least, F.to_json(F.array("l"))).otherwise("").alias("group")).checkpoint()
    if cells.count() <= BROADCAST_CELLS:
        cells = F.broadcast(cells)
    return rows.join(cells, (lang == cells["l"]) & (source == cells["s"])).drop("l", "s")


def _moments(rows: DataFrame) -> DataFrame:
    """Mean and covariance of each start and group."""
    sums = [F.avg(x).alias(f"m{i}") for i, x in enumerate(STATISTICS)]
    sums += [F.covar_pop(STATISTICS[i], STATISTICS[j]).alias(f"c{i}{j}") for i, j in PAIRS]
    return rows.groupBy("start", "group").agg(*sums)


def _factored(moments: DataFrame) -> DataFrame:
    """The covariance as a lower triangle times its transpose, l00 to l44, and the log of its determinant."""
    for j in range(len(STATISTICS)):
        left = sum((F.col(f"l{j}{k}") ** 2 for k in range(j)), F.lit(0.0))
        moments = moments.withColumn(f"l{j}{j}", F.sqrt(F.greatest(F.col(f"c{j}{j}") + LEAST_VARIANCE - left, F.lit(1e-6))))
        for i in range(j + 1, len(STATISTICS)):
            left = sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            moments = moments.withColumn(f"l{i}{j}", (F.col(f"c{i}{j}") - left) / F.col(f"l{j}{j}"))
    size = range(len(STATISTICS))
    return moments.select("start", "group", *[f"m{i}" for i in size], *[f"l{i}{j}" for i, j in PAIRS],
                          sum((2 * F.log(f"l{i}{i}") for i in size), F.lit(0.0)).alias("log_det"))


def _distances(rows: DataFrame, factored: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """`rows` with `distance`, the squared Mahalanobis distance, by forward substitution in the triangle."""
    joined = rows.join(factored, on, how)
    for i, x in enumerate(STATISTICS):
        left = sum((F.col(f"l{i}{k}") * F.col(f"z{k}") for k in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"z{i}", (F.col(x) - F.col(f"m{i}") - left) / F.col(f"l{i}{i}"))
    return joined.withColumn("distance", sum((F.col(f"z{i}") ** 2 for i in range(len(STATISTICS))), F.lit(0.0)))


def robust_estimates(rows: DataFrame, steps: int = 4) -> DataFrame:
    """Centre, factored covariance and scale of each group, by the minimum covariance determinant.

    Two starts, from the rows within the middle ranges of all statistics and
    from all rows, are each drawn in by steps that estimate anew from the half
    of the rows nearest to the last estimate. The start with the smaller
    determinant wins. `scale` makes the median distance that of normal data.
    """
    ranges = rows.groupBy("group").agg(*[F.percentile_approx(x, F.array(F.lit(0.1), F.lit(0.9)), 1000).alias(f"q_{x}") for x in STATISTICS])
    middle = rows.join(ranges, "group").filter(" and ".join(f"{x} between q_{x}[0] and q_{x}[1]" for x in STATISTICS))
    narrow = ["group", *STATISTICS]
    begin = middle.select(F.lit(0).alias("start"), *narrow).unionByName(rows.select(F.lit(1).alias("start"), *narrow))
    now = _factored(_moments(begin)).checkpoint()
    both = rows.select(F.explode(F.array(F.lit(0), F.lit(1))).alias("start"), *narrow)
    for _ in range(steps):
        away = _distances(both, now, ["start", "group"]).select("start", *narrow, "distance")
        half = away.groupBy("start", "group").agg(F.percentile_approx("distance", 0.5, 1000).alias("half"))
        now = _factored(_moments(away.join(half, ["start", "group"]).filter("distance <= half"))).checkpoint()
    best = now.groupBy("group").agg(F.min(F.struct("log_det", "start")).alias("best")).select("group", "best.start")
    now = now.join(best, ["group", "start"])
    scale = _distances(rows, now, ["group"]).groupBy("group").agg(
        F.greatest(F.percentile_approx("distance", 0.5, 1000) / NORMAL_MEDIAN, F.lit(1.0)).alias("scale"))
    return now.drop("start").join(scale, "group").checkpoint()


def quality_verdicts(docs: DataFrame, farthest: float = 150.0, least: int = 100) -> DataFrame:
    """A verdict on every row of `docs`.

    A document fails the base rules with fewer than 10 words, or with over 20 %
    of its words in repeated five-word windows. The others are kept if their
    scaled squared distance from their group's centre is at most `farthest`. Its
    default was chosen on labelled documents: it lies well beyond the good ones
    and before nearly all bad ones.
    Null languages and sources are groups of their own. Without any
    estimate, a document that passes the base rules is kept.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    path = fresh_path(spark, "text-statistics")
    text_statistics(docs).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).write.parquet(path)
    rows = _transformed(spark.read.parquet(path))
    sound = _grouped(rows, least)
    estimates = robust_estimates(sound.filter("not base_failed"))
    judged = _distances(sound, estimates, ["group"], "left")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("distance") / F.col("scale") <= farthest, F.lit(True))).alias("kept"),
        (F.col("distance") / F.col("scale")).alias("distance"))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    return quality_verdicts(spark.read.parquet(table_path(root, "documents")))
