"""Personal data: fixed patterns, and contexts learned from what these find.

Addresses, numbers and cards found by fixed patterns are seeds. Texts also hold
strings that only look alike: numbers without a valid check digit or country
code, addresses that lack a domain. Both kinds stand in contexts, the words
around them. Contexts and strings form a graph: a context is trusted as far as
its strings are known to be personal, and a string as far as its contexts are
trusted. After a few rounds, strings in highly trusted contexts count as found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wanping.catalog import table_path
from wanping.session import checkpoint_root, ship_package

KINDS = ("email", "ip", "card", "phone")
# Each pattern takes a whole run of characters at once, so a long run without a match is read only once.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Numbers of at least seven digits in any grouping, and handles with an at sign.
LOOSE = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){6,}+|@[^\s@]++")
NUMBER, ADDRESS = -1, -2  # kinds of strings that aren't known to be personal
LONGEST_HANDLE = 64
ONE_CONTEXT = 80  # characters beside a string in which its neighbouring words are looked for

SPAN = "struct<kind:int,start:int,stop:int>"
FOUND = f"base array<{SPAN}>, strings array<struct<kind:int,start:int,stop:int,string:long,contexts:array<long>>>"


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others: every second digit from the right counts twice, its digits summed."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of what the fixed patterns find, by kind and start."""
    out = []
    if "@" in text:
        out += [(0, *m.span()) for m in EMAIL.finditer(text) if m[1]]
    out += [(1, *m.span()) for m in IP.finditer(text)
            if m[1] and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            out.append((2, *m.span()))
    out += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return out


def _number(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "surrogatepass"), digest_size=8).digest(), signed=True)


def strings_in_context(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, list[int]]]:
    """Seeds (with their kind) and look-alikes (NUMBER or ADDRESS) with hashes of the string and of its contexts.

    A context is the two words before, or the word before and the word after; lines and case don't matter.
    """
    taken = sorted((start, stop) for _, start, stop in base)
    found = [(kind, start, stop) for kind, start, stop in base]
    at = 0
    for m in LOOSE.finditer(text):
        start, stop = m.span()
        if text[start] == "@":
            handle = re.search(r"[^\s@]*\Z", text[max(0, start - LONGEST_HANDLE):start])[0]
            start -= len(handle)
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at == len(taken) or taken[at][0] >= stop:
            found.append((ADDRESS if "@" in m[0] else NUMBER, start, stop))
    out = []
    for kind, start, stop in found:
        before = text[max(0, start - ONE_CONTEXT):start].lower().split()[-2:]
        after = text[stop:stop + ONE_CONTEXT].lower().split()[:1]
        contexts = [_number("before", *before)] if len(before) == 2 else []
        if before and after:
            contexts.append(_number("around", before[-1], after[0]))
        out.append((kind, start, stop, _number(text[start:stop].lower()), contexts))
    return out


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        base, strings = [], []
        for text in batch.column("text").to_pylist():
            spans = fixed_spans(text or "")
            base.append([dict(zip(("kind", "start", "stop"), s)) for s in spans])
            strings.append([dict(zip(("kind", "start", "stop", "string", "contexts"), s))
                            for s in strings_in_context(text or "", spans)])
        span = [("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())]
        wide = [*span, ("string", pa.int64()), ("contexts", pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(base, pa.list_(pa.struct(span))), pa.array(strings, pa.list_(pa.struct(wide)))],
            ["doc_id", "base", "strings"])


def trusted_contexts(strings: DataFrame, trust: float = 0.75, rounds: int = 3) -> DataFrame:
    """context, kind and score of contexts that mostly hold personal data of one kind.

    `strings` has kind (negative: not known), string and context. A context's score is the sum of its strings' scores over
    their number plus one, so it takes three seeds and nothing else to reach 0.75. Seeds score 1 for their kind;
    another string scores as its best context of that kind does. Each string counts once a context, however often a
    text is repeated.
    """
    links = strings.groupBy("context", "string").agg(F.max("kind").alias("kind")).checkpoint()
    sizes = links.groupBy("context").agg(F.count(F.lit(1)).alias("n"), F.max("kind").alias("any")).filter("any >= 0").drop("any")
    seeds = links.filter("kind >= 0").groupBy("string", "kind").agg(F.lit(1.0).alias("score"))
    scores, contexts = seeds, None
    for step in range(rounds):
        sums = links.select("context", "string").join(scores, "string").groupBy("context", "kind").agg(F.sum("score").alias("s"))
        contexts = sums.join(sizes, "context").select("context", "kind", (F.col("s") / (F.col("n") + 1)).alias("score")).filter(
            F.col("score") >= trust).checkpoint()
        learned = links.filter("kind < 0").select("context", "string").join(contexts, "context").groupBy("string", "kind").agg(
            F.max("score").alias("score"))
        scores = seeds.unionByName(learned)
    return contexts


def find_identifiers(docs: DataFrame, trust: float = 0.75, rounds: int = 3) -> DataFrame:
    """doc_id, `base` (spans of the fixed patterns) and `learned` (spans found by context) of every document.

    Spans have kind (a place in KINDS), start and stop in code points. Learned spans never overlap fixed ones; an address
    is learned only from contexts of addresses, a number from those of the other kinds. A null text holds nothing, and
    repeated rows and rows without doc_id are each returned.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    found = docs.select("doc_id", "text").mapInArrow(_scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {FOUND}")
    found = found.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    each = found.filter(F.size("strings") > 0).select("row", F.inline("strings")).withColumn("context", F.explode("contexts"))
    contexts = trusted_contexts(each.select("kind", "string", "context"), trust, rounds)
    alike = (F.col("looks") == ADDRESS) == (F.col("kind") == KINDS.index("email"))
    unknown = each.filter("kind < 0").select("row", "start", "stop", F.col("kind").alias("looks"), "context").join(
        contexts, "context").filter(alike)
    best = unknown.groupBy("row", "start", "stop").agg(F.max(F.struct("score", (-F.col("kind")).alias("k"))).alias("best"))
    span = F.struct((-F.col("best.k")).alias("kind"), "start", "stop")
    learned = best.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("learned"))
    return found.join(learned, "row", "left").select(
        "doc_id", "base", F.coalesce("learned", F.array().cast(f"array<{SPAN}>")).alias("learned"))


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def report_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Numbers and a digest of the fixed patterns' spans, and all spans, of every document."""
    found = find_identifiers(spark.read.parquet(table_path(root, "documents")))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.array_sort(F.concat("base", "learned"))).alias("spans"))
