"""Removal of passages that occur more than once, exact to the byte.

A string of `length` bytes belongs to the smallest hash among its 64-byte
pieces, so equal strings belong together wherever they are, and neighbouring
strings mostly share an owner: they form one segment of a text. Segments are
sorted by owner and content over the cluster.

- An owner that occurs once, and once in its segment, has no repeat.
- A segment whose content occurs again is repeated as a whole, whatever the
  number of copies, and no text is moved for it.
- Other segments of a shared owner, mostly at the edges of a repeated passage,
  are compared by a suffix array of their contents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wanping.catalog import table_path
from wanping.llm.suffixes import common_prefixes, suffix_array
from wanping.llm.text_arrays import BYTE_VALUES, blocks, mix, powers, text_bytes
from wanping.session import fresh_path, ship_package

LENGTH = 200
PIECE = 64  # a power of two
LONGEST = 1024  # strings in a segment; periodic texts would make endless ones


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` neighbouring values."""
    n, size = len(values) - width + 1, 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size:width - size + n])


def segments(data: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Segments of a block of texts.

    Returns for each its text, first string, number of strings, owner, content
    hash, and whether the owner may occur twice in it, as in periodic texts.
    """
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, bool),)
    pieces, size = BYTE_VALUES[data], 1
    while size < PIECE:
        pieces = pieces[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) ^ (pieces[size:] >> np.uint64(29)) + pieces[size:]
        size *= 2
    pieces, width = mix(pieces), length - PIECE + 1
    owners = _least(pieces, width)
    # A piece owns a string if it is the largest of the owners around it; one that occurs twice is its own neighbour.
    around = np.full(len(pieces) + width - 1, ~np.uint64(0))
    around[width - 1:width - 1 + n] = ~owners
    owning = np.flatnonzero(~_least(around, width) == pieces)
    twice = owning[1:][pieces[owning[1:]] == pieces[owning[:-1]]]
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:n]
    new = np.ones(n, bool)
    new[1:] = (owners[1:] != owners[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, n))
    if count.max() > LONGEST:
        cut = -(-count // LONGEST)
        part = np.arange(cut.sum()) - np.repeat(np.cumsum(cut) - cut, cut)
        first = np.repeat(first, cut) + part * LONGEST
        count = np.diff(np.append(first, n))
    # The last strings of a text would run into the next text.
    room = starts[text[first] + 1] - length - first + 1
    first, count = first[room > 0], np.minimum(count, room)[room > 0]
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    content = mix((sums[first + count + length - 1] - sums[first]) * down[first] + count.astype(np.uint64))
    again = np.searchsorted(twice, first + count + width - 1) > np.searchsorted(twice, first)
    return text[first], first - starts[text[first]], count, owners[first], content, again


def _rows(docs: DataFrame) -> DataFrame:
    """Each row's text with what tells the row apart: doc_id and a hash, so equal ids with different texts stay apart."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("id"),
        F.xxhash64("text").alias("sum"), "text")


def _cut(rows: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch.column(2))
            for a, b in blocks(starts, 1 << 18):
                text, first, count, owner, content, again = segments(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a], length)
                at = pa.array(text + a)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owner.view(np.int64)), pa.array(content.view(np.int64)), batch.column(0).take(at),
                     batch.column(1).take(at), pa.array(first), pa.array(count), pa.array(again)],
                    ["owner", "content", "id", "sum", "first", "count", "again"])

    return rows.mapInArrow(run, "owner long, content long, id long, sum long, first long, count long, again boolean")


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort segments, in order of owner and content, into repeated ones and ones to compare.

    Looks at a row's neighbours only, so memory doesn't grow with a group. What
    lies beyond the ends of a partition is unknown: its first and last rows are
    compared in any case.
    """
    def judged(table: pa.Table, begins: bool, ends: bool) -> pa.RecordBatch:
        """Verdicts on all rows but the neighbours on either side."""
        owner, content = table["owner"].to_numpy(), table["content"].to_numpy()
        kin = owner[1:] == owner[:-1]
        twin = kin & (content[1:] == content[:-1])
        kin_before, kin_after = np.append(begins, kin), np.append(kin, ends)
        twin_before, twin_after = np.append(False, twin), np.append(twin, False)
        repeated = twin_before | twin_after
        # One or two rows stand for a repeated content, where others of its owner are next to it.
        compare = (kin_before & ~twin_before) | (kin_after & ~twin_after) | (table["again"].to_numpy() & ~repeated)
        own = np.zeros(len(owner), bool)
        own[0 if begins else 1:len(owner) if ends else -1] = True
        keep = np.flatnonzero(own & (repeated | compare))
        out = table.take(pa.array(keep)).append_column("repeated", pa.array(repeated[keep])).append_column("compare", pa.array(compare[keep]))
        return out.combine_chunks()

    names = ["owner", "id", "sum", "first", "count", "repeated", "compare"]
    held, begins = None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        if len(table) > 2:
            yield from judged(table, begins, False).select(names).to_batches()
            table, begins = table.slice(len(table) - 2), False
        held = table
    if held is not None:
        yield from judged(held, begins, True).select(names).to_batches()


def _contents(rows: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the segments to compare, cut from their texts."""
    by_row = wanted.groupBy("id", "sum").agg(F.collect_list(F.struct("owner", "first", "count")).alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_buffer() for t in batch.column(2)]
            lists = batch.column(3)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            at = np.repeat(np.arange(len(texts)), sizes)
            owner, first, count = lists.flatten().flatten()
            bytes_of = [
                memoryview(texts[i])[f:f + c + length - 1].tobytes()
                for i, f, c in zip(at, first.to_numpy(), count.to_numpy())
            ]
            yield pa.RecordBatch.from_arrays(
                [owner, batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at)), first, pa.array(bytes_of, pa.binary())],
                ["owner", "id", "sum", "first", "bytes"])

    return rows.join(by_row, ["id", "sum"]).select("id", "sum", "text", "parts").mapInArrow(
        run, "owner long, id long, sum long, first long, bytes binary")


def repeated_strings(contents: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings of `length` bytes that start at two places or more: the content each is in, its first string, how many."""
    sizes = np.array([len(c) for c in contents])
    text = np.frombuffer(b"\0".join([*contents, b""]), np.uint8).astype(np.int64) + 1
    ends = np.cumsum(sizes + 1) - 1
    text[ends] = 0
    order = suffix_array(text, length)
    left = np.repeat(ends, sizes + 1) - np.arange(len(text))
    order = order[left[order] >= length]  # others hold no whole string
    same = common_prefixes(text, order, length) >= length
    twice = np.zeros(len(text) + 1, bool)
    twice[order[same]] = True
    twice[order[np.flatnonzero(same) - 1]] = True
    change = np.flatnonzero(np.diff(np.append(False, twice).astype(np.int8)))
    first, stop = change[::2], change[1::2]
    which = np.searchsorted(ends, first)
    return which, first - (ends[which] - sizes[which]), stop - first


def _compare(length: int, together: int = 1 << 20):
    """Repeated runs among contents that arrive in order of owner; whole owners are sorted together, about a MB at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(table: pa.Table) -> pa.RecordBatch:
            which, first, count = repeated_strings([b.as_py() for b in table["bytes"]], length)
            own = table.take(pa.array(which))
            return pa.RecordBatch.from_arrays(
                [own["id"].combine_chunks(), own["sum"].combine_chunks(), pa.array(own["first"].to_numpy() + first), pa.array(count)],
                ["id", "sum", "first", "count"])

        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            owners = held["owner"].to_numpy()
            cuts = np.append(0, np.flatnonzero(np.diff(owners)) + 1)  # the last owner may go on
            sizes = np.append(0, np.cumsum([len(b.as_buffer()) for b in held["bytes"]]))
            begin = 0
            for cut in cuts[1:]:
                if sizes[cut] - sizes[begin] >= together:
                    yield found(held.slice(begin, cut - begin))
                    begin = cut
            held = held.slice(begin)
        if held is not None and len(held):
            yield found(held)

    return run


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """id, sum and spans (first string, number of strings) of the rows of `docs` with repeated strings."""
    spark = docs.sparkSession
    ship_package(spark)
    rows = _rows(docs)
    path = fresh_path(spark, "segments")
    _cut(rows, length).write.parquet(path)
    order = ["owner", "content", "id", "sum", "first"]
    judged = spark.read.parquet(path).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _judge, "owner long, id long, sum long, first long, count long, repeated boolean, compare boolean")
    path = fresh_path(spark, "judged-segments")
    judged.write.parquet(path)
    judged = spark.read.parquet(path)
    contents = _contents(rows, judged.filter("compare"), length)
    edges = contents.repartition("owner").sortWithinPartitions("owner").mapInArrow(
        _compare(length), "id long, sum long, first long, count long")
    spans = judged.filter("repeated").select("id", "sum", "first", "count").unionByName(edges)
    return spans.groupBy("id", "sum").agg(F.collect_set(F.struct("first", "count")).alias("spans"))


def _kept(texts: pa.Array, spans: pa.Array, length: int) -> Iterator[tuple[bytes, int, int]]:
    """For each text, the bytes outside all spans, how many are inside, and in how many runs."""
    for text, own in zip(texts, spans):
        data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and len(text.as_buffer()) else np.zeros(0, np.uint8)
        if not own.is_valid or not len(own.values):
            yield data.tobytes(), 0, 0
            continue
        first, count = (x.to_numpy() for x in own.values.flatten())
        cover = np.zeros(len(data) + 1, np.int64)
        np.add.at(cover, first, 1)
        np.add.at(cover, first + count + length - 1, -1)
        gone = np.cumsum(cover)[:-1] > 0
        runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        yield data[~gone].tobytes(), int(gone.sum()), runs


def _with_spans(docs: DataFrame, length: int) -> tuple[DataFrame, Column]:
    spans = repeated_spans(docs, length).withColumnsRenamed({"id": "_span_id", "sum": "_span_sum", "spans": "_spans"})
    rows = docs.withColumns({
        "_row_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)),
        "_row_sum": F.xxhash64("text")})
    joined = rows.join(spans, (rows["_row_id"] == spans["_span_id"]) & (rows["_row_sum"] == spans["_span_sum"]), "left")
    return joined, F.col("_spans")


def removal_report(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What removing repeated strings leaves of every row's text.

    Removes each byte covered by a string of `length` bytes that also starts
    anywhere else in `docs`, judged on the texts as given. Returns doc_id,
    n_bytes, n_removed, n_spans (removed runs) and kept_sha256. A null text is
    an empty one; a repeated row repeats all its strings.
    """
    joined, spans = _with_spans(docs, length)

    @F.arrow_udf("n_removed long, n_spans long, kept_sha256 string")
    def report(text: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [(removed, runs, hashlib.sha256(kept).hexdigest()) for kept, removed, runs in _kept(text, spans, length)]
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
            ["n_removed", "n_spans", "kept_sha256"])

    size = F.coalesce(F.octet_length("text").cast("long"), F.lit(0).cast("long")).alias("n_bytes")
    return joined.select("doc_id", size, report("text", spans).alias("found")).select("doc_id", "n_bytes", "found.*")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """`docs` with repeated strings cut from `text`, all rows and columns kept.

    A character that is cut in part goes as a whole. Null texts stay null.
    """
    joined, spans = _with_spans(docs, length)

    @F.arrow_udf("string")
    def clean(text: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [kept.decode(errors="ignore") for kept, _, _ in _kept(text, spans, length)]
        return pa.array([r if t.is_valid else None for r, t in zip(rows, text)], pa.string())

    cut = F.when(spans.isNull(), F.col("text")).otherwise(clean("text", spans))
    return joined.withColumn("text", cut).select(*docs.columns)


def report_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur twice."""
    return removal_report(spark.read.parquet(table_path(root, "documents")))
