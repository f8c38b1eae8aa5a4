"""Removing byte strings that occur more than once, by refining suffix buckets.

Suffixes are sorted as bucket-pointer refinement does it.  They start in
buckets by their first bytes, and each bucket has an identifier.  A bucket is
then refined by the identifiers that its suffixes have some bytes later, and
the refined identifiers serve the next refinement, so the known prefix doubles.
A suffix alone in its bucket is unique and leaves.

Only sampled suffixes are sorted: of every ``gap`` neighbouring places the one
with the smallest hash of its next bytes.  Equal strings have equal samples, so
a repeated string of ``length`` bytes always has repeated samples in it.  Where
the bucket of a sample says that all bytes up to the next sample and ``length``
bytes beyond occur elsewhere, every string that starts between the two is
settled.  What is left are the strings around the ends of repeated passages;
those are compared one by one, with one suffix standing for each settled bucket.

A passage that very many texts share makes very large buckets.  Each bucket is
counted when it is made, and the rows of a large one are joined in several tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumahash.llm import textbytes as tb
from lumahash.llm.keyfilter import key_filter, may_hold
from lumahash.operators.skew import counted_join
from lumahash.runtime import materialize, prepare, scratch_path, temporary_tables

LENGTH = 400            # bytes in a repeated string
BLOCK_BYTES = 1 << 20   # text handled at once; equal texts in it count once
_PLACE = np.uint64((1 << 31) - 1)


@dataclass(frozen=True)
class Depths:
    """How far samples lie apart and how many bytes each sorting step compares."""

    length: int

    @property
    def gap(self) -> int:       # samples are at most so far apart
        return max(1, self.length * 4 // 25)

    @property
    def first(self) -> int:     # bytes by which the first buckets are made
        return (self.length + 1 - self.gap) // 2

    @property
    def gram(self) -> int:      # bytes that decide which place is sampled
        # A sample that begins within a suffix's first bytes must be decided by bytes of the same repeated string.
        return min(16, self.first, self.length + 2 - 2 * self.gap - self.first)


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def samples(data: np.ndarray, offsets: np.ndarray, depths: Depths) -> tuple[np.ndarray, ...]:
    """``at, row, low, high, key`` of the sampled suffixes of a block of texts.

    Places count from the start of the block.  The strings of ``length`` bytes
    that start from ``low`` to ``high`` have this sample as their first; there
    may be none.  ``key`` is the hash of the suffix's first bytes.
    """
    reach = depths.gap + depths.gram - 1
    start, row = tb.starts_within(offsets, reach)
    long = np.diff(offsets)[row] >= depths.length
    start, row = start[long], row[long]
    if not len(start):
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),)
    grams = tb.gram_hashes(tb.BYTE_CODES[data], depths.gram)
    least = _window_minimum((grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), depths.gap)[start]
    at = (least & _PLACE).astype(np.int64)
    new = np.concatenate([[True], (at[1:] != at[:-1]) | (row[1:] != row[:-1])])
    low = start[new]
    high = np.append(start[np.flatnonzero(new)[1:] - 1], start[-1])
    at, row = at[new], row[new]
    end = offsets[row + 1]
    inside = at + depths.first <= end
    at, row, low, high, end = (x[inside] for x in (at, row, low, high, end))
    return at, row, low, np.minimum(high, end - depths.length), tb.run_hashes(data, at, at + depths.first)


def _different(keys: np.ndarray) -> np.ndarray:
    """Rows of a block whose text has not come before in it."""
    first = np.zeros(len(keys), dtype=bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return first


def _place(text: str, at: str) -> Column:
    """One number for a place in a text, equal for equal texts."""
    return F.xxhash64(text, at)


def _written(spark: SparkSession, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """What ``build`` returns, written once; the tables made on the way are deleted."""
    path = scratch_path(spark, name)
    with temporary_tables(spark):
        build().write.parquet(path)
    return spark.read.parquet(path)


def _shared(members: DataFrame, keys: list[str], bucket: str) -> DataFrame:
    """The suffixes whose ``keys`` other suffixes have too, with their common
    ``bucket`` in place of those keys: the smallest place in it."""
    place = _place("text_key", "at")
    buckets = (members.groupBy(*keys).agg(F.min(place).alias(bucket), F.max(place).alias("last"), F.count(F.lit(1)).alias("n"))
               .where(F.col(bucket) < F.col("last")).drop("last"))
    return materialize(counted_join(members, buckets, keys, ["text_key", "at"]).drop(*keys), "buckets")


def _first_buckets(rows: DataFrame, depths: Depths) -> DataFrame:
    """``text_key, at, low, high, bucket`` of the suffixes that share their first bytes."""
    def found(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        keys = batch.column(0).to_numpy()
        for first, data, offsets in tb.blocks(batch.column(1), BLOCK_BYTES):
            own = keys[first:first + len(offsets) - 1]
            at, row, low, high, key = samples(data, offsets, depths)
            new = _different(own)[row]
            at, row, low, high, key = (x[new] for x in (at, row, low, high, key))
            yield own[row], at - offsets[row], low - offsets[row], high - offsets[row], key.view(np.int64)

    def all_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_key, at, _, _, key in found(batch):
                place = tb.mix(text_key.view(np.uint64) + tb.mix(at.astype(np.uint64))).view(np.int64)
                yield pa.record_batch([pa.array(key), pa.array(place)], names=["key", "place"])

    keys = rows.mapInArrow(all_keys, "key bigint, place bigint").groupBy("key").agg(
        F.min("place").alias("bucket"), F.max("place").alias("last"), F.count(F.lit(1)).alias("n"))
    keys = materialize(keys.where("bucket < last").select("key", "bucket", "n"), "first_buckets")
    held = key_filter(keys, "key")

    def repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_key, at, low, high, key in found(batch):
                keep = may_hold(held.value, key)
                yield pa.record_batch([pa.array(text_key[keep]), *[pa.array(x[keep].astype(np.int32)) for x in (at, low, high)],
                                       pa.array(key[keep])], names=["text_key", "at", "low", "high", "key"])

    members = rows.mapInArrow(repeated, "text_key bigint, at int, low int, high int, key bigint")
    return materialize(counted_join(members, keys, ["key"], ["text_key", "at"]).drop("key").dropDuplicates(["text_key", "at"]), "buckets")


def _refined(suffixes: DataFrame, depths: Depths) -> DataFrame:
    """Suffixes that share about three quarters of ``length``, and of them those
    that share all that their ``settled`` strings need.

    Returns ``text_key, at, low, high, bucket``, and for settled suffixes
    ``until`` (every string that starts after ``at`` and up to there occurs
    elsewhere) and ``stands`` (whether this one stands for its bucket).
    """
    order = Window.partitionBy("text_key").orderBy("at")     # the sampled places of one text
    later = F.last(F.struct("at", "bucket")).over(order.rangeBetween(1, depths.first))
    doubled = (suffixes.withColumn("later", later).where("later is not null")
               .select("text_key", "at", "low", "high", F.col("bucket").alias("own"),
                       (F.col("later.at") - F.col("at")).alias("apart"), F.col("later.bucket").alias("next")))
    doubled = _shared(doubled.withColumn("known", F.col("apart") + depths.first), ["own", "apart", "next"], "bucket")

    least = 2 * depths.first - depths.gap + 1       # bytes known of a suffix, unless samples between are unique
    later = F.first(F.struct("at", "bucket", "known")).over(
        order.rangeBetween(depths.length + depths.gap - least, least))
    until = F.lead("at").over(order)
    again = (doubled.withColumn("later", later).withColumn("until", until)
             .where((F.col("later.at") <= F.col("at") + F.col("known"))
                    & (F.col("later.at") + F.col("later.known") >= F.col("until") + depths.length))
             .select("text_key", "at", "until", F.col("bucket").alias("own"),
                     (F.col("later.at") - F.col("at")).alias("apart"), F.col("later.bucket").alias("next")))
    settled = _shared(again, ["own", "apart", "next"], "whole").select(
        "text_key", "at", "until", (F.col("whole") == _place("text_key", "at")).alias("stands"))
    return doubled.drop("known").join(settled, ["text_key", "at"], "left")


PIECES = "text_key bigint, bucket bigint, first int, n int, state tinyint"
_OPEN, _STANDS, _SETTLED = 0, 1, 2


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of string starts, one row per text coming in: open ones, settled
    ones, and settled ones that stand for their bucket."""
    for batch in batches:
        out = [[] for _ in range(5)]
        for key, rows in zip(batch.column(0).to_pylist(), batch.column(1)):
            at, low, high, bucket, until, stands = (
                c.fill_null(-1).to_numpy(zero_copy_only=False) for c in rows.values.flatten())
            order = np.argsort(at)
            at, low, high, bucket, until, stands = (x[order].astype(np.int64) for x in (at, low, high, bucket, until, stands))
            size = int(max(high.max(), until.max())) + 2
            state = np.full(size, _OPEN, dtype=np.int8)
            for s, e, mark in zip(at.tolist(), until.tolist(), stands.tolist()):
                if e >= 0:
                    state[s + 1:e + 1] = _STANDS if mark else _SETTLED
            own = np.full(size, -1, dtype=np.int64)
            span = np.maximum(high - low + 1, 0)
            own[tb.ranges(low, span)] = np.repeat(np.arange(len(at)), span)
            new = np.concatenate([[True], (own[1:] != own[:-1]) | (state[1:] != state[:-1])])
            first = np.flatnonzero(new)
            n = np.diff(first, append=size)
            keep = (own[first] >= 0) | (state[first] != _OPEN)
            first, n = first[keep], n[keep]
            for column, values in zip(out, (np.full(len(first), key), np.where(own[first] >= 0, bucket[own[first]], 0),
                                            first, n, state[first])):
                column.append(values)
        if out[0]:
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int8())
            yield pa.record_batch([pa.array(np.concatenate(c)).cast(kind) for c, kind in zip(out, kinds)],
                                  names=["text_key", "bucket", "first", "n", "state"])


def _compared(rows: DataFrame, pieces: DataFrame, length: int) -> DataFrame:
    """``text_key, first, n``: the open strings that occur elsewhere, each string compared in full."""
    unsettled = pieces.where(F.col("state") != _SETTLED)
    open_buckets = (unsettled.groupBy("bucket").agg(F.min("state").alias("least"), F.count(F.lit(1)).alias("n"))
                    .where(F.col("least") == _OPEN).drop("least"))
    asked = materialize(counted_join(unsettled, open_buckets, ["bucket"], ["text_key", "first"])
                        .groupBy("text_key").agg(F.collect_list(F.struct("bucket", "first", "n", "state")).alias("pieces")),
                        "open_strings")
    held = key_filter(asked, "text_key")

    def asked_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            keep = may_hold(held.value, keys) & _different(keys)
            yield batch.filter(pa.array(keep))

    def strings(chosen: Broadcast | None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Every string asked for or, given a filter, the open ones in it."""
        def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, lists = batch.column(0).to_numpy(), batch.column(2)
                for at, data, offsets in tb.blocks(batch.column(1), BLOCK_BYTES):
                    part = lists.slice(at, len(offsets) - 1)
                    bucket, first, n, state = (c.to_numpy() for c in part.flatten().flatten())
                    row = np.repeat(np.arange(len(part)), np.diff(part.offsets.to_numpy()))
                    if chosen is not None:
                        row, bucket, first, n = (x[state == _OPEN] for x in (row, bucket, first, n))
                    start = tb.ranges(first.astype(np.int64), n.astype(np.int64))
                    row, bucket = np.repeat(row, n), np.repeat(bucket, n)
                    begin = start + offsets[row]
                    string = tb.run_hashes(data, begin, begin + length).view(np.int64)
                    if chosen is not None:
                        keep = may_hold(chosen.value, string)
                        row, bucket, start, string = (x[keep] for x in (row, bucket, start, string))
                    yield pa.record_batch([pa.array(bucket), pa.array(string), pa.array(keys[at + row]), pa.array(start.astype(np.int32))],
                                          names=["bucket", "string", "text_key", "at"])
        return hashed

    schema = "bucket bigint, string bigint, text_key bigint, at int"
    texts = rows.mapInArrow(asked_texts, "text_key bigint, text string").dropDuplicates(["text_key"])
    texts = materialize(texts.join(asked, "text_key").select("text_key", "text", "pieces"), "open_texts")
    place = _place("text_key", "at")
    twice = (texts.mapInArrow(strings(None), schema).select("bucket", "string", place.alias("place"))
             .groupBy("bucket", "string").agg(F.min("place").alias("a"), F.max("place").alias("b"), F.count(F.lit(1)).alias("n")))
    twice = materialize(twice.where("a < b").select("bucket", "string", "n"), "strings")
    found = counted_join(texts.mapInArrow(strings(key_filter(twice, "string")), schema), twice, ["bucket", "string"], ["text_key", "at"])
    return found.select("text_key", F.col("at").alias("first"), F.lit(1).alias("n"))


def repeated_strings(docs: DataFrame, length: int = LENGTH, text_col: str = "text") -> DataFrame:
    """``text_key, first, n``: for each different text (its hash), runs of n
    places from byte ``first`` at which a string of ``length`` bytes starts that
    also starts at another place.  A run may be listed in parts.  Equal texts
    count as one here."""
    prepare(docs.sparkSession)
    depths = Depths(length)
    rows = docs.select(_text_key(text_col).alias("text_key"), F.col(text_col).alias("text"))
    columns = F.struct("at", "low", "high", "bucket", "until", F.col("stands").cast("int").alias("stands"))
    pieces = _written(docs.sparkSession, "pieces", lambda: _refined(_first_buckets(rows, depths), depths).groupBy("text_key")
                      .agg(F.collect_list(columns).alias("suffixes")).mapInArrow(_pieces, PIECES))
    settled = pieces.where(F.col("state") != _OPEN).select("text_key", "first", "n")
    return settled.unionByName(_compared(rows, pieces, length))


def _text_key(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, text_col: str = "text") -> DataFrame:
    """Find every byte that lies in a string of ``length`` bytes which also
    starts anywhere else in the table, the same row included.

    Returns all rows and columns of ``docs`` with the new columns ``kept`` (the
    UTF-8 bytes that remain, as binary, since a cut may go through a character),
    ``n_bytes`` and ``removed`` (the maximal removed runs, each with ``start``
    and ``length``).  Strings never cross rows and are judged on the input, so
    every copy goes; a null or empty text has no bytes; existing columns with
    the new names are replaced.
    """
    prepare(docs.sparkSession)
    docs = docs.drop("kept", "n_bytes", "removed")
    copies = (docs.where(F.octet_length(text_col) >= length).groupBy(_text_key(text_col).alias("text_key"))
              .agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    known = _written(docs.sparkSession, "repeated_strings", lambda: repeated_strings(docs, length, text_col).groupBy("text_key").agg(
        F.collect_list(F.struct("first", "n")).alias("runs")).join(copies, "text_key", "full").select("text_key", "runs", "copies"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    joined = (docs.select(row.alias("row"), _text_key(text_col).alias("text_key")).join(known, "text_key", "left")
              .select("row", F.col("runs.first").alias("first"), F.col("runs.n").alias("n"), F.col("copies").isNotNull().alias("copied")))
    place = docs.columns.index(text_col)
    schema = T.StructType([*docs.schema.fields, T.StructField("kept", T.BinaryType()), T.StructField("n_bytes", T.LongType()),
                           T.StructField("removed", T.ArrayType(T.StructType([T.StructField("start", T.LongType()),
                                                                              T.StructField("length", T.LongType())])))])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = batch.column(0).flatten()
            for at, data, offsets in tb.blocks(fields[place], BLOCK_BYTES):
                rows = len(offsets) - 1
                firsts, counts, copied = (batch.column(i).slice(at, rows) for i in (1, 2, 3))
                edge = np.zeros(len(data) + 1, dtype=np.int32)
                begin = firsts.flatten().to_numpy() + np.repeat(offsets[:-1], firsts.value_lengths().fill_null(0).to_numpy())
                np.add.at(edge, begin, 1)
                np.add.at(edge, begin + counts.flatten().to_numpy() - 1 + length, -1)
                whole = np.flatnonzero(copied.to_numpy(zero_copy_only=False))
                np.add.at(edge, offsets[whole], 1)
                np.add.at(edge, offsets[whole + 1], -1)
                gone = np.cumsum(edge)[:-1] > 0
                start, stop, bounds = tb.runs(gone, offsets)
                left = np.concatenate([[0], np.cumsum(~gone)])[offsets]
                kept = pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(data[~gone])])
                spans = pa.StructArray.from_arrays([pa.array(start - np.repeat(offsets[:-1], np.diff(bounds))), pa.array(stop - start)],
                                                   names=["start", "length"])
                yield pa.record_batch([*[f.slice(at, rows) for f in fields], kept, pa.array(np.diff(offsets)),
                                       pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), spans)], names=schema.names)

    return joined.mapInArrow(cut, schema)
