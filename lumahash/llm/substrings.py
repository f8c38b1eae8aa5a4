"""Removing long passages that occur more than once in a corpus.

Seed and extend.  Each window of ``length`` words has an anchor: the k-gram with
the smallest hash in it (winnowing), so equal windows have equal anchors and
neighbouring windows mostly share one.

1. Documents meet on their anchors; an anchor found in one place only is dropped.
2. Of the words that a window has beside its anchor, half or more lie on one
   side.  Matching anchors are therefore extended by that half, to the left and
   to the right, and again only matches go on.
3. The matches left are extended to whole windows.  Windows that start in more
   than one place, joined where they overlap, are the maximal repeats.

No step gathers the places of an anchor: anchors and extended anchors are only
counted, and windows stream past in sorted order.  So neither a phrase that
stands in a third of all documents nor a passage copied as often fills a task.
A passage is counted inside each block of rows first, and a block sends it once,
however many of its documents hold it.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumahash.llm import textbytes as tb
from lumahash.llm.keyfilter import key_filter, may_hold
from lumahash.runtime import materialize, prepare

LENGTH = 35             # words in a repeated passage, at least
SEED = 8                # words in a seed
BLOCK_BYTES = 1 << 22   # text whose repeats are counted together before the shuffle
_PLACE = np.uint64((1 << 24) - 1)

MATCHES = "match bigint, window bigint, doc bigint, first int, n int, known tinyint"
REPEATS = "doc bigint, first int, n int"
RUNS = "doc bigint, firsts array<int>, counts array<int>"
_ONE, _MANY, _REPEAT = 1, 2, 3


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _runs_of(*columns: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row and length of runs in which ``step`` rises by one and the other columns stay equal."""
    if not len(step):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.ones(len(step), dtype=bool)
    new[1:] = step[1:] != step[:-1] + 1
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    first = np.flatnonzero(new)
    return first, np.diff(first, append=len(step))


class _Windows:
    """The windows of one block of texts: where they start, their anchors, and
    the anchors extended by half of the other words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int, seed: int):
        begin, stop, bounds = tb.words(data, offsets)
        self.length, self.tokens = length, tb.run_hashes(data, begin, stop)
        self.start, self.row = tb.starts_within(bounds, length)
        self.place = self.start - bounds[:-1][self.row]
        if not len(self.start):
            self.anchor = self.seeds = self.side = self.halves = np.zeros(0, np.int64)
            return
        seeds = tb.gram_hashes(self.tokens, seed)
        places = np.arange(len(seeds), dtype=np.uint64) & _PLACE
        least = _window_minimum((seeds & ~_PLACE) | places, length - seed + 1)[self.start] & _PLACE
        before = ((least - (self.start.astype(np.uint64) & _PLACE)) & _PLACE).astype(np.int64)
        half = (length - seed + 1) // 2
        self.anchor = self.start + before
        self.seeds = seeds[self.anchor].view(np.int64)
        self.side = self.anchor - np.where(before >= half, half, 0)
        self.halves = tb.gram_hashes(self.tokens, seed + half)[self.side].view(np.int64)

    def keep(self, which: np.ndarray) -> None:
        for name in ("start", "row", "place", "anchor", "seeds", "side", "halves"):
            setattr(self, name, getattr(self, name)[which])


def _counted(keys: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """Each different key and in how many different places it stands, 2 meaning more than one."""
    order = np.lexsort((places, keys))
    keys, places = keys[order], places[order]
    edge = np.ones(len(keys) + 1, dtype=bool)
    edge[1:-1] = keys[1:] != keys[:-1]
    edge = np.flatnonzero(edge)
    head, last = edge[:-1], edge[1:] - 1
    many = places[last] != places[head]
    return pa.record_batch([pa.array(keys[head]), pa.array(np.where(many, _MANY, _ONE).astype(np.int8))], names=["match", "places"])


def _matches(windows: _Windows, docs: np.ndarray) -> pa.RecordBatch:
    """The block's different windows, each once, and its own repeats as runs."""
    hashes = tb.gram_hashes(windows.tokens, windows.length)[windows.start].view(np.int64) if len(windows.start) else windows.start
    order = np.lexsort((hashes, windows.halves))
    ordered, halves = hashes[order], windows.halves[order]
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (ordered[1:] != ordered[:-1]) | (halves[1:] != halves[:-1])
    head = np.flatnonzero(fresh)
    several = np.diff(head, append=len(order)) > 1
    sent = order[head]
    repeated = np.zeros(len(order), dtype=bool)
    repeated[order] = np.repeat(several, np.diff(head, append=len(order)))
    found = np.flatnonzero(repeated)
    run, n = _runs_of(windows.row[found], step=windows.place[found])
    run = found[run]
    own = docs[windows.row[run]]
    spread = tb.mix(own.view(np.uint64) + windows.place[run].astype(np.uint64)).view(np.int64)   # runs need no meeting
    columns = [(windows.halves[sent], spread), (hashes[sent], spread), (docs[windows.row[sent]], own),
               (windows.place[sent].astype(np.int32), windows.place[run].astype(np.int32)),
               (np.ones(len(sent), np.int32), n.astype(np.int32)),
               (np.where(several, _MANY, _ONE).astype(np.int8), np.full(len(run), _REPEAT, np.int8))]
    return pa.record_batch([pa.array(np.concatenate(c)) for c in columns],
                           names=["match", "window", "doc", "first", "n", "known"])


def _repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of the windows that arrive more than once, from rows in the order
    of their windows.  Between batches one row is kept, that of the last window."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [column.to_numpy() for column in batch.columns]
        whole = rows[5] == _REPEAT
        if whole.any():
            yield pa.record_batch([pa.array(rows[i][whole]) for i in (2, 3, 4)], names=["doc", "first", "n"])
        rows = [column[~whole] for column in rows]
        if held is not None:
            rows = [np.concatenate(pair) for pair in zip(held, rows)]
        match, window, doc, first, n, known = rows
        if not len(match):
            continue
        fresh = np.concatenate([[True], (match[1:] != match[:-1]) | (window[1:] != window[:-1])])
        head = np.flatnonzero(fresh)
        many = np.add.reduceat(known.astype(np.int64), head) > 1
        found = np.repeat(many, np.diff(head, append=len(match))) & (known == _ONE)
        # Copies of a text name the same places; they stand side by side and one is enough.
        found[1:] &= fresh[1:] | (doc[1:] != doc[:-1]) | (first[1:] != first[:-1]) | (known[:-1] != _ONE)
        if found.any():
            yield pa.record_batch([pa.array(doc[found]), pa.array(first[found]), pa.array(n[found])], names=["doc", "first", "n"])
        held = [column[head[-1]:head[-1] + 1] for column in rows]
        if many[-1]:
            held[5] = np.array([_MANY], np.int8)


def _maximal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text with its maximal runs of repeated window starts, from
    runs in the order of texts and places.  Between batches only the last text's
    runs are kept."""
    held = [np.zeros(0, t) for t in (np.int64, np.int32, np.int32)]
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            held = [np.concatenate([old, new.to_numpy()]) for old, new in zip(held, batch.columns)]
        doc, first, n = held
        if not len(doc):
            continue
        # Within a text, a run goes on while the next one starts at or before the furthest end so far.
        text = np.cumsum(np.concatenate([[0], doc[1:] != doc[:-1]])) << 32
        reach = np.maximum.accumulate(text + first + n)
        head = np.flatnonzero(np.concatenate([[True], (text + first)[1:] > reach[:-1]]))
        end = reach[np.append(head[1:], len(doc)) - 1]
        doc, first, n = doc[head], first[head], (end - text[head] - first[head]).astype(np.int32)
        edge = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
        done = len(doc) if batch is None else edge[-1]
        held = [column[done:] for column in (doc, first, n)]
        if done:
            edge = edge[edge < done]
            ends = pa.array(np.append(edge, done).astype(np.int32))
            yield pa.record_batch([pa.array(doc[edge]), pa.ListArray.from_arrays(ends, pa.array(first[:done])),
                                   pa.ListArray.from_arrays(ends, pa.array(n[:done]))], names=["doc", "firsts", "counts"])


def repeated_windows(docs: DataFrame, length: int = LENGTH, seed: int = SEED, text_col: str = "text") -> DataFrame:
    """``doc, firsts, counts``: for each different text with repeats (``doc`` is
    its hash), the maximal runs of window starts whose words also start
    elsewhere, as the first word and the number of starts of each run."""
    prepare(docs.sparkSession)
    texts = docs.select(F.xxhash64(text_col).alias("doc"), F.col(text_col).alias("text"))

    def scan(result: Callable[[_Windows, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
        def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch.column(0).to_numpy()
                for first, data, offsets in tb.blocks(batch.column(1), BLOCK_BYTES):
                    yield result(_Windows(data, offsets, length, seed), keys[first:first + len(offsets) - 1])
        return texts.mapInArrow(read, schema)

    def matching(counted: DataFrame) -> Broadcast:
        return key_filter(counted.groupBy("match").agg(F.sum("places").alias("places")).where("places > 1"), "match")

    counts = "match bigint, places tinyint"
    anchors = matching(scan(lambda windows, _: _counted(windows.seeds, windows.anchor), counts))

    def extended(windows: _Windows, _: np.ndarray) -> pa.RecordBatch:
        windows.keep(may_hold(anchors.value, windows.seeds))
        return _counted(windows.halves, windows.side)

    halves = matching(scan(extended, counts))

    def whole(windows: _Windows, keys: np.ndarray) -> pa.RecordBatch:
        windows.keep(may_hold(anchors.value, windows.seeds) & may_hold(halves.value, windows.halves))
        return _matches(windows, keys)

    found = (scan(whole, MATCHES).repartition("match", "window").sortWithinPartitions("match", "window", "doc", "first")
             .mapInArrow(_repeats, REPEATS))
    return found.repartition("doc").sortWithinPartitions("doc", "first").mapInArrow(_maximal, RUNS)


def _kept_words(data, offsets, firsts, counts, length):
    """Bytes and bounds of the words outside the given window runs, joined by
    single spaces, and how many words each row had and lost."""
    begin, stop, bounds = tb.words(data, offsets)
    edge = np.zeros(len(begin) + 1, dtype=np.int64)
    sizes = np.array([0 if f is None else len(f) for f in firsts], dtype=np.int64)
    if sizes.sum():
        base = np.repeat(bounds[:-1], sizes)
        first = base + np.concatenate([np.asarray(f) for f in firsts if f is not None and len(f)])
        n = np.concatenate([np.asarray(c) for c in counts if c is not None and len(c)])
        np.add.at(edge, first, 1)
        np.add.at(edge, first + n - 1 + length, -1)
    kept = np.cumsum(edge)[:-1] == 0
    lost = np.concatenate([[0], np.cumsum(~kept)])
    words, removed = np.diff(bounds), np.diff(lost[bounds])
    size = stop[kept] - begin[kept] + 1
    index = tb.ranges(begin[kept], size)
    ends = np.cumsum(size)
    out = np.append(data, np.uint8(32))[index]
    out[ends - 1] = 32
    ends = np.concatenate([[0], ends])
    return out, ends[bounds - lost[bounds]], words, removed


def remove_repeats(docs: DataFrame, length: int = LENGTH, seed: int = SEED, text_col: str = "text") -> DataFrame:
    """Remove every word that lies in a passage of ``length`` or more words
    which also starts anywhere else in the table, the same row included.

    Returns all rows and columns of ``docs``, with the text replaced by its
    remaining words joined by single spaces, and the new columns ``n_words``
    and ``n_removed`` (of the input text).  Words are runs of anything but
    ASCII white space.  Repeats are judged on the input, so every copy of a
    passage goes; a null or empty text becomes an empty one with 0 words; an
    existing column called ``n_words`` or ``n_removed`` is replaced.
    """
    spark = prepare(docs.sparkSession)
    docs = docs.drop("n_words", "n_removed")
    runs = materialize(repeated_windows(docs, length, seed, text_col), "repeats")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    joined = (docs.select(row.alias("row"), F.xxhash64(text_col).alias("doc")).join(runs, "doc", "left")
              .select("row", "firsts", "counts"))
    place = docs.columns.index(text_col)
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = batch.column(0).flatten()
            firsts, counts = batch.column(1), batch.column(2)
            for at, data, offsets in tb.blocks(fields[place]):
                rows = len(offsets) - 1
                text, bounds, words, removed = _kept_words(
                    data, offsets, _lists(firsts.slice(at, rows)), _lists(counts.slice(at, rows)), length)
                # each row's last space is left out
                begin, end = bounds[:-1], np.maximum(bounds[1:] - 1, bounds[:-1])
                raw = text.tobytes()
                column = pa.array([raw[b:e] for b, e in zip(begin.tolist(), end.tolist())], pa.binary()).cast(pa.string())
                parts = [f.slice(at, rows) for f in fields]
                parts[place] = column
                yield pa.record_batch([*parts, pa.array(words), pa.array(removed)], names=schema.names)

    return joined.mapInArrow(apply, schema)


def _lists(column: pa.Array) -> list[np.ndarray | None]:
    return [None if x is None else np.asarray(x, dtype=np.int64) for x in column.to_pylist()]
