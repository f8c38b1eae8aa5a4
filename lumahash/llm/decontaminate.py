"""Finding benchmark items in a corpus, re-parameterised ones included.

Numbers, names and units become typed placeholders, so "Ann Lee walks 3.5 km" and
"Tom walks twelve miles" read alike.  Documents meet benchmark items on hashes of
template windows.  Capitals may be names or not, and a copy may have lost them,
so every text is also read with capitalised words as plain words.  A match
counts only where the placeholders are filled
consistently: wherever the item has one value, the document has one value too,
and different values stay different.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumahash.llm import textbytes as tb
from lumahash.llm.keyfilter import key_filter, may_hold
from lumahash.runtime import materialize, prepare

WINDOW = 5          # template tokens in a window
COVERAGE = 0.8      # share of an item's windows that a document must hold

# Units of measurement that are placeholders after a number.
UNITS = ("mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg gram grams ounce ounces lb lbs pound "
         "pounds ton tons ml cl l liter liters litre litres gallon gallons s sec second seconds min minute minutes h "
         "hour hours day days week weeks month months year years mph kmh percent dollar dollars cent cents euro euros").split()
# Words that are numbers; several in a row are one.
NUMBER_WORDS = ("zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
                "seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million "
                "billion dozen").split()

_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_HARD = np.ones(256, dtype=np.int64)    # what may not stand within a name or a number of several words
_HARD[[9, 10, 11, 12, 13, 32, 45]] = 0
_END = np.zeros(256, dtype=np.int64)    # what ends a sentence
_END[[10, 33, 46, 58, 63]] = 1
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_NUMBER, _NAME, _UNIT = 1, 2, 3


def _hashes(words: list[str]) -> np.ndarray:
    return np.concatenate([tb.run_hashes(d, o[:-1], o[1:]) for _, d, o in tb.blocks(pa.array(words))])


_UNIT_HASHES, _NUMBER_HASHES = _hashes(UNITS), _hashes(NUMBER_WORDS)


def _capitals(data: np.ndarray) -> np.ndarray:
    """Where a Western European capital beyond ASCII begins, in UTF-8."""
    after = np.append(data[1:], np.uint8(0))
    return (data == 0xC3) & (after >= 0x80) & (after <= 0x9E) & (after != 0x97)


def _lower(data: np.ndarray) -> np.ndarray:
    """UTF-8 text with ASCII and Western European capitals made small."""
    lower = _FOLD[data]
    lower[np.flatnonzero(_capitals(data)) + 1] += 32
    return lower


@dataclass
class Reading:
    """Template tokens of a block of texts, the values they stand for, which are
    placeholders, which begin a sentence, and the rows' bounds."""

    tokens: np.ndarray
    values: np.ndarray
    slots: np.ndarray
    opens: np.ndarray
    bounds: np.ndarray


def _joined(tokens, values, slots, opens, bounds, more: np.ndarray) -> Reading:
    """A reading in which each token with ``more`` belongs to the one before it."""
    head = np.flatnonzero(~more)
    rank = np.arange(len(tokens)) - head[np.cumsum(~more) - 1]
    whole = np.where(rank > 0, tb.mix(values + rank.astype(np.uint64)), values)
    return Reading(tokens[head], np.add.reduceat(whole, head), slots[head], opens[head], np.concatenate([[0], np.cumsum(~more)])[bounds])


def templates(data: np.ndarray, offsets: np.ndarray) -> list[Reading]:
    """A block of texts read with names as placeholders, and with names as words.

    A number is digits, with points and commas between them, or number words; a
    unit is a known unit after a number; a name is capitalised words in a row,
    wherever they stand, since a name may begin a sentence.  Digits and letters
    that touch are two tokens.  Otherwise neither case nor what separates the
    words counts.
    """
    digit, letter = _DIGIT[data], _LETTER[data]
    inner = np.zeros(len(data), dtype=bool)
    inner[1:-1] = digit[:-2] & digit[2:] & ((data[1:-1] == 44) | (data[1:-1] == 46))
    digit |= inner
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    edge = np.ones(len(data), dtype=bool)
    edge[1:] = (digit[1:] != digit[:-1]) | (letter[1:] != letter[:-1]) | cut[1:-1]
    word = digit | letter
    begin = np.flatnonzero(word & edge)
    stop = np.flatnonzero(word & np.append(edge[1:], True)) + 1
    bounds = np.searchsorted(begin, offsets)
    lower = _lower(data)
    values = tb.run_hashes(lower, begin, stop)
    if not len(begin):
        return [Reading(values, values, np.zeros(0, bool), np.zeros(0, bool), bounds)] * 2

    first = np.zeros(len(begin), dtype=bool)
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    between = lambda marks: np.concatenate([[0], (total := np.concatenate([[0], np.cumsum(marks[data])]))[begin[1:]] - total[stop[:-1]]])
    close = (between(_HARD) == 0) & ~first
    spelled = np.isin(values, _NUMBER_HASHES)
    number = digit[begin] | spelled
    unit = np.isin(values, _UNIT_HASHES) & np.concatenate([[False], number[:-1]]) & ~first & ~number
    accented = _capitals(data)[begin]
    second = np.minimum(begin + 1 + accented, len(data) - 1)
    small = (data[second] >= 97) & ((data[second] <= 122) | (data[second] >= 128)) & ~_capitals(data)[second]
    name = ((data[begin] >= 65) & (data[begin] <= 90) | accented) & small & (second < stop) & ~unit & ~number
    before = lambda flags: np.concatenate([[False], flags[:-1]])
    one_number = spelled & before(spelled) & close
    words = values.copy()
    words[number], words[unit] = _NUMBER, _UNIT
    slots = number | name | unit
    opens = (between(_END) > 0) | first
    return [_joined(np.where(name, np.uint64(_NAME), words), values, slots, opens, bounds, one_number | name & before(name) & close),
            _joined(words, values, slots, opens, bounds, one_number)]


def short_passages(reading: Reading) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``hash, row, n`` of all runs of whole sentences with fewer words than a
    window.  Items so short are looked up as they are: as templates they would be anywhere."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    closes = np.append(reading.opens[1:], True)
    for n in range(1, WINDOW):
        start, row = tb.starts_within(reading.bounds, n)
        whole = reading.opens[start] & closes[start + n - 1] if len(start) else np.zeros(0, bool)
        if whole.any():
            found.append((tb.mix(tb.gram_hashes(reading.values, n)[start[whole]] + np.uint64(n)), row[whole], np.full(whole.sum(), n)))
    return tuple(np.concatenate(column) for column in zip(*found))


def _item_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of each item by reading; an item shorter than a window has one entry of all its words."""
    for batch in batches:
        for first, data, offsets in tb.blocks(batch.column(1)):
            readings = templates(data, offsets)
            found = []
            for i, reading in enumerate(readings):
                start, row = tb.starts_within(reading.bounds, WINDOW)
                if len(start):
                    found.append((row, np.full(len(row), i), tb.gram_hashes(reading.tokens, WINDOW)[start], start - reading.bounds[:-1][row]))
            short, row, n = short_passages(readings[1])
            whole = n == np.diff(readings[1].bounds)[row]
            found.append((row[whole], np.full(whole.sum(), len(readings)), short[whole], np.zeros(whole.sum(), np.int64)))
            row, kind, template, place = (np.concatenate(column) for column in zip(*found))
            yield pa.record_batch([batch.column(0).take(pa.array(first + row)), pa.array(kind.astype(np.int8)),
                                   pa.array(template.view(np.int64)), pa.array(place)], names=["item", "reading", "template", "place"])


def covered(text: np.ndarray, item: np.ndarray, threshold: float = 0.0) -> tuple[float, bool]:
    """Share of an item's template windows that a text holds with consistent
    placeholders, and whether their values are the item's own.  The better of
    the two readings counts."""
    there, sought = templates(text, np.array([0, len(text)])), templates(item, np.array([0, len(item)]))
    best = (0.0, False)
    if len(sought[1].tokens) < WINDOW:
        own, _, n = short_passages(sought[1])
        if np.isin(own[n == len(sought[1].tokens)], short_passages(there[1])[0]).any():
            best = (1.0, True)
    for reading, wanted in zip(there, sought):
        best = max(best, _covered(reading, wanted, max(threshold, best[0])))
    return best


def _covered(text: Reading, item: Reading, threshold: float) -> tuple[float, bool]:
    n = len(item.tokens) - WINDOW + 1
    if n < 1 or len(text.tokens) < WINDOW:
        return 0.0, False
    grams, wanted = tb.gram_hashes(text.tokens, WINDOW), tb.gram_hashes(item.tokens, WINDOW)
    order = np.argsort(grams, kind="stable")
    low, high = (np.searchsorted(grams[order], wanted, side) for side in ("left", "right"))
    place, window = order[tb.ranges(low, high - low)], np.repeat(np.arange(n), high - low)
    if not len(window):
        return 0.0, False
    best, same = 0.0, False
    # The item may stand in several places; each gets the matches around it.
    shifts, votes = np.unique(place - window, return_counts=True)
    for shift in shifts[np.argsort(-votes, kind="stable")]:
        near = np.abs(place - window - shift) <= n
        if len(np.unique(window[near])) <= max(best, threshold - 1e-9) * n:
            continue
        rank = np.lexsort((np.abs(place - window - shift)[near], window[near]))
        w, p = window[near][rank], place[near][rank]
        nearest = np.concatenate([[True], w[1:] != w[:-1]])
        w, p = w[nearest], p[nearest]
        at, there = (w[:, None] + np.arange(WINDOW)).ravel(), (p[:, None] + np.arange(WINDOW)).ravel()
        filled = item.slots[at]
        holder, a, b = np.repeat(np.arange(len(w)), WINDOW)[filled], item.values[at][filled], text.values[there][filled]
        bad = np.zeros(len(w), dtype=bool)
        bad[holder[~(_usual(a, b) & _usual(b, a))]] = True
        share = (~bad).sum() / n
        if share > best:
            best, same = float(share), bool((a == b)[~bad[holder]].all())
    return best, same


def _usual(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each b is the value most often seen with its a."""
    if not len(a):
        return np.zeros(0, dtype=bool)
    _, a = np.unique(a, return_inverse=True)
    kinds, b = np.unique(b, return_inverse=True)
    pair = a * len(kinds) + b
    pairs, place, counts = np.unique(pair, return_inverse=True, return_counts=True)
    rank = np.lexsort((pairs, -counts, pairs // len(kinds)))
    lead = np.concatenate([[True], np.diff(pairs[rank] // len(kinds)) > 0])
    usual = np.zeros(len(pairs), dtype=bool)
    usual[rank[lead]] = True
    return usual[place]


def _leaks(docs: DataFrame, benchmark: DataFrame, coverage: float, text_col: str, item_id: str,
           item_text: str) -> DataFrame:
    """``text_key, item_id, coverage, same_values`` for each different text (by hash) and item it holds."""
    spark = prepare(docs.sparkSession)
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("item_text")).where(
        "item_text is not null").distinct()
    items = materialize(items.select(F.xxhash64("item_text").alias("item"), "item_id", "item_text"), "items")
    different = items.groupBy("item").agg(F.first("item_text").alias("item_text"))
    windows = materialize(different.mapInArrow(_item_windows, "item bigint, reading tinyint, template bigint, place bigint"), "templates")
    common = windows.groupBy("template").agg(F.count(F.lit(1)).alias("uses"))
    per_item = Window.partitionBy("item", "reading")   # as many rows as an item has words
    seeds = (windows.join(common, "template").withColumn("n", F.count(F.lit(1)).over(per_item))
             .withColumn("rank", F.row_number().over(per_item.orderBy("uses", "place")))
             .where(F.col("rank") <= F.floor((1 - coverage) * F.col("n") + 1e-9) + 1)
             .select("template", "item").distinct())
    seeds = materialize(seeds, "seeds")
    held = key_filter(seeds, "template")

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for first, data, offsets in tb.blocks(batch.column(1)):
                readings = templates(data, offsets)
                short, row, _ = short_passages(readings[1])
                found, rows = [short], [row]
                for reading in readings:
                    start, row = tb.starts_within(reading.bounds, WINDOW)
                    if len(start):
                        found.append(tb.gram_hashes(reading.tokens, WINDOW)[start])
                        rows.append(row)
                found, row = np.concatenate(found).view(np.int64), np.concatenate(rows)
                hit = may_hold(held.value, found)
                pairs = np.unique(np.stack([keys[first + row[hit]], found[hit]]), axis=1)
                yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], names=["text_key", "template"])

    rows = docs.select(F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    hits = rows.mapInArrow(look_up, "text_key bigint, template bigint")
    suspects = materialize(hits.join(seeds, "template").select("text_key", "item").distinct(), "suspects")

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [covered(np.frombuffer(text.encode(), np.uint8), np.frombuffer(item.encode(), np.uint8), coverage)
                     for text, item in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            keep = [i for i, (share, _) in enumerate(found) if share >= coverage - 1e-9]
            yield pa.record_batch([batch.column(0).take(pa.array(keep, pa.int64())), batch.column(1).take(pa.array(keep, pa.int64())),
                                   pa.array([found[i][0] for i in keep], pa.float64()),
                                   pa.array([found[i][1] for i in keep], pa.bool_())],
                                  names=["text_key", "item", "coverage", "same_values"])

    checked = (rows.join(suspects, "text_key").join(different, "item").select("text_key", "item", "text", "item_text")
               .mapInArrow(verify, "text_key bigint, item bigint, coverage double, same_values boolean").distinct())
    return (materialize(checked, "leaks").join(items.select("item", "item_id"), "item")
            .select("text_key", "item_id", "coverage", "same_values"))


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, id_col: str = "doc_id",
                 text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold a benchmark item: their id, ``item_id``, ``coverage`` and ``same_values``.

    One row per document row and item of which at least ``coverage`` of the
    template windows are there; ``same_values`` is false for re-parameterised
    items.  Null texts hold nothing.  Items of fewer than five words count only
    where they stand unchanged as whole sentences.  Repeated rows are each reported; null ids stay null.

    Documents are looked up by an item's rarest windows only: so many that a
    text without any of them cannot reach the coverage.
    """
    leaks = _leaks(docs, benchmark, coverage, text_col, item_id, item_text)
    return (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key")).join(leaks, "text_key")
            .select(F.col("id").alias(id_col), "item_id", "coverage", "same_values"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, text_col: str = "text",
                         item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item (see :func:`contaminated`), with all their columns."""
    leaks = _leaks(docs, benchmark, coverage, text_col, item_id, item_text).select("text_key").distinct()
    return docs.join(leaks, F.xxhash64(docs[text_col]) == leaks["text_key"], "left_anti")
