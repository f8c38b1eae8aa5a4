"""How the sources of each language differ in the words they use.

Each language keeps the terms that enough of its documents hold.  They are
sorted, numbered in that order and built into minimal transducers
(:mod:`lumahash.llm.transducer`), in parts of bounded size.  The texts' words
then stream through the transducers, which count the kept ones by number.
Shares, differences and ranks are whole numbers, and ties go by the terms'
numbers, that is by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumahash.llm import textbytes as tb
from lumahash.llm.transducer import Transducer
from lumahash.runtime import materialize, prepare

MIN_DOCUMENTS = 30      # documents of a language that hold a kept term, at least
TOP_TERMS = 50          # terms listed for each source
SCALE = 1_000_000_000   # shares are counted in parts of this
PRIOR = 5               # added to every count
PART_TERMS = 1 << 15    # terms in one transducer, about
BLOCK_TERMS = 1 << 12   # terms scored together
HELD_SOURCES = 256      # sources whose counts a stream holds at once

_TERM = np.zeros(256, dtype=bool)
_TERM[65:91] = _TERM[97:123] = _TERM[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _slices(data: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> pa.Array:
    """The byte strings ``data[begin:stop]`` as one column."""
    ends = np.concatenate([[0], np.cumsum(stop - begin)])
    return pa.Array.from_buffers(pa.large_binary(), len(begin), [
        None, pa.py_buffer(ends), pa.py_buffer(data[tb.ranges(begin, stop - begin)])]).cast(pa.binary())


def _terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of texts: its first row and number of rows, its bytes in
    small letters, and the terms' begins, ends, rows and hashes."""
    for first, data, offsets in tb.blocks(texts, 1 << 22):
        lower = _LOWER[data]
        begin, stop, bounds = tb.runs(_TERM[data], offsets)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        yield first, len(offsets) - 1, lower, begin, stop, row, tb.run_hashes(lower, begin, stop)


def _codes(*columns: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for each different combination of values, by row, and a row that has it."""
    code = np.zeros(len(columns[0]), dtype=np.int64)
    for column in columns:
        values = column.dictionary_encode()
        code = code * max(1, len(values.dictionary)) + values.indices.to_numpy()
    _, rows, codes = np.unique(code, return_index=True, return_inverse=True)
    return codes, rows


def _document_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, term, documents`` for each block of texts."""
    for batch in batches:
        lang = batch.column(0)
        for first, n, data, begin, stop, row, hashes in _terms(batch.column(2)):
            codes, rows = _codes(lang.slice(first, n))
            once = np.unique(hashes + tb.mix(row.astype(np.uint64)), return_index=True)[1]      # a document counts once
            code = codes[row[once]]
            _, place, documents = np.unique(hashes[once] + tb.mix(code.astype(np.uint64)), return_index=True, return_counts=True)
            term = once[place]
            yield pa.record_batch([lang.take(pa.array(first + rows[code[place]])), _slices(data, begin[term], stop[term]),
                                   pa.array(documents)], names=["lang", "term", "documents"])


def _vocabulary(docs: DataFrame, least: int) -> DataFrame:
    """``lang, term, ordinal, blocks``: kept terms, numbered from 0 in each
    language in the order of their bytes, and in how many blocks of texts each is."""
    counted = docs.mapInArrow(_document_counts, "lang string, term binary, documents bigint").groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.count(F.lit(1)).alias("blocks"))
    kept = materialize(counted.where(F.col("documents") >= least), "kept_terms")
    # Numbered part by part of a range partitioning; the parts' sizes give each part's first number.
    placed = materialize(kept.repartitionByRange("lang", "term").sortWithinPartitions("lang", "term").select(
        "lang", "term", "blocks", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "sorted_terms")
    parts = placed.groupBy("lang", "part").agg(F.min("row").alias("start"), F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("lang").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("lang", "part", (before - F.col("start")).alias("shift"))
    return materialize(placed.join(parts, ["lang", "part"]).select(
        "lang", "term", (F.col("row") + F.col("shift")).alias("ordinal"), "blocks"), "vocabulary")


def _counts(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``lang, source, ordinal, n``: how often each source uses each kept term it has."""
    total = vocabulary.agg(F.count(F.lit(1)).alias("terms"), F.sum("blocks").alias("uses")).first()
    parts = total["terms"] // PART_TERMS + 1
    # A part of a vocabulary is built again for so many streams that each has more words to read than terms to build.
    streams = (total["uses"] or 0) // (16 * max(1, total["terms"])) + 1

    def shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in tb.blocks(batch.column(1)):
                part = tb.run_hashes(data, offsets[:-1], offsets[1:]) % np.uint64(parts)
                rows = batch.slice(first, len(part))
                yield pa.record_batch([*rows.columns, pa.array(part.astype(np.int32))], names=["lang", "term", "ordinal", "part"])

    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = TaskContext.get().partitionId()
        for batch in batches:
            lang, source = batch.column(0), batch.column(1)
            for first, n, data, begin, stop, row, hashes in _terms(batch.column(2)):
                stream += 1
                codes, rows = _codes(lang.slice(first, n), source.slice(first, n))
                code = codes[row]
                _, place, uses = np.unique(hashes + tb.mix(code.astype(np.uint64)), return_index=True, return_counts=True)
                part = (hashes[place] % np.uint64(parts)).astype(np.int64)
                order = np.lexsort((part, code[place]))
                place, uses, part = place[order], uses[order], part[order]
                head = np.flatnonzero(np.concatenate([[True], (np.diff(part) != 0) | (np.diff(code[place]) != 0)])[:len(place)])
                ends = pa.array(np.append(head, len(place)).astype(np.int32))
                where = pa.array(first + rows[code[place[head]]])
                yield pa.record_batch([
                    lang.take(where), pa.array(part[head].astype(np.int32)), pa.array(np.full(len(head), stream % streams, np.int32)),
                    source.take(where), pa.ListArray.from_arrays(ends, _slices(data, begin[place], stop[place])),
                    pa.ListArray.from_arrays(ends, pa.array(uses))], names=["lang", "part", "stream", "source", "words", "uses"])

    terms = (vocabulary.select("lang", "term", "ordinal").mapInArrow(shard, "lang string, term binary, ordinal bigint, part int")
             .withColumn("stream", F.explode(F.sequence(F.lit(0), F.lit(streams - 1)).cast("array<int>"))))
    texts = docs.mapInArrow(words, "lang string, part int, stream int, source string, words array<binary>, uses array<bigint>")
    together = texts.unionByName(terms, allowMissingColumns=True).select(
        "lang", "part", "stream", "source", "term", "ordinal", "words", "uses")
    keys = ["lang", "part", "stream"]
    # A row with a null source is a term; those come first, in order.
    counted = (together.repartition(*keys).sortWithinPartitions(*keys, F.col("source").isNotNull(), "term")
               .mapInArrow(_recount, "lang string, source string, ordinal bigint, n bigint"))
    return materialize(counted.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")), "term_counts")


def _recount(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream words through the transducer of the terms before them, and add up their uses by source."""
    current, terms, numbers, machine = None, [], [], None
    uses: dict[str, np.ndarray] = {}

    def counted() -> pa.RecordBatch:
        places = [np.flatnonzero(n) for n in uses.values()]
        each = pa.array(np.repeat(np.arange(len(uses)), [len(p) for p in places]))
        flat = lambda parts: pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64))
        found = pa.record_batch([
            pa.repeat(pa.scalar(current[0], pa.string()), len(each)), pa.array(list(uses), pa.string()).take(each),
            flat([numbers[p] for p in places]), flat([n[p] for n, p in zip(uses.values(), places)])],
            names=["lang", "source", "ordinal", "n"])
        uses.clear()
        return found

    for batch in batches:
        columns = [batch.column(i).to_pylist() for i in range(6)]
        for i, (lang, part, stream, source, term, ordinal) in enumerate(zip(*columns)):
            if (lang, part, stream) != current:
                if uses:
                    yield counted()
                current, terms, numbers, machine = (lang, part, stream), [], [], None
            if source is None:
                terms.append(term)
                numbers.append(ordinal)
                continue
            if machine is None:
                machine, numbers = Transducer(terms), np.array(numbers, dtype=np.int64)
            if source not in uses:
                if len(uses) == HELD_SOURCES:
                    yield counted()
                uses[source] = np.zeros(len(numbers), dtype=np.int64)
            words, n = batch.column(6).slice(i, 1).flatten(), batch.column(7).slice(i, 1).flatten().to_numpy()
            ends = np.frombuffer(words.buffers()[1], dtype=np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
            place = machine.ordinals(np.frombuffer(words.buffers()[2] or b"", dtype=np.uint8), ends[:-1], ends[1:])
            uses[source][place[place >= 0]] += n[place >= 0]    # a row has each word once
    if uses:
        yield counted()


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """floor(SCALE * counts / total), exact: a long division in steps of three digits."""
    out, rest = np.zeros_like(counts), counts
    for _ in range(3):
        rest = rest * 1000
        out, rest = out * 1000 + rest // total, rest % total
    return out


DIFFERENCES = "lang string, source string, other string, ordinal bigint, value bigint"


def _compare(top: int):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Differences between sources, summed over a block of terms, and each source's leading terms in it."""
        for batch in batches:
            for lang, terms, names, totals, size in zip(*(c.to_pylist() for c in batch.columns)):
                place = {name: i for i, name in enumerate(names)}
                ordinals, row = np.unique([t["ordinal"] for t in terms], return_inverse=True)
                uses = np.zeros((len(ordinals), len(names)), dtype=np.int64)
                uses[row, [place[t["source"]] for t in terms]] = [t["n"] for t in terms]
                totals = np.array(totals, dtype=np.int64)
                own = 1 + shares(uses + PRIOR, totals + PRIOR * size)
                all_ = 1 + shares(uses.sum(1) + PRIOR, totals.sum() + PRIOR * size)
                found = []
                for i, name in enumerate(names):
                    apart = np.abs(own - own[:, i:i + 1]).sum(0).tolist()
                    found += [(lang, name, other, None, value) for other, value in zip(names, apart) if other != name]
                    more = np.where(uses[:, i] > 0, own[:, i] - all_, 0)
                    lead = np.lexsort((ordinals, -more))[:top]
                    found += [(lang, name, None, o, v) for o, v in zip(ordinals[lead].tolist(), more[lead].tolist()) if v > 0]
                columns = list(zip(*found)) or [[]] * 5
                kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
                yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                      names=["lang", "source", "other", "ordinal", "value"])
    return compare


def source_divergence(docs: DataFrame, least: int = MIN_DOCUMENTS, top: int = TOP_TERMS, text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Compare the sources of each language by the terms they use.

    Terms are runs of ASCII letters and of characters beyond ASCII; only A to Z
    become small.  A language keeps the terms that at least ``least`` of its
    documents hold.  With c the uses of a kept term, N those of all V kept terms,
    a source's share of the term is 1 + floor(10^9 (c + 5) / (N + 5 V)).

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` has a row
    for each other source of the language: the sum of the differences between
    their shares.  Part ``term`` has the ``top`` terms that the source uses more
    than its language does, by the difference.  Ranks start from 1, by falling
    value, then by the item's bytes.

    Null texts, languages and sources count as empty strings; repeated rows
    count each; a source without kept terms still has its pairs; other columns
    are not read; an empty table gives no rows.  Each task holds the counts of
    :data:`BLOCK_TERMS` terms for all sources of a language.
    """
    prepare(docs.sparkSession)
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name)
                         for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    vocabulary = _vocabulary(docs, least)
    counts = _counts(docs, vocabulary)

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = materialize(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                          .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total")), "sources")
    sizes = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    langs = (sources.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"))
             .join(sizes, "lang").select("lang", "sources.source", "sources.total", "size"))
    blocks = counts.groupBy("lang", F.floor(F.col("ordinal") / BLOCK_TERMS).alias("block")).agg(
        F.collect_list(F.struct("ordinal", "source", "n")).alias("terms"))
    found = materialize(blocks.join(langs, "lang").select("lang", "terms", "source", "total", "size")
                        .mapInArrow(_compare(top), DIFFERENCES), "differences")

    sums = found.where("other is not null").groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    pairs = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")
    terms = found.where("ordinal is not null").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    terms = terms.join(vocabulary, ["lang", "ordinal"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value", "rank")
    return pairs.unionByName(terms)
