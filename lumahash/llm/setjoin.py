"""Near-duplicate texts by a chosen-path set similarity join.

A text is the set of its five-word shingles; two texts are linked when their
sets have a Jaccard similarity of at least 0.8.

Every text keeps a signature: for each of 64 hash functions, its shingle with
the smallest value, which is a random sample that two similar sets are likely
to share.  The join starts from all texts and splits them on sampled shingles,
again and again, until a bucket is small enough to compare everyone in it with
everyone else.  A bucket that no longer splits consists of near-copies and is
kept together.  Several independent runs make a missed pair as rare as asked.
What the buckets suggest is then checked on the whole texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumahash.llm import textbytes as tb
from lumahash.operators.neardup import connected_components
from lumahash.runtime import materialize, prepare

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999      # share of pairs at exactly the threshold that the runs find
SAMPLES = 64        # shingles in a signature
SPLITS = 2          # sampled shingles on which a bucket is split
SMALL = 128         # largest bucket that is compared directly
BLOCK = 256         # texts compared in one piece when a group is checked
DENSE = 0.5         # mean similarity within a bucket from which it is kept together

_FACTORS = tb.mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def runs_needed(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Runs after which a pair of the given similarity was together in a small
    bucket with probability ``recall``, however deep the splitting went."""
    miss = 0.0
    for _ in range(200):    # chance that a pair is separated on every path below a bucket
        miss = (1 - similarity * (1 - miss)) ** SPLITS
    return max(1, math.ceil(math.log(1 - recall) / math.log(miss)))


def shingles(data: np.ndarray, offsets: np.ndarray, k: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a block of texts and their bounds by row.  A text of
    fewer than k words has one shingle: all its words."""
    begin, stop, bounds = tb.words(data, offsets)
    tokens = tb.run_hashes(data, begin, stop)
    count = np.diff(bounds) - k + 1
    ends = np.concatenate([[0], np.cumsum(np.maximum(count, 1))])
    out = np.empty(ends[-1], dtype=np.uint64)
    out[ends[:-1]] = tb.sequence_hashes(tokens, bounds)
    long = np.flatnonzero(count > 0)
    if len(long):
        out[tb.ranges(ends[long], count[long])] = tb.gram_hashes(tokens, k)[tb.ranges(bounds[long], count[long])]
    return out, ends


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in tb.blocks(batch.column(2)):
            found, bounds = shingles(data, offsets)
            least = np.empty((len(offsets) - 1, SAMPLES), dtype=np.uint32)
            for i, factor in enumerate(_FACTORS):
                least[:, i] = np.minimum.reduceat((found * factor) >> np.uint64(32), bounds[:-1])
            samples = pa.ListArray.from_arrays(pa.array(np.arange(len(least) + 1, dtype=np.int32) * SAMPLES),
                                               pa.array(least.view(np.int32).ravel()))
            yield pa.record_batch([batch.column(0).slice(first, len(least)), batch.column(1).slice(first, len(least)),
                                   samples], names=["text_key", "id", "samples"])


def _whole_groups(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups, and where each begins, from rows sorted by
    their first ``keys`` columns.  At most one batch and one group are held."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        part = pa.Table.from_batches([batch])
        held = part if held is None else pa.concat_tables([held, part])
        edges = _edges(held, keys)
        if len(edges) > 1:
            yield held.slice(0, edges[-1]), edges
            held = held.slice(edges[-1])
    if held is not None:
        yield held, np.append(_edges(held, keys), held.num_rows)


def _edges(table: pa.Table, keys: int) -> np.ndarray:
    new = np.zeros(table.num_rows, dtype=bool)
    new[0] = True
    for i in range(keys):
        column = table.column(i).to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each member, the first member of its connected part."""
    roots = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        least = np.where(linked, roots, len(roots)).min(1)
        if (least == roots).all():
            return roots
        roots = least


def _compare_signatures(limit: float):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in _whole_groups(batches, 1):
            keys = table.column(1).to_numpy()
            samples = np.concatenate([c.flatten().to_numpy() for c in table.column(2).chunks]).reshape(-1, SAMPLES)
            a, b = [], []
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if end - start == 2:
                    if np.count_nonzero(samples[start] == samples[start + 1]) >= limit * SAMPLES:
                        a.append(start + 1)
                        b.append(start)
                elif end - start > 2:
                    own = samples[start:end]
                    alike = np.zeros((len(own), len(own)), dtype=np.int16)
                    for column in own.T:
                        alike += column[:, None] == column
                    roots = _roots(alike >= limit * SAMPLES)
                    other = np.flatnonzero(roots != np.arange(len(roots)))
                    a.extend((start + other).tolist())
                    b.extend((start + roots[other]).tolist())
            yield pa.record_batch([pa.array(keys[a]), pa.array(keys[b])], names=["a", "b"])
    return compare


def similar(found: np.ndarray, bounds: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows' shingle sets have at least this Jaccard similarity, as a square of booleans."""
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((rows, found))
    found, rows = found[order], rows[order]
    new = np.concatenate([[True], (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])])
    found, rows = found[new], rows[new]
    sizes = np.bincount(rows, minlength=len(bounds) - 1)
    head = np.concatenate([[True], found[1:] != found[:-1]])
    word = np.cumsum(head) - 1
    shared = np.bincount(word)[word] > 1    # a shingle of one row adds to no intersection
    rows, word = rows[shared], np.unique(word[shared], return_inverse=True)[1]
    both = np.zeros((len(sizes), len(sizes)), dtype=np.float32)
    width = 1 << 13
    cuts = np.searchsorted(word, np.arange(0, (word[-1] if len(word) else -1) + 1 + width, width))
    for start, end in zip(cuts[:-1], cuts[1:]):
        if end > start:
            has = np.zeros((len(sizes), width), dtype=np.float32)
            has[rows[start:end], word[start:end] % width] = 1
            both += has @ has.T
    # in whole numbers, so that a similarity of exactly the threshold counts
    either = sizes[:, None] + sizes - both
    alike = both >= threshold * either - 1e-6
    np.fill_diagonal(alike, False)
    return alike


def _check(threshold: float):
    """Exact links between the texts of two blocks of a group, or within one."""
    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in _whole_groups(batches, 3):
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                group = table.slice(start, end - start).combine_chunks()
                keys, place = np.unique(group.column(4).to_numpy(), return_index=True)   # repeated rows count once
                if len(keys) < 2:
                    continue
                group = group.take(place)
                parts = [shingles(d, o) for _, d, o in tb.blocks(group.column(5))]
                found = np.concatenate([f for f, _ in parts])
                bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(b) for _, b in parts]))])
                linked = similar(found, bounds, threshold)
                if group.column(1)[0] != group.column(2)[0]:
                    side = group.column(3).to_numpy()
                    linked &= side[:, None] != side
                roots = _roots(linked)
                links = linked.sum(1)
                some = links > 0
                yield pa.record_batch([pa.array(keys[some]), pa.array(keys[roots[some]]), pa.array(links[some])],
                                      names=["a", "b", "links"])
    return check


def _candidates(texts: DataFrame, threshold: float, recall: float) -> DataFrame:
    """``a, b``: links that connect all texts which some bucket shows to be alike."""
    runs = runs_needed(threshold, recall)
    per_level = runs * SPLITS
    levels = SAMPLES // per_level
    child = lambda parent, i: F.xxhash64(parent, F.lit(i), F.col("samples")[i])
    nodes = materialize(texts.select("text_key", F.explode(F.array(
        *[F.struct(F.lit(i // SPLITS).alias("run"), child(F.lit(0), i).alias("bucket")) for i in range(per_level)]))
        .alias("n")).select("text_key", "n.run", "n.bucket"), "buckets")
    leaves, together = [], []
    for level in range(1, levels + 1):
        sizes = materialize(nodes.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "sizes")
        sized = nodes.join(sizes, "bucket")
        leaves.append(sized.where(F.col("size") <= SMALL).select("bucket", "text_key"))
        if not sizes.where(F.col("size") > SMALL).limit(1).count():
            break
        large = materialize(sized.where(F.col("size") > SMALL), "large")
        if level == levels:
            together.append(large.select("bucket", "text_key"))
            break
        first = F.lit(level * per_level) + F.col("run") * SPLITS
        split = large.join(texts, "text_key").select(
            "text_key", "run", "size", F.col("bucket").alias("parent"),
            F.explode(F.transform(F.sequence(F.lit(0), F.lit(SPLITS - 1)), lambda j: F.xxhash64(
                "bucket", first + j, F.element_at("samples", (first + j + 1).cast("int"))))).alias("bucket"))
        split = materialize(split, "split")
        # Two members agree on a random sample as often as they are similar.
        dense = (split.groupBy("parent", "size", "bucket").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("parent", "size").agg(F.sum(F.col("n").cast("double") * F.col("n")).alias("pairs"))
                 .where(F.col("pairs") >= DENSE * SPLITS * F.col("size").cast("double") * F.col("size")))
        dense = materialize(dense.select("parent"), "dense")
        together.append(large.join(dense.withColumnRenamed("parent", "bucket"), "bucket").select("bucket", "text_key"))
        nodes = split.join(dense, "parent", "left_anti").select("text_key", "run", "bucket")

    slack = 3.5 * math.sqrt(threshold * (1 - threshold) / SAMPLES)   # by chance a signature shows less than is there
    small = leaves[0]
    for more in leaves[1:]:
        small = small.unionByName(more)
    small = small.join(texts, "text_key").select("bucket", "text_key", "samples")
    links = (small.repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(_compare_signatures(threshold - slack), "a bigint, b bigint"))
    for group in together:
        least = materialize(group.groupBy("bucket").agg(F.min("text_key").alias("b")), "least")
        links = links.unionByName(group.join(least, "bucket").select(F.col("text_key").alias("a"), "b"))
    return links.where("a != b").distinct()


def _classes(docs: DataFrame, threshold: float, recall: float, id_col: str, text_col: str) -> DataFrame:
    """One row per different text (``text_key``, its hash): its smallest ``id``,
    ``cluster_id``, ``class_id``, ``links`` and ``copies``."""
    prepare(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.select("id", _text_key("text").alias("text_key"), "text")
    signed = rows.select("text_key", "id", "text").mapInArrow(
        _sign, f"text_key bigint, id {docs.schema[id_col].dataType.simpleString()}, samples array<int>")
    texts = materialize(signed.groupBy("text_key").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("samples").alias("samples")), "texts")

    links = materialize(_candidates(texts.select("text_key", "samples"), threshold, recall), "candidates")
    nodes = links.select(F.col("a").alias("text_key")).unionByName(links.select(F.col("b").alias("text_key")))
    groups = materialize(connected_components(nodes, links, "text_key", "a", "b"), "groups")

    blocks = groups.groupBy("cluster_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = (groups.join(materialize(blocks, "blocks"), "cluster_id")
               .join(texts.select("text_key", "id"), "text_key")
               .withColumn("side", F.pmod(F.xxhash64("text_key", F.lit(1)), F.col("blocks")).cast("int")))
    held = members.select("text_key", F.col("id").alias("first_id"), "cluster_id", "blocks", "side")
    pieces = (rows.join(held, "text_key").where(F.col("id").eqNullSafe(F.col("first_id")))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("cluster_id", F.least("side", "other").alias("x"), F.greatest("side", "other").alias("y"),
                      "side", "text_key", "text"))
    order = ["cluster_id", "x", "y"]
    checked = materialize(pieces.repartition(*order).sortWithinPartitions(*order)
                          .mapInArrow(_check(threshold), "a bigint, b bigint, links bigint"), "links")

    found = connected_components(checked.select(F.col("a").alias("text_key")), checked.where("a != b"),
                                 "text_key", "a", "b")
    counts = checked.groupBy(F.col("a").alias("text_key")).agg(F.sum("links").alias("links"))
    classes = (texts.select("text_key", "id", "copies").join(found, "text_key", "left")
               .join(counts, "text_key", "left")
               .withColumn("cluster_id", F.coalesce("cluster_id", "text_key")))
    least = classes.groupBy("cluster_id").agg(F.min("id").alias("class_id"))
    return materialize(classes.join(least, "cluster_id").withColumn("links", F.coalesce("links", F.lit(0))), "classes")


def near_duplicate_classes(docs: DataFrame, threshold: float = SIMILARITY, recall: float = RECALL,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's class of near-duplicates and how many texts it is linked to.

    Returns one row per row of ``docs``: the id, ``class_id`` (the smallest id
    among all documents connected by links or by equal texts), ``links`` (other
    different texts with a similarity of at least ``threshold``) and ``copies``
    (rows with exactly this text, itself included).  Equal texts are one text in
    the join.  A null text is an empty one; texts without words equal each
    other; a text of fewer than five words has one shingle.  An id that is null
    stays null and names no class unless no other id is there.

    A group of near-copies is checked in blocks of 256 texts, so no task holds a
    whole group and no list of its pairs is made.
    """
    classes = _classes(docs, threshold, recall, id_col, text_col).select("text_key", "class_id", "links", "copies")
    rows = docs.select(F.col(id_col).alias("id"), _text_key(text_col).alias("text_key"))
    return rows.join(classes, "text_key").select(F.col("id").alias(id_col), "class_id", "links", "copies")


def one_per_class(docs: DataFrame, threshold: float = SIMILARITY, recall: float = RECALL,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class of near-duplicates, with all its columns: the one
    with the smallest id (see :func:`near_duplicate_classes`).  Of rows with
    that id and equal texts, any one stays."""
    classes = _classes(docs, threshold, recall, id_col, text_col)
    first = (classes.groupBy("cluster_id").agg(F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "text_key")).alias("first"))
             .select(F.col("first.id").alias("id"), F.col("first.text_key").alias("text_key")))
    copied = materialize(first, "first")
    kept = docs.join(copied, (_text_key(docs[text_col]) == copied["text_key"]) & docs[id_col].eqNullSafe(copied["id"]))
    return kept.dropDuplicates(["text_key"]).drop(copied["text_key"], copied["id"])


def _text_key(text: str | Column) -> Column:
    return F.xxhash64(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
