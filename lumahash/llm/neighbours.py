"""Approximate nearest neighbours by cosine, over a neighbour graph.

NN-descent: a neighbour of a neighbour is probably a neighbour.  Every vector
starts with a few guesses; in each round the members of each neighbourhood are
compared with each other and every vector keeps the nearest it has heard of,
until the lists hardly change.  Two members that have met before are not
compared again.  Queries walk the finished graph greedily: they visit the
neighbours of the best vectors found so far until all of these have been
visited.

Rounds move vectors in one byte per component.  Final scores are taken from the
original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumahash.llm.textbytes import mix
from lumahash.runtime import checkpoint_root, materialize, prepare

DEGREE = 32         # neighbours kept per vector
SETTLED = 0.1       # share of new neighbours in a round that ends the search for more
LINES = 3           # random lines along which the first guesses are made
CHUNK = 512         # vectors compared for the first guesses
TOLD = 6            # news that a member of a neighbourhood gets from each
BEAM = 250          # best vectors that a query keeps and visits
CHECKED = 100       # best vectors of the walk that are scored exactly

_LISTS = "node bigint, near array<bigint>, score array<float>"
_MET = "node bigint, member bigint, fresh boolean, worst float, code binary, draw bigint"


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Complete groups of rows with an equal first column, and their bounds."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        part = pa.Table.from_batches([batch])
        held = part if held is None else pa.concat_tables([held, part])
        key = held.column(0).to_numpy()
        edges = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1])
        if len(edges) > 1:
            yield held.slice(0, edges[-1]), edges
            held = held.slice(edges[-1])
    if held is not None:
        yield held, np.array([0, held.num_rows])


def _codes(column) -> np.ndarray:
    """Unit vectors, nearly, from their stored form: a scale and one byte per component."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(column.buffers()[2], np.uint8)[ends[0]:ends[-1]].reshape(len(column), -1)
    return raw[:, 4:].view(np.int8).astype(np.float32) * np.ascontiguousarray(raw[:, :4]).view(np.float32)


def _pack(vectors: np.ndarray) -> list[bytes]:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = (np.abs(unit).max(1, keepdims=True) / 127).astype(np.float32)
    return [s.tobytes() + c.tobytes() for s, c in zip(scale, np.rint(unit / scale).astype(np.int8))]


def _best(node: np.ndarray, near: np.ndarray, score: np.ndarray, known: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """The ``most`` best different neighbours of each node, nearest first; of a
    neighbour heard of twice the ``known`` entry stays."""
    order = np.lexsort((~known, near, node))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(node[order]) != 0) | (np.diff(near[order]) != 0)
    order = order[new]
    order = order[np.lexsort((near[order], -score[order], node[order]))]
    order = order[_rank(node[order]) < most]
    return node[order], near[order], score[order], known[order]


def _rank(key: np.ndarray) -> np.ndarray:
    """Place of each entry, from 0, among its neighbours with an equal key."""
    head = np.flatnonzero(np.diff(key, prepend=key[:1] - 1))
    return np.arange(len(key)) - np.repeat(head, np.diff(head, append=len(key)))


def _lists(node: np.ndarray, near: np.ndarray, score: np.ndarray, most: int) -> pa.RecordBatch:
    """One row per node with its ``most`` best different neighbours, nearest first."""
    node, near, score, _ = _best(node, near, score, np.zeros(len(node), dtype=bool), most)
    head = np.flatnonzero(_rank(node) == 0)
    ends = pa.array(np.append(head, len(node)).astype(np.int32))
    return pa.record_batch([pa.array(node[head]), pa.ListArray.from_arrays(ends, pa.array(near)),
                            pa.ListArray.from_arrays(ends, pa.array(score.astype(np.float32)))],
                           names=["node", "near", "score"])


def _merge(most: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in _groups(batches):
            near, score, code = (table.column(i).combine_chunks() for i in (1, 2, 3))
            size, own = near.value_lengths().to_numpy(), code.is_valid()
            node, near, score, known = _best(np.repeat(table.column(0).to_numpy(), size), near.flatten().to_numpy(), score.flatten().to_numpy(),
                                             np.repeat(own.to_numpy(zero_copy_only=False), size), most)
            nodes = table.column(0).filter(own).combine_chunks()
            ends = pa.array(np.append(0, np.searchsorted(node, nodes.to_numpy(), side="right")).astype(np.int32))
            yield pa.record_batch([nodes, *[pa.ListArray.from_arrays(ends, pa.array(x)) for x in (near, score, ~known)], code.filter(own)],
                                  names=["node", "near", "score", "fresh", "code"])
    return merge


def _merged(lists: DataFrame, news: DataFrame, most: int) -> DataFrame:
    """``lists`` (``node, near, score, code``) with the ``news`` for their nodes;
    ``fresh`` tells which neighbours were not listed before."""
    both = lists.select("node", "near", "score", "code").unionByName(news.withColumn("code", F.lit(None).cast("binary")))
    return both.repartition("node").sortWithinPartitions("node").mapInArrow(_merge(most), f"{_LISTS}, fresh array<boolean>, code binary")


def _places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every vector's place on each random line."""
    for batch in batches:
        if batch.num_rows:
            unit = _codes(batch.column(1))
            for line in range(LINES):
                place = unit @ np.random.default_rng(line).normal(size=unit.shape[1])
                yield pa.record_batch([*batch.columns, pa.array(np.full(len(unit), line, np.int32)), pa.array(place.astype(np.float64))],
                                      names=["node", "code", "line", "place"])


def _first_guesses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nearest within chunks of rows that lie close on one random line."""
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK):
            part = batch.slice(max(0, min(start, batch.num_rows - CHUNK)), CHUNK)
            nodes, unit = part.column(0).to_numpy(), _codes(part.column(1))
            alike = unit @ unit.T
            alike[nodes[:, None] == nodes] = -2     # where one line ends and the next begins, a node may come twice
            best = np.argsort(-alike, axis=1)[:, :DEGREE]
            score = np.take_along_axis(alike, best, 1)
            row, which = np.nonzero(score > -1.5)
            yield _lists(nodes[row], nodes[best[row, which]], score[row, which], DEGREE)


def _named(turn: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tell the neighbours of each node that it names them.  Of many that name
    the same one, ``DEGREE`` drawn at random are enough."""
    def named(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, fresh = batch.column(1), batch.column(2).flatten().to_numpy(zero_copy_only=False)
            row, to = np.repeat(np.arange(len(near)), near.value_lengths().to_numpy()), near.flatten().to_numpy()
            node = batch.column(0).to_numpy()[row]
            draw = (mix(node.view(np.uint64) + mix(to.view(np.uint64) + np.uint64(turn))) >> np.uint64(1)).view(np.int64)
            order = np.lexsort((draw, to))
            rank = _rank(to[order])
            crowded = np.isin(to[order], to[order][rank == DEGREE])
            keep = rank < DEGREE
            order, crowded = order[keep], crowded[keep]
            worst, code = (batch.column(i).take(pa.array(row[order])) for i in (3, 4))
            yield pa.record_batch([pa.array(to[order]), pa.array(node[order]), pa.array(fresh[order] | crowded), worst, code, pa.array(draw[order])],
                                  names=["node", "member", "fresh", "worst", "code", "draw"])
    return named


def _introduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the members of each neighbourhood that have not met; tell each
    its nearest ones if they are better than what it has."""
    for table, edges in _groups(batches):
        member, fresh, worst, draw = (table.column(i).to_numpy() for i in (1, 2, 3, 5))
        unit = _codes(table.column(4))
        a, b, scores = [], [], []
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
            most = int(np.searchsorted(draw[start:end], 0)) + DEGREE    # all that the node names, and some that name it
            new = fresh[start:end] | ((draw[start:end] >= 0) & (end - start > most))
            new, end = new[:most], min(end, start + most)
            if not new.any():
                continue
            own, who = unit[start:end], member[start:end]
            alike = own @ own.T
            alike[(who[:, None] == who) | ~(new[:, None] | new)] = -2
            best = np.argpartition(-alike, min(TOLD, end - start - 1), axis=1)[:, :TOLD]
            score = np.take_along_axis(alike, best, 1)
            news, which = np.nonzero(score > np.maximum(worst[start:end, None], -1.5))
            a.append(start + news)
            b.append(start + best[news, which])
            scores.append(score[news, which])
        if a:
            yield _lists(member[np.concatenate(a)], member[np.concatenate(b)], np.concatenate(scores), DEGREE)


def _fresh(lists: DataFrame) -> tuple[int, int]:
    """How many neighbours are new in ``lists``, and how many there are."""
    new = F.size(F.filter("fresh", lambda x: x))
    return lists.agg(F.coalesce(F.sum(new), F.lit(0)), F.coalesce(F.sum(F.size("fresh")), F.lit(0))).first()


def neighbour_graph(codes: DataFrame) -> DataFrame:
    """``node, near, score`` from ``node, code``: each vector's nearest found."""
    guesses = (codes.mapInArrow(_places, "node bigint, code binary, line int, place double").repartitionByRange("line", "place")
               .sortWithinPartitions("line", "place").select("node", "code").mapInArrow(_first_guesses, _LISTS))
    alone = codes.select("node", F.expr("cast(array() as array<bigint>)").alias("near"),
                         F.expr("cast(array() as array<float>)").alias("score"), "code")
    graph = materialize(_merged(alone, guesses, DEGREE), "graph")
    worst = F.when(F.size("near") >= DEGREE, F.element_at("score", -1)).otherwise(F.lit(-2.0)).cast("float").alias("worst")
    for turn in count():
        named = graph.select("node", "near", "fresh", worst, "code").mapInArrow(_named(turn), _MET)
        met = (graph.select("node", F.explode(F.arrays_zip("near", "fresh")).alias("to"))
               .select("node", F.col("to.near").alias("member"), F.col("to.fresh").alias("fresh"))
               .join(graph.select(F.col("node").alias("member"), worst, "code"), "member")
               .select("node", "member", "fresh", "worst", "code", F.lit(-1).cast("bigint").alias("draw")))
        news = met.unionByName(named).repartition("node").sortWithinPartitions("node", "draw").mapInArrow(_introduce, _LISTS)
        graph = materialize(_merged(graph, news, DEGREE), "graph")
        new, listed = _fresh(graph)
        if new <= SETTLED * listed:
            return graph.select("node", "near", "score")


def _visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Score the neighbours of a visited node for the query that visits it."""
    for batch in batches:
        if not batch.num_rows:
            continue
        queries, nodes = batch.column(0).to_numpy(), batch.column(2)
        unit, around = _codes(batch.column(1)), _codes(batch.column(3).flatten())
        row = np.repeat(np.arange(len(queries)), nodes.value_lengths().to_numpy())
        yield _lists(queries[row], nodes.flatten().to_numpy(), np.einsum("ij,ij->i", unit[row], around), BEAM)


def search(queries: DataFrame, codes: DataFrame, graph: DataFrame) -> DataFrame:
    """Walk the graph from each query's own node: ``node, near, score`` with
    the best vectors found.  ``queries`` has ``node, code``."""
    around = (graph.select("node", F.explode("near").alias("member")).join(codes.withColumnRenamed("node", "member"), "member")
              .groupBy(F.col("node").alias("at")).agg(F.collect_list("member").alias("members"), F.collect_list("code").alias("codes")))
    # Every hop reads these DEGREE neighbours of each node; kept in place by node, they are dealt out once.
    parts = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    around = around.repartition(parts, "at").sortWithinPartitions("at").persist()
    around.count()
    checkpoint_root(codes.sparkSession)
    best = queries.select("node", F.array("node").alias("near"), F.array(F.lit(1.0).cast("float")).alias("score"),
                          F.array(F.lit(True)).alias("fresh"), "code")
    while True:
        # All that was in the list before has been visited.
        ahead = (best.select("node", "code", F.explode(F.arrays_zip("near", "fresh")).alias("to")).where("to.fresh")
                 .select("node", "code", F.col("to.near").alias("at")))
        seen = ahead.join(around, "at").select("node", "code", "members", "codes").mapInArrow(_visit, _LISTS)
        best = _merged(best, seen, BEAM).checkpoint()
        if not _fresh(best)[0]:
            around.unpersist()
            return best.select("node", "near", "score")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The k nearest other rows found for each query by cosine.

    ``queries`` holds ids of rows of ``vectors``.  Returns ``query_id, rank``
    (from 1), ``vec_id`` and ``score``, nearest first and ties to the smaller
    id; with fewer other rows, all of them.  Rows whose id or vector is null,
    or whose vector is empty, all zeros or holds a null or non-finite
    component, take no part; all others must have the same length.  Equal
    vectors are one node of the graph, and a repeated id with an equal vector
    is one row.
    """
    prepare(vectors.sparkSession)
    value = F.transform(vector_col, lambda x: x.cast("double"))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), value.alias("vector")).where(
        F.col("id").isNotNull() & F.coalesce(F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))
        & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False)))
    rows = materialize(rows.distinct().withColumn("same", F.xxhash64("vector")), "vectors")
    # The k + 1 smallest ids stand for all rows with an equal vector: no query needs more.
    firsts = Window.partitionBy("same").orderBy("id")
    few = materialize(rows.select("same", "id").withColumn("n", F.row_number().over(firsts)).where(F.col("n") <= k + 1), "few")
    nodes = rows.join(few.where("n = 1").select("id", "same"), ["id", "same"]).select(F.col("id").alias("node"), "same", "vector")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
                yield pa.record_batch([batch.column(0), pa.array(_pack(unit), pa.binary())], names=["node", "code"])

    codes = materialize(nodes.select("node", "vector").mapInArrow(encode, "node bigint, code binary"), "codes")
    graph = neighbour_graph(codes)

    asked = (rows.join(queries.select(F.col(id_col).cast("bigint").alias("id")).distinct(), "id")
             .select(F.col("id").alias("query_id"), "same", F.col("vector").alias("query")))
    start = asked.select("same").distinct().join(few.where("n = 1"), "same").select(F.col("id").alias("node"), "same")
    start = materialize(start.join(codes, "node"), "queries")
    found = search(start.select("node", "code"), codes, graph)
    # The query's own node stands for its equal vectors, so it is a candidate as well.
    near = found.select("node", F.explode(F.array_union(F.array("node"), F.slice("near", 1, CHECKED))).alias("to"))
    pairs = near.join(start.select("node", "same"), "node").select("same", "to").join(asked, "same").select("query_id", "query", "to")
    size = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x))
    dot = F.aggregate(F.zip_with("query", "vector", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    scored = pairs.join(nodes.withColumnRenamed("node", "to"), "to").select(
        "query_id", "same", (dot / (size("query") * size("vector"))).alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")   # at most CHECKED * (k + 1) rows each
    return (scored.join(few.select("same", F.col("id").alias("vec_id")), "same").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
