from __future__ import annotations

import numpy as np

from lumahash.llm import neighbours


def exact(rows, queries, k=5):
    ids = np.array([i for i, _ in rows])
    unit = np.array([v for _, v in rows], dtype=float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    out = {}
    for q in queries:
        score = unit @ unit[ids == q][0]
        order = [i for i in np.lexsort((ids, -score.round(12))) if ids[i] != q][:k]
        out[q] = ids[order].tolist()
    return out


def test_recall_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=16).astype(np.float32).tolist()) for i in range(900)]
    rows += [(1000 + i, rows[7][1]) for i in range(20)]       # copies of one vector: ties go to the smaller ids
    bad = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] + [1.0] * 15), (2003, [None] + [1.0] * 15), (None, rows[0][1])]
    table = spark.createDataFrame(rows + bad + rows[:3], "vec_id bigint, embedding array<float>")
    asked = [i for i, _ in rows if i % 50 == 0 or i == 7]
    got = neighbours.nearest(table, spark.createDataFrame([(i,) for i in asked + [2000]], "vec_id bigint")).collect()
    want = exact(rows, asked)
    found = {q: [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] for q in asked}
    assert len(got) == 5 * len(asked) and found[7] == want[7] == [1000, 1001, 1002, 1003, 1004]
    assert sum(len(set(found[q]) & set(want[q])) for q in asked) >= 0.9 * 5 * len(asked)


def test_few_rows_give_all_candidates(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = sorted((r["query_id"], r["rank"], r["vec_id"]) for r in neighbours.nearest(table, table.where("vec_id = 1")).collect())
    assert got == [(1, 1, 2), (1, 2, 3)]
    assert neighbours.nearest(table.limit(0), table).count() == 0


def test_walk_goes_on_until_nothing_is_left_to_visit(spark):
    angle = np.arange(9) * 0.1
    codes = neighbours._pack(np.stack([np.cos(angle), np.sin(angle)], axis=1))
    codes = spark.createDataFrame([(i, bytearray(code)) for i, code in enumerate(codes)], "node bigint, code binary")
    chain = spark.createDataFrame([(i, [i + 1], [0.9]) for i in range(8)], "node bigint, near array<bigint>, score array<float>")
    found = neighbours.search(codes.where("node = 0"), codes, chain).first()
    assert found["near"] == list(range(9))


def test_graph_is_good_after_few_jobs(spark):
    rng = np.random.default_rng(3)
    unit = rng.normal(size=(8000, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    codes = spark.createDataFrame([(i, bytearray(code)) for i, code in enumerate(neighbours._pack(unit))], "node bigint, code binary")
    spark.sparkContext.setJobGroup("graph", "neighbour graph")
    try:
        graph = {r["node"]: r["near"] for r in neighbours.neighbour_graph(codes).collect()}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    alike = unit[::50] @ unit.T
    alike[np.arange(160), np.arange(0, 8000, 50)] = -2
    nearest = np.argsort(-alike, axis=1)[:, :5]
    held = np.mean([len(set(graph[50 * i]) & set(n.tolist())) / 5 for i, n in enumerate(nearest)])
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("graph"))
    assert held >= 0.9 and jobs <= 60, (held, jobs)
