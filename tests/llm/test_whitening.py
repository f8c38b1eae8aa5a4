from __future__ import annotations

import numpy as np
import pytest

from lumahash.llm import whitening


@pytest.mark.parametrize("size", [5, 40, 150])
def test_eigenvectors_from_products_alone(size):
    rng = np.random.default_rng(size)
    turned = np.linalg.qr(rng.normal(size=(size, size)))[0]
    values = np.linspace(100, 50, size)     # close together, which is the hard case
    matrix = turned * values @ turned.T
    found, vectors = whitening.leading_eigenvectors(lambda v: matrix @ v, size, 16)
    k = min(16, size)
    assert np.allclose(found, values[:k], rtol=0, atol=1e-11)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11
    assert np.allclose(np.abs((turned[:, :k] * vectors).sum(0)), 1, atol=1e-9)


def test_equals_a_dense_decomposition(spark):
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(700, 20)) * np.linspace(2, 0.2, 20)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(1000 + i, data[4].tolist()) for i in range(300)]   # copies count once
    odd = [(2000, None), (2001, []), (2002, [None] + [0.0] * 19), (2003, [float("nan")] + [0.0] * 19),
           (2004, [float("-inf")] + [0.0] * 19), (2005, [1.0] * 3), (None, data[5].tolist()), (7, data[7].tolist())]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id bigint, embedding array<float>, component int").repartition(4)
    got = whitening.whiten(table).collect()

    kept = [(i, v) for i, v in rows + odd[-2:]]
    x = np.floor(64 * np.array([v for _, v in kept], dtype=float)).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    want = (x - sums / n) @ vectors / np.sqrt(values)
    assert len(got) == 16 * len(kept)
    by_id = {}
    for r in got:
        by_id.setdefault((r["vec_id"], r["component"]), []).append(r)
    signs = [np.sign(by_id[0, c + 1][0]["whitened"] * want[0, c]) for c in range(16)]
    for (i, _), row, exact in zip(kept, want, ((n * x - sums) ** 2).sum(1).tolist()):
        for c in range(16):
            r = by_id[i, c + 1].pop()
            assert r["n"] == n and int(r["deviation"]) == exact and r["identity_error"] < 1e-10
            assert abs(r["whitened"] * signs[c] - row[c]) < 1e-8
            assert abs(r["explained"] - values[c] / np.trace(np.cov(distinct.T, bias=True))) < 1e-12


def test_nothing_to_whiten(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(5)], schema)      # varies in one direction only
    assert {r["component"] for r in whitening.whiten(line).collect()} == {1}
