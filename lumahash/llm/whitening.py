"""Whitening of vectors by the leading eigenvectors of their covariance.

The eigenvectors come from a block Jacobi-Davidson method.  The covariance is
never formed: its product with a few vectors is one distributed pass over the
data, centred before anything is multiplied.  Each round takes the best
eigenvectors of the space searched so far (Rayleigh-Ritz), locks those whose
residual has reached double precision, and widens the space by a correction for
each of the others, from a projected equation that a few MINRES steps solve.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumahash.runtime import materialize, prepare

COMPONENTS = 16
STEPS_PER_UNIT = 64     # values are rounded down to this fraction of one
SHIFT = 1_000_000       # and moved by so much, which keeps them positive
PRECISION = 1e-13       # residual at which an eigenvector is done, relative to the largest eigenvalue
CORRECTION_STEPS = 6    # MINRES steps per correction
_BLOCK = 4096

Product = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Whitening:
    """What is learned from the distinct vectors: their number and sums, and per
    component a unit eigenvector (a column), its eigenvalue and share of the variance."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float   # largest deviation of the whitened covariance from the identity

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n


def _minres(apply: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``apply(t) = right`` for every column, by MINRES
    with one joint product per step."""
    norm = lambda v: np.sqrt((v * v).sum(0))
    size = norm(right)
    live = size > 0
    now, before = right / np.where(live, size, 1), np.zeros_like(right)
    along = np.zeros((2, *right.shape))     # the last two search directions
    found, rest, beta = np.zeros_like(right), size.copy(), np.zeros_like(size)
    turn = np.array([[1.0, 0.0], [1.0, 0.0]])[:, :, None] * np.ones_like(size)     # the last two rotations (cosine, sine)
    for _ in range(steps):
        image = apply(now) - beta * before
        alpha = (now * image).sum(0)
        image = image - alpha * now
        after = norm(image)
        # The new column of the tridiagonal matrix, turned by the two rotations before.
        far = turn[1, 1] * beta
        mid = turn[1, 0] * beta
        near = turn[0, 0] * mid + turn[0, 1] * alpha
        last = -turn[0, 1] * mid + turn[0, 0] * alpha
        length = np.hypot(last, after)
        good = live & (length > 0)
        cos, sin = np.where(good, last, 1) / np.where(good, length, 1), np.where(good, after, 0) / np.where(good, length, 1)
        direction = (now - near * along[0] - far * along[1]) / np.where(good, length, 1)
        found += np.where(good, cos * rest, 0) * direction
        rest = -sin * rest
        along = np.stack([direction, along[0]])
        turn = np.stack([np.stack([cos, sin]), turn[0]])
        live = good & (after > 1e-14 * np.abs(length))
        before, now, beta = now, np.where(live, image / np.where(live, after, 1), 0), np.where(live, after, 0)
        if not live.any():
            break
    return found


def leading_eigenvectors(product: Product, size: int, count: int, precision: float = PRECISION) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix and their eigenvectors (as
    columns), from products with it alone."""
    count = min(count, size)
    rng = np.random.default_rng(11)
    basis = np.linalg.qr(rng.normal(size=(size, min(size, count + 4))))[0]
    image = product(basis)
    best, stalled = np.inf, 0
    while True:
        values, turned = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        values, turned = values[::-1], turned[:, ::-1]
        ritz, mapped = basis @ turned, image @ turned
        residual = (mapped - ritz * values)[:, :count]
        left = np.sqrt((residual ** 2).sum(0)) / max(abs(values[0]), np.finfo(float).tiny)
        open_ = left > precision
        # Rounding may end progress just short of the goal.
        stalled = stalled + 1 if best < 100 * precision and left.max() > 0.5 * best else 0
        best = min(best, left.max())
        if not open_.any() or stalled > 3:
            return values[:count], ritz[:, :count]
        if basis.shape[1] >= size:      # nothing is left to search: products anew, free of what rounding has added up
            basis = np.linalg.qr(ritz)[0]
            image = product(basis)
            continue
        if basis.shape[1] + open_.sum() > max(4 * count, 32):
            basis, image = ritz[:, :2 * count], mapped[:, :2 * count]
        locked, shifts = ritz[:, :count], values[:count][open_]
        outside = lambda v: v - locked @ (locked.T @ v)
        wider = _minres(lambda v: outside(product(outside(v)) - shifts * outside(v)), -outside(residual[:, open_]), CORRECTION_STEPS)
        for _ in range(2):
            wider = wider - basis @ (basis.T @ wider)
            wider /= np.maximum(np.sqrt((wider ** 2).sum(0)), np.finfo(float).tiny)
        left_vectors, strength, _ = np.linalg.svd(wider, full_matrices=False)
        new = left_vectors[:, strength > 1e-8][:, :size - basis.shape[1]]
        if not new.shape[1]:
            new = rng.normal(size=(size, 1))
        new = new - basis @ (basis.T @ new)
        new = np.linalg.qr(new)[0]
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])


def _whole_numbers(column: pa.Array, size: int) -> np.ndarray:
    """The vectors of a column as rows of whole numbers."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return np.floor(STEPS_PER_UNIT * values).astype(np.int64) + SHIFT


def _summed(fit: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> np.ndarray:
    """Sum of ``part(vectors)`` over blocks of the stored vectors: the blocks of
    a task first, then in a shuffle; one row per entry comes back."""
    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            raw = b"".join(batch.column(0).to_pylist())
            vectors = np.frombuffer(raw, dtype=np.int64).reshape(-1, size)
            for at in range(0, len(vectors), _BLOCK):
                total = total + part(vectors[at:at + _BLOCK])
        if np.ndim(total):
            yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["entry", "value"])

    rows = fit.mapInArrow(sums, f"entry bigint, value {kind}").groupBy("entry").agg(F.sum("value").alias("value"))
    found = rows.toPandas().sort_values("entry")
    return found["value"].to_numpy()


def _usable(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Rows with a whole vector of finite numbers, and the vectors' size."""
    value = F.col(column)
    finite = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = vectors.where(value.isNotNull() & (F.size(value) > 0) & finite)
    sizes = whole.groupBy(F.size(value).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return (whole.where(F.size(value) == sizes["size"]), sizes["size"]) if sizes else (whole, 0)


def fit(vectors: DataFrame, components: int = COMPONENTS, column: str = "embedding") -> Whitening | None:
    """Learn the whitening from every distinct vector of whole numbers (see
    :func:`whiten`), each counted once.  None without any vector that varies."""
    prepare(vectors.sparkSession)
    usable, size = _usable(vectors, column)
    if not size:
        return None

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.unique(_whole_numbers(batch.column(0), size), axis=0)
            yield pa.record_batch([pa.array([row.tobytes() for row in x], pa.binary())], names=["x"])

    distinct = materialize(usable.select(column).mapInArrow(pack, "x binary").distinct(), "vectors")
    n = distinct.count()
    sums = _summed(distinct, lambda x: x.sum(0), size, "bigint")
    centred = lambda x: (n * x - sums) / n
    trace = float(_summed(distinct, lambda x: np.array([(centred(x) ** 2).sum() / n]), size, "double")[0])
    if not trace:
        return None

    def product(v: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return c.T @ (c @ v)
        return _summed(distinct, part, size, "double").reshape(v.shape) / n

    values, directions = leading_eigenvectors(product, size, components)
    real = values > 1e-12 * values[0]   # directions without variance cannot be scaled to one
    values, directions = values[real], directions[:, real]
    scaled = directions / np.sqrt(values)
    error = np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max()
    return Whitening(n, sums, directions, values, values / trace, float(error))


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Each vector's coordinates along the leading components of the table, scaled to unit variance.

    Every entry c becomes the whole number floor(64 c) + 1,000,000 first, and
    the components are fitted to the distinct vectors of such numbers.  Returns
    one row per row and component: the id, ``component`` (from 1, by falling
    variance), ``n`` (distinct vectors), ``deviation`` (the exact sum over
    dimensions of (n x - sum)^2), ``whitened``, ``explained`` (the component's
    share of the variance) and ``identity_error`` (how far the whitened
    covariance is from the identity, at most).

    Null vectors, vectors that hold nulls or non-finite numbers, and vectors of
    an unusual size take no part.  Directions without variance are left out, so
    a table whose vectors are all equal, or an empty one, gives no rows.
    Repeated rows are each returned; ids may be null; other columns are not read.
    """
    id_type = vectors.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {id_type}, component int, n bigint, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    learned = fit(vectors, components, column)
    if learned is None:
        return vectors.sparkSession.createDataFrame([], schema)
    k = len(learned.values)
    scaled = learned.vectors / np.sqrt(learned.values)
    usable, size = _usable(vectors, column)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                part = batch.slice(at, _BLOCK)
                x = _whole_numbers(part.column(1), size)
                apart = learned.n * x - learned.sums
                if len(x) and float(np.abs(apart).max()) ** 2 * size < 2 ** 62:
                    deviation = pa.array((apart * apart).sum(1)).cast(pa.decimal128(38, 0))
                else:   # beyond 64 bits, in whole numbers of any size
                    deviation = pa.array([sum(v * v for v in row) for row in apart.tolist()], pa.decimal128(38, 0))
                row = pa.array(np.repeat(np.arange(len(x)), k))
                same = lambda value: pa.array(np.full(len(x) * k, value))
                yield pa.record_batch([
                    part.column(0).take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), same(learned.n),
                    deviation.take(row), pa.array((apart / learned.n @ scaled).ravel()),
                    pa.array(np.tile(learned.explained, len(x))), same(learned.identity_error)],
                    names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.select(id_col, column).mapInArrow(project, schema)
