"""Whitening of vectors: uncorrelated components of variance one.

The covariance matrix is never formed, since squaring would cost half the
digits. Instead:

1. Every task reduces its centred rows to a triangular matrix R by blockwise QR;
   a few tasks merge these into one R with the same singular values and right
   singular vectors as all rows together.
2. Householder reflections turn R into an upper bidiagonal matrix B.
3. The differential qd algorithm with shifts (dqds) finds the singular values of
   B, small ones as accurately as large ones.
4. Twisted factorisations of B'B, shifted by each value, give its vectors; the
   reflections turn them into directions for the rows.

Steps 2 to 4 work on matrices of the vectors' length and don't depend on the
number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetric.llm.vectors import list_column, matrices, matrix, summed, whole_vectors
from cinemetric.session import table

_EPS = np.finfo(float).eps
_HUGE = 1e120


# ---------------------------------------------------------------- one small matrix

def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, upper diagonal, V) of a bidiagonal B with ``r = U B V'``, by Householder reflections."""
    a, n = r.astype(float).copy(), r.shape[1]
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        u = x / (np.abs(x).max() or 1.0)
        u[0] += np.copysign(sqrt(u @ u), u[0])
        return u / (sqrt(u @ u) or 1.0)

    for k in range(n):
        u = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k < n - 2:
            u = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ u, u)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd transform: new q and e, and the differences d."""
    d, new_q, new_e, ds = q[0] - shift, [], [], []
    for k in range(len(e)):
        ds.append(d)
        total = d + e[k]
        new_q.append(total)
        ratio = q[k + 1] / total if total else 0.0
        new_e.append(e[k] * ratio)
        d = (d * ratio if total else q[k + 1]) - shift
    return [*new_q, d], new_e, [*ds, d]


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix in falling order, by dqds.

    The differences of an unshifted transform are the inverse diagonal entries of
    (BB')^-1. The inverse of their sum is therefore a shift that never exceeds
    the smallest value left, and which approaches it quadratically.
    """
    q, e = (diagonal ** 2).tolist(), (upper ** 2).tolist()
    largest, passed, found = max([*q, *e], default=0.0), 0.0, []
    while q:
        allowed = _EPS * (passed + q[-1])
        # Dropping the last e moves values by at most e and the root of e * q.
        if (len(q) == 1 or e[-1] <= allowed and e[-1] * q[-1] <= allowed ** 2
                or passed + q[-1] + e[-1] <= _EPS ** 2 * largest):
            found.append(passed + max(q.pop(), 0.0))
            if e:
                e.pop()
            continue
        q, e, ds = _qd_step(q, e, 0.0)
        shift = 1 / sum(1 / d for d in ds) if min(ds) > 0 else 0.0
        while shift > _EPS * passed:
            shifted = _qd_step(q, e, shift)
            if min(shifted[2]) >= 0:
                q, e, passed = shifted[0], shifted[1], passed + shift
                break
            shift *= 0.5  # only rounding can bring it here
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of ``B'B - value``: from the top, from the bottom, and the twist's pivot for every place."""
    q, e, ab = diagonal ** 2, upper ** 2, diagonal[:-1] * upper
    n = len(q)
    tiny = np.finfo(float).tiny / _EPS
    top, bottom, down, up = np.empty(n), np.empty(n), np.empty(n - 1), np.empty(n - 1)
    top[0] = -value
    for k in range(n - 1):
        pivot = top[k] + q[k] or tiny
        down[k] = ab[k] / pivot
        top[k + 1] = e[k] * top[k] / pivot - value
    bottom[-1] = q[-1] - value
    for k in range(n - 2, -1, -1):
        pivot = e[k] + bottom[k + 1] or tiny
        up[k] = ab[k] / pivot
        bottom[k] = bottom[k + 1] * q[k] / pivot - value
    return down, up, top + bottom + value


def singular_vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors of an upper bidiagonal matrix, as columns, for its given squared values.

    A vector is solved from the twist with the smallest pivot. Close values give
    close vectors, so each is made orthogonal to the earlier ones; if little of
    it is left, the next twist is tried.
    """
    n, out = len(diagonal), np.zeros((len(diagonal), 0))
    for value in values:
        down, up, pivots = _twisted(diagonal, upper, float(value))
        best, most = None, 0.0
        for twist in np.argsort(np.abs(pivots), kind="stable"):
            z = np.zeros(n)
            z[twist] = 1.0
            for k in range(twist - 1, -1, -1):
                z[k] = max(-_HUGE, min(_HUGE, -down[k] * z[k + 1]))
            for k in range(twist, n - 1):
                z[k + 1] = max(-_HUGE, min(_HUGE, -up[k] * z[k]))
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= out @ (out.T @ z)
            left = float(np.linalg.norm(z))
            if left > most:
                best, most = z / left, left
            if most > 0.5:
                break
        out = np.column_stack([out, best - out @ (out.T @ best)])
        out[:, -1] /= np.linalg.norm(out[:, -1])
    return out


# ---------------------------------------------------------------- all rows

@dataclass(frozen=True)
class Whitening:
    """What turns vectors into whitened components."""

    rows: int
    sums: np.ndarray  # of the fitted whole-number vectors, by dimension
    directions: np.ndarray  # unit vectors as columns
    variances: np.ndarray  # along the directions, falling
    total: float  # variance over all dimensions

    @property
    def factors(self) -> np.ndarray:
        """Directions divided by their standard deviations; NaN where nothing varies."""
        nothing = self.variances <= self.total * len(self.sums) * _EPS ** 2
        return self.directions / np.sqrt(np.where(nothing, np.nan, self.variances))


def whole_numbers(vectors: np.ndarray, scale: int = 64, offset: int = 1_000_000) -> np.ndarray:
    """``floor(scale * c) + offset`` for every entry."""
    return np.floor(vectors * scale).astype(np.int64) + offset


def _centred(vectors: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """Differences from the mean, from exact whole numbers."""
    return (rows * whole_numbers(vectors) - sums) / rows


def _merged(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One triangular matrix for all blocks of rows, as bytes."""
    r = None
    for block in blocks:
        r = np.linalg.qr(block if r is None else np.vstack([r, block]), mode="r")
    if r is not None:
        yield pa.RecordBatch.from_pydict({"factor": [np.ascontiguousarray(r).tobytes()]})


def fit_whitening(vectors: DataFrame, column: str, length: int, components: int = 32) -> Whitening:
    """Fit on all ``vectors``, which have ``length`` entries each (see ``vectors.whole_vectors``).

    Two passes over the rows: their sums, then the triangular factors. Each task
    returns one factor. Sixteen tasks merge these, one more merges theirs.
    """
    def sums_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in matrices(batches, column):
            yield pa.RecordBatch.from_pydict({"sums": [[len(rows), *whole_numbers(rows).sum(0).tolist()]]})

    rows, *sums = summed(vectors.select(column).mapInArrow(sums_of, "sums array<long>"), "sums") or [0]
    sums = np.array(sums, np.int64)
    if not rows:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), 0.0)

    def factors_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merged(_centred(block, rows, sums) for block in matrices(batches, column))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merged(np.frombuffer(f.as_py()).reshape(-1, length) for b in batches for f in b.column("factor"))

    factors = vectors.select(column).mapInArrow(factors_of, "factor binary")
    for tasks in (16, 1):
        factors = factors.repartition(tasks).mapInArrow(merge, "factor binary")
    r = np.frombuffer(factors.first()["factor"]).reshape(-1, length)
    square = np.zeros((length, length))
    square[:len(r)] = r
    diagonal, upper, turned = bidiagonal(square)
    values = squared_singular_values(diagonal, upper)
    chosen = values[:components]
    return Whitening(rows, sums, turned @ singular_vectors(diagonal, upper, chosen), chosen / rows,
                     float(values.sum()) / rows)


def identity_error(vectors: DataFrame, column: str, fitted: Whitening) -> float:
    """Largest absolute entry of the whitened rows' covariance minus the identity, measured on all rows."""
    rows, sums, factors = fitted.rows, fitted.sums, fitted.factors
    factors = factors[:, np.isfinite(factors).all(0)]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for block in matrices(batches, column):
            white = _centred(block, rows, sums) @ factors
            total = total + white.T @ white
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"products": [total.reshape(-1).tolist()]})

    total = summed(vectors.select(column).mapInArrow(products, "products array<double>"), "products")
    k = factors.shape[1]
    return float(np.abs(np.array(total).reshape(k, k) / rows - np.eye(k)).max()) if total else 0.0


def with_components(vectors: DataFrame, column: str, fitted: Whitening) -> DataFrame:
    """``vectors`` without ``column``, with ``whitened`` (array of doubles) and ``deviation``.

    ``deviation`` is the sum over dimensions of (rows * x - sums)^2, a whole number; null
    if it doesn't fit 64 bits. A component along which nothing varies is NaN.
    """
    rows, sums, factors = fitted.rows, fitted.sums, fitted.factors
    others = [c for c in vectors.columns if c not in (column, "whitened", "deviation")]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = rows * whole_numbers(matrix(batch, column)) - sums
            fits = (apart.astype(float) ** 2).sum(1) < 2.0 ** 62
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in others], list_column(apart / rows @ factors),
                 pa.array((apart ** 2).sum(1), mask=~fits)], names=[*others, "whitened", "deviation"])

    schema = vectors.select(*others).schema.add("whitened", T.ArrayType(T.DoubleType())).add("deviation", T.LongType())
    return vectors.select(*others, column).mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding, one row for each."""
    vectors, length = whole_vectors(table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    fitted = fit_whitening(vectors, "embedding", length)
    error = identity_error(vectors, "embedding", fitted) if fitted.rows else 0.0
    shares = F.array(*[F.lit(float(v / fitted.total if fitted.total else 0.0)) for v in fitted.variances]
                     or [F.lit(0.0)])
    rows = with_components(vectors, "embedding", fitted).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "value"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.rows).cast("long").alias("n"),
                       "deviation", F.nanvl("value", F.lit(None).cast("double")).alias("whitened"),
                       F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
