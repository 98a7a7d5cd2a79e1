"""Whitening of embeddings: centred, decorrelated and scaled to unit variance.

Spark adds up the covariance over all vectors. Only that square matrix reaches
the driver, whose size depends on the vector length and not on the row count.
Its leading eigenvectors come from a Householder reduction to tridiagonal form,
Sturm-count bisection for the eigenvalues and inverse iteration for the vectors.
The projection is then broadcast and applied where the vectors lie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.text import read

COMPONENTS = 32
EPS = float(np.finfo(float).eps)
#: A direction with less than this part of the largest variance is constant but for rounding.
LEAST_VARIANCE = 1e-11
#: Eigenvalues closer than this part of the matrix norm share a cluster, whose vectors are made orthogonal.
CLUSTER = 1e-3


@dataclass(frozen=True)
class Whitening:
    """``(n * x - sums) / n @ projection`` is the whitened form of a vector ``x``."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.projection


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and orthogonal ``q`` with ``matrix = q @ T @ q.T``, by Householder reflections."""
    a, q = matrix.copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, largest first, each bisected to the last bit."""
    radius = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    norm = float((np.abs(diagonal) + radius).max()) or 1.0
    low, high = np.full(count, (diagonal - radius).min() - EPS * norm), np.full(count, (diagonal + radius).max() + EPS * norm)
    rank = len(diagonal) - 1 - np.arange(count)
    while True:
        middle = (low + high) / 2
        if not ((low < middle) & (middle < high)).any():
            return middle
        pivot, below = diagonal[0] - middle, np.zeros(count, int)
        for k in range(len(diagonal)):
            if k:
                pivot = diagonal[k] - middle - off[k - 1] ** 2 / pivot
            pivot = np.where(np.abs(pivot) < EPS * EPS * norm, -EPS * EPS * norm, pivot)
            below += pivot < 0
        low, high = np.where(below <= rank, middle, low), np.where(below <= rank, high, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solution of a tridiagonal system by elimination with row exchanges; pivots of zero count as ``tiny``."""
    n = len(diagonal)
    rows = np.zeros((n, 3))
    current, b = [diagonal[0], off[0] if n > 1 else 0.0, 0.0], right.copy()
    for k in range(n - 1):
        below = [off[k], diagonal[k + 1], off[k + 1] if k + 2 < n else 0.0]
        if abs(below[0]) > abs(current[0]):
            current, below = below, current
            b[k], b[k + 1] = b[k + 1], b[k]
        current[0] = current[0] or tiny
        factor = below[0] / current[0]
        rows[k] = current
        b[k + 1] -= factor * b[k]
        current = [below[1] - factor * current[1], below[2] - factor * current[2], 0.0]
    rows[-1] = [current[0] or tiny, 0.0, 0.0]
    x = np.zeros(n + 2)
    for k in range(n - 1, -1, -1):
        x[k] = (b[k] - rows[k, 1] * x[k + 1] - rows[k, 2] * x[k + 2]) / rows[k, 0]
    return x[:n]


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors (columns) of a tridiagonal matrix for its eigenvalues in falling order, by inverse iteration."""
    norm = max(float(np.abs(diagonal).max()), float(np.abs(off).max(initial=0.0))) or 1.0
    rng = np.random.default_rng(0)
    found, first, shift = np.zeros((len(diagonal), len(values))), 0, np.inf
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * norm:
            first = k
        shift = min(value, shift - 4 * EPS * norm)
        x = rng.standard_normal(len(diagonal))
        for _ in range(4):
            x = _solve(diagonal - shift, off, x / np.linalg.norm(x), EPS * norm)
            for _ in range(2):
                x /= np.linalg.norm(x)
                x -= found[:, first:k] @ (found[:, first:k].T @ x)
        found[:, k] = x / np.linalg.norm(x)
    return found


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, largest first, and their unit eigenvectors as columns."""
    diagonal, off, q = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, min(count, len(matrix)))
    return values, q @ eigenvectors(diagonal, off, values)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def _totals(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of ``part``, which turns a block of vectors into a flat array: added up per task, then by Spark."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                block = part(_matrix(batch["vector"], width))
                total = block if total is None else total + block
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "total"])

    cells = vectors.mapInArrow(add, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    out = np.zeros(len(cells))
    out[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    return out


def usable(column: str) -> F.Column:
    """True for vectors that are not null and hold finite numbers only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.col(column).isNotNull() & F.forall(column, finite)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of the array column ``vector``, which holds finite numbers of one length; None without any value.

    Directions without variance have no whitened form, so there may be fewer
    ``components``. Sums of whole numbers are exact below 2^53. The identity
    error is measured on the whitened vectors themselves.
    """
    vectors = vectors.select("vector")
    first = vectors.select(F.size("vector").alias("width")).first()
    if first is None or first.width < 1:
        return None
    width = first.width
    totals = _totals(vectors, width, lambda x: np.append(x.sum(axis=0), len(x)))
    n, sums = int(totals[-1]), totals[:-1]

    def products(x: np.ndarray) -> np.ndarray:
        centred = (n * x - sums) / n
        return (centred.T @ centred).ravel()

    covariance = _totals(vectors, width, products).reshape(width, width) / n
    values, directions = leading_components((covariance + covariance.T) / 2, components)
    kept = values > LEAST_VARIANCE * max(values[0], 0.0)
    values, projection = values[kept], directions[:, kept] / np.sqrt(values[kept])
    model = Whitening(n, sums, values, projection, values / np.trace(covariance) if len(values) else values, 0.0)
    if not len(values):
        return model

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = model.apply(x)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    totals = _totals(vectors, width, whitened_products) / n
    mean, square = totals[:len(values)], totals[len(values):].reshape(len(values), -1)
    error = np.abs(square - np.outer(mean, mean) - np.eye(len(values))).max()
    return Whitening(n, sums, values, projection, model.explained, float(error))


def one_length(vectors: DataFrame) -> DataFrame:
    """The rows whose ``vector`` has the most frequent length (of equally frequent ones, the greatest); empty vectors go."""
    widths = vectors.where(F.size("vector") > 0).groupBy(F.size("vector").alias("width")).count()
    width = widths.orderBy(F.desc("count"), F.desc("width")).first()
    return vectors.where(F.size("vector") == (width.width if width else -1))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vectors`` with an array column ``whitened`` that holds up to ``components`` values.

    Column ``vector`` is an array of numbers. Rows whose vector is null, empty,
    holds a null, NaN or infinite entry, or has another length than most go. Equal
    rows are all kept and counted. Vectors without any variance get an empty array.
    An existing column ``whitened`` is replaced.
    """
    vectors = one_length(vectors.where(usable("vector"))).drop("whitened")
    model = fit(vectors, components)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = shared.value.apply(_matrix(batch["vector"], len(shared.value.sums))) if len(batch) else np.zeros((0, 0))
            lists = pa.ListArray.from_arrays(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1], white.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "whitened"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema] + ["whitened array<double>"])
    return vectors.mapInArrow(project, schema)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact sum of (n*x - sums)^2 for whole numbers; None where it exceeds 63 bits."""
    rough = ((n * x - sums) ** 2).sum(axis=1)
    whole, totals = x.astype(np.int64), sums.astype(np.int64)
    with np.errstate(over="ignore"):
        exact = ((n * whole - totals) ** 2).sum(axis=1).tolist()
    for k in np.flatnonzero(rough > 2.0 ** 62).tolist():
        value = sum((n * a - s) ** 2 for a, s in zip(whole[k].tolist(), totals.tolist()))
        exact[k] = value if value < 1 << 63 else None
    return exact


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of every stored embedding, one row each, after rounding its entries down to 64ths.

    Whole numbers make the distance from the mean exact: ``deviation`` is the sum
    of squares of ``n`` times that distance, null beyond 63 bits. Rounded entries
    are held between -2^45 and 2^45. No rows come back if no vector varies.
    """
    bound = F.lit(float(2 ** 45))
    rounded = F.transform("embedding", lambda c: F.floor(F.greatest(F.least(64 * c.cast("double"), bound), -bound)) + 1_000_000)
    vectors = one_length(read(spark, data_dir, "embeddings", "vec_id", "embedding").where(usable("embedding"))
                         .select("vec_id", rounded.alias("vector")))
    shared = spark.sparkContext.broadcast(fit(vectors))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            if not len(batch) or not len(model.variances):
                continue
            x, count = _matrix(batch["vector"], len(model.sums)), len(model.variances)
            each, part = np.repeat(np.arange(len(x)), count), np.tile(np.arange(count), len(x))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(each)), pa.array(part + 1, pa.int32()), pa.array(np.full(len(each), model.n)),
                 pa.array(_deviations(x, model.n, model.sums), pa.int64()).take(pa.array(each)), pa.array(model.apply(x).ravel()),
                 pa.array(model.explained[part]), pa.array(np.full(len(each), model.identity_error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(rows, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
