"""PCA whitening of embeddings: the leading principal components, each scaled to unit variance.

Vectors are first rounded to a grid of whole numbers, so that sums are exact and
copies are found whatever produced them. The covariance is that of the distinct
vectors, centred before multiplying; each task adds up its share, and the shares
are added in a tree. Only sums, one number per dimension or pair of dimensions,
reach the driver. There the matrix is brought to tridiagonal form by Householder
reflections, bisection on Sturm counts finds its leading eigenvalues, and inverse
iteration their vectors. The components then go to all tasks for the projection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.staging import materialise

#: Steps of the grid in a unit, and the whole number that stands for zero.
SCALE, ZERO = 64, 1_000_000
#: Entries beyond this do not fit the grid; their vectors count as broken.
LARGEST_ENTRY = 2.0**50
#: Eigenvalues closer than this share of the matrix's norm have their vectors orthogonalised against each other.
CLUSTER = 1e-3
EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """What turns a vector of grid numbers into its whitened coordinates."""

    #: Distinct vectors, their sum and the sum of their variances.
    n: int
    sums: np.ndarray
    trace: float
    #: The leading eigenvalues, largest first, and their unit vectors as columns.
    values: np.ndarray
    vectors: np.ndarray

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n`` times each row's difference from the mean, in whole numbers."""
        return self.n * x - self.sums

    def project(self, x: np.ndarray) -> np.ndarray:
        return (self.deviations(x) / self.n) @ self.vectors / np.sqrt(self.values)


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix similar to the symmetric ``matrix``, and the reflectors between them."""
    a, size = matrix.astype(float), len(matrix)
    reflectors = np.zeros((max(size - 2, 0), size))
    for k in range(size - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if not np.any(v[1:]):
            continue
        turned = -np.copysign(length, v[0])
        v[0] -= turned
        v /= np.linalg.norm(v)
        rest = a[k + 1:, k + 1:]
        w = rest @ v
        w -= (v @ w) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1, k], reflectors[k, k + 1:] = turned, v
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflectors


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, largest first, by bisection on Sturm counts."""
    reach = np.abs(np.concatenate([[0], off])) + np.abs(np.concatenate([off, [0]]))
    norm = float(np.max(np.abs(diagonal) + reach))
    low = np.full(count, np.min(diagonal - reach) - EPS * norm)
    high = np.full(count, np.max(diagonal + reach) + EPS * norm)
    wanted, least = len(diagonal) - np.arange(count), max(norm * EPS**2, np.finfo(float).tiny)
    for _ in range(70):
        at = (low + high) / 2
        below, pivot = np.zeros(count, int), np.ones(count)
        for d, e in zip(diagonal, np.concatenate([[0], off])):
            pivot = d - at - e * e / pivot
            pivot = np.where(np.abs(pivot) < least, -least, pivot)
            below += pivot < 0
        low, high = np.where(below < wanted, at, low), np.where(below < wanted, high, at)
    return (low + high) / 2


def _solve(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """The solution of a shifted tridiagonal system, by elimination with row exchanges."""
    size, tiny = len(diagonal), EPS * max(np.max(np.abs(diagonal)), np.max(np.abs(off), initial=0), 1e-300)
    d, upper, second, b = (diagonal - shift).tolist(), off.tolist() + [0.0], [0.0] * size, right.tolist()
    for i in range(size - 1):
        under = float(off[i])
        if abs(under) > abs(d[i]):
            ratio = d[i] / under
            d[i], upper[i], d[i + 1], second[i], upper[i + 1] = under, d[i + 1], upper[i] - ratio * d[i + 1], upper[i + 1], -ratio * upper[i + 1]
            b[i], b[i + 1] = b[i + 1], b[i] - ratio * b[i + 1]
        else:
            ratio = under / (d[i] or tiny)
            d[i + 1] -= ratio * upper[i]
            b[i + 1] -= ratio * b[i]
    x = [0.0] * (size + 2)
    for i in range(size - 1, -1, -1):
        x[i] = (b[i] - upper[i] * x[i + 1] - second[i] * x[i + 2]) / (d[i] if abs(d[i]) > tiny else tiny)
    return np.array(x[:size])


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix, as columns, by inverse iteration from its eigenvalues (largest first)."""
    found, norm = np.zeros((len(diagonal), len(values))), np.max(np.abs(diagonal)) + np.max(np.abs(off), initial=0)
    rng, first = np.random.default_rng(0), 0
    for j, value in enumerate(values):
        if j and values[j - 1] - value > CLUSTER * norm:
            first = j
        x = rng.standard_normal(len(diagonal))
        for _ in range(5):
            x = _solve(diagonal, off, value - (j - first) * EPS * norm, x / np.linalg.norm(x))
            for _ in range(2):
                x -= found[:, first:j] @ (found[:, first:j].T @ x)
        found[:, j] = x / np.linalg.norm(x)
    return found


def principal_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest eigenvalues of a covariance matrix and their vectors; those that are zero but for rounding are left out."""
    diagonal, off, reflectors = tridiagonalise(covariance)
    values = leading_eigenvalues(diagonal, off, min(count, len(diagonal)))
    values = values[values > len(diagonal) * 8 * EPS * max(values[0], 0)]
    vectors = eigenvectors(diagonal, off, values)
    for v in reflectors[::-1]:
        vectors -= 2 * np.outer(v, v @ vectors)
    return values, vectors


def on_grid(table: DataFrame) -> DataFrame:
    """``vec_id`` and the grid numbers ``x`` of every whole vector.

    A vector is left out if it is null or empty, or holds an entry that is null,
    not finite or too large for the grid.
    """
    entries = F.col("embedding").cast("array<double>")
    whole = F.forall(entries, lambda c: F.coalesce(F.abs(c) < LARGEST_ENTRY, F.lit(False)))
    return (table.where(whole & (F.size("embedding") > 0))
            .select("vec_id", F.transform(entries, lambda c: F.floor(c * SCALE) + ZERO).alias("x")))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _added_up(rows: DataFrame, share: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``share`` over all batches of ``x``, added in each task, then in 32 tasks, then in one."""
    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = share(_matrix(batch.column(0).slice(start, 1000)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"sum": [total.tobytes()], "kind": [total.dtype.str]})

    def of_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for data, kind in zip(batch["sum"].to_pylist(), batch["kind"].to_pylist()):
                part = np.frombuffer(data, kind)
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"sum": [total.tobytes()], "kind": [total.dtype.str]})

    sums = rows.select("x").mapInArrow(of_rows, "sum binary, kind string")
    for width in (32, 1):
        sums = sums.repartition(width).mapInArrow(of_sums, "sum binary, kind string")
    row = sums.first()
    return np.frombuffer(row["sum"], row["kind"])


def fit(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """The whitening of distinct ``vectors`` (``x``, all of one length); none without vectors."""
    if vectors.isEmpty():
        return None
    size = len(vectors.first().x)
    first = _added_up(vectors, lambda x: np.append(x.sum(axis=0), len(x)))
    sums, n = first[:-1], int(first[-1])

    def products(x: np.ndarray) -> np.ndarray:
        centred = (n * x - sums) / n
        return (centred.T @ centred).ravel()

    covariance = _added_up(vectors, products).reshape(size, size) / n
    values, columns = principal_components((covariance + covariance.T) / 2, components)
    return Whitening(n, sums, float(np.trace(covariance)), values, columns)


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity, in its worst entry."""
    size = len(whitening.values)

    def moments(x: np.ndarray) -> np.ndarray:
        w = whitening.project(x)
        return np.concatenate([w.sum(axis=0), (w.T @ w).ravel()])

    total = _added_up(vectors, moments) / whitening.n
    mean, square = total[:size], total[size:].reshape(size, size)
    return float(np.max(np.abs(square - np.outer(mean, mean) - np.eye(size))))


def whiten(table: DataFrame, components: int = 16) -> DataFrame:
    """For each whole vector of ``table`` (``vec_id``, ``embedding``) and each component, its whitened coordinate.

    ``component`` counts from 1 by falling variance; ``explained`` is its share
    of the total variance. ``n`` distinct vectors were fitted, and ``deviation``
    is the squared length of n times the vector's difference from their mean
    (null beyond 64 bits). Repeated rows are each returned and fitted once.
    Only the commonest length of vector counts (of equally common ones the
    longest); others are left out like those of :func:`on_grid`. Where the
    vectors span fewer dimensions than ``components``, there are only as many
    components, and none for a single distinct vector.
    """
    rows = on_grid(table)
    distinct = materialise(rows.select("x").distinct(), "distinct-vectors")
    id_type = table.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    length = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return table.sparkSession.createDataFrame([], schema)
    alike = F.size("x") == length["length"]
    whitening = fit(distinct.where(alike), components)
    count = len(whitening.values)
    if not count:
        return table.sparkSession.createDataFrame([], schema)
    error = identity_error(distinct.where(alike), whitening)
    explained = whitening.values / whitening.trace

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                x = _matrix(part["x"])
                away = whitening.deviations(x)
                fits = np.max(np.abs(away), initial=0) < np.sqrt(2.0**62 / away.shape[1])
                squares = (away**2).sum(axis=1).tolist() if fits else [s if (s := sum(int(v)**2 for v in row)) < 2**63 else None for row in away]
                rows_ = np.repeat(np.arange(len(x)), count)
                yield pa.RecordBatch.from_arrays([
                    part["vec_id"].take(pa.array(rows_)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(rows_), whitening.n)), pa.array(squares, pa.int64()).take(pa.array(rows_)),
                    pa.array(whitening.project(x).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(rows_), error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.where(alike).mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened coordinates of every whole embedding."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"), 16)
