"""Whitening of embeddings: projection on the leading principal components, each scaled to variance one.

Spark's tasks add up the sums and then the centred covariance of all vectors. The covariance has one row per
dimension, so it fits the driver at any number of vectors. There it is reduced to tridiagonal form by
Householder reflections; Sturm counts bisect for its largest eigenvalues, and inverse iteration finds their vectors,
kept orthogonal within clusters of close eigenvalues. The components go back to the tasks, which project every vector.

Embeddings are put on a whole-number grid first. Sums and deviations are then exact, in any order of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Grid:
    """Where an embedding's entries lie as whole numbers: ``floor(scale * entry) + shift``."""

    scale: int = 1024
    shift: int = 100_000

    def place(self, entries: np.ndarray) -> np.ndarray:
        return np.floor(self.scale * entries).astype(np.int64) + self.shift


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of all vectors. ``components`` has one unit eigenvector per row."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the orthogonal Q of a symmetric matrix Q T Q', by Householder reflections."""
    a, size = matrix.astype(float).copy(), len(matrix)
    q = np.eye(size)
    for k in range(size - 2):
        v = a[k + 1 :, k].copy()
        norm = np.linalg.norm(v)
        if norm == 0:
            continue
        v[0] += np.copysign(norm, v[0])
        v /= np.linalg.norm(v)
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, largest first, by bisection on Sturm counts."""
    size = len(diagonal)
    spread = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low, high = (diagonal - spread).min(), (diagonal + spread).max()
    tiny = max(_EPS * max(abs(low), abs(high)), np.finfo(float).tiny)
    below = np.full(count, low - tiny)
    above = np.full(count, high + tiny)
    wanted = size - np.arange(count)
    while True:
        middle = (below + above) / 2
        if np.all((middle <= below) | (middle >= above)):
            return middle
        # The negative pivots of T - x count the eigenvalues below x.
        pivot = diagonal[0] - middle
        smaller = (pivot < 0).astype(int)
        for d, e in zip(diagonal[1:], off):
            pivot = np.where(np.abs(pivot) < tiny * _EPS, -tiny * _EPS, pivot)
            pivot = d - middle - e * e / pivot
            smaller += pivot < 0
        above = np.where(smaller >= wanted, middle, above)
        below = np.where(smaller >= wanted, below, middle)


def _solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """x of (T - shift) x = right, by elimination with row exchanges. A pivot of zero becomes a very small one."""
    size = len(diagonal)
    small = _EPS * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(float).tiny)
    first, second, third = diagonal - shift, np.append(off, 0.0), np.zeros(size)
    x = right.copy()
    for i in range(size - 1):
        own, following, after = off[i], first[i + 1], second[i + 1]
        if abs(own) > abs(first[i]):
            factor = first[i] / own
            first[i], second[i], third[i], first[i + 1], second[i + 1] = (
                own, following, after, second[i] - factor * following, -factor * after,
            )
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
        else:
            first[i] = first[i] or small
            factor = own / first[i]
            first[i + 1] = following - factor * second[i]
            x[i + 1] -= factor * x[i]
    for i in reversed(range(size)):
        rest = x[i] - (second[i] * x[i + 1] if i + 1 < size else 0) - (third[i] * x[i + 2] if i + 2 < size else 0)
        x[i] = rest / (first[i] or small)
    return x


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix, one row per eigenvalue, by inverse iteration.

    Eigenvalues closer than a thousandth of the matrix's norm form a cluster, whose vectors are made orthogonal in each step.
    """
    norm = max(np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0), np.finfo(float).tiny)
    rng = np.random.default_rng(1)
    found = np.zeros((len(values), len(diagonal)))
    start = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * norm:
            start = k
        # Equal eigenvalues get slightly different shifts, so that their vectors differ.
        shift = value - (k - start) * 4 * _EPS * norm
        x = rng.standard_normal(len(diagonal))
        for _ in range(5):
            x = _solve_shifted(diagonal, off, shift, x / np.linalg.norm(x))
            for _ in range(2):
                x -= found[start:k].T @ (found[start:k] @ x)
        found[k] = x / np.linalg.norm(x)
    return found


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance and their unit vectors, by row.

    Directions without variance, beyond rounding, are left out.
    """
    diagonal, off, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, min(count, len(diagonal)))
    values = values[values > len(diagonal) * 8 * _EPS * max(np.trace(covariance), 0)]
    return values, eigenvectors(diagonal, off, values) @ q.T


def usable_vectors(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has entries, all of them finite numbers."""
    odd = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return df.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~odd)


def _matrix(batch: pa.RecordBatch, grid: Grid, size: int | None = None) -> np.ndarray:
    """The vectors of a batch on the grid, one per row."""
    vectors = batch.column(0)
    lengths = np.diff(vectors.offsets.to_numpy())
    size = size or int(lengths[0])
    if (lengths != size).any():
        raise ValueError(f"vectors of {size} and of {lengths[lengths != size][0]} entries can't be whitened together")
    return grid.place(vectors.flatten().to_numpy(zero_copy_only=False).astype(float)).reshape(-1, size)


def _squared_lengths(away: np.ndarray) -> pa.Array:
    """The exact sum of squares of each row, also where 64 bits can't hold it."""
    if (away.astype(float) ** 2).sum(axis=1).max() < 2.0**62:
        return pa.array((away**2).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum(int(v) ** 2 for v in row)) for row in away], pa.decimal128(38, 0))


def _added_up(vectors: DataFrame, partial, width: int | None = None) -> tuple[int, np.ndarray]:
    """Rows, and the sum over all of them of what ``partial`` gives for a batch: one array per task, added by Spark."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = 0, None
        for batch in batches:
            if batch.num_rows:
                own = partial(batch)
                if total is not None and own.shape != total.shape:
                    raise ValueError("vectors of different lengths can't be whitened together")
                rows, total = rows + batch.num_rows, own if total is None else total + own
        if rows:
            flat = total.reshape(-1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat), pa.array(np.full(len(flat), rows))], names=["place", "value", "rows"]
            )

    kind = "bigint" if width is None else "double"
    sums = vectors.mapInArrow(per_task, f"place int, value {kind}, rows bigint").groupBy("place").agg(F.sum("value").alias("value"), F.sum("rows").alias("rows"))
    table = sums.toPandas().sort_values("place")
    if len(table) and table["rows"].nunique() != 1:
        raise ValueError("vectors of different lengths can't be whitened together")
    return (int(table["rows"].iloc[0]) if len(table) else 0), table["value"].to_numpy()


def fit_whitening(vectors: DataFrame, vector: str, components: int = 8, grid: Grid = Grid()) -> Whitening | None:
    """The leading components of all usable vectors; None if there are no such vectors.

    Vectors must have one length; another raises ValueError. The driver receives as many numbers as the
    covariance has, the square of that length.
    """
    own = usable_vectors(vectors, vector).select(vector)
    count, sums = _added_up(own, lambda batch: _matrix(batch, grid).sum(axis=0))
    if not count:
        return None

    def scatter(batch: pa.RecordBatch) -> np.ndarray:
        centred = (count * _matrix(batch, grid, len(sums)) - sums) / count
        return centred.T @ centred

    _, products = _added_up(own, scatter, len(sums))
    covariance = products.reshape(len(sums), -1) / count
    variances, axes = leading_components((covariance + covariance.T) / 2, components)
    return Whitening(count, sums, variances, axes, float(np.trace(covariance)))


def whiten(vectors: DataFrame, fit: Whitening | None, vector: str, grid: Grid = Grid()) -> DataFrame:
    """The usable rows with two more columns, ``whitened`` (one double per component) and ``deviation``.

    ``deviation`` is the exact squared distance from the mean, times the squared number of vectors fitted. Columns of
    these names are replaced. Equal vectors get equal results, wherever they are.
    """
    others = [F.col(f"`{c}`") for c in vectors.columns if c not in ("whitened", "deviation", vector)]
    # The vector's own copy goes first, so a column named like the results can't hide it.
    own = usable_vectors(vectors, vector).select(F.col(vector), *others)
    if fit is None:
        return own.select("*", F.lit(None).cast("array<double>").alias("whitened"), F.lit(None).cast("decimal(38,0)").alias("deviation"))
    scaled = (fit.components / np.sqrt(fit.variances)[:, None]).T

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = fit.count * _matrix(batch, grid, len(fit.sums)) - fit.sums
                whitened = away / fit.count @ scaled
                offsets = np.arange(len(away) + 1, dtype=np.int32) * whitened.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(offsets, whitened.reshape(-1)), _squared_lengths(away)],
                    names=[*batch.schema.names, "whitened", "deviation"],
                )

    schema = own.select("*", F.array(F.lit(0.0)).alias("whitened"), F.lit(0).cast("decimal(38,0)").alias("deviation")).schema
    return own.mapInArrow(project, schema)


def identity_error(whitened: DataFrame, components: int, column: str = "whitened") -> float | None:
    """The largest difference between the covariance of whitened vectors and the identity; None without vectors or components."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    if not pairs:
        return None
    found = whitened.agg(*[F.covar_pop(F.get(column, F.lit(i)), F.get(column, F.lit(j))) for i, j in pairs]).first()
    return None if found[0] is None else max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))
