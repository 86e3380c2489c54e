"""Whitening of embeddings: a pivoted Cholesky factor, rotated until its columns are components."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPS = np.finfo(np.float64).eps


def fixed_point(vector: Column | str, steps: int, offset: int = 0) -> Column:
    """Entries as whole numbers: ``floor(steps * c) + offset``; a NULL, NaN or infinite one is NULL."""
    limit = float(2**62)

    def whole(entry: Column) -> Column:
        scaled = F.floor(entry.cast("double") * steps)
        return F.when(F.abs(entry.cast("double")) * steps < limit, scaled + offset)

    return F.transform(vector, whole)


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor L (rows in the given order, one column per rank) with ``L @ L.T == scatter``.

    Takes the largest remaining diagonal entry as the next pivot and stops when
    only rounding errors remain, so a singular matrix gives fewer columns.
    """
    rest = scatter.astype(np.float64)
    smallest = len(rest) * _EPS * max(np.diag(rest).max(initial=0.0), 0.0)
    columns = []
    for _ in range(len(rest)):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= smallest:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        columns.append(column)
        rest = rest - np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0.0
    return np.array(columns).T.reshape(len(rest), len(columns))


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate the factor's columns in pairs until all are orthogonal (one-sided Jacobi).

    ``factor @ factor.T`` stays the same. Each sweep meets all pairs once, in
    rounds of disjoint pairs that are rotated together.
    """
    turned = factor.copy()
    n = turned.shape[1]
    seats = np.arange(n + n % 2)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(seats) - 1):
            half = len(seats) // 2
            a, b = seats[:half], seats[half:][::-1]
            both = (a < n) & (b < n)
            a, b = a[both], b[both]
            left, right = turned[:, a], turned[:, b]
            alpha, beta = (left**2).sum(axis=0), (right**2).sum(axis=0)
            gamma = (left * right).sum(axis=0)
            size = np.sqrt(alpha * beta)
            worst = max(worst, float(np.max(np.abs(gamma) / np.where(size > 0, size, 1), initial=0.0)))
            turn = np.abs(gamma) > _EPS * size
            zeta = (beta - alpha) / np.where(turn, 2 * gamma, 1)
            tangent = np.where(turn, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta)), 0)
            cosine = 1 / np.hypot(1, tangent)
            sine = cosine * tangent
            turned[:, a], turned[:, b] = cosine * left - sine * right, sine * left + cosine * right
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if worst <= 8 * _EPS:
            break
    return turned


@dataclass
class Whitener:
    """What whitening needs to know of the vectors it was fitted on."""

    n: int
    sums: np.ndarray  # exact, per dimension
    eigenvalues: np.ndarray  # falling
    components: np.ndarray  # one unit column per eigenvalue
    explained: np.ndarray

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exact: the vectors less the mean, times n."""
        whole = self.sums // self.n
        return (vectors - whole) * self.n - (self.sums - whole * self.n)

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return (self.deviations(vectors) / self.n) @ self.components / np.sqrt(self.eigenvalues)


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _scatter(vectors: DataFrame, dimensions: int, centred) -> np.ndarray:
    """Sum of the outer products of ``centred(vectors)``.

    Each task sends one matrix, entry by entry, and Spark adds the entries up.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = centred(_matrix(batch.column(0), dimensions))
            total = rows.T @ rows if total is None else total + rows.T @ rows
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in (i, j, total[i, j])], names=["i", "j", "v"])

    entries = vectors.mapInArrow(partial, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    size = max((e["j"] for e in entries), default=-1) + 1
    matrix = np.zeros((size, size))
    for e in entries:
        matrix[e["i"], e["j"]] = matrix[e["j"], e["i"]] = e["v"]
    return matrix


def _usable(rows: DataFrame, vector_col: str) -> DataFrame:
    vector = F.col(vector_col)
    return rows.where(vector.isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, lambda c: c.isNull()))


def fit_whitener(rows: DataFrame, vector_col: str, components: int) -> Whitener | None:
    """Fit on all vectors; None when there are none.

    Spark adds up the vectors, then the outer products of what remains after
    subtracting the mean. Only these sums, whose size depends on the number of
    dimensions, reach the driver.
    """
    vectors = _usable(rows, vector_col).select(F.col(vector_col).cast("array<bigint>"))
    sums = (
        vectors.select(F.posexplode(vector_col).alias("i", "c"))
        .groupBy("i")
        .agg(F.count("*").alias("n"), F.sum(F.col("c").cast("decimal(38,0)")).alias("s"))
        .orderBy("i")
        .collect()
    )
    if not sums:
        return None
    if sums[0]["n"] != sums[-1]["n"]:
        raise ValueError(f"The vectors of {vector_col} differ in their number of dimensions")
    n = sums[0]["n"]
    total = np.array([int(r["s"]) for r in sums], dtype=np.int64)
    plain = Whitener(n, total, np.empty(0), np.empty((len(total), 0)), np.empty(0))
    covariance = _scatter(vectors, len(total), lambda x: plain.deviations(x) / n) / n
    turned = orthogonal_columns(pivoted_cholesky(covariance))
    eigenvalues = (turned**2).sum(axis=0)
    order = np.argsort(-eigenvalues, kind="stable")[:components]
    eigenvalues, units = eigenvalues[order], turned[:, order] / np.sqrt(eigenvalues[order])
    # The sign is free; the largest entry of each component is made positive.
    units = units * np.where(units[np.abs(units).argmax(axis=0), np.arange(len(order))] < 0, -1, 1)
    return Whitener(n, total, eigenvalues, units, eigenvalues / np.trace(covariance))


def identity_error(rows: DataFrame, vector_col: str, whitener: Whitener) -> float:
    """Largest absolute entry of the whitened vectors' covariance less the identity matrix."""
    vectors = _usable(rows, vector_col).select(F.col(vector_col).cast("array<bigint>"))
    scatter = _scatter(vectors, len(whitener.sums), whitener.whiten)
    return float(np.abs(scatter / whitener.n - np.eye(len(scatter))).max(initial=0.0))


def whiten_vectors(rows: DataFrame, id_col: str, vector_col: str, components: int = 32) -> DataFrame:
    """Project vectors on their principal components and scale each to variance one.

    Vectors are arrays of whole numbers (see ``fixed_point``), so that means are
    exact and do not depend on the order of rows. The covariance is factored by
    pivoted Cholesky and the factor's columns are rotated until they are
    orthogonal: their squared lengths are the variances, their directions the
    components. This keeps small variances accurate, and a singular covariance
    gives fewer components.

    Returns one row per vector and component, numbered from 1 by falling variance:
    the id, ``component``, ``n`` (vectors fitted on), ``deviation`` (squared length
    of ``n * x - sums``, exact; NULL beyond 64 bits), ``whitened``, ``explained``
    (share of the total variance) and ``identity_error`` of the whole result.

    Vectors that are NULL, empty or hold a NULL are left out. Repeated rows count
    each time, NULL and repeated ids stay, other columns are ignored. Vectors that
    are all equal, or no vectors, give no rows. Vectors of different lengths are an
    error. Nothing but sums is shuffled.
    """
    id_type = rows.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    whitener = fit_whitener(rows, vector_col, components)
    if whitener is None:
        return rows.sparkSession.createDataFrame([], schema)
    error = identity_error(rows, vector_col, whitener)
    found = len(whitener.eigenvalues)

    def squares(deviations: np.ndarray) -> pa.Array:
        if float((deviations.astype(np.float64) ** 2).sum(axis=1).max(initial=0.0)) < 2.0**62:
            return pa.array((deviations**2).sum(axis=1))
        exact = [sum(int(d) ** 2 for d in row) for row in deviations]
        return pa.array([s if s < 2**63 else None for s in exact], pa.int64())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1), len(whitener.sums))
            row = pa.array(np.repeat(np.arange(len(vectors)), found))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(row),
                    pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(vectors))),
                    pa.array(np.full(len(row), whitener.n)),
                    squares(whitener.deviations(vectors)).take(row),
                    pa.array(whitener.whiten(vectors).ravel()),
                    pa.array(np.tile(whitener.explained, len(vectors))),
                    pa.array(np.full(len(row), error)),
                ],
                names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    usable = _usable(rows, vector_col)
    return usable.select(id_col, F.col(vector_col).cast("array<bigint>")).mapInArrow(project, schema)
