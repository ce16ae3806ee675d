"""Embedding whitening from a covariance that all tasks add up.

Vectors hold whole numbers (fixed-point values), so counts and sums are exact.
Float32 eigenvectors of the covariance are corrected by Ogita-Aishima
iterations, matrix products in extended precision that about double the correct
digits each time. Eigenvalues too close to be told apart by them are separated
by a small eigenproblem of their own.

Rows whose vector is null, holds a null or has not the usual length are left
out. Directions in which the vectors do not vary have no whitened value."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Passes of the correction; float32 vectors of distinct eigenvalues need three or four.
CORRECTIONS = 30


def fixed_point(vector: str, scale: int = 64, offset: int = 1_000_000) -> F.Column:
    """The entries of a float vector as whole numbers; null where one is null or not finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset))


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).reshape(-1, length)


def _of_length(vectors: DataFrame, vector: str, length: int) -> DataFrame:
    whole = F.forall(vector, lambda c: c.isNotNull())
    return vectors.where((F.size(vector) == length) & whole)


def sums(vectors: DataFrame, vector: str) -> tuple[int, np.ndarray]:
    """Number of vectors of the usual length (the greater of two equally usual ones) and the sum of each dimension."""
    counts = (vectors.where(F.size(vector) > 0).where(F.forall(vector, lambda c: c.isNotNull()))
              .groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first())
    if counts is None:
        return 0, np.zeros(0, np.int64)
    length = counts.length

    def add(batches):
        total = np.zeros(length, np.int64)
        for batch in batches:
            total += _matrix(batch.column(0), length).sum(0)
        yield pa.RecordBatch.from_pydict({"place": np.arange(length), "total": total})

    parts = _of_length(vectors, vector, length).select(vector).mapInArrow(add, "place long, total long")
    total = parts.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
    return counts["count"], np.array([r.total for r in total], np.int64)


def covariance(vectors: DataFrame, vector: str, n: int, length: int, centred) -> np.ndarray:
    """Covariance with divisor `n` of what `centred` makes of each batch of vectors.

    Every task adds up a matrix; their rows are then added up by place, so the
    result alone reaches the driver, never the parts."""
    def multiply(batches):
        total = 0.0
        for batch in batches:
            values = centred(_matrix(batch.column(0), length))
            total = total + values.T @ values
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "row": [r.tobytes() for r in total]})

    def add(table: pa.Table) -> pa.Table:
        rows = sum(np.frombuffer(r) for r in table.column("row").to_pylist())
        return pa.table({"place": table.column("place")[:1], "row": pa.array([rows.tobytes()], pa.binary())})

    schema = "place long, row binary"
    rows = (_of_length(vectors, vector, length).select(vector).mapInArrow(multiply, schema)
            .groupBy("place").applyInArrow(add, schema).collect())
    return np.array([np.frombuffer(r.row) for r in sorted(rows)]) / n


def _clusters(values: np.ndarray, width: float) -> list[np.ndarray]:
    """Places of rising values, cut where neighbours are further apart than `width`."""
    return np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > width) + 1)


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues of a symmetric matrix and their unit vectors as columns, to double precision."""
    scale = np.abs(matrix).max(initial=0) or 1.0
    a = matrix.astype(np.longdouble) / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    norm = lambda m: np.linalg.norm(m.astype(np.float64), 2)
    best, idle = (np.inf, None, None), 0
    for _ in range(CORRECTIONS):
        apart = np.eye(len(a)) - x.T @ x
        turned = x.T @ a @ x
        values = np.diag(turned) / (1 - np.diag(apart))
        error = norm(turned - np.diag(values)) + norm(apart)
        idle = 0 if error < best[0] / 2 else idle + 1
        best = min(best, (error, values, x), key=lambda found: found[0])
        if idle == 3 or error == 0:
            break
        # Neighbours must stand well clear of the error for the plain correction to converge.
        width = 16 * (norm(turned - np.diag(values)) + norm(a) * norm(apart))
        order = np.argsort(values)
        x, values, apart, turned = x[:, order], values[order], apart[np.ix_(order, order)], turned[np.ix_(order, order)]
        groups = _clusters(values, width)
        group = np.repeat(np.arange(len(groups)), [len(g) for g in groups])
        gap = np.where(same := group[:, None] == group, 1, values - values[:, None])
        x = x + x @ np.where(same, apart / 2, (turned + values * apart) / gap)
        for g in groups:
            if len(g) > 1:
                # Less their common value, what is left of these eigenvalues has all its digits.
                own = x[:, g]
                small = own.T @ (a @ own - values[g].mean() * own)
                x[:, g] = own @ np.linalg.eigh((small / (np.abs(small).max() or 1)).astype(np.float64))[1]
    _, values, x = best
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(np.float64), x[:, order].astype(np.float64)


@dataclass
class Whitening:
    """What `fit` learns: count, sums per dimension, and the leading components as columns."""

    n: int
    totals: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    def centred(self, values: np.ndarray) -> np.ndarray:
        """Vectors less their mean, whose whole part is taken off exactly."""
        whole, rest = np.divmod(self.totals, self.n)
        return (values - whole) - rest / self.n

    def whitened(self, values: np.ndarray) -> np.ndarray:
        return self.centred(values) @ self.components / np.sqrt(self.eigenvalues)


def fit(vectors: DataFrame, vector: str = "vector", components: int = 32) -> Whitening | None:
    """Learn the whitening from all vectors; None if there is none.

    The driver holds matrices of dimensions x dimensions, whatever the number of rows."""
    n, totals = sums(vectors, vector)
    if not n:
        return None
    model = Whitening(n, totals, np.zeros((len(totals), 0)), np.zeros(0), 0.0)
    matrix = covariance(vectors, vector, n, len(totals), model.centred)
    values, directions = eigenvectors(matrix)
    kept = np.flatnonzero(values > 1e-12 * max(values[0], 0))[:components]
    return Whitening(n, totals, directions[:, kept], values[kept], float(np.trace(matrix)))


def identity_error(vectors: DataFrame, model: Whitening, vector: str = "vector") -> float:
    """Largest difference between the measured covariance of the whitened vectors and the identity."""
    found = covariance(vectors, vector, model.n, len(model.totals), model.whitened)
    return float(np.abs(found - np.eye(len(found))).max(initial=0))


def whiten(vectors: DataFrame, model: Whitening | None, row_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """(row_id, deviation, whitened) of every vector that the model covers.

    `deviation` is the exact squared distance from the mean, times n squared;
    `whitened` has one value per component. Other columns are left out."""
    schema = f"`{row_id}` {vectors.schema[row_id].dataType.simpleString()}, deviation long, whitened array<double>"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    length = len(model.totals)

    def run(batches):
        for batch in batches:
            values = _matrix(batch.column(1), length)
            far = model.n * values - model.totals
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((far * far).sum(1)), pa.array(list(model.whitened(values)), pa.list_(pa.float64()))],
                [row_id, "deviation", "whitened"])

    return _of_length(vectors, vector, length).select(row_id, vector).mapInArrow(run, schema)
