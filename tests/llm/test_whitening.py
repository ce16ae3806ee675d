"""Whitening against numpy in double precision, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicast.llm import whitening

COLUMNS = "vec_id long, embedding array<float>, vector string, place int"


@pytest.mark.parametrize("values", [
    np.linspace(1, 100, 40), 1 + 1e-7 * np.arange(12), [7.0] * 5 + [2.0, 1.0, 1.0], [0.0] * 4 + [3.0], [0.0, 0.0], [2.0]])
def test_eigenvectors_have_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigenvectors(matrix)
    assert np.allclose(found, np.sort(values)[::-1], rtol=0, atol=1e-13 * max(1, *values))
    exact = vectors.astype(np.longdouble)
    assert np.abs(exact.T @ exact - np.eye(len(values))).max() < 1e-14
    assert np.abs(matrix.astype(np.longdouble) @ exact - exact * found).max() < 1e-14 * max(1, *values)


def test_whitened_vectors(spark):
    draw = np.random.default_rng(2)
    data = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6))).astype(np.float32)
    rows = [(k, row.tolist(), "x", 1) for k, row in enumerate(data)]
    odd = [None, [], [None] * 6, [float("nan")] * 6, [1.0] * 5 + [float("inf")], [1.0, 2.0]]
    rows += [(1000 + k, row, "x", 1) for k, row in enumerate(odd)] + [(0, rows[0][1], "x", 1), (None, rows[1][1], "x", 1)]
    table = spark.createDataFrame(rows, COLUMNS).repartition(5).withColumn("vector", whitening.fixed_point("embedding"))
    model = whitening.fit(table, components=4)
    exact = np.floor(np.vstack([data, data[:2]]).astype(float) * 64).astype(int) + 1_000_000
    centred = exact - exact.mean(0)
    covariance = centred.T @ centred / len(exact)
    values, vectors = np.linalg.eigh(covariance)
    assert model.n == 302 and np.allclose(model.eigenvalues, values[::-1][:4]) and np.isclose(model.trace, values.sum())
    assert whitening.identity_error(table, model) < 1e-9
    got = whitening.whiten(table, model).collect()
    assert len(got) == 302 and {None, 0, 299} < {r.vec_id for r in got}
    for r in got:
        k = 1 if r.vec_id is None else r.vec_id
        assert r.deviation == sum((302 * int(x) - int(s)) ** 2 for x, s in zip(exact[k], exact.sum(0)))
        assert np.allclose(np.abs(r.whitened), np.abs(centred[k] @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])))


def test_tables_without_vectors_or_variance(spark):
    empty = spark.createDataFrame([(1, None, "x", 1)], COLUMNS).withColumn("vector", whitening.fixed_point("embedding"))
    assert whitening.fit(empty) is None and whitening.whiten(empty, None).count() == 0
    equal = spark.createDataFrame([(k, [1.0, 2.0], "x", 1) for k in range(3)], COLUMNS).withColumn(
        "vector", whitening.fixed_point("embedding"))
    model = whitening.fit(equal)
    assert whitening.identity_error(equal, model) == 0
    assert whitening.whiten(equal, model).where(F.size("whitened") == 0).where("deviation = 0").count() == 3
