"""Whitening against numpy's eigenvalues, on small vectors made up for the test."""

import numpy as np
import pytest

from folhaflow.llm.whitening import fixed_point, orthogonal_columns, pivoted_cholesky, whiten_vectors

SCHEMA = "vec_id long, v array<bigint>, component string"


def _vectors(n=400, dimensions=9):
    rng = np.random.default_rng(4)
    mixed = rng.normal(size=(n, dimensions)) * 3.0 ** np.arange(dimensions) @ rng.normal(size=(dimensions, dimensions))
    return np.floor(mixed).astype(np.int64) + 1_000_000


def test_equals_the_eigenvectors(spark):
    x = _vectors()
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(900, None, "x"), (901, [1] * 8 + [None], "x"), (902, [], "x")]
    found = whiten_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id", "v", components=5).collect()
    assert len(found) == 5 * len(x)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = (x - x.mean(axis=0)) @ vectors[:, :5] / np.sqrt(values[:5])
    got = np.zeros_like(expected)
    for r in found:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["deviation"] == sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(x[r["vec_id"]], x.sum(axis=0)))
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-9)
        assert r["n"] == len(x) and r["identity_error"] < 1e-9
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-8)


def test_singular_and_missing_vectors(spark):
    # Two of three dimensions move together, the third never moves.
    rows = [(i, [i, 2 * i, 7], "x") for i in range(5)]
    found = whiten_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "v").collect()
    assert [r["component"] for r in found] == [1] * 5 and found[0]["explained"] == pytest.approx(1)
    assert whiten_vectors(spark.createDataFrame(rows[:1] * 3, SCHEMA), "vec_id", "v").count() == 0
    assert whiten_vectors(spark.createDataFrame([], SCHEMA), "vec_id", "v").count() == 0
    assert whiten_vectors(spark.createDataFrame([(1, None, "x")], SCHEMA), "vec_id", "v").count() == 0


def test_deviation_beyond_64_bits_is_null(spark):
    rows = [(0, [0], "x"), (1, [2**40], "x"), (2, [2**31], "x")]
    found = {r["vec_id"]: r for r in whiten_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "v").collect()}
    assert [found[i]["deviation"] for i in range(3)] == [None, None, None]
    assert found[1]["whitened"] > 0 > found[0]["whitened"]


def test_factor_and_rotation():
    covariance = np.cov(_vectors().T, bias=True)
    factor = pivoted_cholesky(covariance)
    assert np.allclose(factor @ factor.T, covariance)
    turned = orthogonal_columns(factor)
    products = turned.T @ turned
    assert np.allclose(turned @ turned.T, covariance)
    assert np.abs(products - np.diag(np.diag(products))).max() < 1e-12 * products.max()


def test_fixed_point_entries(spark):
    rows = spark.createDataFrame([([0.5, -0.51, float("nan"), float("inf"), None, 1e30],)], "v array<float>")
    assert rows.select(fixed_point("v", 2, 10).alias("w")).first()["w"] == [11, 8, None, None, None, None]
