"""Whitening against numpy's eigenvectors and exact integer arithmetic, on made-up vectors."""

import math

import numpy as np
import pytest

from toxsurv.llm.whitening import bidiagonalise, whitened_vectors

VECTORS = "vec_id long, embedding array<double>, n int, place string"  # with columns that clash with the job's own names


def test_bidiagonalise_gives_singular_vectors():
    rng = np.random.default_rng(1)
    table = rng.standard_normal((500, 20)) * np.linspace(1, 3, 20) ** 3
    values, right = bidiagonalise(lambda v: table.T @ (table @ v), 20, 6)
    _, want, rows = np.linalg.svd(table, full_matrices=False)
    assert np.allclose(values, want[:6], rtol=1e-12)
    assert np.allclose(np.abs((right * rows[:6]).sum(1)), 1, atol=1e-12)
    flat = np.outer(rng.standard_normal(50), rng.standard_normal(7))
    assert len(bidiagonalise(lambda v: flat.T @ (flat @ v), 7, 3)[0]) == 1
    assert len(bidiagonalise(lambda v: 0 * v, 7, 3)[0]) == 0


@pytest.mark.parametrize("size", [1.0, 1e7])
def test_whitening_equals_eigenvectors(spark, size):
    rng = np.random.default_rng(2)
    table = (rng.standard_normal((300, 12)) @ np.diag(np.linspace(1, 4, 12)) + 2) * size
    table = np.vstack([table, np.repeat(table[:1], 100, 0), np.zeros((1, 12))])  # repeated rows and a zero vector count
    rows = [(i, v.tolist(), 0, "") for i, v in enumerate(table)]
    odd = [(900, None, 0, ""), (901, [], 0, ""), (902, [math.nan] * 12, 0, ""), (903, [None] + [1.0] * 11, 0, ""), (904, [math.inf] * 12, 0, "")]
    found = whitened_vectors(spark.createDataFrame(rows + odd, VECTORS).repartition(3)).collect()
    x = [[math.floor(1024 * c) + 100_000 for c in v] for v in table.tolist()]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    exact = [sum((n * c - s) ** 2 for c, s in zip(v, sums)) for v in x]
    centred = np.array([[(n * c - s) / n for c, s in zip(v, sums)] for v in x])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    want = centred @ vectors[:, :8] / np.sqrt(values[:8])
    got = np.zeros((n, 8))
    assert len(found) == 8 * n
    for r in found:
        assert int(r["deviation"]) == exact[r["vec_id"]] and r["n"] == n and r["identity_error"] < 1e-9
        assert abs(r["explained"] - values[r["component"] - 1] / values.sum()) < 1e-9
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
    got *= np.sign((got * want).sum(0))
    assert np.abs(got - want).max() < 1e-8


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], 0, "") for i in range(5)], VECTORS)
    assert whitened_vectors(same).count() == 0
    assert whitened_vectors(same.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i], 0, "") for i in range(5)], VECTORS)
    assert {r["component"] for r in whitened_vectors(line).collect()} == {1}
