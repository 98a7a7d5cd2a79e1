"""Whitening against numpy's own eigenvectors, on vectors made up for the tests."""

import numpy as np
import pytest

from cellwatch.llm.whitening import leading_components, whiten


@pytest.mark.parametrize("values", [[5.0, 3, 1], [2.0] * 5, [3.0, 3, 3, 1, 0, 0], [4.0], [1e6, 1, 1 - 1e-9, 1e-3], [0.0, 0.0]])
def test_leading_components(values):
    q, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))
    matrix = q @ np.diag(values) @ q.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_components(matrix, len(values))
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-12 * max(1, max(values)))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(1, max(values)))


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(300, 4)) @ rng.normal(size=(4, 4)) + 1000).tolist()
    x = [row + [7.0] for row in x] + [[1000.0] * 4 + [7.0]] * 50
    odd = [None, [], [1.0], [1.0, None, 2.0, 3.0, 7.0], [float("nan")] * 5, [float("inf")] * 5]
    rows = spark.createDataFrame([(k, v, "a") for k, v in enumerate(x + odd)], "vec_id long, vector array<double>, whitened string")
    got = {r.vec_id: r.whitened for r in whiten(rows, 3).collect()}
    assert sorted(got) == list(range(350))
    data = np.array(x)
    centred = data - data.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(data))
    want = centred @ directions[:, :-4:-1] / np.sqrt(variances[:-4:-1])
    mine = np.array([got[k] for k in range(350)])
    assert np.allclose(np.abs(mine), np.abs(want), atol=1e-8)
    assert np.allclose(np.cov(mine.T, bias=True), np.eye(3), atol=1e-9)


def test_constant_and_empty_tables(spark):
    same = spark.createDataFrame([([1.0, 2.0],)] * 3, "vector array<double>")
    assert [r.whitened for r in whiten(same).collect()] == [[]] * 3
    assert whiten(same.limit(0)).count() == 0
