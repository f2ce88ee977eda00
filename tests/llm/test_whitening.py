"""Whitening against a direct solution, on vectors made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from meteoframe.llm.whitening import symmetric_components, whitened_components


@pytest.mark.parametrize("matrix", [
    np.zeros((3, 3)), np.eye(4), np.diag([3.0, 3, 1, 1, 0]), np.ones((6, 6)), np.array([[2.0]]),
    np.cov(np.random.default_rng(1).normal(size=(40, 200))), np.cov(np.random.default_rng(2).normal(size=(50, 20)))])
def test_components_of_a_symmetric_matrix(matrix):
    values, vectors = symmetric_components(matrix)
    size = max(np.abs(matrix).max(), 1)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-13 * size * len(matrix))
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * size)


def test_whitened_values(spark):
    random = np.random.default_rng(6)
    vectors = (random.normal(size=(300, 8)) * [5, 3, 2, 1, 1, 0.5, 0.2, 0.1]).tolist()
    # Repeated, null, empty and unfinished vectors, and one of another size.
    vectors += vectors[:40] + [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1.0]]
    frame = spark.createDataFrame([(i, v, 1.0) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>, whitened double")
    rows = whitened_components(frame).collect()
    x = np.floor(256 * np.array(vectors[:340])).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(rows) == 340 * 4
    found = {(r["vec_id"], r["component"]): r for r in rows}
    for k in range(1, 5):
        want = (x - sums / n) @ directions[:, -k] / np.sqrt(values[-k])
        got = np.array([found[i, k]["whitened"] for i in range(340)])
        assert np.allclose(got, want * np.sign(want @ got), atol=1e-9)
        assert found[0, k]["explained"] == pytest.approx(values[-k] / values.sum())
    for r in rows:
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert r["deviation"] == ((n * x[r["vec_id"]] - sums) ** 2).sum()


def test_vectors_without_variance_have_no_component(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitened_components(same).collect() == []
    assert whitened_components(same.limit(0)).collect() == []
    line = whitened_components(same.union(spark.createDataFrame([(3, [2.0, 2.0])], same.schema))).collect()
    assert sorted((r["vec_id"], r["component"], round(abs(r["whitened"]), 9)) for r in line) == [(1, 1, 1), (2, 1, 1), (3, 1, 1)]
