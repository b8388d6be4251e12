"""Whitening against a dense eigensolver on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from epipanel.llm import whitening


def covariance(kind: str, size: int) -> np.ndarray:
    rng = np.random.default_rng(size)
    a = rng.standard_normal((size, 2 * size))
    if kind == "repeated":  # many equal eigenvalues
        q = np.linalg.qr(a[:, :size])[0]
        a = q * np.sqrt(np.repeat([5.0, 1.0], [size // 3, size - size // 3]))
    return a[:, :5] @ a[:, :5].T if kind == "flat" else a @ a.T


@pytest.mark.parametrize("kind, size", [("full", 1), ("full", 5), ("full", 64), ("full", 150), ("repeated", 64), ("flat", 40)])
def test_eigenpairs_match_a_dense_solver(kind, size):
    matrix = covariance(kind, size)
    values, vectors = whitening.largest_eigenpairs(matrix, 16)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    assert len(values) == min(16, size, 5 if kind == "flat" else size)
    assert np.allclose(values, expected[:len(values)], rtol=1e-10)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-9 * expected[0])
    assert whitening.count_above(matrix, expected[0] * 0.5) == (expected > expected[0] * 0.5).sum()


def test_every_row_is_whitened_by_the_distinct_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-40, 40, (80, 6)) + 1_000_000
    vectors[:, 5] = 1_000_000  # nothing varies here
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(100 + i, vectors[0].tolist()) for i in range(50)]
    table = spark.createDataFrame(rows, "id long, x array<long>").repartition(4)
    model = whitening.fit_whitening(table, "x", 16)
    assert (model.n, model.sums.tolist(), len(model.values)) == (80, vectors.sum(axis=0).tolist(), 5)
    exact = np.cov(vectors.T, bias=True)
    assert np.allclose(model.values, np.linalg.eigvalsh(exact)[::-1][:5]) and np.isclose(model.trace, np.trace(exact))
    found = {r.id: r for r in table.select("id", whitening.whitened(table["x"], model).alias("w"),
                                           whitening.deviation(table["x"], model).alias("d")).collect()}
    assert np.allclose(np.cov(np.array([found[i].w for i in range(80)]).T, bias=True), np.eye(5), atol=1e-9)
    assert model.identity_error < 1e-9 and len(found) == 130 and found[120].w == found[0].w
    assert found[7].d == sum((80 * int(a) - int(b))**2 for a, b in zip(vectors[7], vectors.sum(axis=0)))


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, []), (7, [1.0]),
            (8, [0.0, 0.5])]
    table = spark.createDataFrame(rows, "id long, v array<float>")
    assert sorted(r.id for r in whitening.whole_vectors(table, "v").collect()) == [1, 8]
    none = table.where("id > 99")
    assert whitening.whole_vectors(none, "v").count() == 0
    assert whitening.fit_whitening(none.selectExpr("id", "cast(v as array<long>) x"), "x") is None
    one = table.where("id = 1").selectExpr("id", "cast(v as array<long>) x")
    assert len(whitening.fit_whitening(one, "x").values) == 0
