"""Whitening against a direct eigenvalue decomposition, over made-up vectors with odd rows among them."""

import numpy as np
import pytest

from ledgerlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, n long"


@pytest.mark.parametrize("eigenvalues", [
    [3.0], [2.0, 1.0], [5.0, 5.0, 1.0, 1.0], [0.0] * 4, [7.0] * 6, [10.0**-k for k in range(12)], list(np.linspace(0, 9, 40)), [4.0, 0.0, 0.0],
])
def test_eigenvectors_equal_a_direct_decomposition(eigenvalues):
    size = len(eigenvalues)
    turn = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]
    matrix = (turn * eigenvalues) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.leading_eigenvectors(matrix, 5)
    scale = max(np.linalg.norm(matrix), 1)
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:5], abs=1e-14 * scale)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-14 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14


def test_polar_factor_holds_the_signs():
    signs = whitening.polar_factor(np.diag([4.0, -1e-9, 2.0]))
    assert signs == pytest.approx(np.diag([1.0, -1.0, 1.0]), abs=1e-12)


def test_whitened_vectors_equal_a_direct_computation(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((400, 20)) * np.linspace(3, 0.5, 20)).astype(np.float32)
    rows = [(i, v.tolist(), "clash", 0) for i, v in enumerate(vectors)]
    copies = [(1000 + i, vectors[0].tolist(), "clash", 0) for i in range(200)]
    odd = [(2000, None, "", 0), (2001, [None] * 20, "", 0), (2002, [float("nan")] * 20, "", 0), (2003, [float("inf")] * 20, "", 0), (2004, [1e30] * 20, "", 0), (2005, [1.0], "", 0)]
    result = whitening.whitened_components(spark.createDataFrame(rows + copies + odd, SCHEMA).repartition(4), components=6).toPandas()
    assert set(result.vec_id) == {r[0] for r in rows + copies}
    x = np.floor(vectors.astype(float) * 64).astype(int) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, turn = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ turn[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    found = result[result.vec_id < 1000].sort_values(["vec_id", "component"])
    whitened = found.whitened.to_numpy().reshape(n, 6)
    assert whitened * np.sign((whitened * expected).sum(0)) == pytest.approx(expected, abs=1e-9)
    assert found.explained.to_numpy()[:6] == pytest.approx(values[::-1][:6] / values.sum(), rel=1e-12)
    assert found.deviation.to_numpy()[::6].tolist() == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for v in x]
    assert set(result.n) == {n} and result.identity_error.max() < 1e-10


def test_sums_of_squares_beyond_64_bits_are_null(spark):
    vectors = whitening.whole_steps(spark.createDataFrame([(1, [0.0]), (2, [1e14])], "vec_id long, embedding array<double>"), "embedding", 64, 0)
    model = whitening.fit_whitening(vectors, 1)
    assert model.n == 2 and model.sums == [64 * 10**14]
    assert [r.deviation for r in whitening.whiten(vectors, model, "vec_id").collect()] == [None, None]


def test_vectors_that_do_not_vary(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert whitening.whitened_components(empty).count() == 0
    same = spark.createDataFrame([(i, [1.0, 2.0], "", 0) for i in range(5)], SCHEMA)
    assert whitening.whitened_components(same).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i], "", 0) for i in range(5)], SCHEMA)
    assert {r.component for r in whitening.whitened_components(line).collect()} == {1}
