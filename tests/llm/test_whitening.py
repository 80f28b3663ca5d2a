import numpy as np
import pytest

from wedgeworks.llm.whitening import characteristic_polynomial, exact_products, largest_roots, whiten, whole_numbers


def table(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v]) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")


def whitened(spark, vectors, k=32):
    rows = whiten(whole_numbers(table(spark, vectors), 64), k).collect()
    return sorted(rows, key=lambda r: (r.vec_id, r.component))


def test_exact_products_of_large_numbers():
    x = np.random.default_rng(1).integers(-(1 << 61), 1 << 61, (1500, 3))
    big = x.astype(object)
    assert (exact_products(x) == big.T @ big).all()


def test_polynomial_and_roots(spark):
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 3]], object)  # eigenvalues 1, 3 and 3
    polynomial = characteristic_polynomial(spark, matrix)
    assert polynomial == [1, -7, 15, -9]
    assert [(round(float(r), 12), m) for r, m in largest_roots(polynomial, 7, 3)] == [(3.0, 2), (1.0, 1)]


def test_close_eigenvalues_equal_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, [5, 5, 5, 1, 0.1, 0.1], (400, 6))
    rows = whitened(spark, vectors, 4)
    x = np.floor(64 * vectors)
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / 400)
    expected = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([r.whitened for r in rows]).reshape(400, 4)
    assert np.abs(np.abs(got) - np.abs(expected)).max() < 1e-9
    assert np.abs(got.T @ got / 400 - np.eye(4)).max() < 1e-12 and rows[0].identity_error < 1e-12
    assert [r.explained for r in rows[:4]] == pytest.approx((values[::-1] / values.sum())[:4])
    total = x.sum(0)
    assert [r.deviation for r in rows[::4]] == ((400 * x - total) ** 2).sum(1).tolist()


def test_repeated_eigenvalues_and_constant_entries(spark):
    vectors = [[1, 0, 0, 7], [-1, 0, 0, 7], [0, 1, 0, 7], [0, -1, 0, 7], [0, 0, 1, 7], [0, 0, -1, 7]]
    rows = whitened(spark, vectors)
    assert [r.component for r in rows[:4]] == [1, 2, 3, 1]  # nothing varies along the fourth
    got = np.array([r.whitened for r in rows]).reshape(6, 3)
    assert np.abs(got.T @ got / 6 - np.eye(3)).max() < 1e-12


def test_odd_rows(spark):
    inf, nan = float("inf"), float("nan")
    sound = [[1, 2], [3, 5], [2, -1], [2, -1]]
    rows = whitened(spark, [*sound, None, [1, None], [inf, 0], [0, nan], [], [1e30, 0]])
    assert {r.vec_id for r in rows} == {0, 1, 2, 3} and rows[0].n == 4
    large = whitened(spark, [*sound, [1e16, 0]])
    assert large[-2].deviation is None and abs(abs(large[-2].whitened) - 2) < 1e-9
    assert whitened(spark, []) == whitened(spark, [None]) == whitened(spark, [[1, 2]]) == whitened(spark, [[1, 2]] * 3) == []
    with pytest.raises(ValueError):
        whitened(spark, [[1, 2], [1, 2, 3]])
