"""Whitening against NumPy's eigenvectors and exact integer arithmetic."""

import numpy as np
import pytest

from quarry.llm import whitening as wh


def _rows(vectors):
    return [(i, None if v is None else [None if x is None else int(x) for x in v], 0) for i, v in enumerate(vectors)]


def _whiten(spark, vectors, components=16):
    df = spark.createDataFrame(_rows(vectors), "vec_id long, vector array<bigint>, whitened int")
    model = wh.fit_whitening(df, components=components)
    return model, {r["vec_id"]: r for r in wh.whiten(df, model).collect()}


@pytest.mark.parametrize("scale, offset", [(30, 1_000_000), (3_000, -7), (10 ** 9, 10 ** 15)])
def test_agrees_with_numpy(spark, scale, offset):
    random = np.random.default_rng(2)
    vectors = (random.standard_normal((400, 9)) * np.arange(1, 10) * scale).astype(np.int64)
    model, got = _whiten(spark, [*(vectors + offset), *(vectors[:50] + offset), None, [None] * 9], components=5)
    distinct = np.unique(vectors, axis=0)
    values, units = np.linalg.eigh(np.cov(distinct.T.astype(float), bias=True))
    want = (vectors - distinct.mean(axis=0)) @ units[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    have = np.array([got[i]["whitened"] for i in range(400)])
    np.testing.assert_allclose(have * np.sign((have * want).sum(axis=0)), want, atol=1e-9)
    np.testing.assert_allclose(model.explained, (values[::-1] / values.sum())[:5], rtol=1e-9)
    assert model.identity_error < 1e-12 and len(got) == 450
    n, total = len(distinct), distinct.sum(axis=0)
    exact = [sum((n * int(x) - int(s)) ** 2 for x, s in zip(v, total)) for v in vectors]
    assert [got[i]["deviation"] for i in range(400)] == [x if x < 10 ** 38 else None for x in exact]


def test_equal_and_missing_variances(spark):
    # The corners of a cross have the same variance in two directions, and none in the third.
    model, got = _whiten(spark, [[5, 0, 3], [-5, 0, 3], [0, 5, 3], [0, -5, 3], [0, 5, 3]])
    assert model.count == 4 and model.explained == [0.5, 0.5] and model.identity_error < 1e-12
    white = np.array([got[i]["whitened"] for i in range(4)])
    np.testing.assert_allclose(white.T @ white / 4, np.eye(2), atol=1e-12)


def test_short_vectors_are_filled_up(spark):
    _, got = _whiten(spark, [[4, 0], [4], [], [1, 8]])
    assert got[0]["whitened"] == got[1]["whitened"] != got[2]["whitened"]


def test_tables_without_variance(spark):
    for vectors in ([], [None], [[1, 2]], [[1, 2]] * 3, [[]]):
        model, got = _whiten(spark, vectors)
        assert model.explained == [] and all(r["whitened"] == [] for r in got.values())
        assert len(got) == sum(v is not None for v in vectors)


def test_quantised(spark):
    df = spark.createDataFrame([([0.5, -0.01],), ([float("nan")],), ([None],), (None,), ([1e30],), ([],)], "v array<double>")
    assert [r[0] for r in df.select(wh.quantised(df["v"], 64)).collect()] == [[32, -1], None, None, None, None, []]


def test_polynomial_modulo_a_prime():
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 5]], object)
    assert wh.polynomial_modulo(matrix, 10007).tolist() == [-15 % 10007, 23, -9 % 10007, 1]


def test_roots_as_close_as_integers_allow():
    # (x - 7)**2 (x - 8) (x**2 - 2)
    polynomial = np.poly1d([1, -7]) ** 2 * np.poly1d([1, -8]) * np.poly1d([1, 0, -2])
    polynomial = [int(x) for x in polynomial.coeffs[::-1]]
    found = [wh.find_root(polynomial, k, 22) for k in (1, 2, 3, 4)]
    assert [round(p / 2 ** bits, 12) for p, bits, _ in found] == [8, 7, 7, 1.414213562373]
    assert [place for *_, place in found] == [0, 0, 1, 0]
