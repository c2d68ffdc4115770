"""Exact whitening against numpy and against polynomials with known roots. All vectors are made up for the tests."""

import numpy as np
import pytest

from biblioforge.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, x int, label string"


def whitened(spark, vectors):
    rows = [(i, v, 0, "extra") for i, v in enumerate(vectors)]
    return whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(3)).toPandas()


def test_close_and_small_variances_far_from_zero(spark):
    rng = np.random.default_rng(3)
    scales = np.array([9, 9, 9.0001, 4, 1, 0.5, 0.2, 0.1, 0.05, 0.02])
    vectors = rng.normal(size=(500, 10)) * scales @ np.linalg.qr(rng.normal(size=(10, 10)))[0] + 5000
    odd = [None, [], [1.0, 2.0], [float("nan")] * 10, [None] * 10, [float("inf")] + [0.0] * 9]
    got = whitened(spark, vectors.tolist() + odd)
    x = np.floor(1024 * vectors).astype(np.int64)
    apart = 500 * x - x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov((x - x[0]).T, bias=True))
    assert len(got) == 500 * 8 and set(got["n"]) == {500} and (got["identity_error"] < 1e-9).all()
    assert {int(r.deviation) for r in got[got.vec_id == 3].itertuples()} == {int((apart[3] ** 2).sum())}
    by = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = apart / 500 @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert np.allclose(by * np.sign((by * want).sum(axis=0)), want, atol=1e-6)
    share = got.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(share, values[::-1][:8] / values.sum(), rtol=1e-9)


def test_equal_variances_and_directions_without_any(spark):
    corners = [[float(a), float(b), float(a), 7.0] for a in (-1, 1) for b in (-1, 1)]
    got = whitened(spark, corners * 3)
    assert set(got["component"]) == {1, 2} and (got["identity_error"] < 1e-12).all()
    square = [[float(a), float(b), float(c)] for a in (-1, 1) for b in (-1, 1) for c in (-1, 1)]
    got = whitened(spark, square)
    assert len(got) == 24 and np.allclose(got["explained"], 1 / 3) and (got["identity_error"] < 1e-12).all()


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 5, [None]])
def test_no_variance_gives_no_rows(spark, vectors):
    assert len(whitened(spark, vectors)) == 0


def test_polynomial_and_roots_are_exact(spark):
    turn = np.array([[2, 1, 0, 0], [1, 2, 0, 0], [0, 0, 3, 0], [0, 0, 0, 10 ** 15]], object)  # roots 1, 3, 3, 10^15
    coefficients = whitening.characteristic_polynomial(spark, turn)
    assert coefficients == [9 * 10 ** 15, -(9 + 15 * 10 ** 15), 15 + 7 * 10 ** 15, -(7 + 10 ** 15), 1]
    found = [r / (1 << whitening.ROOT_BITS) for r in whitening.largest_roots(coefficients, 9)]
    assert found == pytest.approx([1e15, 3, 3, 1], rel=1e-15)
