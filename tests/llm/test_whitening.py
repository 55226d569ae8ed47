"""Whitening against the eigenvalues of the whole covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from cellpulse.llm import whitening


def _frame(spark, rows):
    return spark.createDataFrame([(k, row, "x", 3) for k, row in enumerate(rows)], "vec_id long, embedding array<double>, n string, component int")


def test_matches_eigenvectors(spark):
    pick = np.random.default_rng(2)
    points = pick.normal(size=(400, 9)) @ np.diag([9, 5, 3, 2, 1, 1, 0.5, 0.3, 0.1]) + 40
    odd = [None, [], [None] * 9, [float("nan"), *[1.0] * 8], [float("inf"), *[1.0] * 8]]
    found = whitening.whitened_vectors(_frame(spark, [*points.tolist(), *points[:50].tolist() * 3, *odd])).collect()
    whole = np.floor(points * 256)
    centred = whole - whole.mean(axis=0)
    variances, vectors = np.linalg.eigh(centred.T @ centred / len(whole))
    want = centred @ vectors[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    assert len(found) == 4 * 550 and {row["n"] for row in found} == {400}
    got = np.zeros((550, 4))
    for row in found:
        got[row["vec_id"], row["component"] - 1] = row["whitened"]
        assert row["explained"] == pytest.approx(variances[::-1][row["component"] - 1] / variances.sum(), rel=1e-9)
        assert row["identity_error"] < 1e-9
        if row["vec_id"] < 400:
            assert row["deviation"] == sum((400 * int(x) - int(s)) ** 2 for x, s in zip(whole[row["vec_id"]], whole.sum(axis=0)))
    assert np.allclose(np.abs(got[:400]), np.abs(want), atol=1e-8)
    assert np.allclose(got[400:450], got[:50])


def test_tiny_variances_keep_their_precision():
    """Entries that differ by many powers of ten, with known variances."""
    scales = np.array([1e6, 1.0, 1e-5])
    turned = np.array([[1, 0.5, 0.25], [0.5, 1, 0.5], [0.25, 0.5, 1]])
    matrix = turned * np.outer(scales, scales)
    columns = whitening.orthogonal_columns(whitening.pivoted_cholesky(matrix))
    assert np.prod((columns**2).sum(axis=0)) == pytest.approx(np.linalg.det(turned) * np.prod(scales**2), rel=1e-10)
    assert np.allclose(columns @ columns.T, matrix, rtol=1e-12)


def test_fewer_directions_give_fewer_components(spark):
    line = [[float(k), 2.0 * k, 7.0] for k in range(10)]
    rows = whitening.whitened_vectors(_frame(spark, line)).collect()
    assert {row["component"] for row in rows} == {1} and all(row["explained"] == pytest.approx(1) for row in rows)
    assert whitening.whitened_vectors(_frame(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whitening.whitened_vectors(_frame(spark, [[1.0]]).limit(0)).count() == 0


def test_lengths_have_models_of_their_own(spark):
    rows = whitening.whitened_vectors(_frame(spark, [[1.0], [3.0], [1.0, 0.0], [0.0, 5.0], [2.0, 2.0]])).collect()
    assert {(row["vec_id"] < 2, row["n"]) for row in rows} == {(True, 2), (False, 3)}


def test_deviation_beyond_64_bits_is_null():
    model = whitening.Whitening(10**9, np.array([0.0]), np.eye(1), np.ones(1), 1.0)
    assert whitening._deviations(np.array([[1.0], [2000.0]]), model) == [10**18, None]
