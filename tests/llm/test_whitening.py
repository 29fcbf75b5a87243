"""Whitening against numpy's eigenvectors, and on embeddings with missing or odd entries. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from strata.llm import whitening
from strata.llm.whitening import Grid


def table(spark, rows):
    return spark.createDataFrame(rows, "id long, v array<float>, whitened string").repartition(3)


@pytest.mark.parametrize("matrix", [np.eye(6), np.diag([5.0, 5, 5, 1, 0]), np.ones((4, 4)), np.array([[3.0]]), np.zeros((3, 3))])
def test_components_of_matrices_with_equal_or_no_eigenvalues(matrix):
    values, axes = whitening.leading_components(matrix, 4)
    expected = np.linalg.eigvalsh(matrix)[::-1][:4]
    assert np.allclose(values, expected[expected > 1e-9], atol=1e-12)
    assert np.allclose(axes @ axes.T, np.eye(len(axes)), atol=1e-12)
    assert np.allclose(matrix @ axes.T, axes.T * values, atol=1e-12)


def test_whitened_vectors_agree_with_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12)) / 5).astype(np.float32)
    vectors[100:200] = vectors[0]
    odd = [(900, None, "x"), (901, [None] * 12, "x"), (902, [float("nan")] * 12, "x"), (903, [float("inf")] + [0.0] * 11, "x"), (904, [], "x")]
    df = table(spark, [(n, v.tolist(), "clash") for n, v in enumerate(vectors)] + odd)
    fit = whitening.fit_whitening(df, "v", components=5)
    whitened = whitening.whiten(df, fit, "v")
    got = {r["id"]: r for r in whitened.collect()}
    assert sorted(got) == list(range(300))

    x = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    expected = centred @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(np.abs([got[n]["whitened"] for n in range(300)]), np.abs(expected), atol=1e-9)
    assert [int(got[n]["deviation"]) for n in range(300)] == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert whitening.identity_error(whitened, 5) < 1e-9


def test_deviations_beyond_64_bits_stay_exact():
    away = np.array([[3_000_000_000, 3_000_000_001], [1, 2]])
    assert [int(v.as_py()) for v in whitening._squared_lengths(away)] == [3_000_000_000**2 + 3_000_000_001**2, 5]


def test_no_vectors_equal_vectors_and_unequal_lengths(spark):
    none = table(spark, [(1, None, None)])
    assert whitening.fit_whitening(none, "v") is None
    assert whitening.whiten(none, None, "v").count() == 0
    assert whitening.identity_error(whitening.whiten(none, None, "v"), 0) is None

    equal = table(spark, [(n, [0.5, 0.25], None) for n in range(5)])
    fit = whitening.fit_whitening(equal, "v", grid=Grid(scale=4, shift=0))
    assert fit.sums.tolist() == [10, 5] and len(fit.variances) == 0
    assert all(r["whitened"] == [] and r["deviation"] == 0 for r in whitening.whiten(equal, fit, "v", Grid(scale=4, shift=0)).collect())

    with pytest.raises(Exception, match="can't be whitened together"):
        whitening.fit_whitening(table(spark, [(1, [0.5, 0.25], None), (2, [1.0], None)]), "v")
