"""Whitened vectors against numpy's covariances and eigenvectors; all vectors are made up for the tests."""

from __future__ import annotations

import numpy as np

from dockflow.llm.whitening import exact_products, fit_whitener, identity_error, largest_roots, whiten

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, "own") for k, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_components_deviation_and_whitened_values_agree_with_numpy(spark):
    r = np.random.default_rng(3)
    good = (r.standard_normal((400, 12)) @ r.standard_normal((12, 12)) + 5).astype(np.float32).tolist()
    good += [good[0]] * 200     # one very common vector
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0] * 5, [1e30] * 12]
    vectors = table(spark, good + odd)
    whitener = fit_whitener(vectors, most=8)
    x = np.floor(np.array(good) * 64)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    assert whitener.n == 600
    np.testing.assert_allclose(whitener.variances, values, rtol=1e-12)
    np.testing.assert_allclose(whitener.explained, values / x.var(axis=0).sum(), rtol=1e-12)
    np.testing.assert_allclose(abs((whitener.components * axes.T).sum(axis=1)), 1, rtol=1e-12)
    out = whiten(vectors, whitener)
    rows = sorted(out.collect(), key=lambda r: r["vec_id"])
    assert [r["vec_id"] for r in rows] == list(range(600)) and identity_error(out) < 1e-9
    np.testing.assert_allclose([r["whitened"] for r in rows], (x - x.mean(axis=0)) @ whitener.components.T / np.sqrt(values), atol=1e-9)
    whole = x.astype(int)
    assert [r["deviation"] for r in rows] == ((600 * whole - whole.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_equal_directions_and_few_dimensions(spark):
    # The corners of a cube vary alike in three directions, and not at all in the fourth.
    corners = [[a, b, c, 7.0] for a in (0.0, 1.0) for b in (0.0, 1.0) for c in (0.0, 1.0)]
    whitener = fit_whitener(table(spark, corners))
    np.testing.assert_allclose(whitener.variances, [1024] * 3, rtol=1e-15)
    np.testing.assert_allclose(whitener.components @ whitener.components.T, np.eye(3), atol=1e-14)
    assert identity_error(whiten(table(spark, corners), whitener)) < 1e-12
    assert fit_whitener(table(spark, [[2.0]] * 3)).variances == []
    assert fit_whitener(table(spark, [None, []])) is None


def test_exact_products_of_large_numbers():
    x = np.array([[2 ** 55 + 1, -3], [-(2 ** 56) + 7, 5]])
    assert (exact_products(x) == x.astype(object).T @ x.astype(object)).all()


def test_close_small_and_repeated_roots():
    roots = [10 ** 12 + 1, 10 ** 12, 10 ** 12, 3, 0, 0]
    polynomial = [1]
    for r in roots:
        polynomial = [a - r * b for a, b in zip([*polynomial, 0], [0, *polynomial])]
    found, shift = largest_roots(polynomial, 10)
    assert [round(f / 2 ** shift) for f in found] == roots[:4]
