"""Whitening against numpy's eigendecomposition and exact integer arithmetic."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from geoenrich.llm.whitening import characteristic_polynomial, components, exact_sums, largest_roots, roots_above, whitened


def determinant(rows: list[list[Fraction]]) -> Fraction:
    if not rows:
        return Fraction(1)
    return sum((-1) ** j * v * determinant([r[:j] + r[j + 1 :] for r in rows[1:]]) for j, v in enumerate(rows[0]) if v) or Fraction(0)


def test_polynomial_is_exact(spark):
    x = np.random.default_rng(1).integers(-10**6, 10**6, (5, 5)).astype(object)
    matrix = x.T @ x
    found = characteristic_polynomial(spark, matrix)
    for t in (0, 1, -3, 10**7):
        rows = [[Fraction(int(t * (i == j) - matrix[i, j])) for j in range(5)] for i in range(5)]
        assert sum(c * t**k for k, c in enumerate(found)) == determinant(rows)


def test_equal_roots_are_found_as_often_as_they_occur():
    polynomial = [1]
    for root in (3, 7, 7, 7, 12):
        polynomial = [a - root * b for a, b in zip([0, *polynomial], [*polynomial, 0])]
    assert [roots_above(polynomial, t) for t in (0, 3, 6, 7, 11, 12)] == [5, 4, 4, 1, 1, 0]
    assert [round(float(r), 9) for r in largest_roots(polynomial, 4)] == [12, 7, 7, 7]
    found = components(np.diag([7, 12, 7, 3, 7]).astype(object), largest_roots(polynomial, 4))
    assert np.allclose(found.T @ found, np.eye(4), atol=1e-12) and np.allclose(found[3], 0, atol=1e-12)


@pytest.mark.parametrize("size", [1, 3, 12])
def test_results_equal_an_eigendecomposition(spark, size):
    vectors = np.random.default_rng(size).normal(0.5, np.arange(1, size + 1) / size, (300, size))
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)] + [(900, vectors[0].tolist(), None)]
    found = whitened(spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string").repartition(7)).toPandas()
    x = np.floor(vectors * 256).astype(np.int64)
    fit = np.unique(x, axis=0)  # in one dimension, some rows become equal
    values, directions = np.linalg.eigh(np.atleast_2d(np.cov(fit.T.astype(float), bias=True)))
    assert set(found.n) == {len(fit)} and found.identity_error.max() < 1e-9 and len(found) == 301 * min(4, size)
    for k in range(min(4, size)):
        mine = found[found.component == k + 1].sort_values("vec_id")
        theirs = (x - fit.mean(0)) @ directions[:, -1 - k] / np.sqrt(values[-1 - k])
        theirs *= np.sign(theirs[0] * mine.whitened.iloc[0])
        assert np.allclose(mine.whitened, [*theirs, theirs[0]], atol=1e-9)
        assert np.allclose(mine.explained, values[-1 - k] / values.sum(), rtol=1e-9)
        assert mine.deviation.tolist()[:300] == ((len(fit) * x - fit.sum(0)) ** 2).sum(1).tolist()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [1.0, None]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [1.0, 2.0, 3.0]), (None, [1.0, 0.0]), (8, [0.0, 0.0]), (8, [0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = whitened(table).collect()
    # the two vectors that differ lie on one line, so there is one component
    assert sorted((r.vec_id or 0, r.component, r.n, round(abs(r.whitened), 9)) for r in found) == [(0, 1, 2, 1.0), (8, 1, 2, 1.0), (8, 1, 2, 1.0)]
    assert whitened(table.where("vec_id = 8")).count() == 0 and whitened(table.limit(0)).count() == 0


def test_sums_of_large_entries_are_exact(spark):
    rows = [([2**61, -(2**61)],), ([2**61 - 1, 5],), ([-3, 2**60],)]
    n, sums, products = exact_sums(spark.createDataFrame(rows, "x array<long>").repartition(3), 2)
    x = np.array([r[0] for r in rows], object)
    assert n == 3 and (sums == x.sum(axis=0)).all() and (products == x.T @ x).all()
