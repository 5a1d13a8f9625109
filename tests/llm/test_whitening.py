"""Whitening and the exact spectrum behind it, against numpy and plain integers, on vectors made up for the tests."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from limitwise.llm.integer_spectrum import characteristic_polynomial, largest_roots, null_vectors, primes_below
from limitwise.llm.whitening import whiten


def exact_polynomial(matrix):
    """Coefficients by the Faddeev-LeVerrier recurrence in fractions, constant first."""
    d = len(matrix)
    a = np.array(matrix, object)
    m, coefficients = np.zeros((d, d), object), [Fraction(1)]
    for k in range(1, d + 1):
        m = a.dot(m) + coefficients[-1] * np.eye(d, dtype=int).astype(object)
        coefficients.append(Fraction(-1, k) * np.trace(a.dot(m)))
    return [int(c) for c in coefficients[::-1]]


def test_primes():
    assert primes_below(100, 30) == [p for p in range(99, 2, -1) if all(p % q for q in range(2, p))]


@pytest.mark.parametrize("rank", [1, 4, 9])
def test_characteristic_polynomial_and_roots(spark, rank):
    rng = np.random.default_rng(rank)
    half = rng.integers(-900, 900, (9, rank)).astype(object)
    half[3] = half[4]
    matrix = half.dot(half.T).tolist()
    polynomial = characteristic_polynomial(spark, matrix)
    assert polynomial == exact_polynomial(matrix)
    roots = largest_roots(polynomial, 9)
    expected = np.linalg.eigvalsh(np.array(matrix, float))[::-1]
    assert np.allclose([root / 2**bits for root, bits in roots], expected[: len(roots)], rtol=1e-9)
    assert len(roots) == np.linalg.matrix_rank(np.array(matrix, float))


def test_equal_roots_give_orthogonal_vectors(spark):
    matrix = (np.eye(5, dtype=int) * 12).tolist()
    matrix[4][4] = 30
    roots = largest_roots(characteristic_polynomial(spark, matrix), 5)
    vectors = null_vectors(matrix, roots)
    assert [round(root / 2**bits, 9) for root, bits in roots] == [30, 12, 12, 12, 12]
    assert np.allclose(vectors @ vectors.T, np.eye(5), atol=1e-15)
    assert np.allclose(vectors @ matrix, vectors * [[30], [12], [12], [12], [12]], atol=1e-12)


@pytest.mark.parametrize(("offset", "spread"), [(0, 50), (10**6, 3), (2**61, 2**60)])
def test_whitened_rows(spark, offset, spread):
    rng = np.random.default_rng(4)
    mixed = rng.standard_normal((90, 6)) @ rng.standard_normal((6, 6)) * spread / 12
    x = [[int(c) + offset for c in row] for row in np.floor(mixed)]
    odd = [(900, None), (901, []), (902, [1, None, 3, 4, 5, 6]), (903, [1, 2])]
    rows = [(i, row, 1.0) for i, row in enumerate(x)] + [(i, row, 2.0) for i, row in odd]
    got = whiten(spark.createDataFrame(rows, "key long, vec array<bigint>, component double"), "key", "vec", 4).collect()
    n, sums = len(x), [sum(column) for column in zip(*x, strict=True)]
    assert sorted((r.id, r.component) for r in got) == [(i, c) for i in range(n) for c in (1, 2, 3, 4)]
    deviations = [sum((n * c - s) ** 2 for c, s in zip(row, sums, strict=True)) for row in x]
    assert all(r.n == n and r.deviation == (deviations[r.id] if deviations[r.id] < 10**38 else None) for r in got)
    centred = np.array([[(n * c - s) / n for c, s in zip(row, sums, strict=True)] for row in x])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ vectors / np.sqrt(values))[:, ::-1]
    found = np.empty((n, 4))
    for r in got:
        found[r.id, r.component - 1] = r.whitened
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-12
    assert np.allclose(np.abs((found * expected[:, :4]).mean(axis=0)), 1, atol=1e-9)


def test_tables_without_variance(spark):
    schema = "key long, vec array<long>"
    assert whiten(spark.createDataFrame([], schema), "key", "vec").collect() == []
    assert whiten(spark.createDataFrame([(1, [5, 6]), (1, [5, 6])], schema), "key", "vec").collect() == []
