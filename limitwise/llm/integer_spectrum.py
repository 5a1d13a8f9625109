"""Eigenvalues and eigenvectors of a symmetric integer matrix without negative eigenvalues, from exact arithmetic.

The characteristic polynomial is found modulo many primes (a Spark task for
every few primes) and put together by Chinese remaindering. All its roots are
real, so Descartes' rule of signs counts the roots beyond any point exactly,
and halving intervals isolates them. Eigenvectors come from inverse iteration
in fixed-point arithmetic. The matrix is small: embedding width squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

# Eigenvalues are found to this many bits beyond the leading one, vectors in fixed point with twice as many.
ROOT_BITS = 96
_POINT = 2 * ROOT_BITS
_LARGEST_PRIME_BELOW = 1 << 31
_PRIMES_A_TASK = 8


def primes_below(limit: int, count: int) -> list[int]:
    """The `count` largest odd primes below `limit` (at most 2**31), by sieving blocks downwards."""
    small = np.ones(isqrt(limit) + 1, bool)
    small[:2] = False
    for n in range(2, isqrt(len(small)) + 1):
        if small[n]:
            small[n * n :: n] = False
    divisors, found, block = np.flatnonzero(small), [], 1 << 16
    while len(found) < count and limit > 3:
        start = max(3, limit - block)
        left = np.ones(limit - start, bool)
        for n in divisors[divisors * divisors < limit].tolist():
            left[max(n * n, -(-start // n) * n) - start :: n] = False
        found += (np.flatnonzero(left) + start)[::-1].tolist()
        limit = start
    return found[:count]


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(xI - matrix) modulo a prime below 2**31, constant first, by reduction to Hessenberg form."""
    h, d = matrix % prime, len(matrix)
    for k in range(d - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % prime) % prime
        # A similar matrix needs the inverse step on the columns.
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % prime).sum(axis=1)) % prime
    leading = np.zeros((d + 1, d + 1), np.int64)
    leading[0, 0] = 1
    for k in range(1, d + 1):
        leading[k, 1:] = leading[k - 1, :-1]
        weight, weights = 1, np.empty(k, np.int64)
        for i in range(k - 1, -1, -1):
            weights[i] = int(h[i, k - 1]) * weight % prime
            weight = weight * int(h[i, i - 1]) % prime if i else 0
        leading[k] = (leading[k] - (weights[:, None] * leading[:k] % prime).sum(axis=0)) % prime
    return leading[d]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients of det(xI - matrix), constant first.

    With eigenvalues of 0 or more, no coefficient exceeds (1 + trace / d) ** d,
    which says how many primes are needed.
    """
    d, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    bound = 2 * (2 + trace // d) ** d
    primes, product = [], 1
    for prime in primes_below(_LARGEST_PRIME_BELOW, bound.bit_length() // 30 + 1):
        primes.append(prime)
        product *= prime
        if product > bound:
            break

    def reduce_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        exact = np.array(matrix, object)
        for batch in batches:
            found = [polynomial_modulo((exact % prime).astype(np.int64), prime).tolist() for prime in batch["prime"].tolist()]
            yield pd.DataFrame({"prime": batch["prime"], "coefficients": found})

    table = spark.createDataFrame([(prime,) for prime in primes], "prime long").repartition(-(-len(primes) // _PRIMES_A_TASK))
    result = [0] * (d + 1)
    for row in table.mapInPandas(reduce_all, "prime long, coefficients array<long>").collect():
        others = product // row["prime"]
        share = others * pow(others, -1, row["prime"])
        result = [total + share * c for total, c in zip(result, row["coefficients"], strict=True)]
    return [c - product if c > product // 2 else c for c in (total % product for total in result)]


def _roots_beyond(polynomial: list[int], point: int) -> int:
    """How many roots exceed `point`, equal ones counted apart, for a polynomial with real roots only."""
    shifted = polynomial[::-1]
    for end in range(len(shifted), 1, -1):
        shifted[:end] = accumulate(shifted[:end], lambda total, c: total * point + c)
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], count: int) -> list[tuple[int, int]]:
    """The largest positive roots in falling order, each as (n, bits) for n / 2**bits, to ROOT_BITS bits.

    Works on intervals (low, high], which are halved until each holds one
    value; every step of an interval serves all roots within it.
    """
    degree = len(polynomial) - 1
    # No root exceeds the sum of all, which is minus the second coefficient.
    top = 1 << (-polynomial[-2]).bit_length()
    open_intervals, found = [(0, top, 0, _roots_beyond(polynomial, 0), 0)], []
    scaled: dict[int, list[int]] = {0: polynomial}
    while open_intervals and len(found) < count:
        low, high, bits, beyond_low, beyond_high = open_intervals.pop()
        if beyond_low == beyond_high:
            continue
        if low >> ROOT_BITS >= high - low:
            found += [(low + high, bits + 1)] * (beyond_low - beyond_high)
            continue
        if high - low == 1:
            low, high, bits = 2 * low, 2 * high, bits + 1
            if bits not in scaled:
                scaled[bits] = [c << bits * (degree - i) for i, c in enumerate(polynomial)]
        middle = (low + high) // 2
        beyond = _roots_beyond(scaled[bits], middle)
        open_intervals += [(low, middle, bits, beyond_low, beyond), (middle, high, bits, beyond, beyond_high)]
    return found[:count]


def _factored(matrix: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Row-pivoted triangular factors of a fixed-point matrix; a pivot of 0 becomes the least number."""
    lu, order = matrix.copy(), list(range(len(matrix)))
    for k in range(len(lu)):
        pivot = k + int(np.argmax(np.abs(lu[k:, k])))
        lu[[k, pivot]] = lu[[pivot, k]]
        order[k], order[pivot] = order[pivot], order[k]
        lu[k, k] = lu[k, k] or 1
        lu[k + 1 :, k] = (lu[k + 1 :, k] << _POINT) // lu[k, k]
        lu[k + 1 :, k + 1 :] -= lu[k + 1 :, k, None] * lu[k, k + 1 :] >> _POINT
    return lu, order


def _unit(vector: np.ndarray) -> np.ndarray:
    return (vector << _POINT) // max(isqrt(int((vector * vector).sum())), 1)


def null_vectors(matrix: list[list[int]], roots: list[tuple[int, int]]) -> np.ndarray:
    """A unit eigenvector for each root, one a row, as doubles; those of equal roots are orthogonal."""
    size = max(sum(matrix[i][i] for i in range(len(matrix))), 1)
    scaled = (np.array(matrix, object) << _POINT) // size
    rng, found = np.random.default_rng(0), []
    for root, bits in roots:
        shifted = scaled.copy()
        shifted[np.diag_indices(len(matrix))] -= (root << _POINT) // (size << bits)
        lu, order = _factored(shifted)
        vector = _unit(np.array([int(x * 2**60) << _POINT - 60 for x in rng.standard_normal(len(matrix))], object))
        for _ in range(3):
            vector = vector[order]
            for k in range(len(lu)):
                vector[k + 1 :] -= lu[k + 1 :, k] * vector[k] >> _POINT
            for k in range(len(lu) - 1, -1, -1):
                vector[k] = (vector[k] << _POINT) // lu[k, k]
                vector[:k] -= lu[:k, k] * vector[k] >> _POINT
            vector = _unit(vector)
            for other in found:
                vector = vector - (other * (int((other * vector).sum()) >> _POINT) >> _POINT)
            vector = _unit(vector)
        found.append(vector)
    return np.array([[int(x) / (1 << _POINT) for x in vector] for vector in found], np.float64).reshape(-1, len(matrix))
