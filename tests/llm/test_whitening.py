"""Whitened vectors against their exact covariance, also where eigenvalues repeat or vanish."""

import math
from fractions import Fraction

import numpy as np
import pytest

from authlens.llm.whitening import characteristic_polynomial, largest_roots, whiten

random = np.random.default_rng(3)
CASES = {
    "many": random.normal(size=(300, 12)),
    "large mean": random.normal(size=(50, 5)) + 1e6,
    "equal eigenvalues": np.vstack([np.eye(6), -np.eye(6)]),
    "dependent": np.stack([np.arange(40.0), np.arange(40.0) * 2, np.zeros(40), np.arange(40.0) % 7], axis=1),
    "huge": np.array([[3e38, 0.0], [0.0, -3e38], [1.0, 1.0]]),
    "two": np.array([[0.5, 1.0, 2.0], [0.25, 1.0, 2.0]]),
}


@pytest.mark.parametrize("name", CASES)
def test_whitened_vectors_have_no_covariance(spark, name):
    rows = [(i, [float(x) for x in v], "kept") for i, v in enumerate(CASES[name])]
    copies = [(None, rows[0][1], ""), *[(i, rows[1][1], "") for i in range(900, 950)]]
    bad = [(1000, None, ""), (1001, [None] * len(rows[0][1]), ""), (1002, [math.nan] * len(rows[0][1]), ""), (1003, [math.inf] * len(rows[0][1]), ""), (1004, [1.0], "")]
    vectors = spark.createDataFrame([*rows, *copies, *bad], "vec_id long, embedding array<double>, whitened string")
    found, fitted = whiten(vectors)
    found = [(r.vec_id, int(r.deviation), r.whitened) for r in found.collect()]
    assert sorted(str(r[0]) for r in found) == sorted(str(r[0]) for r in [*rows, *copies])

    grid = {r[0]: [max(-(2**63), min(2**63 - 1, math.floor(64 * x))) for x in r[1]] for r in rows}
    distinct = {tuple(x): i for i, x in reversed(grid.items())}
    n, sums = len(distinct), [sum(x) for x in zip(*distinct)]
    assert (fitted.n, fitted.sums) == (n, sums)
    by_id = {r[0]: r for r in found}
    for i, x in grid.items():
        assert by_id[i][1] == sum((n * a - s) ** 2 for a, s in zip(x, sums))
    white = np.array([by_id[i][2] for i in distinct.values()])
    exact = np.array([[float(a - Fraction(s, n)) for a, s in zip(x, sums)] for x in distinct])
    assert white.shape[1] == np.linalg.matrix_rank(exact)
    assert np.abs(white.T @ white / n - np.eye(white.shape[1])).max() < 1e-9 and fitted.identity_error < 1e-9
    assert np.allclose(fitted.eigenvalues, np.linalg.svd(exact)[1][: white.shape[1]] ** 2 / n)
    assert np.all(np.diff(fitted.eigenvalues) <= 0)


def test_characteristic_polynomial_is_exact(spark):
    half = random.integers(-(10**9), 10**9, size=(9, 7)).astype(object)
    matrix = half.T @ half
    # Traces of powers give the coefficients in another way.
    expected, power = [1], np.eye(7, dtype=object)
    for k in range(1, 8):
        power = matrix @ (power if k == 1 else power + expected[-1] * np.eye(7, dtype=object))
        expected.append(-int(np.trace(power)) // k)
    assert characteristic_polynomial(spark, matrix) == expected[::-1]


def test_repeated_roots_are_counted():
    # (x - 2)^2 (x - 1) x^2
    assert [round(r, 20) for r in largest_roots([0, 0, -4, 8, -5, 1], 16)] == [2, 2, 1]


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, [])]):
        found, fitted = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
        assert fitted is None and found.count() == 0
