"""Whitening of embeddings with components that are right to double precision.

Entries are rounded down to a grid, so that the scatter matrix of the distinct vectors consists of
whole numbers and no sum is ever rounded, however many vectors there are. Its characteristic polynomial
is worked out modulo many primes, each in a task of its own, by reduction to Hessenberg form, and put
together by the Chinese remainder theorem. As all its roots are real, the sign changes of the shifted
polynomial count the roots beyond a number; bisection isolates the largest ones to many digits. Inverse
iteration on the nearly singular matrix then gives each root's component.
"""

from __future__ import annotations

import random
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from math import comb, prod

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.llm.text import read

# Ship this module's functions to Python workers by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LIMB = 20  # bits; products of two limbs, summed over BATCH rows, are exact in double precision
BATCH = 1 << 13
ROOT_BITS = 200  # relative precision of the eigenvalues
SAME = 120  # eigenvalues that agree in so many bits share a space
DIGITS = 90  # decimal digits that components are worked out with


@dataclass
class Whitening:
    """What a whitening needs: the number of distinct vectors ``n``, the sums of their grid numbers,
    unit ``components`` (rows) by falling eigenvalue, the eigenvalues of the covariance, its trace, and
    the largest difference between the covariance of whitened vectors and the identity."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float


def exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` of whole numbers, as Python integers."""
    limbs, rest = [], rows
    while np.abs(rest).max(initial=0) >= 1 << LIMB:
        limbs.append((rest & ((1 << LIMB) - 1)).astype(np.float64))
        rest = rest >> LIMB
    limbs.append(rest.astype(np.float64))
    total = np.zeros((rows.shape[1],) * 2, dtype=object)
    for i, a in enumerate(limbs):
        for j, b in enumerate(limbs):
            total += (a.T @ b).astype(np.int64).astype(object) << (LIMB * (i + j))
    return total


def as_rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def moments(points: DataFrame, width: int) -> np.ndarray:
    """Exact sums over the distinct ``point`` vectors of all products of two entries, with a leading 1 as
    a further entry: the number of vectors, their sums and their products."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1,) * 2, dtype=object)
        for batch in batches:
            rows = as_rows(batch.column(0), width)
            for first in range(0, len(rows), BATCH):
                some = rows[first : first + BATCH]
                total += exact_products(np.hstack([np.ones((len(some), 1), dtype=np.int64), some]))
        i, j = np.triu_indices(width + 1)
        # Two numbers for each sum, so that no sum of them is too long for a decimal.
        high, low = total[i, j] >> 64, total[i, j] & ((1 << 64) - 1)
        numbers = [pa.array([Decimal(x) for x in part], pa.decimal128(38, 0)) for part in (high, low)]
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), *numbers], ["i", "j", "high", "low"])

    # At most width^2 numbers reach the driver.
    sums = points.distinct().mapInArrow(add_up, "i int, j int, high decimal(38,0), low decimal(38,0)")
    sums = sums.groupBy("i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    out = np.zeros((width + 1,) * 2, dtype=object)
    for row in sums.collect():
        out[row.i, row.j] = out[row.j, row.i] = (int(row.high) << 64) + int(row.low)
    return out


def is_prime(n: int) -> bool:
    """Miller's test with bases that decide all numbers of 32 bits."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x in (1, n - 1):
            continue
        if all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_beyond(bound: int) -> list[int]:
    """The largest primes below 2^31 whose product exceeds ``bound``."""
    found, product, n = [], 1, (1 << 31) - 1
    while product <= bound:
        if is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo the prime ``p``, constant first."""
    h, d = (matrix % p).astype(np.int64), len(matrix)
    for k in range(d - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        at = k + 1 + below[0]
        h[[k + 1, at]] = h[[at, k + 1]]
        h[:, [k + 1, at]] = h[:, [at, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :, k:] = (h[k + 2 :, k:] - factors[:, None] * h[k + 1, k:]) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % p).sum(axis=1)) % p
    # Polynomials of the leading blocks; path[r] is the product of the entries below the diagonal from r on.
    blocks, path = np.zeros((d + 1, d + 1), dtype=np.int64), np.ones(d, dtype=np.int64)
    blocks[0, 0] = 1
    for k in range(d):
        if k:
            path[:k] = path[:k] * h[k, k - 1] % p
        factors = np.append(h[:k, k] * path[:k] % p, h[k, k])
        blocks[k + 1, 1:] = blocks[k, :-1]
        blocks[k + 1] = (blocks[k + 1] - (factors[:, None] * blocks[: k + 1] % p).sum(axis=0)) % p
    return blocks[d]


def over_tasks(spark: SparkSession, items: list, work: Callable) -> list:
    """``work`` on each item, in a task of its own; results are lists of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([[str(x) for x in work(items[i])]])], ["id", "found"])

    rows = spark.range(0, len(items), 1, min(len(items), 4 * spark.sparkContext.defaultParallelism)).mapInArrow(run, "id long, found array<string>")
    return [row.found for row in sorted(rows.collect())]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant first, for a symmetric matrix without negative eigenvalues."""
    d, trace = len(matrix), int(np.trace(matrix))
    # No coefficient is larger than if all eigenvalues were equal; signs alternate.
    primes = primes_beyond(max(comb(d, k) * trace**k // d**k + 1 for k in range(d + 1)))
    residues = over_tasks(spark, primes, lambda p: polynomial_modulo(matrix, p))
    product, out = prod(primes), [0] * (d + 1)
    for p, residue in zip(primes, residues):
        unit = product // p * pow(product // p, -1, p)
        for i, x in enumerate(residue):
            out[i] += (-1) ** (d - i) * int(x) * unit
    return [(-1) ** (d - i) * (x % product) for i, x in enumerate(out)]


def roots_beyond(coefficients: list[int], x: int) -> int:
    """How many roots exceed ``x``, if all roots are real: the sign changes of the polynomial shifted by x."""
    c = list(coefficients)
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += x * c[j + 1]
    signs = [a > 0 for a in c if a]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], count: int) -> list[Decimal]:
    """The ``count`` largest roots, repeated ones included, without zeros. All roots must be real and
    not negative."""
    d = len(coefficients) - 1
    zeros = next(i for i, c in enumerate(coefficients) if c)
    out: list[Decimal] = []
    for k in range(1, min(count, d - zeros) + 1):
        # The root lies in (low, high] / 2^bits.
        low, high, bits, scaled = 0, -coefficients[-2], 0, coefficients
        above, upto = d - zeros, 0  # roots beyond low and beyond high
        while True:
            while high - low > 1:
                middle = (low + high) // 2
                if above == k and upto == k - 1:
                    value = 0
                    for c in reversed(scaled):
                        value = value * middle + c
                    beyond = k if value and (value > 0) == (k % 2 == 0) else k - 1
                else:
                    beyond = roots_beyond(scaled, middle)
                if beyond >= k:
                    low, above = middle, beyond
                else:
                    high, upto = middle, beyond
            if low.bit_length() > ROOT_BITS:
                break
            low, high, bits = low << 32, high << 32, bits + 32
            scaled = [c << (bits * (d - i)) for i, c in enumerate(coefficients)]
        with localcontext(prec=DIGITS):
            out.append(Decimal(high) / (1 << bits))
    return out


def null_space(matrix: np.ndarray, root: Decimal, size: int) -> list[float]:
    """``size`` orthogonal unit vectors of the eigenvalue ``root``, one after the other."""
    d, pick = len(matrix), random.Random(1)
    with localcontext(prec=DIGITS):
        left = np.array([[Decimal(int(x)) for x in row] for row in matrix], dtype=object)
        left[np.arange(d), np.arange(d)] -= root
        steps, tiny = [], Decimal(10) ** -DIGITS * root
        for k in range(d):
            at = k + int(np.argmax(np.abs(left[k:, k])))
            left[[k, at]] = left[[at, k]]
            left[k, k] = left[k, k] or tiny
            factors = left[k + 1 :, k] / left[k, k]
            left[k + 1 :, k + 1 :] -= factors[:, None] * left[k, k + 1 :]
            steps.append((at, factors))
        found: list[np.ndarray] = []
        for _ in range(size):
            x = np.array([Decimal(pick.randrange(1, 1000)) for _ in range(d)], dtype=object)
            for _ in range(3):
                for k, (at, factors) in enumerate(steps):
                    x[[k, at]] = x[[at, k]]
                    x[k + 1 :] -= factors * x[k]
                for k in reversed(range(d)):
                    x[k] = (x[k] - left[k, k + 1 :] @ x[k + 1 :]) / left[k, k]
                for other in found:
                    x = x - (x @ other) * other
                x = x / (x @ x).sqrt()
            found.append(x)
    return [float(x) for vector in found for x in vector]


def grid_points(vectors: DataFrame, vector: str, steps: int) -> Column:
    """The vector's entries in whole steps, rounded down; null if it is null or has null or non-finite entries."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def with_points(vectors: DataFrame, vector: str, steps: int) -> tuple[DataFrame, int]:
    """``vec_id`` and ``point`` of the vectors that take part, and their length."""
    points = vectors.select("vec_id", grid_points(vectors, vector, steps).alias("point")).where(F.col("point").isNotNull())
    lengths = points.groupBy(F.size("point").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    width = lengths.length if lengths else 0
    return points.where(F.size("point") == width), width


def fit(points: DataFrame, width: int, components: int = 16) -> Whitening | None:
    """Fit a whitening on the distinct ``point`` vectors; None if they don't differ."""
    spark = points.sparkSession
    sums = moments(points.select("point"), width)
    n, total = sums[0, 0], sums[0, 1:]
    scatter = n * sums[1:, 1:] - np.outer(total, total)  # n^2 times the covariance
    trace = int(np.trace(scatter)) if width else 0
    if not trace:
        return None
    roots = largest_roots(characteristic_polynomial(spark, scatter), components)
    spaces: list[list[Decimal]] = []
    for root in roots:
        if spaces and spaces[-1][0] - root <= spaces[-1][0] / (1 << SAME):
            spaces[-1].append(root)
        else:
            spaces.append([root])
    found = over_tasks(spark, spaces, lambda space: null_space(scatter, space[0], len(space)))
    vectors = np.array([float(x) for space in found for x in space]).reshape(len(roots), width)
    eigenvalues = np.array([float(root / (n * n)) for root in roots])
    covariance = np.array([[float(Decimal(x) / (n * n)) for x in row] for row in scatter])
    scaled = vectors / np.sqrt(eigenvalues)[:, None]
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(roots))).max()
    return Whitening(n, [int(x) for x in total], vectors, eigenvalues, float(Decimal(trace) / (n * n)), float(error))


def apply(points: DataFrame, fitted: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` (exact sum of (n x - S)^2 over the dimensions) and ``whitened`` numbers."""
    n, width = fitted.n, len(fitted.sums)
    middle = [(2 * s + n) // (2 * n) for s in fitted.sums]  # means, rounded
    rest = [s - n * m for s, m in zip(fitted.sums, middle)]
    scaled = (fitted.components / np.sqrt(fitted.eigenvalues)[:, None]).T

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = as_rows(batch.column(1), width)
            largest = int(np.abs(rows.astype(np.float64)).max(initial=0)) + max(map(abs, middle))
            kind = np.int64 if largest**2 * width < 1 << 62 and largest * max(map(abs, rest)) * width < 1 << 62 else object
            apart = rows.astype(kind) - np.array(middle, dtype=kind)
            squares, products = (apart * apart).sum(axis=1).astype(object), (apart * np.array(rest, dtype=kind)).sum(axis=1).astype(object)
            deviation = n * n * squares - 2 * n * products + sum(r * r for r in rest)
            white = (apart.astype(np.float64) - np.array([r / n for r in rest])) @ scaled
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1], white.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([str(x) for x in deviation], pa.string()), lists], ["vec_id", "deviation", "whitened"])

    return points.select(F.col("vec_id").cast("long"), "point").mapInArrow(transform, "vec_id long, deviation string, whitened array<double>")


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = 16, steps: int = 64) -> tuple[DataFrame, Whitening | None]:
    """Whiten the vectors of ``vectors`` (``vec_id``, ``vector``) to at most ``components`` numbers.

    Entries count in ``steps`` to the unit, rounded down. The whitening is fitted on the distinct vectors,
    so copies don't weigh more, and applied to all rows. Returns ``vec_id``, ``deviation`` (a whole number
    as text: the squared distance from the mean, times the square of the number of distinct vectors) and
    ``whitened``, with the fitted whitening.

    Vectors that are null or hold null or non-finite entries take no part, nor do those of another length
    than the most common one. A repeated row is returned as often as given, also without a ``vec_id``. Spaces
    in which the vectors don't vary have no component. Without two different vectors there is none at all;
    then no row is returned and no whitening. Other columns are ignored.
    """
    points, width = with_points(vectors, vector, steps)
    fitted = fit(points, width, components)
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], "vec_id long, deviation string, whitened array<double>"), None
    return apply(points, fitted), fitted


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's whitened numbers, one row each, with what its component explains. A ``deviation``
    beyond 64 bits is null; ``exact_deviation`` always has it."""
    rows, fitted = whiten(read(spark, tables, "embeddings"))
    explained = [float(e / fitted.trace) for e in fitted.eigenvalues] if fitted else [0.0]
    rows = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "number"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n if fitted else 0).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), F.col("number").alias("whitened"),
        F.get(F.array(*map(F.lit, explained)), "place").alias("explained"),
        F.lit(fitted.identity_error if fitted else 0.0).alias("identity_error"), F.col("deviation").alias("exact_deviation"),
    )
