"""Whitening of integer vectors from the exact characteristic polynomial of their scatter.

The scatter matrix of integer vectors is an integer matrix, so nothing about it needs
rounding. Its characteristic polynomial is found modulo many primes, each in a task of
its own, and put together by the Chinese remainder theorem. All its roots are real, so
the sign changes of its shifted coefficients count the roots above a point exactly. That
isolates every root, however close to the next. Each component then comes
from the null space beside its root, in high-precision decimals.

Rows meet the driver only as sums per pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from math import comb, isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bits of a root that are found, and decimal digits in which its component is solved for.
ROOT_BITS = 200
DIGITS = 120
# Vectors multiplied at once: their sums of products of 16-bit parts are exact in double precision.
ROWS = 4096
INTEGERS = {"tinyint": 7, "smallint": 15, "int": 31, "bigint": 63}


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector x: with y = x - base, the whitened one is directions @ (y - sums / count)."""
    size: int
    base: int
    count: int
    sums: list[int]
    directions: np.ndarray
    explained: list[float]
    identity_error: float


def quantised(vector: Column, steps: int) -> Column:
    """Each entry as the number of whole 1/``steps`` in it; null if an entry is null, not finite or beyond 2**62."""
    parts = F.transform(vector, lambda c: c.cast("double") * steps)
    whole = F.forall(parts, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < 2.0 ** 62), F.lit(False)))
    return F.when(whole, F.transform(parts, lambda c: F.floor(c).cast("bigint")))


def _usable(vectors: DataFrame, vector: str) -> DataFrame:
    return vectors.where(F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull()))


def _filled(vector: str, size: int) -> Column:
    """The vector with zeros up to ``size`` entries."""
    return F.concat(vector, F.array_repeat(F.lit(0).cast("bigint"), F.lit(size) - F.size(vector)))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), size)


def _sums_of_products(vectors: DataFrame, size: int, bits: int) -> np.ndarray:
    """Exact sums over all rows of the products of any two entries; entry 0 stands for the number one."""
    parts = bits // 16 + 1
    upper = np.triu_indices(size + 1)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2 * parts - 1, size + 1, size + 1), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = _matrix(batch.column(0).slice(at, ROWS), size)
                rows = np.concatenate([np.ones((len(rows), 1), np.int64), rows], axis=1)
                split = [(rows >> 16 * i & 0xFFFF if i < parts - 1 else rows >> 16 * i).astype(np.float64) for i in range(parts)]
                for i, left in enumerate(split):
                    for j, right in enumerate(split):
                        total[i + j] += (left.T @ right).astype(np.int64)
        for power, sums in enumerate(total):
            if sums.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(upper[0].astype(np.int32)), pa.array(upper[1].astype(np.int32)),
                     pa.array(np.full(len(upper[0]), power, np.int32)), pa.array(sums[upper])], ["i", "j", "power", "value"])

    found = vectors.mapInArrow(multiply, "i int, j int, power int, value bigint").groupBy("i", "j", "power").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    sums = np.zeros((size + 1, size + 1), object)
    for i, j, power, value in found.collect():
        sums[i, j] += int(value) << 16 * power
    return np.triu(sums) + np.triu(sums, 1).T


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients, constant first, of the characteristic polynomial modulo a prime below 2**31."""
    size = len(matrix)
    h = (matrix % prime).astype(np.int64)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        swap, back = [k + 1, k + 1 + below[0]], [k + 1 + below[0], k + 1]
        h[swap] = h[back]
        h[:, swap] = h[:, back]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1] % prime) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % prime).sum(axis=1)) % prime
    # The polynomial of each leading block follows from those of the smaller ones.
    blocks, below = np.zeros((size + 1, size + 1), np.int64), np.ones(size, np.int64)
    blocks[0, 0] = 1
    for k in range(size):
        if k:
            below[:k] = below[:k] * h[k, k - 1] % prime
        weights = h[:k + 1, k] * below[:k + 1] % prime
        blocks[k + 1, 1:] = blocks[k, :-1]
        blocks[k + 1] = (blocks[k + 1] - (weights[:, None] * blocks[:k + 1] % prime).sum(axis=0)) % prime
    return blocks[size]


def primes_below(limit: int, product: int) -> list[int]:
    """The largest primes below ``limit``, until their product exceeds ``product``."""
    small = np.arange(3, isqrt(limit) + 1, 2)
    found, total, number = [], 1, limit - 1 - limit % 2
    while total <= product:
        if (number % small[small * small <= number]).all():
            found.append(number)
            total *= number
        number -= 2
    return found


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant first, for an integer matrix without negative eigenvalues."""
    size, trace = len(matrix), int(np.trace(matrix))
    # No coefficient exceeds that of equal eigenvalues with the same sum.
    largest = max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    primes = primes_below(1 << 31, 2 * largest)

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"prime": frame["prime"], "rest": [polynomial_modulo(matrix, p).tolist() for p in frame["prime"]]})

    rest = dict(spark.createDataFrame([(p,) for p in primes], "prime bigint")
                     .mapInPandas(reduce, "prime bigint, rest array<bigint>").collect())
    total, out = 1, [0] * (size + 1)
    for p in primes:
        inverse = pow(total, -1, p)
        out = [x + total * ((r - x) * inverse % p) for x, r in zip(out, rest[p])]
        total *= p
    return [x if 2 * x < total else x - total for x in out]


def roots_above(polynomial: list[int], point: int, bits: int) -> int:
    """How many roots exceed point / 2**bits, for a polynomial whose roots are all real."""
    size = len(polynomial) - 1
    c = [x << bits * (size - k) for k, x in enumerate(polynomial)]
    for i in range(size):
        for j in range(size - 1, i - 1, -1):
            c[j] += point * c[j + 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def find_root(polynomial: list[int], k: int, bound: int) -> tuple[int, int, int]:
    """The k-th largest root as (numerator, bits), and how many roots equal to it come before.

    The root must be above zero and not above ``bound``. Roots that agree in ``ROOT_BITS`` bits count as equal.
    """
    low, high, bits, over_low, over_high = 0, bound, 0, None, 0
    while (high - low).bit_length() + ROOT_BITS > high.bit_length() or not low:
        low, high, bits = 2 * low, 2 * high, bits + 1
        middle = (low + high) // 2
        if over_low == over_high + 1:
            # One root lies between: the polynomial's sign tells on which side.
            value = 0
            for power, x in enumerate(reversed(polynomial)):
                value = value * middle + (x << bits * power)
            above = over_low if (value > 0) == (over_low % 2 == 0) and value else over_high
        else:
            above = roots_above(polynomial, middle, bits)
        if above >= k:
            low, over_low = middle, above
        else:
            high, over_high = middle, above
    return low + high, bits + 1, k - 1 - over_high


def null_vectors(matrix: np.ndarray, root: Decimal, count: int) -> list[np.ndarray]:
    """``count`` orthogonal unit vectors that the matrix stretches by ``root``, by inverse iteration."""
    size = len(matrix)
    rows = np.array([[Decimal(int(x)) for x in row] for row in matrix], object)
    rows[np.diag_indices(size)] -= root
    least = max(abs(root), Decimal(1)).scaleb(-DIGITS)
    # The same first vectors for any count, so that equal roots get the same components in every task.
    start = np.random.default_rng(1).integers(1, 1000, (count, size)).T
    sides = np.array([[Decimal(int(x)) for x in row] for row in start], object)
    for _ in range(2):
        a, b = rows.copy(), sides.copy()
        for k in range(size):
            pivot = k + max(range(size - k), key=lambda i: abs(a[k + i, k]))
            a[[k, pivot]], b[[k, pivot]] = a[[pivot, k]], b[[pivot, k]]
            if abs(a[k, k]) < least:
                a[k, k] = least
            factors = a[k + 1:, k] / a[k, k]
            a[k + 1:, k:] -= factors[:, None] * a[k, k:]
            b[k + 1:] -= factors[:, None] * b[k]
        for k in reversed(range(size)):
            b[k] = (b[k] - a[k, k + 1:] @ b[k + 1:]) / a[k, k]
        for i in range(count):
            for j in range(i):
                b[:, i] -= (b[:, i] @ b[:, j]) * b[:, j]
            b[:, i] /= (b[:, i] @ b[:, i]).sqrt()
        sides = b
    return list(sides.T)


def _components(spark: SparkSession, scatter: np.ndarray, count: int, wanted: int) -> tuple[np.ndarray, list[float]]:
    """Per component the direction divided by the root of its variance, and its share of all variance."""
    size, trace = len(scatter), int(np.trace(scatter))
    polynomial = characteristic_polynomial(spark, scatter)
    rank = size - next(k for k, x in enumerate(polynomial) if x)

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for k in frame["k"]:
                point, bits, place = find_root(polynomial, int(k), trace)
                with localcontext(prec=DIGITS):
                    root = Decimal(point) / (1 << bits)
                    unit = null_vectors(scatter, root, place + 1)[place]
                    scale = count / root.sqrt()
                    out.append((k, [float(x * scale) for x in unit], float(root / trace)))
            yield pd.DataFrame(out, columns=["k", "direction", "explained"])

    numbers = spark.range(1, min(wanted, rank) + 1, 1, min(wanted, rank) or 1).select(F.col("id").alias("k"))
    found = sorted(numbers.mapInPandas(solve, "k bigint, direction array<double>, explained double").collect())
    return np.array([r["direction"] for r in found]).reshape(len(found), size), [r["explained"] for r in found]


def _identity_error(directions: np.ndarray, scatter: np.ndarray, count: int) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity."""
    with localcontext(prec=DIGITS):
        exact = np.array([[Decimal(x) for x in row] for row in directions.tolist()], object).reshape(directions.shape)
        covariance = exact @ np.vectorize(Decimal, otypes=[object])(scatter) @ exact.T / Decimal(count) ** 2
        return float(max((abs(x - (i == j)) for (i, j), x in np.ndenumerate(covariance)), default=Decimal(0)))


def fit_whitening(vectors: DataFrame, vector: str = "vector", components: int = 16) -> Whitening:
    """Fit the leading components on the distinct vectors, each counted once.

    ``vector`` is an array of bigint. Null vectors and those with null entries are left
    out, and shorter ones are filled up with zeros. There are at most as many components as
    dimensions in which the vectors vary: none for an empty table or one distinct vector.
    """
    rows = _usable(vectors, vector)
    entries = F.concat(vector, F.array(F.lit(0).cast("bigint")))
    size, shortest, low, high = rows.agg(F.max(F.size(vector)), F.min(F.size(vector)), F.min(F.array_min(vector)),
                                         F.max(F.array_max(vector))).first()
    if not size:
        return Whitening(0, 0, 0, [], np.zeros((0, 0)), [], 0.0)
    if shortest < size:
        low, high = min(low, 0), max(high, 0)
    base = (low + high) // 2
    kind, bits = next((k, b) for k, b in INTEGERS.items() if high - base < 1 << b)
    packed = rows.select(F.transform(_filled(vector, size), lambda x: (x - F.lit(base)).cast(kind)).alias("vector")).distinct()
    sums = _sums_of_products(packed, size, bits)
    count, totals = int(sums[0, 0]), sums[0, 1:]
    scatter = count * sums[1:, 1:] - np.outer(totals, totals)
    if not np.trace(scatter):
        return Whitening(size, base, count, totals.tolist(), np.zeros((0, size)), [], 0.0)
    directions, explained = _components(vectors.sparkSession, scatter, count, components)
    return Whitening(size, base, count, totals.tolist(), directions, explained, _identity_error(directions, scatter, count))


def whiten(vectors: DataFrame, model: Whitening, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Every vector along the model's components, each with variance one.

    Columns: ``vec_id``; whitened, one double per component; deviation, the exact sum over the
    dimensions of (count * x - sum)**2, null beyond 38 digits. Null vectors and those with null
    entries have no row, repeated rows have one each, and other columns are ignored.
    """
    mean = np.array([s / model.count for s in model.sums])
    totals = np.array(model.sums, object)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                rows = _matrix(part.column(1), model.size)
                white = (rows - mean) @ model.directions.T
                apart = ((rows.astype(object) * model.count - totals) ** 2).sum(axis=1)
                bounds = np.arange(part.num_rows + 1, dtype=np.int32) * len(model.directions)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(bounds), pa.array(white.ravel())),
                     pa.array([Decimal(int(x)) if x < 10 ** 38 else None for x in apart], pa.decimal128(38, 0))],
                    ["id", "whitened", "deviation"])

    rows = _usable(vectors, vector).where(F.size(vector) <= model.size)
    shifted = F.transform(_filled(vector, model.size), lambda x: x - F.lit(model.base).cast("bigint"))
    kind = vectors.schema[vec_id].dataType.simpleString()
    return rows.select(F.col(vec_id).alias("id"), shifted.alias("vector")).mapInArrow(
        project, f"id {kind}, whitened array<double>, deviation decimal(38,0)").withColumnRenamed("id", vec_id)
