"""Whitening of embeddings by principal components that are exact to double precision.

Vectors are whole numbers, so their scatter matrix is exact: ``n`` times the sum of products less the
product of sums, which is ``n * n`` times the covariance. Its characteristic polynomial is exact too:
tasks reduce the matrix to Hessenberg form modulo one prime each, and Chinese remaindering joins the
residues. All roots are real, so the sign changes of the polynomial's coefficients, moved to any
point, count the eigenvalues above that point. That isolates each of them, and bisection narrows it to
``DIGITS`` digits. The component is what inverse iteration leaves in the null space of the matrix less
its eigenvalue.

Only sums, residues and components pass through the driver. Their number depends on the vectors'
length, not on how many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Digits of an eigenvalue, against the sum of all, and digits kept while solving for its component.
DIGITS, WORKING_DIGITS = 60, 120
#: Bits of a digit of an exact sum, and of the parts whose products doubles add up exactly.
DIGIT_BITS, PART_BITS, PART_ROWS = 32, 21, 1024
_LONGEST = 2.0**63


# ---- exact sums --------------------------------------------------------------------

def exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of 64-bit whole numbers, as Python integers.

    The numbers are cut into parts small enough for products of doubles to be exact.
    """
    total = np.zeros((x.shape[1], x.shape[1]), object)
    for at in range(0, len(x), PART_ROWS):
        rest, parts = x[at:at + PART_ROWS], []
        while rest.any():
            low = rest & ((1 << PART_BITS) - 1) if rest.min() < -1 << PART_BITS or rest.max() >= 1 << PART_BITS else rest
            parts.append(low.astype(np.float64))
            rest = (rest - low) >> PART_BITS
        for i, a in enumerate(parts):
            for j, b in enumerate(parts):
                total += (a.T @ b).astype(np.int64).astype(object) << PART_BITS * (i + j)
    return total


def scatter(vectors: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """Number of ``vectors`` (x array<bigint>), sums of their entries, and sums of products of any two.

    Each task passes on its own sums, cut into digits that Spark adds up.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            x = _entries(batch.column(0))
            if len(x):
                x = np.hstack([np.ones((len(x), 1), np.int64), x])
                total[x.shape[1]] = total.get(x.shape[1], 0) + exact_products(x)
        for width, sums in total.items():
            rows, columns = np.triu_indices(width)
            found = [(width - 1, i, j, place, digit) for i, j in zip(rows.tolist(), columns.tolist()) for place, digit in _digits(int(sums[i, j]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["width", "i", "j", "place", "digit"])

    rows = (vectors.mapInArrow(add, "width bigint, i bigint, j bigint, place bigint, digit bigint")
            .groupBy("width", "i", "j", "place").agg(F.sum("digit").alias("digit")).collect())
    widths = {r.width for r in rows}
    if len(widths) > 1:
        raise ValueError(f"vectors of different lengths: {sorted(widths)}")
    size = widths.pop() + 1 if widths else 1
    sums = np.zeros((size, size), object)
    for r in rows:
        sums[r.i, r.j] += r.digit << DIGIT_BITS * r.place
    sums = np.triu(sums) + np.triu(sums, 1).T
    return int(sums[0, 0]), sums[0, 1:].tolist(), sums[1:, 1:]


def _digits(value: int) -> Iterator[tuple[int, int]]:
    """Digits of a whole number and their places; a negative number has negative digits."""
    sign, value, place = (-1 if value < 0 else 1), abs(value), 0
    while value or not place:
        yield place, sign * (value & ((1 << DIGIT_BITS) - 1))
        value >>= DIGIT_BITS
        place += 1


def _entries(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)


# ---- characteristic polynomial -----------------------------------------------------

def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Characteristic polynomial modulo a prime below 2^31, by reduction to Hessenberg form; highest power first."""
    a = np.array(matrix % p, np.int64)
    n = len(a)
    for k in range(1, n - 1):
        pivots = np.flatnonzero(a[k:, k - 1])
        if not len(pivots):
            continue
        pivot = k + pivots[0]
        a[[k, pivot]] = a[[pivot, k]]
        a[:, [k, pivot]] = a[:, [pivot, k]]
        factor = a[k + 1:, k - 1] * pow(int(a[k, k - 1]), -1, p) % p
        a[k + 1:] = (a[k + 1:] - factor[:, None] * a[k] % p) % p
        a[:, k] = (a[:, k] + (a[:, k + 1:] * factor % p).sum(axis=1)) % p
    found = np.zeros((n + 1, n + 1), np.int64)  # row k: polynomial of the leading k x k part, lowest power first
    found[0, 0] = 1
    for k in range(1, n + 1):
        found[k, 1:] = found[k - 1, :-1]
        weight, below = np.zeros(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            weight[i] = a[i, k - 1] * below % p
            below = below * int(a[i, i - 1]) % p if i else below
        found[k] = (found[k] - (weight[:, None] * found[:k] % p).sum(axis=0)) % p
    return found[n, ::-1].tolist()


def _primes(bits: int) -> list[int]:
    """The largest primes below 2^31 whose product has more than ``bits`` bits."""
    found, have, p = [], 0, 2**31 - 1
    while have <= bits:
        if all(_probably_prime(base, p) for base in (2, 3, 5, 7)):  # together exact below 3.2e9
            found.append(p)
            have += 30
        p -= 2
    return found


def _probably_prime(base: int, p: int) -> bool:
    """The test of Miller and Rabin for one base."""
    odd, twos = p - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    x = pow(base, odd, p)
    return x == 1 or any(pow(x, 1 << i, p) == p - 1 for i in range(twos))


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, highest power first, for a matrix without negative eigenvalues."""
    n = len(matrix)
    # With eigenvalues of mean m, no coefficient exceeds (1 + m)^n; one more bit is for the sign.
    bits = n * (int(np.trace(matrix)) // n + 2).bit_length() + 1
    primes = _primes(bits)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([polynomial_modulo(matrix, x) for x in p], pa.list_(pa.int64()))],
                                             names=["p", "residues"])

    rows = (spark.createDataFrame([(p,) for p in primes], "p bigint").repartition(min(len(primes), spark.sparkContext.defaultParallelism))
            .mapInArrow(reduce, "p bigint, residues array<bigint>").collect())
    product = 1
    for p in primes:
        product *= p
    weights = {p: product // p * pow(product // p % p, -1, p) for p in primes}
    found = [sum(weights[r.p] * r.residues[k] for r in rows) % product for k in range(n + 1)]
    return [c - product if 2 * c > product else c for c in found]


# ---- eigenvalues -------------------------------------------------------------------

def _above(polynomial: list[int], point: int) -> int:
    """Number of roots above ``point``: sign changes of the polynomial moved there, as all roots are real."""
    moved = list(polynomial)
    for last in range(len(moved) - 1, 0, -1):
        for k in range(1, last + 1):
            moved[k] += point * moved[k - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _sign(polynomial: list[int], point: int) -> int:
    value = 0
    for c in polynomial:
        value = value * point + c
    return (value > 0) - (value < 0)


def largest_roots(polynomial: list[int], total: int, k: int) -> list[tuple[Decimal, int]]:
    """The ``k`` largest positive roots, falling, each with its multiplicity; ``total`` is the sum of all roots.

    Roots closer than ``DIGITS`` digits of ``total`` count as one.
    """
    zeros = next((i for i, c in enumerate(reversed(polynomial)) if c), len(polynomial))
    polynomial = polynomial[:len(polynomial) - zeros]
    # Roots are sought in steps of 2^-bits: the step times the root is a root of the scaled polynomial.
    bits = max(int(DIGITS * 3.33) + 1 - total.bit_length(), 0) + 8
    scaled = [c << bits * i for i, c in enumerate(polynomial)]
    found, left = [], [(0, total + 1 << bits, len(polynomial) - 1, 0)]  # (from, to, roots above each)
    narrow = max((total << bits) // 10**DIGITS, 1)
    while left and sum(m for _, m in found) < k:
        low, high, above_low, above_high = left.pop()
        many = above_low - above_high
        if not many:
            continue
        if many == 1:
            sign = _sign(scaled, high)
            while high - low > narrow and sign:
                middle = (low + high) // 2
                low, high = (low, middle) if _sign(scaled, middle) == sign else (middle, high)
        if many == 1 or high - low <= narrow:
            with localcontext(prec=WORKING_DIGITS):
                found.append((Decimal(low + high) / Decimal(2 << bits), many))
            continue
        middle = (low + high) // 2
        above = _above(scaled, middle)
        left += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


# ---- components --------------------------------------------------------------------

def null_space(matrix: np.ndarray, root: Decimal, many: int) -> np.ndarray:
    """``many`` orthogonal unit vectors that ``matrix`` scales by ``root``, by inverse iteration."""
    n = len(matrix)
    with localcontext(prec=WORKING_DIGITS):
        a = np.array([[Decimal(int(x)) for x in row] for row in matrix], object)
        a[np.diag_indices(n)] -= root
        tiny = Decimal(int(np.trace(matrix))).scaleb(-WORKING_DIGITS)
        b = np.array([[Decimal(int(x)) for x in row] for row in np.random.default_rng(1).integers(-999, 1000, (n, many))], object)
        order = np.arange(n)
        for k in range(n):
            pivot = k + int(np.argmax(np.abs(a[k:, k])))
            a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
            if abs(a[k, k]) < tiny:
                a[k, k] = tiny
            a[k + 1:, k] = a[k + 1:, k] / a[k, k]
            a[k + 1:, k + 1:] -= np.multiply.outer(a[k + 1:, k], a[k, k + 1:])
        for _ in range(2):
            b = b[order]
            for k in range(n):
                b[k] -= a[k, :k] @ b[:k] if k else 0
            for k in range(n - 1, -1, -1):
                b[k] = (b[k] - (a[k, k + 1:] @ b[k + 1:] if k < n - 1 else 0)) / a[k, k]
            for j in range(many):
                for _ in range(2):
                    for i in range(j):
                        b[:, j] -= (b[:, i] @ b[:, j]) * b[:, i]
                b[:, j] /= (b[:, j] @ b[:, j]).sqrt()
        return b.T.astype(np.float64)


def principal_components(spark: SparkSession, matrix: np.ndarray, k: int) -> tuple[np.ndarray, list[Decimal]]:
    """Up to ``k`` unit eigenvectors of a whole-number scatter matrix and their eigenvalues, falling.

    Eigenvalues of zero are left out: nothing varies along their vectors.
    """
    total = int(np.trace(matrix)) if len(matrix) else 0
    if not total:
        return np.zeros((0, len(matrix))), []
    shared = gcd(*map(int, matrix.ravel()))
    matrix, total = matrix // shared, total // shared
    roots = largest_roots(characteristic_polynomial(spark, matrix), total, k)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, root, many = (c.to_pylist() for c in batch.columns)
            found = [null_space(matrix, Decimal(r), m).ravel().tolist() for r, m in zip(root, many)]
            yield pa.RecordBatch.from_arrays([pa.array(place, pa.int64()), pa.array(found, pa.list_(pa.float64()))], names=["place", "vectors"])

    rows = (spark.createDataFrame([(i, str(root), many) for i, (root, many) in enumerate(roots)], "place bigint, root string, many int")
            .repartition(min(len(roots), spark.sparkContext.defaultParallelism))
            .mapInArrow(solve, "place bigint, vectors array<double>").collect())
    vectors = np.concatenate([np.array(r.vectors).reshape(-1, len(matrix)) for r in sorted(rows)])
    with localcontext(prec=WORKING_DIGITS):
        values = [root * shared for root, many in roots for _ in range(many)]
    return vectors[:k], values[:k]


# ---- whitening ---------------------------------------------------------------------

def whole_numbers(vectors: DataFrame, scale: int, column: str = "embedding") -> DataFrame:
    """Rows (vec_id, x) with ``floor(scale * c)`` of each entry c as double.

    Left out are rows whose vector is null, empty, or holds an entry that is null, not finite or, so
    scaled, beyond 64 bits.
    """
    x = F.transform(column, lambda c: F.floor(F.lit(float(scale)) * c.cast("double")))
    sound = F.forall(F.col(column), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < _LONGEST / 2 / scale))
    return vectors.where(F.coalesce(sound & (F.size(column) > 0), F.lit(False))).select("vec_id", x.alias("x"))


def whiten(vectors: DataFrame, k: int) -> DataFrame:
    """Coordinates of each row of ``vectors`` (vec_id, x) along up to ``k`` principal components, at unit variance.

    Returns a row per vector and component, numbered from 1 by falling variance: vec_id, component, n (the number
    of vectors), deviation (squared distance from the mean times ``n * n``, exact, null beyond 64 bits),
    whitened, explained (the component's share of all variance) and identity_error (the largest absolute
    entry of the whitened values' covariance less the identity). Covariances have the divisor n.

    Components without any variance can't be whitened and are left out, so one vector alone, or equal
    ones, give no rows; nor does an empty table. Vectors of different lengths raise an error.
    """
    n, sums, products = scatter(vectors.select("x"))
    matrix = n * products - np.multiply.outer(np.array(sums, object), np.array(sums, object))
    axes, values = principal_components(vectors.sparkSession, matrix, k)
    kept = len(values)
    with localcontext(prec=WORKING_DIGITS):
        trace = Decimal(int(np.trace(matrix))) if kept else Decimal(1)
        explained = np.array([float(v / trace) for v in values])
        weights = np.array([axis / float((v / n / n).sqrt()) for axis, v in zip(axes, values)]).reshape(kept, len(sums))
        exact = np.array([[Decimal(x) for x in row] for row in weights.tolist()], object).reshape(kept, len(sums))
        spread = exact @ np.vectorize(Decimal, otypes=[object])(matrix) @ exact.T / n / n if kept else np.zeros((0, 0))
        error = max((abs(float(x)) for x in (spread - np.eye(kept, dtype=int)).ravel()), default=0.0)
    whole = np.array([s // n if n else 0 for s in sums], np.int64)
    part = np.array([s % n if n else 0 for s in sums], np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if kept else ():
            for at in range(0, batch.num_rows, 1024):
                piece = batch.slice(at, 1024)
                apart = _entries(piece.column(1)) - whole
                centred = apart - part / n
                scaled = apart * n - part
                # Where doubles show that the exact figure fits, 64-bit arithmetic can't have run over.
                fits = ((centred * n) ** 2).sum(axis=1) < _LONGEST * (1 - 1e-9)
                deviation = pa.array((scaled * scaled).sum(axis=1), mask=~fits)
                rows = np.repeat(np.arange(len(piece)), kept)
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(piece))),
                     pa.array(np.full(len(rows), n)), deviation.take(pa.array(rows)), pa.array((centred @ weights.T).ravel()),
                     pa.array(np.tile(explained, len(piece))), pa.array(np.full(len(rows), error))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select("vec_id", "x").mapInArrow(
        project, "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
