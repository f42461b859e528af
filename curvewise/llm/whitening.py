"""Whitening of embedding vectors along exactly known principal components.

Entries become integers, so the scatter matrix of all vectors is a matrix of
integers, added up without rounding.  Its characteristic polynomial is worked out
modulo many primes, by reduction to Hessenberg form, and put together by the
Chinese remainder theorem.  All roots of such a polynomial are real, so the signs
of its coefficients tell how many lie above any point; halving intervals then
finds each root to any number of digits.  Components come from inverse iteration,
also with many digits, so close eigenvalues do not blur them.

Only tables of (dimensions x dimensions) numbers reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from math import comb, log2, prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE = 64
# Integers up to here are exact as doubles; larger entries count as this.
LARGEST = 2**53
# Roots are found to this many bits after the point, and components with this many digits.
ROOT_BITS, DIGITS = 64, 80
PRIMES_PER_TASK = 32


def matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of each length in a batch: their rows, and their entries as integers."""
    lengths = np.asarray(pc.list_value_length(batch["vector"]))
    for size in np.unique(lengths):
        rows = np.flatnonzero(lengths == size)
        entries = np.asarray(batch["vector"].take(pa.array(rows)).flatten(), np.float64).reshape(len(rows), size)
        yield rows, np.clip(np.floor(SCALE * entries), -LARGEST, LARGEST).astype(np.int64)


def products(x: np.ndarray) -> np.ndarray:
    """Sums of the products of each two columns, as Python integers."""
    most = int(np.abs(x).max(initial=1)) or 1
    step = LARGEST // most**2
    if not step:
        x = x.astype(object)
        return x.T @ x
    total = np.zeros((x.shape[1],) * 2, object)
    for at in range(0, len(x), step):
        part = x[at:at + step].astype(np.float64)
        total += (part.T @ part).astype(np.int64)
    return total


def scatter(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, sums by dimension, and n² times their covariance, all exact.

    Vectors of another length than most are left out; of equally common lengths the greatest counts.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict = {}
        for batch in batches:
            for _, x in matrices(batch):
                # The row of ones adds up the vectors themselves and their number.
                total = products(np.hstack([np.ones((len(x), 1), np.int64), x]))
                totals[x.shape[1]] = totals.get(x.shape[1], 0) + total
        for size, total in totals.items():
            slots = np.arange((size + 1) ** 2, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(slots), size, np.int32)), pa.array(slots),
                 pa.array([Decimal(int(v)) for v in total.ravel()], pa.decimal128(38, 0))], names=["size", "slot", "total"])

    found = (vectors.select("vector").mapInArrow(add, "size int, slot long, total decimal(38,0)")
             .groupBy("size", "slot").agg(F.sum("total").alias("total")).collect())
    if not found:
        return 0, np.zeros(0, object), np.zeros((0, 0), object)
    size = max((int(r.total), r.size) for r in found if r.slot == 0)[1]
    table = np.zeros((size + 1) ** 2, object)
    for r in found:
        if r.size == size:
            table[r.slot] = int(r.total)
    table = table.reshape(size + 1, size + 1)
    n, sums = table[0, 0], table[0, 1:]
    return n, sums, n * table[1:, 1:] - np.outer(sums, sums)


def primes(count: int, below: int = 2**31) -> list[int]:
    """The ``count`` greatest primes under ``below``."""
    sieve = np.ones(int(below**0.5) + 2, bool)
    sieve[:2] = False
    for i in range(2, int(len(sieve)**0.5) + 1):
        sieve[i * i::i] = False
    small, found, n = np.flatnonzero(sieve), [], below - 1
    while len(found) < count:
        if (n % small).all():
            found.append(n)
        n -= 1
    return found


def polynomial_modulo(matrix: np.ndarray, moduli: list[int]) -> np.ndarray:
    """Coefficients of the characteristic polynomial, constant first, modulo each prime."""
    size, p = len(matrix), np.array(moduli, np.int64)
    each, p1, p2 = np.arange(len(p)), p[:, None], p[:, None, None]
    h = np.stack([(matrix % m).astype(np.int64) for m in moduli])
    for m in range(1, size - 1):
        pivot = m + (h[:, m:, m - 1] != 0).argmax(axis=1)
        h[each, pivot], h[each, m] = h[each, m], h[each, pivot]
        h[each, :, pivot], h[each, :, m] = h[each, :, m], h[each, :, pivot]
        inverse = np.array([pow(int(v), -1, q) if v else 0 for v, q in zip(h[:, m, m - 1], moduli)])
        factor = h[:, m + 1:, m - 1] * inverse[:, None] % p1
        h[:, m + 1:] = (h[:, m + 1:] - factor[:, :, None] * h[:, m, None] % p2) % p2
        h[:, :, m] = (h[:, :, m] + (h[:, :, m + 1:] * factor[:, None] % p2).sum(axis=2)) % p1
    # The polynomial of each leading square follows from those of the smaller ones.
    leading = np.zeros((size + 1, len(p), size + 1), np.int64)
    leading[0, :, 0] = 1
    for k in range(size):
        new = -h[:, k, k, None] * leading[k] % p1
        new[:, 1:] += leading[k][:, :-1]
        below = np.ones(len(p), np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % p
            new -= (below * h[:, i, k] % p)[:, None] * leading[i] % p1
        leading[k + 1] = new % p1
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant first, of a matrix without negative eigenvalues."""
    size, trace = len(matrix), int(matrix.trace())
    bits = max(log2(comb(size, k)) + k * log2(max(trace / size, 1)) for k in range(size + 1))
    moduli = primes(int(bits / 30.9) + 2)
    tasks = -(-len(moduli) // PRIMES_PER_TASK)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task in batch["id"].to_pylist():
                own = moduli[task::tasks]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, pa.int64()), pa.array(list(polynomial_modulo(matrix, own)), pa.list_(pa.int64()))],
                    names=["prime", "coefficients"])

    rows = spark.range(0, tasks, 1, tasks).mapInArrow(reduce, "prime long, coefficients array<long>").collect()
    whole = prod(moduli)
    shares = [whole // r.prime * pow(whole // r.prime, -1, r.prime) for r in rows]
    values = [sum(r.coefficients[k] * s for r, s in zip(rows, shares)) % whole for k in range(size + 1)]
    return [v - whole if v > whole // 2 else v for v in values]


def largest_roots(polynomial: list[int], count: int, limit: int) -> list[int]:
    """Up to ``count`` positive roots, greatest first and as often as they occur, times 2**ROOT_BITS.

    All roots must be real and at most ``limit``.
    """
    degree = len(polynomial) - 1
    scaled = [c << ROOT_BITS * (degree - i) for i, c in enumerate(polynomial)]

    def above(point: int) -> int:
        """Number of roots over ``point``: the changes of sign after moving it to zero."""
        moved = list(scaled)
        for i in range(degree):
            for j in range(degree - 1, i - 1, -1):
                moved[j] += point * moved[j + 1]
        signs = [c > 0 for c in moved if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def narrow(low: int, high: int, over: int) -> int:
        """The one root in (low, high], with ``over`` roots above it."""
        while high - low > 1:
            middle, value = (low + high) // 2, 0
            for c in reversed(scaled):
                value = value * middle + c
            if not value:
                return middle
            low, high = (middle, high) if (value < 0) == (over % 2 == 0) else (low, middle)
        return high

    found, high = [], limit << ROOT_BITS
    spans = [(0, high, above(0), 0)]
    while spans and len(found) < count:
        low, high, more, fewer = spans.pop()
        if more - fewer == 1:
            found.append(narrow(low, high, fewer))
        elif high - low == 1:
            found += [high] * (more - fewer)
        elif more > fewer:
            middle = (low + high) // 2
            over = above(middle)
            spans += [(low, middle, more, over), (middle, high, over, fewer)]
    return found[:count]


def component(matrix: np.ndarray, root: int, seed: int) -> np.ndarray:
    """A unit vector that ``matrix`` stretches by ``root`` / 2**ROOT_BITS, by inverse iteration."""
    with localcontext(prec=DIGITS):
        size = len(matrix)
        decimals = np.frompyfunc(Decimal, 1, 1)
        a = decimals(matrix)
        a[np.diag_indices(size)] -= Decimal(root) / 2**ROOT_BITS
        x = decimals(np.random.default_rng(seed).integers(1, 1000, size).astype(object))
        order = np.arange(size)
        for k in range(size):
            pivot = k + int(np.argmax(np.abs(a[k:, k])))
            a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
            a[k, k] = a[k, k] or Decimal(10) ** -(DIGITS // 2)
            a[k + 1:, k] /= a[k, k]
            a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:])
        for _ in range(3):
            x = x[order]
            for k in range(size):
                x[k] -= a[k, :k] @ x[:k] if k else 0
            for k in range(size - 1, -1, -1):
                x[k] = (x[k] - (a[k, k + 1:] @ x[k + 1:] if k + 1 < size else 0)) / a[k, k]
            x = x / (x @ x).sqrt()
        return x.astype(np.float64)


def principal_components(spark: SparkSession, matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues over zero of an integer scatter matrix, and their unit vectors as rows."""
    trace = int(matrix.trace()) if len(matrix) else 0
    if not trace:
        return np.empty(0), np.empty((0, len(matrix)))
    roots = largest_roots(characteristic_polynomial(spark, matrix), count, trace)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch["id"].to_pylist():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k]), pa.array([component(matrix, roots[k], k)], pa.list_(pa.float64()))], names=["k", "vector"])

    rows = spark.range(0, len(roots), 1, len(roots)).mapInArrow(solve, "k long, vector array<double>").collect()
    vectors = np.array([r.vector for r in sorted(rows, key=lambda r: r.k)])
    for k in range(len(roots)):
        # Vectors of one repeated root are any of its plane: set them upright to each other.
        same = [i for i in range(k) if roots[i] == roots[k]]
        for _ in range(2 if same else 0):
            vectors[k] -= vectors[same].T @ (vectors[same] @ vectors[k])
            vectors[k] /= np.linalg.norm(vectors[k])
    return np.array([r / 2**ROOT_BITS for r in roots]), vectors


def whiten(table: DataFrame, components: int = 32, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector and principal component, with the vector's whitened coordinate.

    Entries count as ⌊64·entry⌋.  Columns: ``key``, ``component`` (1 has the greatest
    variance), ``n`` vectors, ``deviation`` (n² times the squared distance from the mean,
    exact; null beyond 64 bits), ``whitened``, ``explained`` (share of all variance) and
    ``identity_error`` (how far the covariance of all whitened coordinates is from the identity).

    Vectors that are null, empty or hold null or non-finite entries are left out, and
    so are those of another length than most.  Directions without variance have no
    scale and no rows: equal vectors, a single one or an empty table give no rows.
    Repeated rows count and come back as often as they stand there, null keys too.
    """
    spark = table.sparkSession
    infinite = F.lit(float("inf"))
    vectors = (table.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
               .where((F.size("vector") > 0) & F.forall("vector", lambda v: v.isNotNull() & (v < infinite) & (v > -infinite))))
    n, sums, matrix = scatter(vectors)
    roots, directions = principal_components(spark, matrix, components)
    count, explained = len(roots), roots / (float(matrix.trace()) if len(roots) else 1)
    # A vector less the mean, times n, is projected and divided by the root of the eigenvalue (n² times the variance).
    projection = (directions / np.sqrt(roots)[:, None]).T

    def deviations(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and n times their vectors less the mean."""
        for rows, x in matrices(batch):
            if x.shape[1] == len(matrix):
                reach = n * int(np.abs(x).max()) + max(map(abs, sums))
                exact = x if reach**2 * len(matrix) < 2**63 else x.astype(object)
                yield rows, n * exact - (sums if exact.dtype == object else sums.astype(np.int64))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count + 1, count + 1))
        for batch in batches:
            for _, d in deviations(batch):
                z = np.hstack([np.ones((len(d), 1)), d.astype(np.float64) @ projection])
                total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["slot", "total"])

    error = 0.0
    if count:
        table = np.zeros((count + 1) ** 2)
        for r in vectors.mapInArrow(add, "slot long, total double").groupBy("slot").agg(F.sum("total").alias("total")).collect():
            table[r.slot] = r.total
        table = table.reshape(count + 1, count + 1) / n
        error = float(np.abs(table[1:, 1:] - np.outer(table[0, 1:], table[0, 1:]) - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, d in deviations(batch) if count else ():
                squares = [v if v < 2**63 else None for v in (d * d).sum(axis=1).tolist()]
                each = pa.array(np.repeat(np.arange(len(rows)), count))
                size = len(each)
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(pa.array(rows)).take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                     pa.array(np.full(size, n)), pa.array(squares, pa.int64()).take(each),
                     pa.array((d.astype(np.float64) @ projection).ravel()), pa.array(np.tile(explained, len(rows))),
                     pa.array(np.full(size, error))],
                    names=["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    key_type = vectors.schema["key"].dataType.simpleString()
    return vectors.mapInArrow(project, f"key {key_type}, component int, n long, deviation long, whitened double, "
                                       "explained double, identity_error double").withColumnRenamed("key", key)
