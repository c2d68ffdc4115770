"""Whiten embeddings along the principal components of an exactly computed covariance.

Entries are turned into integers, so the scatter matrix of all vectors is a
sum of integers and has no rounding, however many vectors there are and
however far from zero they lie. Its characteristic polynomial follows exactly:
modulo many primes, each one a row that Spark deals to a task, and by the
Chinese remainder theorem. The polynomial's roots are isolated by counting
sign changes and narrowed to far below double precision; inverse iteration in
long decimals then gives the components. Only sums over pairs of dimensions
reach the driver. It suits vectors of up to a few hundred dimensions.

Defined results: vectors that are null or empty, or hold a null, a NaN, an
infinity or an entry beyond 2^30, are left out, and so are vectors of another
length than most have (of equally frequent lengths, the longest counts). Rows
that repeat a vec_id each count and each get their rows. Directions without
variance are no components, so equal vectors, a single one or an empty table
give no rows. Other columns of the input are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioforge.llm.storage import read
from biblioforge.session import written

#: Entries are multiplied by this and rounded down.
SCALE = 1024
LARGEST_ENTRY = 1 << 30
COMPONENTS = 8
#: Roots are narrowed to 2 ** -ROOT_BITS, in units of the integer scatter.
ROOT_BITS = 128
DIGITS = 120


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and ``x`` = floor(SCALE * entry), for the vectors that count."""
    scaled = F.transform("embedding", lambda c: c.cast("double"))
    fine = (F.size(scaled) > 0) & F.forall(scaled, lambda c: F.coalesce(F.abs(c) <= float(LARGEST_ENTRY), F.lit(False)))
    kept = vectors.select("vec_id", scaled.alias("c")).filter(F.col("c").isNotNull() & fine)
    lengths = kept.groupBy(F.size("c").alias("size")).count()
    usual = lengths.agg(F.max_by("size", F.struct("count", "size"))).first()[0] or 0
    return kept.filter(F.size("c") == usual).select("vec_id", F.transform("c", lambda c: F.floor(c * SCALE)).alias("x"))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.int64) for v in column]) if len(column) else np.zeros((0, 0), np.int64)


def _products(x: np.ndarray) -> np.ndarray:
    """The exact sums of products of every two columns."""
    largest = max(int(np.abs(x).max()), 1)
    if largest < 1 << 24:  # doubles are exact up to 2 ** 53
        rows = max((1 << 53) // largest ** 2, 1)
        blocks = (x[i:i + rows].astype(float) for i in range(0, len(x), rows))
        return sum((b.T @ b).astype(np.int64).astype(object) for b in blocks)
    whole = x.astype(object)
    return whole.T @ whole


def scatter(vectors: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors n, sums per dimension, and n * n times their covariance, all exact."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                x = _matrix(batch["x"])
                total = total + _products(np.column_stack([x, np.ones(len(x), np.int64)]))
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            yield pd.DataFrame({"i": i, "j": j, "total": [Decimal(v) for v in total[i, j]]})

    rows = (vectors.select("x").mapInPandas(sums, "i int, j int, total decimal(38,0)")
            .groupBy("i", "j").agg(F.sum("total").alias("total")).collect())
    if not rows:
        return 0, [], np.zeros((0, 0), object)
    size = max(r["j"] for r in rows)
    full = np.zeros((size + 1, size + 1), object)
    for r in rows:
        full[r["i"], r["j"]] = full[r["j"], r["i"]] = int(r["total"])
    n, s = full[size, size], full[:size, size]
    return n, s.tolist(), n * full[:size, :size] - np.outer(s, s)


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients, constant first, of det(t - matrix) modulo a prime below 2 ** 31, from its Hessenberg form."""
    h, size = matrix.copy(), len(matrix)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        if pivot != k + 1:
            h[[k + 1, pivot]] = h[[pivot, k + 1]]
            h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factor = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factor % p).sum(axis=1)) % p
    found = np.zeros((size + 1, size + 1), np.int64)
    found[0, 0] = 1
    for k in range(1, size + 1):
        found[k, 1:] = found[k - 1, :-1]
        found[k] = (found[k] - h[k - 1, k - 1] * found[k - 1]) % p
        below = 1
        for i in range(k - 1, 0, -1):
            below = below * int(h[i, i - 1]) % p
            if not below:
                break
            found[k] = (found[k] - int(h[i - 1, k - 1]) * below % p * found[i - 1]) % p
    return found[size]


def _primes(bits: int) -> list[int]:
    """Primes below 2 ** 31, the largest first, whose product has more than ``bits`` bits."""
    sieve = np.ones(46342, bool)
    sieve[:2] = False
    for i in range(2, 216):
        if sieve[i]:
            sieve[i * i::i] = False
    small, found, number, have = np.flatnonzero(sieve)[1:], [], (1 << 31) - 1, 0.0
    while have <= bits:
        if (number % small).all():
            found.append(number)
            have += math.log2(number)
        number -= 2
    return found


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact coefficients, constant first, of det(t - matrix), for a symmetric matrix of integers without negative roots."""
    size = len(matrix)
    # the product of all 1 + root bounds every coefficient; it is largest when all roots are equal
    mean = int(sum(matrix[i, i] for i in range(size))) // size + 2
    primes = _primes(size * mean.bit_length() + 2)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            primes = batch["prime"].tolist()
            yield pd.DataFrame({"prime": primes, "coefficients": [
                polynomial_modulo((matrix % p).astype(np.int64), p).tolist() for p in primes]})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = (spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
            .mapInPandas(solve, "prime long, coefficients array<long>").collect())
    product = math.prod(primes)
    total = np.zeros(size + 1, object)
    for row in rows:
        rest = product // row["prime"]
        total = (total + np.array(row["coefficients"], object) * (rest * pow(rest, -1, row["prime"]) % product)) % product
    return [int(c) - product if 2 * c > product else int(c) for c in total]


def _roots_above(coefficients: list[int], at: int) -> int:
    """How many roots exceed ``at``, each as often as it occurs: the sign changes of the polynomial moved there.

    That count is exact for polynomials with only real roots.
    """
    moved = coefficients[::-1]
    for end in range(len(moved), 1, -1):
        for i in range(1, end):
            moved[i] += at * moved[i - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], number: int) -> list[int]:
    """The largest positive roots in falling order, repeated ones repeatedly, in units of 2 ** -ROOT_BITS."""
    degree = len(coefficients) - 1
    scaled = [c << ROOT_BITS * (degree - i) for i, c in enumerate(coefficients)]
    positive, top = _roots_above(scaled, 0), 1
    while _roots_above(scaled, top):
        top <<= 8

    def positive_at(t: int) -> bool:
        value = 0
        for c in reversed(scaled):
            value = value * t + c
        return value > 0

    roots = []
    for k in range(1, min(number, positive) + 1):
        low, high = 0, roots[-1] if roots else top  # at least k roots above low, fewer above high
        above_low, above_high = positive, _roots_above(scaled, high)
        while high - low > 1:
            middle = (low + high) // 2
            if above_low - above_high == 1:  # alone between them, so the polynomial changes its sign there
                above = above_high + (positive_at(middle) != (above_high % 2 == 0))
            else:
                above = _roots_above(scaled, middle)
            if above >= k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        roots.append(high)
    return [r for r in roots if r > 1]


def _solver(matrix: np.ndarray):
    """A function solving matrix * v = b for a matrix of decimals that is almost singular."""
    a, size = matrix.copy(), len(matrix)
    order = list(range(size))
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        order[k], order[pivot] = order[pivot], order[k]
        if not a[k, k]:
            a[k, k] = Decimal(10) ** -DIGITS
        a[k + 1:, k] = a[k + 1:, k] / a[k, k]
        a[k + 1:, k + 1:] = a[k + 1:, k + 1:] - np.outer(a[k + 1:, k], a[k, k + 1:])

    def solve(b: np.ndarray) -> np.ndarray:
        v = b[order]
        for k in range(size):
            v[k + 1:] = v[k + 1:] - a[k + 1:, k] * v[k]
        for k in range(size - 1, -1, -1):
            v[k] = v[k] / a[k, k]
            v[:k] = v[:k] - a[:k, k] * v[k]
        return v

    return solve


def components(matrix: np.ndarray, roots: list[int]) -> np.ndarray:
    """One unit eigenvector per root, as the rows of a matrix of doubles, at right angles also for repeated roots."""
    found: list[np.ndarray] = []
    with localcontext() as context:
        context.prec = DIGITS
        exact = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        starts = np.random.default_rng(7).integers(1, 1 << 30, (len(roots), len(matrix)))
        for root, start in zip(roots, starts):
            near = exact.copy()
            near[np.diag_indices(len(near))] -= Decimal(root) / (1 << ROOT_BITS)
            solve, v = _solver(near), np.array([Decimal(int(s)) for s in start], object)
            for _ in range(4):
                v = solve(v)
                for earlier in found:
                    v = v - earlier * (earlier @ v)
                v = v / (v @ v).sqrt()
            found.append(v)
    return np.array(found, object).astype(float)


def whiten(vectors: DataFrame, number: int = COMPONENTS) -> DataFrame:
    """Per vector and component: its whitened coordinate, with the share of the variance and the error of the whole.

    ``deviation`` is n * n times the squared distance from the mean, exact.
    ``identity_error`` is the largest entry of the results' covariance minus the identity.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, deviation decimal(38,0), whitened array<double>"
    usable = written(usable_vectors(vectors), "integer-vectors")
    n, sums, matrix = scatter(usable)
    roots = largest_roots(characteristic_polynomial(spark, matrix), number) if n and matrix.any() else []
    if not roots:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
                                         "explained double, identity_error double")
    variance = np.array([r / (1 << ROOT_BITS) / n ** 2 for r in roots])
    trace = int(np.trace(matrix))
    explained = [r / (trace << ROOT_BITS) for r in roots]
    axes = (components(matrix, roots) / np.sqrt(variance)[:, None]).T

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.array(sums, object)
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch["x"])
            bound = n * int(np.abs(x).max()) + max(map(abs, sums))
            small = bound ** 2 * len(sums) < 1 << 63  # otherwise Python's own integers keep it exact
            apart = x * n - totals.astype(np.int64) if small else x.astype(object) * n - totals
            squares = (apart * apart).sum(axis=1)
            yield pd.DataFrame({"vec_id": batch["vec_id"].astype("Int64"), "deviation": [Decimal(int(s)) if s < 10 ** 38 else None for s in squares],
                                "whitened": list((apart / n).astype(float) @ axes)})

    rows = written(usable.select(F.col("vec_id").cast("long"), "x").mapInPandas(project, schema), "whitened-vectors")
    pairs = [(i, j) for i in range(len(roots)) for j in range(i, len(roots))]
    entries = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j)) for i, j in pairs]
    error = rows.agg(F.array_max(F.array(*entries))).first()[0]
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(F.array(*map(F.lit, explained)), F.col("at") + 1).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings of a table folder, whitened; a deviation beyond 64 bits is null."""
    found = whiten(read(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
