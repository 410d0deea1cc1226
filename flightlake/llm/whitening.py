"""Whitened embeddings: eigenvalues are roots of the exact characteristic polynomial of the integer scatter matrix."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm.vectors import whole_numbers

FRACTION_BITS = 64  # of an eigenvalue of the integer matrix
DIGITS = 60  # of the arithmetic that finds the components


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with sums ``sums``; unit ``components`` (rows) by falling ``variances``."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray  # shares of the whole variance
    identity_error: float  # largest entry by which the whitened vectors' covariance differs from the identity


def _rows(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of whole numbers; shorter ones end in zeros."""
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors, strict=True):
        row[: len(vector)] = vector
    return rows


def products(rows: np.ndarray) -> np.ndarray:
    """The exact matrix of inner products between columns, as Python integers."""
    reach = max(abs(int(rows.max(initial=0))), abs(int(rows.min(initial=0))))
    if len(rows) * reach * reach < 1 << 53:
        return (rows.T.astype(float) @ rows.astype(float)).astype(np.int64).astype(object)
    return rows.T.astype(object) @ rows.astype(object)


def moments(vectors: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """Number, sums and products of the distinct ``vector`` values; only sums for each two dimensions leave the tasks."""
    distinct = vectors.select("vector").distinct()
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    upper = np.triu_indices(width + 1)

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            rows = _rows(batch.vector, width)
            total += products(np.hstack([np.ones((len(rows), 1), np.int64), rows]))
        yield pd.DataFrame({"i": upper[0], "j": upper[1], "value": [str(v) for v in total[upper]]})

    found = distinct.mapInPandas(summed, "i int, j int, value string")
    table = np.zeros((width + 1, width + 1), object)
    for i, j, value in found.groupBy("i", "j").agg(F.sum(F.col("value").cast("decimal(38,0)"))).collect():
        table[i, j] = table[j, i] = int(value)
    return int(table[0, 0]), [int(s) for s in table[0, 1:]], table[1:, 1:]


def primes_below(limit: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``limit``, which is at most 2^31."""
    found, number = [], limit | 1
    small = [p for p in range(3, 50) if all(p % q for q in range(2, p))]
    while len(found) < count:
        number -= 2
        if all(number % p for p in small) and _is_prime(number):
            found.append(number)
    return found


def _is_prime(number: int) -> bool:
    """Miller-Rabin with the bases that decide every number below 3 billion."""
    odd, twos = number - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, number)
        if x != 1 and all(pow(x, 1 << i, number) != number - 1 for i in range(twos)):
            return False
    return True


def polynomials_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of det(x I - matrix) modulo each prime, constant first, from the matrix's Hessenberg form."""
    size, p = len(matrix), np.asarray(primes, np.int64)
    a = np.stack([(matrix % int(q)).astype(np.int64) for q in p]).reshape(len(p), size, size)
    each, p2, p3 = np.arange(len(p)), p[:, None], p[:, None, None]
    for k in range(size - 2):
        pivot = (a[:, k + 1 :, k] != 0).argmax(axis=1) + k + 1
        a[each, k + 1], a[each, pivot] = a[each, pivot], a[each, k + 1]
        a[each, :, k + 1], a[each, :, pivot] = a[each, :, pivot], a[each, :, k + 1]
        inverse = np.array([pow(int(v), -1, int(q)) if v else 0 for v, q in zip(a[:, k + 1, k], p, strict=True)], np.int64)
        factor = a[:, k + 2 :, k] * inverse[:, None] % p2
        a[:, k + 2 :] = (a[:, k + 2 :] - factor[:, :, None] * a[:, k + 1 : k + 2] % p3) % p3
        a[:, :, k + 1] = (a[:, :, k + 1] + (a[:, :, k + 2 :] * factor[:, None, :] % p3).sum(axis=2)) % p2
    steps = np.zeros((size + 1, len(p), size + 1), np.int64)  # the polynomial of each leading block
    steps[0, :, 0] = 1
    for k in range(size):
        steps[k + 1, :, 1:] = steps[k, :, :-1]
        steps[k + 1] -= a[:, k, k, None] * steps[k] % p2
        below = np.ones(len(p), np.int64)
        for i in range(k - 1, -1, -1):
            below = below * a[:, i + 1, i] % p
            steps[k + 1] -= (a[:, i, k] * below % p)[:, None] * steps[i] % p2
        steps[k + 1] %= p2
    return steps[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact coefficients for a symmetric matrix without negative eigenvalues, constant first.

    They are found modulo as many primes as their size asks for, which Spark deals out to tasks.
    """
    bits = len(matrix) * (int(np.trace(matrix)) + 1).bit_length() + 2
    primes = primes_below(1 << 31, bits // 30 + 1)

    def reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = polynomials_modulo(matrix, batch.prime.to_numpy())
            yield pd.DataFrame({"prime": batch.prime, "coefficients": list(found)})

    dealt = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(min(len(primes), 8))
    found = dealt.mapInPandas(reduced, "prime long, coefficients array<long>").collect()
    whole = math.prod(primes)
    total = [0] * (len(matrix) + 1)
    for prime, coefficients in found:
        rest = whole // prime
        weight = rest * pow(rest, -1, prime)
        total = [t + c * weight for t, c in zip(total, coefficients, strict=True)]
    return [(t + whole // 2) % whole - whole // 2 for t in total]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots exceed ``at``, if all are real: the sign changes of the polynomial moved there."""
    moved = polynomial[:]
    for i in range(len(moved) - 1):
        for k in range(len(moved) - 2, i - 1, -1):
            moved[k] += at * moved[k + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], count: int) -> list[Decimal]:
    """Up to ``count`` largest positive roots of a polynomial whose roots are real and not negative, repeated ones as often."""
    degree = len(polynomial) - 1
    positive = degree - next(k for k, c in enumerate(polynomial) if c)
    scaled = [c << (FRACTION_BITS * (degree - k)) for k, c in enumerate(polynomial)]
    top, roots = (-polynomial[-2] + 1) << FRACTION_BITS if degree else 0, []
    for number in range(1, min(count, positive) + 1):
        low, high = 0, top  # at least ``number`` roots above low, fewer above high
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(scaled, middle) >= number else (low, middle)
        roots.append(Decimal(high) / (1 << FRACTION_BITS))
        top = high + 1
    return roots


def null_vector(matrix: np.ndarray, root: Decimal, others: list[np.ndarray]) -> np.ndarray:
    """The unit vector that ``matrix - root`` takes to almost nothing, at right angles to ``others``."""
    size = len(matrix)
    a, order = matrix - np.diag([root] * size), list(range(size))
    least = (abs(root) + 1).scaleb(-DIGITS)
    for k in range(size):
        pivot = max(range(k, size), key=lambda i: abs(a[i, k]))
        if pivot != k:
            a[[k, pivot]] = a[[pivot, k]]
            order[k], order[pivot] = order[pivot], order[k]
        if abs(a[k, k]) < least:
            a[k, k] = least
        a[k + 1 :, k] /= a[k, k]
        a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :])
    vector = np.array([1 / Decimal(i + 2) for i in range(size)], object)
    for _ in range(3):
        vector = vector[order]
        for k in range(size):
            vector[k] -= a[k, :k] @ vector[:k] if k else 0
        for k in range(size - 1, -1, -1):
            vector[k] = (vector[k] - (a[k, k + 1 :] @ vector[k + 1 :] if k + 1 < size else 0)) / a[k, k]
        vector = vector / (vector @ vector).sqrt()
        for other in others:
            vector = vector - other * (other @ vector)
        vector = vector / (vector @ vector).sqrt()
    return vector


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening:
    """Fit on each distinct ``vector`` (whole numbers) once.

    The covariance times n squared is a matrix of whole numbers. Its characteristic polynomial is
    exact, so equal or nearly equal variances are told apart rightly. Directions without variance
    have no component; neither has a table with fewer than two distinct vectors.
    """
    n, sums, squares = moments(vectors)
    scatter = n * squares - np.outer(np.array(sums, object), np.array(sums, object))
    spread = int(np.trace(scatter)) if len(sums) else 0
    if not spread:
        return Whitening(n, tuple(sums), np.zeros((0, len(sums))), np.zeros(0), np.zeros(0), 0.0)
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), components)
    with localcontext() as context:
        context.prec = 2 * DIGITS
        exact = np.array([[Decimal(int(v)) for v in row] for row in scatter], object)
        found: list[np.ndarray] = []
        for root in roots:
            found.append(null_vector(exact, root, found))
        used = np.array([[float(v) for v in vector] for vector in found])
        whitened = np.array([[Decimal(v) for v in row] for row in used], object) / np.array([[r.sqrt()] for r in roots], object)
        error = np.abs((whitened @ exact @ whitened.T - np.eye(len(roots), dtype=int)).astype(float)).max()
        variances = np.array([float(root / n / n) for root in roots])
        explained = np.array([float(root / spread) for root in roots])
    return Whitening(n, tuple(sums), used, variances, explained, float(error))


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "id") -> DataFrame:
    """A row for each row of ``vectors`` and component: ``whitened``, its centred vector along the component by standard deviation.

    Also ``component`` (from 1), ``explained``, and ``deviation``: the squared distance from the mean
    times n squared, exact. Repeated rows stay; shorter vectors count as if they ended in zeros.
    """
    width, n = len(model.sums), model.n
    sums = np.array(model.sums, object)
    scale = (model.components / np.sqrt(model.variances)[:, None]).T / max(n, 1)

    @F.pandas_udf("deviation string, whitened array<double>")
    def projected(column: pd.Series) -> pd.DataFrame:
        rows = _rows(column, width)
        reach = n * max(abs(int(rows.max(initial=0))), abs(int(rows.min(initial=0)))) + max(map(abs, model.sums), default=0)
        kind = np.int64 if width * reach * reach < 1 << 63 else object
        centred = rows.astype(kind) * n - sums.astype(kind)
        return pd.DataFrame({
            "deviation": [str(v) for v in (centred * centred).sum(axis=1)],
            "whitened": list(centred.astype(float) @ scale),
        })

    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    each = F.posexplode(F.arrays_zip(F.col("found.whitened").alias("whitened"), explained.alias("explained")))
    found = vectors.select(id_col, projected("vector").alias("found"))
    return found.select(id_col, F.col("found.deviation").cast("decimal(38,0)").alias("deviation"), each).select(
        id_col, (F.col("pos") + 1).alias("component"), "deviation", "col.whitened", "col.explained"
    )


def whitened_embeddings(embeddings: DataFrame, id_col: str, vector_col: str, components: int = 4, scale: int = 256) -> DataFrame:
    """Whiten ``embeddings`` in steps of 1/``scale``: the columns of ``whiten``, with ``n`` and ``identity_error``.

    Vectors that are null or empty or hold null or non-finite entries, and rows without an id, take no part.
    """
    vectors = whole_numbers(embeddings, id_col, vector_col, scale)
    model = fit_whitening(vectors, components)
    return whiten(vectors, model).withColumns({"n": F.lit(model.n).cast("long"), "identity_error": F.lit(model.identity_error)})
