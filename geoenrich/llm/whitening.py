"""Whiten embeddings along their leading principal components, from exact integer sums.

Vectors become integers, so their scatter matrix is exact whatever order tasks
add it up in.  Its characteristic polynomial is found modulo many primes (by
reduction to Hessenberg form) and put together by Chinese remaindering.  All
its roots are real, so sign changes count the roots above any point, equal
ones too, and bisection closes in on each.  Inverse iteration near a root
gives its component.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.sources.scratch import materialize
from geoenrich.sources.tables import read_table

#: A vector entry c becomes floor(SCALE * c).
SCALE = 256
COMPONENTS = 4
#: Bits to which roots are found beyond their own size, and decimal digits that components are worked out in.
ROOT_BITS, DIGITS = 160, 60
#: Sums travel as parts of this many bits, which no number of tasks overflows.
PART_BITS, PARTS = 30, 6
ROWS = 4096


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, x`` for rows of ``vectors`` (``vec_id, embedding``) whose vector is whole.

    Null and empty vectors and those with a null or non-finite entry are left
    out, as are entries beyond a long.  ``x`` holds the entries as longs.
    """
    entry = lambda c: F.floor(c.cast("double") * scale)
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double") * scale) < float(1 << 62), F.lit(False)))
    whole = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    return whole.select("vec_id", F.transform("embedding", entry).alias("x"))


def _rows_of(x: pd.Series) -> np.ndarray:
    return np.array(x.tolist(), np.int64)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left.T @ right`` as exact integers; by floating point where that is exact."""
    peak = int(abs(left).max(initial=0)) * int(abs(right).max(initial=0)) * len(left)
    if peak < 1 << 53:
        return (left.T.astype(float) @ right.astype(float)).astype(np.int64).astype(object)
    return left.T.astype(object) @ right.astype(object)


def exact_sums(fit: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Rows of ``fit`` (column ``x``), their sums and their sums of products, all exact.

    Each task adds up its own rows; only a matrix per task is shuffled, and
    one matrix reaches the driver.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 1, size + 1), object)
        for rows in batches:
            for start in range(0, len(rows), ROWS):
                x = _rows_of(rows["x"].iloc[start : start + ROWS])
                x = np.hstack([x, np.ones((len(x), 1), np.int64)])
                total = total + _products(x, x)
        flat = total[np.triu_indices(size + 1)]
        parts = {f"p{i}": ((flat >> (PART_BITS * i)) & ((1 << PART_BITS) - 1) if i < PARTS - 1 else flat >> (PART_BITS * i)).astype(np.int64) for i in range(PARTS)}
        yield pd.DataFrame({"entry": np.arange(len(flat)), **parts})

    names = [f"p{i}" for i in range(PARTS)]
    sums = fit.select("x").mapInPandas(add, "entry int, " + ", ".join(f"{n} long" for n in names))
    rows = sums.groupBy("entry").agg(*[F.sum(n).alias(n) for n in names]).collect()
    full = np.zeros((size + 1, size + 1), object)
    upper = np.transpose(np.triu_indices(size + 1))
    for row in rows:
        i, j = upper[row.entry]
        full[i, j] = full[j, i] = sum(row[n] << (PART_BITS * k) for k, n in enumerate(names))
    return int(full[size, size]), full[size, :size], full[:size, :size]


def _primes(bits: int) -> list[int]:
    """Primes below 2^31 whose product has more than ``bits`` bits."""
    sieve = np.ones(1 << 16, bool)
    sieve[:2] = False
    for i in range(2, 1 << 8):
        if sieve[i]:
            sieve[i * i :: i] = False
    small = np.flatnonzero(sieve)
    found, candidate = [], (1 << 31) - 1
    while 30 * len(found) <= bits:
        if (candidate % small[small <= isqrt(candidate)]).all():
            found.append(candidate)
        candidate -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(t - matrix) modulo the prime ``p``, lowest power first, by reduction to Hessenberg form."""
    h, n = (matrix % p).astype(np.int64), len(matrix)
    for k in range(1, n - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + below[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % p) % p
        # one product at a time stays below 2^62
        h[:, k] = (h[:, k] + sum(h[:, k + 1 + i] * f % p for i, f in enumerate(factors))) % p
    found = np.zeros((n + 1, n + 1), np.int64)  # row k: the polynomial of the leading k rows and columns
    found[0, 0] = 1
    for k in range(1, n + 1):
        row = np.roll(found[k - 1], 1) - h[k - 1, k - 1] * found[k - 1] % p
        below = 1
        for i in range(k - 1, 0, -1):
            below = below * int(h[i, i - 1]) % p
            if not below:
                break
            row -= int(h[i - 1, k - 1]) * below % p * found[i - 1] % p
        found[k] = row % p
    return found[n]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, lowest power first, of a symmetric integer matrix without negative eigenvalues.

    Spark works out one prime per row; the driver puts remainders together.
    """
    n = len(matrix)
    bits = n * (1 + int(np.trace(matrix)) // n + 1).bit_length() + 2  # no coefficient exceeds (1 + mean eigenvalue)^n

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.assign(rest=[polynomial_modulo(matrix, int(p)).tolist() for p in rows["p"]])

    primes = spark.createDataFrame([(p,) for p in _primes(bits)], "p long")
    whole, found = 1, [0] * (n + 1)
    for row in primes.mapInPandas(reduce, "p long, rest array<long>").collect():
        inverse = pow(whole, -1, row.p)
        found = [c + whole * ((r - c) * inverse % row.p) for c, r in zip(found, row.rest)]
        whole *= row.p
    return [c - whole if 2 * c > whole else c for c in found]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots exceed ``point``, each as often as it occurs; all roots must be real.

    The polynomial is moved so that ``point`` becomes 0; its sign changes then
    count its positive roots.
    """
    moved = polynomial[::-1]
    for last in range(len(moved), 1, -1):
        for i in range(1, last):
            moved[i] += point * moved[i - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[Decimal]:
    """The ``count`` largest roots that are not 0, falling, equal ones repeated."""
    n = len(polynomial) - 1
    size = max(1, -polynomial[n - 1]).bit_length()  # no root exceeds the sum of all
    shift = max(0, ROOT_BITS - size)
    fine = [c << (shift * (n - k)) for k, c in enumerate(polynomial)]
    found: list[Decimal] = []
    known = {0: roots_above(fine, 0), 1 << (size + shift): 0}
    for rank in range(1, min(count, known[0]) + 1):
        low = max(point for point, above in known.items() if above >= rank)
        high = min(point for point, above in known.items() if above < rank)
        while high - low > 1:
            middle = (low + high) // 2
            known[middle] = roots_above(fine, middle)
            low, high = (middle, high) if known[middle] >= rank else (low, middle)
        with localcontext(prec=DIGITS):
            found.append(Decimal(high) / (1 << shift))
    return found


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solution of a linear system in decimals; a pivot of 0 counts as a very small one."""
    rows = np.column_stack([matrix, right])
    n = len(matrix)
    for k in range(n):
        pivot = k + int(np.argmax(abs(rows[k:, k])))
        rows[[k, pivot]] = rows[[pivot, k]]
        if not rows[k, k]:
            rows[k, k] = max(abs(matrix).max(), 1) * Decimal(10) ** -DIGITS
        rows[k + 1 :, k:] -= (rows[k + 1 :, k] / rows[k, k])[:, None] * rows[k, k:]
    found = rows[:, n]
    for k in range(n - 1, -1, -1):
        found[k] = (found[k] - rows[k, k + 1 : n] @ found[k + 1 :]) / rows[k, k]
    return found


def components(matrix: np.ndarray, roots: list[Decimal]) -> np.ndarray:
    """Unit eigenvectors of ``matrix``, one column per root, by inverse iteration; at right angles for equal roots.

    The entry of greatest size is positive.
    """
    with localcontext(prec=DIGITS):
        exact = np.array([[Decimal(int(v)) for v in row] for row in matrix])
        found: list[np.ndarray] = []
        for rank, root in enumerate(roots):
            vector = np.array([Decimal(int(v)) for v in np.random.default_rng(rank).integers(1, 1000, len(matrix))])
            shifted = exact - np.diag([root] * len(matrix))
            for _ in range(4):
                vector = _solve(shifted, vector)
                for other in found:
                    vector = vector - (vector @ other) * other
                vector = vector / (vector @ vector).sqrt()
            found.append(vector * (1 if vector[np.argmax(abs(vector))] > 0 else -1))
        return np.array(found).astype(float).T


def whitened(vectors: DataFrame, n_components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Every whole vector (``vec_id, embedding``) along the leading components, in units of their spread.

    Returns ``vec_id, component, n, deviation, whitened, explained,
    identity_error``; each distinct integer vector counts once in ``n`` and in
    all statistics.  ``deviation`` is the exact squared distance of ``n`` times
    the vector from the sum, null where it exceeds a long.  ``identity_error``
    tells how far the covariance of the results is from the identity.

    Vectors must be of one length: where there are several, the commonest
    (of equals the longest) counts and others are left out.  Repeated rows give
    repeated results; null ids stay.  Components without spread are left out, so
    an empty table, one vector or equal vectors give no rows.
    """
    spark = vectors.sparkSession
    whole = integer_vectors(vectors, scale)
    fit = materialize(whole.select("x").distinct())
    lengths = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    fit = fit.where(F.size("x") == size)
    n, sums, products = exact_sums(fit, size) if size else (0, np.zeros(0, object), np.zeros((0, 0), object))
    scatter = products * n - np.outer(sums, sums)  # n^2 times the covariance
    roots = largest_roots(characteristic_polynomial(spark, scatter), n_components) if size and np.trace(scatter) else []
    directions = components(scatter, roots) if roots else np.zeros((size, 0))
    spread = np.array([float((r / n**2).sqrt()) for r in roots])
    explained = [float(r / int(np.trace(scatter))) for r in roots]

    def project(x: np.ndarray) -> np.ndarray:
        """Results for rows of ``x``; whole numbers are taken off first, so that large ones lose nothing."""
        near = np.array([int(s) // n for s in sums], np.int64)
        rest = np.array([float(int(s) % n) / n for s in sums])
        return ((x - near) - rest) @ directions / spread

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(roots) + 1, len(roots) + 1))
        for rows in batches:
            if len(rows):
                w = project(_rows_of(rows["x"]))
                w = np.hstack([w, np.ones((len(w), 1))])
                total += w.T @ w
        yield pd.DataFrame({"entry": np.arange(total.size), "value": total.ravel()})

    error = 0.0
    if roots:
        added = fit.mapInPandas(moments, "entry int, value double").groupBy("entry").agg(F.sum("value").alias("value"))
        total = np.array([row.value for row in added.orderBy("entry").collect()]).reshape(len(roots) + 1, -1) / n
        error = float(abs(total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1]) - np.eye(len(roots))).max())

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if not len(rows) or not roots:
                continue
            x = _rows_of(rows["x"])
            peak = n * int(abs(x).max()) + max(abs(int(s)) for s in sums)
            kind = np.int64 if peak * peak * size < 1 << 63 else object
            away = ((x.astype(kind) * n - sums.astype(kind)) ** 2).sum(axis=1)
            away = pd.array([int(a) if a < 1 << 63 else None for a in away], "Int64")
            for k, result in enumerate(project(x).T):
                yield pd.DataFrame({"vec_id": rows["vec_id"].astype("Int64"), "component": k + 1, "deviation": away, "whitened": result, "explained": explained[k]})

    schema = "vec_id long, component int, deviation long, whitened double, explained double"
    scored = whole.where(F.size("x") == size).select(F.col("vec_id").cast("long"), "x").mapInPandas(score, schema)
    return scored.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``embeddings`` table whitened along its four leading components."""
    return whitened(read_table(spark, tables_dir, "embeddings"))
