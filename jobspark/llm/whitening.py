"""Embedding whitening by an exact characteristic polynomial.

Vectors are rounded to whole numbers, so their scatter matrix is one of whole
numbers too, and Spark sums it without error. Its characteristic polynomial is
then found exactly: modulo many primes, by reduction to Hessenberg form, and
put together by the Chinese remainder theorem. All roots of it are real, so
the signs of its shifted coefficients count the roots above any number, which
isolates each variance as sharply as needed. The components follow by inverse
iteration in as many digits as their distance to the next root asks for.
Variances that lie close together thus cost digits, not accuracy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Context, Decimal, localcontext

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobspark.llm.common import stored

#: Steps of a whole number in a vector entry of 1, and components to return.
SCALE = 256
COMPONENTS = 4
#: Bits of the digits that products are taken of, and rows at once: their sums stay exact in double precision.
DIGIT, ROWS = 20, 8192
#: Bits of the pieces that sums are added up in; a long holds the sum of billions of them.
PIECE = 31
#: Binary places to which roots are found, and to which they are found if some still lie close together.
PLACES, MORE_PLACES = 64, 256


def whole_vectors(embedding: Column, scale: int = SCALE) -> Column:
    """The vector times ``scale``, rounded down to whole numbers.

    Null if the vector is null or empty, or an entry is null, not finite or too large for a long.
    """
    values = embedding.cast("array<double>")
    sound = (F.size(values) > 0) & F.forall(values, lambda c: F.coalesce(F.abs(c * scale) < 2.0 ** 62, F.lit(False)))
    return F.when(sound, F.transform(values, lambda c: F.floor(c * scale)))


def _cut(values: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Split whole numbers into signed digits of ``bits`` bits, the lowest first."""
    while np.abs(values).max(initial=0) >= 1 << bits:
        yield values & (1 << bits) - 1
        values = values >> bits
    yield values


def _products(x: np.ndarray) -> np.ndarray:
    """The matrix of sums x[:, i] * x[:, j], as exact whole numbers."""
    total = np.zeros((x.shape[1],) * 2, object)
    for at in range(0, len(x), ROWS):
        digits = [d.astype(float) for d in _cut(x[at:at + ROWS], DIGIT)]
        for i, a in enumerate(digits):
            for j, b in enumerate(digits):
                total += (a.T @ b).astype(np.int64).astype(object) << DIGIT * (i + j)
    return total


def scatter(vectors: DataFrame) -> dict[int, np.ndarray]:
    """By vector length: the exact sums of products of the entries of ``vectors`` (x), each vector led by a 1.

    The first row thus holds the number of vectors and the sum of each entry.
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, rows in batch["x"].groupby(batch["x"].str.len()):
                x = np.stack(rows.to_list())
                totals[length] = totals.get(length, 0) + _products(np.column_stack((np.ones(len(x), np.int64), x)))
        for length, total in totals.items():
            for piece, values in enumerate(_cut(total[np.triu_indices(len(total))], PIECE)):
                yield pd.DataFrame({"length": length, "piece": piece, "cell": np.arange(len(values)),
                                    "value": values.astype(np.int64)})

    sums = vectors.select("x").mapInPandas(partial, "length int, piece int, cell int, value long")
    out = {}
    found = sums.groupBy("length", "piece", "cell").agg(F.sum("value").alias("value")).toPandas()
    for length, rows in found.groupby("length"):
        total = np.zeros((length + 1,) * 2, object)
        i, j = (at[rows["cell"]] for at in np.triu_indices(length + 1))
        np.add.at(total, (i, j), rows["value"].to_numpy(object) << PIECE * rows["piece"].to_numpy(object))
        out[int(length)] = total + np.triu(total, 1).T
    return out


def _primes(bits: int) -> list[int]:
    """The largest primes below 2^31 whose product has more than ``bits`` bits."""
    divisors, found, number = np.arange(3, 46341, 2), [], 2 ** 31 - 1
    while 30 * len(found) <= bits:
        if (number % divisors).all():
            found.append(number)
        number -= 2
    return found


def polynomials_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """The characteristic polynomial of a whole matrix modulo each of ``primes``, lowest power first.

    The matrix is brought to Hessenberg form, for all primes side by side; the
    polynomials of its leading corners then follow from each other.
    """
    n, p = len(matrix), primes.astype(np.int64)
    h = np.stack([(matrix % int(q)).astype(np.int64) for q in p])
    each, columns = np.arange(len(p)), p[:, None]
    for k in range(n - 2):
        pivot = k + 1 + (h[:, k + 1:, k] != 0).argmax(axis=1)
        for side in (h, h.transpose(0, 2, 1)):
            side[each, k + 1], side[each, pivot] = side[each, pivot], side[each, k + 1]
        inverse = np.array([pow(int(v), -1, int(q)) if v else 0 for v, q in zip(h[:, k + 1, k], p)])
        ratio = h[:, k + 2:, k] * inverse[:, None] % columns
        h[:, k + 2:] = (h[:, k + 2:] - ratio[:, :, None] * h[:, None, k + 1] % p[:, None, None]) % p[:, None, None]
        moved = (h[:, :, k + 2:] * ratio[:, None] % p[:, None, None]).sum(axis=2)
        h[:, :, k + 1] = (h[:, :, k + 1] + moved) % columns
    corner = np.zeros((n + 1, len(p), n + 1), np.int64)
    corner[0, :, 0] = 1
    for k in range(n):
        corner[k + 1, :, 1:] = corner[k, :, :-1]
        below = np.ones(len(p), np.int64)
        for i in range(k, -1, -1):
            corner[k + 1] = (corner[k + 1] - (h[:, i, k] * below % p)[:, None] * corner[i]) % columns
            below = below * h[:, i, i - 1] % p if i else below
    return corner[n]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(xI - matrix), lowest power first, for a symmetric whole matrix without negative roots."""
    n = len(matrix)
    # No coefficient exceeds that of (x + mean root)^n, by the inequality of the means.
    primes = _primes(n * int(np.trace(matrix) // n + 2).bit_length() + 2)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            p = batch["p"].to_numpy()
            yield pd.DataFrame({"p": p, "rest": list(polynomials_modulo(matrix, p))})

    dealt = spark.createDataFrame(pd.DataFrame({"p": primes}))
    rests = dealt.mapInPandas(reduce, "p long, rest array<long>").toPandas()
    product, total = math.prod(primes), np.zeros(n + 1, object)
    for p, rest in zip(rests["p"].tolist(), rests["rest"]):
        others = product // p
        total += np.array(rest, object) * (others * pow(others, -1, p))
    return [c - product if 2 * c > product else c for c in (total % product).tolist()]


def _roots_above(polynomial: list[int], limit: int) -> int:
    """How many roots exceed ``limit``; exact for a polynomial with real roots only.

    With its zero moved to the limit, such a polynomial has as many positive
    roots as its coefficients have changes of sign.
    """
    moved = list(polynomial)
    for i in range(len(moved) - 1):
        for j in range(len(moved) - 2, i - 1, -1):
            moved[j] += limit * moved[j + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, places: int) -> list[int]:
    """The largest roots of a monic polynomial with real roots only, falling, in units of 2^-places.

    Each is given by the whole number r for which it lies in (r, r + 1]. Counting the
    roots isolates each one; from there on the sign of the polynomial is enough.
    """
    top = len(polynomial) - 1
    fine = [c << places * (top - k) for k, c in enumerate(polynomial)]
    found = []
    for i in range(min(count, top)):
        low, high = -1, max(1, -fine[-2])
        above_low, above_high = top, 0
        while high - low > 1:
            middle = (low + high) // 2
            if above_low == i + 1 and above_high == i:
                value = 0
                for c in reversed(fine):
                    value = value * middle + c
                right = value * (-1) ** i >= 0
            else:
                above = _roots_above(fine, middle)
                right = above <= i
                above_low, above_high = (above_low, above) if right else (above, above_high)
            low, high = (low, middle) if right else (middle, high)
        found.append(low)
    return found


def _solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Solve a x = b in decimals, by elimination with the largest pivots."""
    a, b, n = a.copy(), b.copy(), len(a)
    for k in range(n):
        pivot = k + int(np.abs(a[k:, k]).argmax())
        a[[k, pivot]], b[[k, pivot]] = a[[pivot, k]], b[[pivot, k]]
        ratio = a[k + 1:, k] / a[k, k]
        a[k + 1:, k:] -= np.multiply.outer(ratio, a[k, k:])
        b[k + 1:] -= np.multiply.outer(ratio, b[k])
    for k in range(n - 1, -1, -1):
        b[k] = (b[k] - a[k, k + 1:] @ b[k + 1:]) / a[k, k]
    return b


def principal_components(matrix: np.ndarray, polynomial: list[int], count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest roots of a symmetric whole matrix, as floats, and the unit vectors that belong to them.

    Only positive roots count, so there may be fewer than ``count``. Roots that
    agree to ``MORE_PLACES`` binary places are taken as one, which may
    have any vectors at right angles to each other that span its space.
    """
    n, apart = len(matrix), 1 << 48
    count = min(count, _roots_above(polynomial, 0))
    for places in (PLACES, MORE_PLACES):
        roots = largest_roots(polynomial, count + 1, places)
        if all(a - b > apart for a, b in zip(roots, roots[1:])):
            break
    vectors = np.zeros((count, n))
    start = 0
    while start < count:
        end = start + 1
        while end < count and roots[end - 1] - roots[end] <= apart:
            end += 1
        with localcontext(Context(prec=int(0.302 * (roots[0].bit_length() + places)) + 40)):
            to_decimal = np.frompyfunc(Decimal, 1, 1)
            # A root of a whole matrix is whole or irrational, and what is taken off here is neither: an inverse exists.
            moved = to_decimal((matrix << places + 1) - np.diag([2 * roots[start] + 1] * n).astype(object))
            near = to_decimal(np.random.default_rng(start).integers(-99, 100, (n, end - start)).astype(object))
            for _ in range(3):
                near = _solve(moved, near)
                for k in range(end - start):
                    for other in range(k):
                        near[:, k] -= (near[:, k] @ near[:, other]) * near[:, other]
                    near[:, k] /= (near[:, k] @ near[:, k]).sqrt()
        vectors[start:end] = near.T.astype(float)
        start = end
    return np.array([r / (1 << places) for r in roots[:count]], float), vectors


class Whitening:
    """What whitens the vectors of one length: their mean, components and variances."""

    def __init__(self, spark: SparkSession, sums: np.ndarray, count: int):
        self.n, self.sums = int(sums[0, 0]), sums[0, 1:]
        matrix = self.n * sums[1:, 1:] - np.multiply.outer(self.sums, self.sums)
        total = int(np.trace(matrix))
        roots, self.vectors = np.zeros(0), np.zeros((0, len(matrix)))
        if total:
            polynomial = characteristic_polynomial(spark, matrix)
            roots, self.vectors = principal_components(matrix, polynomial, count)
        self.spread, self.explained = np.sqrt(roots) / self.n, roots / (total or 1)
        self.mean = np.array([s / self.n for s in self.sums], float)
        self.error = 0.0

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.vectors.T / self.spread

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact squared distance of n times each vector from the sum of all; None where a long can't hold it."""
        rough = ((x * float(self.n) - self.sums.astype(float)) ** 2).sum(axis=1)
        # Sums that fit in the end come out right even if longs run over on the way.
        wrapped = np.array([s % 2 ** 64 for s in self.sums], np.uint64)
        far = x.astype(np.uint64) * np.uint64(self.n) - wrapped
        exact = (far * far).sum(axis=1, dtype=np.uint64).tolist()
        return [e if r < 9.2e18 else None for e, r in zip(exact, rough)]


def _apply(spark: SparkSession, x: Column, models: dict[int, Whitening]) -> Column:
    sent = spark.sparkContext.broadcast(models)

    @F.pandas_udf("n long, deviation long, whitened array<double>, explained array<double>, identity_error double")
    def applied(vectors: pd.Series) -> pd.DataFrame:
        lengths, out = vectors.str.len().to_numpy(), [()] * len(vectors)
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            model, held = sent.value[length], np.stack(vectors.iloc[at].to_list())
            for i, far, white in zip(at, model.deviations(held), model.whitened(held)):
                out[i] = (model.n, far, white, model.explained, model.error)
        return pd.DataFrame(out, columns=["n", "deviation", "whitened", "explained", "identity_error"])

    return applied(x)


def whiten(embeddings: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Project the vectors of ``embeddings`` (vec_id, embedding) on their main components, each to variance 1.

    The components are those of the distinct whole vectors (``whole_vectors``),
    so copies don't weigh in. Returns one row per vector and component: vec_id,
    component (from 1, the widest), n (distinct vectors), deviation (squared
    distance from the mean, times n squared), whitened, explained (share of all
    variance) and identity_error (how far the covariance of the whitened
    vectors is from the identity, at most).

    Vectors without a whole form are left out. Those of another length are
    whitened by themselves. Where the vectors span fewer dimensions than
    ``count``, there are fewer components; a single distinct vector has none.
    The work for a length grows with its fourth power, not with the rows.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select("vec_id", whole_vectors(F.col("embedding")).alias("x")).where("x is not null")
    distinct = stored(rows.select("x").distinct())
    models = {length: Whitening(spark, sums, count) for length, sums in scatter(distinct).items()}
    white = distinct.select(F.size("x").alias("length"), _apply(spark, F.col("x"), models)["whitened"].alias("w"))
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    at = [F.get("w", F.lit(i)) for i in range(count)]
    spread = white.groupBy("length").agg(*[F.covar_pop(at[i], at[j]).alias(f"c{i}_{j}") for i, j in pairs])
    for row in spread.collect():
        off = [abs(row[f"c{i}_{j}"] - (i == j)) for i, j in pairs if row[f"c{i}_{j}"] is not None]
        models[row["length"]].error = max(off, default=0.0)
    applied = rows.select("vec_id", _apply(spark, F.col("x"), models).alias("a"))
    each = applied.select("vec_id", "a", F.posexplode("a.whitened").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), "a.n", "a.deviation", "whitened",
                       F.get("a.explained", F.col("at")).alias("explained"), "a.identity_error")


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """The four main components of every vector of the ``embeddings`` table."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
