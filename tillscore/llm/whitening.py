"""Whitening of embeddings by the exact characteristic polynomial of their scatter.

Components become whole numbers, so the scatter matrix is exact.  Its characteristic
polynomial is found modulo many primes (Hessenberg reduction, one prime at a time, on the
executors) and put together by Chinese remaindering.  All roots of such a polynomial are
real, so counting its sign changes after a shift tells exactly how many eigenvalues exceed a
bound: bisection isolates each to many digits.  With an eigenvalue that exact, inverse
iteration finds its direction in two steps, again on the executors.
"""

from __future__ import annotations

from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscore.llm.vectors import common_size, rows_of, whole_vectors
from tillscore.sources.tables import read_table

BITS = 64  # binary digits after the point to which eigenvalues of the whole-number scatter are found
DIGITS = 80  # decimal digits of the inverse iteration


def scatter(vectors: DataFrame, size: int) -> tuple[int, list[int], list[list[int]]]:
    """Number of vectors, their sums S and n * (sum of products) - S * S', all exact.

    Every task adds up its own vectors; Spark adds the tasks' results.
    """
    upper = np.triu_indices(size)

    def add(batches):
        n, sums, products = 0, np.zeros(size, object), np.zeros((size, size), object)
        for batch in batches:
            rows = rows_of(batch.column("whole"), size)
            n += len(rows)
            # Doubles add whole numbers exactly, and fast, below 2^53.
            if float(np.abs(rows).max(initial=0)) ** 2 * len(rows) < 2 ** 53:
                exact = rows.astype(np.float64)
                sums += exact.sum(0).astype(np.int64)
                products += (exact.T @ exact).astype(np.int64)
            else:
                exact = rows.astype(object)
                sums += exact.sum(0)
                products += exact.T @ exact
        values = [n, *sums, *products[upper]]
        yield pa.record_batch({"place": np.arange(len(values)), "value": [str(v) for v in values]})

    total = (vectors.select("whole").mapInArrow(add, "place long, value string")
             .groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)")).cast("string").alias("value")).collect())
    values = [int(row["value"]) for row in sorted(total, key=lambda row: row["place"])]
    n, sums = values[0], values[1:size + 1]
    matrix = np.zeros((size, size), object)
    matrix[upper] = values[size + 1:]
    matrix = n * (matrix + np.triu(matrix, 1).T) - np.outer(np.array(sums, object), np.array(sums, object))
    return n, sums, matrix.tolist()


def primes_above(product: int) -> list[int]:
    """The largest primes below 2^31, as many as it takes to exceed `product` when multiplied."""
    small = np.arange(3, 46_342, 2)
    small = small[[all(p % q for q in range(3, int(p ** 0.5) + 1, 2)) for p in small.tolist()]]
    found, number, reached = [], 2 ** 31 - 1, 1
    while reached <= product:
        if (number % small).all():
            found.append(number)
            reached *= number
        number -= 2
    return found


def polynomial_mod(matrix: list[list[int]], prime: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo a prime below 2^31, the constant one first."""
    h = np.array([[v % prime for v in row] for row in matrix], np.int64)
    size = len(h)
    for k in range(size - 2):
        rows = np.flatnonzero(h[k + 1:, k])
        if not len(rows):
            continue
        pivot = k + 1 + rows[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1] % prime) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % prime).sum(1)) % prime
    steps = np.zeros((size + 1, size + 1), np.int64)  # row k: the polynomial of the leading k x k part
    steps[0, 0] = 1
    for k in range(size):
        weights, below = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * below % prime
            below = below * int(h[i, i - 1]) % prime if i else 0
        steps[k + 1, 1:] = steps[k, :-1]
        steps[k + 1] = (steps[k + 1] - (weights[:, None] * steps[:k + 1] % prime).sum(0)) % prime
    return steps[size].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients of det(x - matrix) of a scatter matrix, the constant one first."""
    size = len(matrix)
    # No eigenvalue is negative, so no coefficient exceeds the product of (1 + eigenvalue).
    bound = (1 + sum(matrix[i][i] for i in range(size)) // size + 1) ** size
    primes = primes_above(2 * bound)

    def reduce(batches):
        for batch in batches:
            numbers = batch.column("prime").to_pylist()
            yield pa.record_batch({"prime": numbers, "terms": [polynomial_mod(matrix, p) for p in numbers]})

    table = spark.createDataFrame([(p,) for p in primes], "prime long")
    terms, modulus = [0] * (size + 1), 1
    for row in table.repartition(min(len(primes), 64)).mapInArrow(reduce, "prime long, terms array<long>").collect():
        inverse = pow(modulus, -1, row["prime"])
        terms = [a + modulus * ((b - a) * inverse % row["prime"]) for a, b in zip(terms, row["terms"])]
        modulus *= row["prime"]
    return [t - modulus if 2 * t > modulus else t for t in terms]


def roots_above(terms: list[int], bound: int) -> int:
    """How many roots of a polynomial with real roots only are larger than `bound`."""
    shifted = terms.copy()
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += bound * shifted[j + 1]
    signs = [t > 0 for t in shifted if t]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(terms: list[int], wanted: int) -> list[tuple[int, int]]:
    """The largest positive roots, times 2^BITS and rounded up, with how often each occurs."""
    size = len(terms) - 1
    terms = [t << BITS * (size - i) for i, t in enumerate(terms)]

    def sign(x: int) -> int:
        value = 0
        for t in reversed(terms):
            value = value * x + t
        return (value > 0) - (value < 0)

    top = -terms[-2] + 1  # the sum of all roots
    parts, found = [(0, top, roots_above(terms, 0), 0)], []
    while parts and sum(times for _, times in found) < wanted:
        low, high, above_low, above_high = parts.pop()  # the highest part that is left
        if above_low - above_high == 1:
            side = 1 if above_high % 2 == 0 else -1  # the sign just above the root
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (low, middle) if sign(middle) in (side, 0) else (middle, high)
        if above_low > above_high:
            if high - low == 1:
                found.append((high, above_low - above_high))
            else:
                middle = (low + high) // 2
                above = roots_above(terms, middle)
                parts += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def directions(matrix: list[list[int]], root: int, times: int) -> np.ndarray:
    """As many unit vectors, at right angles to each other, as the eigenvalue root / 2^BITS has."""
    size, found = len(matrix), []
    with localcontext() as context:
        context.prec = DIGITS
        shifted = np.array([[Decimal(v) for v in row] for row in matrix], object)
        shifted[np.diag_indices(size)] -= Decimal(root) / Decimal(2 ** BITS)
        smallest = max(np.abs(shifted).ravel()).scaleb(8 - DIGITS) or Decimal(1)
        order = np.arange(size)
        for k in range(size):
            pivot = k + int(np.argmax(np.abs(shifted[k:, k])))
            shifted[[k, pivot]], order[[k, pivot]] = shifted[[pivot, k]], order[[pivot, k]]
            if abs(shifted[k, k]) < smallest:
                shifted[k, k] = smallest
            shifted[k + 1:, k] /= shifted[k, k]
            shifted[k + 1:, k + 1:] -= np.outer(shifted[k + 1:, k], shifted[k, k + 1:])
        for start in range(times):
            vector = np.array([Decimal(1 + (i * (2 * start + 3) + start) % 7) for i in range(size)], object)
            for _ in range(3):
                vector = vector[order]
                for k in range(1, size):
                    vector[k] -= shifted[k, :k] @ vector[:k]
                for k in range(size - 1, -1, -1):
                    if k + 1 < size:
                        vector[k] -= shifted[k, k + 1:] @ vector[k + 1:]
                    vector[k] /= shifted[k, k]
                for _ in range(2):  # twice: the first may leave a rest of what it removes
                    for other in found:
                        vector = vector - other * (other @ vector)
                    vector = vector / (vector @ vector).sqrt()
            found.append(vector)
    return np.array(found).astype(np.float64)


def principal_directions(spark: SparkSession, matrix: list[list[int]], roots: list[tuple[int, int]]) -> np.ndarray:
    """One row for each root, repeated ones included, in the given order."""
    def solve(batches):
        for batch in batches:
            rows = batch.to_pylist()
            yield pa.record_batch({"place": [row["place"] for row in rows],
                                   "vectors": [directions(matrix, int(row["root"]), row["times"]).tolist() for row in rows]},
                                  pa.schema([("place", pa.int64()), ("vectors", pa.list_(pa.list_(pa.float64())))]))

    table = spark.createDataFrame([(i, str(root), times) for i, (root, times) in enumerate(roots)],
                                  "place long, root string, times int")
    solved = table.repartition(len(roots)).mapInArrow(solve, "place long, vectors array<array<double>>").collect()
    return np.concatenate([row["vectors"] for row in sorted(solved, key=lambda row: row["place"])])


def whiten(vectors: DataFrame, components: int = 32, scale: int = 64) -> DataFrame:
    """Project every vector on its table's largest principal components, each scaled to variance 1.

    Takes vec_id and embedding; other columns are ignored.  Each component x counts as
    floor(scale * x).  Vectors that are null, hold null or non-finite components, or differ in size
    from most, take no part.  Directions without any variance are left out, so equal vectors
    alone, or an empty table, give no rows.  Returns vec_id, component (from 1, by falling
    variance), n, deviation (squared distance to the mean, times n * n; must fit into 64 bits),
    whitened, explained (the component's share of all variance) and identity_error (how far the
    results' covariance is from the identity matrix, at most).
    """
    spark = vectors.sparkSession
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    vectors = whole_vectors(vectors, scale)
    size = common_size(vectors)
    vectors = vectors.where(F.size("whole") == size)
    n, sums, matrix = scatter(vectors, size) if size else (0, [], [])
    trace = sum(matrix[i][i] for i in range(size))
    if not trace:
        return spark.createDataFrame([], schema)
    roots = largest_roots(characteristic_polynomial(spark, matrix), components)
    axes = principal_directions(spark, matrix, roots)[:components]
    values = np.array([root / 2 ** BITS for root, times in roots for _ in range(times)])[:components]
    weights = axes / np.sqrt(values)[:, None]
    error = float(np.abs(weights @ np.array(matrix, np.float64) @ weights.T - np.eye(len(values))).max())
    shares = values / float(trace)
    total = np.array(sums, np.int64)

    def project(batches):
        for batch in batches:
            centred = n * rows_of(batch.column("whole"), size) - total
            count = len(centred)
            yield pa.record_batch({
                "vec_id": np.repeat(batch.column("vec_id").to_numpy(), len(values)),
                "component": np.tile(np.arange(1, len(values) + 1, dtype=np.int32), count),
                "n": np.full(count * len(values), n), "deviation": np.repeat((centred ** 2).sum(1), len(values)),
                "whitened": (centred.astype(np.float64) @ weights.T).ravel(), "explained": np.tile(shares, count),
                "identity_error": np.full(count * len(values), error)})

    return vectors.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 largest whitened components of every embedding."""
    return whiten(read_table(spark, data_dir, "embeddings"))
