"""Whiten embeddings by exact principal components.

Entries are rounded down to 64ths, so the scatter matrix holds whole numbers. Its characteristic
polynomial is computed modulo many primes, by Hessenberg reduction in parallel tasks, and put
together by Chinese remainders. All roots of a scatter matrix are real, so the sign changes of
the shifted polynomial tell exactly how many lie above a point; halving intervals pins them down.
Inverse iteration then finds the null space at each root, with residuals in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, count, islice
from math import isqrt, log2, prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.storage import schema_with

GRID = 64
LARGEST = 2.0 ** 50     # entries of this size or more cannot be whitened
LIMB = 21               # bits of an entry that are multiplied at a time
ROWS = 1 << 13          # rows whose products of such parts add up exactly in doubles
WORD = 40               # bits by which sums of products are split for their way through Spark
PRIMES_TOGETHER = 16
DIGITS = 64             # binary digits to which roots are known


class Whitener(NamedTuple):
    """What :func:`fit_whitener` learned. ``components`` are unit rows, by falling variance."""

    n: int
    sums: list[int]             # of each dimension, in 64ths
    components: np.ndarray
    variances: list[float]      # along the components, in squared 64ths
    explained: list[float]      # share of the whole variance


def usable(vector: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers below 2**50."""
    inside = F.forall(vector, lambda v: F.coalesce(F.abs(v.cast("double")) < LARGEST, F.lit(False)))
    return F.coalesce(inside, F.lit(False)) & (F.size(vector) > 0)


def common_length(vectors: DataFrame, vector: str = "embedding") -> int:
    """The length that most usable vectors have (the greatest of several), 0 if there are none."""
    sizes = vectors.where(usable(vector)).groupBy(F.size(vector).alias("dims")).agg(F.count(F.lit(1)).alias("n"))
    most = sizes.agg(F.max(F.struct("n", "dims"))).first()[0]
    return most["dims"] if most else 0


def _on_grid(column: pa.Array, dims: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(values.reshape(-1, dims) * GRID).astype(np.int64)


def exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` for whole numbers of any size and up to ``ROWS`` rows, as Python numbers."""
    limbs, half = [], 1 << (LIMB - 1)
    while x.any():
        low = ((x + half) & (2 * half - 1)) - half
        limbs.append(low.astype(float))
        x = (x - low) >> LIMB
    total = np.zeros((x.shape[1], x.shape[1]), object)
    for i, a in enumerate(limbs):
        for j, b in enumerate(limbs):
            total += (a.T @ b).astype(np.int64).astype(object) * (1 << LIMB * (i + j))
    return total


def product_sums(vectors: DataFrame, vector: str, dims: int) -> np.ndarray:
    """Sums of products of all pairs of dimensions, exactly; dimension 0 is 1 for every vector."""
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims + 1, dims + 1), object)
        for b in batches:
            x = _on_grid(b.column(0), dims)
            x = np.hstack([np.ones((len(x), 1), np.int64), x])
            for at in range(0, len(x), ROWS):
                total += exact_products(x[at:at + ROWS])
        i, j = np.triu_indices(dims + 1)
        values, low = total[i, j], (1 << WORD) - 1
        words = [values & low, (values >> WORD) & low, values >> 2 * WORD]
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                                          *[pa.array(w.tolist(), pa.int64()) for w in words]], ["i", "j", "a", "b", "c"])

    parts = vectors.select(vector).mapInArrow(part, "i int, j int, a long, b long, c long")
    sums = parts.groupBy("i", "j").agg(*[F.sum(F.col(w).cast("decimal(38,0)")).alias(w) for w in "abc"])
    total = np.zeros((dims + 1, dims + 1), object)
    for i, j, *words in sums.collect():
        total[i, j] = total[j, i] = sum(int(w) << WORD * k for k, w in enumerate(words))
    return total


def primes_below(top: int) -> Iterator[int]:
    """Primes under ``top``, the largest first."""
    sieve = np.ones(isqrt(top) + 1, bool)
    for p in range(2, isqrt(len(sieve)) + 1):
        sieve[p * p::p] = False
    small = np.flatnonzero(sieve)[2:]
    return (n for n in count(top - 1, -1) if (n % small).all())


def polynomial_residues(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """The characteristic polynomial modulo each prime below 2**31, highest power first.

    All primes are worked on at once. Similarity transforms bring the matrix into Hessenberg form;
    the polynomials of its leading blocks then follow from each other.
    """
    d, p = len(matrix), np.array(primes)
    h = np.stack([(matrix % q).astype(np.int64) for q in primes])
    every, p1, p2 = np.arange(len(p)), p[:, None], p[:, None, None]
    for c in range(d - 2):
        r = c + 1
        pivot = r + (h[:, r:, c] != 0).argmax(axis=1)
        h[every, r], h[every, pivot] = h[every, pivot], h[every, r]
        h[every, :, r], h[every, :, pivot] = h[every, :, pivot], h[every, :, r]
        inverse = np.array([pow(int(v), -1, q) if v else 0 for v, q in zip(h[:, r, c], primes)])
        times = h[:, r + 1:, c] * inverse[:, None] % p1
        h[:, r + 1:] = (h[:, r + 1:] - times[:, :, None] * h[:, r, None]) % p2
        h[:, :, r] = (h[:, :, r] + (h[:, :, r + 1:] * times[:, None] % p2).sum(axis=2)) % p1
    blocks = np.zeros((len(p), d + 1, d + 1), np.int64)     # lowest power first
    blocks[:, 0, 0] = 1
    below = np.zeros((len(p), 0), np.int64)     # products of the entries under the diagonal
    for k in range(d):
        if k:
            below = np.hstack([below, np.ones_like(p1)]) * h[:, k, k - 1, None] % p1
        earlier = (blocks[:, :k] * (h[:, :k, k] * below % p1)[:, :, None] % p2).sum(axis=1)
        blocks[:, k + 1, 1:] = blocks[:, k, :-1]
        blocks[:, k + 1] = (blocks[:, k + 1] - blocks[:, k] * h[:, k, k, None] % p1 - earlier) % p1
    return blocks[:, d, ::-1]


def characteristic_polynomial(spark, matrix: np.ndarray) -> list[int]:
    """The exact polynomial of a symmetric matrix of whole numbers without negative roots, highest power first.

    No coefficient is above (1 + trace / d) ** d, which tells how many primes are needed.
    """
    d = len(matrix)
    bits = d * (log2(d + int(matrix.trace())) - log2(d)) + 4
    primes = list(islice(primes_below(1 << 31), int(bits / 30.9) + 1))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in b.column(0).to_pylist():
                mine = primes[part * PRIMES_TOGETHER:(part + 1) * PRIMES_TOGETHER]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mine, pa.int64()), pa.array(polynomial_residues(matrix, mine).tolist(), pa.list_(pa.int64()))],
                    ["prime", "residues"])

    parts = -(-len(primes) // PRIMES_TOGETHER)
    found = spark.range(0, parts, 1, parts).mapInArrow(solve, "prime long, residues array<long>").collect()
    whole = prod(primes)
    unit = {q: whole // q * pow(whole // q, -1, q) for q in primes}
    sums = [sum(unit[r["prime"]] * r["residues"][k] for r in found) % whole for k in range(d + 1)]
    return [s - whole if 2 * s > whole else s for s in sums]


def largest_roots(polynomial: list[int], most: int) -> tuple[list[int], int]:
    """``(roots, shift)``: up to ``most`` positive roots, largest first, times 2**shift and rounded up.

    All roots must be real and none negative. By Descartes' rule the polynomial moved by ``a`` then
    has as many sign changes as there are roots above ``a``, repeated roots counted.
    """
    while polynomial and polynomial[-1] == 0:
        polynomial = polynomial[:-1]
    wanted, shift = min(most, len(polynomial) - 1), DIGITS
    while wanted > 0:
        scaled = [c << shift * k for k, c in enumerate(polynomial)]
        roots = _scaled_roots(scaled, wanted)
        if roots[-1] >> DIGITS - 4:
            return roots, shift
        shift *= 2
    return [], 0


def _scaled_roots(scaled: list[int], wanted: int) -> list[int]:
    def above(a: int) -> int:
        moved, signs = scaled, []
        while moved:
            *moved, coefficient = accumulate(moved, lambda s, c: s * a + c)
            if coefficient:
                signs.append(coefficient > 0)
        return sum(x != y for x, y in zip(signs, signs[1:]))

    roots, open_ = [], [(0, -scaled[1] + 1, len(scaled) - 1, 0)]
    while open_ and len(roots) < wanted:
        low, high, over_low, over_high = open_.pop()
        inside = over_low - over_high
        while inside == 1 and high - low > max(1, high >> DIGITS):
            middle = (low + high) // 2
            value = 0
            for c in scaled:
                value = value * middle + c
            # Left of a single root the polynomial has the sign that its roots above give it.
            if value and (value < 0) == over_low % 2:
                low = middle
            else:
                high = middle
        if high - low <= max(1, high >> DIGITS):
            roots += [high] * inside
        elif inside:
            middle = (low + high) // 2
            over = above(middle)
            open_ += [(low, middle, over_low, over), (middle, high, over, over_high)]
    return roots[:wanted]


def null_space(matrix: np.ndarray, root: int, shift: int, times: int) -> np.ndarray:
    """``times`` orthonormal vectors (columns) that the matrix multiplies by ``root / 2**shift``."""
    d = len(matrix)
    exact = matrix * (1 << shift) - np.diag([root] * d).astype(object)
    size = 1 << max(int(abs(v)).bit_length() for v in exact.flat)
    near = (exact / size).astype(float)
    x = np.random.default_rng(d).standard_normal((d, times))
    for _ in range(3):
        x = np.linalg.qr(np.linalg.solve(near + 2.0 ** -50 * np.eye(d), x))[0]
    for _ in range(3):
        whole = np.array([int(v * 2.0 ** 60) for v in x.flat], object).reshape(x.shape)
        rest = (exact @ whole / (size << 60)).astype(float)
        border = np.block([[near, x], [x.T, np.zeros((times, times))]])
        x = x - np.linalg.solve(border, np.vstack([rest, np.zeros((times, times))]))[:d]
        x = np.linalg.qr(x)[0]
    return x


def fit_whitener(vectors: DataFrame, most: int = 32, vector: str = "embedding") -> Whitener | None:
    """Learn up to ``most`` components from all usable vectors of the most common length.

    Fewer come back if the vectors vary in fewer directions, and None if there is no vector. The
    driver holds one matrix with a row for each dimension; its polynomial suits up to a few hundred.
    """
    dims = common_length(vectors, vector)
    if not dims:
        return None
    total = product_sums(vectors.where(usable(vector) & (F.size(vector) == dims)), vector, dims)
    n, sums = int(total[0, 0]), total[0, 1:]
    scatter = n * total[1:, 1:] - np.outer(sums, sums)
    trace = int(scatter.trace())
    roots, shift = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), most) if trace else ([], 0)
    found = [null_space(scatter, r, shift, roots.count(r)) for r in dict.fromkeys(roots)]
    return Whitener(n, [int(s) for s in sums], np.hstack(found).T if found else np.zeros((0, dims)),
                    [r / (n * n << shift) for r in roots], [r / (trace << shift) for r in roots])


def whiten(vectors: DataFrame, whitener: Whitener, vector: str = "embedding") -> DataFrame:
    """The vectors that fit the whitener, with ``deviation`` (long) and ``whitened`` (array of double).

    ``deviation`` is the squared distance from the mean, in 64ths and times n squared, null above
    the range of long. ``whitened`` has a value for each component. Both replace columns of equal
    names; other columns, repeated rows and null ids stay. Rows without a usable vector of the
    learned length go.
    """
    n, dims = whitener.n, len(whitener.sums)
    middle = np.array([s // n for s in whitener.sums])
    rest = np.array([s % n for s in whitener.sums])
    onto = (whitener.components / np.sqrt(np.array(whitener.variances))[:, None]).T
    rest_squared = sum(int(r) ** 2 for r in rest)
    kept = [c for c in vectors.columns if c.lower() not in ("deviation", "whitened")]
    schema = schema_with(vectors.select(*kept), "deviation long, whitened array<double>")

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = _on_grid(b.column(len(kept)), dims) - middle
            far = int(abs(x).max(initial=0)) + 1
            whole = x if dims * far * max(far, n) < 1 << 62 else x.astype(object)
            squares, cross = (whole * whole).sum(axis=1), whole @ rest
            deviation = [n * n * int(s) - 2 * n * int(c) + rest_squared for s, c in zip(squares, cross)]
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:len(kept)], pa.array([v if v < 1 << 63 else None for v in deviation], pa.int64()),
                 pa.array(list((x - rest / n) @ onto), pa.list_(pa.float64()))], schema.names)

    fitting = vectors.where(usable(vector) & (F.size(vector) == dims))
    return fitting.select(*kept, F.col(vector).alias("__vector")).mapInArrow(project, schema)


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """How far the covariance of whitened vectors is from the identity: its largest difference, 0 without vectors."""
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for b in batches:
            if b.num_rows:
                w = b.column(0).flatten().to_numpy().reshape(b.num_rows, -1)
                w = np.hstack([np.ones((len(w), 1)), w])
                total = total + w.T @ w
        if not np.isscalar(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])],
                                             ["i", "j", "total"])

    parts = whitened.select(column).mapInArrow(part, "i int, j int, total double")
    sums = {(r["i"], r["j"]): r["total"] for r in parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}
    if not sums:
        return 0.0
    n = sums[0, 0]
    return max((abs(v / n - sums[0, i] / n * sums[0, j] / n - (i == j)) for (i, j), v in sums.items() if i), default=0.0)
