"""Whitening of embeddings: projections on the leading principal components, scaled to unit variance.

The components are eigenvectors of the covariance, found by the Jacobi-Davidson
method. The covariance itself is never formed: Spark multiplies it with a few
vectors at a time, as a sum over blocks of centred embeddings. The driver holds
only vectors of one embedding's length. Each round solves the projected
correction equations of all unfinished components together by MINRES, adds the
solutions to the search space, and locks the components whose residuals have
reached double precision.

Embeddings that are null, or hold null, NaN or infinite entries or any of
2^20 or more, are left out, as are those of another length than most. Entries
are first rounded down to whole 1024ths, so that sums over them are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps per unit, and an offset that keeps usual entries positive.
SCALE, OFFSET = 1024, 100_000
LARGEST_ENTRY = 1 << 20
BLOCK_ROWS = 4096
#: Inner steps per correction, and basis vectors per wanted component before the search space is cut back.
CORRECTION_STEPS, BASIS_FACTOR = 4, 10
MOST_ROUNDS = 200

Product = Callable[[np.ndarray], np.ndarray]


def orthonormal(new: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the columns of ``new`` add to the bases."""
    kept = np.empty((len(new), 0))
    for column in new.T:
        size = np.linalg.norm(column)
        for _ in range(3):
            for basis in (*bases, kept):
                column = column - basis @ (basis.T @ column)
        left = np.linalg.norm(column)
        if size and left > 1e-10 * size:
            kept = np.column_stack([kept, column / left])
    return kept


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system per column, all advanced together."""
    beta = np.linalg.norm(right, axis=0)
    v_old, v = np.zeros_like(right), right / np.where(beta, beta, 1)
    w_old, w, x = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    rest, beta = beta, np.zeros_like(beta)
    c_old, c, s_old, s = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        p = product(v)
        alpha = np.sum(v * p, axis=0)
        p = p - alpha * v - beta * v_old
        following = np.linalg.norm(p, axis=0)
        turned = c * alpha - c_old * s * beta
        size = np.hypot(turned, following)
        size = np.where(size, size, 1)
        w_old, w = w, (v - s_old * beta * w_old - (s * alpha + c_old * c * beta) * w) / size
        c_old, c, s_old, s = c, turned / size, s, following / size
        x = x + c * rest * w
        rest = -s * rest
        v_old, v, beta = v, p / np.where(following, following, 1), following
    return x


def leading_eigenpairs(product: Product, dims: int, wanted: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric positive operator, falling, and their unit eigenvectors as columns."""
    wanted = min(wanted, dims)
    random = np.random.default_rng(seed)
    locked, values = np.empty((dims, 0)), np.empty(0)
    basis = orthonormal(random.standard_normal((dims, min(dims, 2 * wanted))))
    images = product(basis)
    confirmed = False
    for _ in range(MOST_ROUNDS):
        ritz, turn = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        if len(values) == wanted:
            # Fresh random directions would have shown a component that the search had missed.
            if confirmed or not len(ritz) or len(locked.T) + len(basis.T) == dims:
                if not len(ritz) or ritz[0] <= values[-1] * (1 + 1e-9):
                    return values, locked
            if len(ritz) and ritz[0] > values[-1]:
                last = locked[:, -1:]
                basis, images = np.column_stack([basis, last]), np.column_stack([images, product(last)])
                locked, values, confirmed = locked[:, :-1], values[:-1], False
                continue
            fresh = orthonormal(random.standard_normal((dims, wanted)), locked, basis)
            basis, images, confirmed = np.column_stack([basis, fresh]), np.column_stack([images, product(fresh)]), True
            continue
        scale = max([*values[:1], ritz[0]])
        missing = wanted - len(values)
        error = images - basis * ritz
        error = (error - locked @ (locked.T @ error))[:, :missing]
        complete = len(locked.T) + len(basis.T) == dims
        done = complete | (np.linalg.norm(error, axis=0) <= dims * np.finfo(float).eps * scale)
        n = missing if done.all() else int(np.argmin(done))
        locked, values = np.column_stack([locked, basis[:, :n]]), np.append(values, ritz[:n])
        if n == missing:
            basis, images = basis[:, n:], images[:, n:]
            continue
        near, shift = basis[:, n:missing], ritz[n:missing]
        fixed = np.column_stack([locked, near])

        def project(x: np.ndarray) -> np.ndarray:
            return x - fixed @ (fixed.T @ x)

        def corrected(x: np.ndarray) -> np.ndarray:
            x = project(x)
            return project(product(x) - x * shift)

        new = minres(corrected, -project(error[:, n:]), CORRECTION_STEPS)
        size = slice(n, n + BASIS_FACTOR * wanted)
        basis, images = basis[:, size], images[:, size]
        new = orthonormal(new, locked, basis)
        if not len(new.T):
            new = orthonormal(random.standard_normal((dims, missing)), locked, basis)
        basis, images = np.column_stack([basis, new]), np.column_stack([images, product(new)])
    raise ArithmeticError(f"the components did not settle in {MOST_ROUNDS} rounds")


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Entries of vectors of one length, as whole steps."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * flat).astype(np.int64).reshape(len(vectors), -1) + OFFSET


def _total(blocks: RDD, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of a small array over all blocks, added up on the executors first."""
    return blocks.map(of).treeReduce(add)


@dataclass(frozen=True)
class Whitening:
    """Leading components of a set of embeddings; ``variances`` and ``total_variance`` are in squared steps."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float | None

    def transform(self, df: DataFrame, column: str, into: str) -> DataFrame:
        """Add ``into``: ``whitened`` (a value per component) and ``deviation``, the exact squared distance
        from the mean in steps, times the squared number of fitted rows. Rows that ``fit`` leaves out go."""
        n, sums = self.rows, self.sums
        scaled = self.components / np.sqrt(self.variances)

        @F.arrow_udf("struct<whitened: array<double>, deviation: decimal(38,0)>")
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                away = n * _matrix(vectors) - sums if len(vectors) else np.empty((0, len(sums)), np.int64)
                whitened = (away / n) @ scaled
                most = int(np.abs(away).max(initial=0))
                exact = away if most * most * max(1, len(sums)) < 1 << 63 else away.astype(object)
                ends = np.arange(len(away) + 1, dtype=np.int32) * scaled.shape[1]
                yield pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel())),
                     pa.array([Decimal(int(x)) for x in (exact * exact).sum(axis=1)], pa.decimal128(38, 0))],
                    ["whitened", "deviation"])

        return usable(df, column, len(sums)).withColumn(into, run(F.col(column).cast("array<double>")))


def usable(df: DataFrame, column: str, dims: int | None = None) -> DataFrame:
    """Rows whose embedding has only finite entries of a usual size and, if given, ``dims`` of them."""
    fine = F.forall(column, lambda x: F.coalesce(F.abs(x) < LARGEST_ENTRY, F.lit(False)))
    fits = F.size(column) > 0 if dims is None else F.size(column) == dims
    return df.where(F.coalesce(F.col(column).isNotNull() & fits & fine, F.lit(False)))


def fit(df: DataFrame, column: str, wanted: int = 8) -> Whitening | None:
    """The ``wanted`` leading components, or as many as have a variance; None without a usable embedding."""
    vectors = usable(df.select(column), column)
    lengths = vectors.groupBy(F.size(column).alias("dims")).agg(F.count("*").alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("dims")).first()
    if common is None:
        return None
    n, dims = common["n"], common["dims"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = _matrix(batch.column(0).slice(start, BLOCK_ROWS)).tobytes()
                yield pa.record_batch([pa.array([block], pa.binary())], ["block"])

    packed = usable(vectors, column, dims).select(F.col(column).cast("array<double>")).mapInArrow(pack, "block binary")
    blocks = packed.rdd.map(lambda row: np.frombuffer(row[0], np.int64).reshape(-1, dims)).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        sums = _total(blocks, lambda x: x.sum(axis=0))

        def centred(x: np.ndarray) -> np.ndarray:
            return (n * x - sums) / n

        def covariance_times(p: np.ndarray) -> np.ndarray:
            return _total(blocks, lambda x: centred(x).T @ (centred(x) @ p)) / n

        total = float(_total(blocks, lambda x: np.square(centred(x)).sum())) / n
        if not total:
            return Whitening(n, sums, np.empty((dims, 0)), np.empty(0), 0.0, None)
        values, components = leading_eigenpairs(covariance_times, dims, wanted)
        some = values > dims * np.finfo(float).eps * total
        values, components = values[some], components[:, some]
        scaled = components / np.sqrt(values)

        def moments(x: np.ndarray) -> np.ndarray:
            z = centred(x) @ scaled
            return np.vstack([z.T @ z, z.sum(axis=0)])

        *products, mean = _total(blocks, moments) / n
        error = np.abs(np.array(products) - np.outer(mean, mean) - np.eye(len(values))).max()
        return Whitening(n, sums, components, values, total, float(error))
    finally:
        blocks.unpersist()
