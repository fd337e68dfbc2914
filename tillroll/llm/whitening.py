"""Whitening embeddings on their principal components.

The components are eigenvectors of the covariance of all distinct vectors. The covariance matrix is never
built: the vectors stay distributed, and each step asks Spark for the product of the covariance with a few
directions, a sum over rows of centred vectors times their projections. What passes through the driver is
as large as a few vectors, however many rows there are.

The eigenvectors come from the Jacobi-Davidson method. The covariance is projected on a growing subspace,
whose best directions (Ritz vectors) approach the eigenvectors from the largest eigenvalue down. Each
direction that has not converged adds the solution of its correction equation to the subspace, found by a
few steps of MINRES. All corrections share one pass over the data per step. Converged eigenvectors are
locked: they stay in every projection. The method ends when all residuals are at the rounding error of doubles.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import settled

INNER_STEPS = 6         # MINRES steps per correction
SUBSPACE = 6            # largest subspace, as a multiple of the components wanted
TOLERANCE = 256 * np.finfo(float).eps  # residual norm over the largest eigenvalue
ROUNDS = 500
BLOCK_ROWS = 4096


def _blocks(batches):
    """Vectors packed as blocks of little-endian 64-bit integers, read faster than arrays."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            values = batch.column("x").slice(start, BLOCK_ROWS).flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pydict({"block": pa.array([values.astype("<i8").tobytes()], pa.binary())})


def _products(batches, directions: np.ndarray, mean: np.ndarray):
    """This task's part of the sum of centred vectors times their projections on the directions."""
    total = np.zeros_like(directions)
    for batch in batches:
        for block in batch.column("block").to_pylist():
            centred = np.frombuffer(block, "<i8").reshape(-1, len(mean)) - mean
            total += centred.T @ (centred @ directions)
    yield pa.RecordBatch.from_pydict({"entry": np.arange(total.size, dtype=np.int32), "value": total.ravel()})


def _spread(batches, mean: np.ndarray):
    """This task's part of the sum of squared distances from the mean."""
    total = 0.0
    for batch in batches:
        for block in batch.column("block").to_pylist():
            total += float(((np.frombuffer(block, "<i8").reshape(-1, len(mean)) - mean) ** 2).sum())
    yield pa.RecordBatch.from_pydict({"value": [total]})


class Covariance:
    """The covariance of a table of distinct vectors, known by its products with directions."""

    def __init__(self, blocks: DataFrame, count: int, sums: list[int]):
        self.blocks, self.count = blocks, count
        self.mean = np.array([s / count for s in sums])

    def trace(self) -> float:
        """The total variance."""
        parts = self.blocks.mapInArrow(partial(_spread, mean=self.mean), "value double")
        return (parts.agg(F.sum("value")).first()[0] or 0.0) / self.count

    def __matmul__(self, directions: np.ndarray) -> np.ndarray:
        parts = self.blocks.mapInArrow(partial(_products, directions=directions, mean=self.mean), "entry int, value double")
        entries = parts.groupBy("entry").agg(F.sum("value").alias("value")).collect()  # one per number in ``directions``
        out = np.zeros(directions.size)
        for entry, value in entries:
            out[entry] = value
        return out.reshape(directions.shape) / self.count


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Directions that span ``new`` but for what ``basis`` spans already."""
    for _ in range(2):  # the second pass removes the rounding errors of the first
        new = new - basis @ (basis.T @ new)
        new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    left, sizes, _ = np.linalg.svd(new, full_matrices=False)
    left = left[:, sizes > 1e-8]
    left = left - basis @ (basis.T @ left)
    return np.linalg.qr(left)[0] if left.shape[1] else left


def _corrections(matrix, values: np.ndarray, ritz: np.ndarray, locked: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Approximate solutions t of (I - QQ')(A - value)(I - QQ') t = -residual, one column each, where Q holds
    the locked eigenvectors and the column's own Ritz vector. MINRES runs on all columns side by side."""

    def projected(x: np.ndarray) -> np.ndarray:
        x = x - locked @ (locked.T @ x)
        return x - ritz * (ritz * x).sum(axis=0)

    right = projected(-residuals)
    norm = np.linalg.norm(right, axis=0)
    safe = lambda x: np.where(np.abs(x) < 1e-300, 1e-300, x)
    previous, current = np.zeros_like(right), right / safe(norm)
    beta, left_over, solution = np.zeros_like(norm), norm.copy(), np.zeros_like(right)
    older, old = np.zeros_like(right), np.zeros_like(right)
    c_older, s_older, c_old, s_old = np.ones_like(norm), np.zeros_like(norm), np.ones_like(norm), np.zeros_like(norm)
    for _ in range(INNER_STEPS):
        product = projected(matrix @ current - current * values) - beta * previous
        alpha = (current * product).sum(axis=0)
        product = product - alpha * current
        following = np.linalg.norm(product, axis=0)
        # Two earlier rotations, then a new one that clears the entry below the diagonal.
        far, near = s_older * beta, c_older * beta
        above, diagonal = c_old * near + s_old * alpha, c_old * alpha - s_old * near
        size = safe(np.hypot(diagonal, following))
        c_new, s_new = diagonal / size, following / size
        step = (current - above * old - far * older) / size
        solution = solution + c_new * left_over * step
        left_over = -s_new * left_over
        older, old = old, step
        c_older, s_older, c_old, s_old = c_old, s_old, c_new, s_new
        previous, current, beta = current, product / safe(following), following
    return projected(solution)


def largest_eigenpairs(matrix, dimensions: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns, to double precision.

    ``matrix`` is symmetric and needs no more than ``matrix @ directions``.
    """
    wanted = min(wanted, dimensions)
    empty = np.zeros((dimensions, 0))
    basis = _orthonormal(np.random.default_rng(1).standard_normal((dimensions, min(2 * wanted, dimensions))), empty)
    image = matrix @ basis
    locked = 0
    for _ in range(ROUNDS):
        values, mix = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        values, mix = values[::-1], mix[:, ::-1]
        ritz, ritz_image = basis @ mix, image @ mix
        residuals = ritz_image[:, :wanted] - ritz[:, :wanted] * values[:wanted]
        open_ = np.linalg.norm(residuals, axis=0) > TOLERANCE * max(abs(values[0]), np.finfo(float).tiny)
        locked = int(open_.argmax()) if open_.any() else wanted
        if locked == wanted or basis.shape[1] == dimensions:
            return values[:wanted], ritz[:, :wanted]
        if basis.shape[1] + wanted > max(SUBSPACE * wanted, 2 * wanted + 1) and basis.shape[1] < dimensions - wanted:
            basis, image = ritz[:, : 2 * wanted], ritz_image[:, : 2 * wanted]  # keep the best directions only
        columns = np.flatnonzero(open_)
        new = _corrections(matrix, values[columns], ritz[:, columns], ritz[:, :locked], residuals[:, columns])
        new = _orthonormal(new, basis)
        if not new.shape[1]:
            return values[:wanted], ritz[:, :wanted]
        basis, image = np.hstack([basis, new]), np.hstack([image, matrix @ new])
    raise ArithmeticError(f"{wanted - locked} eigenvectors did not converge")


def quantised(embedding, scale: int = 64, offset: int = 0):
    """An array of numbers as whole numbers, ``floor(scale * value) + offset``; null where it is null or
    holds a null, infinite or undefined entry."""
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    entries = F.transform(embedding, lambda v: F.floor(v.cast("double") * scale) + offset)
    return F.when(F.forall(embedding, lambda v: F.coalesce(finite(v), F.lit(False))), entries)


def _sums(batches):
    """This task's number of vectors (entry -1) and their sum in each dimension."""
    for batch in batches:
        x = np.stack(batch.column("x").to_numpy(zero_copy_only=False)) if batch.num_rows else np.zeros((0, 0), np.int64)
        entries = np.arange(-1, x.shape[1], dtype=np.int32)
        yield pa.RecordBatch.from_pydict({"entry": entries, "value": np.concatenate([[len(x)], x.sum(axis=0)]).astype(np.int64)})


def _deviations(x: np.ndarray, count: int, sums: np.ndarray) -> list[int]:
    """Sum over dimensions of (count * x - sum) squared, exact for every row."""
    apart = x * count - sums
    if len(apart) and float(np.abs(apart).max()) ** 2 * apart.shape[1] >= 2.0**62:
        apart = apart.astype(object)
    return [int(v) for v in (apart * apart).sum(axis=1)]


def _whitened(batches, count: int, sums: list[int], directions: np.ndarray, shares: np.ndarray, error: float):
    """One row per vector and component: the centred vector projected on the component, over its deviation."""
    components, exact = directions.shape[1], np.array(sums, np.int64)
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            x = part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, len(sums))
            values = (x - exact / count) @ directions
            repeated = np.repeat(np.arange(len(x)), components)
            yield pa.RecordBatch.from_arrays([
                part.column("vec_id").take(pa.array(repeated)), pa.array(np.tile(np.arange(1, components + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(repeated), count)),
                pa.array(_deviations(x, count, exact), pa.decimal128(38, 0)).take(pa.array(repeated)),
                pa.array(values.ravel()), pa.array(np.tile(shares, len(x))), pa.array(np.full(len(repeated), error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])


def whiten(vectors: DataFrame, components: int = 16, ident: str = "vec_id", vector: str = "x") -> DataFrame:
    """Every vector on the largest principal components, each scaled to unit variance.

    ``vector`` is an array of whole numbers, see ``quantised``. Mean and covariance are those of the distinct
    vectors, so copies do not pull the components towards them. Returns per row and component (numbered from
    1 by falling eigenvalue): ``vec_id``, ``component``, ``n`` (distinct vectors), ``deviation`` (sum over
    dimensions of (n * x - sum) squared, exact), ``whitened``, ``explained`` (the component's share of the
    total variance) and ``identity_error`` (how far the covariance of all whitened values is from the identity).

    Null vectors, those that hold a null, and those of another length than most have no rows. Components
    without variance are left out, so vectors that are all equal, and empty tables, give no rows.
    """
    rows = vectors.select(F.col(ident).cast("long").alias("vec_id"), F.col(vector).cast("array<long>").alias("x")).where(
        F.col("x").isNotNull() & ~F.exists("x", lambda v: v.isNull()) & (F.size("x") > 0)
    )
    result = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    common = rows.groupBy(F.size("x").alias("dimensions")).count().orderBy(F.desc("count"), F.desc("dimensions")).first()
    nothing = rows.sparkSession.createDataFrame([], result)
    if common is None:
        return nothing
    rows = rows.where(F.size("x") == common.dimensions)
    distinct = settled(rows.select("x").distinct(), "distinct-vectors")
    totals = dict(distinct.mapInArrow(_sums, "entry int, value long").groupBy("entry").agg(F.sum("value")).collect())
    count, sums = totals.pop(-1), [total for _, total in sorted(totals.items())]
    blocks = settled(distinct.mapInArrow(_blocks, "block binary"), "vector-blocks")
    covariance = Covariance(blocks, count, sums)
    variance = covariance.trace()
    if variance <= 0:
        return nothing
    values, directions = largest_eigenpairs(covariance, common.dimensions, components)
    present = values > variance * 1e-12
    values, directions = values[present], directions[:, present] / np.sqrt(values[present])
    error = float(np.abs(directions.T @ (covariance @ directions) - np.eye(len(values))).max())
    scaled = partial(_whitened, count=count, sums=sums, directions=directions, shares=values / variance, error=error)
    return rows.mapInArrow(scaled, result)
