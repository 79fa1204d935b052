"""Whitened embeddings: centred, turned to their principal axes and scaled to unit variance.

Vectors are put on a grid first, so that counts, sums and distances from the mean are whole
numbers. Spark finds the distinct grid vectors and adds up their centred scatter. The scatter is a
matrix of dimensions, not of rows, so it is factored on Spark's driver: a pivoted Cholesky factor,
whose columns one-sided Jacobi rotations turn until they are orthogonal. Their squared norms are
then the variances, and their directions the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekit.llm.tables import materialize

#: Grid steps per unit.
GRID = 256
#: Directions with less than this share of the largest variance are rounding errors.
NOISE = 1e-12
#: Numbers that a task holds as one matrix.
BLOCK_NUMBERS = 1 << 20


class Whitening(NamedTuple):
    """What ``fit`` learns from the distinct grid vectors."""

    count: int  # distinct vectors
    sums: tuple[int, ...]  # their sum in each dimension
    components: np.ndarray  # a unit vector in each row, by falling variance
    variances: np.ndarray
    explained: np.ndarray  # each component's share of the whole variance
    identity_error: float  # how far the whitened vectors' covariance is from the identity


def takes_part(vector: Column) -> Column:
    """Whether a vector is present and holds finite numbers only."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def on_grid(vector: Column, steps: int = GRID) -> Column:
    """Every entry as the number of the grid step it lies in."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(float(steps))))


def matrices(points: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Lists of whole numbers as matrices of bounded size; short lists end in zeros."""
    rows = max(1, BLOCK_NUMBERS // max(width, 1))
    for start in range(0, len(points), rows):
        part = points.slice(start, rows)
        lengths = np.diff(np.asarray(part.offsets, dtype=np.int64))
        matrix = np.zeros((len(part), width), dtype=np.int64)
        matrix[np.arange(width) < lengths[:, None]] = part.flatten().to_numpy(zero_copy_only=False)
        yield matrix


def _scatter(points: DataFrame, centre: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The sum of y'y over all vectors y, centred first and then projected on ``axes``."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((axes.shape[1], axes.shape[1]))
        for batch in batches:
            for matrix in matrices(batch.column(0), len(centre)):
                centred = (matrix - centre) @ axes
                total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int32()), "row": total.tolist()})

    tasks = points.mapInArrow(add_up, "i int, row array<double>")
    cells = tasks.select("i", F.posexplode("row").alias("j", "part")).groupBy("i", "j").agg(F.sum("part").alias("total"))
    scatter = np.zeros((axes.shape[1], axes.shape[1]))
    for i, j, total in cells.collect():
        scatter[i, j] = total
    return scatter


def cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor L with L L' = scatter, taking the largest remaining diagonal entry first."""
    left = np.diag(scatter).astype(np.float64)
    factor = np.zeros_like(scatter)
    least = NOISE * 1e-3 * left.max(initial=0)
    for k in range(len(scatter)):
        pivot = int(np.argmax(left))
        if left[pivot] <= least:
            return factor[:, :k]
        factor[:, k] = (scatter[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        left -= factor[:, k] ** 2
        left[pivot] = -np.inf
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; the rows returned are these columns.

    Every step of a sweep rotates disjoint pairs at once, and a sweep meets every pair.
    """
    columns = np.zeros((factor.shape[1] + factor.shape[1] % 2, factor.shape[0]))
    columns[: factor.shape[1]] = factor.T
    order = np.arange(len(columns))
    turned = len(columns) > 0
    while turned:
        turned = False
        for _ in range(len(columns) - 1):
            a, b = order[: len(order) // 2], order[: len(order) // 2 - 1 : -1]
            p, q = columns[a], columns[b]
            pp, qq, pq = (p * p).sum(axis=1), (q * q).sum(axis=1), (p * q).sum(axis=1)
            skew = np.abs(pq) > 1e-15 * len(factor) * np.sqrt(pp * qq)
            if skew.any():
                turned = True
                half = (qq - pp)[skew] / (2 * pq[skew])
                tangent = np.where(half < 0, -1, 1) / (np.abs(half) + np.hypot(1, half))
                cosine = (1 / np.hypot(1, tangent))[:, None]
                sine = cosine * tangent[:, None]
                p, q = p[skew], q[skew]
                columns[a[skew]], columns[b[skew]] = cosine * p - sine * q, sine * p + cosine * q
            order = np.r_[order[0], order[-1], order[1:-1]]
    return columns[: factor.shape[1]]


def fit(vectors: DataFrame, column: str, components: int = 4) -> Whitening:
    """Learn the ``components`` strongest principal axes of the distinct grid vectors.

    Vectors that ``takes_part`` rejects are left out. Shorter ones count as ending in zeros. Fewer
    components are learned where fewer directions vary; a table without vectors, or with a single
    distinct one, has none.
    """
    usable = vectors.where(takes_part(F.col(column))).select(on_grid(F.col(column)).alias("point"))
    points = materialize(usable.distinct(), "grid-vectors")
    entries = points.select(F.posexplode("point").alias("i", "value")).groupBy("i")
    sums = {i: int(total) for i, total in entries.agg(F.sum(F.col("value").cast("decimal(38,0)"))).collect()}
    count, width = points.count(), len(sums)
    centre = np.array([sums[i] / count for i in range(width)])
    scatter = _scatter(points, centre, np.eye(width))
    columns = orthogonal_columns(cholesky(scatter))
    spread = (columns * columns).sum(axis=1)
    strongest = np.argsort(-spread, kind="stable")[:components]
    strongest = strongest[spread[strongest] > NOISE * spread.max(initial=0)]
    axes = columns[strongest] / np.sqrt(spread[strongest])[:, None]
    variances = spread[strongest] / max(count, 1)
    error = 0.0
    if len(axes):
        covariance = _scatter(points, centre, axes.T / np.sqrt(variances)) / count
        error = float(np.abs(covariance - np.eye(len(axes))).max())
    explained = spread[strongest] / np.trace(scatter) if len(axes) else variances
    return Whitening(count, tuple(sums[i] for i in range(width)), axes, variances, explained, error)


def whiten(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """Add ``white``, a struct, to every row whose vector takes part; other rows are left out.

    ``white.position`` holds the vector's whitened coordinates, one per component, and
    ``white.deviation`` the sum over dimensions of (count * entry - sum)^2, exact, or null beyond 64
    bits. A column named ``white`` is replaced. Vectors longer than the fitted ones are an error.
    """
    width = len(model.sums)
    centre = np.array([total / model.count for total in model.sums])
    scaled = model.components.T / np.sqrt(model.variances)
    # Whole numbers wrap at 64 bits, which leaves results that fit exact.
    wrapped = np.array([total % (1 << 64) for total in model.sums], dtype=np.uint64).view(np.int64)

    @F.arrow_udf("position array<double>, deviation bigint")
    def place(points: pa.Array) -> pa.Array:
        positions, deviations = [], []
        for matrix in matrices(points, width):
            centred = matrix - centre
            positions += (centred @ scaled).tolist()
            exact = ((matrix * model.count - wrapped) ** 2).sum(axis=1)
            fits = (centred * centred).sum(axis=1) * float(model.count) ** 2 < 2.0**63 * (1 - 1e-9)
            deviations.append(pa.array(exact, mask=~fits))
        deviation = pa.concat_arrays(deviations) if deviations else pa.array([], pa.int64())
        return pa.StructArray.from_arrays([pa.array(positions, pa.list_(pa.float64())), deviation], ["position", "deviation"])

    return vectors.where(takes_part(F.col(column))).withColumn("white", place(on_grid(F.col(column))))
