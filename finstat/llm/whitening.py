"""Whitening of vectors: decorrelated components of unit variance, largest first.

Components are read as whole steps of 1/64, so every sum over the vectors is a sum of whole
numbers: it comes out the same however Spark deals and repeats the work. Each distinct vector
counts once, so copies do not shift the axes. Spark adds up the scatter of the centred vectors in
parts; only that matrix, whose size follows the vectors' length, reaches the driver. There it is
split by a pivoted Cholesky factorisation, and one-sided Jacobi rotations turn the columns of the
triangular factor until they are orthogonal: their squared norms are then the eigenvalues, and
the normalised columns the components.

Defined results: vectors that are NULL, empty, or hold NULL, non-finite or immense components
(2**50 and more) are left out; zero vectors count as others do. Vectors of different lengths are
whitened apart, each length by its own fit. There are as many components as the vectors span
dimensions, ``components`` at most: none for a single distinct vector. Each repeated row gets its
own result. A deviation that no long can hold is NULL. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finstat.llm.common import is_finite, keep_table, read_table, to_matrix

COMPONENTS = 16
STEPS = 64
SHIFT = 1_000_000
IMMENSE = 2.0 ** 50
ROWS_AT_ONCE = 4096
EPSILON = np.finfo(float).eps


@dataclass
class Fit:
    """What whitening needs to know of all distinct vectors of one length."""
    count: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float = 0.0

    @property
    def centre(self) -> np.ndarray:
        """The mean, rounded down to whole steps."""
        return np.array([s // self.count for s in self.sums], np.int64)

    @property
    def rest(self) -> np.ndarray:
        """What the sums hold beyond ``count`` times the centre; less than ``count`` each."""
        return np.array([s % self.count for s in self.sums], np.int64)

    def whiten(self, steps: np.ndarray) -> np.ndarray:
        centred = (steps - self.centre) - self.rest / self.count
        return centred @ (self.components / np.sqrt(self.eigenvalues))

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """Per vector the sum of (count * step - sum)**2 over its components, in whole numbers."""
        apart, rest = steps - self.centre, self.rest
        most = self.count * (int(np.abs(apart).max(initial=0)) + 1)
        if most ** 2 * steps.shape[1] < 2 ** 63:
            return ((apart * self.count - rest) ** 2).sum(axis=1).tolist()
        exact = ((apart.astype(object) * self.count - rest.astype(object)) ** 2).sum(axis=1)
        return [int(v) if v < 2 ** 63 else None for v in exact]


def triangular_factor(matrix: np.ndarray) -> np.ndarray:
    """Pivoted Cholesky: columns L with L @ L.T = ``matrix``, triangular once its rows are put in
    the order of the pivots. It ends where nothing but rounding is left of any diagonal entry."""
    size = len(matrix)
    own = matrix.diagonal().copy()
    left, taken = own.copy(), np.zeros(size, bool)
    factor = np.zeros((size, 0))
    while (worth := (left > 4 * size * EPSILON * own) & ~taken).any():
        pivot = int(np.where(worth, left, -1.0).argmax())
        column = (matrix[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        column[taken] = 0
        taken[pivot] = True
        left = left - column ** 2
        factor = np.column_stack([factor, column])
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """One-sided Jacobi: ``factor`` with its columns rotated in pairs until all are orthogonal.
    In each of a sweep's turns every column meets another one, so all pairs of a turn rotate at once."""
    rows = factor.T.copy()
    players = np.arange(len(rows) + len(rows) % 2)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(players) - 1):
            a, b = players[:len(players) // 2], players[len(players) // 2:][::-1]
            real = (a < len(rows)) & (b < len(rows))
            a, b = a[real], b[real]
            x, y = rows[a], rows[b]
            xx, yy, xy = (x * x).sum(axis=1), (y * y).sum(axis=1), (x * y).sum(axis=1)
            slant = np.abs(xy) / np.sqrt(xx * yy)
            worst = max(worst, slant.max(initial=0.0))
            turn = slant > EPSILON
            a, b, x, y = a[turn], b[turn], x[turn], y[turn]
            zeta = (yy - xx)[turn] / (2 * xy[turn])
            tangent = np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1, zeta))
            cosine = (1 / np.hypot(1, tangent))[:, None]
            sine = cosine * tangent[:, None]
            rows[a], rows[b] = cosine * x - sine * y, sine * x + cosine * y
            players = np.concatenate([players[:1], players[-1:], players[1:-1]])
        if worst <= 8 * EPSILON:
            break
    return rows.T


def principal_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors (columns) and their eigenvalues, largest first, at most ``most``. Of both
    signs the one that makes the largest entry positive is taken."""
    columns = orthogonal_columns(triangular_factor(covariance))
    eigenvalues = (columns ** 2).sum(axis=0)
    order = np.argsort(-eigenvalues, kind="stable")[:most]
    units = columns[:, order] / np.sqrt(eigenvalues[order])
    largest = np.take_along_axis(units, np.abs(units).argmax(axis=0)[None], axis=0) if units.size else 1.0
    return units * np.sign(largest), eigenvalues[order]


def scatter(vectors: DataFrame, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of m.T @ m over the matrices m that ``prepare`` makes of the ``steps``. Each task
    adds up its own part; the parts are then added row by row."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = prepare(to_matrix(batch.column("steps").slice(start, ROWS_AT_ONCE)))
                total = total + rows.T @ rows
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"row": list(range(len(total))), "sums": total.tolist()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, sums in zip(batch.column("row").to_pylist(), to_matrix(batch.column("sums"))):
                totals[row] = totals.get(row, 0.0) + sums
        yield pa.RecordBatch.from_pydict(
            {"row": list(totals), "sums": [t.tolist() for t in totals.values()]},
            schema=pa.schema([("row", pa.int64()), ("sums", pa.list_(pa.float64()))]))

    kind = "row long, sums array<double>"
    rows = vectors.select("steps").mapInArrow(multiply, kind).repartition("row").mapInArrow(add, kind).collect()
    return np.array([r["sums"] for r in sorted(rows, key=lambda r: r["row"])])


def fit(distinct: DataFrame, components: int = COMPONENTS) -> Fit:
    """The whitening of distinct vectors of one length (column ``steps``, whole numbers)."""
    places = distinct.select(F.posexplode("steps").alias("place", "step"))
    sums = places.groupBy("place").agg(F.sum(F.col("step").cast("decimal(20,0)")).alias("sum"),
                                       F.count(F.lit(1)).alias("count")).orderBy("place").collect()
    found = Fit(sums[0]["count"], [int(r["sum"]) for r in sums], np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    centre, rest = found.centre, found.rest / found.count
    covariance = scatter(distinct, lambda steps: steps - centre) / found.count - np.outer(rest, rest)
    found.trace = float(covariance.trace())
    found.components, found.eigenvalues = principal_components(covariance, components)
    if len(found.eigenvalues):
        whitened = scatter(distinct, found.whiten) / found.count
        found.identity_error = float(np.abs(whitened - np.eye(len(whitened))).max())
    return found


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """From (vec_id, embedding): per usable vector its vec_id, the number ``n`` of distinct vectors
    of its length, its ``deviation`` from their mean, and ``components``, an array with one struct
    per component: the whitened value and the share of all variance that the component explains.
    ``identity_error`` is the largest difference between the covariance of the whitened values and
    the identity."""
    immense = F.exists("embedding", lambda c: F.abs(c) >= IMMENSE)
    rows = vectors.filter(is_finite("embedding") & ~immense).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + SHIFT).alias("steps"))
    distinct = keep_table(rows.select("steps").distinct())
    sizes = [r["size"] for r in distinct.select(F.size("steps").alias("size")).distinct().collect()]
    fits = {size: fit(distinct.filter(F.size("steps") == size), components) for size in sorted(sizes)}

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("steps").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(lengths):
                known, part = fits[int(size)], batch.take(pa.array(np.flatnonzero(lengths == size)))
                steps = part.column("steps").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                values = known.whiten(steps)
                share = np.broadcast_to(known.eigenvalues / known.trace if len(known.eigenvalues) else 0.0, values.shape)
                pairs = pa.StructArray.from_arrays(
                    [pa.array(values.ravel()), pa.array(share.ravel())], ["whitened", "explained"])
                ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), pa.array([known.count] * len(values), pa.int64()),
                     pa.array(known.deviations(steps), pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pairs),
                     pa.array([known.identity_error] * len(values), pa.float64())],
                    names=["vec_id", "n", "deviation", "components", "identity_error"])

    return rows.mapInArrow(apply, "vec_id long, n long, deviation long, "
                                  "components array<struct<whitened: double, explained: double>>, identity_error double")


def vector_components(spark: SparkSession, folder: str) -> DataFrame:
    """One row per embedding and component, numbered from 1."""
    found = whiten(read_table(spark, folder, "embeddings"))
    return (found.select("vec_id", "n", "deviation", "identity_error", F.posexplode("components").alias("place", "c"))
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained",
                    "identity_error"))
