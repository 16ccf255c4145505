"""Near-duplicate vectors by an exact metric range join.

Vectors are scaled to length 1, where a cosine of at least c is a distance of at most
sqrt(2 - 2c). Pivots partition the vectors: each belongs to the cell of its nearest pivot. By
the triangle inequality a vector within that distance of a cell's member is at most twice the
distance farther from the cell's pivot than from its own, and in Euclidean space its distance
from the border between both pivots is at most that distance; vectors for which both hold are
copied to the cell. Cells are then joined independently, each in blocks of bounded size.
Pivots only decide how much is copied, never which pairs are found. There is one for every
``BLOCK`` points: where vectors form clusters, cells need few copies; where they lie evenly in
many dimensions every cell needs most of them, and fewer cells cost less.

Defined results: identical vectors are one point with a count, so copies do not multiply
pairs. Vectors of different lengths are never linked; each length is joined on its own. Vectors
that are NULL, empty, zero, or hold NULL or non-finite components are linked with nothing. Each
repeated row is a vector of its own. An empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finstat.llm.common import read_table, settle
from finstat.llm.graph import connected_components

COSINE = 0.9
MOST_PIVOTS = 1024
BLOCK = 8192
PASSING = 512
SLACK = 1e-9


def _matrix(column) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1; scaled by their largest component first, which keeps very
    large and very small ones exact."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def choose_pivots(points: DataFrame, pivots: int) -> np.ndarray:
    """Points far from one another, picked greedily from ``16 * pivots`` points by hash."""
    rows = points.orderBy(F.xxhash64("vector")).limit(pivots * 16).select("vector").collect()
    if not rows:
        return np.zeros((0, 1))
    sample = unit(np.array([r["vector"] for r in rows], float))
    chosen, nearest = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(pivots, len(sample)):
        nearest = np.minimum(nearest, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
        if nearest.max() < 1e-6:
            break
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


def cells_of(vectors: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and which cells it must be copied to."""
    distance = np.sqrt(np.maximum(2 - 2 * vectors @ pivots.T, 0))
    own = distance.argmin(axis=1)
    nearest = distance[np.arange(len(vectors)), own][:, None]
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))[own]
    to_border = (distance ** 2 - nearest ** 2) / np.maximum(2 * apart, 1e-12)
    near = (distance <= nearest + 2 * radius + SLACK) & (to_border <= radius + SLACK)
    near[np.arange(len(vectors)), own] = False
    return own, near


def link_vectors(vectors: DataFrame, cosine: float = COSINE, block: int = BLOCK) -> DataFrame:
    """From (vec_id, embedding): one row per vector with vec_id, n_links, component_id, kept."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    usable = F.coalesce(F.exists("vector", lambda x: x != 0)
                        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))),
                        F.lit(False))
    rows = rows.withColumn("usable", usable)
    linked = rows.filter("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                              F.col("vec_id").alias("component_id"))
    for (size,) in sorted(rows.filter("usable").select(F.size("vector")).distinct().collect()):
        alike = rows.filter(F.col("usable") & (F.size("vector") == size)).select("vec_id", "vector")
        linked = linked.unionByName(_link_length(alike, cosine, block))
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _link_length(rows: DataFrame, cosine: float, block: int) -> DataFrame:
    """vec_id, n_links and component_id of usable vectors of one length."""
    points = settle(rows.groupBy("vector").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("point", F.monotonically_increasing_id()))
    pivots = choose_pivots(points, min(max(-(-points.count() // block), 1), MOST_PIVOTS))
    found = settle(_join_cells(_deal(points, pivots, math.sqrt(2 - 2 * cosine)), cosine, block))
    counts = found.filter("linked > 0").groupBy("point").agg(F.sum("linked").alias("linked"))
    groups = connected_components(found.select(F.col("point").alias("a"), F.col("other").alias("b")))
    known = settle(points.join(counts, "point", "left")
                   .join(groups.withColumnRenamed("node", "point"), "point", "left")
                   .select("vector", "first_id", F.coalesce("component", "point").alias("group"),
                           (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    least = known.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return rows.join(known.join(least, "group"), "vector").select("vec_id", "n_links", "component_id")


def _deal(points: DataFrame, pivots: np.ndarray, radius: float) -> DataFrame:
    """Each point in its own cell (``member``) and in the cells that it is copied to."""

    def deal(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            own, near = cells_of(unit(_matrix(batch.column("vector"))), pivots, radius)
            at, cell = np.nonzero(near)
            out = pa.Table.from_batches([batch]).take(pa.array(np.concatenate([np.arange(len(own)), at])))
            out = out.append_column("cell", pa.array(np.concatenate([own, cell]).astype(np.int64)))
            out = out.append_column("member", pa.array(np.arange(len(out)) < len(own)))
            yield from out.combine_chunks().to_batches()

    kind = points.schema["vector"].dataType.simpleString()
    return settle(points.select("point", "copies", "vector").mapInArrow(
        deal, f"point long, copies long, vector {kind}, cell long, member boolean"))


class _Block:
    """Points of a cell that are held while others pass, with the sets known to be connected."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.label = None

    def close(self):
        self.point, self.copies, self.vector = (np.concatenate(c) for c in zip(*self.parts))
        self.label = np.arange(len(self.point))

    def pass_by(self, point: np.ndarray, vector: np.ndarray, cosine: float) -> list[tuple[int, int, int]]:
        """(point, linked, other): the number of vectors linked to a passing point stands in its
        first row; further rows only connect sets of held points that it joins."""
        like = (vector @ self.vector.T >= cosine) & (point[:, None] != self.point)
        found = []
        for i in np.flatnonzero(like.any(axis=1)):
            near = np.flatnonzero(like[i])
            labels, first = np.unique(self.label[near], return_index=True)
            linked = int(self.copies[near].sum())
            for held in near[first]:
                found.append((int(point[i]), linked, int(self.point[held])))
                linked = 0
            if len(labels) > 1:
                self.label[np.isin(self.label, labels)] = labels[0]
        return found


def _join_cells(dealt: DataFrame, cosine: float, size: int) -> DataFrame:
    """Links of every point, found cell by cell. A cell's members are dealt into blocks; a block
    is held while the cell's members and copied points stream past it."""
    columns = ["cell", "block", "passing", "point", "copies", "vector"]

    def join(batches):
        at, block = None, _Block()
        for batch in batches:
            if not batch.num_rows:
                continue
            key, passing = (np.stack([batch.column(c).to_numpy() for c in ("cell", "block")], axis=1),
                            batch.column("passing").to_numpy(zero_copy_only=False).astype(bool))
            point, copies, vector = (batch.column("point").to_numpy(), batch.column("copies").to_numpy(),
                                     unit(_matrix(batch.column("vector"))))
            edges = np.flatnonzero((np.diff(key, axis=0) != 0).any(axis=1) | (np.diff(passing.astype(int)) != 0)) + 1
            found = []
            for part in np.split(np.arange(len(point)), edges):
                if at != tuple(key[part[0]]):
                    at, block = tuple(key[part[0]]), _Block()
                if not passing[part[0]]:
                    block.parts.append((point[part], copies[part], vector[part]))
                    continue
                if block.label is None:
                    block.close()
                for start in range(0, len(part), PASSING):
                    some = part[start:start + PASSING]
                    found += block.pass_by(point[some], vector[some], cosine)
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)],
                                             names=["point", "linked", "other"])

    blocks = dealt.filter("member").groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / size).alias("blocks"))
    placed = dealt.join(blocks, "cell")
    held = placed.filter("member").withColumn("block", F.pmod(F.xxhash64("point"), F.col("blocks")))
    passing = placed.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return (held.withColumn("passing", F.lit(False)).select(*columns)
            .unionByName(passing.withColumn("passing", F.lit(True)).select(*columns))
            .repartition("cell", "block").sortWithinPartitions("cell", "block", "passing")
            .mapInArrow(join, "point long, linked long, other long"))


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings."""
    return link_vectors(read_table(spark, folder, "embeddings"))
