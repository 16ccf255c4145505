"""Approximate nearest neighbours by a permutation index.

A vector is represented by the order in which it meets its nearest pivots. Each block of vectors
keeps one list per pivot, with the place that the pivot has in every vector's order. A query reads
the lists of its own nearest pivots and adds up how far the places differ (the footrule distance,
where an unlisted pivot counts as the last place); the vectors whose order is most like its own are
then ranked again by the inner product itself.

An order of pivots tells a vector's direction but not its length. Blocks therefore hold vectors of
like length: among those, the largest inner products are the nearest directions. Every block hands
over the same share of its vectors, so the share of neighbours found (at least 0.9) does not fall
as the table grows. The pivots come from a sample of ``16 * PIVOTS`` vectors; every vector is indexed.

Defined results: vectors that are NULL, empty, zero, or hold NULL or non-finite components take no
part. Vectors are only compared with those that have as many components. Equal vectors are indexed
once with the smallest of their ids, as many as a result can hold. Rows that repeat id and vector
count once; an id that stands on several vectors is searched with the least of them. Nothing is
its own neighbour. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finstat.llm.common import is_finite, read_table, settle, to_matrix
from finstat.llm.embedding_dedup import choose_pivots, unit

NEIGHBOURS = 20
PIVOTS = 256
LISTED = 64
BLOCK = 8192
RANKED_AGAIN = 1 / 8
LEAST_AGAIN = 24


def closeness(vectors: np.ndarray, pivots: np.ndarray, listed: int) -> np.ndarray:
    """Per pivot and vector: ``listed`` where the pivot is the vector's nearest, one less where it
    is the second, and so on; 0 where it isn't among the nearest ``listed``."""
    order = np.argsort(-(unit(vectors) @ pivots.T), axis=1, kind="stable")[:, :listed]
    found = np.zeros((len(vectors), len(pivots)), np.uint16)
    np.put_along_axis(found, order, np.arange(order.shape[1], 0, -1, dtype=np.uint16)[None], axis=1)
    return np.ascontiguousarray(found.T)


class _Block:
    """Indexed vectors of one block, which queries are held against."""

    def __init__(self, pivots: np.ndarray, listed: int, neighbours: int):
        self.parts: list[tuple[np.ndarray, list[list[int]]]] = []
        self.pivots, self.listed, self.neighbours = pivots, listed, neighbours
        self.lists = None

    def close(self):
        self.vectors = np.concatenate([vectors for vectors, _ in self.parts])
        self.ids = [ids for _, part in self.parts for ids in part]
        self.lists = closeness(self.vectors, self.pivots, self.listed)
        # A whole row for each place: numpy compares two rows much faster than a row and a number.
        self.places = np.arange(self.listed + 1, dtype=np.uint16)[:, None].repeat(len(self.ids), axis=1)
        self.again = max(int(len(self.ids) * RANKED_AGAIN), LEAST_AGAIN * self.neighbours)

    def most_alike(self, query: np.ndarray) -> np.ndarray:
        """The vectors with the least footrule distance from ``query``. Over all pivots, two places
        a and b differ by a + b - 2 * min(a, b), and all orders have the same sum of places; so the
        distance is least where the sum of the smaller places is largest."""
        if len(self.ids) <= self.again:
            return np.arange(len(self.ids))
        shared, smaller = np.zeros(len(self.ids), np.uint16), np.empty(len(self.ids), np.uint16)
        for pivot in np.flatnonzero(query):
            shared += np.minimum(self.lists[pivot], self.places[query[pivot]], out=smaller)
        return np.argpartition(shared, len(shared) - self.again)[-self.again:]

    def search(self, ids: list[int], vectors: np.ndarray) -> Iterator[tuple[int, float, int]]:
        """(query, score, id) of each query's best in this block."""
        for query, vector, near in zip(ids, vectors, closeness(vectors, self.pivots, self.listed).T):
            found = np.sort(self.most_alike(near))
            scores = (self.vectors[found] * vector).sum(axis=1)
            # One place more than is asked for, as the query itself may take one.
            if len(found) > self.neighbours + 1:
                least = np.partition(scores, -self.neighbours - 1)[-self.neighbours - 1]
                found, scores = found[scores >= least], scores[scores >= least]
            hits = sorted((-score, other) for score, at in zip(scores.tolist(), found) for other in self.ids[at]
                          if other != query)
            for score, other in hits[:self.neighbours]:
                yield query, -score, other


def nearest(vectors: DataFrame, is_query: Column, neighbours: int = NEIGHBOURS) -> DataFrame:
    """From (vec_id, embedding): for each row that ``is_query`` holds for, its ``neighbours`` nearest
    other rows by inner product, as (query_id, rank, vec_id, score)."""
    rows = vectors.filter(is_finite("embedding") & F.exists("embedding", lambda c: c != 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), is_query.alias("asks"))
    hits = rows.sparkSession.createDataFrame([], "query_id long, score double, vec_id long")
    for (size,) in sorted(rows.select(F.size("vector")).distinct().collect()):
        hits = hits.unionByName(_search_length(rows.filter(F.size("vector") == size), neighbours))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (hits.withColumn("rank", place).filter(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def _search_length(rows: DataFrame, neighbours: int) -> DataFrame:
    """Each query's best in every block, among vectors of one length."""
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    points = (rows.select("vec_id", "vector").distinct().withColumn("copy", first)
              .filter(F.col("copy") <= neighbours + 1)
              .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, c: total + c.cast("double") * c))
    points = settle(points.withColumn("length", length))
    pivots = choose_pivots(points, PIVOTS)
    # Lengths that are all the same would share one range; the hash parts them.
    ranges = settle(points.repartitionByRange("length", F.xxhash64("vector")).select(
        F.spark_partition_id().alias("range"), "ids", "vector"))
    sizes = sorted(ranges.groupBy("range").count().collect())
    before = accumulate((count for _, count in sizes), initial=0)
    blocks = F.create_map(*[F.lit(v) for (part, _), start in zip(sizes, before) for v in (part, start)])
    place = F.row_number().over(Window.partitionBy("range").orderBy("vector")) - 1
    held = ranges.select(F.floor((blocks[F.col("range")] + place) / BLOCK).cast("int").alias("block"),
                         F.lit(False).alias("asks"), "ids", "vector")
    used = -(-sum(count for _, count in sizes) // BLOCK)
    queries = rows.filter("asks").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asking = queries.select(F.explode(F.sequence(F.lit(0), F.lit(used - 1))).alias("block"), F.lit(True).alias("asks"),
                            F.array("vec_id").alias("ids"), "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, block = None, None
        for batch in batches:
            keys = batch.column("block").to_numpy() * 2 + batch.column("asks").to_numpy(zero_copy_only=False)
            found = []
            for part in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(keys)) + 1):
                if not len(part):
                    continue
                some = batch.slice(part[0], len(part))
                ids, matrix = some.column("ids").to_pylist(), to_matrix(some.column("vector"))
                if at != keys[part[0]] // 2:
                    at, block = keys[part[0]] // 2, _Block(pivots, LISTED, neighbours)
                if not keys[part[0]] % 2:
                    block.parts.append((matrix, ids))
                    continue
                if block.lists is None:
                    block.close()
                found += block.search([i for (i,) in ids], matrix)
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[i] for f in found], kind) for i, kind in enumerate([pa.int64(), pa.float64(), pa.int64()])],
                names=["query_id", "score", "vec_id"])

    return (held.unionByName(asking).repartition("block").sortWithinPartitions("block", "asks")
            .mapInArrow(search, "query_id long, score double, vec_id long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest other embeddings of every twentieth one."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
