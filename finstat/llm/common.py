"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finstat.sources.store import checkpoint_root
from finstat.sources.tables import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table of the input folder."""
    return spark.read.parquet(table_path(folder, name))


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the session's shared checkpoint folder, so that
    later steps neither repeat the work nor depend on the executors that did it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def broadcast_within(df: DataFrame, rows: int = 50_000) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``rows`` rows; otherwise unchanged,
    so that the join shuffles."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def join_groups(rows: DataFrame, groups: DataFrame, on: list[str], size: str, share: float = 0.001) -> DataFrame:
    """``rows`` with the columns of their group, from ``groups`` with one row per value of ``on`` and
    the group's number of rows in ``size``. Groups with more than ``share`` of all rows, of which there
    are fewer than 1 / ``share``, are broadcast, so none of them fills a task; the others shuffle.
    ``rows`` should be settled, as they are read more than once."""
    groups = settle(groups)
    large = F.col(size) > share * rows.count()
    hot, others = groups.filter(large), groups.filter(~large)
    rest = rows.join(F.broadcast(hot.select(*on)), on, "left_anti")
    return rows.join(F.broadcast(hot), on).unionByName(rest.join(others, on))


def spare_name(df: DataFrame, wanted: str) -> str:
    """A column name based on ``wanted`` that ``df`` does not use."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted


def keep_table(df: DataFrame) -> DataFrame:
    """``df`` written once as a table in the session's shared checkpoint folder, and a read of it.
    Like ``settle``, but columns that nobody asks for later aren't read, and repeated values are
    stored once."""
    path = f"{checkpoint_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_finite(vector: str) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def to_matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)
