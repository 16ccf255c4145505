"""A folder of tables written by the jobs.

Each table is a folder of snapshot versions. A version is a complete Parquet write;
Spark's file commit protocol leaves a ``_SUCCESS`` marker only once every task has
committed, and readers pick the newest version that has the marker. Replacing a table
is therefore atomic for readers: they see the old snapshot or the new one, never a
half-written mix. Appends add files to an append-only table folder.

The store lives on the shared file system named by the session (``finstat.store.dir``,
else a folder under ``spark.checkpoint.dir``), reached through Hadoop's FileSystem API
so that the same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "finstat.store.dir"


def _jpath(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``), applied to the Spark
    context if it is not yet; a folder in the warehouse when none is configured."""
    context = spark.sparkContext
    current = context._jsc.sc().getCheckpointDir()
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        if not current.isDefined():
            context.setCheckpointDir(conf)
        return conf.rstrip("/")
    if current.isDefined():
        return current.get().rstrip("/")
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/finstat-checkpoints"
    context.setCheckpointDir(folder)
    return folder


def default_store(spark: SparkSession, job: str) -> "Store":
    """The store of ``job``: its lasting folder under ``finstat.store.dir``, where each run goes
    on from the last one, or else a new folder for this run under the checkpoint folder."""
    lasting = spark.conf.get(STORE_CONF, None)
    if lasting:
        return Store(spark, f"{lasting.rstrip('/')}/{job}")
    return Store(spark, f"{checkpoint_root(spark)}/finstat-store/{job}-{uuid.uuid4().hex[:12]}")


class Store:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[str]:
        fs, p = _jpath(self.spark, self.path(name))
        if not fs.exists(p):
            return []
        done = []
        for status in fs.listStatus(p):
            child = status.getPath()
            if status.isDirectory() and child.getName().startswith("v="):
                if fs.exists(child.suffix("/_SUCCESS")):
                    done.append(child.getName())
        return sorted(done)

    def versions(self, name: str, after: str = "") -> list[str]:
        """Committed versions of ``name`` that are newer than ``after``, oldest first."""
        return [v[2:] for v in self._versions(name) if v[2:] > after]

    def latest_path(self, name: str) -> str | None:
        versions = self._versions(name)
        return f"{self.path(name)}/{versions[-1]}" if versions else None

    def publish(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                version: str | None = None) -> str:
        """Write a complete new snapshot of ``name``; readers switch to it once committed.

        ``version`` names the snapshot; versions sort by their names."""
        version = version or f"{time.time_ns():020d}"
        target = f"{self.path(name)}/v={version}"
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target

    def append(self, name: str, df: DataFrame) -> str:
        """Add rows to an append-only table; earlier files stay as they are. Returns the folder
        that holds just these rows."""
        target = f"{self.path(name)}/rows/{time.time_ns():020d}"
        df.write.parquet(target)
        return target

    def exists(self, name: str) -> bool:
        return self.latest_path(name) is not None or self._has_rows(name)

    def _has_rows(self, name: str) -> bool:
        fs, p = _jpath(self.spark, f"{self.path(name)}/rows")
        return fs.exists(p)

    def read(self, name: str, schema=None) -> DataFrame:
        """The newest committed snapshot, or the append-only rows, of ``name``."""
        latest = self.latest_path(name)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        if latest is not None:
            return reader.parquet(latest)
        return reader.option("recursiveFileLookup", "true").parquet(f"{self.path(name)}/rows")
