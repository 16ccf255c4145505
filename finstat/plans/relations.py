"""Jobs over the company and sector registries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finstat.operators import merge as mg
from finstat.operators import relations as ops
from finstat.sources import KeyedTable, Store, default_store, read_input, read_table
from finstat.sources.keyed import one_per_key


def read_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored company table as a relational source."""
    return read_table(spark, folder)


def companies_with_sectors(spark: SparkSession, folder: str) -> DataFrame:
    return ops.companies_with_sectors(read_table(spark, folder), read_input(spark, folder, "sector_registry"))


def sector_relatives(spark: SparkSession, folder: str, direction: str = "children") -> DataFrame:
    return ops.sector_relatives(read_input(spark, folder, "sector_registry"),
                                read_input(spark, folder, "sector_links"), direction)


def sector_closure(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sector_closure(read_input(spark, folder, "sector_links"))


def sector_cycles(spark: SparkSession, folder: str) -> DataFrame:
    links = read_input(spark, folder, "sector_links")
    return ops.sector_cycles(links, ops.sector_closure(links))


def companies_under_sector(spark: SparkSession, folder: str) -> DataFrame:
    links = read_input(spark, folder, "sector_links")
    return ops.companies_under_sector(read_table(spark, folder), ops.sector_closure(links))


class StoredClosure:
    """Links of the sector graph and the pairs that they connect, kept between runs."""

    def __init__(self, store: Store, name: str):
        self.links = KeyedTable(store, f"{name}_links", one_per_key("parent_id", "child_id"))
        self.pairs = KeyedTable(store, f"{name}_pairs", ops.shortest_pairs)

    def add(self, links: DataFrame) -> None:
        """Extend the pairs by those links that are new. The links are stored last: a run that a
        stop cuts short between both finds them new again and gives the same pairs."""
        links = ops.graph_edges(links)
        if self.links.exists():
            links = links.join(self.links.read(), ["parent_id", "child_id"], "left_anti")
        known = self.pairs.read() if self.pairs.exists() else links.sparkSession.createDataFrame(
            [], "ancestor_id string, descendant_id string, depth int")
        self.pairs.update(ops.extend_closure(known, links))
        self.links.update(links)


def closure_update(spark: SparkSession, folder: str, store: Store | None = None, runs: int = 2) -> DataFrame:
    """Every ancestor-descendant pair of the sector graph after the links of the item stream have
    arrived in successive runs, next to its depth over the registries' links alone."""
    store = store or default_store(spark, "closure_update")
    columns = [F.col("parent_catid").alias("parent_id"), F.col("child_catid").alias("child_id")]
    stored = mg.stored_edges(read_input(spark, folder, "sector_registry"), read_input(spark, folder, "sector_links"))
    before, now = StoredClosure(store, "registry"), StoredClosure(store, "sector")
    before.add(stored.select(*columns))
    if not now.links.exists():
        now.pairs.update(before.pairs.read())
        now.links.update(before.links.read())
    items = read_input(spark, folder, "crawl_items")
    for run in range(runs):
        now.add(mg.arriving_edges(items.filter(F.pmod(F.col("seq"), F.lit(runs)) == run)).select(*columns))
    pairs = now.pairs.read().join(before.pairs.read().withColumnRenamed("depth", "stored_depth"), ops.PAIR, "left")
    return pairs.select(F.col("ancestor_id").alias("ancestor_catid"), F.col("descendant_id").alias("descendant_catid"),
                        "depth", "stored_depth")
