"""The company store: sectors, companies, summaries, EPS, prices and statements that live on
between runs, kept up to date from the item stream.

A run writes only what its items say (see ``KeyedTable``). A company or sector that an item merely
refers to becomes a row with just its key: such a row never hides values that other runs gave.
"""

from __future__ import annotations

import functools

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finstat.operators import items as it
from finstat.operators import merge as mg
from finstat.operators import prices as pr
from finstat.operators.rejects import as_rejects
from finstat.sources import KeyedTable, Store, default_store, read_input, read_table
from finstat.sources.keyed import one_per_key

EPS_KEY = ["stock_symbol", "duration", "period_end"]


def newest_eps(rows: DataFrame) -> DataFrame:
    """Per company, duration and period the EPS that arrived last."""
    return rows.groupBy(*EPS_KEY).agg(F.max_by("eps", "seq").alias("eps"), F.max("seq").alias("seq"))


class CompanyStore:
    """The tables of one store, each with its merge."""

    def __init__(self, store: Store):
        self.store = store

        def table(name, merge):
            return KeyedTable(store, name, merge)
        self.sectors = table("sectors", lambda rows: mg.merge_ordered(rows, ["catid"], ["name"]))
        self.edges = table("sector_edges", one_per_key("parent_catid", "child_catid"))
        self.companies = table("companies", lambda rows: mg.merge_ordered(rows, ["stock_symbol"], mg.COMPANY_VALUES))
        self.summaries = table("summary_financials", lambda rows: mg.merge_ordered(rows, mg.SUMMARY_KEY, mg.SUMMARY_VALUES))
        self.eps = table("eps", newest_eps)
        self.prices = table("prices", pr.latest_prices_with_order)
        self.statements = table("raw_statements", one_per_key("seq"))
        self.rejects = table("rejects", one_per_key("seq", "reason"))

    def tables(self) -> list[KeyedTable]:
        return [table for table in vars(self).values() if isinstance(table, KeyedTable)]

    def start(self, companies: DataFrame, sectors: DataFrame, links: DataFrame) -> None:
        """Fill the tables that are still missing from the registries."""
        if not self.sectors.exists():
            self.sectors.update(mg.stored_sectors(sectors).filter(F.col("catid").isNotNull()))
        if not self.edges.exists():
            self.edges.update(mg.stored_edges(sectors, links))
        if not self.companies.exists():
            self.companies.update(mg.stored_companies(companies, sectors).filter(F.col("stock_symbol").isNotNull()))

    def load_sectors(self, items: DataFrame) -> None:
        """Sectors and their links; parents are sectors, too."""
        edges = mg.arriving_edges(items)
        self.sectors.update(mg.arriving_sectors(items).unionByName(
            mg.only_keys(edges, "parent_catid", "catid", ["name"])))
        self.edges.update(edges)

    def load_companies(self, items: DataFrame) -> None:
        """Companies, and the sectors that they are in."""
        arriving = mg.arriving_companies(items)
        self.companies.update(arriving)
        self.sectors.update(mg.only_keys(arriving, "sector_catid", "catid", ["name"]))

    def add_companies_of(self, rows: DataFrame) -> None:
        """Companies for the symbols of stored rows."""
        self.companies.update(mg.only_keys(rows, "stock_symbol", "stock_symbol", mg.COMPANY_VALUES))

    def load_summaries(self, items: DataFrame) -> None:
        """Summaries, and the companies that they are of."""
        arriving = mg.arriving_summaries(items)
        self.summaries.update(arriving)
        self.add_companies_of(arriving)

    def load_prices(self, lines: DataFrame) -> None:
        """Typed price lines, and the companies that they are of."""
        self.prices.update(lines)
        self.add_companies_of(lines)

    def load(self, items: DataFrame) -> None:
        """Bring all tables up to date with ``items``. Items that no table takes are rejects."""
        items = items.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.load_sectors(items)
            self.load_companies(items)
            prices = it.historic_prices(items)
            self.load_prices(prices.filter(F.col("reason").isNull()).drop("reason"))
            self.load_summaries(items)
            eps, bad_eps = it.split_eps_summaries(items)
            self.eps.update(eps)
            self.statements.update(it.raw_statement_items(items))
            unkeyed = [mg.summary_items(items)[1], bad_eps,
                       it.items_of(items, "company").filter(F.col("stock_symbol").isNull()),
                       it.items_of(items, "sector").filter(F.col("catid").isNull()).withColumn("stock_symbol", F.lit(None))]
            rejects = [as_rejects(it.with_route(items).filter("reason is not null"), "load_items", "reason", stock_symbol=None),
                       as_rejects(prices.filter("reason is not null"), "load_items", "reason"),
                       *[as_rejects(rows, "load_items", F.lit("missing_key")) for rows in unkeyed]]
            self.rejects.update(functools.reduce(DataFrame.unionByName, rejects))
        finally:
            items.unpersist()

    def compact(self) -> None:
        """Merge what the runs since the last compaction wrote, table by table."""
        for table in self.tables():
            table.compact()

    def report(self) -> DataFrame:
        """Each company with its sector's name and how many summaries and priced days it has."""
        def count(table: KeyedTable, name: str) -> DataFrame:
            return table.read().groupBy("stock_symbol").agg(F.count(F.lit(1)).alias(name))
        sectors = self.sectors.read().select(F.col("catid").alias("sector_catid"), F.col("name").alias("sector_name"))
        return (self.companies.read().select("stock_symbol", "name", "sector_catid")
                .join(sectors, "sector_catid", "left")
                .join(count(self.summaries, "summaries"), "stock_symbol", "left")
                .join(count(self.prices, "price_days"), "stock_symbol", "left")
                .select("stock_symbol", "name", "sector_catid", "sector_name",
                        F.coalesce("summaries", F.lit(0)).alias("summaries"),
                        F.coalesce("price_days", F.lit(0)).alias("price_days")))


def open_store(spark: SparkSession, folder: str, store: Store) -> CompanyStore:
    """The company store in ``store``, started from the registries of ``folder`` if it is new."""
    opened = CompanyStore(store)
    opened.start(read_table(spark, folder), read_input(spark, folder, "sector_registry"),
                 read_input(spark, folder, "sector_links"))
    return opened


def company_store_load(spark: SparkSession, folder: str, store: Store | None = None, runs: int = 2) -> DataFrame:
    """Load the item stream in successive runs by arrival, then report what each company holds."""
    opened = open_store(spark, folder, store or default_store(spark, "company_store"))
    items = read_input(spark, folder, "crawl_items")
    first, last = items.agg(F.coalesce(F.min("seq"), F.lit(0)), F.coalesce(F.max("seq"), F.lit(0))).first()
    for run in range(runs):
        start, end = (first + (last + 1 - first) * i // runs for i in (run, run + 1))
        opened.load(items.filter((F.col("seq") >= start) & (F.col("seq") < end)))
    return opened.report()
