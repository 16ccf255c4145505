"""Jobs over the crawl item stream and the registries it updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finstat.operators import items as it
from finstat.operators import merge as mg
from finstat.operators.rejects import as_rejects
from finstat.plans.company_store import open_store
from finstat.schemas import RAW_STATEMENTS
from finstat.sources import read_input, read_table, read_documents, default_store


def _items(spark, folder):
    return read_input(spark, folder, "crawl_items")


def route_items(spark: SparkSession, folder: str) -> DataFrame:
    """Route of every item; each route is written as its own output and rejects carry
    their reason."""
    items = _items(spark, folder)
    default_store(spark, "route_items").publish(
        "routes", it.with_route(items).select("seq", "kind", "emitted_at", "payload", "route", "reason"),
        partition_by=["route"])
    return it.route_items(items)


def upsert_sectors(spark: SparkSession, folder: str) -> DataFrame:
    """Stored sectors merged with sector items (a missing name never erases one)."""
    state = mg.stored_sectors(read_input(spark, folder, "sector_registry"))
    return mg.upsert_sectors(state, _items(spark, folder)).select("catid", "name")


def merge_sector_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Stored and newly seen parent-child links; root links have a NULL parent."""
    current = mg.stored_edges(read_input(spark, folder, "sector_registry"), read_input(spark, folder, "sector_links"))
    return mg.merge_sector_edges(current, _items(spark, folder))


def upsert_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Stored companies merged with company items. The store's sector table gains the sectors
    that companies refer to."""
    store = open_store(spark, folder, default_store(spark, "upsert_companies"))
    store.load_companies(_items(spark, folder))
    return store.companies.read().select("stock_symbol", *mg.COMPANY_VALUES)


def change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Company attributes that the company upsert changes, old and new value."""
    sectors = read_input(spark, folder, "sector_registry")
    registry = read_table(spark, folder)
    old = mg.newest_stored_companies(registry, sectors)
    new = mg.upsert_companies(mg.stored_companies(registry, sectors), _items(spark, folder))
    return mg.change_log(old, new, "stock_symbol", ["name", "sector_catid"])


def attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a company's name and sector, with the stretch of items over which each
    value held."""
    stored = mg.stored_companies(read_table(spark, folder), read_input(spark, folder, "sector_registry"))
    return mg.attribute_history(stored, _items(spark, folder))


def upsert_summary_financials(spark: SparkSession, folder: str) -> DataFrame:
    """Partial financial statement items folded into one summary row per key. Items lacking a
    key part are rejects; the store's company table gains the companies that it lacks."""
    items = _items(spark, folder)
    store = open_store(spark, folder, default_store(spark, "upsert_summary_financials"))
    store.load_summaries(items)
    store.rejects.update(as_rejects(mg.summary_items(items)[1], "upsert_summary_financials", F.lit("missing_key")))
    return mg.drop_orders(store.summaries.read())


def append_records(spark: SparkSession, folder: str) -> DataFrame:
    """The landed document store after appending raw statement items to it in place:
    existing documents stay as they are, replayed items are appended again."""
    store = default_store(spark, "append_records")
    if not store.exists("raw_statements"):
        store.append("raw_statements", read_documents(spark, folder))
    store.append("raw_statements", it.raw_statement_items(_items(spark, folder)))
    schema = RAW_STATEMENTS
    return store.read("raw_statements").select(*[c.name for c in schema.fields if c.name != "landed_at"])
