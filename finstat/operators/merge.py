"""Keyed merges ("latest non-null" upserts) and their change log.

Stored tables and arriving items share one shape: a key, value columns and an
ordering that says which row is newer. Merging is a union followed by one aggregation
per key in which each column takes its value from the newest row where it is not
NULL (``max_by(c, CASE WHEN c IS NOT NULL THEN order END)``), so an item that lacks a
field never erases it. The aggregation is combined partially before the shuffle, so a
hot key costs one row per map task, and applying the same items twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finstat.operators.items import items_of
from finstat.functions import parse_iso_prefix
from finstat.vocabulary import SUMMARY_AMOUNTS, MULTIPLIERS

STORED, ITEM = 0, 1
COMPANY_VALUES = ["name", "sector_catid"]
SUMMARY_KEY = ["stock_symbol", "duration", "period_end"]
SUMMARY_VALUES = SUMMARY_AMOUNTS + MULTIPLIERS + ["eps"]


def with_orders(df: DataFrame, values: list[str], order: Column | str = "order") -> DataFrame:
    """Give each value column ``c`` its own ordering column ``o_c``: the row's order
    where ``c`` is not NULL. Stored state keeps these, so that merging batches that
    arrive out of order still lets the newest non-NULL value of every column win."""
    order = F.col(order) if isinstance(order, str) else order
    rest = [c for c in df.columns if c not in values and c != "order"]
    return df.select(*rest, *values, *[F.when(F.col(c).isNotNull(), order).alias(f"o_{c}") for c in values])


def merge_ordered(df: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """Merge rows carrying per-column orders into one row per key (orders kept)."""
    aggs = []
    for c in values:
        aggs += [F.max_by(F.col(c), F.col(f"o_{c}")).alias(c), F.max(f"o_{c}").alias(f"o_{c}")]
    return df.groupBy(*key).agg(*aggs)


def drop_orders(df: DataFrame) -> DataFrame:
    return df.select(*[c for c in df.columns if not c.startswith("o_") and c != "order"])


def _order(source: int, rank: Column) -> Column:
    return F.struct(F.lit(source).alias("source"), rank.cast("bigint").alias("rank"))


def only_keys(rows: DataFrame, column: str, key: str, values: list[str]) -> DataFrame:
    """Merge state that holds just a key for each value of ``column``, and text values without
    any content: it adds missing rows and changes no others."""
    nothing = [F.lit(None).cast("string").alias(c) for c in values]
    never = [F.lit(None).cast("struct<source: int, rank: bigint>").alias(f"o_{c}") for c in values]
    return rows.select(F.col(column).alias(key)).filter(F.col(key).isNotNull()).distinct().select(key, *nothing, *never)


def stored_sectors(sector_registry: DataFrame) -> DataFrame:
    """Stored sectors as merge state; among rows of one catid the larger id is newer."""
    rows = sector_registry.select("catid", "name", _order(STORED, F.col("sector_id")).alias("order"))
    return with_orders(rows, ["name"])


def sector_items(items: DataFrame) -> DataFrame:
    return items_of(items, "sector", with_keys=True)


def arriving_sectors(items: DataFrame) -> DataFrame:
    """Sector items with a catid, as merge state."""
    rows = sector_items(items).filter(F.col("catid").isNotNull())
    return with_orders(rows.select("catid", "name", _order(ITEM, F.col("seq")).alias("order")), ["name"])


def upsert_sectors(state: DataFrame, items: DataFrame) -> DataFrame:
    """Sectors keyed by catid; the name changes only when an item carries one.
    ``state`` has (catid, name, o_name) as made by ``stored_sectors`` or a previous
    merge; stored rows order before all items. The result has the same shape."""
    both = state.select("catid", "name", "o_name").unionByName(arriving_sectors(items))
    return merge_ordered(both.filter(F.col("catid").isNotNull()), ["catid"], ["name"])


def stored_edges(sector_registry: DataFrame, sector_links: DataFrame) -> DataFrame:
    """Stored links as (parent_catid, child_catid); the phantom parent gives NULL."""
    parents = sector_registry.select(F.col("sector_id").alias("parent_id"), F.col("catid").alias("parent_catid"))
    children = sector_registry.select(F.col("sector_id").alias("child_id"), F.col("catid").alias("child_catid"))
    return (sector_links.join(parents, "parent_id").join(children, "child_id")
            .filter(F.col("child_catid").isNotNull()).select("parent_catid", "child_catid"))


def arriving_edges(items: DataFrame) -> DataFrame:
    """Links carried by sector items: those with the key parent_catid, possibly null for a root."""
    linked = sector_items(items).filter(F.array_contains("keys", "parent_catid") & F.col("catid").isNotNull())
    return linked.select("parent_catid", F.col("catid").alias("child_catid"))


def merge_sector_edges(current: DataFrame, items: DataFrame) -> DataFrame:
    """Union of stored links and those of sector items; links are never removed."""
    return current.select("parent_catid", "child_catid").unionByName(arriving_edges(items)).distinct()


def stored_company_rows(company_registry: DataFrame, sector_registry: DataFrame) -> DataFrame:
    """Stored companies with their sector catid and an order (larger id is newer)."""
    sectors = sector_registry.select("sector_id", F.col("catid").alias("sector_catid"))
    return company_registry.join(sectors, "sector_id", "left").select(
        "stock_symbol", "name", "sector_catid", _order(STORED, F.col("company_id")).alias("order"))


def stored_companies(company_registry: DataFrame, sector_registry: DataFrame) -> DataFrame:
    """Stored companies as merge state."""
    return with_orders(stored_company_rows(company_registry, sector_registry), COMPANY_VALUES)


def company_items(items: DataFrame) -> DataFrame:
    return items_of(items, "company").select("stock_symbol", "name", "sector_catid",
                                             _order(ITEM, F.col("seq")).alias("order"))


def arriving_companies(items: DataFrame) -> DataFrame:
    """Company items with a symbol, as merge state."""
    return with_orders(company_items(items).filter(F.col("stock_symbol").isNotNull()), COMPANY_VALUES)


def upsert_companies(state: DataFrame, items: DataFrame) -> DataFrame:
    """Companies keyed by symbol; the newest non-NULL name and sector win. ``state``
    and the result carry per-column orders (see ``with_orders``)."""
    both = state.unionByName(arriving_companies(items)).filter(F.col("stock_symbol").isNotNull())
    return merge_ordered(both, ["stock_symbol"], COMPANY_VALUES)


def newest_stored_companies(company_registry: DataFrame, sector_registry: DataFrame) -> DataFrame:
    """Per symbol the stored row with the largest company_id, as it is (NULLs kept)."""
    stored = stored_company_rows(company_registry, sector_registry).filter(F.col("stock_symbol").isNotNull())
    newest = stored.groupBy("stock_symbol").agg(F.max_by(F.struct("name", "sector_catid"), "order").alias("v"))
    return newest.select("stock_symbol", F.col("v.name").alias("name"), F.col("v.sector_catid").alias("sector_catid"))


def change_log(old: DataFrame, new: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """(key, column, old_value, new_value) for every column whose value changed,
    NULL-safe; a key absent from ``old`` has old values NULL."""
    o = old.select(key, *[F.col(c).cast("string").alias(f"old_{c}") for c in columns])
    n = new.select(key, *[F.col(c).cast("string").alias(f"new_{c}") for c in columns])
    joined = n.join(o, key, "left")
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"old_{c}").alias("old_value"),
                               F.col(f"new_{c}").alias("new_value")) for c in columns])
    exploded = joined.select(key, F.explode(pairs).alias("c"))
    return exploded.filter(~F.col("c.old_value").eqNullSafe(F.col("c.new_value"))).select(
        key, "c.column", "c.old_value", "c.new_value")


def summary_items(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Financial statement items keyed by (stock_symbol, duration, period_end), and
    items lacking a key part."""
    rows = items_of(items, "financial_statement").withColumn("period_end", parse_iso_prefix(F.col("period_ending")))
    has_key = F.col("stock_symbol").isNotNull() & F.col("duration").isNotNull() & F.col("period_end").isNotNull()
    return rows.filter(has_key), rows.filter(~has_key)


def arriving_summaries(items: DataFrame) -> DataFrame:
    """Statement items with a full key, as merge state."""
    keyed, _ = summary_items(items)
    return with_orders(keyed.select(*SUMMARY_KEY, *SUMMARY_VALUES, F.col("seq").alias("order")), SUMMARY_VALUES)


def upsert_summary_financials(state: DataFrame | None, items: DataFrame) -> DataFrame:
    """Fold partial statement items into one summary row per key; every field takes the
    value of the newest item that has it non-NULL. ``state`` and the result carry
    per-column orders (see ``with_orders``)."""
    arriving = arriving_summaries(items)
    both = arriving if state is None else state.select(*arriving.columns).unionByName(arriving)
    return merge_ordered(both, SUMMARY_KEY, SUMMARY_VALUES)


# Rows of one key are put in order range by range, so that a company with very many items does
# not fill one task.
RANGE = 1 << 16


def _beside(rows: DataFrame, key: list[str], value: str, name: str, ahead: bool = False) -> DataFrame:
    """``rows`` with ``name``: the ``value`` of the same key's previous row by seq, or of its next
    one. The value must not be NULL."""
    shift, edge = (F.lead, F.min_by) if ahead else (F.lag, F.max_by)
    ranged = rows.withColumn("range", F.floor(F.col("seq") / RANGE))
    edges = ranged.groupBy(*key, "range").agg(edge(value, "seq").alias("edge"))
    edges = edges.withColumn("edge", shift("edge").over(Window.partitionBy(*key).orderBy("range")))
    inside = shift(value).over(Window.partitionBy(*key, "range").orderBy("seq"))
    return (ranged.withColumn(name, inside).join(edges, [*key, "range"])
            .withColumn(name, F.coalesce(name, "edge")).drop("range", "edge"))


def attribute_history(stored: DataFrame, items: DataFrame) -> DataFrame:
    """Every value that a company's name and sector held, with the seq of the item that brought it
    and of the one that replaced it. ``stored`` are companies as they stood before all items."""
    before = merge_ordered(stored.filter(F.col("stock_symbol").isNotNull()), ["stock_symbol"], COMPANY_VALUES)
    rows = before.select("stock_symbol", *COMPANY_VALUES, F.lit(-1).cast("bigint").alias("seq")).unionByName(
        items_of(items, "company").filter(F.col("stock_symbol").isNotNull()).select("stock_symbol", *COMPANY_VALUES, "seq"))
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in COMPANY_VALUES]))
    given = rows.select("stock_symbol", "seq", pairs.alias("p")).select("stock_symbol", "p.column", "p.value", "seq").filter(
        F.col("value").isNotNull())
    key = ["stock_symbol", "column"]
    given = given.groupBy(*key, "seq").agg(F.max("value").alias("value"))
    changes = _beside(given, key, "value", "previous").filter(~F.col("value").eqNullSafe(F.col("previous")))
    return _beside(changes, key, "seq", "to_seq", ahead=True).select(
        *key, "value", F.when(F.col("seq") >= 0, F.col("seq")).alias("from_seq"), "to_seq")
