"""Jobs over price CSV pages and parsed price lines."""

from __future__ import annotations

from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finstat.operators import prices as ops
from finstat.plans.company_store import open_store
from finstat.sources import KeyedTable, Store, default_store, read_input, read_pages, read_price_csv, read_table
from finstat.sources.keyed import one_per_key
from finstat.sources.store import checkpoint_root


def _price_rows(spark, folder):
    return read_input(spark, folder, "price_rows")


def read_price_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Price CSV bodies of fetched pages split into positional lines."""
    return read_price_csv(read_pages(spark, folder))


def clean_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Typed price lines; malformed ones are written as bad_price rejects."""
    good, rejects = ops.clean_prices(_price_rows(spark, folder))
    default_store(spark, "clean_prices").publish("rejects", rejects)
    return good


def upsert_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed price table from all parsed price lines, newest line per day winning.
    The store's company table gains the companies that it lacks; malformed lines are rejects."""
    return _load_prices(spark, folder, "upsert_prices", _price_rows(spark, folder))


def _load_prices(spark, folder, job: str, price_rows: DataFrame) -> DataFrame:
    """Type the lines once (kept for all writes; lost blocks are recomputed) and bring the
    prices, companies and rejects of the job's store up to date."""
    store = open_store(spark, folder, default_store(spark, job))
    typed = ops.typed_lines(price_rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, rejects = ops.split_lines(typed)
        store.load_prices(good)
        price_rejects(store.store).update(rejects)
    finally:
        typed.unpersist()
    return store.prices.read().select(*ops.PRICE_COLUMNS)


def price_rejects(store: Store) -> KeyedTable:
    """Malformed price lines, each distinct line once."""
    return KeyedTable(store, "price_rejects", one_per_key("seq", "line_no"))


def price_load(spark: SparkSession, folder: str) -> DataFrame:
    """Daily prices from fetched price CSV pages into the keyed price table."""
    return _load_prices(spark, folder, "price_load", read_price_csv(read_pages(spark, folder)))


def price_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every price value that a later fetch revised for the same company and day."""
    good, _ = ops.clean_prices(_price_rows(spark, folder))
    return ops.price_change_log(good)


def number_symbols(stubs: DataFrame, last: int) -> DataFrame:
    """``stubs`` with a company_id counted up from ``last`` in order of their symbols. Ranges of
    symbols are numbered side by side, each from where the ranges before it end."""
    checkpoint_root(stubs.sparkSession)
    ranges = stubs.repartitionByRange("stock_symbol").withColumn("range", F.spark_partition_id()).checkpoint()
    sizes = sorted(ranges.groupBy("range").count().collect())
    starts = accumulate((n for _, n in sizes), initial=last)
    before = stubs.sparkSession.createDataFrame(
        [(part, start) for (part, _), start in zip(sizes, starts)], "range int, before long")
    place = F.row_number().over(Window.partitionBy("range").orderBy("stock_symbol"))
    return (ranges.withColumn("place", place).join(F.broadcast(before), "range")
            .withColumn("company_id", F.col("before") + F.col("place")).drop("range", "place", "before"))


def ensure_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stub companies for symbols that price lines reference but the company table lacks. They
    join that table with new ids; it starts as the registry and lives on in the store, so a
    second run finds nothing to add."""
    store = default_store(spark, "ensure_keys")
    companies = KeyedTable(store, "companies", one_per_key("company_id"))
    if not companies.exists():
        companies.update(read_table(spark, folder))
    known = companies.read()
    store.publish("company_stubs", ops.missing_symbols(_price_rows(spark, folder), known))
    stubs = store.read("company_stubs")
    last = known.agg(F.coalesce(F.max("company_id"), F.lit(0))).first()[0]
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in known.schema if f.name not in ("company_id", "stock_symbol")]
    companies.update(number_symbols(stubs, last).select("company_id", "stock_symbol", *nothing))
    return stubs


def price_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Daily close-to-close returns per company from the keyed price table; the first
    day of a company has no previous close and no return."""
    good, _ = ops.clean_prices(_price_rows(spark, folder))
    return ops.daily_returns(ops.latest_prices(good))


def company_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored company joined to its daily prices (a symbol under two ids twice)."""
    good, _ = ops.clean_prices(_price_rows(spark, folder))
    prices = ops.latest_prices(good)
    registry = read_table(spark, folder).select("company_id", "stock_symbol")
    return registry.join(prices, "stock_symbol").select(
        "company_id", "stock_symbol", "date", "open", "high", "low", "close", "volume")
