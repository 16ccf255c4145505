"""Streaming loads: prices from price lines, financials from landed statements, and
every target table from the crawl item stream."""

from __future__ import annotations

from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finstat import schemas
from finstat.operators import financials as fin
from finstat.operators import prices as pr
from finstat.operators import statements as st
from finstat.operators.rejects import as_rejects
from finstat.operators.relations import resolve_companies
from finstat.plans.company_store import CompanyStore, open_store
from finstat.plans.prices import price_rejects
from finstat.sources import KeyedTable, Store, default_store, read_table
from finstat.sources.keyed import one_per_key
from finstat.sources.store import _jpath
from finstat.sources.tables import table_path


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the files of one input table under its declared schema."""
    path = table_path(folder, name)
    fs, p = _jpath(spark, path)
    reader = spark.readStream.schema(schemas.INPUTS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def run_batches(stream: DataFrame, store: Store, name: str, apply: Callable[[DataFrame], None]) -> None:
    """Run ``apply`` for every micro-batch until the input is consumed. A batch that a stop cut
    short runs again, so ``apply`` must bear repetition."""
    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            apply(batch)
        finally:
            batch.unpersist()
    query = (stream.writeStream.foreachBatch(each)
             .option("checkpointLocation", store.path(f"_checkpoints/{name}"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_price_upserts(spark: SparkSession, folder: str, store: Store | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the price table current from price lines read as a stream."""
    store = store or default_store(spark, "stream_price_upserts")
    prices, rejects = CompanyStore(store).prices, price_rejects(store)

    def apply(batch: DataFrame) -> None:
        good, bad = pr.clean_prices(batch)
        prices.update(good)
        rejects.update(bad)

    run_batches(read_stream(spark, folder, "price_rows", max_files_per_trigger), store, "prices", apply)
    return _final_prices(prices)


def _final_prices(prices: KeyedTable) -> DataFrame:
    if not prices.exists():
        return prices.store.spark.createDataFrame([], schemas.PRICES)
    return prices.read().select(*pr.PRICE_COLUMNS)


def stream_statement_merge(spark: SparkSession, folder: str, store: Store | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge landed statements (stored statement types) into the financials table as
    they arrive; invalid or unresolved documents go to rejects."""
    store = store or default_store(spark, "stream_statement_merge")
    registry = read_table(spark, folder)
    merged = KeyedTable(store, "financials_state", fin.merge_candidates)
    rejected = KeyedTable(store, "rejects", one_per_key("seq"))

    def apply(batch: DataFrame) -> None:
        typed = batch.filter(F.col("doc_type").isNotNull())
        checked = st.checked_documents(typed)
        accepted = checked.filter(F.col("reason").isNull())
        resolved = resolve_companies(accepted, registry)
        status = accepted.select("seq", "stock_symbol", "t_data", "period_ending_key", "mult", "duration",
                                 "doc_type").join(resolved.select("stock_symbol", "status"), "stock_symbol", "left")
        matched = status.filter(F.col("status") == "matched")
        periods = st.document_periods(matched, ["seq", "stock_symbol", "duration", "doc_type"])
        merged.update(fin.statement_candidates(periods))
        invalid = checked.filter(F.col("reason").isNotNull()).select("seq", "stock_symbol", "reason")
        unresolved = status.filter(F.coalesce(F.col("status"), F.lit("unknown_company")) != "matched").select(
            "seq", "stock_symbol", F.coalesce(F.col("status"), F.lit("unknown_company")).alias("reason"))
        rejected.update(as_rejects(invalid.unionByName(unresolved), "stream_statement_merge", "reason"))

    run_batches(read_stream(spark, folder, "raw_statements", max_files_per_trigger), store, "financials", apply)
    if not merged.exists():
        return spark.createDataFrame([], "stock_symbol string, duration int, period_end date, quarter int, "
                                         "values map<string,double>")
    state = merged.read()
    store.publish("financials", fin.wide_financials(state))
    return fin.as_financials(state)


def stream_ingest(spark: SparkSession, folder: str, store: Store | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the item stream into every table of the company store and return the price table
    built from price items."""
    store = store or default_store(spark, "stream_ingest")
    companies = open_store(spark, folder, store)
    run_batches(read_stream(spark, folder, "crawl_items", max_files_per_trigger), store, "items", companies.load)
    return _final_prices(companies.prices)
