"""Jobs that set prices against earnings and against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finstat.operators import merge as mg
from finstat.operators import prices as pr
from finstat.operators import valuation as ops
from finstat.operators.relations import companies_under_sector, sector_closure
from finstat.plans.extraction import eps_history
from finstat.plans.financials import financials_transfer, summary_measures
from finstat.sources import default_store, read_input, read_table

ANNUAL_COLUMNS = ["sales", "gross_margin", "net_margin", "cash_to_debt_ratio", "net_cash", "foolish_flow_ratio",
                  "cash_king_margin"]


def _prices(spark: SparkSession, folder: str) -> DataFrame:
    return pr.latest_prices(pr.clean_prices(read_input(spark, folder, "price_rows"))[0]).filter(
        F.col("stock_symbol").isNotNull())


def _valuation(spark: SparkSession, folder: str, prices: DataFrame) -> DataFrame:
    return ops.value_companies(prices, eps_history(spark, folder), read_input(spark, folder, "share_counts"))


def company_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Price-earnings ratio and market value of each company on each trading day, to tell dear
    companies from cheap ones."""
    return _valuation(spark, folder, _prices(spark, folder))


def sector_performance(spark: SparkSession, folder: str) -> DataFrame:
    """How each sector did on each trading day, its sub-sectors included."""
    registry = read_table(spark, folder)
    under = companies_under_sector(registry, sector_closure(read_input(spark, folder, "sector_links")))
    return ops.sector_performance(ops.close_returns(_prices(spark, folder)), registry, under)


def company_risk(spark: SparkSession, folder: str) -> DataFrame:
    """How much each company's price varies, with the market and on its own."""
    return ops.rate_risk(_prices(spark, folder))


def financial_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Growth of revenue, net income and operating cash flow over the year before."""
    return ops.growth(financials_transfer(spark, folder))


def company_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per company: sector, latest valuation, the year's price range and the latest
    annual measures."""
    sectors, items = read_input(spark, folder, "sector_registry"), read_input(spark, folder, "crawl_items")
    companies = mg.upsert_companies(mg.stored_companies(read_table(spark, folder), sectors), items)
    names = mg.upsert_sectors(mg.stored_sectors(sectors), items).select(
        F.col("catid").alias("sector_catid"), F.col("name").alias("sector_name"))
    store = default_store(spark, "company_overview")
    store.publish("prices", _prices(spark, folder))
    prices = store.read("prices")
    last_days = prices.groupBy("stock_symbol").agg(F.max("date").alias("date"), F.max_by("close", "date").alias("close"))
    latest = _valuation(spark, folder, last_days).select(
        "stock_symbol", F.col("date").alias("price_date"), "close", "price_earnings", "market_value")
    recent = prices.join(latest.select("stock_symbol", "price_date"), "stock_symbol").filter(
        F.col("date") > ops.year_before(F.col("price_date"))).groupBy("stock_symbol").agg(
        F.max("high").alias("year_high"), F.min("low").alias("year_low"))
    annual = summary_measures(spark, folder).filter("duration = 2").groupBy("stock_symbol").agg(
        F.max("period_end").alias("annual_period_end"), F.max_by(F.struct(*ANNUAL_COLUMNS), "period_end").alias("a"))
    joined = companies.select("stock_symbol", "name", "sector_catid").join(names, "sector_catid", "left")
    for part in (latest, recent, annual):
        joined = joined.join(part, "stock_symbol", "left")
    return joined.select("stock_symbol", "name", "sector_name", "price_date", "close", "price_earnings",
                         "market_value", "year_high", "year_low", "annual_period_end", *[f"a.{c}" for c in ANNUAL_COLUMNS])
