"""Prices against what companies earn, and how prices moved: valuation, sectors and risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAILING_QUARTERS = 4


def year_before(day: Column) -> Column:
    """The same calendar day a year earlier; 28 February for 29 February."""
    return F.add_months(day, -12)


def _as_of(days: DataFrame, states: DataFrame, columns: list[str]) -> DataFrame:
    """``days`` (stock_symbol, date, ...) with ``columns`` of the company's latest row of ``states``
    (stock_symbol, since, ...) from no later than the date. Both are put in one order per company,
    which holds one row per trading day and report, and the last state is carried forward."""
    state = F.struct(*columns)
    marks = states.select("stock_symbol", F.col("since").alias("date"), state.alias("state"))
    w = Window.partitionBy("stock_symbol").orderBy("date", "is_day").rowsBetween(Window.unboundedPreceding, 0)
    both = days.withColumn("is_day", F.lit(1)).unionByName(marks.withColumn("is_day", F.lit(0)), allowMissingColumns=True)
    carried = both.withColumn("state", F.last("state", ignorenulls=True).over(w)).filter("is_day = 1")
    return carried.select(*days.columns, *[F.col(f"state.{c}").alias(c) for c in columns])


def trailing_eps(quarters: DataFrame) -> DataFrame:
    """From (stock_symbol, period_end, eps), one row per company and quarter: the sum of the four
    latest quarters as of its end, and the end of the earliest of them; NULL with fewer than four."""
    w = Window.partitionBy("stock_symbol").orderBy("period_end")
    four = w.rowsBetween(1 - TRAILING_QUARTERS, 0)
    whole = F.count(F.lit(1)).over(four) == TRAILING_QUARTERS
    return quarters.select("stock_symbol", F.col("period_end").alias("since"),
                           F.when(whole, F.round(F.sum("eps").over(four), 6)).alias("trailing_eps"),
                           F.min("period_end").over(four).alias("earliest"))


def latest_share_counts(share_counts: DataFrame) -> DataFrame:
    """Per company and quarter the share count that was reported last."""
    return share_counts.filter(F.col("shares").isNotNull() & F.col("stock_symbol").isNotNull()).groupBy(
        "stock_symbol", F.col("period_end").alias("since")).agg(F.max_by("shares", "seq").alias("shares_outstanding"))


def value_companies(prices: DataFrame, quarters: DataFrame, share_counts: DataFrame) -> DataFrame:
    """Per company and trading day the price-earnings ratio on the EPS of the last four quarters,
    and the market value. Four quarters that reach back a year or more leave a gap: no ratio."""
    days = prices.select("stock_symbol", "date", "close")
    rows = _as_of(days, trailing_eps(quarters), ["trailing_eps", "earliest"])
    rows = _as_of(rows, latest_share_counts(share_counts), ["shares_outstanding"])
    eps = F.when(F.col("earliest") > year_before(F.col("date")), F.col("trailing_eps"))
    return rows.withColumn("trailing_eps", eps).select(
        "stock_symbol", "date", "close", "trailing_eps",
        F.when(F.col("trailing_eps") > 0, F.col("close") / F.col("trailing_eps")).alias("price_earnings"),
        "shares_outstanding", (F.col("close") * F.col("shares_outstanding")).alias("market_value"))


def close_returns(prices: DataFrame) -> DataFrame:
    """(stock_symbol, date, previous, close, change) for days with an earlier close above 0."""
    w = Window.partitionBy("stock_symbol").orderBy("date")
    rows = prices.select("stock_symbol", "date", F.lag("close").over(w).alias("previous"), "close")
    return rows.filter(F.col("previous") > 0).withColumn("change", F.col("close") / F.col("previous") - 1)


def sector_performance(returns: DataFrame, registry: DataFrame, under: DataFrame) -> DataFrame:
    """Mean return, advancers and decliners per sector and day, from ``close_returns`` and the
    companies under each sector (``companies_under_sector``).

    Companies in exactly the same set of sectors are added up first, once per day. Those partial
    sums are what is dealt to the sectors, so a sector that holds a third of all companies gets
    one row per set and day, not one per company. A symbol stored under two ids is in the sectors
    of both, once in each."""
    symbols = registry.filter(F.col("stock_symbol").isNotNull()).select("company_id", "stock_symbol")
    sets = (under.join(symbols, "company_id").groupBy("stock_symbol")
            .agg(F.sort_array(F.collect_set("sector_id")).alias("sectors")))
    up, down = F.col("close") > F.col("previous"), F.col("close") < F.col("previous")
    partial = returns.join(sets, "stock_symbol").groupBy("sectors", "date").agg(
        F.count(F.lit(1)).alias("companies"), F.count_if(up).alias("advancers"), F.count_if(down).alias("decliners"),
        F.sum("change").alias("change"))
    return partial.select(F.explode("sectors").alias("sector_id"), "date", "companies", "advancers", "decliners", "change") \
        .groupBy("sector_id", "date").agg(
            F.sum("companies").alias("companies"), F.sum("advancers").alias("advancers"),
            F.sum("decliners").alias("decliners"), (F.sum("change") / F.sum("companies")).alias("mean_return"))


def rate_risk(prices: DataFrame) -> DataFrame:
    """Per company the number and spread of its returns, how they follow the mean return of all
    companies, and the worst fall from an earlier peak."""
    returns = close_returns(prices)
    market = returns.groupBy("date").agg(F.avg("change").alias("market"))
    # covar_pop of equal values can leave a rounding rest; equal values have no variance.
    variance = F.when(F.min("market") != F.max("market"), F.var_pop("market"))
    rated = returns.join(market, "date").groupBy("stock_symbol").agg(
        F.count(F.lit(1)).alias("returns"),
        F.when(F.count(F.lit(1)) > 1, F.stddev_samp("change")).alias("volatility"),
        (F.covar_pop("change", "market") / variance).alias("beta"))
    peak = F.max("close").over(Window.partitionBy("stock_symbol").orderBy("date"))
    falls = prices.select("stock_symbol", "close", peak.alias("peak")).filter(F.col("peak") > 0).groupBy(
        "stock_symbol").agg(F.max(1 - F.col("close") / F.col("peak")).alias("max_drawdown"))
    return rated.join(falls, "stock_symbol", "left")


def growth(financials: DataFrame) -> DataFrame:
    """Growth of each company period over the one in the same month of the year before.

    A company's periods are looked up by their month, so a missing year is not bridged; of several
    periods in that month the latest counts."""
    key = ["stock_symbol", "duration"]
    fields = {"total_revenue": "revenue_growth", "net_income": "net_income_growth",
              "net_operating_cash_flow": "operating_cash_flow_growth"}
    rows = financials.select(*key, "period_end", F.trunc("period_end", "month").alias("month"),
                             *[F.try_element_at("values", F.lit(f)).alias(f) for f in fields])
    bases = rows.groupBy(*key, F.add_months("month", 12).alias("month")).agg(
        F.max_by(F.struct("period_end", *fields), "period_end").alias("base"))
    joined = rows.join(bases, [*key, "month"], "left")
    return joined.select(*key, "period_end", F.col("base.period_end").alias("base_period_end"), *[
        ((F.col(f) - F.col(f"base.{f}")) / F.nullif(F.abs(f"base.{f}"), F.lit(0.0))).alias(name)
        for f, name in fields.items()])
