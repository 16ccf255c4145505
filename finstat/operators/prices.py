"""Daily prices: typing of parsed CSV lines, the keyed price table and its revisions.

The price table is keyed by (stock_symbol, date). A later fetch of a symbol overlaps
and revises earlier days, so every value comes from the newest line: the highest
``seq`` (fetch), then the highest ``line_no``. The newest line per key is found with
``max_by`` in a hash aggregate, which combines partially inside each map task before
the shuffle; a symbol with a huge share of the lines therefore sends at most one row
per day and task, and identical replayed lines collapse without a separate dedup pass.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finstat.functions.order import packed_order
from finstat.functions import parse_short_dmy, parse_decimal, ustrip

PRICE_FIELDS = ["open", "high", "low", "close"]
PRICE_COLUMNS = ["stock_symbol", "date", *PRICE_FIELDS, "volume"]
_VOLUME = r"^\d+\z"


def is_volume(text: Column) -> Column:
    """Whether a text is a whole number of shares that a bigint can hold."""
    return F.coalesce(text.rlike(_VOLUME), F.lit(False)) & text.try_cast("bigint").isNotNull()


def typed_lines(price_rows: DataFrame) -> DataFrame:
    """Every non-header line with its texts, its typed values (NULL where malformed) and whether
    all of them are well-formed, as ``ok``."""
    texts = ["date", *PRICE_FIELDS, "volume"]
    trimmed = price_rows.select("seq", "line_no", "stock_symbol", *[ustrip(F.col(c)).alias(f"{c}_text") for c in texts])
    body = trimmed.filter(F.col("date_text").isNull() | (F.col("date_text") != "Date"))
    typed = body.select(
        "*", parse_short_dmy(F.col("date_text")).alias("date"),
        *[parse_decimal(F.col(f"{c}_text")).alias(c) for c in PRICE_FIELDS],
        F.when(F.col("volume_text").rlike(_VOLUME), F.col("volume_text").try_cast("bigint")).alias("volume"))
    return typed.withColumn("ok", functools.reduce(Column.__and__, [F.col(c).isNotNull() for c in texts]))


def split_lines(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good lines and ``bad_price`` rejects of ``typed_lines`` output."""
    good = typed.filter("ok").select("seq", "line_no", "stock_symbol", "date", *PRICE_FIELDS, "volume")
    bad = typed.filter(~F.col("ok"))
    texts = ["date_text"] + [f"{c}_text" for c in PRICE_FIELDS + ["volume"]]
    detail = F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in texts])
    rejects = bad.select(F.lit("clean_prices").alias("job"), "stock_symbol", "seq", "line_no",
                         F.lit("bad_price").alias("reason"), detail.alias("detail"))
    return good, rejects


def clean_prices(price_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed price lines (header lines dropped) and malformed lines as ``bad_price``."""
    return split_lines(typed_lines(price_rows))


def latest_prices_with_order(lines: DataFrame) -> DataFrame:
    """As ``latest_prices`` but keeping the winning (seq, line_no), so that a later merge
    can tell whether a stored row is newer than an arriving one."""
    newest = packed_order((F.col("seq"), 19), (F.col("line_no"), 10))
    return lines.withColumn("newest", newest).groupBy("stock_symbol", "date").agg(
        *[F.max_by(c, "newest").alias(c) for c in PRICE_FIELDS + ["volume", "seq", "line_no"]])


def latest_prices(lines: DataFrame) -> DataFrame:
    """One row per (stock_symbol, date) with all values from the newest line."""
    return latest_prices_with_order(lines).drop("seq", "line_no")


def price_change_log(lines: DataFrame) -> DataFrame:
    """Every value a later line revised for the same company and day.

    Lines of one (stock_symbol, date) are ordered by (seq, line_no) and each is compared
    with the line before it; identical replayed lines produce nothing."""
    w = Window.partitionBy("stock_symbol", "date").orderBy("seq", "line_no")
    cols = PRICE_FIELDS + ["volume"]
    prev = lines.select("stock_symbol", "date", "seq", "line_no",
                        *[F.col(c).cast("double").alias(c) for c in cols],
                        *[F.lag(F.col(c).cast("double")).over(w).alias(f"prev_{c}") for c in cols],
                        F.lag("seq").over(w).isNotNull().alias("has_prev"))
    changes = prev.filter("has_prev").select(
        "stock_symbol", "date", "seq", "line_no",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"prev_{c}").alias("old_value"),
                                     F.col(c).alias("new_value")) for c in cols])).alias("c"))
    return changes.filter(~F.col("c.old_value").eqNullSafe(F.col("c.new_value"))).select(
        "stock_symbol", "date", "seq", "line_no", F.col("c.column").alias("column"),
        F.col("c.old_value").alias("old_value"), F.col("c.new_value").alias("new_value"))


def daily_returns(prices: DataFrame) -> DataFrame:
    """Close-to-close return of each company's trading day against its previous one.

    The window runs over one company's keyed price table, at most one row per calendar
    day, so its size is bounded by the company's trading history, however many times
    the prices were fetched. A day whose previous close is 0 has no return."""
    w = Window.partitionBy("stock_symbol").orderBy("date")
    prev_close = F.lag("close").over(w)
    prev_date = F.lag("date").over(w)
    return prices.select(
        "stock_symbol", "date", "close", prev_date.alias("previous_date"), prev_close.alias("previous_close"),
        F.try_divide(F.col("close") - prev_close, F.nullif(prev_close, F.lit(0.0))).alias("daily_return"))


def missing_symbols(symbols: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct non-NULL symbols that no registry row carries: the stub companies to add."""
    wanted = symbols.select("stock_symbol").filter(F.col("stock_symbol").isNotNull()).distinct()
    known = registry.select("stock_symbol").filter(F.col("stock_symbol").isNotNull())
    return wanted.join(known, "stock_symbol", "left_anti")
