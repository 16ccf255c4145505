"""The crawl item stream: routing by record kind and typed payloads per kind.

Each item is a JSON payload with a kind. Payloads are parsed with ``from_json`` under
a declared schema per kind; a field that is absent, an explicit JSON null, or of the
wrong JSON type is NULL, and NULL never overwrites a stored value in the merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finstat.functions import is_decimal, parse_decimal, parse_iso_prefix
from finstat.operators.prices import PRICE_FIELDS, is_volume
from finstat.vocabulary import SUMMARY_AMOUNTS, MULTIPLIERS

KINDS = ["sector", "company", "financial_statement", "eps_summary", "historic_price", "raw_statement"]

PAYLOADS = {
    "sector": "catid string, name string, parent_catid string",
    "company": "stock_symbol string, name string, sector_catid string",
    "financial_statement": "stock_symbol string, duration int, period_ending string, "
                           + ", ".join(f"{c} double" for c in SUMMARY_AMOUNTS + MULTIPLIERS + ["eps"]),
    "eps_summary": "stock_symbol string, duration int, period_ending string, eps double",
    "historic_price": "stock_symbol string, date string, open string, high string, low string, "
                      "close string, volume string",
    "raw_statement": "stock_symbol string, duration int, period_ending_key string, mult double, "
                     "data map<string, array<string>>",
}


def is_json_object(payload) -> F.Column:
    """True when the payload is exactly one JSON object: without text after it, without a
    second one, and with double quotes."""
    alone = F.concat(F.lit("["), payload, F.lit("]"))
    return (F.json_object_keys(payload).isNotNull() & F.try_parse_json(alone).isNotNull()
            & F.coalesce(F.json_array_length(alone) == 1, F.lit(False)))


def with_route(items: DataFrame) -> DataFrame:
    """``items`` with their route: the kind when it is known and the payload is a JSON object,
    else 'rejects' with reason 'unknown_kind' (checked first) or 'bad_payload'."""
    known = F.coalesce(F.col("kind").isin(*KINDS), F.lit(False))
    readable = F.coalesce(is_json_object(F.col("payload")), F.lit(False))
    reason = F.when(~known, "unknown_kind").when(~readable, "bad_payload")
    return items.withColumn("reason", reason).withColumn(
        "route", F.when(F.col("reason").isNull(), F.col("kind")).otherwise("rejects"))


def route_items(items: DataFrame) -> DataFrame:
    """Route of every item, see ``with_route``."""
    return with_route(items).select("seq", "kind", "route", "reason")


def items_of(items: DataFrame, kind: str, with_keys: bool = False) -> DataFrame:
    """Items of one kind with a JSON-object payload, parsed into columns. With
    ``with_keys`` also ``keys``, the payload's top-level keys, to tell an absent key
    from an explicit null (this costs one more parse, so only sector items ask)."""
    rows = items.filter((F.col("kind") == kind) & is_json_object(F.col("payload")))
    keys = [F.json_object_keys("payload").alias("keys")] if with_keys else []
    return rows.select("seq", *keys, F.from_json("payload", PAYLOADS[kind], {"allowNonNumericNumbers": "false"}).alias("p")).select(
        "seq", *(["keys"] if with_keys else []), "p.*")


def raw_statement_items(items: DataFrame) -> DataFrame:
    """Raw statement items in the layout of the landed document store (no stored type)."""
    rows = items_of(items, "raw_statement")
    return rows.select("seq", "stock_symbol", "duration", F.lit(None).cast("int").alias("doc_type"),
                       "period_ending_key", "mult", "data")


def split_eps_summaries(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """EPS summary items with a full key and a numeric EPS (seq, key, eps), and the others."""
    eps = items_of(items, "eps_summary").withColumn("period_end", parse_iso_prefix(F.col("period_ending")))
    rows = eps.select("seq", "stock_symbol", "duration", "period_end", "eps")
    whole = (F.col("stock_symbol").isNotNull() & F.col("duration").isNotNull()
             & F.col("period_end").isNotNull() & F.col("eps").isNotNull())
    return rows.filter(whole), rows.filter(~whole)


def eps_summaries(items: DataFrame) -> DataFrame:
    """EPS summary items with a full key and a numeric EPS."""
    return split_eps_summaries(items)[0]


def historic_prices(items: DataFrame) -> DataFrame:
    """Price items without header records, typed, each with a ``reason`` if it can't be stored:
    'bad_price' for malformed values, 'missing_key' without a symbol."""
    rows = items_of(items, "historic_price")
    rows = rows.filter(F.col("date").isNull() | (F.col("date") != "Date"))
    day = parse_iso_prefix(F.col("date"))
    ok = day.isNotNull() & is_volume(F.col("volume"))
    for c in PRICE_FIELDS:
        ok = ok & is_decimal(F.col(c))
    reason = F.when(~ok, "bad_price").when(F.col("stock_symbol").isNull(), "missing_key")
    return rows.withColumn("reason", reason).select(
        "stock_symbol", F.when(ok, day).alias("date"), *[F.when(ok, parse_decimal(F.col(c))).alias(c) for c in PRICE_FIELDS],
        F.when(ok, F.col("volume").try_cast("bigint")).alias("volume"), "seq", F.lit(0).alias("line_no"), "reason")


def latest_eps(items: DataFrame) -> DataFrame:
    """The newest EPS summary per (stock_symbol, duration, period_end)."""
    return eps_summaries(items).groupBy("stock_symbol", "duration", "period_end").agg(
        F.max_by("eps", "seq").alias("eps"))
