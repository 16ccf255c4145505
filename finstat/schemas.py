"""Declared schemas of the input tables and of the tables the jobs write.

Inputs are always read under these schemas, never inferred: a file whose types do
not match fails the read instead of silently changing column types.
"""

from pyspark.sql import types as T

from finstat.vocabulary import SUMMARY_AMOUNTS, MULTIPLIERS

STATEMENT_DATA = T.MapType(T.StringType(), T.ArrayType(T.StringType()))

FETCHED_PAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("stock_symbol", T.StringType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("doc_type", T.IntegerType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

RAW_STATEMENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("stock_symbol", T.StringType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("doc_type", T.IntegerType()),
    T.StructField("period_ending_key", T.StringType()),
    T.StructField("mult", T.DoubleType()),
    T.StructField("data", STATEMENT_DATA),
    T.StructField("landed_at", T.TimestampType()),
])

PRICE_ROWS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("stock_symbol", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("open", T.StringType()),
    T.StructField("high", T.StringType()),
    T.StructField("low", T.StringType()),
    T.StructField("close", T.StringType()),
    T.StructField("volume", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

CRAWL_ITEMS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("emitted_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

COMPANY_REGISTRY = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("stock_symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sector_id", T.LongType()),
    T.StructField("industry_id", T.LongType()),
])

SECTOR_REGISTRY = T.StructType([
    T.StructField("sector_id", T.LongType()),
    T.StructField("catid", T.StringType()),
    T.StructField("name", T.StringType()),
])

SECTOR_LINKS = T.StructType([
    T.StructField("link_id", T.LongType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("child_id", T.LongType()),
])

SHARE_COUNTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("stock_symbol", T.StringType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("shares", T.LongType()),
    T.StructField("reported_at", T.TimestampType()),
])

INPUTS = {
    "fetched_pages": FETCHED_PAGES,
    "raw_statements": RAW_STATEMENTS,
    "price_rows": PRICE_ROWS,
    "crawl_items": CRAWL_ITEMS,
    "company_registry": COMPANY_REGISTRY,
    "sector_registry": SECTOR_REGISTRY,
    "sector_links": SECTOR_LINKS,
    "share_counts": SHARE_COUNTS,
}

# Bad rows of every job: which job, which document or line, and why.
REJECTS = "job string, stock_symbol string, seq bigint, reason string, detail string"

PRICES = "stock_symbol string, date date, open double, high double, low double, close double, volume bigint"

REQUESTS = "url string, kind string, stock_symbol string, duration int, doc_type int, page int"

SUMMARY = T.StructType(
    [T.StructField("stock_symbol", T.StringType()), T.StructField("duration", T.IntegerType()),
     T.StructField("period_end", T.DateType())]
    + [T.StructField(f, T.DoubleType()) for f in SUMMARY_AMOUNTS + MULTIPLIERS + ["eps"]])
