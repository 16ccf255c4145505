"""Declared-schema scans of the input tables.

Each input is one Parquet dataset named after the table under a folder given by the
caller. Reading under a declared schema lets Spark prune columns and push filters to
the Parquet scan, and makes a type mismatch fail instead of being inferred.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finstat import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table under its declared schema; a file that lacks a declared column is an
    error, not a column of NULLs."""
    path, declared = table_path(folder, name), schemas.INPUTS[name]
    missing = set(declared.names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{name}: missing columns {', '.join(sorted(missing))} in {path}")
    return spark.read.schema(declared).parquet(path)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched pages with their request context, all rows and values unchanged."""
    return read_input(spark, folder, "fetched_pages").select(
        "seq", "url", "kind", "stock_symbol", "duration", "doc_type", "page", "body")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Landed raw statement documents, nothing deduplicated."""
    return read_input(spark, folder, "raw_statements").select(
        "seq", "stock_symbol", "duration", "doc_type", "period_ending_key", "mult", "data")


def read_table(spark: SparkSession, source: str, table: str = "company_registry",
               jdbc_properties: dict | None = None, num_partitions: int = 8) -> DataFrame:
    """The stored company table from Parquet or, for a 'jdbc:' source, a relational
    database read in parallel ranges of company_id."""
    columns = ["company_id", "stock_symbol", "name", "sector_id", "industry_id"]
    if source.startswith("jdbc:"):
        props = dict(jdbc_properties or {})
        bounds = spark.read.jdbc(source, f"(SELECT MIN(company_id) AS lo, MAX(company_id) AS hi FROM {table}) b",
                                 properties=props).first()
        if bounds is None or bounds[0] is None:
            df = spark.read.jdbc(source, table, properties=props)
        else:
            df = spark.read.jdbc(source, table, column="company_id", lowerBound=int(bounds[0]),
                                 upperBound=int(bounds[1]) + 1, numPartitions=num_partitions, properties=props)
        by_lower = {c.lower(): c for c in df.columns}
        return df.select(*[F.col(by_lower[c]).alias(c) for c in columns])
    return read_input(spark, source, table).select(*columns)


def read_price_csv(pages: DataFrame) -> DataFrame:
    """Split fetched price CSV bodies into positional lines tagged with the symbol.

    Every U+FEFF is removed, lines end with LF or CRLF, empty lines are skipped and the
    remaining lines are numbered from 0 (the header is line 0). A line without exactly
    six comma-separated fields is skipped but keeps its number. Fields stay strings.
    """
    body = F.regexp_replace(F.col("body"), "\ufeff", "")
    lines = F.filter(F.split(body, r"\r?\n"), lambda x: x != "")
    bodies = pages.filter((F.col("kind") == "prices") & F.col("body").isNotNull()).select(
        "seq", "stock_symbol", "body")
    exploded = bodies.select("seq", "stock_symbol", F.posexplode(lines).alias("line_no", "line"))
    fields = F.split(F.col("line"), ",", -1)
    return (exploded.filter(F.size(fields) == 6)
            .select("seq", F.col("line_no").cast("int").alias("line_no"), "stock_symbol",
                    *[fields[i].alias(n) for i, n in enumerate(["date", "open", "high", "low", "close", "volume"])]))
