"""The shared shape of rejected rows: job, symbol, document or line, reason, detail."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_rejects(df: DataFrame, job: str, reason: Column | str, stock_symbol: Column | str | None = "stock_symbol",
               seq: Column | str | None = "seq", detail: Column | None = None) -> DataFrame:
    """Project rows into the rejects layout (job, stock_symbol, seq, reason, detail)."""
    def col(c, kind):
        if c is None:
            return F.lit(None).cast(kind)
        return (F.col(c) if isinstance(c, str) else c).cast(kind)
    return df.select(F.lit(job).alias("job"), col(stock_symbol, "string").alias("stock_symbol"),
                     col(seq, "bigint").alias("seq"), col(reason, "string").alias("reason"),
                     col(detail, "string").alias("detail"))
