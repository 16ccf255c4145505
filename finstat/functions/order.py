"""One number that orders rows by several keys, so that Spark can keep it in a hash aggregate."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def packed_order(*keys: tuple[Column, int]) -> Column:
    """Keys from major to minor, each a non-negative whole number with at most so many digits;
    together at most 38. A NULL key counts as 0."""
    packed = F.lit(0).cast("decimal(38,0)")
    for key, digits in keys:
        shifted = packed * F.lit(str(10 ** digits)).cast(f"decimal({digits + 1},0)")
        packed = (shifted + F.coalesce(key.cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))).cast("decimal(38,0)")
    return packed
