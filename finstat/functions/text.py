"""Text cleanup expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, U+00A0 included: stripped from both ends of text.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
               "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def ustrip(col: Column) -> Column:
    """Strip leading and trailing Unicode white space, including no-break spaces."""
    return F.trim(col, F.lit(WHITE_SPACE))


def strip_dots(col: Column) -> Column:
    """Remove every '.' (row labels are keyed without them)."""
    return F.translate(col, ".", "")


def title_name(col: Column) -> Column:
    """A page title without its last ' - ' segment (the site name); '' without one."""
    parts = F.split(col, " - ")
    n = F.size(parts)
    return F.when(n <= 1, F.lit("")).otherwise(F.array_join(F.slice(parts, 1, n - 1), " - "))
