"""Money and number parsing.

A statement cell is money after every '$' and ',' is removed: '(x)' is -x, otherwise an
optional sign then x, where x is digits with at most one '.' and at least one digit.
Exponents, 'nan', 'inf' and anything else are not amounts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = r"(\d+\.?\d*|\.\d+)"
NEGATIVE_AMOUNT = r"^\(" + NUMBER + r"\)\z"
SIGNED_NUMBER = r"^[+-]?" + NUMBER + r"\z"
# Caption of a statement page giving its unit, e.g. "values in 000's".
CAPTION = r"values in (\d*)'s"


def _bare(cell: Column) -> Column:
    return F.translate(cell, "$,", "")


def is_amount(cell: Column) -> Column:
    """True when the cell is a well-formed amount; NULL cells are not amounts."""
    s = _bare(cell)
    return F.coalesce(s.rlike(SIGNED_NUMBER) | s.rlike(NEGATIVE_AMOUNT), F.lit(False))


def parse_amount(cell: Column) -> Column:
    """Amount of a money cell, or NULL when malformed; '($0)' is 0, never -0."""
    s = _bare(cell)
    value = (F.when(s.rlike(SIGNED_NUMBER), s.cast("double"))
             .when(s.rlike(NEGATIVE_AMOUNT), -F.regexp_extract(s, NEGATIVE_AMOUNT, 1).cast("double")))
    return value + F.lit(0.0)  # -0 + 0 is 0


def is_decimal(text: Column) -> Column:
    """An optionally signed decimal number such as '0.40', '-1', '.5'."""
    return F.coalesce(text.rlike(SIGNED_NUMBER), F.lit(False))


def parse_decimal(text: Column) -> Column:
    return F.when(is_decimal(text), text.cast("double"))


def caption_multiplier(caption: Column) -> Column:
    """Unit multiplier of a caption: '1' followed by the digits D of "values in D's"."""
    digits = F.regexp_extract(caption, CAPTION, 1)
    return F.when(caption.rlike(CAPTION), F.concat(F.lit("1"), digits).cast("double"))
