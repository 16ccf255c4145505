"""Date parsing for statement, EPS, price and item dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from finstat.vocabulary import QUARTER_ORDINALS

# English month abbreviations of price files, in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
_MDY = r"^\d{1,2}/\d{1,2}/\d{4}\z"
_PAREN_MDY = r"^\((\d{1,2}/\d{1,2}/\d{4})\)\z"
_SHORT_DMY = r"^\d{1,2}-(?:" + "|".join(MONTHS) + r")-\d{2}\z"
_ISO = r"^\d{4}-\d{2}-\d{2}\z"


def parse_mdy(text: Column) -> Column:
    """'6/30/2013' (month/day/four-digit year, padding optional); NULL if not a real date."""
    return F.when(text.rlike(_MDY), F.try_to_date(text, "M/d/yyyy"))


def parse_paren_mdy(text: Column) -> Column:
    """'(6/30/2013)' as printed after an EPS value."""
    inner = F.regexp_extract(text, _PAREN_MDY, 1)
    return F.when(text.rlike(_PAREN_MDY), F.try_to_date(inner, "M/d/yyyy"))


def parse_short_dmy(text: Column) -> Column:
    """'8-Nov-13' of price files; two-digit years 70-99 are 19yy, 00-69 are 20yy."""
    century = F.when(F.substring(text, -2, 1) >= "7", F.lit("19")).otherwise(F.lit("20"))
    # Months are three letters each: the first is at 1, the second at 4.
    month = ((F.instr(F.lit("".join(MONTHS)), F.substring(text, -6, 3)) + 2) / 3).cast("int").cast("string")
    iso = F.concat(century, F.substring(text, -2, 2), F.lit("-"), month, F.lit("-"), F.substring_index(text, "-", 1))
    return F.when(text.rlike(_SHORT_DMY), iso.try_cast("date"))


def parse_iso_prefix(text: Column) -> Column:
    """Date in the first ten characters, 'YYYY-MM-DD', of an item timestamp string."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(_ISO), F.try_to_date(head, "yyyy-MM-dd"))


def quarter_number(text: Column) -> Column:
    """Fiscal quarter number of an ordinal '1st'..'4th'; NULL otherwise."""
    lookup = F.create_map(*[x for k, v in QUARTER_ORDINALS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(lookup, text)
