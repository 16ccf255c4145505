"""Column expressions used inside the jobs: URL parameters, text cleanup, money,
dates and JSON payload fields. All are built-in Spark expressions, so they stay in
whole-stage code generation and never leave the JVM."""

from finstat.functions.text import ustrip, title_name, strip_dots
from finstat.functions.amounts import parse_amount, is_amount, caption_multiplier, is_decimal, parse_decimal
from finstat.functions.dates import parse_mdy, parse_paren_mdy, parse_short_dmy, parse_iso_prefix, quarter_number

__all__ = [
    "ustrip", "title_name", "strip_dots",
    
    "parse_amount", "is_amount", "caption_multiplier", "is_decimal", "parse_decimal",
    "parse_mdy", "parse_paren_mdy", "parse_short_dmy", "parse_iso_prefix", "quarter_number",
]
