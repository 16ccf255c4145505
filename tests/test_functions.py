import datetime as dt

import pytest
from pyspark.sql import functions as F

from finstat.functions import (parse_amount, is_amount, caption_multiplier, parse_mdy, parse_paren_mdy,
                               parse_short_dmy, parse_iso_prefix, quarter_number,
                               title_name, ustrip)


def one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"x {kind}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("cell, expected", [
    ("$1,234", 1234.0), ("($1,234)", -1234.0), ("$(56)", -56.0), ("-$5", -5.0), ("$0.25", 0.25),
    ("($0)", 0.0), ("($12.50)", -12.5), ("12.", 12.0), (".5", 0.5), ("+3", 3.0),
    ("n/a(12)", None), ("1e3", None), ("--", None), ("1d", None), ("nan", None), ("inf", None), ("", None),
])
def test_amounts(spark, cell, expected):
    assert one(spark, parse_amount, cell) == expected
    assert one(spark, is_amount, cell) is (expected is not None)


def test_zero_amount_is_positive_zero(spark):
    import math
    assert math.copysign(1.0, one(spark, parse_amount, "($0)")) == 1.0


@pytest.mark.parametrize("caption, mult", [
    ("Quarterly (values in 000's)", 1000.0), ("values in 's", 1.0), ("values in 000000's", 1e6),
    ("values in 000,000's", None), ("no caption", None),
])
def test_caption_multiplier(spark, caption, mult):
    assert one(spark, caption_multiplier, caption) == mult


@pytest.mark.parametrize("text, day", [
    ("6/30/2013", dt.date(2013, 6, 30)), ("06/30/2013", dt.date(2013, 6, 30)), ("9/8/2013", dt.date(2013, 9, 8)),
    ("2/30/2013", None), ("6/30/13", None), (" 6/30/2013", None), ("Trend", None),
])
def test_month_day_year(spark, text, day):
    assert one(spark, parse_mdy, text) == day


def test_paren_date_and_iso_prefix(spark):
    assert one(spark, parse_paren_mdy, "(6/30/2013)") == dt.date(2013, 6, 30)
    assert one(spark, parse_paren_mdy, "6/30/2013") is None
    assert one(spark, parse_iso_prefix, "2013-03-31T00:00:00") == dt.date(2013, 3, 31)
    assert one(spark, parse_iso_prefix, "Date") is None
    assert one(spark, parse_iso_prefix, "2013-02-30T00:00:00") is None


@pytest.mark.parametrize("text, day", [
    ("8-Nov-13", dt.date(2013, 11, 8)), ("2-Jan-70", dt.date(1970, 1, 2)), ("31-Dec-99", dt.date(1999, 12, 31)),
    ("1-Jan-00", dt.date(2000, 1, 1)), ("29-Feb-13", None), ("8-nov-13", None), ("Date", None), ("-", None),
])
def test_price_dates(spark, text, day):
    assert one(spark, parse_short_dmy, text) == day


def test_quarter_ordinals(spark):
    assert [one(spark, quarter_number, q) for q in ["1st", "2nd", "3rd", "4th", "5th", "Trend"]] == [1, 2, 3, 4, None, None]


def test_text(spark):
    assert one(spark, title_name, "Software - Services - Example Site") == "Software - Services"
    assert one(spark, title_name, "No separator") == ""
    assert one(spark, title_name, "A  -  B - Site") == "A  -  B"
    assert one(spark, ustrip, "  Net Receivables\n ") == "Net Receivables"
