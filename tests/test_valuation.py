"""Valuation, sector performance and growth against plain Python. All companies are made up."""

import datetime as dt
import random

import pytest

from finstat.operators import valuation as ops
from helpers import sorted_rows


def day_a_year_before(day):
    return day.replace(year=day.year - 1, day=28) if (day.month, day.day) == (2, 29) else day.replace(year=day.year - 1)


def plain_valuation(prices, quarters, shares):
    found = []
    for symbol, day, close in prices:
        last = sorted((end, eps) for s, end, eps in quarters if s == symbol and end <= day)[-4:]
        eps = round(sum(e for _, e in last), 6) if len(last) == 4 and last[0][0] > day_a_year_before(day) else None
        counts = sorted((end, seq, n) for seq, s, end, n in shares if s == symbol and n is not None and end <= day)
        count = counts[-1][2] if counts else None
        found.append((symbol, day, close, eps, close / eps if eps and eps > 0 else None, count,
                      None if count is None else close * count))
    return sorted(found)


def test_valuation_equals_plain_python(spark):
    draw = random.Random(7)
    ends = [dt.date(year, month, 28 if month == 2 else 30) for year in range(2010, 2014) for month in (2, 5, 8, 11)]
    symbols = ["X:A", "X:B", "x:a", "X:NONE"]
    days = [dt.date(2010, 1, 5) + dt.timedelta(days=11 * i) for i in range(130)] + [dt.date(2012, 2, 29), dt.date(2013, 2, 28)]
    prices = [(s, day, float(draw.randrange(1, 90))) for s in symbols for day in days]
    quarters = [(s, end, draw.randrange(-30, 90) / 100) for s in symbols[:3] for end in ends if draw.random() < 0.85]
    quarters += [("X:LEAP", end, 0.25) for end in (dt.date(2011, 2, 28), dt.date(2011, 6, 1), dt.date(2011, 9, 1), dt.date(2011, 12, 1))]
    prices += [("X:LEAP", dt.date(2012, 2, 29), 4.0), ("X:LEAP", dt.date(2012, 2, 27), 4.0)]
    shares = [(seq, s, end, draw.choice([None, 0, 1000, 2500])) for seq, (s, end) in enumerate(
        (s, end) for s in symbols[:2] for end in ends + ends[:6])]
    found = ops.value_companies(
        spark.createDataFrame(prices, "stock_symbol string, date date, close double"),
        spark.createDataFrame(quarters, "stock_symbol string, period_end date, eps double"),
        spark.createDataFrame(shares, "seq long, stock_symbol string, period_end date, shares long"))
    actual, expected = sorted(tuple(r) for r in found.collect()), plain_valuation(prices, quarters, shares)
    assert len(actual) == len(expected)
    for a, b in zip(actual, expected):
        assert a == pytest.approx(b, abs=1e-9) if None not in b and None not in a else [
            x is None for x in a] == [x is None for x in b], (a, b)
    leap = {r[1]: r[3] for r in actual if r[0] == "X:LEAP"}
    assert leap == {dt.date(2012, 2, 29): None, dt.date(2012, 2, 27): 1.0}


def test_sector_counts_a_symbol_once(spark):
    """The symbol is stored twice and reaches sector 1 by two paths."""
    d = [dt.date(2013, 1, n) for n in (2, 3, 4)]
    prices = spark.createDataFrame(
        [("X:A", d[0], 10.0), ("X:A", d[1], 11.0), ("X:A", d[2], 11.0), ("X:B", d[0], 4.0), ("X:B", d[2], 2.0),
         ("X:C", d[0], 0.0), ("X:C", d[1], 5.0)], "stock_symbol string, date date, close double")
    registry = spark.createDataFrame([(1, "X:A"), (2, "X:A"), (3, "X:B"), (4, "X:C"), (5, None)], "company_id long, stock_symbol string")
    under = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 1), (3, 2), (3, 3), (3, 4), (1, 5)], "sector_id long, company_id long")
    found = ops.sector_performance(ops.close_returns(prices), registry, under)
    rows = [(s, day.day, n, up, down, round(mean, 9)) for s, day, n, up, down, mean in sorted_rows(found)]
    assert rows == [(1, 3, 1, 1, 0, 0.1), (1, 4, 2, 0, 1, -0.25), (2, 3, 1, 1, 0, 0.1), (2, 4, 1, 0, 0, 0.0),
                    (3, 3, 1, 1, 0, 0.1), (3, 4, 2, 0, 1, -0.25)]


def test_growth_bridges_no_missing_year(spark):
    def row(year, month, day, revenue, income=None):
        return ("X:A", 2, dt.date(year, month, day), {k: v for k, v in (("total_revenue", revenue), ("net_income", income)) if v is not None})
    rows = [row(2009, 6, 30, 50.0), row(2011, 6, 1, 10.0), row(2011, 6, 30, 100.0, -5.0), row(2012, 6, 15, 150.0, 5.0),
            row(2013, 7, 1, 1.0), row(2013, 6, 2, 0.0), row(2014, 6, 30, 3.0)]
    found = ops.growth(spark.createDataFrame(rows, "stock_symbol string, duration int, period_end date, values map<string,double>"))
    assert sorted_rows(found, "period_end", "base_period_end", "revenue_growth", "net_income_growth") == [
        (dt.date(2009, 6, 30), None, None, None), (dt.date(2011, 6, 1), None, None, None), (dt.date(2011, 6, 30), None, None, None),
        (dt.date(2012, 6, 15), dt.date(2011, 6, 30), 0.5, 2.0), (dt.date(2013, 6, 2), dt.date(2012, 6, 15), -1.0, None),
        (dt.date(2013, 7, 1), None, None, None), (dt.date(2014, 6, 30), dt.date(2013, 6, 2), None, None)]
