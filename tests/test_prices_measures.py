"""Price parsing and merging, and the derived measures, on made-up rows."""

import datetime as dt

from finstat.operators import financials as fin
from finstat.operators import prices as pr
from finstat.plans.prices import number_symbols
from finstat.sources import read_price_csv
from tests.helpers import pages, sorted_rows

# A price file as fetched: a leading byte-order mark, CRLF line ends, a blank line.
CSV = "\ufeffDate,Open,High,Low,Close,Volume\r\n8-Nov-13,10.00,11.00,9.50,10.50,1200\r\n\r\n2-Jan-70,1.00,1.10,0.90,1.05,300\n7-Nov-13,-,-,-,10.00,0\nbroken,line\n6-Nov-13, 9.00 ,9.5,8.5,9.1,\n"


def test_csv_split_and_clean(spark):
    df = pages(spark, [{"seq": 1, "kind": "prices", "stock_symbol": "NASDAQ:AAA", "body": CSV},
                       {"seq": 2, "kind": "prices", "stock_symbol": "NASDAQ:AAA", "body": None}])
    lines = read_price_csv(df)
    assert [(r.line_no, r.date) for r in lines.orderBy("line_no").collect()] == [
        (0, "Date"), (1, "8-Nov-13"), (2, "2-Jan-70"), (3, "7-Nov-13"), (5, "6-Nov-13")]
    good, bad = pr.clean_prices(lines)
    assert sorted_rows(good, "date", "open", "volume") == [(dt.date(1970, 1, 2), 1.0, 300), (dt.date(2013, 11, 8), 10.0, 1200)]
    assert sorted_rows(bad, "line_no", "reason") == [(3, "bad_price"), (5, "bad_price")]


def lines(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, line_no int, stock_symbol string, date date, open double, "
                                       "high double, low double, close double, volume bigint")


def test_newest_line_wins_and_change_log(spark):
    d = dt.date(2013, 1, 2)
    df = lines(spark, [(1, 5, "X:A", d, 1.0, 2.0, 0.5, 1.5, 10), (3, 2, "X:A", d, 1.0, 2.5, 0.5, 1.5, 11),
                       (3, 2, "X:A", d, 1.0, 2.5, 0.5, 1.5, 11), (2, 9, "X:A", d, 1.1, 2.0, 0.5, 1.5, 10)])
    assert sorted_rows(pr.latest_prices(df)) == [("X:A", d, 1.0, 2.5, 0.5, 1.5, 11)]
    log = sorted_rows(pr.price_change_log(df), "seq", "column", "old_value", "new_value")
    assert log == [(2, "open", 1.0, 1.1), (3, "high", 2.0, 2.5), (3, "open", 1.1, 1.0), (3, "volume", 10.0, 11.0)]
    once = pr.latest_prices_with_order(df)
    again = pr.latest_prices_with_order(once.unionByName(df))
    assert again.collect() == once.collect() and again.count() == 1


def test_measures_example(spark):
    row = spark.createDataFrame([("X:A", 1, dt.date(2013, 3, 31), 200.0, 120.0, 30.0, 30.0, 60.0, 150.0, 10.0, 0.0, 0.0,
                                  70.0, 20.0, 50.0, -10.0, 1.5)],
                                "stock_symbol string, duration int, period_end date, sales double, cost_of_goods_sold double, "
                                "net_income double, shareholder_net_income double, cash_and_equivalents double, "
                                "current_assets double, short_term_debt double, accounts_payable double, "
                                "other_current_liabilities double, current_liabilities double, long_term_debt double, "
                                "operating_cash_flow double, capital_expenditures double, eps double")
    m = fin.measures(row).first()
    assert (m.shares_outstanding, m.gross_margin, m.net_margin, m.cash_to_debt_ratio, m.net_cash,
            m.foolish_flow_ratio, m.cash_king_margin) == (20.0, 0.4, 0.15, 2.0, 30.0, 1.5, 0.2)
    no_debt = fin.measures(row.withColumn("short_term_debt", row.sales * 0).withColumn("long_term_debt", row.sales * 0)).first()
    assert no_debt.cash_to_debt_ratio is None and no_debt.net_cash == 60.0
    no_sales = fin.measures(row.withColumn("sales", row.sales * 0)).first()
    assert no_sales.gross_margin is None and no_sales.cash_king_margin is None


def test_new_companies_are_numbered_in_several_tasks(spark):
    symbols = [f"NYSE:S{i:04}" for i in range(1000)]
    stubs = spark.createDataFrame([(s,) for s in reversed(symbols)], "stock_symbol string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        numbered = number_symbols(stubs, 70)
        assert {r.stock_symbol: r.company_id for r in numbered.collect()} == dict(zip(symbols, range(71, 1071)))
        assert "SinglePartition" not in numbered._jdf.queryExecution().toString()
        assert numbered.rdd.glom().map(len).filter(bool).count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert number_symbols(stubs.limit(0), 70).count() == 0
