"""Extraction from fetched pages, including untidy HTML. All pages are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from finstat.operators import extract as ex
from tests.helpers import pages, sorted_rows

STATEMENT_PAGE = """<table><tr><td class="bubblemiddle">Quarterly <b>Income</b> (values in 000's)</td></tr></table>
<table class="ipos">
  <tr><td>Quarter:</td><td>Trend</td><td>2nd</td><td>1st</td></tr>
  <tr><td>Quarter Ending:</td><td>&nbsp;</td><td>6/30/2013</td><td>3/31/2013</td></tr>
  <tr><td>Operating Expenses</td></tr>
  <tr><td>Total Revenue</td><td></td><td>$2,000</td><td>$1,000</td></tr>
  <tr><td>Cost of Revenue</td><td></td><td>$1,500</td><td>$1,100
  <tr><td>Sales, General and Admin.</td><td></td><td>$100<td>$50</td></tr>
  <tr><td>Net Income Applicable to<br>Common Shareholders</td><td>$400</td><td>($150)</td></tr>
  <tr><td>Total Revenue</td><td>$2,001</td><td>$1,001</td></tr>
</table>"""

SECTOR_PAGE = """<html><head><title>Software - Services - Example Site</title></head><body>
<div class="sfe-section"><a href="/s?catid=us-SEC%3A5710">Soft...</a><a href="/s?x=1">none</a></div>
<div class="sfe-section other"><a href="/s?catid=us-SEC%3A9999">wrong class</a></div>
<table id="main"><tr><td align="right"><a href="/q?q=NASDAQ%3AAAA">  Alpha &amp; Inc </a></td>
  <td><a href="/q?q=NYSE%3AZZZ">Ignored</a></td></tr>
  <tr><td align="right"><b><a href="/q?q=NYSE%3ANOT">nested, not direct</a></b></td></tr>
  <tr><td align="right"><a href="/q?q=NYSE%3ABBB">Beta</a></td></tr></table>
<table><tr><td class="nav_b"><a href="https://example.test/s?catid=us-SEC%3A57&amp;start=20">Next</a>
<a href="https://example.test/s?catid=us-SEC%3A57&amp;start=40">Later</a></td></tr></table>
</body></html>"""

ROOT_PAGE = """<div id="secperf"><table><tr><td><a href="/s?catid=us-SEC%3A50">A.</a></td></tr>
<tr><td><a href="/s?catid=us-SEC%3A51">B.</a><a href="/s?catid=us-SEC%3A50">again</a></td></tr></table></div>
<a href="/s?catid=us-SEC%3A77">outside</a>"""

EPS_PAGE = """<table class="ipos">
  <tr><td>Revenue</td><td>$2,000</td></tr>
  <tr><td> EPS </td><td>0.40&nbsp;(6/30/2013)</td><td>-0.15&nbsp;(3/31/2013)</td><td>0.25</td>
      <td>abc&nbsp;(3/31/2013)</td><td>1.00&nbsp;(2/30/2013)</td><td>1&nbsp;2&nbsp;3</td></tr>
</table>"""

URL = "https://example.test/s?catid=us-SEC%3A57"


def test_statement_page_rows(spark):
    df = pages(spark, [{"seq": 1, "kind": "statement", "stock_symbol": "NASDAQ:AAA", "duration": 1, "doc_type": 1,
                        "url": "u", "body": STATEMENT_PAGE}])
    rows = {r.row_no: (r.label, r.cells) for r in ex.extract_table_rows(df).collect()}
    assert rows[0] == ("Quarter:", ["Trend", "2nd", "1st"])
    assert rows[1] == ("Quarter Ending:", ["6/30/2013", "3/31/2013"])
    assert 2 not in rows
    assert rows[4] == ("Cost of Revenue", ["$1,500", "$1,100"])
    assert rows[5] == ("Sales, General and Admin", ["$100", "$50"])
    assert rows[6] == ("Net Income Applicable to", ["Common Shareholders", "$400", "($150)"])


def test_raw_statement_document(spark):
    df = pages(spark, [
        {"seq": 1, "kind": "statement", "stock_symbol": "NASDAQ:AAA", "duration": 1, "doc_type": 1, "body": STATEMENT_PAGE},
        {"seq": 2, "kind": "statement", "stock_symbol": "NASDAQ:AAA", "duration": 2, "doc_type": 1,
         "body": STATEMENT_PAGE.replace("000's", "000,000's")},
        {"seq": 3, "kind": "statement", "stock_symbol": "NASDAQ:AAA", "duration": 2, "doc_type": 3, "body": None},
        {"seq": 4, "kind": "statement", "stock_symbol": "NASDAQ:AAA", "duration": 2, "doc_type": 3,
         "body": "<td class='bubblemiddle'>values in 's</td><p>no table</p>"},
    ])
    docs = ex.extract_raw_statements(df).collect()
    assert [d.seq for d in docs] == [1]
    doc = docs[0]
    assert doc.mult == 1000.0 and doc.period_ending_key == "Quarter Ending:"
    assert doc.data["Total Revenue"] == ["$2,001", "$1,001"]
    assert sorted_rows(ex.extract_unit_multiplier(df)) == [(1, 1000.0), (4, 1.0)]


def test_sector_page(spark):
    df = pages(spark, [{"seq": 5, "kind": "sector", "url": URL, "body": SECTOR_PAGE},
                       {"seq": 6, "kind": "sector", "url": URL, "body": SECTOR_PAGE.replace("Software", "Soft")},
                       {"seq": 7, "kind": "sector", "url": "https://example.test/s?x=1", "body": SECTOR_PAGE},
                       {"seq": 8, "kind": "sector_root", "url": "https://example.test/markets", "body": ROOT_PAGE}])
    assert sorted_rows(ex.extract_sector_names(df)) == [("SEC:57", "Soft - Services")]
    assert sorted_rows(ex.extract_child_sectors(df)) == [("SEC:57", "SEC:5710")]
    assert sorted_rows(ex.extract_root_sectors(df)) == [("SEC:50", None), ("SEC:51", None)]
    companies = ex.extract_companies(df).filter(F.col("seq") == 5)
    assert sorted_rows(companies) == [(5, 0, "NASDAQ:AAA", "Alpha & Inc", "SEC:57"), (5, 1, "NYSE:BBB", "Beta", "SEC:57")]
    links = sorted_rows(ex.extract_follow_links(df))
    assert ("https://example.test/s?catid=us-SEC%3A57&start=20", "sector_next") in links
    assert ("https://example.test/s?catid=us-SEC%3A5710", "sector") in links
    assert ("https://example.test/s?catid=us-SEC%3A50", "sector") in links
    assert not any("start=40" in u for u, _ in links)
    assert not any("9999" in u or "77" in u for u, _ in links)


def test_unreadable_bodies_give_nothing(spark):
    df = pages(spark, [{"seq": 1, "kind": "statement", "body": ""}, {"seq": 2, "kind": "statement", "body": None},
                       {"seq": 3, "kind": "statement", "body": "<html><body>Service unavailable"},
                       {"seq": 4, "kind": "eps", "body": "<<<>>>&&&"}])
    assert ex.extract_table_rows(df).count() == 0
    assert ex.extract_raw_statements(df).count() == 0


def test_untidy_markup_keeps_its_page():
    from finstat.operators.pages import read_page
    page = read_page('<![x y]><title>T</title><a href="/s?a=1&sector=5&amp;b=2&copy=3&#38;c=&lt">t</a><![')
    assert page["title"] == "T"
    assert page["anchors"][0]["href"] == "/s?a=1&sector=5&b=2&copy=3&c=<"
    assert read_page(None) == read_page("") == {"title": None, "anchors": [], "table_rows": [], "captions": [],
                                                    "holds": []}
