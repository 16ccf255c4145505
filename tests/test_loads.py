"""End-to-end loads over small input folders written by the test. Pages, symbols and
items are made up for the test."""

import json

from finstat import schemas
from finstat.plans import items as item_jobs
from finstat.plans import loads


def write_table(spark, folder, name, rows):
    """Write rows (dicts) as one input table under its declared schema."""
    schema = schemas.INPUTS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")


def sector_page(companies, children=()):
    links = "".join(f'<a href="/s?catid=us-{c}">x</a>' for c in children)
    cells = "".join(f'<tr><td align="right"><a href="/q?q={s}">{n}</a></td></tr>' for s, n in companies)
    return (f"<title>Tools - Hardware - Site</title><div class=\"sfe-section\">{links}</div>"
            f"<table id=\"main\">{cells}</table>")


def test_sector_crawl_load(spark, scratch):
    url = "https://h.test/s?catid=us-SEC%3A1"
    rows = [
        {"seq": 1, "url": url, "kind": "sector", "body": sector_page([("X:A", "Alpha"), ("X:B", "Beta")], ["SEC%3A11"])},
        {"seq": 2, "url": url, "kind": "sector", "body": sector_page([("X:A", " "), ("X:A", "Alpha Two")])},
        {"seq": 3, "url": "https://h.test/s?catid=us-SEC%3A2", "kind": "sector", "body": sector_page([("X:B", "")])},
        {"seq": 4, "url": "https://h.test/root", "kind": "sector_root",
         "body": '<div id="secperf"><a href="/s?catid=us-SEC%3A1">r</a></div>'},
        {"seq": 5, "url": url, "kind": "sector", "body": ""},
    ]
    write_table(spark, scratch, "fetched_pages", [{**r, "fetched_at": None} for r in rows])
    companies = loads.sector_crawl_load(spark, scratch)
    assert sorted(tuple(r) for r in companies.collect()) == [("X:A", "Alpha Two", "SEC:1"), ("X:B", "Beta", "SEC:2")]


def test_statement_landing_appends(spark, scratch):
    body = ("<td class=\"bubblemiddle\">(values in 000's)</td><table class=\"ipos\">"
            "<tr><td>Quarter Ending:</td><td>6/30/2013</td></tr><tr><td>Total Revenue</td><td>$1</td></tr></table>")
    eps = '<table class="ipos"><tr><td>EPS</td><td>0.5&nbsp;(6/30/2013)</td><td>x&nbsp;(6/30/2013)</td></tr></table>'
    rows = [{"seq": s, "url": "u", "kind": "statement", "stock_symbol": "X:A", "duration": 1, "doc_type": 1, "body": body}
            for s in (1, 2)]
    rows += [{"seq": 3, "url": "e", "kind": "eps", "stock_symbol": "X:A", "page": 1, "body": eps}]
    write_table(spark, scratch, "fetched_pages", rows)
    docs = loads.statement_landing(spark, scratch)
    assert sorted(r.seq for r in docs.collect()) == [1, 2]
    assert docs.first().data == {"Quarter Ending:": ["6/30/2013"], "Total Revenue": ["$1"]}


def test_append_records_keeps_replays(spark, scratch):
    data = {"Quarter Ending:": ["6/30/2013"], "Total Revenue": ["$1"]}
    write_table(spark, scratch, "raw_statements", [{"seq": 1, "stock_symbol": "X:A", "duration": 1, "doc_type": 1,
                                                    "period_ending_key": "Quarter Ending:", "mult": 1.0, "data": data}])
    payload = json.dumps({"stock_symbol": "X:B", "duration": 2, "period_ending_key": "Period Ending:", "mult": 1000.0,
                          "data": {"Period Ending:": ["Trend", "1/31/2013"]}})
    write_table(spark, scratch, "crawl_items", [{"seq": 9, "kind": "raw_statement", "payload": payload},
                                                {"seq": 9, "kind": "raw_statement", "payload": payload},
                                                {"seq": 10, "kind": "raw_statement", "payload": '{"stock_symbol": "X:'},
                                                {"seq": 11, "kind": "company", "payload": "{}"}])
    out = item_jobs.append_records(spark, scratch)
    rows = sorted((r.seq, r.stock_symbol, r.doc_type, r.mult) for r in out.collect())
    assert rows == [(1, "X:A", 1, 1.0), (9, "X:B", None, 1000.0), (9, "X:B", None, 1000.0)]
