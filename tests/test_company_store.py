"""The company store over successive runs. Items and symbols are made up for the tests."""

import json

import pytest

from finstat.plans import company_store, items, prices
from finstat.sources import KeyedTable, Store, read_input
from finstat.sources.keyed import one_per_key
from helpers import assert_equals_batch_upserts
from test_loads import write_table


def item(seq, kind, **payload):
    return {"seq": seq, "kind": kind, "payload": json.dumps(payload)}


def price(symbol, **values):
    return {"stock_symbol": symbol, "date": "2013-01-02T00:00:00", "open": "1", "high": "2", "low": "1", "close": "2",
            "volume": "10", **values}


ITEMS = [
    item(1, "company", stock_symbol="X:A", name="Alpha", sector_catid="S:9"),
    item(2, "sector", catid="S:9", parent_catid="S:1"),
    item(3, "historic_price", **price("X:NEW")),
    item(4, "historic_price", **price("X:BAD", volume="12\n")),
    item(5, "financial_statement", stock_symbol="X:SUM", duration=1, period_ending="2013-06-30T00:00:00", sales=1.0),
    item(6, "financial_statement", stock_symbol="X:NOKEY", duration=1, sales=1.0),
    item(7, "eps_summary", stock_symbol="X:EPS", duration=1, period_ending="2013-06-30T00:00:00", eps=0.5),
    item(8, "sector", catid="S:9", name="Tools"),
    item(9, "company", stock_symbol="X:A", name=None, sector_catid="S:2"),
    item(10, "company", name="Nameless"),
    {"seq": 11, "kind": "news", "payload": "{}"},
    item(12, "raw_statement", stock_symbol="X:A", duration=1, mult=1.0, data={"a": ["b"]}),
    item(12, "raw_statement", stock_symbol="X:A", duration=1, mult=1.0, data={"a": ["b"]}),
]


@pytest.mark.parametrize("runs", [1, 2, 12])
def test_runs_cut_anywhere_give_the_same_store(spark, scratch, runs):
    write_table(spark, scratch, "crawl_items", ITEMS)
    write_table(spark, scratch, "company_registry", [{"company_id": 1, "stock_symbol": "X:OLD", "name": "Old", "sector_id": 1}])
    write_table(spark, scratch, "sector_registry", [{"sector_id": 1, "catid": "S:2", "name": "Energy"}, {"sector_id": 2}])
    write_table(spark, scratch, "sector_links", [{"link_id": 1, "parent_id": 2, "child_id": 1}])
    store = Store(spark, scratch + "/store")
    expected = [("X:A", "Alpha", "S:2", "Energy", 0, 0), ("X:NEW", None, None, None, 0, 1),
                ("X:OLD", "Old", "S:2", "Energy", 0, 0), ("X:SUM", None, None, None, 1, 0)]
    for _ in range(2 if runs == 2 else 1):
        report = company_store.company_store_load(spark, scratch, store, runs=runs)
        assert sorted((tuple(r) for r in report.collect()), key=repr) == expected
    opened = company_store.CompanyStore(store)
    assert {tuple(r) for r in opened.sectors.read().select("catid", "name").collect()} == {
        ("S:1", None), ("S:2", "Energy"), ("S:9", "Tools")}
    assert {(r.seq, r.reason) for r in opened.rejects.read().collect()} == {
        (4, "bad_price"), (6, "missing_key"), (10, "missing_key"), (11, "unknown_kind")}
    assert opened.statements.read().count() == 1
    assert opened.eps.read().collect()[0]["eps"] == 0.5


def test_store_equals_batch_upserts(spark, data_dir, scratch):
    folder = str(data_dir / "odd")
    store = company_store.open_store(spark, folder, Store(spark, scratch))
    rows = read_input(spark, folder, "crawl_items")
    store.load(rows.filter("seq % 3 = 1"))
    store.compact()
    store.load(rows.filter("seq % 3 <> 1"))
    assert_equals_batch_upserts(spark, folder, store)


def test_a_run_writes_no_more_when_the_table_has_grown(spark, data_dir, scratch):
    store = company_store.open_store(spark, str(data_dir / "sf0.01"), Store(spark, scratch))
    few = spark.createDataFrame([("X:A", "A", None, None, None)], store.companies.read().schema)
    store.companies.update(few)
    newest = store.store.versions("companies/changes")[-1]
    assert spark.read.parquet(f"{scratch}/companies/changes/v={newest}").count() == 1
    assert store.companies.read().count() > 20


def test_second_runs_add_nothing(spark, data_dir, scratch):
    folder = str(data_dir / "odd")
    spark.conf.set("finstat.store.dir", scratch)
    try:
        for job in (items.upsert_companies, items.upsert_summary_financials, prices.upsert_prices):
            once = sorted(job(spark, folder).collect(), key=repr)
            assert sorted(job(spark, folder).collect(), key=repr) == once
        write_table(spark, scratch, "company_registry", [{"company_id": 7, "stock_symbol": "X:OLD"}])
        write_table(spark, scratch, "price_rows", [
            {"seq": 1, "line_no": i, "stock_symbol": s} for i, s in enumerate(["X:NEW", "X:OLD", None, "X:B", "X:NEW"])])
        assert {r.stock_symbol for r in prices.ensure_keys(spark, scratch).collect()} == {"X:NEW", "X:B"}
        assert prices.ensure_keys(spark, scratch).collect() == []
        stored = KeyedTable(Store(spark, f"{scratch}/ensure_keys"), "companies", one_per_key("company_id")).read()
        assert sorted((r.company_id, r.stock_symbol) for r in stored.collect()) == [(7, "X:OLD"), (8, "X:B"), (9, "X:NEW")]
    finally:
        spark.conf.unset("finstat.store.dir")
