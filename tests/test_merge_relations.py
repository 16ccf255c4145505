"""Keyed merges, the change log and sector graph relations on made-up rows."""

import json

from finstat.operators import merge as mg
from finstat.operators import relations as rel
from tests.helpers import items, sorted_rows


def sector_registry(spark, rows):
    return spark.createDataFrame(rows, "sector_id bigint, catid string, name string")


def company_registry(spark, rows):
    return spark.createDataFrame(rows, "company_id bigint, stock_symbol string, name string, sector_id bigint, industry_id bigint")


def links(spark, pairs):
    return spark.createDataFrame([(i, p, c) for i, (p, c) in enumerate(pairs)], "link_id bigint, parent_id bigint, child_id bigint")


def test_sector_upsert_keeps_names(spark):
    stored = mg.stored_sectors(sector_registry(spark, [(1, "S:1", "Old"), (2, "S:1", "Newer"), (3, None, None), (4, "S:2", None)]))
    stream = items(spark, [(10, "sector", json.dumps({"catid": "S:1", "parent_catid": "S:9"})),
                           (11, "sector", json.dumps({"catid": "S:2", "name": "Two "})),
                           (11, "sector", json.dumps({"catid": "S:2", "name": "Two "})),
                           (12, "sector", json.dumps({"catid": "S:2", "name": None})),
                           (13, "sector", '{"catid": "S:3", "na'),
                           (14, "company", json.dumps({"catid": "S:4", "name": "not a sector"}))])
    merged = mg.upsert_sectors(stored, stream)
    assert sorted_rows(merged, "catid", "name") == [("S:1", "Newer"), ("S:2", "Two ")]
    again = mg.upsert_sectors(merged, stream)
    assert sorted_rows(again, "catid", "name") == sorted_rows(merged, "catid", "name")


def test_edges_union(spark):
    reg = sector_registry(spark, [(1, None, None), (2, "S:2", "a"), (3, "S:3", "b")])
    current = mg.stored_edges(reg, links(spark, [(1, 2), (2, 3), (2, 99), (2, 3)]))
    stream = items(spark, [(1, "sector", json.dumps({"catid": "S:4", "parent_catid": None})),
                           (2, "sector", json.dumps({"catid": "S:3", "parent_catid": "S:2"})),
                           (3, "sector", json.dumps({"catid": "S:5", "name": "no link"}))])
    out = sorted_rows(mg.merge_sector_edges(current, stream).na.fill("~"))
    assert out == [("S:2", "S:3"), ("~", "S:2"), ("~", "S:4")]


def test_company_upsert_and_change_log(spark):
    sectors = sector_registry(spark, [(1, "S:1", "a"), (2, "S:2", "b")])
    registry = company_registry(spark, [(1, "X:A", "Alpha", 1, None), (2, "X:A", "Alpha Two", None, None),
                                        (3, "X:B", "Beta", 2, None), (4, None, None, None, None)])
    stream = items(spark, [(5, "company", json.dumps({"stock_symbol": "X:A", "sector_catid": "S:2"})),
                           (6, "company", json.dumps({"stock_symbol": "X:C", "name": "Gamma", "sector_catid": "S:3"})),
                           (7, "company", json.dumps({"stock_symbol": "X:B", "name": "Beta"}))])
    merged = mg.upsert_companies(mg.stored_companies(registry, sectors), stream)
    assert sorted_rows(merged, "stock_symbol", "name", "sector_catid") == [
        ("X:A", "Alpha Two", "S:2"), ("X:B", "Beta", "S:2"), ("X:C", "Gamma", "S:3")]
    log = sorted_rows(mg.change_log(mg.newest_stored_companies(registry, sectors), merged, "stock_symbol",
                                    ["name", "sector_catid"]).na.fill("~"))
    assert log == [("X:A", "sector_catid", "~", "S:2"), ("X:C", "name", "~", "Gamma"), ("X:C", "sector_catid", "~", "S:3")]


def test_summary_fold(spark):
    stream = items(spark, [
        (1, "financial_statement", json.dumps({"stock_symbol": "X:A", "duration": 1, "period_ending": "2013-03-31T00:00:00", "sales": 10.0, "eps": 1.0})),
        (2, "financial_statement", json.dumps({"stock_symbol": "X:A", "duration": 1, "period_ending": "2013-03-31T00:00:00", "sales": None, "net_income": 3.0})),
        (3, "financial_statement", json.dumps({"stock_symbol": "X:A", "duration": 1, "period_ending": "2013-03-31T00:00:00", "eps": 2.0})),
        (4, "financial_statement", json.dumps({"stock_symbol": "X:A", "period_ending": "2013-03-31T00:00:00", "eps": 9.0}))])
    row = mg.drop_orders(mg.upsert_summary_financials(None, stream)).collect()
    assert len(row) == 1 and (row[0].sales, row[0].net_income, row[0].eps) == (10.0, 3.0, 2.0)
    _, unkeyed = mg.summary_items(stream)
    assert [r.seq for r in unkeyed.collect()] == [4]


def test_closure_diamond_and_cycle(spark):
    diamond = rel.sector_closure(links(spark, [(1, 2), (1, 3), (2, 4), (3, 4), (2, 4)]))
    assert sorted_rows(diamond) == [(1, 2, 1), (1, 3, 1), (1, 4, 2), (2, 4, 1), (3, 4, 1)]
    cycle = links(spark, [(1, 2), (2, 3), (3, 1), (5, 5), (5, 6), (None, 6)])
    closure = rel.sector_closure(cycle)
    assert sorted_rows(closure) == [(1, 2, 1), (1, 3, 2), (2, 1, 2), (2, 3, 1), (3, 1, 1), (3, 2, 2), (5, 6, 1)]
    assert sorted_rows(rel.sector_cycles(cycle, closure)) == [(1, 3), (2, 3), (3, 3), (5, 1)]


def test_companies_under_sector(spark):
    closure = rel.sector_closure(links(spark, [(1, 2), (2, 3), (3, 1)]))
    registry = company_registry(spark, [(10, "X:A", "a", 3, None), (11, "X:B", "b", 7, None), (12, "X:C", "c", None, None)])
    out = sorted_rows(rel.companies_under_sector(registry, closure))
    assert out == [(1, 10, 2), (2, 10, 1), (3, 10, 0), (7, 11, 0)]


def test_resolution(spark):
    registry = company_registry(spark, [(1, "X:A", "a", None, None), (2, "X:B", "b", None, None), (3, "X:B", "b2", None, None)])
    symbols = spark.createDataFrame([("X:A",), ("X:B",), ("X:C",), (None,), ("X:A",)], "stock_symbol string")
    assert sorted_rows(rel.resolve_companies(symbols, registry).na.fill(-1)) == [
        ("X:A", 1, "matched"), ("X:B", -1, "ambiguous_company"), ("X:C", -1, "unknown_company")]
