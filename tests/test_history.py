"""Jobs that go on from stored results: the sector closure, attribute histories and statement
types. Graphs, companies and items are made up for the tests."""

import itertools
import json
import random

import pytest

from finstat.operators import merge as mg
from finstat.plans import items as item_jobs
from finstat.plans import relations as relation_jobs
from finstat.plans import statements
from finstat.sources import Store, read_input
from helpers import sorted_rows


def plain_closure(links):
    found = {}
    children = {}
    for parent, child in links:
        children.setdefault(parent, set()).add(child)
    for start in {p for p, _ in links}:
        level, depth = {start}, 0
        while level := {c for p in level for c in children.get(p, ())} - {e for s, e in found if s == start}:
            depth += 1
            found.update({(start, c): depth for c in level})
    return sorted((a, b, d) for (a, b), d in found.items() if a != b and a is not None)


@pytest.mark.parametrize("seed", [1, 2])
def test_closure_grows_with_its_links(spark, scratch, seed):
    """Random links with diamonds, cycles, self-links and repeats, in batches."""
    draw = random.Random(seed)
    links = [(f"S{draw.randrange(9)}", f"S{draw.randrange(9)}") for _ in range(16)] + [(None, "S1")]
    stored = relation_jobs.StoredClosure(Store(spark, scratch), "t")
    for end in (5, 5, 11, 17):
        batch = links[:end] if end == 5 else links[max(end - 7, 0):end]
        stored.add(spark.createDataFrame(batch, "parent_id string, child_id string"))
        assert sorted_rows(stored.pairs.read()) == plain_closure([p for p in links[:end] if p[0]])


def test_closure_update_equals_one_closure_of_all_links(spark, data_dir, scratch):
    folder = str(data_dir / "odd")
    sectors, links, items = (read_input(spark, folder, n) for n in ("sector_registry", "sector_links", "crawl_items"))
    edges = mg.stored_edges(sectors, links)
    plain = {name: {(a, b): d for a, b, d in plain_closure([tuple(r) for r in df.collect() if r[0] is not None])}
             for name, df in (("before", edges), ("now", mg.merge_sector_edges(edges, items)))}
    expected = sorted((a, b, d, plain["before"].get((a, b))) for (a, b), d in plain["now"].items())
    store = Store(spark, scratch)
    for runs in (3, 1):
        found = relation_jobs.closure_update(spark, folder, store, runs=runs)
        assert sorted(tuple(r) for r in found.collect()) == expected


def plain_history(stored, items):
    """Replays the items one by one."""
    found = []
    names = {s for s, *_ in stored} | {i["stock_symbol"] for _, i in items}
    for symbol, (place, column) in itertools.product(names - {None}, enumerate(["name", "sector_catid"], 1)):
        held, since = None, None
        values = [(None, row[place]) for row in stored if row[0] == symbol and row[place] is not None][-1:]
        values += [(seq, i.get(column)) for seq, i in sorted(items, key=lambda r: r[0]) if i["stock_symbol"] == symbol]
        for seq, value in values:
            if value is None or value == held:
                continue
            if held is not None:
                found.append((symbol, column, held, since, seq))
            held, since = value, seq
        if held is not None:
            found.append((symbol, column, held, since, None))
    return sorted(found, key=repr)


def test_history_equals_replaying_the_items(spark, monkeypatch):
    monkeypatch.setattr(mg, "RANGE", 7)
    draw = random.Random(3)
    stored = [("X:A", "Alpha", None), ("X:A", None, "S:1"), ("X:OLD", "Old", "S:2"), (None, "None", "S:1")]
    items = [(seq, {"stock_symbol": draw.choice(["X:A", "X:A", "X:B", None]), "name": draw.choice(["Alpha", "alpha", None, "Beta"]),
                    "sector_catid": draw.choice(["S:1", None, "S:2"])}) for seq in draw.sample(range(200), 90)]
    state = mg.with_orders(spark.createDataFrame(
        [(*row, (0, i)) for i, row in enumerate(stored)],
        "stock_symbol string, name string, sector_catid string, order struct<source: int, rank: bigint>"), mg.COMPANY_VALUES)
    rows = [(seq, "company", json.dumps(i)) for seq, i in items]
    found = mg.attribute_history(state, spark.createDataFrame(rows + rows[:20], "seq long, kind string, payload string"))
    assert sorted((tuple(r) for r in found.collect()), key=repr) == plain_history(stored, items)


def test_open_histories_are_the_current_companies(spark, data_dir):
    folder = str(data_dir / "odd")
    history = item_jobs.attribute_history(spark, folder)
    current = {(r.stock_symbol, r.column): r.value for r in history.filter("to_seq is null").collect()}
    companies = item_jobs.upsert_companies(spark, folder).collect()
    assert current == {(r.stock_symbol, c): r[c] for r in companies for c in mg.COMPANY_VALUES if r[c] is not None}
    assert history.count() > len(current)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_types_from_labels(spark, data_dir, scratch, folder):
    spark.conf.set("finstat.store.dir", scratch)
    try:
        found = {r.seq: r for r in statements.statement_type_by_labels(spark, str(data_dir / folder)).collect()}
    finally:
        spark.conf.unset("finstat.store.dir")
    store = Store(spark, f"{scratch}/statement_type_by_labels")
    errors = store.read("held_out_errors").first()
    assert errors.documents > 5 and errors.wrong <= -(-errors.documents // 100)
    raw = read_input(spark, str(data_dir / folder), "raw_statements").filter("doc_type is null").collect()
    assert found.keys() == {r.seq for r in raw}
    types = {}
    for r in raw:
        labels = None if r.data is None else frozenset(r.data)
        assert (found[r.seq].doc_type is None) >= (not labels)
        assert types.setdefault(labels, found[r.seq].doc_type) == found[r.seq].doc_type
    unsure = {seq for seq, r in found.items() if r.doc_type is None}
    assert {r.seq for r in store.read("rejects").collect()} == unsure and len(unsure) < len(found) / 20


def test_labels_of_all_types_leave_a_statement_open(spark):
    from finstat.operators import statement_types as types
    typed = [(i, t, {"Date": [], label: []}) for i, (t, label) in enumerate([(1, "Sales"), (2, "Cash"), (3, "Flow")] * 3)]
    asked = [(1, None, {"Date": []}), (2, None, {"New": []}), (3, None, {"Cash": [], "Date": []}), (4, None, None),
             (5, None, {"Cash": [], "Flow": []}), (6, None, {})]
    schema = "seq long, doc_type int, data map<string,array<string>>"
    weights = types.label_weights(spark.createDataFrame(typed, schema))
    assert sorted_rows(types.type_by_labels(spark.createDataFrame(asked, schema), weights)) == [(3, 2)]
