"""Statement cleanup, validation and classification. Documents are made up for the test."""

import datetime as dt

from finstat.operators import statements as st
from tests.helpers import documents, sorted_rows

GOOD = {"Quarter:": ["Trend", "2nd", "1st"], "Quarter Ending:": ["6/30/2013", "3/31/2013"],
        "Total Revenue": ["$2,000", "$1,000"], "Cost of Revenue": ["$1,500", "$1,100"],
        "Net Income Applicable to": ["Common Shareholders", "$400", "($150)"]}


def doc(seq, data, symbol="NASDAQ:AAA", duration=1, doc_type=1, key="Quarter Ending:", mult=1000.0):
    return {"seq": seq, "stock_symbol": symbol, "duration": duration, "doc_type": doc_type,
            "period_ending_key": key, "mult": mult, "data": data}


def test_trim_leading_cells(spark):
    df = documents(spark, [doc(1, {**GOOD, "Period Ending:": ["Trend", "1/31/2013"], "Quarter:": []}), doc(2, None)])
    out = {r.seq: r.data for r in st.trim_leading_cells(df).collect()}
    assert out[1]["Quarter:"] == [] and out[1]["Period Ending:"] == ["1/31/2013"]
    assert out[1]["Net Income Applicable to"] == ["$400", "($150)"]
    assert out[1]["Quarter Ending:"] == ["6/30/2013", "3/31/2013"]
    assert out[2] is None


def test_validation_reasons_in_order(spark):
    cases = [
        doc(1, GOOD),
        doc(2, None),
        doc(3, {**GOOD, "Mystery Item": ["$1", "$2"], "Total Revenue": ["$1"]}),
        doc(4, {k: v for k, v in GOOD.items() if k != "Quarter Ending:"}),
        doc(5, {**GOOD, "Total Revenue": ["$2,000"]}),
        doc(6, {**GOOD, "Quarter Ending:": ["2/30/2013", "3/31/2013"]}),
        doc(7, {**GOOD, "Cost of Revenue": ["$1,500", "n/a"]}),
        doc(8, {**GOOD, "Quarter:": ["Trend", "2nd", "1st", "extra"]}),
        doc(9, {**GOOD, "total revenue": ["$1", "$2"]}),
    ]
    out = {r.seq: r.reason for r in st.validate_statements(documents(spark, cases)).collect()}
    assert out == {1: None, 2: "no_data", 3: "unknown_label", 4: "no_period", 5: "ragged", 6: "bad_date",
                   7: "bad_amount", 8: "ragged", 9: "unknown_label"}


def test_transpose_and_margins(spark):
    periods = st.transpose_statements(documents(spark, [doc(1, GOOD), doc(2, None)])).orderBy("pos").collect()
    assert [(p.pos, p.period_end, p.quarter) for p in periods] == [(0, dt.date(2013, 6, 30), 2), (1, dt.date(2013, 3, 31), 1)]
    assert periods[0]["values"] == {"total_revenue": 2e6, "cost_of_revenue": 1.5e6, "shareholder_net_income": 4e5}
    assert periods[1]["values"]["shareholder_net_income"] == -1.5e5
    gross = [(v["total_revenue"] - v["cost_of_revenue"]) / v["total_revenue"] for v in (p["values"] for p in periods)]
    assert gross == [0.25, -0.1]


def test_scale_amounts_and_periods_rejects(spark):
    df = documents(spark, [doc(1, {**GOOD, "Cost of Revenue": ["1e3", "$5"], "Quarter Ending:": ["6/30/2013", "2/30/2013"]})])
    good, bad = st.scale_amounts(df)
    assert ("Cost of Revenue", 1, 5000.0) in sorted_rows(good, "label", "pos", "amount")
    assert [r.reason for r in bad.collect()] == ["bad_amount"]
    periods, bad_dates = st.parse_periods(df)
    assert sorted_rows(periods, "pos", "period_end", "quarter") == [(0, dt.date(2013, 6, 30), 2)]
    assert [r.detail for r in bad_dates.collect()] == ["2/30/2013"]


def test_canonical_labels(spark):
    df = documents(spark, [doc(1, {**GOOD, "Add'l income/expense items": ["$1", "$2"], "Mystery": ["$1", "$1"]})])
    good, bad = st.canonicalize_labels(df)
    fields = dict(sorted_rows(good, "label", "field"))
    assert fields["Add'l income/expense items"] == "additional_income_or_expense_items"
    assert fields["Quarter:"] == "quarter" and fields["Quarter Ending:"] == "period_end"
    assert [r.detail for r in bad.collect()] == ["Mystery"]


def test_classification(spark):
    rows = [doc(s, GOOD, symbol="NASDAQ:A", doc_type=None) for s in range(10, 17)]
    rows += [doc(s, GOOD, symbol="NASDAQ:B", doc_type=None) for s in range(20, 25)]
    rows += [doc(30, GOOD, symbol="NASDAQ:B", doc_type=3, duration=2)]
    rows += [doc(s, GOOD, symbol=None, doc_type=None) for s in range(40, 46)]
    out = {r.seq: (r.duration, r.doc_type, r.status) for r in st.classify_statements(documents(spark, rows)).collect()}
    assert [out[s] for s in range(10, 17)] == [(1, 1, "classified"), (1, 2, "classified"), (1, 3, "classified"),
                                               (2, 1, "classified"), (2, 2, "classified"), (2, 3, "classified"),
                                               (None, None, "leftover")]
    assert all(out[s] == (None, None, "incomplete_set") for s in range(20, 25))
    assert out[30] == (2, 3, "classified")
    assert out[45] == (2, 3, "classified")


def test_normalize_splits_every_document(spark):
    df = documents(spark, [doc(1, GOOD), doc(2, None), doc(3, {**GOOD, "Total Revenue": ["$1"]})])
    items, rejects = st.normalize_statements(df)
    assert items.select("seq").distinct().collect()[0].seq == 1
    assert items.count() == 6
    assert sorted_rows(rejects, "seq", "reason") == [(2, "no_data"), (3, "ragged")]


def test_field_catalog_newest_document(spark):
    df = documents(spark, [doc(1, GOOD), doc(2, {"Total Revenue": ["$9"]}), doc(3, None)])
    cat = {r.label: (r.sample_cells, r.seq) for r in st.field_catalog(df).collect()}
    assert cat["Total Revenue"] == (["$9"], 2) and cat["Cost of Revenue"][1] == 1
