"""Company ranking against a plain-Python computation, and the EPS history."""

import datetime as dt
import random

from pyspark.sql import functions as F

from finstat.operators import financials as fin

MEASURES = fin.HIGHER_IS_BETTER + fin.LOWER_IS_BETTER


def brute_force(rows):
    cohorts = {}
    for r in rows:
        cohorts.setdefault((r["duration"], r["period_end"]), []).append(r)
    out = {}
    for members in cohorts.values():
        pct = {id(r): {} for r in members}
        for m in MEASURES:
            have = [r for r in members if r[m] is not None]
            for r in have:
                worse = sum(1 for o in have if (o[m] < r[m] if m in fin.HIGHER_IS_BETTER else o[m] > r[m]))
                pct[id(r)][m] = 0.0 if len(have) == 1 else worse / (len(have) - 1)
        scores = {id(r): (sum(pct[id(r)].values()) / len(pct[id(r)]) if pct[id(r)] else None) for r in members}
        for r in members:
            s = scores[id(r)]
            better = sum(1 for o in members if scores[id(o)] is not None and (s is None or scores[id(o)] > s))
            out[(r["stock_symbol"], r["duration"], r["period_end"])] = (better + 1, s)
    return out


def test_rank_matches_brute_force(spark):
    rng = random.Random(7)
    days = [dt.date(2013, 3, 31), dt.date(2013, 6, 30)]
    rows = []
    for i in range(40):
        row = {"stock_symbol": f"X:{i}", "duration": 1 + i % 2, "period_end": days[i % 3 % 2]}
        for m in MEASURES:
            row[m] = None if rng.random() < 0.2 else float(rng.choice([-1, 0, 0.5, 1, 2, rng.randint(-9, 9)]))
        rows.append(row)
    rows.append({"stock_symbol": "X:none", "duration": 1, "period_end": days[0], **{m: None for m in MEASURES}})
    df = spark.createDataFrame(rows, "stock_symbol string, duration int, period_end date, "
                               + ", ".join(f"{m} double" for m in MEASURES))
    got = {(r.stock_symbol, r.duration, r.period_end): (r.rank, r.score) for r in fin.rank_companies(df).collect()}
    want = brute_force(rows)
    assert got.keys() == want.keys()
    for k, (rank, score) in want.items():
        assert got[k][0] == rank
        assert (got[k][1] is None and score is None) or abs(got[k][1] - score) < 1e-12


EPS = '<table class="ipos"><tr><td>EPS</td><td>{a}&nbsp;(6/30/2013)</td><td>{b}&nbsp;(6/30/2013)</td></tr></table>'


def test_eps_against_statements(spark):
    day = dt.date(2013, 6, 30)
    reported = spark.createDataFrame([(s, day, 0.5) for s in "ABCD"] + [("E", day, 1.0)], "stock_symbol string, period_end date, eps double")
    income = spark.createDataFrame([("A", 1, day, 100.0), ("A", 2, day, 7.0), ("B", 1, day, 100.0), ("C", 1, day, None), ("D", 1, day, 9.0)],
                                   "stock_symbol string, duration int, period_end date, shareholder_net_income double")
    counts = spark.createDataFrame([(1, "A", day, 100), (2, "A", day, 200), (3, "A", day, None), (4, "B", day, 1000), (5, "C", day, 9), (6, "D", day, 0)],
                                   "seq long, stock_symbol string, period_end date, shares long")
    got = {r.stock_symbol: (r.shares_outstanding, r.statement_eps, r.consistent) for r in fin.compare_eps(reported, income, counts).collect()}
    assert got == {"A": (200, 0.5, True), "B": (1000, 0.1, False), "C": (9, None, None), "D": (0, None, None)}
