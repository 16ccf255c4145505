"""The financials table as it stood at any moment, against a build from what had landed by then."""

import datetime as dt
import random

from pyspark.sql import functions as F

from finstat.operators import financials as fin
from finstat.operators.versions import financials_versions, untyped_places
from finstat.plans.financials import build_state, financials_as_known
from finstat.sources import read_documents, read_table
from finstat.vocabulary import STATEMENT_TYPES

START = dt.datetime(2013, 1, 1)


def test_places_follow_what_has_landed(spark):
    """Documents land in any order, several at once; symbols and numbers are made up."""
    draw = random.Random(5)
    landed = [(f"X:{draw.choice('AAAAB')}", seq, draw.randrange(40)) for seq in draw.sample(range(1000), 90)]
    raw = spark.createDataFrame([(s, seq, START + dt.timedelta(days=day), None) for s, seq, day in landed],
                                "stock_symbol string, seq long, landed_at timestamp, doc_type int")
    found = untyped_places(raw).collect()
    assert any(r.until is not None for r in found)
    for day in range(40):
        now = START + dt.timedelta(days=day)
        expected = set()
        for symbol in ("X:A", "X:B"):
            first = sorted(seq for s, seq, at in landed if s == symbol and at <= day)[:6]
            expected |= {(seq, *kind) for seq, kind in zip(first, STATEMENT_TYPES)} if len(first) == 6 else set()
        held = [(r.seq, r.duration, r.doc_type) for r in found if r.since <= now and (r.until is None or r.until > now)]
        assert len(held) == len(expected) and set(held) == expected


def test_table_at_any_moment(spark, data_dir):
    """Landing times are dealt out anew, so that documents land out of order and at the same time."""
    folder = str(data_dir / "odd")
    day = F.pmod(F.xxhash64("seq"), F.lit(30)).cast("int")
    raw = read_documents(spark, folder).withColumn("landed_at", F.timestamp_add("day", day, F.lit(START))).cache()
    registry = read_table(spark, folder)
    companies = registry.groupBy("stock_symbol").count().filter("count = 1")
    versions = financials_versions(raw.join(companies, "stock_symbol", "left_semi")).collect()
    assert any(v.known_to is not None for v in versions)
    for days in (0, 3, 9, 16, 23, 30):
        now = START + dt.timedelta(days=days)
        state, _ = build_state(raw.filter(F.col("landed_at") <= F.lit(now)), registry)
        expected = {tuple(r[:3]): (r.quarter, r["values"]) for r in fin.as_financials(state).collect()}
        held = [v for v in versions if v.known_from <= now and (v.known_to is None or v.known_to > now)]
        assert len(held) == len(expected)
        assert {tuple(v[:3]): (v.quarter, v["values"]) for v in held} == expected
    by_key = {}
    for v in sorted(versions, key=lambda v: (*map(str, v[:3]), v.known_from)):
        before = by_key.get(tuple(v[:3]))
        assert v.known_to is None or v.known_to > v.known_from
        if before is not None:
            assert before.known_to < v.known_from or (
                before.known_to == v.known_from and (before.quarter, before["values"]) != (v.quarter, v["values"]))
        by_key[tuple(v[:3])] = v


def test_open_versions_are_todays_table(spark, data_dir):
    folder = str(data_dir / "odd")
    state, _ = build_state(read_documents(spark, folder), read_table(spark, folder))
    today = {tuple(r[:3]): (r.quarter, r["values"]) for r in fin.as_financials(state).collect()}
    found = financials_as_known(spark, folder).filter("known_to is null").collect()
    assert len(found) == len(today) and {tuple(r[:3]): (r.quarter, r["values"]) for r in found} == today
