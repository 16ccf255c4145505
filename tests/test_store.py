"""Versioned table snapshots: readers see the newest complete snapshot only."""

from pathlib import Path

from pyspark.sql import functions as F

from finstat.sources import KeyedTable, Store


def test_newest_complete_snapshot_wins(spark, scratch):
    store = Store(spark, scratch + "/store")
    store.publish("t", spark.range(5))
    store.publish("t", spark.range(2))
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1]
    half = Path(scratch) / "store" / "t" / "v=99999999999999999999"
    half.mkdir(parents=True)
    spark.range(9).write.parquet(str(half / "part"))
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1]


def test_snapshot_named_by_batch_is_rewritten_not_added(spark, scratch):
    store = Store(spark, scratch + "/store")
    store.publish("t", spark.range(3), version="000000000001")
    store.publish("t", spark.range(3), version="000000000001")
    store.publish("t", spark.range(4), version="000000000002")
    assert store.versions("t") == ["000000000001", "000000000002"]
    assert store.versions("t", after="000000000001") == ["000000000002"]
    assert store.read("t").count() == 4


def test_append_keeps_earlier_rows(spark, scratch):
    store = Store(spark, scratch + "/store")
    store.append("a", spark.range(2))
    last = store.append("a", spark.range(3))
    assert store.read("a").count() == 5 and spark.read.parquet(last).count() == 3


def newest(rows):
    return rows.groupBy("key").agg(F.max_by("value", "at").alias("value"), F.max("at").alias("at"))


def test_keyed_table_merges_runs_in_any_order(spark, scratch):
    table = KeyedTable(Store(spark, scratch), "t", newest)
    rows = spark.createDataFrame([(k, f"{k}-{at}", at) for at in range(6) for k in range(at + 1)], "key int, value string, at int")
    assert not table.exists()
    for step, at in enumerate([4, 0, 5, 5, 2, 1, 3]):
        table.update(rows.filter(F.col("at") == at))
        if step in (2, 5):
            table.compact()
            table.compact()
    expected = sorted(newest(rows).collect())
    assert sorted(table.read().collect()) == expected
    assert len(table.store.versions("t/base")) == 2 and len(table.store.versions("t/changes")) == 7


def test_half_written_changes_are_not_read(spark, scratch):
    table = KeyedTable(Store(spark, scratch), "t", newest)
    table.update(spark.createDataFrame([(1, "a", 1)], "key int, value string, at int"))
    spark.range(9).write.parquet(f"{scratch}/t/changes/v=99999999999999999999/part")
    assert table.read().collect() == [(1, "a", 1)]


def test_changes_follow_the_base_when_the_clock_is_set_back(spark, scratch, monkeypatch):
    table = KeyedTable(Store(spark, scratch), "t", newest)
    table.update(spark.createDataFrame([(1, "a", 1)], "key int, value string, at int"))
    table.compact()
    monkeypatch.setattr("finstat.sources.keyed.time.time_ns", lambda: 5)
    table.update(spark.createDataFrame([(1, "b", 2)], "key int, value string, at int"))
    assert table.read().collect() == [(1, "b", 2)]
