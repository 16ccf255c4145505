"""Streaming loads equal their batch counterparts, whatever the batch split, after a
stop and restart and when a batch is replayed."""

from pyspark.sql import functions as F

from finstat.operators import prices as pr
from finstat.plans import financials as fp
from finstat.plans.company_store import CompanyStore
from finstat.plans.prices import price_rejects
from finstat.sources import Store, read_input
from finstat.streaming import ingest
from helpers import assert_equals_batch_upserts


def split_table(spark, source_folder, name, target_folder, parts):
    """Copy one input table into ``parts`` files under a folder of the same name."""
    df = read_input(spark, source_folder, name)
    df.repartition(parts).write.mode("overwrite").parquet(f"{target_folder}/{name}.parquet")


def test_price_stream_equals_batch_after_restart(spark, data_dir, scratch):
    folder = str(data_dir / "odd")
    split_table(spark, folder, "price_rows", scratch, 4)
    store = Store(spark, scratch + "/store")
    first = ingest.stream_price_upserts(spark, scratch, store=store, max_files_per_trigger=1)
    first_rows = first.count()
    again = ingest.stream_price_upserts(spark, scratch, store=store, max_files_per_trigger=1)
    good, _ = pr.clean_prices(read_input(spark, folder, "price_rows"))
    batch = pr.latest_prices(good)
    assert again.count() == first_rows == batch.count()
    assert again.exceptAll(batch).count() == 0 and batch.exceptAll(again).count() == 0
    rejects = price_rejects(store).read()
    assert rejects.count() == rejects.select("seq", "line_no").distinct().count()


def test_replayed_batch_changes_nothing(spark, data_dir, scratch):
    folder = str(data_dir / "odd")
    split_table(spark, folder, "price_rows", scratch, 3)
    store = Store(spark, scratch + "/store")
    result = ingest.stream_price_upserts(spark, scratch, store=store, max_files_per_trigger=1)
    expected = sorted(result.collect())
    lines = spark.read.parquet(f"{scratch}/price_rows.parquet")
    good, _ = pr.clean_prices(lines)
    prices = CompanyStore(store).prices
    prices.update(good)
    assert sorted(prices.read().select(*result.columns).collect()) == expected


def test_statement_stream_equals_batch(spark, data_dir, scratch):
    folder = str(data_dir / "odd")
    for name in ["raw_statements", "company_registry"]:
        split_table(spark, folder, name, scratch, 5 if name == "raw_statements" else 1)
    store = Store(spark, scratch + "/store")
    streamed = ingest.stream_statement_merge(spark, scratch, store=store, max_files_per_trigger=2)
    batch = fp.merge_statements(spark, folder)
    norm = lambda df: sorted(df.withColumn("values", F.to_json(F.array_sort(F.map_entries("values")))).collect())
    assert norm(streamed) == norm(batch)


def test_item_stream_equals_batch_upserts(spark, data_dir, scratch):
    folder = str(data_dir / "odd")
    split_table(spark, folder, "crawl_items", scratch, 4)
    for name in ["sector_registry", "sector_links", "company_registry"]:
        split_table(spark, folder, name, scratch, 1)
    store = Store(spark, scratch + "/store")
    ingest.stream_ingest(spark, scratch, store=store, max_files_per_trigger=1)
    assert_equals_batch_upserts(spark, folder, CompanyStore(store))
