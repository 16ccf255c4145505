"""End-to-end loads: sector crawl results, landed statements, line items and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finstat.operators import extract as ex
from finstat.operators import statements as st
from finstat.operators.items import latest_eps
from finstat.operators.rejects import as_rejects
from finstat.plans.financials import financials_table, _public
from finstat.sources import read_pages, read_documents, read_input, default_store, Store

LINE_ITEM_COLUMNS = ["stock_symbol", "duration", "doc_type", "period_end", "quarter", "field", "amount", "mult", "seq"]


def sector_crawl_load(spark: SparkSession, folder: str) -> DataFrame:
    """Sector, sector-edge and company tables from fetched sector pages.

    Companies: the entry from the newest page (then the last on that page) gives the
    sector; the name is the newest non-empty one. Sectors are named from their page
    titles; catids that are only referenced get key-only rows. Root sectors hang off a
    NULL parent."""
    pages = read_pages(spark, folder)
    store = default_store(spark, "sector_crawl_load")
    store.publish("sector_page_parts", ex.sector_page_parts(pages))
    parts = store.read("sector_page_parts")
    entries = ex.company_entries(parts)
    order = F.struct("seq", "pos")
    named = F.when(F.col("name").isNotNull() & (F.col("name") != ""), order)
    companies = entries.groupBy("stock_symbol").agg(
        F.max_by("name", named).alias("name"), F.max_by("sector_catid", order).alias("sector_catid"))
    store.publish("companies", companies)
    edges = (ex.child_sectors(parts).select("parent_catid", F.col("catid").alias("child_catid"))
             .unionByName(ex.root_sectors(parts).select("parent_catid", F.col("catid").alias("child_catid")))
             .distinct())
    store.publish("sector_edges", edges)
    companies = store.read("companies")
    edges = store.read("sector_edges")
    names = ex.sector_names(parts)
    referenced = (edges.select(F.col("child_catid").alias("catid"))
                  .unionByName(edges.select(F.col("parent_catid").alias("catid")))
                  .unionByName(companies.select(F.col("sector_catid").alias("catid")))
                  .filter(F.col("catid").isNotNull()).distinct())
    sectors = names.unionByName(referenced.join(names.select("catid"), "catid", "left_anti")
                                .withColumn("name", F.lit(None).cast("string")))
    store.publish("sectors", sectors)
    return companies


def statement_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Raw statement documents of fetched statement pages, appended to the document
    store, with EPS entries of EPS pages appended to the EPS store. Returns the documents that
    this run landed."""
    pages = read_pages(spark, folder)
    store = default_store(spark, "statement_landing")
    landed = store.append("raw_statements", ex.extract_raw_statements(pages))
    store.publish("eps_entries", ex.eps_entries(pages))
    eps, rejects = ex.split_eps(store.read("eps_entries"))
    store.append("eps", eps)
    store.append("rejects", rejects)
    return spark.read.parquet(landed)


def line_items(raw: DataFrame, job: str) -> tuple[DataFrame, DataFrame]:
    """Long line items of classified, accepted documents and rejects of the others."""
    kept, class_rejects = st.classified_documents(raw)
    items, invalid = st.normalize_statements(kept, job)
    rejects = as_rejects(class_rejects, job, "reason").unionByName(invalid)
    return items.select(*LINE_ITEM_COLUMNS), rejects


def publish_line_items(store: Store, raw: DataFrame, job: str, eps: DataFrame | None = None) -> DataFrame:
    """Replace the line-item table (partitioned by duration and doc_type) as one new
    snapshot, with its rejects and optionally the EPS table alongside."""
    items, rejects = line_items(raw, job)
    store.publish("line_items", items, partition_by=["duration", "doc_type"])
    store.publish("rejects", rejects)
    if eps is not None:
        store.publish("eps", eps)
    # Without any accepted document there is no file that would tell the columns.
    return store.read("line_items", items.schema).select(*LINE_ITEM_COLUMNS)


def statement_normalize_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """The line-item table rebuilt from all landed statements."""
    store = default_store(spark, "statement_normalize_rebuild")
    return publish_line_items(store, read_documents(spark, folder), "statement_normalize_rebuild")


def rebuild_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the derived line-item table wholesale and the EPS table alongside; readers
    switch from the previous snapshot to the new one only once it is complete."""
    store = default_store(spark, "rebuild_statements")
    eps = latest_eps(read_input(spark, folder, "crawl_items"))
    return publish_line_items(store, read_documents(spark, folder), "rebuild_statements", eps)


def export_rows(store: Store, wide: DataFrame, table: str = "exported_financials",
                key: tuple[str, ...] = ("stock_symbol", "duration", "period_end")) -> DataFrame:
    """Upsert wide financials rows into a keyed relational target table.

    Rows are written by key: an existing row with the same key is replaced, so
    re-running the export never duplicates. A row the target refuses (a NULL key part
    or a non-finite amount) is recorded as a reject and the rest are still written."""
    amounts = F.array(*[F.col(c) for c, t in wide.dtypes if t == "double"])
    finite = F.forall(amounts, lambda v: v.isNull() | ~(F.isnan(v) | (F.abs(v) == float("inf"))))
    keyed = F.lit(True)
    for k in key:
        keyed = keyed & F.col(k).isNotNull()
    accepted = wide.filter(keyed & finite)
    refused = wide.filter(~(keyed & finite))
    store.publish(f"{table}_rejects", as_rejects(refused, "export_table", F.lit("refused"), seq=None,
                                                        detail=F.to_json(F.struct(*key))))
    previous = store.read(table) if store.latest_path(table) else None
    if previous is not None:
        accepted = accepted.unionByName(previous.join(accepted.select(*key), list(key), "left_anti"))
    store.publish(table, accepted)
    return store.read(table)


def export_jdbc(wide: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append wide rows to a JDBC table in commits of 200 rows (one transaction per
    batch and task); key conflicts are left to the target's constraints."""
    props = {"batchsize": "200", **(properties or {})}
    wide.write.mode("append").jdbc(url, table, properties=props)


def export_table(spark: SparkSession, folder: str) -> DataFrame:
    """The financials table exported to the keyed target, then read back."""
    store = default_store(spark, "export_table")
    return _public(export_rows(store, financials_table(spark, folder, store)), with_eps=True)
