from finstat import schemas
from finstat.operators import items as it
from finstat.operators import merge as mg
from finstat.sources import read_input

PAGE_COLUMNS = ["seq", "url", "kind", "stock_symbol", "duration", "doc_type", "page", "body"]


def pages(spark, rows):
    """Fetched pages from dicts (missing fields NULL)."""
    data = [tuple(r.get(c) for c in PAGE_COLUMNS) for r in rows]
    return spark.createDataFrame(data, "seq bigint, url string, kind string, stock_symbol string, duration int, "
                                       "doc_type int, page int, body string")


def documents(spark, rows):
    """Raw statement documents from dicts (missing fields NULL)."""
    cols = ["seq", "stock_symbol", "duration", "doc_type", "period_ending_key", "mult", "data"]
    schema = schemas.RAW_STATEMENTS
    data = [tuple(r.get(c) for c in cols) for r in rows]
    fields = [f for f in schema.fields if f.name in cols]
    from pyspark.sql import types as T
    return spark.createDataFrame(data, T.StructType(fields))


def items(spark, rows):
    """Crawl items from (seq, kind, payload) tuples."""
    return spark.createDataFrame(rows, "seq bigint, kind string, payload string")


def sorted_rows(df, *cols):
    return [tuple(r) for r in df.select(*(cols or df.columns)).orderBy(*(cols or df.columns)).collect()]


def assert_equals_batch_upserts(spark, folder, store):
    """The tables of a company store hold what one merge of all items of ``folder`` gives, and
    rows with just a key for whatever else the items refer to."""
    items, sectors, registry, links = (read_input(spark, folder, name) for name in (
        "crawl_items", "sector_registry", "company_registry", "sector_links"))
    expected = {
        "sectors": mg.upsert_sectors(mg.stored_sectors(sectors), items).select("catid", "name"),
        "edges": mg.merge_sector_edges(mg.stored_edges(sectors, links), items),
        "companies": mg.upsert_companies(mg.stored_companies(registry, sectors), items)
        .select("stock_symbol", "name", "sector_catid"),
        "summaries": mg.drop_orders(mg.upsert_summary_financials(None, items)),
    }
    tables = {name: {tuple(r) for r in df.collect()} for name, df in expected.items()}
    priced = it.historic_prices(items).filter("reason is null")
    named = {r[0] for r in tables["summaries"]} | {r.stock_symbol for r in priced.select("stock_symbol").distinct().collect()}
    stubs = named - {r[0] for r in tables["companies"]}
    assert stubs
    tables["companies"] |= {(symbol, None, None) for symbol in stubs}
    used = {r[2] for r in tables["companies"]} | {r.parent_catid for r in mg.arriving_edges(items).collect()}
    tables["sectors"] |= {(catid, None) for catid in used - {r[0] for r in tables["sectors"]} - {None}}
    for name, rows in tables.items():
        stored = getattr(store, name).read().select(*expected[name].columns).collect()
        assert len(stored) == len(rows) and {tuple(r) for r in stored} == rows, name
