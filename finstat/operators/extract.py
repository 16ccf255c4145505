"""Extraction of sectors, companies, statements and EPS from fetched pages.

All jobs start from the page pass (``pages.page_parts``) and continue with native
expressions: cleanup of text nodes, URL parameters, pairing and deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finstat.functions import (ustrip, title_name, url_param, catid_from_url, url_origin,
                               caption_multiplier, is_decimal, parse_paren_mdy)
from finstat.functions.amounts import CAPTION
from finstat.operators.pages import page_parts
from finstat.operators.rejects import as_rejects
from finstat.vocabulary import QUARTER_ENDING, PERIOD_ENDING, QUARTERLY, ANNUAL

NBSP = "\u00a0"


def _kinds(pages: DataFrame, *kinds: str, non_empty: bool = True) -> DataFrame:
    cond = F.col("kind").isin(*kinds)
    if non_empty:
        cond = cond & F.col("body").isNotNull() & (F.col("body") != "")
    return pages.filter(cond)


def extract_table_rows(pages: DataFrame) -> DataFrame:
    """Label and non-empty cells of each row of statement and EPS pages' tables."""
    parts = page_parts(_kinds(pages, "statement", "eps", non_empty=False))
    return parts.select("seq", F.explode(F.col("table_rows")).alias("r")) \
        .select("seq", F.col("r.row_no").alias("row_no"), F.col("r.label").alias("label"),
                F.col("r.cells").alias("cells"))


def _multiplier(captions: Column) -> Column:
    return caption_multiplier(F.get(F.filter(captions, lambda c: c.rlike(CAPTION)), 0))


def extract_unit_multiplier(pages: DataFrame) -> DataFrame:
    """Unit multiplier of each statement page from its "values in D's" caption."""
    parts = page_parts(_kinds(pages, "statement", non_empty=False))
    return parts.select("seq", _multiplier(F.col("captions")).alias("mult")).filter(F.col("mult").isNotNull())


def _last_label_wins(rows: Column) -> Column:
    """Label-to-cells map where a repeated label keeps its later row."""
    latest = F.filter(rows, lambda r, i: ~F.exists(F.slice(rows, i + 2, F.size(rows)),
                                                   lambda later: later["label"] == r["label"]))
    return F.map_from_entries(F.transform(latest, lambda r: F.struct(r["label"], r["cells"])))


def period_ending_key(duration: Column) -> Column:
    return F.when(duration == QUARTERLY, QUARTER_ENDING).when(duration == ANNUAL, PERIOD_ENDING)


def extract_raw_statements(pages: DataFrame) -> DataFrame:
    """One raw statement document per statement page that has a unit caption and a
    non-empty table: label-to-cells map, multiplier and the page's request context."""
    parts = page_parts(_kinds(pages, "statement", non_empty=False),
                       keep=["stock_symbol", "duration", "doc_type"])
    docs = parts.select("seq", "stock_symbol", "duration", "doc_type",
                        period_ending_key(F.col("duration")).alias("period_ending_key"),
                        _multiplier(F.col("captions")).alias("mult"),
                        _last_label_wins(F.col("table_rows")).alias("data"))
    return docs.filter(F.col("mult").isNotNull() & (F.size("data") > 0))


def _eps_cells(parts: DataFrame) -> DataFrame:
    """Cells of 'EPS' rows that split on U+00A0 into exactly two parts."""
    rows = parts.select("seq", "stock_symbol", F.explode(F.col("table_rows")).alias("r")) \
        .filter(F.col("r.label") == "EPS")
    cells = rows.select("seq", "stock_symbol", F.posexplode("r.cells").alias("pos", "cell"))
    split = F.split(F.col("cell"), NBSP, -1)
    return cells.filter(F.size(split) == 2).select(
        "seq", "stock_symbol", F.col("pos").cast("int").alias("pos"), "cell",
        F.get(split, 0).alias("value_text"), F.get(split, 1).alias("date_text"))


def eps_entries(pages: DataFrame) -> DataFrame:
    """Every two-part entry of EPS pages, with its date where that can be read."""
    parts = page_parts(_kinds(pages, "eps", non_empty=False), keep=["stock_symbol"])
    return _eps_cells(parts).withColumn("period_end", parse_paren_mdy(F.col("date_text")))


def split_eps(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dated quarterly EPS of ``eps_entries``, and malformed entries as ``bad_eps``."""
    good_cond = is_decimal(F.col("value_text")) & F.col("period_end").isNotNull()
    good = entries.filter(good_cond).select(
        "seq", "pos", "stock_symbol", F.lit(QUARTERLY).alias("duration"), "period_end",
        F.col("value_text").cast("double").alias("eps"))
    rejects = as_rejects(entries.filter(~good_cond), "extract_eps", F.lit("bad_eps"), detail=F.col("cell"))
    return good, rejects


def extract_eps(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dated quarterly EPS entries of EPS pages, and malformed entries as ``bad_eps``."""
    return split_eps(eps_entries(pages))


def eps_pages_with_entries(pages: DataFrame) -> DataFrame:
    """EPS page rows (seq, stock_symbol, page) that gave at least one two-part entry."""
    parts = page_parts(_kinds(pages, "eps", non_empty=False), keep=["stock_symbol", "page"])
    entry = F.exists("table_rows", lambda r: (r["label"] == "EPS") & F.exists(
        r["cells"], lambda cell: F.size(F.split(cell, NBSP, -1)) == 2))
    return parts.filter(entry).select("seq", "stock_symbol", "page")


def _anchors(parts: DataFrame, *context: str) -> DataFrame:
    return parts.select(*context, F.posexplode("anchors").alias("anchor_pos", "a")).select(
        *context, "anchor_pos", F.col("a.href").alias("href"), F.col("a.text").alias("text"),
        F.col("a.in_secperf").alias("in_secperf"), F.col("a.in_sector_section").alias("in_sector_section"),
        F.col("a.in_company_cell").alias("in_company_cell"), F.col("a.in_nav").alias("in_nav"))


def sector_page_parts(pages: DataFrame, kinds: tuple[str, ...] = ("sector_root", "sector", "sector_next")) -> DataFrame:
    """One page pass over non-empty sector pages, keeping url and kind."""
    return page_parts(_kinds(pages, *kinds), keep=["url", "kind"])


def root_sectors(parts: DataFrame) -> DataFrame:
    """Distinct catids of anchors under div#secperf of root pages; parent NULL."""
    roots = parts.filter(F.col("kind") == "sector_root")
    anchors = _anchors(roots, "seq")
    catids = anchors.filter("in_secperf").select(catid_from_url(F.col("href")).alias("catid"))
    return catids.filter(F.col("catid").isNotNull()).distinct() \
        .select("catid", F.lit(None).cast("string").alias("parent_catid"))


def child_sectors(parts: DataFrame) -> DataFrame:
    """Distinct (parent_catid, catid) of sector-section anchors of sector pages."""
    anchors = _anchors(parts.filter(F.col("kind") == "sector"), "seq", "url")
    links = anchors.filter("in_sector_section").select(
        catid_from_url(F.col("url")).alias("parent_catid"), catid_from_url(F.col("href")).alias("catid"))
    return links.filter(F.col("parent_catid").isNotNull() & F.col("catid").isNotNull()).distinct()


def sector_names(parts: DataFrame) -> DataFrame:
    """Each sector page's catid and title name; the newest page wins."""
    named = parts.filter((F.col("kind") == "sector") & F.col("title").isNotNull()).select(
        "seq", catid_from_url(F.col("url")).alias("catid"), title_name(F.col("title")).alias("name"))
    return named.filter(F.col("catid").isNotNull()).groupBy("catid") \
        .agg(F.max_by("name", "seq").alias("name"))


def company_entries(parts: DataFrame) -> DataFrame:
    """(seq, pos, stock_symbol, name, sector_catid) of company-cell anchors."""
    company_anchors = F.filter("anchors", lambda a: a["in_company_cell"])
    anchors = parts.select("seq", "url", F.posexplode(company_anchors).alias("pos", "a"))
    entries = anchors.select("seq", F.col("pos").cast("int").alias("pos"),
                             url_param(F.col("a.href"), "q").alias("stock_symbol"),
                             ustrip(F.col("a.text")).alias("name"), catid_from_url(F.col("url")).alias("sector_catid"))
    return entries.filter(F.col("stock_symbol").isNotNull())


def extract_root_sectors(pages: DataFrame) -> DataFrame:
    """Top-level sectors linked from the market root page (no parent)."""
    return root_sectors(sector_page_parts(pages, ("sector_root",)))


def extract_child_sectors(pages: DataFrame) -> DataFrame:
    """Parent-to-child sector links of sector pages; the parent is the page's sector."""
    return child_sectors(sector_page_parts(pages, ("sector",)))


def extract_sector_names(pages: DataFrame) -> DataFrame:
    """Each sector's full name from its page title; the newest page wins."""
    parts = page_parts(_kinds(pages, "sector", non_empty=False), keep=["url", "kind"])
    return sector_names(parts)


def extract_companies(pages: DataFrame, kinds: tuple[str, ...] = ("sector", "sector_next")) -> DataFrame:
    """Company entries (symbol, name, sector) of sector and continuation pages."""
    return company_entries(sector_page_parts(pages, kinds))


def extract_follow_links(pages: DataFrame) -> DataFrame:
    """Requests that sector pages lead to: sector links and the first 'next' link."""
    return follow_links(sector_page_parts(pages))


def follow_links(parts: DataFrame) -> DataFrame:
    """Sector links (origin of the page plus href) and each page's first next link."""
    anchors = _anchors(parts, "seq", "url", "kind")
    is_sector_link = (((F.col("kind") == "sector_root") & F.col("in_secperf"))
                      | ((F.col("kind") == "sector") & F.col("in_sector_section")))
    sector_links = anchors.filter(is_sector_link & catid_from_url(F.col("href")).isNotNull()).select(
        F.concat(url_origin(F.col("url")), F.col("href")).alias("url"), F.lit("sector").alias("kind"))
    nav = parts.select(F.get(F.filter("anchors", lambda a: a["in_nav"] & a["href"].isNotNull()), 0)["href"]
                       .alias("url")).filter(F.col("url").isNotNull()).select("url", F.lit("sector_next").alias("kind"))
    return sector_links.filter(F.col("url").isNotNull()).unionByName(nav).distinct()
