"""Jobs that build the financials and summary tables from landed statements.

The build classifies documents, validates them, widens accepted ones into per-period
candidates, merges candidates per (stock_symbol, duration, period_end), keeps keys
whose symbol matches exactly one stored company and attaches the newest EPS summary.
Each job writes what it maintains to the store and returns a read of the written table,
so the merge runs once and later steps start from files instead of a long lineage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finstat.operators import financials as fin
from finstat.operators import statements as st
from finstat.operators.items import latest_eps
from finstat.operators.rejects import as_rejects
from finstat.operators.relations import (companies_under_sector, resolution_rejects, resolve_companies,
                                         sector_closure)
from finstat.operators.versions import financials_versions
from finstat.plans.extraction import eps_history
from finstat.sources import read_documents, read_input, read_table, default_store, Store
from finstat.vocabulary import MULTIPLIERS, MEASURES, SUMMARY_AMOUNTS, SUMMARY_RENAMES

KEY = fin.KEY


def build_state(raw: DataFrame, registry: DataFrame, classify: bool = True,
                keep: list | None = None) -> tuple[DataFrame, DataFrame]:
    """Merged financials state of matched companies, and one reject per unused document.

    With ``classify`` the statement type comes from classification (stored type, else
    request order); otherwise only documents with a stored type take part. When the
    caller passes a ``keep`` list, the checked documents are persisted (both results
    start from them) and appended to it, for the caller to unpersist."""
    if classify:
        kept, class_rejects = st.classified_documents(raw)
    else:
        kept, class_rejects = raw.filter(F.col("doc_type").isNotNull()), None
    checked = st.checked_documents(kept)
    if keep is not None:
        checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
        keep.append(checked)
    accepted = checked.filter(F.col("reason").isNull())
    periods = st.document_periods(accepted, ["seq", "stock_symbol", "duration", "doc_type"])
    # A symbol's match depends only on the registry, so resolve the raw documents'
    # symbols rather than re-deriving the classified set.
    resolved = resolve_companies(raw.select("stock_symbol"), registry)
    matched = resolved.filter(F.col("status") == "matched").select("stock_symbol")
    state = fin.merge_candidates(fin.statement_candidates(periods)).join(matched, "stock_symbol", "left_semi")
    unmatched = (accepted.select("seq", "stock_symbol").join(resolved, "stock_symbol", "left")
                 .filter(F.coalesce(F.col("status"), F.lit("unknown_company")) != "matched")
                 .select("seq", "stock_symbol", F.coalesce(F.col("status"), F.lit("unknown_company")).alias("reason")))
    invalid = checked.filter(F.col("reason").isNotNull()).select("seq", "stock_symbol", "reason")
    reasons = invalid.unionByName(unmatched)
    if class_rejects is not None:
        reasons = class_rejects.unionByName(reasons)
    return state, reasons


def _inputs(spark, folder):
    return read_documents(spark, folder), read_table(spark, folder)


def _write_financials(store: Store, state: DataFrame, eps: DataFrame | None) -> DataFrame:
    """Write the wide financials table and return a read of it."""
    store.publish("financials", fin.wide_financials(state, eps))
    return store.read("financials")


def _public(wide: DataFrame, with_eps: bool) -> DataFrame:
    cols = [*KEY, "quarter", st.columns_to_values(wide).alias("values")]
    return wide.select(*cols, *(["eps"] if with_eps else []))


def financials_table(spark: SparkSession, folder: str, store: Store) -> DataFrame:
    """Build, write and read back the wide financials table (with EPS) and its rejects."""
    raw, registry = _inputs(spark, folder)
    kept: list[DataFrame] = []
    state, reasons = build_state(raw, registry, keep=kept)
    try:
        store.publish("rejects", as_rejects(reasons, "financials_transfer", "reason"))
        return _write_financials(store, state, latest_eps(read_input(spark, folder, "crawl_items")))
    finally:
        for checked in kept:
            checked.unpersist()


def financials_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """The financials table: key, quarter, money-field map and EPS."""
    wide = financials_table(spark, folder, default_store(spark, "financials_transfer"))
    return _public(wide, with_eps=True)


def financials_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the financials table (without EPS), to read it as it stood at any moment:
    the rows with ``known_from`` up to then and ``known_to`` after it or NULL."""
    raw = read_input(spark, folder, "raw_statements")
    companies = read_table(spark, folder).groupBy("stock_symbol").count().filter("count = 1")
    store = default_store(spark, "financials_as_known")
    store.publish("financials_versions", financials_versions(raw.join(companies, "stock_symbol", "left_semi")))
    return store.read("financials_versions")


def statement_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed document the financials build did not use, with one reason."""
    raw, registry = _inputs(spark, folder)
    _, reasons = build_state(raw, registry)
    return as_rejects(reasons, "financials_transfer", "reason").select("job", "stock_symbol", "seq", "reason")


def merge_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Financials rows merged from documents with a stored statement type (no EPS)."""
    raw, registry = _inputs(spark, folder)
    state, reasons = build_state(raw, registry, classify=False)
    store = default_store(spark, "merge_statements")
    unresolved = reasons.filter(F.col("reason").isin("unknown_company", "ambiguous_company"))
    store.publish("rejects", as_rejects(unresolved, "merge_statements", "reason"))
    return _public(_write_financials(store, state, None), with_eps=False)


def attach_eps(spark: SparkSession, folder: str) -> DataFrame:
    """EPS of each merged financials row from the newest EPS summary for its key."""
    raw, registry = _inputs(spark, folder)
    state, _ = build_state(raw, registry, classify=False)
    eps = latest_eps(read_input(spark, folder, "crawl_items"))
    return fin.attach_eps(state.select(*KEY).distinct(), eps)


def resolve_companies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Statement symbols matched to exactly one stored company, or the reason why not."""
    raw, registry = _inputs(spark, folder)
    resolved = resolve_companies(raw, registry)
    default_store(spark, "resolve_companies").publish("rejects", resolution_rejects(resolved, "resolve_companies"))
    return resolved


def company_financials(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored company with its financials rows."""
    fins = financials_transfer(spark, folder)
    registry = read_table(spark, folder).select("company_id", "name", "stock_symbol")
    return registry.join(fins, "stock_symbol").select(
        "company_id", "name", "stock_symbol", "duration", "period_end", "quarter", "values", "eps")


def financial_history(spark: SparkSession, folder: str, duration: int = 1) -> DataFrame:
    """A company's quarterly (or annual) rows numbered by period end."""
    rows = company_financials(spark, folder).filter(F.col("duration") == duration)
    w = Window.partitionBy("company_id").orderBy("period_end")
    return rows.select("company_id", "stock_symbol", "period_end",
                       F.row_number().over(w).cast("int").alias("position"),
                       F.try_element_at("values", F.lit("total_revenue")).alias("total_revenue"),
                       F.try_element_at("values", F.lit("net_income")).alias("net_income"))


def _summary(spark: SparkSession, folder: str, job: str) -> tuple[Store, DataFrame]:
    store = default_store(spark, job)
    wide = financials_table(spark, folder, store)
    fins = wide.select(*KEY, st.columns_to_values(wide).alias("values"), *MULTIPLIERS, "eps")
    return store, fin.summarize_financials(fins)


def summarize_financials(spark: SparkSession, folder: str) -> DataFrame:
    """Financials rows under the summary table's column names, with multipliers."""
    _, summary = _summary(spark, folder, "summarize_financials")
    return summary


def summary_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The summary financials table with its seven derived measures (written)."""
    store, summary = _summary(spark, folder, "summary_measures")
    table = fin.measures(summary).select(*KEY, *SUMMARY_AMOUNTS, "eps", *MEASURES)
    store.publish("summary_financials", table)
    return store.read("summary_financials")


def _measure(spark: SparkSession, folder: str, name: str) -> DataFrame:
    _, summary = _summary(spark, folder, name)
    return fin.measures(summary).select(*KEY, name)


def shares_outstanding(spark, folder):
    """Net income to shareholders over EPS."""
    return _measure(spark, folder, "shares_outstanding")


def gross_margin(spark, folder):
    """(sales - cost of goods sold) / sales."""
    return _measure(spark, folder, "gross_margin")


def net_margin(spark, folder):
    """Net income / sales."""
    return _measure(spark, folder, "net_margin")


def cash_to_debt_ratio(spark, folder):
    """Cash over short- plus long-term debt."""
    return _measure(spark, folder, "cash_to_debt_ratio")


def net_cash(spark, folder):
    """Cash less short- and long-term debt."""
    return _measure(spark, folder, "net_cash")


def foolish_flow_ratio(spark, folder):
    """Non-cash current assets over non-debt current liabilities."""
    return _measure(spark, folder, "foolish_flow_ratio")


def cash_king_margin(spark, folder):
    """Operating cash flow less |capital expenditures|, over sales."""
    return _measure(spark, folder, "cash_king_margin")


def eps_vs_statements(spark: SparkSession, folder: str, tolerance: float = 0.05) -> DataFrame:
    """EPS of the EPS pages against the EPS that statements and reported share counts give, to
    flag inconsistent filings."""
    statements = financials_transfer(spark, folder)
    amount = F.try_element_at("values", F.lit(SUMMARY_RENAMES.get("shareholder_net_income", "shareholder_net_income")))
    return fin.compare_eps(eps_history(spark, folder), statements.withColumn("shareholder_net_income", amount),
                           read_input(spark, folder, "share_counts"), tolerance)


def sector_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and median gross and net margin of the companies under each sector."""
    registry = read_table(spark, folder)
    under = companies_under_sector(registry, sector_closure(read_input(spark, folder, "sector_links")))
    return fin.sector_margins(summary_measures(spark, folder), registry, under)


def rank_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Rank companies within each reporting period by their derived measures.

    Companies reporting the same (duration, period_end) form a cohort. In each cohort,
    every measure gives a percentile (0 worst, 1 best; companies without the measure get
    none), ``score`` is the mean of a company's percentiles, and ``rank`` orders the
    cohort by score (1 best)."""
    return fin.rank_companies(summary_measures(spark, folder))
