"""The financials table: one row per company, duration and period end.

Accepted statement documents give one candidate per period. Candidates for the same
key are merged field by field: each money field (and the fiscal quarter) takes the
non-NULL value of the candidate with the highest statement type, then the highest
``seq`` (cash flow beats balance sheet beats income; newer beats older).

The merge state is long: one row per (key, field) holding the winning amount and its
ordering. Merging is ``max_by(amount, order)`` grouped by (key, field), which Spark
combines inside each map task before the shuffle, so many re-landed documents for one
key cost one row per field and task. Because every field keeps its ordering, merging a
new batch into a stored state follows the same rule as merging everything at once.
A second, much smaller aggregation gathers each key's at most 76 fields into a map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finstat.functions.order import packed_order
from finstat.vocabulary import MONEY_FIELDS, MULTIPLIERS, SUMMARY_AMOUNTS, SUMMARY_RENAMES, INCOME, BALANCE_SHEET, CASH_FLOW, QUARTERLY

KEY = ["stock_symbol", "duration", "period_end"]
_MULTIPLIER_OF_TYPE = {INCOME: MULTIPLIERS[0], BALANCE_SHEET: MULTIPLIERS[1], CASH_FLOW: MULTIPLIERS[2]}
_NOT_MONEY = ["quarter"] + MULTIPLIERS


def statement_candidates(periods: DataFrame, *keep: str) -> DataFrame:
    """Long candidate rows (key, field, amount, order) from widened documents that
    carry ``mult``: every money field, the quarter, and the document's multiplier.
    The columns ``keep`` come along."""
    multiplier = F.create_map(*[x for t, m in _MULTIPLIER_OF_TYPE.items() for x in (F.lit(t), F.lit(m))])
    pairs = F.array(F.struct(F.lit("quarter").alias("key"), F.col("quarter").cast("double").alias("value")),
                    F.struct(F.try_element_at(multiplier, F.col("doc_type")).alias("key"), F.col("mult").alias("value")))
    extra = F.map_from_entries(F.filter(pairs, lambda e: e["key"].isNotNull()))
    fields = F.map_concat(F.col("values"), F.map_filter(extra, lambda k, v: v.isNotNull() | (k == "quarter")))
    rows = periods.select(*KEY, *keep, packed_order((F.col("doc_type"), 2), (F.col("seq"), 19), (F.col("pos"), 9)).alias("order"),
                          F.explode(fields).alias("field", "amount"))
    # Every candidate keeps its quarter row, even without a quarter, so that a period
    # with no fields at all still gives its key; NULL amounts never win a field.
    return rows.filter(F.col("amount").isNotNull() | (F.col("field") == "quarter"))


def merge_candidates(candidates: DataFrame, *within: str) -> DataFrame:
    """Merge candidate or stored rows into one state row per (key, field), or per key, field
    and columns ``within``."""
    ranked = F.when(F.col("amount").isNotNull(), F.col("order"))
    return candidates.groupBy(*KEY, "field", *within).agg(
        F.max_by("amount", ranked).alias("amount"), F.max(ranked).alias("order"))


def _present(state: DataFrame) -> DataFrame:
    return state.filter(F.col("amount").isNotNull() | (F.col("field") == "quarter"))


def _fields() -> Column:
    """Aggregate of one key's state rows: field to amount."""
    return F.map_from_entries(F.collect_list(F.struct("field", "amount")))


def as_financials(state: DataFrame) -> DataFrame:
    """Public form of the merged state: key, quarter and the map of money fields."""
    rows = _present(state).groupBy(*KEY).agg(_fields().alias("m"))
    return rows.select(*KEY, F.try_element_at("m", F.lit("quarter")).cast("int").alias("quarter"),
                       F.map_filter("m", lambda k, v: ~k.isin(*_NOT_MONEY)).alias("values"))


def wide_financials(state: DataFrame, eps: DataFrame | None = None) -> DataFrame:
    """Stored form: one double column per money field, the multipliers and EPS.

    The columns are results of the aggregation itself. As a step after it, their many lookups
    would become one generated method that is too long for the JVM to compile."""
    out = _present(state).groupBy(*KEY).agg(
        F.try_element_at(_fields(), F.lit("quarter")).cast("int").alias("quarter"),
        *[F.try_element_at(_fields(), F.lit(f)).alias(f) for f in MONEY_FIELDS + MULTIPLIERS])
    if eps is not None:
        out = attach_eps(out, eps)
    return out


def attach_eps(financials: DataFrame, latest_eps: DataFrame) -> DataFrame:
    """Add ``eps`` from the newest EPS summary with the same key (annual rows stay NULL
    when summaries are quarterly)."""
    return financials.join(latest_eps.select(*KEY, "eps"), KEY, "left")


def summarize_financials(financials: DataFrame) -> DataFrame:
    """Summary columns of financials rows (which hold ``values``, multipliers, ``eps``)."""
    def amount(name):
        field = SUMMARY_RENAMES.get(name, name)
        return F.try_element_at("values", F.lit(field)).alias(name)
    return financials.select(*KEY, *[amount(n) for n in SUMMARY_AMOUNTS], *MULTIPLIERS, "eps")


# Measures that make a company look better when higher, and when lower.
HIGHER_IS_BETTER = ["gross_margin", "net_margin", "cash_to_debt_ratio", "net_cash", "cash_king_margin"]
LOWER_IS_BETTER = ["foolish_flow_ratio"]


def _value_bucket(value):
    """A whole number that never falls as ``value`` rises, from the value alone: its sign and
    a 32nd part of a natural-logarithm step. Doubles have fewer than 100,000 such buckets."""
    size = F.floor(F.least(F.ln(F.abs(value)), F.lit(1000.0)) * 32) + 25_000
    return (F.when(F.isnan(value), 1_000_000).when(value == 0, 0)
            .otherwise(F.signum(value).cast("long") * size).cast("long"))


def value_places(rows: DataFrame, cohort: list[str], value: str) -> DataFrame:
    """For each distinct non-NULL ``value`` of a cohort: how many rows have it (``same``), how
    many a smaller one (``below``) and how many any (``total``).

    Equal values are counted first and places are found bucket by bucket, so no task sorts or
    holds a whole cohort."""
    counts = (rows.filter(F.col(value).isNotNull()).groupBy(*cohort, value).agg(F.count(F.lit(1)).alias("same"))
              .withColumn("bucket", _value_bucket(F.col(value))))
    everyone = Window.partitionBy(*cohort)
    earlier = everyone.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = counts.groupBy(*cohort, "bucket").agg(F.sum("same").alias("n")).select(
        *cohort, "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(everyone).alias("total"))
    inside = Window.partitionBy(*cohort, "bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (counts.withColumn("smaller", F.coalesce(F.sum("same").over(inside), F.lit(0)))
            .join(buckets, [*cohort, "bucket"])
            .select(*cohort, value, "same", (F.col("before") + F.col("smaller")).alias("below"), "total"))


def rank_companies(measured: DataFrame) -> DataFrame:
    """Rank companies within each (duration, period_end) cohort by their measures.

    Each measure gives a percentile in the cohort, 0 for the worst and 1 for the best
    value (companies without the measure get none); ``score`` is the mean of a
    company's percentiles and ``rank`` orders the cohort by score, 1 best, ties sharing
    a rank. A cohort holds at most one row per company."""
    cohort = ["duration", "period_end"]
    names = HIGHER_IS_BETTER + LOWER_IS_BETTER
    each = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("amount"),
                 (F.col(m) if m in HIGHER_IS_BETTER else -F.col(m)).alias("merit")) for m in names]))
    long = measured.select(*KEY, each.alias("e")).select(*KEY, "e.*")
    placed = long.join(value_places(long, [*cohort, "measure"], "merit"), [*cohort, "measure", "merit"], "left")
    share = F.when(F.col("total") > 1, F.col("below") / (F.col("total") - 1)).when(F.col("total") == 1, 0.0)

    def of(measure, column):
        return F.max(F.when(F.col("measure") == measure, F.col(column)))

    wide = placed.withColumn("share", share).groupBy(*KEY).agg(
        *[of(m, "share").alias(f"{m}_pct") for m in names], *[of(m, "amount").alias(m) for m in names])
    present = F.filter(F.array(*[F.col(f"{m}_pct") for m in names]), lambda x: x.isNotNull())
    total = F.aggregate(present, F.lit(0.0), lambda a, x: a + x)
    scored = wide.withColumn("score", F.when(F.size(present) > 0, total / F.size(present))).withColumn(
        "standing", F.coalesce("score", F.lit(-1.0)))
    rank = (F.col("total") - F.col("below") - F.col("same") + 1).cast("int")
    return scored.join(value_places(scored, cohort, "standing"), [*cohort, "standing"]).select(
        *KEY, rank.alias("rank"), "score", *[f"{m}_pct" for m in names], *names)


def sector_margins(measured: DataFrame, registry: DataFrame, under_sector: DataFrame) -> DataFrame:
    """Margins of the companies under each sector (directly or through sub-sectors) per
    reporting period: how many companies report each margin, their mean and median.

    A company counts once per sector even when several paths lead to it. Symbols stored
    under two companies are left out, as in the financials build."""
    companies = (registry.filter(F.col("stock_symbol").isNotNull()).groupBy("stock_symbol")
                 .agg(F.count(F.lit(1)).alias("n"), F.min("company_id").alias("company_id"))
                 .filter(F.col("n") == 1).select("stock_symbol", "company_id"))
    per_company = measured.select("stock_symbol", "duration", "period_end", "gross_margin", "net_margin") \
        .join(companies, "stock_symbol")
    rows = per_company.join(under_sector.select("sector_id", "company_id"), "company_id")
    group = ["sector_id", "duration", "period_end"]
    margins = ["gross_margin", "net_margin"]
    long = rows.select(*group, F.explode(F.array(*[
        F.struct(F.lit(m).alias("margin"), F.col(m).alias("value")) for m in margins])).alias("e")).select(*group, "e.*")

    def at(place):
        return F.when((F.col("below") <= place) & (place < F.col("below") + F.col("same")), F.col("value"))

    middle = value_places(long, [*group, "margin"], "value").select(
        *group, "margin", at(F.floor((F.col("total") - 1) / 2)).alias("low"), at(F.floor(F.col("total") / 2)).alias("high"))
    medians = middle.groupBy(*group).agg(*[
        ((F.max(F.when(F.col("margin") == m, F.col("low"))) + F.max(F.when(F.col("margin") == m, F.col("high")))) / 2)
        .alias(f"median_{m}") for m in margins])
    means = rows.groupBy(*group).agg(*[a for m in margins for a in (
        F.count(m).alias(f"companies_with_{m}"), F.avg(m).alias(f"mean_{m}"))])
    return means.join(medians, group, "left").select(
        *group, *[f"{kind}_{m}" for m in margins for kind in ("companies_with", "mean", "median")])


def compare_eps(reported: DataFrame, financials: DataFrame, share_counts: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Reported EPS next to net income to shareholders over the newest reported share count of
    the same quarter. ``consistent`` is whether both agree within half a cent, the rounding of
    reported EPS, plus ``tolerance`` of it; NULL where the statements give no EPS."""
    shares = share_counts.filter(F.col("shares").isNotNull()).groupBy("stock_symbol", "period_end").agg(
        F.max_by("shares", F.struct("seq", "shares")).alias("shares_outstanding"))
    income = financials.filter(F.col("duration") == QUARTERLY).select("stock_symbol", "period_end", "shareholder_net_income")
    by_statement = F.when(F.col("shares_outstanding") > 0, F.col("shareholder_net_income") / F.col("shares_outstanding"))
    margin = 0.005 + tolerance * F.abs("eps")
    return (reported.select("stock_symbol", "period_end", "eps").join(income, ["stock_symbol", "period_end"])
            .join(shares, ["stock_symbol", "period_end"], "left").withColumn("statement_eps", by_statement)
            .select("stock_symbol", "period_end", "eps", "shareholder_net_income", "shares_outstanding", "statement_eps",
                    (F.abs(F.col("eps") - F.col("statement_eps")) <= margin).alias("consistent")))


def _div(a, b):
    return F.try_divide(a, F.nullif(b, F.lit(0.0)))


def measures(summary: DataFrame) -> DataFrame:
    """The seven derived measures of summary rows; a NULL input or zero divisor gives NULL."""
    c = F.col
    debt = c("short_term_debt") + c("long_term_debt")
    return summary.withColumns({
        "shares_outstanding": _div(c("shareholder_net_income"), c("eps")),
        "gross_margin": _div(c("sales") - c("cost_of_goods_sold"), c("sales")),
        "net_margin": _div(c("net_income"), c("sales")),
        "cash_to_debt_ratio": _div(c("cash_and_equivalents"), debt),
        "net_cash": c("cash_and_equivalents") - debt,
        "foolish_flow_ratio": _div(c("current_assets") - c("cash_and_equivalents"),
                                   c("current_liabilities") - c("short_term_debt")),
        "cash_king_margin": _div(c("operating_cash_flow") - F.abs(c("capital_expenditures")), c("sales")),
    })
