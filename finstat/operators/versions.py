"""Every version of the financials table, from the landing times of its documents.

A document with a stored type counts from its landing on. One without a type counts while it is
among its stock's first six by ``seq``, and its place among them gives its type; documents that
land later but come earlier by ``seq`` move it on. So each candidate value holds over a stretch of
time, and each field of a key takes the value that wins among those that hold at the moment. Only
changes of that value go on to the versions of the whole row.

Nothing is computed once per moment: windows carry the state from one landing to the next, and
stocks with very many untyped documents are thinned out in ``PARTS`` parts before their documents
come together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finstat.operators import financials as fin
from finstat.operators import statements as st
from finstat.vocabulary import BALANCE_SHEET, CASH_FLOW, INCOME, MONEY_FIELDS, MULTIPLIERS, STATEMENT_TYPES

PARTS = 64
KEY = fin.KEY
_FIRST = [f"first_{n}" for n in range(1, len(STATEMENT_TYPES) + 1)]


def _with_first(documents: DataFrame, *group: str) -> DataFrame:
    """``documents`` with the six smallest ``seq`` of the group that landed up to each, in order.
    Each place keeps the smaller of its own and the arriving number and hands on the other one."""
    landed = Window.partitionBy(*group).orderBy("landed_at", "seq")
    so_far = landed.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = documents.withColumn("arriving", F.col("seq"))
    for place in _FIRST:
        rows = rows.withColumn(place, F.min("arriving").over(so_far)).withColumn("before", F.lag(place).over(landed))
        rows = rows.withColumn("arriving", F.when(F.col("arriving").isNotNull() & F.col("before").isNotNull(),
                                                  F.greatest("arriving", "before")))
    return rows.drop("arriving", "before")


def untyped_places(raw: DataFrame) -> DataFrame:
    """``seq``, duration and type of each untyped document, with the stretch ``since`` to ``until``
    over which it has them. A stock's documents have none before six have landed."""
    untyped = raw.filter(F.col("doc_type").isNull()).select("stock_symbol", "seq", "landed_at")
    parts = _with_first(untyped.withColumn("part", F.pmod(F.xxhash64("seq"), F.lit(PARTS))), "stock_symbol", "part")
    # Who isn't among the first six of a part when it lands never is among those of the stock.
    early = parts.filter(F.col(_FIRST[-1]).isNull() | (F.col("seq") <= F.col(_FIRST[-1]))).select(untyped.columns)
    following = F.lead("landed_at").over(Window.partitionBy("stock_symbol").orderBy("landed_at", "seq"))
    sets = _with_first(early, "stock_symbol").withColumn("until", following).filter(
        F.col(_FIRST[-1]).isNotNull() & (F.col("until").isNull() | (F.col("until") > F.col("landed_at"))))
    places = F.array(*[F.struct(F.col(c).alias("seq"), F.lit(d).alias("duration"), F.lit(t).alias("doc_type"))
                       for c, (d, t) in zip(_FIRST, STATEMENT_TYPES)])
    held = sets.select("landed_at", "until", F.explode(places).alias("p"))
    return held.groupBy("p.seq", "p.duration", "p.doc_type").agg(
        F.min("landed_at").alias("since"),
        F.when(F.count("until") == F.count(F.lit(1)), F.max("until")).alias("until"))


def documents_over_time(raw: DataFrame) -> DataFrame:
    """Documents with their type and the stretch over which they count as that."""
    typed = raw.filter(F.col("doc_type").isNotNull()).select(
        "*", F.lit(True).alias("typed"), F.col("landed_at").alias("since"), F.lit(None).cast("timestamp").alias("until"))
    untyped = raw.filter(F.col("doc_type").isNull()).drop("duration", "doc_type").join(untyped_places(raw), "seq")
    return typed.unionByName(untyped.withColumn("typed", F.lit(False)))


def _changes(values: DataFrame) -> DataFrame:
    """Key, field, ``at`` and ``now`` (held, amount) for each moment at which a field's value changes,
    from the values that hold ``since`` to ``until``.

    Of typed documents the winner so far stays the winner. Of untyped ones a single one at a time
    has each type, so its value is simply the latest."""
    fact = F.struct("order", "amount")
    events = values.select(*KEY, "field", "source", F.explode(F.array(
        F.struct(F.col("since").alias("at"), F.lit(True).alias("starts"), fact.alias("fact")),
        F.struct(F.col("until").alias("at"), F.lit(False).alias("starts"), F.lit(None).alias("fact")))).alias("e"))
    events = events.select(*KEY, "field", "source", "e.*").filter(F.col("at").isNotNull())
    landed = Window.partitionBy(*KEY, "field").orderBy("at", "starts")
    so_far = landed.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def latest(source: int) -> Column:
        return F.last(F.when(F.col("source") == source, F.struct("fact")), ignorenulls=True).over(so_far)["fact"]

    typed = F.max(F.when(F.col("source") == 0, F.col("fact"))).over(so_far)
    best = F.array_max(F.array(typed, *[latest(t) for t in (INCOME, BALANCE_SHEET, CASH_FLOW)]))
    settled = events.select(*KEY, "field", "at", "starts", best.alias("best"), F.lead("at").over(landed).alias("next")).filter(
        F.col("next").isNull() | (F.col("next") > F.col("at")))
    now = F.struct(F.col("best").isNotNull().alias("held"), F.col("best.amount").alias("amount"))
    nothing = F.struct(F.lit(False).alias("held"), F.lit(None).cast("double").alias("amount"))
    return (settled.withColumn("now", now).withColumn("before", F.coalesce(F.lag("now").over(landed), nothing))
            .filter(F.col("now") != F.col("before")).select(*KEY, "field", "at", "now"))


def financials_versions(raw: DataFrame) -> DataFrame:
    """One row per version of a key: its quarter and money fields from ``known_from`` until just
    before ``known_to`` (NULL: still so).

    ``seq`` tells documents apart. Documents that land at the same moment count together; those
    that change nothing add no version; while a key has no document there is no row."""
    periods = st.document_periods(st.accepted_documents(documents_over_time(raw)),
                                  ["seq", "stock_symbol", "duration", "doc_type", "typed", "since", "until"])
    source = F.when(F.col("typed"), 0).otherwise(F.col("doc_type"))
    stretch = ["source", "since", "until"]
    candidates = fin.statement_candidates(periods.withColumn("source", source), *stretch)
    changes = _changes(fin.merge_candidates(candidates.filter(~F.col("field").isin(MULTIPLIERS)), *stretch))
    moments = changes.groupBy(*KEY, "at").agg(F.map_from_entries(F.collect_list(F.struct("field", "now"))).alias("changed"))
    landed = Window.partitionBy(*KEY).orderBy("at")
    so_far = landed.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = moments.select(*KEY, F.col("at").alias("known_from"), F.lead("at").over(landed).alias("known_to"), *[
        F.last(F.try_element_at("changed", F.lit(f)), ignorenulls=True).over(so_far).alias(f) for f in ["quarter", *MONEY_FIELDS]])
    held = F.filter(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f)["amount"].alias("amount")) for f in MONEY_FIELDS]),
                    lambda e: e["amount"].isNotNull())
    # Each period of a document gives its key a quarter row, even without a quarter.
    return state.filter("quarter.held").select(*KEY, "known_from", "known_to", F.col("quarter.amount").cast("int").alias("quarter"),
                                               F.map_from_entries(held).alias("values"))
