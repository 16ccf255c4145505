"""Cleanup of landed statement documents.

A landed document maps each row label of one statement page to that row's cells, as
text. The jobs here trim the extra leading cells, parse money and dates, rename labels
to column names, check each document, and turn accepted documents into one record per
period. All per-document work is done with higher-order array and map expressions on
the document's own row, so none of it shuffles; only classification, which needs a
stock's documents in arrival order, groups by symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finstat.functions import parse_amount, is_amount, parse_mdy, quarter_number
from finstat.operators.rejects import as_rejects
from finstat.vocabulary import (KNOWN_LABELS, LABEL_FIELDS, LEADING_CELL_LABELS, PERIOD_LABELS,
                                QUARTER, STATEMENT_TYPES, MONEY_FIELDS)


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])


def _is_header(label: Column) -> Column:
    return label.isin(*PERIOD_LABELS)


def trimmed_data(data: Column) -> Column:
    """The document map with the extra first cell removed from the rows that carry one."""
    return F.transform_values(
        data, lambda k, v: F.when(k.isin(*LEADING_CELL_LABELS), F.filter(v, lambda x, i: i > 0)).otherwise(v))


def trim_leading_cells(raw: DataFrame) -> DataFrame:
    """Drop the first cell of 'Net Income Applicable to', 'Quarter:' and 'Period Ending:'."""
    return raw.withColumn("data", trimmed_data(F.col("data")))


def money_rows(data: Column) -> Column:
    """Only the money rows of a (trimmed) document map."""
    return F.map_filter(data, lambda k, v: ~_is_header(k))


def checked_documents(raw: DataFrame) -> DataFrame:
    """Documents with their trimmed map and the first failing check as ``reason``."""
    data = trimmed_data(F.col("data"))
    known = _literal_map(KNOWN_LABELS)
    unknown = F.exists(F.map_keys("t_data"), lambda k: F.try_element_at(known, k).isNull())
    no_period = ~F.coalesce(F.map_contains_key("t_data", F.col("period_ending_key")), F.lit(False))
    sizes = F.transform(F.map_values("t_data"), lambda v: F.coalesce(F.size(v), F.lit(-1)))
    ragged = F.array_min(sizes) != F.array_max(sizes)
    dates = F.try_element_at("t_data", F.col("period_ending_key"))
    bad_date = F.exists(dates, lambda c: parse_mdy(c).isNull())
    bad_amount = F.exists(F.map_values(money_rows(F.col("t_data"))),
                          lambda v: F.exists(v, lambda c: ~is_amount(c)))
    reason = (F.when(F.col("data").isNull(), "no_data")
              .when(unknown, "unknown_label")
              .when(no_period, "no_period")
              .when(ragged, "ragged")
              .when(bad_date, "bad_date")
              .when(bad_amount, "bad_amount"))
    return raw.withColumn("t_data", data).withColumn("reason", reason)


def validate_statements(raw: DataFrame) -> DataFrame:
    """Accept or reject each document with the first failing reason, checked in order:
    no_data, unknown_label, no_period, ragged, bad_date, bad_amount."""
    return checked_documents(raw).select("seq", "stock_symbol", F.col("reason").isNull().alias("valid"), "reason")


def validation_rejects(raw: DataFrame, job: str) -> DataFrame:
    checked = checked_documents(raw).filter(F.col("reason").isNotNull())
    return as_rejects(checked, job, "reason")


def scale_amounts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per money cell with its amount times the document multiplier, and the
    cells that are not amounts as ``bad_amount`` rejects (detail: label and cell)."""
    docs = raw.filter(F.col("data").isNotNull()).select(
        "seq", "stock_symbol", "mult", F.explode(money_rows(trimmed_data(F.col("data")))).alias("label", "cells"))
    cells = docs.select("seq", "stock_symbol", "mult", "label", F.posexplode("cells").alias("pos", "cell"))
    ok = is_amount(F.col("cell"))
    good = cells.filter(ok).select("seq", "label", F.col("pos").cast("int").alias("pos"),
                                   (parse_amount(F.col("cell")) * F.col("mult")).alias("amount"))
    bad = cells.filter(~ok)
    rejects = as_rejects(bad, "scale_amounts", F.lit("bad_amount"),
                         detail=F.to_json(F.struct(F.col("label"), F.col("cell"))))
    return good, rejects


def parse_periods(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Period end dates and fiscal quarters of each document by position, and date
    cells that are not real M/D/YYYY dates as ``bad_date`` rejects."""
    docs = raw.filter(F.col("data").isNotNull()).withColumn("t_data", trimmed_data(F.col("data")))
    dates = F.try_element_at("t_data", F.col("period_ending_key"))
    cells = docs.select("seq", "stock_symbol", F.try_element_at("t_data", F.lit(QUARTER)).alias("quarters"),
                        F.posexplode(dates).alias("pos", "cell"))
    parsed = cells.withColumn("period_end", parse_mdy(F.col("cell")))
    good = parsed.filter(F.col("period_end").isNotNull()).select(
        "seq", F.col("pos").cast("int").alias("pos"), "period_end",
        quarter_number(F.get(F.col("quarters"), F.col("pos"))).alias("quarter"))
    rejects = as_rejects(parsed.filter(F.col("period_end").isNull()), "parse_periods", F.lit("bad_date"),
                         detail=F.col("cell"))
    return good, rejects


def canonicalize_labels(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each known row label with its column name, and unknown labels as rejects."""
    known = _literal_map(KNOWN_LABELS)
    labels = raw.filter(F.col("data").isNotNull()).select(
        "seq", "stock_symbol", F.explode(F.map_keys("data")).alias("label"))
    labels = labels.withColumn("field", F.try_element_at(known, F.col("label")))
    good = labels.filter(F.col("field").isNotNull()).select("seq", "label", "field")
    rejects = as_rejects(labels.filter(F.col("field").isNull()), "canonicalize_labels",
                         F.lit("unknown_label"), detail=F.col("label"))
    return good, rejects


def document_periods(accepted: DataFrame, keep: list[str]) -> DataFrame:
    """One row per date-row position of accepted documents (with ``t_data``), carrying
    ``values``: money field to scaled amount at that position."""
    field_map = _literal_map(LABEL_FIELDS)
    amounts = F.transform_values(money_rows(F.col("t_data")),
                                 lambda k, v: F.transform(v, lambda c: parse_amount(c) * F.col("mult")))
    by_field = F.transform_keys(amounts, lambda k, v: F.try_element_at(field_map, k))
    docs = accepted.select(*keep, "mult", by_field.alias("amounts"),
                           F.try_element_at("t_data", F.lit(QUARTER)).alias("quarters"),
                           F.posexplode(F.try_element_at("t_data", F.col("period_ending_key"))).alias("pos", "date_cell"))
    return docs.select(
        *keep, F.col("pos").cast("int").alias("pos"), parse_mdy(F.col("date_cell")).alias("period_end"),
        quarter_number(F.get(F.col("quarters"), F.col("pos"))).alias("quarter"), "mult",
        F.transform_values("amounts", lambda k, v: F.get(v, F.col("pos"))).alias("values"))


def accepted_documents(raw: DataFrame) -> DataFrame:
    """Documents that pass every check, with their trimmed map as ``t_data``."""
    return checked_documents(raw).filter(F.col("reason").isNull()).drop("reason")


def transpose_statements(raw: DataFrame) -> DataFrame:
    """One record per period of each accepted document: position, period end, quarter,
    multiplier and a map from money field to amount."""
    periods = document_periods(accepted_documents(raw), ["seq", "stock_symbol", "duration", "doc_type"])
    return periods.select("seq", "stock_symbol", "duration", "doc_type", "pos", "period_end", "quarter",
                          "mult", "values")


def widen_statements(raw: DataFrame) -> DataFrame:
    """Accepted documents as one row per period holding each money field they have."""
    periods = document_periods(accepted_documents(raw), ["seq", "stock_symbol", "duration", "doc_type"])
    return periods.select("seq", "pos", "stock_symbol", "duration", "doc_type", "period_end", "quarter", "values")


def values_to_columns(df: DataFrame, drop_values: bool = True) -> DataFrame:
    """Spread the ``values`` map into one double column per money field (NULL if absent)."""
    out = df.select("*", *[F.try_element_at("values", F.lit(f)).alias(f) for f in MONEY_FIELDS])
    return out.drop("values") if drop_values else out


def columns_to_values(df: DataFrame) -> Column:
    """The ``values`` map of a wide row: every non-NULL money column."""
    pairs = F.map_from_arrays(F.array(*[F.lit(f) for f in MONEY_FIELDS]),
                              F.array(*[F.col(f) for f in MONEY_FIELDS]))
    return F.map_filter(pairs, lambda k, v: v.isNotNull())


def normalize_statements(raw: DataFrame, job: str = "normalize_statements") -> tuple[DataFrame, DataFrame]:
    """Accepted documents as long line items (one row per period and money field) and
    every other document as a reject with its reason."""
    checked = checked_documents(raw)
    periods = document_periods(checked.filter(F.col("reason").isNull()),
                       ["seq", "stock_symbol", "duration", "doc_type"])
    items = periods.select("stock_symbol", "duration", "doc_type", "period_end", "quarter",
                           F.explode("values").alias("field", "amount"), "mult", "seq")
    rejects = as_rejects(checked.filter(F.col("reason").isNotNull()), job, "reason")
    return items, rejects


def first_untyped(raw: DataFrame) -> DataFrame:
    """Per stock the ``seq`` of its first six untyped documents in order, and their number.

    Spark applies the ``rank <= 6`` limit inside each map task before the shuffle, so a stock
    with a huge number of re-landed documents still moves at most six keys per task; the
    counts are a partial aggregation as well."""
    untyped = raw.filter(F.col("doc_type").isNull()).select("seq", "stock_symbol")
    first_six = (untyped.withColumn("rank", F.row_number().over(
        Window.partitionBy("stock_symbol").orderBy("seq"))).filter(F.col("rank") <= 6)
        .groupBy("stock_symbol").agg(F.array_sort(F.collect_list("seq")).alias("first_six")))
    counts = untyped.groupBy("stock_symbol").agg(F.count(F.lit(1)).alias("n_untyped"))
    return (first_six.alias("r").join(counts.alias("c"), F.col("r.stock_symbol").eqNullSafe(F.col("c.stock_symbol")))
            .select(F.col("r.stock_symbol").alias("symbol"), "first_six", "n_untyped"))


def _slots() -> Column:
    """The six (duration, doc_type) slots in request order."""
    return F.array(*[F.struct(F.lit(d).alias("duration"), F.lit(t).alias("doc_type")) for d, t in STATEMENT_TYPES])


def _ranked_untyped(raw: DataFrame) -> DataFrame:
    """Untyped documents with their rank among the stock's first six (NULL beyond) and
    a status. Each meets its stock's one row, so documents that share a ``seq`` stay single;
    documents with a stored type never move."""
    firsts = first_untyped(raw)
    joined = (raw.filter(F.col("doc_type").isNull())
              .join(firsts, F.col("stock_symbol").eqNullSafe(F.col("symbol")), "left").drop("symbol")
              .withColumn("rank", F.nullif(F.array_position("first_six", F.col("seq")), F.lit(0)).cast("int")))
    status = (F.when(F.col("rank").isNull(), "leftover").when(F.col("n_untyped") >= 6, "classified")
              .otherwise("incomplete_set"))
    slot = F.get(_slots(), F.col("rank") - 1)
    return joined.withColumn("status", status).withColumn("slot", slot)


def classify_statements(raw: DataFrame) -> DataFrame:
    """Statement type of each document: the stored type when present; otherwise, per
    stock, the first six untyped documents by ``seq`` are quarterly then annual income,
    balance sheet and cash flow ('classified'), later ones are 'leftover', and a stock
    with fewer than six untyped documents is an 'incomplete_set'. NULL symbols form
    their own group."""
    typed = raw.filter(F.col("doc_type").isNotNull()).select(
        "seq", "stock_symbol", "duration", "doc_type", F.lit("classified").alias("status"))
    ranked = _ranked_untyped(raw.select("seq", "stock_symbol", "duration", "doc_type"))
    classified = F.col("status") == "classified"
    untyped = ranked.select("seq", "stock_symbol",
                            F.when(classified, F.col("slot.duration")).alias("duration"),
                            F.when(classified, F.col("slot.doc_type")).alias("doc_type"), "status")
    return typed.unionByName(untyped)


def classified_documents(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents with their classified duration and type ('classified' only), and the
    others as (seq, stock_symbol, reason) with their status as reason."""
    typed = raw.filter(F.col("doc_type").isNotNull())
    ranked = _ranked_untyped(raw)
    kept = (ranked.filter(F.col("status") == "classified")
            .withColumn("duration", F.col("slot.duration")).withColumn("doc_type", F.col("slot.doc_type"))
            .select(*raw.columns))
    rejected = ranked.filter(F.col("status") != "classified").select(
        "seq", "stock_symbol", F.col("status").alias("reason"))
    return typed.unionByName(kept), rejected


def filter_statements(raw: DataFrame, pattern: str = ":Z") -> DataFrame:
    """Documents whose symbol contains a match of ``pattern`` (unanchored regex)."""
    return raw.filter(F.coalesce(F.col("stock_symbol").rlike(pattern), F.lit(False)))


def distinct_symbols(raw: DataFrame) -> DataFrame:
    """Distinct non-NULL stock symbols of the landed documents."""
    return raw.select("stock_symbol").filter(F.col("stock_symbol").isNotNull()).distinct()


def field_catalog(raw: DataFrame) -> DataFrame:
    """Every raw row label with its cells in the newest document that has it."""
    rows = raw.filter(F.col("data").isNotNull()).select("seq", F.explode("data").alias("label", "cells"))
    return rows.groupBy("label").agg(F.max_by(F.struct("cells", "seq"), F.col("seq")).alias("w")) \
        .select("label", F.col("w.cells").alias("sample_cells"), F.col("w.seq").alias("seq"))


def union_statements(*frames: DataFrame) -> DataFrame:
    """Concatenate statement groups that may carry different columns."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def statement_groups(widened: DataFrame) -> list[DataFrame]:
    """Split widened rows into the six (duration, doc_type) statement groups."""
    return [widened.filter((F.col("duration") == d) & (F.col("doc_type") == t)) for d, t in STATEMENT_TYPES]
