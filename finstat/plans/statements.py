"""Jobs over the landed statement documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finstat.operators import statement_types as types
from finstat.operators import statements as ops
from finstat.operators.rejects import as_rejects
from finstat.sources import read_documents, default_store
from finstat.vocabulary import QUARTERLY, INCOME


def quarterly_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's gross and net margin per quarter from its quarterly income
    statements. Documents are validated first; when several documents cover the same
    company quarter, the newest (highest seq) one supplies all three amounts."""
    raw = read_documents(spark, folder).filter((F.col("duration") == QUARTERLY) & (F.col("doc_type") == INCOME))
    periods = ops.transpose_statements(raw)
    picked = periods.select(
        "stock_symbol", "period_end",
        F.struct("seq", "pos").alias("order"),
        F.struct("quarter",
                 F.try_element_at("values", F.lit("total_revenue")).alias("revenue"),
                 F.try_element_at("values", F.lit("cost_of_revenue")).alias("cost"),
                 F.try_element_at("values", F.lit("net_income")).alias("net")).alias("v"))
    newest = picked.groupBy("stock_symbol", "period_end").agg(F.max_by("v", "order").alias("v"))
    revenue = F.nullif(F.col("v.revenue"), F.lit(0.0))
    return newest.select(
        "stock_symbol", "period_end", F.col("v.quarter").alias("quarter"),
        F.try_divide(F.col("v.revenue") - F.col("v.cost"), revenue).alias("gross_margin"),
        F.try_divide(F.col("v.net"), revenue).alias("net_margin"))


def trim_leading_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the extra first cell of the three header-like rows removed."""
    return ops.trim_leading_cells(read_documents(spark, folder)).select("seq", "data")


def scale_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every money cell as a scaled amount; malformed cells are written as rejects."""
    good, rejects = ops.scale_amounts(read_documents(spark, folder))
    default_store(spark, "scale_amounts").publish("rejects", rejects)
    return good


def parse_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Period end and fiscal quarter of each date-row position; bad dates are rejects."""
    good, rejects = ops.parse_periods(read_documents(spark, folder))
    default_store(spark, "parse_periods").publish("rejects", rejects)
    return good


def canonicalize_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Column name of every known row label; unknown labels are written as rejects."""
    good, rejects = ops.canonicalize_labels(read_documents(spark, folder))
    default_store(spark, "canonicalize_labels").publish("rejects", rejects)
    return good


def validate_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict per document; invalid ones are also written to the rejects table."""
    raw = read_documents(spark, folder)
    default_store(spark, "validate_statements").publish("rejects", ops.validation_rejects(raw, "validate_statements"))
    return ops.validate_statements(raw)


def transpose_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted documents as one record per period with a field-to-amount map."""
    return ops.transpose_statements(read_documents(spark, folder))


def widen_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted documents widened per period; also stored with one column per field."""
    widened = ops.widen_statements(read_documents(spark, folder))
    default_store(spark, "widen_statements").publish("wide_statements", ops.values_to_columns(widened))
    return widened


def classify_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Statement type of every document; incomplete sets are written as rejects."""
    classes = ops.classify_statements(read_documents(spark, folder))
    rejects = classes.filter(F.col("status") == "incomplete_set")
    default_store(spark, "classify_statements").publish("rejects", as_rejects(rejects, "classify_statements", "status"))
    return classes


def normalize_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Long line items of accepted documents (stored types); rejects are written."""
    items, rejects = ops.normalize_statements(read_documents(spark, folder))
    default_store(spark, "normalize_statements").publish("rejects", rejects)
    return items


def filter_statements(spark: SparkSession, folder: str, pattern: str = ":Z") -> DataFrame:
    """Documents whose symbol matches ``pattern`` anywhere."""
    return ops.filter_statements(read_documents(spark, folder), pattern)


def distinct_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return ops.distinct_symbols(read_documents(spark, folder))


def field_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return ops.field_catalog(read_documents(spark, folder))


def read_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The landed documents under their declared schema."""
    return read_documents(spark, folder)


def union_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Classified, accepted documents widened and concatenated over the six groups."""
    kept, _ = ops.classified_documents(read_documents(spark, folder))
    widened = ops.widen_statements(kept)
    return ops.union_statements(*ops.statement_groups(widened))


def statement_type_by_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The type of each statement landed without one, told from its row labels, next to the type
    that its place among the stock's documents gives. The store has the error on typed documents
    kept out of learning, and the documents whose type stays open as rejects."""
    raw = read_documents(spark, folder)
    typed, untyped = raw.filter("doc_type is not null"), raw.filter("doc_type is null")
    store = default_store(spark, "statement_type_by_labels")
    store.publish("tested_label_weights", types.label_weights(typed.filter(~types.is_held_out())))
    store.publish("held_out_errors", types.held_out_errors(typed, store.read("tested_label_weights")))
    store.publish("label_weights", types.label_weights(typed))
    found = types.type_by_labels(untyped, store.read("label_weights"))
    placed = ops.classify_statements(raw).select("seq", F.col("doc_type").alias("position_type"))
    store.publish("types", untyped.select("seq", "stock_symbol").join(placed, "seq", "left").join(found, "seq", "left"))
    result = store.read("types")
    store.publish("rejects", as_rejects(result.filter("doc_type is null"), "statement_type_by_labels", F.lit("unsure_type")))
    return result.select("seq", "stock_symbol", "position_type", "doc_type")
