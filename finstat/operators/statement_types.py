"""Statement types told from row labels: an income statement has other rows than a balance sheet.

Typed documents show how many documents of each type carry each label. A document without a type
gets the one under which its own labels are most likely (naive Bayes over the labels it has).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finstat.vocabulary import BALANCE_SHEET, CASH_FLOW, INCOME

TYPES = [INCOME, BALANCE_SHEET, CASH_FLOW]
# Logarithms are added as whole parts of this size, so that the order of labels never matters.
PARTS = 1_000_000
HELD_OUT = 5


def label_weights(typed: DataFrame) -> DataFrame:
    """From documents with a doc_type: per label the log-likelihood under each type, and whether the
    label tells types apart, that is, occurs in some of them but not in all."""
    documents = typed.filter(F.col("doc_type").isin(*TYPES) & F.col("data").isNotNull()).select("doc_type", "data")
    of_type = [F.count_if(F.col("doc_type") == t).alias(f"n{t}") for t in TYPES]
    totals = documents.agg(*of_type).first()
    counts = documents.select("doc_type", F.explode(F.map_keys("data")).alias("label")).groupBy("label").agg(*of_type)
    present = sum(F.when(F.col(f"n{t}") > 0, 1).otherwise(0) for t in TYPES)
    return counts.select("label", (present < len(TYPES)).alias("telling"), *[
        F.round(F.log((F.col(f"n{t}") + 0.5) / (totals[f"n{t}"] + 1)) * PARTS).cast("bigint").alias(f"w{t}") for t in TYPES])


def type_by_labels(documents: DataFrame, weights: DataFrame) -> DataFrame:
    """(seq, doc_type) of each document with a telling label; none if two types fit equally well."""
    labels = documents.filter(F.col("data").isNotNull()).select("seq", F.explode(F.map_keys("data")).alias("label"))
    scored = labels.join(weights, "label").groupBy("seq").agg(
        F.max("telling").alias("telling"), *[F.sum(f"w{t}").alias(f"w{t}") for t in TYPES]).filter("telling")
    ranked = F.sort_array(F.array(*[F.struct(F.col(f"w{t}").alias("weight"), F.lit(t).alias("type")) for t in TYPES]), asc=False)
    best = scored.select("seq", ranked.alias("r"))
    return best.filter(best.r[0]["weight"] > best.r[1]["weight"]).select("seq", F.col("r")[0]["type"].alias("doc_type"))


def is_held_out() -> F.Column:
    """One in ``HELD_OUT`` documents, by its number."""
    return F.pmod(F.xxhash64("seq"), F.lit(HELD_OUT)) == 0


def held_out_errors(typed: DataFrame, weights: DataFrame) -> DataFrame:
    """How many held-out documents there are, and how many get no type or a wrong one."""
    kept_out = typed.filter(is_held_out() & F.col("data").isNotNull())
    guessed = type_by_labels(kept_out, weights).withColumnRenamed("doc_type", "guess")
    return kept_out.select("seq", "doc_type").join(guessed, "seq", "left").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(~F.col("doc_type").eqNullSafe(F.col("guess"))).alias("wrong"))
