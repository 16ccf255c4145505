"""Exact deduplication of texts with a heavy-hitter split.

A few texts may have a large share of all copies (an empty page, a cookie notice). Their
digests are found with Misra-Gries summaries, one per task, their surviving rows are
verified by exact counts, and that short list is broadcast, so rows of frequent texts are
settled where they lie. Only the remaining digests, none of which is frequent, shuffle.

Texts are equal when they are identical, character by character; a NULL text counts as
empty. The row with the largest ``doc_id`` stays (NULL is smallest); of repeated rows with
that ``doc_id`` exactly one stays. An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finstat.llm.common import read_table, settle, spare_name

COUNTERS = 1000


def text_digest(text="text"):
    """SHA-256 of the text in UTF-8, as lower-case hex."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def merge_counts(kept: dict, more: dict, counters: int) -> dict:
    """Misra-Gries merge: add up, then lower all counters by the first one beyond the limit."""
    total = Counter(kept)
    total.update(more)
    if len(total) <= counters:
        return total
    cut = sorted(total.values(), reverse=True)[counters]
    return {value: n - cut for value, n in total.items() if n > cut}


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters + 1`` digests, among them each one on at least ``2 / (counters + 1)``
    of all rows. A task's summary misses at most ``1 / (counters + 1)`` of its rows for any
    digest, so such a digest keeps at least that share in the sum of the summaries."""

    def summarise(batches):
        kept: dict = {}
        for batch in batches:
            kept = merge_counts(kept, Counter(batch.column(0).to_pylist()), counters)
        yield pa.RecordBatch.from_pydict({"digest": list(kept), "seen": list(kept.values())},
                                         pa.schema([("digest", pa.string()), ("seen", pa.int64())]))

    least = digests.count() / (counters + 1)
    return (digests.select("digest").mapInArrow(summarise, "digest string, seen long")
            .groupBy("digest").agg(F.sum("seen").alias("seen")).filter(F.col("seen") >= least).select("digest"))


def _winners(rows: DataFrame) -> DataFrame:
    """Per digest: how many rows have it, the largest doc_id, and the one row that stays."""
    return rows.groupBy("digest").agg(
        F.count(F.lit(1)).alias("group_size"), F.max("doc_id").alias("keep_id"),
        F.coalesce(F.max_by("row", "doc_id"), F.max("row")).alias("keep_row"))


def find_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One row per document: doc_id, keep_id (doc_id of the row that stays), group_size,
    kept and text_sha256."""
    rows = settle(docs.select("doc_id", text_digest().alias("digest"))
                  .withColumn("row", F.monotonically_increasing_id()))
    frequent = F.broadcast(frequent_digests(rows, counters))
    verified = F.broadcast(settle(_winners(rows.join(frequent, "digest", "left_semi"))))
    settled = rows.join(verified, "digest")
    others = rows.join(verified, "digest", "left_anti")
    return settled.unionByName(others.join(_winners(others), "digest")).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``docs`` without copies: one whole row per distinct text, with the same columns."""
    slim = settle(docs.select("doc_id", text_digest().alias("digest")))
    frequent = F.broadcast(frequent_digests(slim, counters))
    digest, winner, found, order = (spare_name(docs, n) for n in ("digest", "winner", "found", "order"))
    verified = settle(slim.join(frequent, "digest", "left_semi").groupBy("digest").agg(F.max("doc_id").alias(winner))
                      .select(F.col("digest").alias(digest), winner, F.lit(True).alias(found)))
    survivors = (docs.withColumn(digest, text_digest()).join(F.broadcast(verified), digest, "left")
                 .filter(F.col(found).isNull() | F.col("doc_id").eqNullSafe(F.col(winner))))
    first = Window.partitionBy(digest).orderBy(F.col("doc_id").desc_nulls_last())
    return survivors.withColumn(order, F.row_number().over(first)).filter(F.col(order) == 1).select(*docs.columns)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents."""
    return find_copies(read_table(spark, folder, "documents"))
