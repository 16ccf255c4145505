"""Mixing sources to target weights by weighted fair queueing.

The documents of each source are shuffled by a seeded hash. A document's virtual finish
time is its source's running size up to and including it, divided by the source's target;
a second or third pass over a source continues the running size. Taking documents in the
order of virtual finish times until the budget is spent gives each source its target.

Running sums are built from fixed ranges of the shuffle order, and the cut from ranges of
the finish times, so that no task holds a whole source. The result of a cut is one row per
source: how often all its documents are taken, and up to which shuffle key once more.

Defined results: a NULL text has size 0; documents of size 0 are taken as their place in
the order says and count nothing; a NULL source is a source of its own and the last one;
repeated rows have the same key and are taken alike; an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finstat.llm.common import broadcast_within, read_table, settle, spare_name

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_PASSES = 3
SEED = 20131018
FINISH_RANGES = 1 << 16


def text_size(text="text"):
    """Number of words (runs without ASCII white space); 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def shuffle_key(seed: int = SEED):
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def source_targets(sized: DataFrame, weights=WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """Per source: source_size and target. Sources in code-point order (NULL last) take the
    weights in turn and share the total size by weight; a target ends at ``most_passes``
    times its source's size, and what that leaves over is shared by weight again."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
    by_room = Window.orderBy((F.col("cap") / F.col("weight")), F.col("source").asc_nulls_last())
    before, everything = by_room.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = sources.withColumn("cap", F.col("source_size") * float(most_passes)).withColumn("level", left / sharing)
    capped = F.col("cap") <= F.col("weight") * F.col("level")
    level = F.max(F.when(~capped, F.col("level"))).over(everything)
    return levels.select("source", "source_size",
                         F.when(capped, F.col("cap")).otherwise(F.col("weight") * level).alias("target"))


def _running_size(sized: DataFrame) -> DataFrame:
    """``sized`` with ``so_far``: the size of the source's documents up to this one."""
    part = F.shiftright(F.col("key"), 52)
    sums = sized.withColumn("part", part).groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source", "part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("start"))
    rows, starts = sized.withColumn("part", part).alias("r"), starts.alias("s")
    joined = rows.join(starts, F.col("r.source").eqNullSafe(F.col("s.source")) & (F.col("r.part") == F.col("s.part")))
    inside = Window.partitionBy("r.source", "r.part").orderBy("r.key")
    return joined.select("r.source", "r.key", "r.size", (F.col("start") + F.sum("r.size").over(inside)).alias("so_far"))


def mixing_plan(sized: DataFrame, weights=WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """From (source, key, size) of all documents: per source its source_size, target,
    ``passes`` (times that every document is taken) and ``last_key`` (documents up to this
    shuffle key are taken once more)."""
    targets = settle(source_targets(sized, weights, most_passes))
    running, sources = _running_size(sized).alias("d"), broadcast_within(targets).alias("t")
    finish = F.transform(F.sequence(F.lit(0), F.lit(most_passes - 1)), lambda i: F.when(
        F.col("target") > 0, (i * F.col("source_size") + F.col("so_far")) / F.col("target")).otherwise(F.lit(0.0)))
    queued = settle(running.join(sources, F.col("d.source").eqNullSafe(F.col("t.source")))
                    .select("d.source", "key", "size", finish.alias("finish")))

    times = queued.select("size", F.explode("finish").alias("finish"))
    bounds = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (times.groupBy(F.floor(F.col("finish") * FINISH_RANGES).alias("range")).agg(F.sum("size").alias("size"))
              .withColumn("before", F.coalesce(F.sum("size").over(bounds), F.lit(0))))
    budget = targets.agg(F.sum("source_size")).first()[0] or 0
    cut = ranges.filter(F.col("before") + F.col("size") > budget).orderBy("range").first()
    if cut is None:
        last = float("inf")
    else:
        in_range = times.filter(F.floor(F.col("finish") * FINISH_RANGES) == cut["range"])
        by_time = in_range.groupBy("finish").agg(F.sum("size").alias("size")).withColumn(
            "spent", F.lit(cut["before"]) + F.sum("size").over(Window.orderBy("finish")))
        fits = by_time.filter(F.col("spent") <= budget).agg(F.max("finish")).first()[0]
        last = fits if fits is not None else math.nextafter(cut["range"] / FINISH_RANGES, -1.0)
    taken = queued.select("source", "key", F.size(F.filter("finish", lambda f: f <= last)).alias("copies"))
    passes = taken.groupBy("source").agg(
        F.min("copies").alias("passes"), F.max("copies").alias("most"),
        F.max(F.struct("copies", "key")).alias("last"))
    cuts = passes.select(F.col("source").alias("name"), "passes",
                         F.when(F.col("most") > F.col("passes"), F.col("last.key")).alias("last_key"))
    return settle(targets.join(cuts, F.col("source").eqNullSafe(F.col("name"))).drop("name"))


def copies_taken(key):
    """How often the mix takes a document, from its key and its source's row of the plan."""
    return F.col("passes") + F.when(key <= F.col("last_key"), 1).otherwise(0)


def mix_documents(docs: DataFrame, weights=WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """The mixed corpus: ``docs`` with each document as often as the mix takes it."""
    plan = mixing_plan(settle(docs.select("source", shuffle_key().alias("key"), text_size().alias("size"))),
                       weights, most_passes)
    copy, name = spare_name(docs, "copy"), spare_name(docs, "plan_source")
    cuts = broadcast_within(plan.select(F.col("source").alias(name), F.struct("passes", "last_key").alias(copy)))
    passes = F.col(copy)["passes"] + F.when(shuffle_key() <= F.col(copy)["last_key"], 1).otherwise(0)
    return (docs.join(cuts, docs["source"].eqNullSafe(cuts[name])).filter(passes > 0)
            .withColumn(copy, F.explode(F.sequence(F.lit(1), passes))).select(*docs.columns))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents takes of each: doc_id, size, source_size, target (of its
    source) and taken (its words in the mix, repeats counted)."""
    sized = settle(read_table(spark, folder, "documents").select(
        "doc_id", "source", shuffle_key().alias("key"), text_size().alias("size")))
    plan = mixing_plan(sized)
    cuts = broadcast_within(plan.withColumnRenamed("source", "name"))
    return sized.join(cuts, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies_taken(F.col("key"))).alias("taken"))
