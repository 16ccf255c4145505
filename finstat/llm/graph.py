"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finstat.llm.common import settle


def _to_least(links: DataFrame, by: str, other: str) -> DataFrame:
    """Least neighbour of each node, itself included."""
    return links.groupBy(by).agg(F.min(other).alias("least")).select(
        F.col(by).alias("node"), F.least("least", by).alias("least"))


def _are_stars(links: DataFrame) -> bool:
    """Whether every node either has one smaller neighbour or only larger ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
            .filter("up > 1 or (up = 1 and down > 0)").isEmpty())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its least node.

    Alternates two steps until every component is a star around its least node: every node links its larger neighbours to its
    least neighbour, then every node links itself and its smaller neighbours to the least of
    them. The number of links never grows, no task needs all links of a node, and few rounds
    are enough because stars are already final."""
    links = settle(links.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_to_least(both, "a", "b"), F.col("a") == F.col("node"))
                 .filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = _to_least(large, "a", "b")
        small = (large.join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b"))))
        links = settle(small.filter(F.col("a") != F.col("b")).distinct())
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
