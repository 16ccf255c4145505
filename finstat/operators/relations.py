"""Relations between companies, sectors and statements.

The sector graph is many-to-many and may contain cycles, so its transitive closure is
computed by a frontier loop: each round joins the newest pairs to the edges, keeps only pairs
that are new or shorter than known, and checkpoints those alone to the session's checkpoint folder.
The loop ends when a round adds nothing, which happens after at most as many rounds as the longest
shortest path has new links. New links extend the pairs that are known in the same way.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finstat.operators.rejects import as_rejects
from finstat.sources.store import checkpoint_root


def resolve_companies(symbols: DataFrame, registry: DataFrame) -> DataFrame:
    """Match each distinct non-NULL symbol to exactly one stored company: 'matched'
    with its id, 'unknown_company' without a match, 'ambiguous_company' with several."""
    wanted = symbols.select("stock_symbol").filter(F.col("stock_symbol").isNotNull()).distinct()
    matches = registry.filter(F.col("stock_symbol").isNotNull()).groupBy("stock_symbol").agg(
        F.count(F.lit(1)).alias("n"), F.min("company_id").alias("company_id"))
    joined = wanted.join(matches, "stock_symbol", "left")
    status = (F.when(F.col("n").isNull(), "unknown_company").when(F.col("n") == 1, "matched")
              .otherwise("ambiguous_company"))
    return joined.select("stock_symbol", F.when(F.col("n") == 1, F.col("company_id")).alias("company_id"),
                         status.alias("status"))


def resolution_rejects(resolved: DataFrame, job: str) -> DataFrame:
    return as_rejects(resolved.filter(F.col("status") != "matched"), job, "status", seq=None)


def companies_with_sectors(registry: DataFrame, sectors: DataFrame) -> DataFrame:
    """Each stored company with its sector's and industry's catid and name."""
    sector = sectors.select(F.col("sector_id"), F.col("catid").alias("sector_catid"),
                            F.col("name").alias("sector_name"))
    industry = sectors.select(F.col("sector_id").alias("industry_id"), F.col("catid").alias("industry_catid"),
                              F.col("name").alias("industry_name"))
    return (registry.join(sector, "sector_id", "left").join(industry, "industry_id", "left")
            .select("company_id", "stock_symbol", "name", "sector_catid", "sector_name",
                    "industry_catid", "industry_name"))


def graph_edges(links: DataFrame) -> DataFrame:
    """Distinct (parent_id, child_id) edges with both ends present."""
    return links.filter(F.col("parent_id").isNotNull() & F.col("child_id").isNotNull()) \
        .select("parent_id", "child_id").distinct()


def sector_relatives(sectors: DataFrame, links: DataFrame, direction: str = "children") -> DataFrame:
    """Each sector's direct children with both sides named ('parents' gives the same
    pairs ordered from the child's side)."""
    parent = sectors.select(F.col("sector_id").alias("parent_id"), F.col("catid").alias("parent_catid"),
                            F.col("name").alias("parent_name"))
    child = sectors.select(F.col("sector_id").alias("child_id"), F.col("catid").alias("child_catid"),
                           F.col("name").alias("child_name"))
    pairs = graph_edges(links).join(parent, "parent_id").join(child, "child_id")
    cols = ["parent_id", "parent_catid", "parent_name", "child_id", "child_catid", "child_name"]
    if direction == "parents":
        cols = cols[3:] + cols[:3]
    return pairs.select(*cols)


PAIR = ["ancestor_id", "descendant_id"]


def shortest_pairs(pairs: DataFrame) -> DataFrame:
    """One row per pair, with its least depth; no pairs of a node with itself."""
    return pairs.filter(F.col("ancestor_id") != F.col("descendant_id")).groupBy(*PAIR).agg(
        F.min("depth").alias("depth"))


def _followed_by(pairs: DataFrame, more: DataFrame) -> DataFrame:
    """Paths along one pair of ``pairs`` and then one of ``more``."""
    rest = more.select(F.col("ancestor_id").alias("middle"), F.col("descendant_id").alias("end"), F.col("depth").alias("further"))
    return pairs.join(rest, pairs.descendant_id == rest.middle).select(
        "ancestor_id", F.col("end").alias("descendant_id"), (F.col("depth") + F.col("further")).alias("depth"))


def extend_closure(known: DataFrame, links: DataFrame) -> DataFrame:
    """The pairs that become new or shorter when ``links`` (parent_id, child_id) join a graph
    whose pairs are ``known`` (ancestor_id, descendant_id, depth). The ids may be of any type."""
    checkpoint_root(links.sparkSession)
    known = known.select(*PAIR, "depth")
    arriving = graph_edges(links).select(
        F.col("parent_id").alias("ancestor_id"), F.col("child_id").alias("descendant_id"), F.lit(1).alias("depth"))
    # One new link, and then any known path.
    onward = shortest_pairs(arriving.unionByName(_followed_by(arriving, known))).checkpoint()
    found: list[DataFrame] = []
    step = onward.unionByName(_followed_by(known, onward))
    while True:
        so_far = shortest_pairs(functools.reduce(DataFrame.unionByName, [known, *found])).withColumnRenamed("depth", "before")
        better = shortest_pairs(step).join(so_far, PAIR, "left").filter(
            F.col("before").isNull() | (F.col("depth") < F.col("before"))).select(*PAIR, "depth").checkpoint()
        if better.isEmpty():
            return shortest_pairs(functools.reduce(DataFrame.unionByName, found, better))
        found.append(better)
        step = _followed_by(better, onward)


def sector_closure(links: DataFrame) -> DataFrame:
    """Every (ancestor_id, descendant_id) pair joined by a directed path, with the
    fewest links on such a path; pairs of a sector with itself are left out."""
    kind = links.schema["parent_id"].dataType.simpleString()
    nothing = links.sparkSession.createDataFrame([], f"ancestor_id {kind}, descendant_id {kind}, depth int")
    return extend_closure(nothing, links)


def sector_cycles(links: DataFrame, closure: DataFrame) -> DataFrame:
    """Sectors from which a path returns to themselves, with the shortest cycle length."""
    edges = graph_edges(links)
    self_links = edges.filter(F.col("parent_id") == F.col("child_id")).select(
        F.col("parent_id").alias("sector_id"), F.lit(1).alias("cycle_length"))
    back = edges.filter(F.col("parent_id") != F.col("child_id")).join(
        closure, (closure.ancestor_id == edges.child_id) & (closure.descendant_id == edges.parent_id)).select(
        F.col("child_id").alias("sector_id"), (F.col("depth") + 1).alias("cycle_length"))
    return self_links.unionByName(back).groupBy("sector_id").agg(F.min("cycle_length").cast("int").alias("cycle_length"))


def companies_under_sector(registry: DataFrame, closure: DataFrame) -> DataFrame:
    """Every company under each sector, directly (depth 0) or through sub-sectors."""
    companies = registry.filter(F.col("sector_id").isNotNull()).select("company_id", "sector_id")
    direct = companies.select("sector_id", "company_id", F.lit(0).alias("depth"))
    below = companies.join(closure, companies.sector_id == closure.descendant_id).select(
        F.col("ancestor_id").alias("sector_id"), "company_id", "depth")
    return direct.unionByName(below).groupBy("sector_id", "company_id").agg(F.min("depth").cast("int").alias("depth"))
