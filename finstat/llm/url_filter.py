"""URL filter: a domain list, and path templates learnt from it for all other urls.

The list's verdicts label the urls that it reaches. Per host, paths form a tree of segments.
Level by level, a segment stays literal only where its share of blocked urls differs from its
siblings' by more than chance, however rare it is; all others (ids, dates, slugs and branches that
look alike) become one wildcard branch. The more siblings there are, the more of them differ by
chance, so the test allows for their number. A template is blocked when its labelled urls are
mostly blocked, smoothed towards allowing by its urls without a label. Everything runs as
DataFrame operations over distinct paths with counts, so a busy host costs no more than its
distinct paths.

Defined results: a NULL url or one without ``://`` has an empty host and path and is allowed
unless a rule says otherwise; paths are read to their last segment; repeated rows are judged
each; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finstat.llm.common import broadcast_within, join_groups, read_table, settle

# Verdict and rule: a domain, which includes its subdomains, and the start of a path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
# A difference is more than chance where chance gives it less often than one of two standard deviations.
CHANCE = 0.0455
SMOOTHING = 2.0
UNLABELLED = 0.25
PURE = 0.5


def url_parts(url="url"):
    """Host (ASCII letters in lower case) and path of a url, as two columns."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = [F.coalesce(F.regexp_extract(F.col(url), pattern, i), F.lit("")) for i in (1, 2)]
    return F.translate(part[0], string.ascii_uppercase, string.ascii_lowercase), part[1]


def matching_rule(host, path, rules=RULES):
    """(rule, verdict) of the longest rule that fits, else NULL."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found, F.lit(None))


def _log_factorial(n):
    """Stirling's series; its error is below 0.001 from 1 on."""
    n = n.cast("double")
    series = n * F.log(n) - n + F.log(2 * math.pi * n) / 2 + 1 / (12 * n) - 1 / (360 * n * n * n)
    return F.when(n < 2, 0.0).otherwise(series)


def differs(urls, blocked, all_urls, all_blocked, siblings):
    """Whether a branch has more or fewer blocked urls than chance gives to any of ``siblings``
    branches when it deals the blocked ones out among all urls (Fisher's exact test)."""
    more = blocked * all_urls > all_blocked * urls
    marked = F.when(more, blocked).otherwise(urls - blocked)
    all_marked = F.when(more, all_blocked).otherwise(all_urls - all_blocked)
    cells = [marked, all_marked - marked, urls - marked, all_urls - all_marked - urls + marked]
    sums = [urls, all_urls - urls, all_marked, all_urls - all_marked]
    log_chance = (sum(map(_log_factorial, sums)) - _log_factorial(all_urls) - sum(map(_log_factorial, cells)))
    # Still more uneven outcomes get rarer at least as fast as the next one does.
    next_one = cells[1] * cells[2] / ((cells[0] + 1) * (cells[3] + 1))
    return (next_one < 1) & (2 * siblings * F.exp(log_chance) < CHANCE * (1 - next_one))


def literal_segments(branches: DataFrame, siblings: DataFrame) -> DataFrame | None:
    """Host, template and segment of the ``branches`` that stay literal. Each one found leaves the
    wildcard branch, whose others are then compared among themselves."""
    found = []
    while not siblings.filter("siblings > 1").isEmpty():
        tested = settle(branches.join(broadcast_within(siblings), ["host", "template"]).select(
            "host", "template", "segment", "urls", "blocked",
            differs(*map(F.col, ("urls", "blocked", "all_urls", "all_blocked", "siblings"))).alias("literal")))
        literal = tested.filter("literal").select("host", "template", "segment")
        if literal.isEmpty():
            break
        found.append(literal)
        branches = tested.filter("not literal").drop("literal")
        siblings = mixed_branches(branches)
    return reduce(DataFrame.unionByName, found) if found else None


def mixed_branches(branches: DataFrame) -> DataFrame:
    """Parents of ``branches`` with blocked and other urls; only below them is there something to tell apart."""
    return settle(branches.groupBy("host", "template").agg(
        F.sum("urls").alias("all_urls"), F.sum("blocked").alias("all_blocked"), F.count(F.lit(1)).alias("siblings"))
        .filter("all_blocked > 0 and all_blocked < all_urls"))


def path_templates(paths: DataFrame) -> DataFrame:
    """``paths`` (host, path, urls, labelled, blocked) with the template of each path. It ends in
    wildcards from the level on where no branch has both blocked and other urls."""
    segments = F.split(F.regexp_replace("path", "^/", ""), "/")
    tree, level = paths.withColumn("segments", segments).withColumn("template", F.lit("")), 0
    while True:
        here = tree.withColumn("segment", F.get("segments", F.lit(level)))
        branches = settle(here.filter("segment is not null").groupBy("host", "template", "segment").agg(
            F.sum("urls").alias("urls"), F.sum("blocked").alias("blocked")))
        mixed = mixed_branches(branches)
        if mixed.isEmpty():
            rest = F.repeat(F.lit("/*"), F.greatest(F.size("segments") - level, F.lit(0)))
            return tree.withColumn("template", F.concat("template", rest)).drop("segments")
        literal = literal_segments(branches, mixed)
        name = F.lit("*")
        if literal is not None:
            here = here.join(broadcast_within(literal.withColumn("literal", F.col("segment"))),
                             ["host", "template", "segment"], "left")
            name = F.coalesce("literal", name)
        step = F.when(F.col("segment").isNull(), "").otherwise(F.concat(F.lit("/"), name))
        tree = here.select("host", "path", "urls", "labelled", "blocked", "segments",
                           F.concat("template", step).alias("template"))
        tree = tree if literal is None else settle(tree)
        level += 1


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """``page_id``, host, path, rule, verdict, the url's template and its purity."""
    host, path = url_parts()
    urls = settle(pages.select("page_id", host.alias("host"), path.alias("path"))
                  .withColumn("match", matching_rule(F.col("host"), F.col("path"), rules)))
    paths = settle(urls.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("urls"), F.count("match").alias("labelled"),
        F.count_if(F.col("match.verdict") == "block").alias("blocked")))
    templates = settle(path_templates(paths))
    purity = templates.groupBy("host", "template").agg(
        (F.sum("blocked") / (F.sum("labelled") + SMOOTHING + UNLABELLED * F.sum(F.col("urls") - F.col("labelled"))))
        .alias("purity"), F.count(F.lit(1)).alias("paths"))
    judged = join_groups(templates.select("host", "path", "urls", "template"), purity, ["host", "template"], "paths")
    learnt = F.when(F.col("purity") > PURE, "block").otherwise("allow")
    return join_groups(urls, judged, ["host", "path"], "urls").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", learnt).alias("verdict"), "template", "purity")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every page."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"))
