"""Phrases whose words stand together more often than chance, from truncated suffix trees.

Every word starts a suffix that is cut off after ``WIDTH`` words or at the end of its piece of
text. A phrase is a node of the tree of all suffixes, and its count is the sum over the leaves
below the node. The tree is never built as a whole: it is cut by the words that suffixes start
with. Those words are dealt to groups that each hold about ``BUDGET`` suffixes, and every group
builds its subtrees on its own. A word with too many suffixes for a group is extended: its
suffixes are dealt by all their words, and the groups' shares of its nodes are added up.

Suffixes are counted within blocks of text before they are shuffled, so a passage that many
documents share costs little per block. All suffixes of a block that start with the same word
travel as one row, a line for each. They end before words that are too rare for any phrase:
``BUCKETS`` sums of word counts tell most of these, and a word that shares its sum with others only
makes a suffix longer than needed. Cutting a phrase in two gives a score of
``a * a / (l * r)`` in millionths, for the counts of the phrase and of both parts; the lowest score
of all cuts is the phrase's own.

Defined results: NULL texts are empty, and a NULL language is ``und``. Only A-Z are lower-cased.
Equal scores of two cuts go to the shorter first part; phrases of equal score and count are ranked
by their bytes. Repeated rows count as often as they stand there. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finstat.llm.common import read_table, settle
from finstat.llm.shingles import word_hashes

WIDTH = 3
LEAST = 10
TOP = 2000
WHOLE = 50
BUDGET = 250_000
MOST_EXTENDED = 200_000
BYTES_AT_ONCE = 2_000_000
BUCKETS = 1 << 24
MIX = 0x9E3779B97F4A7C15

SPACES, CUTS = b" \t", b".,;:!?\n\x0b\x0c\r"
KIND = np.zeros(256, np.uint8)
KIND[list(SPACES)], KIND[list(CUTS)] = 1, 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of ``texts`` (large strings), the text that each stands in, and the number of
    its piece; pieces are numbered through all texts."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    kind = KIND[data]
    letter = kind == 0
    starts = letter.copy()
    starts[1:] &= ~letter[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[begins] = letter[begins]
    at = np.flatnonzero(starts)
    letters = LOWER[data[letter]]
    ends = np.append(np.cumsum(letter, dtype=np.int64)[at] - 1, len(letters))
    words = pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    text = np.searchsorted(offsets, at, side="right") - 1
    return words, text, np.searchsorted(np.flatnonzero(kind == 2), at) + text


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Languages and texts in blocks of bounded size; a text above that size is a block of its own."""
    for batch in batches:
        languages, texts = batch.column("lang"), batch.column("text").cast(pa.large_string())
        part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // BYTES_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            if start < end:
                yield languages.slice(start, end - start), texts.slice(start, end - start)


def bucket_of(hashes: np.ndarray) -> np.ndarray:
    """The sum that the count of a word with such a hash goes into."""
    return (hashes >> np.uint64(40)).astype(np.int64) % BUCKETS


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block, how often each word occurs in each language, and its bucket."""
    for languages, texts in blocks_of(batches):
        words, text, _ = split_words(texts)
        known, coded = languages.dictionary_encode(), words.dictionary_encode()
        found = pa.table({"lang": known.indices.to_numpy()[text], "word": coded.indices.to_numpy()}).group_by(
            ["lang", "word"], use_threads=False).aggregate([([], "count_all")])
        word = found.column("word").combine_chunks()
        yield from pa.table({
            "lang": known.dictionary.take(found.column("lang").combine_chunks()).cast(pa.string()),
            "phrase": coded.dictionary.take(word).cast(pa.string()),
            "bucket": bucket_of(word_hashes(coded.dictionary))[word.to_numpy()], "count": found.column("count_all")}).to_batches(100_000)


def count_suffixes(width: int, frequent: np.ndarray, extended: np.ndarray, parts: np.ndarray):
    """Per block, language and first word, the suffixes of 2 to ``width`` words: one line for each
    suffix with the words that follow the first, and a tab and their count if they occur more than
    once. Suffixes end before words whose bit in ``frequent`` isn't set. Those of words whose hash
    is in ``extended`` (in order) go into as many ``parts`` by all their words; part 0 has the others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for languages, texts in blocks_of(batches):
            words, text, piece = split_words(texts)
            known, coded = languages.dictionary_encode(), words.dictionary_encode()
            hashes, codes = word_hashes(coded.dictionary), coded.indices.to_numpy()
            bucket = bucket_of(hashes)
            usable = (frequent[bucket // 64] >> (bucket % 64).astype(np.uint64) & np.uint64(1)).astype(bool)[codes]
            follows = np.append(usable[1:] & usable[:-1] & (piece[1:] == piece[:-1]), False)[:len(codes)]
            at = np.flatnonzero(follows)
            columns = {"lang": known.indices.to_numpy()[text[at]], "w0": codes[at]}
            part = np.zeros(len(at), np.uint64)
            for ahead in range(1, width):
                goes_on = follows[np.minimum(at + ahead - 1, len(codes) - 1)] & (columns[f"w{ahead - 1}"] >= 0)
                columns[f"w{ahead}"] = np.where(goes_on, codes[np.minimum(at + ahead, len(codes) - 1)], -1)
                part = (part + np.where(goes_on, hashes[columns[f"w{ahead}"]], 0)) * np.uint64(MIX)
            near = np.searchsorted(extended[:-1], hashes)
            into = np.where(extended[near] == hashes, parts[near], 0)[columns["w0"]]
            part = (part >> np.uint64(32)).astype(np.int64)
            columns["part"] = np.where(into > 0, part % np.maximum(into, 1) + 1, 0)
            found = pa.table(columns).group_by(list(columns), use_threads=False).aggregate([([], "count_all")])
            kinds = [found.column(c).to_numpy() for c in ("lang", "w0", "part")]
            order = np.lexsort(kinds[::-1])
            found, kinds = found.take(pa.array(order)), [k[order] for k in kinds]
            if not len(found):
                continue
            starts = np.flatnonzero(np.append(True, np.any([np.diff(k) != 0 for k in kinds], axis=0)))
            times = found.column("count_all").combine_chunks()
            lines = []
            for ahead in range(1, width):
                place = found.column(f"w{ahead}").combine_chunks()
                lines.append(coded.dictionary.take(pc.if_else(pc.less(place, 0), None, place)))
            lines = pc.binary_join_element_wise(*lines, pa.scalar(" ", pa.large_string()), null_handling="skip")
            times = pc.if_else(pc.equal(times, 1), None, times).cast(pa.large_string())
            lines = pc.binary_join_element_wise(lines, times, pa.scalar("\t", pa.large_string()), null_handling="skip")
            lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(lines)), pa.int32()), lines)
            lang, first, part = (k[starts] for k in kinds)
            yield from pa.table({
                "lang": known.dictionary.take(pa.array(lang)).cast(pa.string()),
                "first": coded.dictionary.take(pa.array(first)).cast(pa.string()), "part": part,
                "lines": pc.binary_join(lists, pa.scalar("\n", pa.large_string())).cast(pa.string())}).to_batches(20_000)

    return count


def frequent_buckets(words: DataFrame, least: int) -> np.ndarray:
    """One bit per bucket: whether its words occur ``least`` times together."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bucket") % 64).cast("int"))
    rows = words.groupBy("bucket").agg(F.sum("count").alias("count")).filter(F.col("count") >= least).groupBy(
        F.floor(F.col("bucket") / 64).alias("place")).agg(F.bit_or(bit).alias("bits")).collect()
    bits = np.zeros(BUCKETS // 64, np.int64)
    bits[[r["place"] for r in rows]] = [r["bits"] for r in rows]
    return bits.view(np.uint64)


def subtrees(width: int, least: int):
    """The nodes of two and more words in one group's subtrees. Sorted by their words, the leaves
    below a node stand side by side, and the node's count is the sum of their counts."""

    def build(group: pa.Table) -> pa.Table:
        lines = pc.split_pattern(group.column("lines").combine_chunks(), "\n")
        row, rests = pc.list_parent_indices(lines).to_numpy(), lines.flatten()
        times = np.ones(len(rests), np.int64)
        several = pc.match_substring(rests, "\t")
        if pc.any(several).as_py():
            pairs = pc.split_pattern(rests.filter(several), "\t").flatten()
            times[several.to_numpy(zero_copy_only=False)] = pairs[1::2].cast(pa.int64()).to_numpy()
            rests = pc.replace_with_mask(rests, several, pairs[::2])
        words = pc.split_pattern(rests, " ")
        codes = words.flatten().dictionary_encode().indices.to_numpy()
        starts, lengths = words.offsets.to_numpy()[:-1], words.value_lengths().to_numpy()
        levels = [group.column(c).combine_chunks().dictionary_encode().indices.to_numpy()[row] for c in ("lang", "first")]
        for depth in range(width - 1):
            inside = lengths > depth
            levels.append(np.where(inside, codes[np.where(inside, starts + depth, 0)], -1))
        order = np.lexsort(levels[::-1])
        counts, split = times[order], group.column("part").to_numpy()[row[order]] > 0
        border = np.zeros(len(order), bool)
        border[0] = True
        nodes = []
        for depth, level in enumerate(levels):
            border[1:] |= np.diff(level[order]) != 0
            if depth < 2:
                continue
            at = np.flatnonzero(border)
            total = np.add.reduceat(counts, at)
            # Shares of an extended word's inner nodes can be small; they are added up later.
            keep = (level[order][at] >= 0) & ((total >= least) | (split[at] & (depth < width)))
            leaf = pa.array(order[at[keep]])
            top = group.take(pa.array(row[order[at[keep]]]))
            rest = pc.binary_join(pc.list_slice(words.take(leaf), 0, depth - 1), " ")
            phrase = pc.binary_join_element_wise(top.column("first").combine_chunks(), rest, " ")
            nodes.append(pa.table({"lang": top.column("lang"), "phrase": phrase,
                                   "words": pa.array(np.full(len(phrase), depth, np.int32)),
                                   "count": pa.array(total[keep])}))
        return pa.concat_tables(nodes)

    return build


def phrase_counts(texts: DataFrame, words: DataFrame, width: int, least: int) -> DataFrame:
    """(lang, phrase, words, count) of all phrases of 2 to ``width`` words that occur ``least``
    times, from (lang, text) and the counts of single words."""
    total = words.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    groups = total // BUDGET + 1
    # Fewer than MOST_EXTENDED words can each have more than that part of all suffixes.
    limit = max(BUDGET // 4, total // MOST_EXTENDED)
    often = words.groupBy("phrase").agg(F.sum("count").alias("count")).filter(F.col("count") > limit).collect()
    extended = word_hashes(pa.array([r["phrase"] for r in often] + [""], pa.large_string()))
    parts = np.array([r["count"] // limit + 1 for r in often] + [0])
    order = np.argsort(extended)
    suffixes = texts.mapInArrow(count_suffixes(width, frequent_buckets(words, least), extended[order], parts[order]),
                                "lang string, first string, part long, lines string")
    dealt = suffixes.withColumn("group", F.pmod(F.xxhash64("lang", "first", "part"), F.lit(groups)))
    nodes = dealt.groupBy("group").applyInArrow(
        subtrees(width, least), "lang string, phrase string, words int, count long")
    return nodes.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count")).filter(F.col("count") >= least)


def with_count(cuts: DataFrame, part: str, counts: DataFrame, often: int) -> DataFrame:
    """``cuts`` with ``n_<part>``, the count of the phrase in column ``part``. The phrases that occur
    more than ``often`` times are part of many others: they are joined without a shuffle."""
    name = f"n_{part}"
    known = counts.select("lang", F.col("phrase").alias(part), F.col("count").alias(name))
    tried = cuts.join(F.broadcast(known.filter(F.col(name) > often)), ["lang", part], "left")
    return tried.filter(F.col(name).isNotNull()).unionByName(
        tried.filter(F.col(name).isNull()).drop(name).join(known.filter(F.col(name) <= often), ["lang", part]))


def cut_score(whole: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * whole**2 / (left * right)), exact for counts of up to 13 digits."""
    a, l, r = (c.cast("decimal(13,0)") for c in (whole, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)


def find_collocations(documents: DataFrame, width: int = WIDTH, least: int = LEAST, top: int = TOP) -> DataFrame:
    """From (lang, text): per language the ``top`` phrases of 2 to ``width`` words by score, as
    (lang, rank, phrase, a, l, r, n, score). Phrases that mostly occur inside one longer candidate
    (``WHOLE`` percent of the time and more) are left to that one."""
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = settle(texts.mapInArrow(count_words, "lang string, phrase string, bucket long, count long")
                   .groupBy("lang", "phrase", "bucket").agg(F.sum("count").alias("count")))
    found = settle(phrase_counts(texts, words, width, least))
    sizes = words.groupBy("lang").agg(F.sum("count").alias("n"))
    often = words.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0] // 20_000
    counts = words.filter(F.col("count") >= least).drop("bucket").unionByName(found.drop("words"))

    parts = F.split("phrase", " ")
    cuts = found.select("lang", "phrase", "words", F.col("count").alias("a"),
                        F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice(parts, F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice(parts, F.col("k") + 1, F.col("words")), " ").alias("rest"))
    cuts = with_count(with_count(cuts, "first", counts, often), "rest", counts, often)
    scored = cuts.withColumn("score", cut_score(F.col("a"), F.col("n_first"), F.col("n_rest"))).groupBy(
        "lang", "phrase", "a").agg(F.min(F.struct("score", "k", F.col("n_first").alias("l"), F.col("n_rest").alias("r"))).alias("cut"))

    inner = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
            F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: F.array_join(F.slice(parts, at, size), " ")))))
    inside = found.filter(F.col("words") > 2).select("lang", inner.alias("phrase"), "count").groupBy(
        "lang", "phrase").agg(F.max("count").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").filter(
        F.coalesce(F.col("longer") * 100 < F.col("a") * WHOLE, F.lit(True))).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    deal = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    best = deal.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    best = best.filter(F.col("rank") <= top).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of all documents."""
    return find_collocations(read_table(spark, folder, "documents"))
