"""Near-duplicate texts by consistent weighted sampling over TF-IDF word shingles.

Two texts are linked when the weighted Jaccard similarity of their shingles of five words is
at least 0.8, and documents connected by links form a group, of which the one with the
smallest ``doc_id`` stays. Steps:

1. Document frequencies: which shingles are in at least one text of a hundred, exactly.
2. Each text gives ``BANDS`` keys, each made of ``BAND_SAMPLES`` consistent samples. Texts
   that are 0.8 alike miss each other in all bands once in 38,000 times.
3. Identical texts are one class from here on. In the bucket of each band key every class is
   compared with the bucket's hub, the class with the most company over all its buckets. That
   connects nearly all groups at a cost that grows with their size only.
4. Where a bucket still holds classes of different groups, these are compared with all others
   in the bucket, in blocks of bounded size past which a bounded number of others pass in one
   task. No pair is left out and none becomes a row.
5. Every comparison computes the weighted Jaccard similarity of the whole texts.

Defined results: texts without words (NULL, empty, white space) are copies of one another;
texts of fewer than five words are one shingle; of repeated rows one stays; a NULL ``doc_id``
counts as the largest; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finstat.llm.common import join_groups, read_table, settle, spare_name
from finstat.llm.graph import connected_components
from finstat.llm.shingles import ConsistentSampler, HeldTexts, ShingleWeights, text_shingles, weighted_jaccard

SIMILARITY = 0.8
BANDS = 20
BAND_SAMPLES = 4
COMMON_SHARE = 0.01
COUNTED_AT_ONCE = 1_000_000
BLOCK = 256
PASSING = 1024
HUB_PARTS = 64


def _counts(hashes: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(times.astype(np.int64))],
                                      names=["shingle", "texts"])


def common_shingles(docs: DataFrame, share: float = COMMON_SHARE) -> ShingleWeights:
    """Exact document frequencies of the shingles in at least ``share`` of all texts.

    A first pass counts blocks of texts and names the shingles in at least half that share of
    a block; a shingle that is common overall keeps at least half the share in their sum. So
    at most 2 / ``share`` times the mean number of shingles in a text are left, however many
    texts there are, and a second pass counts those in all texts."""
    texts = docs.select("text")
    n_texts = texts.count()

    def name(batches):
        held, size, n = [], 0, 0

        def often():
            distinct, times = np.unique(np.concatenate(held), return_counts=True)
            enough = times >= max(1.0, share / 2 * n)
            return _counts(distinct[enough], times[enough])

        for batch in batches:
            for shingles, _ in text_shingles(batch.column(0)):
                held.append(shingles)
                size, n = size + len(held[-1]), n + 1
                if size >= COUNTED_AT_ONCE:
                    yield often()
                    held, size, n = [], 0, 0
        if held:
            yield often()

    named = (texts.mapInArrow(name, "shingle long, texts long").groupBy("shingle").agg(F.sum("texts").alias("texts"))
             .filter(F.col("texts") >= share / 2 * n_texts).select("shingle").toPandas()["shingle"])
    wanted = np.sort(named.to_numpy(np.int64).view(np.uint64))
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches):
        wanted = shared.value
        times = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for found, _ in text_shingles(batch.column(0)):
                at = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
                times[at[wanted[at] == found]] += 1
        yield _counts(wanted[times > 0], times[times > 0])

    if not len(wanted):
        return ShingleWeights(wanted, np.zeros(0))
    exact = (texts.mapInArrow(count, "shingle long, texts long").groupBy("shingle").agg(F.sum("texts").alias("texts"))
             .filter(F.col("texts") >= share * n_texts).toPandas())
    common = exact["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(common)
    return ShingleWeights(common[order], exact["texts"].to_numpy(float)[order] / n_texts)


@lru_cache(maxsize=1)
def _sampler() -> ConsistentSampler:
    return ConsistentSampler(BANDS * BAND_SAMPLES)


def band_keys(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One key per band; equal keys mean that all samples of the band are the same."""
    samples = _sampler().sample(shingles, weights).reshape(BANDS, BAND_SAMPLES)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(BAND_SAMPLES):
        key = (key ^ samples[:, i]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(31)
    return key.view(np.int64)


def _digest():
    return F.md5(F.coalesce(F.col("text"), F.lit("")).cast("binary"))


def _with_bands(docs: DataFrame, shared) -> DataFrame:
    """doc_id, digest, the band keys and the total shingle weight of each text."""

    def sign(batches):
        weights = shared.value
        for batch in batches:
            keys, sizes = [], []
            for shingles, times in text_shingles(batch.column("text")):
                weighed = weights.weigh(shingles, times)
                keys.append(band_keys(shingles, weighed))
                sizes.append(float(weighed.sum()))
            flat = pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64))
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * BANDS), flat)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("digest"), bands,
                                              pa.array(sizes, pa.float64())],
                                             names=["doc_id", "digest", "bands", "weight"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _digest().alias("digest"), "text")
    return rows.mapInArrow(sign, "doc_id long, digest string, bands array<long>, weight double")


def _with_texts(wanted: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """``wanted`` with the text and the band keys of each row's class ``id``."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _digest().alias("digest"), "text")
    return (wanted.join(classes.select("id", "digest", "first_doc", "bands"), "id").join(texts, "digest")
            .filter(F.col("doc_id").eqNullSafe(F.col("first_doc"))).drop("digest", "doc_id", "first_doc"))


def _link_batch(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"a": [f[0] for f in found], "b": [f[1] for f in found]},
                                      pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def _hub_links(pairs: DataFrame, classes: DataFrame, docs: DataFrame, shared, similarity: float) -> DataFrame:
    """The pairs (hub, id) that are similar. Texts come to their hub's task in a stream, after
    the hub's own text, so two texts are held at once; the company of a hub is spread over up
    to ``HUB_PARTS`` tasks."""

    def link(batches):
        weights, hub, own = shared.value, None, None
        for batch in batches:
            found = []
            rows = zip(batch.column("hub").to_pylist(), batch.column("id").to_pylist(), text_shingles(batch.column("text")))
            for at, node, (shingles, times) in rows:
                weighed = shingles, weights.weigh(shingles, times)
                if node == at:
                    hub, own = at, weighed
                elif hub == at and weighted_jaccard(own, weighed) >= similarity:
                    found.append((at, node))
            yield _link_batch(found)

    company = pairs.select("hub", F.pmod(F.xxhash64("id"), F.lit(HUB_PARTS)).alias("part"), "id")
    wanted = company.unionByName(company.select("hub", "part", F.col("hub").alias("id")).distinct())
    return (_with_texts(wanted, classes, docs).select("hub", "part", "id", "text").repartition("hub", "part")
            .sortWithinPartitions("hub", "part", F.col("id") != F.col("hub"))
            .select("hub", "id", "text").mapInArrow(link, "a long, b long"))


def _links_across(members: DataFrame, classes: DataFrame, docs: DataFrame, shared, similarity: float) -> DataFrame:
    """Similar pairs of different groups within one bucket, from members (band, id, company,
    group). A block of a bucket's classes is held while a part of the classes outside the hub's
    group streams past it; a pair is compared in the first bucket that it shares."""

    def link(batches):
        weights = shared.value
        at, ids, groups, bands, texts = None, [], [], [], []
        for batch in batches:
            found = []
            rows = zip(*(batch.column(c).to_pylist() for c in ("band", "block", "part", "passing", "id", "group", "bands")),
                       text_shingles(batch.column("text")))
            for band, block, part, passing, node, group, keys, (shingles, times) in rows:
                if at != (band, block, part):
                    at, ids, groups, bands, texts = (band, block, part), [], [], [], []
                weighed, keys = (shingles, weights.weigh(shingles, times)), np.array(keys)
                if not passing:
                    ids.append(node), groups.append(group), bands.append(keys), texts.append(weighed)
                    continue
                if isinstance(bands, list):
                    texts = HeldTexts(texts)
                    ids, groups, bands = np.array(ids), np.array(groups), np.array(bands).reshape(-1, BANDS)
                first = keys[(bands == keys).argmax(axis=1)] == band if len(ids) else np.zeros(0, bool)
                first &= groups != group
                if first.any():
                    found += [(int(i), node) for i in ids[first & (texts.similarities(weighed) >= similarity)]]
            yield _link_batch(found)

    buckets = members.groupBy("band").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"), F.ceil(F.count(F.lit(1)) / PASSING).alias("parts"), F.min("group").alias("least"), F.max("group").alias("most"),
        F.max(F.struct("company", "id", "group"))["group"].alias("main")).filter("least < most")
    open_members = members.join(buckets, "band").select("band", "id", "group", "blocks", "parts", "main")

    def each(number: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(number) - 1))

    held = open_members.select("band", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"), each("parts").alias("part"),
                               F.lit(False).alias("passing"), "id", "group")
    passing = open_members.filter("group != main").select(
        "band", each("blocks").alias("block"), F.pmod(F.xxhash64("id", "band"), F.col("parts")).alias("part"),
        F.lit(True).alias("passing"), "id", "group")
    task = ["band", "block", "part"]
    return (_with_texts(held.unionByName(passing), classes, docs).repartition(*task)
            .sortWithinPartitions(*task, "passing").mapInArrow(link, "a long, b long"))


def _groups(classes: DataFrame, docs: DataFrame, shared, similarity: float) -> DataFrame:
    """(id, group) of all classes; the group is its least id."""
    keys = classes.select("id", F.explode("bands").alias("band"))
    sizes = keys.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    keys = settle(keys.join(sizes, "band"))
    members = settle(keys.join(keys.groupBy("id").agg(F.sum("n").alias("company")), "id").select("band", "id", "company"))
    hubs = members.groupBy("band").agg(F.max(F.struct("company", "id"))["id"].alias("hub"))
    pairs = members.join(hubs, "band").filter("id != hub").select("hub", "id").distinct()
    links = settle(_hub_links(pairs, classes, docs, shared, similarity))
    found = connected_components(links).withColumnRenamed("node", "id")
    first = settle(classes.select("id").join(found, "id", "left").select("id", F.coalesce("component", "id").alias("group")))
    across = settle(_links_across(members.join(first, "id"), classes, docs, shared, similarity))
    if across.isEmpty():
        return first
    ends = [first.select(F.col("id").alias(end), F.col("group").alias(f"{end}_group")) for end in ("a", "b")]
    between = across.join(ends[0], "a").join(ends[1], "b").select(F.col("a_group").alias("a"), F.col("b_group").alias("b"))
    joined = connected_components(between).withColumnRenamed("node", "group")
    return settle(first.join(joined, "group", "left").select("id", F.coalesce("component", "group").alias("group")))


def find_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, group_id (doc_id of the document of its group that stays),
    group_size, kept, and the MD5 digest of its text."""
    shared = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))
    rows = settle(_with_bands(docs, shared).withColumn("row", F.monotonically_increasing_id()))
    classes = settle(rows.groupBy("digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_doc"),
        F.coalesce(F.min_by("row", "doc_id"), F.min("row")).alias("first_row"), F.first("bands").alias("bands"))
        .withColumn("id", F.monotonically_increasing_id()))
    grouped = settle(classes.select("id", "digest", "copies", "first_doc", "first_row").join(
        _groups(classes, docs, shared, similarity), "id"))
    groups = grouped.groupBy("group").agg(
        F.sum("copies").alias("group_size"), F.min("first_doc").alias("group_id"),
        F.coalesce(F.min_by("first_row", "first_doc"), F.min("first_row")).alias("kept_row"),
        F.count(F.lit(1)).alias("classes"))
    known = join_groups(grouped.select("digest", "copies", "group"), groups, ["group"], "classes")
    return (join_groups(rows.select("doc_id", "digest", "row"), known, ["digest"], "copies")
            .select("doc_id", "group_id", "group_size", (F.col("row") == F.col("kept_row")).alias("kept"), "digest"))


def drop_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group, and the same columns."""
    key, digest, order = (spare_name(docs, n) for n in ("kept_doc", "digest", "order"))
    kept = find_near_copies(docs, similarity).filter("kept").select(
        F.col("doc_id").alias(key), F.col("digest").alias(digest + "_kept"))
    texts = docs.withColumn(digest, _digest())
    once = Window.partitionBy(digest, "doc_id").orderBy(F.lit(1))
    return (texts.join(kept, (F.col(digest) == F.col(digest + "_kept")) & F.col("doc_id").eqNullSafe(F.col(key)),
                       "left_semi")
            .withColumn(order, F.row_number().over(once)).filter(F.col(order) == 1).select(*docs.columns))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents."""
    return find_near_copies(read_table(spark, folder, "documents")).drop("digest")
