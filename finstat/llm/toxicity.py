"""Toxicity scores from subword-bag embeddings and a linear softmax.

A word is the mean of the vectors of its character n-grams, so an unseen misspelling
shares most of its vectors with the word it comes from. A passage of up to ``PASSAGE``
words is the mean of its words, and a linear softmax over that mean gives its chance of
being toxic. A text is as toxic as its most toxic passage: one insult in a long text
would vanish in a mean over all of it. Embeddings and softmax are trained together.

Scoring needs only one number per n-gram, because the softmax of a mean of vectors depends
on the mean of their products with its weights.

Defined results: NULL and empty texts get the score of a passage without words, which is
below 0.5; repeated rows get the same score; without labelled rows of both kinds there is
nothing to learn and every score is 0. Only the text is an input of a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finstat.llm.common import read_table, spare_name

PASSAGE = 32
DIMENSIONS = 8
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
TRAINING_ROWS = 10_000
GRAM_LENGTHS = (3, 4, 5)
DECAY = 1e-3
LOOKUPS = 5
HELD_OUT_FOLDS = 5


@dataclass
class Grams:
    """Character n-grams of one text. Row i of ``buckets`` has the buckets of the n-grams that
    start at character i, one column per length; ``valid`` says which of them lie within one
    word and its surrounding spaces. Word k starts at ``bounds[k]`` and has ``counts[k]``."""

    buckets: list[np.ndarray]
    valid: list[np.ndarray]
    bounds: np.ndarray
    counts: np.ndarray


def text_grams(text: str | None) -> Grams:
    """N-grams of the lower-cased words of ``text``, with a space on either side of a word."""
    padding = " " * max(GRAM_LENGTHS)
    joined = f" {' '.join((text or '').lower().split())} "
    codes = np.frombuffer((joined + padding).encode("utf-32-le", "surrogatepass"), np.uint32)
    bounds = np.flatnonzero(codes[:len(joined)] == 32) if len(joined) > 2 else np.zeros(1, np.int64)
    size = int(bounds[-1])
    to_next = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(size)
    buckets, valid = [], []
    for n in GRAM_LENGTHS:
        value = np.full(size, n, np.uint32)
        for i in range(n):
            value *= np.uint32(0x01000193)
            value ^= codes[i:i + size]
        value ^= value >> np.uint32(15)
        value *= np.uint32(0x2C1B3C6D)
        buckets.append(value >> np.uint32(32 - BUCKET_BITS))
        valid.append(to_next >= n - 1)
    marked = np.diff(bounds) + 1
    counts = sum(np.maximum(marked - n + 1, 0) for n in GRAM_LENGTHS)
    return Grams(buckets, valid, bounds, counts)


def passage_starts(n_words: int) -> np.ndarray:
    """Starts of passages of ``PASSAGE`` words that overlap by half and cover all words."""
    return np.arange(0, max(n_words - PASSAGE // 2, 1), PASSAGE // 2)


def passage_logits(grams: Grams, weights: np.ndarray) -> np.ndarray:
    """Mean logit of the words in each passage; a short text is one passage, filled up with
    words of logit 0."""
    by_start = sum(weights[b] * v for b, v in zip(grams.buckets, grams.valid))
    sums = np.concatenate([[0.0], np.cumsum(by_start, dtype=float)])[grams.bounds]
    sums = np.concatenate([[0.0], np.cumsum(np.diff(sums) / grams.counts)])
    starts = passage_starts(len(grams.counts))
    return (sums[np.minimum(starts + PASSAGE, len(grams.counts))] - sums[starts]) / PASSAGE


def passage_bag(grams: Grams, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the passage from word ``start`` on, and the share of each in its mean."""
    bounds = grams.bounds[start:start + PASSAGE + 1]
    if len(bounds) < 2:
        return np.zeros(0, np.int64), np.zeros(0)
    piece = slice(bounds[0], bounds[-1])
    share = np.repeat(1.0 / (PASSAGE * grams.counts[start:start + len(bounds) - 1]), np.diff(bounds))
    return (np.concatenate([b[piece][v[piece]] for b, v in zip(grams.buckets, grams.valid)]).astype(np.int64),
            np.concatenate([share[v[piece]] for v in grams.valid]))


@dataclass
class ToxicityModel:
    """``weights[b]`` is the product of bucket b's vector with the softmax's toxic-minus-clean
    direction; ``bias`` is the difference of the biases."""

    weights: np.ndarray
    bias: float

    def scores(self, texts) -> np.ndarray:
        """Toxicity of each text: that of its most toxic passage."""
        weights = self.weights.astype(np.float32)
        best = np.array([passage_logits(text_grams(t), weights).max() for t in texts], float)
        return 1.0 / (1.0 + np.exp(-np.clip(best + self.bias, -50, 50)))


def telling_buckets(texts: list[str | None], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that toxic or clean texts have more often than chance would give any of them,
    with the log-odds of each. By Chernoff's bound, n texts of which a share q is toxic, where r
    is usual, come about with a chance of at most exp(-n * KL(q, r)). Few labelled texts hold far
    more n-grams than they can teach about; the others keep a vector of zero."""
    times = np.zeros((2, BUCKETS))
    for text, label in zip(texts, toxic):
        grams = text_grams(text)
        times[int(label), np.unique(np.concatenate([b[v] for b, v in zip(grams.buckets, grams.valid)]))] += 1
    usual, n = times.sum(axis=1) / max(times.sum(), 1), times.sum(axis=0)
    share = times / np.maximum(n, 1)
    surprise = n * (share * np.log(np.maximum(share, 1e-12) / np.maximum(usual, 1e-12)[:, None])).sum(axis=0)
    chosen = np.flatnonzero(surprise > np.log(BUCKETS))
    odds = np.log((times[1, chosen] + 0.5) / (times[0, chosen] + 0.5)) - np.log(max(usual[1], 1e-12) / max(usual[0], 1e-12))
    return chosen, odds


def train(texts: list[str | None], toxic: list[int], steps: int = 700, rate: float = 0.03,
          seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax together on labelled texts with Adam. A text teaches
    through one passage: the one with the most telling n-grams at first, then, looked up again
    a few times, its most toxic one so far. So toxic texts teach their insults, and clean texts
    what only looks like one."""
    if len({int(t) for t in toxic}) < 2:
        return ToxicityModel(np.zeros(BUCKETS), 50.0 if any(toxic) else -50.0)
    rng = np.random.default_rng(seed)
    target = np.array(toxic, int)
    telling, odds = telling_buckets(texts, target)
    place = np.full(BUCKETS, -1)
    place[telling] = np.arange(len(telling))
    weights = np.zeros(BUCKETS)
    weights[telling] = odds
    vectors = rng.normal(0, 0.1, (len(telling), DIMENSIONS))
    softmax = rng.normal(0, 0.1, (DIMENSIONS, 2))
    bias = np.zeros(2)
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, softmax, bias)]
    done, order = 0, np.arange(len(texts))
    batches = max(1, len(order) // 128)
    epochs = -(-steps // batches)
    for epoch in range(epochs):
        if epoch % max(1, epochs // LOOKUPS) == 0:
            if epoch:
                weights[telling] = vectors @ (softmax[:, 1] - softmax[:, 0])
            chosen = []
            for grams in map(text_grams, texts):
                best = passage_starts(len(grams.counts))[passage_logits(grams, weights).argmax()]
                bucket, share = passage_bag(grams, best)
                known = place[bucket] >= 0
                chosen.append((place[bucket[known]], share[known]))
        rng.shuffle(order)
        for batch in np.array_split(order, batches):
            row = np.repeat(np.arange(len(batch)), [len(chosen[i][0]) for i in batch])
            bucket, share = (np.concatenate([chosen[i][k] for i in batch]) for k in (0, 1))
            parts = vectors[bucket] * share[:, None]
            passages = np.stack([np.bincount(row, parts[:, d], minlength=len(batch)) for d in range(DIMENSIONS)], 1)
            logits = passages @ softmax + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = chance / chance.sum(axis=1, keepdims=True)
            error[np.arange(len(batch)), target[batch]] -= 1
            error /= len(batch)
            back = (error @ softmax.T)[row] * share[:, None]
            to_vectors = np.stack([np.bincount(bucket, back[:, d], minlength=len(telling)) for d in range(DIMENSIONS)], 1)
            done += 1
            for value, slope, (first, second) in zip((vectors, softmax, bias),
                                                     (to_vectors, passages.T @ error, error.sum(axis=0)), state):
                first += 0.1 * (slope - first)
                second += 0.01 * (slope ** 2 - second)
                value *= 1 - DECAY
                value -= rate * (first / (1 - 0.9 ** done)) / (np.sqrt(second / (1 - 0.99 ** done)) + 1e-8)
    weights[telling] = vectors @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def held_out(doc_id="doc_id"):
    """One document in five, by the CRC-32 of its id as text, is never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_FOLDS == 0


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled texts that are not held out, chosen by a hash of
    doc_id: toxic ones first, up to half, then clean ones."""
    known = labels.filter(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", "toxic").distinct()
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    toxic = known.filter("toxic = 1").orderBy(*by_hash).limit(rows // 2)
    chosen = toxic.unionByName(known.filter("toxic = 0").orderBy(*by_hash).limit(rows - rows // 2))
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .orderBy("doc_id", "toxic", "text").limit(rows).collect())
    return train([r["text"] for r in sample], [r["toxic"] for r in sample])


def score(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """``docs`` with the toxicity of the whole text in ``column``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts))

    return docs.withColumn(column, toxicity("text"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """``docs`` whose score is below ``limit``, with the same columns."""
    column = spare_name(docs, "toxicity")
    return score(docs, model, column).filter(F.col(column) < limit).select(*docs.columns)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted."""
    docs = read_table(spark, folder, "documents")
    model = fit(docs, read_table(spark, folder, "labels"))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
