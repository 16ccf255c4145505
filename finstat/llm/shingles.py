"""Weighted word shingles and consistent weighted samples of them, in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WIDTH = 5
POOL_BITS = 14
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(3).integers(0, 1 << 63, 256, np.uint64)
WORDS_AT_ONCE = 32_768
BYTES_AT_ONCE = 4_000_000


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit polynomial hash of each word's bytes. The sums of all bytes before each place
    are taken once; a word's hash is the difference at its ends, shifted to the start."""
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    found = [np.zeros(0, np.uint64)]
    for i in range(0, len(words), WORDS_AT_ONCE):
        at = offsets[i:i + WORDS_AT_ONCE + 1]
        part, at = data[at[0]:at[-1]], at - at[0]
        room = 1 << max(18, len(part).bit_length())
        before = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[part] * _powers(BASE, room)[:len(part)], out=before[1:])
        found.append((before[at[1:]] - before[at[:-1]]) * _powers(pow(BASE, -1, 1 << 64), room)[at[:-1]])
    return np.concatenate(found)


def _text_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashes of the lower-cased words of each text, in their order."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // BYTES_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        split = pc.utf8_split_whitespace(pc.utf8_lower(texts.slice(start, end - start)))
        words = split.flatten()
        full = pc.greater(pc.binary_length(words), 0)
        before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
        bounds = before[split.offsets.to_numpy() - split.offsets[0].as_py()]
        hashes = word_hashes(words.filter(full))
        yield from (hashes[i:j] for i, j in zip(bounds[:-1], bounds[1:]))


def text_shingles(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the distinct hashes of its runs of ``WIDTH`` lower-cased words, sorted, and
    how often each occurs. A shorter text is one shingle; a text without words has none."""
    for words in _text_words(texts):
        if not len(words):
            yield np.zeros(0, np.uint64), np.zeros(0)
            continue
        width = min(WIDTH, len(words))
        value = np.full(len(words) - width + 1, width, np.uint64)
        for i in range(width):
            value ^= words[i:i + len(value)]
            value *= np.uint64(BASE)
            value ^= value >> np.uint64(29)
        distinct, times = np.unique(value, return_counts=True)
        yield distinct, times.astype(float)


class ShingleWeights:
    """TF-IDF weights. ``common`` are the sorted hashes of the shingles in at least one text of
    a hundred, ``share`` the share of texts that has each. The inverse document frequency is
    log(1 + 1 / (1 + share)), scaled to 1 for a rare shingle: it falls by at most 42 %, so a
    large family of near copies, whose shingles are common for that reason, stays similar."""

    def __init__(self, common: np.ndarray, share: np.ndarray):
        self.common = common
        self.idf = np.log(1 + 1 / (1 + share)) / np.log(2)

    def weigh(self, shingles: np.ndarray, times: np.ndarray) -> np.ndarray:
        if not len(self.common) or not len(shingles):
            return times
        at = np.minimum(np.searchsorted(self.common, shingles), len(self.common) - 1)
        return np.where(self.common[at] == shingles, times * self.idf[at], times)


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of smaller weights over sum of larger weights; two texts without words are equal."""
    if not len(a[0]) or not len(b[0]):
        return float(len(a[0]) == len(b[0]))
    at = np.minimum(np.searchsorted(a[0], b[0]), len(a[0]) - 1)
    shared = np.minimum(a[1][at], b[1])[a[0][at] == b[0]].sum()
    return float(shared / (a[1].sum() + b[1].sum() - shared))


class HeldTexts:
    """Weighted shingles of several texts, ordered by shingle, to compare a text with all of
    them at once."""

    def __init__(self, texts: list[tuple[np.ndarray, np.ndarray]]):
        shingles = np.concatenate([np.zeros(0, np.uint64), *(t[0] for t in texts)])
        order = np.argsort(shingles)
        self.shingles = shingles[order]
        self.weights = np.concatenate([np.zeros(0), *(t[1] for t in texts)])[order]
        self.owners = np.repeat(np.arange(len(texts)), [len(t[0]) for t in texts])[order]
        self.totals = np.array([t[1].sum() for t in texts])

    def similarities(self, text: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """The weighted Jaccard similarity of ``text`` and each held text."""
        start = np.searchsorted(self.shingles, text[0])
        n = np.searchsorted(self.shingles, text[0], "right") - start
        at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(self.owners[at], np.minimum(self.weights[at], np.repeat(text[1], n)), len(self.totals))
        either = self.totals + text[1].sum() - shared
        return np.where(either > 0, shared / np.where(either > 0, either, 1.0), 1.0)


class ConsistentSampler:
    """Improved consistent weighted sampling: the chance that two weighted sets have the same
    sample is their weighted Jaccard similarity.

    For each shingle and sample there are draws r, c ~ Gamma(2, 1) and b ~ U(0, 1). With
    t = floor(ln(weight) / r + b) and y = exp(r * (t - b)), the sample is the (shingle, t) with
    the least c / (y * exp(r)). Draws come from a pool by the shingle's hash, and shingles with
    the same draws rank by their hashes. Most weights are 1, whose terms are kept ready."""

    def __init__(self, samples: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        shape = (1 << POOL_BITS, samples)
        self.r = rng.gamma(2.0, 1.0, shape).astype(np.float32)
        self.b = rng.random(shape, np.float32)
        self.log_c = np.log(rng.gamma(2.0, 1.0, shape)).astype(np.float32)
        self.at_one = self.log_c - self.r + self.r * self.b

    def sample(self, shingles: np.ndarray, weights: np.ndarray, block: int = 4096) -> np.ndarray:
        """One 64-bit value per sample; equal values mean the same sample."""
        best = np.full(self.r.shape[1], np.inf, np.float32)
        value = np.zeros(self.r.shape[1], np.uint64)
        for start in range(0, len(shingles), block):
            part, weight = shingles[start:start + block], weights[start:start + block]
            pool = (part >> np.uint64(64 - POOL_BITS)).astype(np.int64)
            rank = self.at_one[pool]
            step = None
            other = np.flatnonzero(weight != 1.0)
            if len(other):
                r, b = self.r[pool[other]], self.b[pool[other]]
                t = np.floor(np.log(weight[other]).astype(np.float32)[:, None] / r + b)
                rank[other] = self.log_c[pool[other]] - r * (t - b) - r
                step = np.zeros(rank.shape, np.int64)
                step[other] = t
            least = rank.argmin(axis=0)
            columns = np.arange(rank.shape[1])
            better = rank[least, columns] < best
            found = part[least]
            if step is not None:
                found = found ^ (step[least, columns].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
            best = np.where(better, rank[least, columns], best)
            value = np.where(better, found, value)
        return value
