"""Collocations against a plain count of all phrases. The texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from finstat.llm import collocations
from finstat.llm.common import read_table

ENGLISH_UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def plain_collocations(rows, least=10, top=2000):
    counts, size = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(ENGLISH_UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            size[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        left_out = {part for p, a in phrases.items() if len(p) == 3 for part in (p[:2], p[1:])
                    if 100 * a >= 50 * count[part]}
        ranked = []
        for p in phrases.keys() - left_out:
            a = phrases[p]
            score, k = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found += [(lang, rank, p.decode(), -a, l, r, size[lang], -score)
                  for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("budget", [1_000_000, 80])
def test_untidy_texts(spark, monkeypatch, budget):
    """With a small budget, most words are too frequent for one group and are extended."""
    monkeypatch.setattr(collocations, "BUDGET", budget)
    monkeypatch.setattr(collocations, "BYTES_AT_ONCE", 2000)
    draw = random.Random(5)
    words = ["a", "B", "b", "ÄÖ", "äö", "\x01", "a\x01", " x", "New", "York", "new york"]
    gaps = [" ", " ", " ", "\t", "  ", ".", ", ", "\n", "\x0b", "!?"]
    texts = ["".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randrange(40))) for _ in range(150)]
    rows = [(draw.choice(["en", "de", None, "und"]), t) for t in texts + [None, "", ".", " ", "x y " * 5000]]
    rows += [rows[0]] * 30
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, count int")
    assert rows_of(collocations.find_collocations(df)) == plain_collocations(rows)
    assert rows_of(collocations.find_collocations(df, top=3)) == plain_collocations(rows, top=3)


def test_empty_table(spark):
    assert rows_of(collocations.find_collocations(spark.createDataFrame([], "lang string, text string"))) == []


def test_scores_beyond_64_bits_are_exact(spark):
    whole, left, right = 3_333_333_333_331, 3_333_333_333_337, 9_999_999_999_999
    row = spark.createDataFrame([(whole, left, right)], "a long, l long, r long")
    score = row.select(collocations.cut_score(row.a, row.l, row.r)).first()[0]
    assert score == 1_000_000 * whole * whole // (left * right)


def test_words_keep_their_text_and_piece():
    words, text, piece = collocations.split_words(pa.array(["a b", "c", "", ". d,e", " f"], pa.large_string()).slice(1))
    assert words.to_pylist() == ["c", "d", "e", "f"]
    assert text.tolist() == [0, 2, 2, 3] and len(set(piece.tolist())) == 4


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_documents(spark, data_dir, folder):
    documents = read_table(spark, str(data_dir / folder), "documents").select("lang", "text").collect()
    assert rows_of(collocations.document_collocations(spark, str(data_dir / folder))) == plain_collocations(documents)
