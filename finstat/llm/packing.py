"""Packing tokenised documents into sequences of bounded length.

Documents longer than a sequence are cut into full pieces and a rest; all others stay whole.
Pieces are dealt at random into groups of bounded size, and each group is packed best-fit,
longest piece first. Then a local search tries to empty the emptiest sequence: its pieces
move to sequences with room, or are exchanged, one or two of them for one shorter piece, so
that tokens go from an emptier to a fuller sequence and the sum of squared fills grows. If it
keeps some pieces, the next emptiest is tried. The search ends when no sequence can be saved or
none of them can be emptied so.

Defined results: NULL and empty texts are one end token; repeated rows are packed each; an
empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finstat.llm.common import read_table, settle

CAPACITY = 2048
END_TOKEN = 0
GROUP_PIECES = 20_000
REMEMBERED_WORDS = 600_000
TEXTS_AT_ONCE = 256
VOCABULARY = "word_bpe_49k.json"


class WordTokens:
    """Token ids by a vocabulary file, as little-endian 32-bit bytes. The vocabulary's tokens
    never span white space, so the ids of up to ``REMEMBERED_WORDS`` words are kept and only
    other words are encoded."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def documents(self, texts: list[str | None]) -> Iterator[bytes]:
        """Token ids of each text and the end token. Python splits at four control characters
        that the vocabulary does not treat as white space; texts with one are encoded whole."""
        end, known = array("I", [END_TOKEN]).tobytes(), self.known
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            some = [text or "" for text in texts[start:start + TEXTS_AT_ONCE]]
            new = list({word for text in some for word in text.split() if word not in known})
            extra = dict(zip(new, self.encode(new)))
            if len(known) < REMEMBERED_WORDS:
                known.update(extra)
            for text in some:
                whole = any(c in text for c in "\x1c\x1d\x1e\x1f")
                yield (self.encode([text])[0] if whole else b"".join([
                    known.get(w) or extra[w] for w in text.split()])) + end


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> WordTokens:
    """One per worker process, so that words stay known from task to task."""
    return WordTokens(path)


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: doc_id, piece, start, length and ids_crc32."""
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64())])

    def cut(batches):
        tokens = _word_tokens(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokens.documents(batch.column(1).to_pylist())):
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 5, schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Sequence of each piece: the fullest one with room for it, longest pieces first."""
    place = np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, at, opened = capacity, opened, opened + 1
        place[i] = at
        with_room[room - length].append(at)
        rooms |= 1 << (room - length)
    return place


def _exchange(lengths, place, fill, mine, capacity) -> bool:
    """Make the exchange that takes most tokens out of the sequence of the pieces ``mine``."""
    least = place[mine[0]]
    others = np.flatnonzero((place != least) & (fill[place] < capacity) & (fill[place] >= fill[least]))
    if not len(others):
        return False
    by_length = others[np.argsort(lengths[others], kind="stable")]
    room = capacity - fill[place[by_length]]
    pairs = [(i, j) for i in range(len(mine)) for j in range(i + 1, len(mine))]
    for chosen in [[i] for i in range(len(mine))] + [list(p) for p in pairs]:
        given = mine[chosen]
        gain = lengths[given].sum() - lengths[by_length]
        useful = np.flatnonzero((gain > 0) & (gain <= room))
        if len(useful):
            best = by_length[useful[gain[useful].argmax()]]
            target, gained = place[best], lengths[given].sum() - lengths[best]
            place[given], place[best] = target, least
            fill[target] += gained
            fill[least] -= gained
            return True
    return False


def empty_sequences(lengths: np.ndarray, place: np.ndarray, capacity: int) -> np.ndarray:
    """Local search: move and exchange pieces until no further sequence can be emptied."""
    place = place.copy()
    fill = np.bincount(place, lengths).astype(np.int64)
    tried = np.zeros(len(fill), bool)
    while (fill > 0).sum() > -(-int(lengths.sum()) // capacity):
        left = (fill > 0) & (fill < capacity) & ~tried
        if not left.any():
            break
        least = int(np.where(left, fill, capacity + 1).argmin())
        while fill[least]:
            mine = np.flatnonzero(place == least)
            mine = mine[np.argsort(-lengths[mine], kind="stable")]
            moved = False
            for piece in mine:
                room = capacity - fill
                room[least] = -1
                fits = np.flatnonzero((room >= lengths[piece]) & (fill > 0) & (fill >= fill[least]))
                if len(fits):
                    target = fits[room[fits].argmin()]
                    place[piece] = target
                    fill[target] += lengths[piece]
                    fill[least] -= lengths[piece]
                    moved = True
            if not moved and not _exchange(lengths, place, fill, mine, capacity):
                break
        if fill[least]:
            tried[least] = True
        else:
            tried[:] = False
    return place


def pack_lengths(lengths: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    return empty_sequences(lengths, best_fit(lengths, capacity), capacity)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """The pieces of all documents with their sequence_id and offset in the sequence."""
    pieces = settle(cut_documents(docs, vocabulary, capacity).withColumn("row", F.monotonically_increasing_id()))
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "row"], ignore_index=True)
        rows["sequence_id"] = pack_lengths(rows["length"].to_numpy(np.int64), capacity) + rows["part"] * (1 << 32)
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows.drop(columns=["part", "row"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return (pieces.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("long"))
            .groupBy("part").applyInPandas(pack, schema))


def vocabulary_path() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences."""
    return pack_documents(read_table(spark, folder, "documents"), vocabulary_path())
