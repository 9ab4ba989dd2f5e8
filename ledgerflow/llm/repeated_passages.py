"""Remove long passages that an earlier document holds already.

A passage is a window of consecutive words, by default 50.  A word goes if
it lies in a window whose words also stand, in the same order, in a document
with a lower id.

Hashing every window of every document would send as many values as there
are words.  Instead, shorter windows are hashed at the positions of a
difference cover: positions modulo a period, chosen such that any two
offsets of a document can be shifted together onto two of them.  So wherever
two documents share a passage, they share a hashed window inside it, the
anchor.  Only around anchors that several documents hold are the whole
windows compared.

Hashes travel in sorted lists, one per chunk of documents (see
``text_chunks``) and range of hashes.  A list names each hash once, however
many of its documents hold it, and takes little more space than the steps from
one hash to the next.  What comes back is one bit per hash.  Windows are
compared by 64-bit hashes of their words.

Odd input: NULL and empty texts have no words; rows that repeat an id count
as one document, whose passages do not count against each other; a NULL id
comes after all others; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame

from ledgerflow.llm.storage import stored
from ledgerflow.llm.text_chunks import chunk_texts, text_chunks

PASSAGE_WORDS = 50
#: Periods and positions whose differences are all numbers below the period.
COVERS = {1: [0], 7: [0, 1, 3], 13: [0, 1, 3, 9], 21: [0, 1, 4, 14, 16], 31: [0, 1, 3, 8, 12, 18]}

NO_ID = np.iinfo(np.int64).max
#: Bytes whose words are hashed at once.
SLICE = 1_000_000
#: Chunks for which there is one range of hashes; a task holds the lists of one range at a time.
RANGE_CHUNKS = 8
#: The part of an anchor's hash that is compared.  Equal ones only say where to compare passages.
ANCHOR_PART = np.uint64(0xFFFFFFFFFF000000)

LISTS = "chunk bigint, part int, hashes binary, ids binary"
MARKS = "chunk bigint, part int, step int, marks binary"

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Odd numbers without a pattern: bases of the hashes and factors that mix them.
_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_BACK = np.uint64(pow(int(_BASE), -1, 1 << 64))


def cover(passage_words: int) -> tuple[int, list[int], int]:
    """Period, positions and length of the anchors for passages of this length."""
    period = max(p for p in COVERS if 3 * p <= 2 * passage_words or p == 1)
    return period, COVERS[period], passage_words - period + 1


def _powers(base: np.uint64, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _STEP
    values = (values ^ (values >> np.uint64(29))) * _BASE
    return values ^ (values >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash per word of a text, in order."""
    found, start = [np.empty(0, np.uint64)], 0
    while start < len(text):
        end = min(start + SLICE, len(text))
        while end < len(text) and not _SPACE[text[end]]:
            end += 1
        data = np.frombuffer(text, np.uint8, end - start, start)
        inside = np.concatenate(([False], ~_SPACE[data], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        if len(first):
            origin = np.zeros(len(data), np.int64)
            origin[first] = first
            place = np.arange(len(data)) - np.maximum.accumulate(origin)
            letters = (data.astype(np.uint64) + np.uint64(1)) * inside[1:-1]
            sums = np.add.reduceat(letters * _powers(_BASE, int(place.max()) + 1)[place], first)
            found.append(_mixed(sums))
        start = end
    return np.concatenate(found)


class ChunkWords:
    """The words of a chunk's documents, one after another."""

    def __init__(self, chunk: pd.Series) -> None:
        self.texts = chunk_texts(chunk["sizes"], chunk["texts"])
        parts = [word_hashes(text) for text in self.texts]
        self.counts = np.array([len(part) for part in parts])
        hashes = np.concatenate(parts)
        starts = np.cumsum(self.counts) - self.counts
        self.ids = np.repeat(np.array([NO_ID if i is None or i != i else i for i in chunk["ids"]], np.int64), self.counts)
        self.first = np.repeat(starts, self.counts)
        self.end = np.repeat(starts + self.counts, self.counts)
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(hashes * _powers(_BASE, len(hashes)), dtype=np.uint64)))
        self.back = _powers(_BACK, len(hashes))

    def starts(self, size: int) -> np.ndarray:
        """Where windows of ``size`` words start."""
        return np.flatnonzero(np.arange(len(self.end)) + size <= self.end)

    def windows(self, at: np.ndarray, size: int) -> np.ndarray:
        """The hashes of the windows that start there."""
        return _mixed((self.sums[at + size] - self.sums[at]) * self.back[at])

    def anchors(self, passage_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the anchors start, and their hashes."""
        period, positions, size = cover(passage_words)
        at = self.starts(size)
        chosen = np.isin(np.arange(period), positions)[(at - self.first[at]) % period]
        at = at[chosen & (self.end[at] - self.first[at] >= passage_words)]
        return at, self.windows(at, size)

    def near(self, anchors: np.ndarray, passage_words: int) -> np.ndarray:
        """Where the passages start that hold one of these anchors."""
        period = cover(passage_words)[0]
        low = np.maximum(anchors - period + 1, self.first[anchors])
        high = np.minimum(anchors, self.end[anchors] - passage_words)
        size = len(self.end) + 1
        return np.flatnonzero(np.cumsum(np.bincount(low, minlength=size) - np.bincount(high + 1, minlength=size)) > 0)


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers as compressed planes, from the low to the high bytes."""
    return zstandard.ZstdCompressor().compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return planes.reshape(8, -1).T.copy().view(np.uint64).ravel()


class Distinct:
    """Each of some hashes once, in order, with the lowest and highest id that has it."""

    def __init__(self, hashes: np.ndarray, ids: np.ndarray) -> None:
        order = np.argsort(hashes, kind="stable")
        hashes, ids = hashes[order], ids[order]
        new = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
        first = np.flatnonzero(new)
        self.hashes = hashes[first]
        self.low, self.high = ((f.reduceat(ids, first) if len(first) else ids) for f in (np.minimum, np.maximum))
        #: Where each of the given hashes stands among the distinct ones.
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.cumsum(new) - 1

    def _starts(self, ranges: int) -> tuple[np.ndarray, np.ndarray]:
        """The ranges in which there are hashes, and where each starts."""
        part = (self.hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)])
        return part[starts].astype(np.int32), starts

    def lists(self, chunk: int, ranges: int) -> pd.DataFrame:
        """The hashes and their lowest ids, a row per range."""
        parts, starts = self._starts(ranges)
        cut = list(zip(starts, np.append(starts[1:], len(self.hashes))))
        return pd.DataFrame({
            "chunk": np.full(len(parts), chunk), "part": parts,
            "hashes": [_packed(np.diff(self.hashes[a:b], prepend=np.uint64(0))) for a, b in cut],
            "ids": [_packed(self.low[a:b]) for a, b in cut]})

    def marked(self, marks: pd.DataFrame, ranges: int) -> np.ndarray:
        """Which hashes are marked, from the marks of the lists."""
        parts, starts = self._starts(ranges)
        marks = marks.sort_values("part")
        if not np.array_equal(marks["part"], parts):
            raise ValueError("a chunk's hashes were not all compared")
        sizes = np.diff(np.append(starts, len(self.hashes)))
        return np.concatenate([np.empty(0, bool), *(
            np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool)
            for bits, size in zip(marks["marks"], sizes))])


def _compared(lists: DataFrame, step: int, marks: Callable[[Distinct, np.ndarray], np.ndarray]) -> DataFrame:
    """One bit per hash of all lists.

    ``marks`` gets the distinct hashes of a range, and the id that each list has for each of its hashes.
    """
    def compared(group: pd.DataFrame) -> pd.DataFrame:
        hashes = [np.cumsum(_unpacked(data), dtype=np.uint64) for data in group["hashes"]]
        ids = np.concatenate([_unpacked(data) for data in group["ids"]]).view(np.int64)
        bits = marks(Distinct(np.concatenate(hashes), ids), ids)
        parts = np.split(bits, np.cumsum([len(part) for part in hashes])[:-1])
        return pd.DataFrame({"chunk": group["chunk"], "part": group["part"], "step": step,
                             "marks": [np.packbits(part).tobytes() for part in parts]})

    return lists.groupBy("part").applyInPandas(compared, MARKS)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """(id, n_words, n_removed, kept) per document; ``kept`` has the words left, spaced."""
    rows = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"))
    chunks = stored(text_chunks(rows), "chunks")
    ranges = 1 + chunks.count() // RANGE_CHUNKS

    def anchors(words: ChunkWords) -> tuple[np.ndarray, Distinct]:
        at, hashes = words.anchors(passage_words)
        return at, Distinct(hashes & ANCHOR_PART, words.ids[at])

    def passages(words: ChunkWords, shared: pd.DataFrame) -> tuple[np.ndarray, Distinct]:
        """The passages around anchors that several documents hold."""
        at, found = anchors(words)
        several = found.marked(shared, ranges) | (found.low < found.high)
        at = words.near(at[several[found.place]], passage_words)
        return at, Distinct(words.windows(at, passage_words), words.ids[at])

    def anchor_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, chunk in batch.iterrows():
                found = anchors(ChunkWords(chunk))[1]
                # Any two chunks count here, so the chunk stands for its documents.
                found.low = np.full(len(found.hashes), chunk["chunk"])
                yield found.lists(chunk["chunk"], ranges)

    def passage_lists(chunk: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        return passages(ChunkWords(chunk.iloc[0]), shared)[1].lists(chunk["chunk"].iloc[0], ranges)

    shared = stored(_compared(chunks.mapInPandas(anchor_lists, LISTS), 1,
                              lambda all_, ids: (all_.low < all_.high)[all_.place]), "shared-anchors")
    lists = chunks.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInPandas(passage_lists, LISTS)
    earlier = _compared(lists, 2, lambda all_, ids: all_.low[all_.place] < ids)

    def kept(chunk: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        words = ChunkWords(chunk.iloc[0])
        at, found = passages(words, marks[marks["step"] == 1])
        # Either another chunk has the passage earlier than all documents here, or the first of these keeps it.
        gone = found.marked(marks[marks["step"] == 2], ranges)[found.place] | (found.low[found.place] < words.ids[at])
        at = at[gone]
        size = len(words.end) + 1
        marks = np.bincount(at, minlength=size) - np.bincount(at + passage_words, minlength=size)
        stays = np.cumsum(marks)[:-1] == 0
        ends = np.cumsum(words.counts)
        texts, removed = [], []
        for text, a, b in zip(words.texts, ends - words.counts, ends):
            own = stays[a:b]
            texts.append(b" ".join(compress(text.split(), own.tolist())).decode())
            removed.append(b - a - own.sum())
        return pd.DataFrame({"id": pd.array(chunk["ids"].iloc[0], "Int64"), "n_words": words.counts,
                             "n_removed": removed, "kept": texts})

    return (chunks.groupBy("chunk").cogroup(shared.union(earlier).groupBy("chunk"))
            .applyInPandas(kept, "id bigint, n_words bigint, n_removed bigint, kept string"))
