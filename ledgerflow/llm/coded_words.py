"""Texts as word codes: do work once per distinct word of a whole table.

Some steps need a value for every word of every text that depends only on
the word: its token ids, or its count in the corpus.  Shuffling every
occurrence would move several times the size of the texts.  Here each
chunk of documents lists its distinct words and writes its texts as a
sequence of positions in that list.  Only the lists are shuffled by word,
so each distinct word is worked on once in the whole table; the values go
back to their chunks, where they meet the sequences.

Chunks are bounded in characters, so neither side of a chunk grows with
the table.  Rows with NULL text have no words.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Characters of text after which a chunk ends.
CHUNK_CHARS = 16_000_000

CHUNKS = ("chunk string, ids array<bigint>, marks array<boolean>, sizes binary, codes binary, "
          "lengths binary, letters binary")


class Codes(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        return code


def squeeze(data: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=9).compress(data)


def unsqueeze(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def pack(codes: np.ndarray) -> bytes:
    """Numbers below 2**32 as compressed planes, from the low to the high bytes.

    Frequent words have low codes, so few byte values make up most of each
    plane.  Compression with an entropy coder uses that; the shuffle's own
    finds only repeated runs, of which there are few.
    """
    return squeeze(codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(unsqueeze(packed), np.uint8).reshape(4, -1)
    return planes.T.copy().view("<u4").ravel().astype(np.int32)


def pack_words(words: np.ndarray) -> tuple[bytes, bytes]:
    """The lengths and the letters of a list of words."""
    return pack(np.array([len(word) for word in words])), squeeze("".join(words).encode())


def unpack_words(lengths: bytes, letters: bytes) -> list[str]:
    text, ends = unsqueeze(letters).decode(), np.cumsum(unpack(lengths), dtype=np.int64).tolist()
    return [text[a:b] for a, b in zip([0, *ends], ends)]


def _chunk(name: str, rows: list[tuple], seen: Collection[str], codes: list[np.ndarray]) -> pd.DataFrame:
    flat = np.concatenate(codes) if codes else np.empty(0, np.int32)
    counts = np.bincount(flat, minlength=len(seen))
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(seen), np.int32)
    rank[order] = np.arange(len(seen), dtype=np.int32)
    words = np.array(list(seen), dtype=object)[order]
    lengths, letters = pack_words(words)
    sizes = np.array([len(c) for c in codes], "<u4")
    return pd.DataFrame({
        "chunk": [name], "ids": [[r[0] for r in rows]], "marks": [[r[1] for r in rows]],
        "sizes": [sizes.tobytes()], "codes": [pack(rank[flat])],
        "lengths": [lengths], "letters": [letters]})


def coded_chunks(docs: DataFrame, split: Callable[[str], list[str]],
                 chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Chunks of ``docs`` (id, mark, text), with ``split`` cutting texts into words."""
    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number = TaskContext.get().partitionId(), 0
        rows, codes, seen, chars = [], [], Codes(), 0
        for batch in batches:
            for id_, mark, text in zip(batch["id"], batch["mark"], batch["text"]):
                words = split(text) if text else []
                codes.append(np.fromiter(map(seen.__getitem__, words), np.int32, len(words)))
                rows.append((None if pd.isna(id_) else int(id_), bool(mark)))
                chars += len(text or "")
                if chars >= chunk_chars:
                    yield _chunk(f"{task}-{number}", rows, seen, codes)
                    rows, codes, seen, chars, number = [], [], Codes(), 0, number + 1
        if rows:
            yield _chunk(f"{task}-{number}", rows, seen, codes)

    return docs.select("id", "mark", "text").mapInPandas(code, CHUNKS)


def lower_words(texts: list[str | None]) -> tuple[list[str], list[np.ndarray]]:
    """The distinct words between ASCII white space, A-Z in lower case, and each text as positions among them."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.large_string())))
    words, of_text = split.flatten(), pc.list_parent_indices(split)
    real = pc.not_equal(words, "")
    coded = words.filter(real).dictionary_encode()
    sizes = np.bincount(of_text.filter(real).to_numpy(), minlength=len(texts))
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), np.split(coded.indices.to_numpy(), np.cumsum(sizes)[:-1])


def lower_chunks(docs: DataFrame, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Chunks of ``docs`` (id, mark, text) as lower-case words."""
    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number = TaskContext.get().partitionId(), 0
        rows, texts, chars = [], [], 0
        for batch in batches:
            for id_, mark, text in zip(batch["id"], batch["mark"], batch["text"]):
                rows.append((None if pd.isna(id_) else int(id_), bool(mark)))
                texts.append(text)
                chars += len(text or "")
                if chars >= chunk_chars:
                    yield _chunk(f"{task}-{number}", rows, *lower_words(texts))
                    rows, texts, chars, number = [], [], 0, number + 1
        if rows:
            yield _chunk(f"{task}-{number}", rows, *lower_words(texts))

    return docs.select("id", "mark", "text").mapInPandas(code, CHUNKS)


def word_lists(chunks: DataFrame, parts: int) -> DataFrame:
    """(part, chunk, codes, lengths, letters, marked): the words of all chunks, dealt into parts.

    Equal words of all chunks fall into the same part.  ``codes`` says where
    they stand in the chunk's list, and ``marked`` how often in its marked rows.
    """
    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for c in (c for batch in batches for c in batch.itertuples()):
            words = np.array(unpack_words(c.lengths, c.letters), dtype=object)
            of_marked = np.repeat(np.array(c.marks, bool), np.frombuffer(c.sizes, "<u4"))
            counts = np.bincount(unpack(c.codes)[of_marked], minlength=len(words))
            part = (pd.util.hash_array(words, categorize=False) % parts).astype(int)
            order = np.argsort(part, kind="stable")
            own = [p for p in np.split(order, np.cumsum(np.bincount(part, minlength=parts))[:-1]) if len(p)]
            yield pd.DataFrame([(part[p[0]], c.chunk, pack(p), *pack_words(words[p]), pack(counts[p])) for p in own],
                               columns=["part", "chunk", "codes", "lengths", "letters", "marked"])

    return chunks.mapInPandas(
        dealt, "part int, chunk string, codes binary, lengths binary, letters binary, marked binary")


class Ragged:
    """Arrays of different lengths in one, gathered by position."""

    def __init__(self, flat: np.ndarray, sizes: np.ndarray, order: np.ndarray | None = None) -> None:
        """``order`` gives the position of each part, if they are not in order."""
        sizes = sizes.astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        self.flat, self.sizes, self.starts = flat, sizes, starts
        if order is not None:
            self.sizes, self.starts = np.empty_like(sizes), np.empty_like(starts)
            self.sizes[order], self.starts[order] = sizes, starts

    @classmethod
    def of_parts(cls, parts: list[bytes], dtype: str) -> Ragged:
        flat = np.frombuffer(b"".join(parts), dtype)
        return cls(flat, np.array([len(p) for p in parts], np.int64) // flat.itemsize)

    def gather(self, at: np.ndarray) -> np.ndarray:
        """The parts at these positions, one after another."""
        sizes = self.sizes[at]
        offsets = self.starts[at] - (np.cumsum(sizes) - sizes)
        return self.flat[np.repeat(offsets, sizes) + np.arange(sizes.sum())]
