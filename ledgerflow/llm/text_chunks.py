"""Documents packed into chunks of bounded size.

A chunk is the unit in which values per distinct word or passage go out to
the whole table and come back: it sends each of them once, however many of
its documents hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Characters of text after which a chunk ends.
CHUNK_CHARS = 4_000_000

CHUNKS = "chunk bigint, ids array<bigint>, sizes array<bigint>, texts binary"


def numbers() -> Iterator[int]:
    """Numbers for the chunks of the task at hand that no other task uses."""
    first = TaskContext.get().partitionId() << 32
    return iter(range(first, first + (1 << 32)))


def text_chunks(docs: DataFrame, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Chunks of ``docs`` (id, text); ``sizes`` holds the bytes of each text.

    Chunk numbers hold within one computation, so store the result before
    it is used twice.  NULL texts become empty.
    """
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack, number = zstandard.ZstdCompressor().compress, numbers()

        def chunk() -> pd.DataFrame:
            return pd.DataFrame({"chunk": [next(number)], "ids": [ids], "sizes": [[len(t) for t in texts]],
                                 "texts": [pack(b"".join(texts))]})

        ids, texts, chars = [], [], 0
        for batch in batches:
            for id_, text in zip(batch["id"].astype("Int64"), batch["text"]):
                ids.append(None if id_ is pd.NA else int(id_))
                texts.append((text or "").encode())
                chars += len(texts[-1])
                if chars >= chunk_chars:
                    yield chunk()
                    ids, texts, chars = [], [], 0
        if ids:
            yield chunk()

    return docs.select("id", "text").mapInPandas(packed, CHUNKS)


def chunk_texts(sizes: np.ndarray, texts: bytes) -> list[bytes]:
    """The texts of a chunk."""
    data, ends = zstandard.ZstdDecompressor().decompress(texts), np.cumsum(sizes, dtype=np.int64).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends)]
