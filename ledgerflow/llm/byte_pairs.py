"""Byte-level BPE: encode documents to token ids and decode them again.

Texts are cut into pre-tokens with their positions.  All distinct
pre-tokens meet in one shuffle, where each is encoded once for the whole
table; the ids go back and are put together by position (see
``coded_words``).  Decoding looks every id up in the vocabulary's table of
token bytes.

Ids travel as binary columns of little-endian unsigned 32-bit integers.

Odd input: NULL and empty texts have no tokens; repeated rows and ids
stay; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.coded_words import Ragged, coded_chunks, pack, pack_words, unpack, unpack_words

#: The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Groups that distinct words are dealt into, at least; more where the session
#: has more shuffle partitions.
BUCKETS = 512
#: Words whose ids a task remembers at once.
KNOWN_WORDS = 1_000_000
#: Characters of text per chunk: two Python workers hold a chunk at a time.
CHUNK_CHARS = 6_000_000

_SPLIT = regex.compile(PATTERN)
_LETTERS = r"A-Za-z\xC0-\xD6\xD8-\xF6\xF8-ɏ"
_RARE = re.compile(rf"[^\t\n\r\x20-\x7E{_LETTERS}]")
#: The same pattern where only plain spaces, digits and Latin letters occur.
_SPLIT_LATIN = re.compile(
    rf" ?[{_LETTERS}]+| ?[0-9]+|'(?:[stmd]|re|ve|ll)| ?[^\s0-9{_LETTERS}]+|\s+(?!\S)|\s+")


def pre_tokens(text: str) -> list[str]:
    return (_SPLIT if _RARE.search(text) else _SPLIT_LATIN).findall(text)


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to ids from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte-pairs", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode_lists(chunks: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(chunk, codes, sizes, ids): the ids of the words in all chunks' lists.

    A word always falls into the same bucket, and one task works through a
    bucket's lists of all chunks, so it encodes each distinct word once.
    Lists travel as a few long values, which takes a third of the space of
    a row per word.
    """
    session = chunks.sparkSession
    shared = session.sparkContext.broadcast(ranks)
    buckets = max(BUCKETS, int(session.conf.get("spark.sql.shuffle.partitions")))

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for c in batch.itertuples():
                words = np.array(unpack_words(c.lengths, c.letters), dtype=object)
                bucket = (pd.util.hash_array(words, categorize=False) % buckets).astype(int)
                order = np.argsort(bucket, kind="stable")
                parts = [p for p in np.split(order, np.cumsum(np.bincount(bucket, minlength=buckets))[:-1]) if len(p)]
                yield pd.DataFrame(
                    [(bucket[p[0]], c.chunk, pack(p), *pack_words(words[p])) for p in parts],
                    columns=["bucket", "chunk", "codes", "lengths", "letters"])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe, bucket, known = encoder(shared.value), None, {}
        for batch in batches:
            sizes, flat = [], []
            for row in batch.itertuples():
                if row.bucket != bucket or len(known) > KNOWN_WORDS:
                    bucket, known = row.bucket, {}
                found = []
                for word in unpack_words(row.lengths, row.letters):
                    ids = known.get(word)
                    if ids is None:
                        ids = known[word] = bpe.encode_ordinary(word)
                    found.append(ids)
                sizes.append(pack(np.array([len(ids) for ids in found])))
                flat.append(pack(np.array([i for ids in found for i in ids])))
            yield pd.DataFrame({"chunk": batch["chunk"], "codes": batch["codes"], "sizes": sizes, "ids": flat})

    lists = chunks.mapInPandas(dealt, "bucket int, chunk string, codes binary, lengths binary, letters binary")
    return (lists.repartition("bucket").sortWithinPartitions("bucket")
            .mapInPandas(encode, "chunk string, codes binary, sizes binary, ids binary"))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(id, token_ids) per document."""
    rows = docs.select(docs[id_col].alias("id"), F.lit(False).alias("mark"), docs[text_col].alias("text"))
    chunks = coded_chunks(rows, pre_tokens, CHUNK_CHARS).repartition("chunk")
    encoded = encode_lists(chunks, ranks)

    def assemble(chunk: pd.DataFrame, lists: pd.DataFrame) -> pd.DataFrame:
        row = chunk.iloc[0]
        order, sizes, flat = (np.concatenate([np.empty(0, np.int32), *map(unpack, lists[c])])
                              for c in ("codes", "sizes", "ids"))
        if len(order) != len(unpack(row["lengths"])):
            raise ValueError("a chunk's words were not all encoded")
        ids_of = Ragged(flat.astype("<u4"), sizes, order)
        ends = np.cumsum(np.frombuffer(row["sizes"], "<u4"), dtype=np.int64)
        codes = unpack(row["codes"])
        ids = [ids_of.gather(codes[a:b]).tobytes() for a, b in zip([0, *ends[:-1]], ends)]
        return pd.DataFrame({"id": pd.array(row["ids"], "Int64"), "token_ids": ids})

    return (chunks.groupBy("chunk").cogroup(encoded.groupBy("chunk"))
            .applyInPandas(assemble, "id bigint, token_ids binary"))


def decode_tokens(token_ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for."""
    tokens = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]

    def decoded(ids: pa.Scalar) -> bytes:
        return b"".join(map(tokens.__getitem__, np.frombuffer(ids.as_buffer(), "<u4").tolist()))

    @F.arrow_udf("binary")
    def of_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            # Small parts, so that few texts are held twice.
            parts = (batch.slice(a, 100) for a in range(0, len(batch), 100))
            yield pa.concat_arrays([pa.array([], pa.binary()), *(
                pa.array([decoded(ids) if ids.is_valid else None for ids in part], pa.binary())
                for part in parts)])

    return of_ids(token_ids)
