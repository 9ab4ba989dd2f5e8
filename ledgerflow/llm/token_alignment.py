"""Align the tokens of two tokenizers, and count which ids go together.

Tokenizer A is a byte-level BPE, B a piece model that puts a space before
the text; both see the same bytes.  All tokens of both, sorted by where they
start, are coalesced like intervals: a group ends where the next token
starts at or after the furthest end so far.  Inside groups, the tokens of A
and B whose bytes overlap are linked.

No token of either spans the place between a word and the space after it.
So each distinct piece between such places is tokenized and aligned once per
chunk of documents, and the texts are put together from their pieces.

How many documents link a pair of ids is counted over the whole table.  A
chunk of documents sends each of its pairs once, so a pair that every document
holds costs one row per chunk.  Every task gets the counts of common pairs;
those of other pairs go back to the chunks that hold them.

Odd input: NULL and empty texts have no tokens, nor do texts that a
tokenizer does not give back byte by byte; strings that name special tokens
are plain text; repeated rows count as documents of their own; an empty
table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.coded_words import Codes, Ragged
from ledgerflow.llm.storage import stored
from ledgerflow.llm.text_chunks import CHUNK_CHARS, numbers

#: Characters that are tokenized and aligned at once.
SLICE_CHARS = 500_000
#: Characters of short texts that tokenizer A gets as one.
JOINED_CHARS = 2_000
#: Pairs of ids with at least this share of all links are common. There are at most 1 / COMMON_SHARE of
#: them, however many documents there are, so that every task can hold their counts.
COMMON_SHARE = 1e-6
#: Long texts are cut here for tokenizer A, whose tokens never span this place.
_CUT = re.compile(r"(?<=[A-Za-z0-9]) (?=[A-Za-z0-9])")
#: Spaces and what follows them; white space before a space belongs to the same piece, as do spaces at the end.
_PIECE = re.compile(r" +[^ ]*(?:(?<=\s) +[^ ]*| +\Z)*")

#: The ids of several texts, one after another, and their number per text.
Ids = tuple[np.ndarray, np.ndarray]

ALIGNED = ("id bigint, chunk bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
           "pairs binary, times binary")


def read_files(byte_level: str, pieces: str) -> tuple[bytes, bytes]:
    """The contents of tokenizer files A and B, to be sent to the executors."""
    with open(byte_level, "rb") as a, open(pieces, "rb") as b:
        return a.read(), b.read()


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenTable:
    """The bytes and the written form of every id of a tokenizer."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = np.array(tokens, dtype=object)
        self.sizes = np.array([len(t) for t in tokens])
        ids = [str(i) for i in range(len(tokens))]
        #: Each id followed by what separates it from the next one.
        self.written = np.array([[i + mark for i in ids] for mark in ",|;"], dtype=object)


class Pair:
    """Both tokenizers, ready to encode."""

    def __init__(self, byte_level: bytes, pieces: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(byte_level.decode())
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        letters = byte_letters()
        of_id = {i: token for token, i in self.a.get_vocab().items()}
        self.table_a = TokenTable([bytes(letters[c] for c in of_id.get(i, "")) for i in range(max(of_id) + 1)])
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.table_b = TokenTable([bytes([int(name[1:-1], 16)]) if self.b.is_byte(i) else
                                   name.replace("▁", " ").encode() for i, name in enumerate(names)])

    def encode(self, texts: list[str]) -> tuple[Ids, Ids]:
        """Ids of A and B of all texts, and their number per text; none where the bytes do not come back."""
        wanted = [len(text.encode()) + 1 if text else 0 for text in texts]
        found = self._encode_joined(texts, np.cumsum(wanted)), _flat(self.b.encode(texts, num_threads=1))
        if all(gives_back(table, ids, texts, wanted) for table, ids in zip((self.table_a, self.table_b), found)):
            return found
        split = [np.split(ids, np.cumsum(sizes)[:-1]) for ids, sizes in found]
        for number, text in enumerate(texts):
            plain = f" {text}".encode()
            if not text or any(b"".join(table.tokens[ids[number]]) != plain for table, ids in zip(
                    (self.table_a, self.table_b), split)):
                for ids in split:
                    ids[number] = ids[number][:0]
        return _flat(split[0]), _flat(split[1])

    def _encode_joined(self, texts: list[str], ends: np.ndarray) -> Ids:
        """Ids of A, where many short texts are encoded as one and told apart by their bytes.

        ``ends`` says after how many bytes each text ends.  White space at
        the end of a text would mix with the next one, so it ends a part.
        """
        parts, joined, chars = [], [], 0
        for text in texts:
            if not text:
                continue
            joined.append(text)
            chars += len(text)
            if chars >= JOINED_CHARS or text[-1].isspace():
                parts.append(" " + " ".join(joined))
                joined, chars = [], 0
        if joined:
            parts.append(" " + " ".join(joined))
        ids = self._encode_a(parts)[0]
        reached = np.append(0, np.cumsum(self.table_a.sizes[ids]))
        stops = np.searchsorted(reached, ends)
        if len(reached) > stops.max(initial=0) and np.array_equal(reached[stops], ends):
            return ids, np.diff(stops, prepend=0)
        return self._encode_a([f" {text}" if text else "" for text in texts])

    def _encode_a(self, texts: list[str]) -> Ids:
        parts, of_text = [], []
        for number, text in enumerate(texts):
            start = 0
            while start < len(text):
                cut = _CUT.search(text, start + SLICE_CHARS) if len(text) > start + SLICE_CHARS else None
                end = cut.start() if cut else len(text)
                parts.append(text[start:end])
                of_text.append(number)
                start = end
        ids, sizes = _flat([part.ids for part in self.a.encode_batch_fast(parts, add_special_tokens=False)])
        return ids, np.bincount(of_text, sizes, len(texts)).astype(np.int64)


@lru_cache(maxsize=1)
def _pair(files: Broadcast) -> Pair:
    return Pair(*files.value)


def _flat(ids: list[list[int]] | list[np.ndarray]) -> Ids:
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.int64, sizes.sum()), sizes


def gives_back(table: TokenTable, ids: Ids, texts: list[str], wanted: list[int]) -> bool:
    """Whether the bytes of the tokens are those of a space and the text, for all texts.

    ``wanted`` holds the number of these bytes per text.
    """
    flat, sizes = ids
    ends = np.append(0, np.cumsum(table.sizes[flat]))[np.cumsum(sizes)]
    return np.array_equal(ends, np.cumsum(wanted)) and b"".join(table.tokens[flat]) == "".join(
        f" {text}" for text in texts if text).encode()


def coalesced(starts: np.ndarray, ends: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the intervals by start, and the group of each in that order."""
    order = np.lexsort((side, starts))
    reach = np.maximum.accumulate(ends[order])
    return order, np.cumsum(np.concatenate(([False], starts[order][1:] >= reach[:-1])))


def overlaps(starts_a: np.ndarray, ends_a: np.ndarray, starts_b: np.ndarray,
             ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in A and B of all pairs that share a byte, in the order of A."""
    first = np.searchsorted(ends_b, starts_a, "right")
    count = np.searchsorted(starts_b, ends_a, "left") - first
    return (np.repeat(np.arange(len(starts_a)), count),
            np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count))


def aligned(texts: list[str], pair: Pair) -> pd.DataFrame:
    """Groups and links of texts; the bytes of all texts are laid end to end.

    ``pairs`` holds the ids of each link, A in the upper half of 64 bits.
    """
    (a, sizes_a), (b, sizes_b) = pair.encode(texts)
    frame = pd.DataFrame({"n_a": sizes_a, "n_b": sizes_b})
    ends_a, ends_b = np.cumsum(pair.table_a.sizes[a]), np.cumsum(pair.table_b.sizes[b])
    starts_a, starts_b = ends_a - pair.table_a.sizes[a], ends_b - pair.table_b.sizes[b]
    text_a, text_b = np.repeat(np.arange(len(texts)), sizes_a), np.repeat(np.arange(len(texts)), sizes_b)

    side = np.repeat([0, 1], [len(a), len(b)])
    order, group = coalesced(np.concatenate((starts_a, starts_b)), np.concatenate((ends_a, ends_b)), side)
    by_side = np.argsort(2 * group + side[order], kind="stable")
    order, group = order[by_side], group[by_side]
    text = np.concatenate((text_a, text_b))[order]
    last = np.append(group[1:] != group[:-1], True)[:len(group)]
    turn = np.append(side[order][1:] != side[order][:-1], False)[:len(group)] & ~last
    mark, ids = np.where(last, 2, turn.astype(int)), np.concatenate((a, b))[order]
    written = np.where(side[order] == 0, pair.table_a.written[mark, np.where(side[order] == 0, ids, 0)],
                       pair.table_b.written[mark, np.where(side[order] == 1, ids, 0)])
    stops = np.cumsum(np.bincount(text, minlength=len(texts))).tolist()
    frame["n_groups"] = np.bincount(text[last], minlength=len(texts))
    frame["groups"] = ["".join(written[i:j])[:-1] for i, j in zip([0, *stops], stops)]

    at_a, at_b = overlaps(starts_a, ends_a, starts_b, ends_b)
    frame["n_links"] = np.bincount(text_a[at_a], minlength=len(texts))
    codes, stops = (a[at_a] << 32 | b[at_b]).astype("<i8"), np.cumsum(frame["n_links"]).tolist()
    frame["pairs"] = [codes[i:j].tobytes() for i, j in zip([0, *stops], stops)]
    return frame


def slices(texts: list[str]) -> Iterator[slice]:
    """Where to cut a list of texts into parts of about SLICE_CHARS characters."""
    part = np.cumsum([len(text) for text in texts]) // SLICE_CHARS
    cuts = (np.flatnonzero(np.diff(part)) + 1).tolist()
    return map(slice, [0, *cuts], [*cuts, len(texts)])


def aligned_by_piece(texts: list[str], pair: Pair) -> Iterator[tuple[slice, pd.DataFrame]]:
    """Groups and links of texts, part by part, where equal pieces are aligned once.

    ``pairs`` holds the distinct links and ``times`` how often each occurs.
    """
    known, codes = Codes(), []
    for text in texts:
        found = _PIECE.findall(f" {text}") if text else []
        codes.append(np.fromiter(map(known.__getitem__, found), np.int64, len(found)))
    # The space before a text is put there again by the tokenizers.
    pieces = [piece[1:] for piece in known]
    table = pd.concat([aligned(pieces[part], pair) for part in slices(pieces)], ignore_index=True)
    groups, links = table["groups"].to_numpy(object), Ragged.of_parts(table["pairs"].tolist(), "<i8")
    lost = table["n_a"].to_numpy() == 0
    for part in slices(texts):
        own = [some[:0] if lost[some].any() else some for some in codes[part]]
        flat, of_text = np.concatenate(own), np.repeat(np.arange(len(own)), [len(some) for some in own])
        frame = pd.DataFrame({name: np.bincount(of_text, table[name].to_numpy()[flat], len(own)).astype(np.int64)
                              for name in ("n_a", "n_b", "n_groups", "n_links")})
        frame["groups"] = [";".join(groups[some]) for some in own]
        pairs, text = links.gather(flat), np.repeat(np.arange(len(own)), frame["n_links"])
        order = np.lexsort((pairs, text))
        text, pairs = text[order], pairs[order]
        first = np.flatnonzero(np.concatenate(([True], (pairs[1:] != pairs[:-1]) | (text[1:] != text[:-1])))[:len(pairs)])
        times = np.diff(np.append(first, len(pairs))).astype("<u4")
        stops = np.cumsum(np.bincount(text[first], minlength=len(own))).tolist()
        pairs = pairs[first]
        frame["pairs"] = [pairs[i:j].tobytes() for i, j in zip([0, *stops], stops)]
        frame["times"] = [times[i:j].tobytes() for i, j in zip([0, *stops], stops)]
        yield part, frame


def align_tokens(docs: DataFrame, files: tuple[bytes, bytes], id_col: str = "doc_id", text_col: str = "text",
                 chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Tokens, groups and links of every document.

    ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``: groups between
    semicolons, first those of A.  ``pairs`` holds the distinct linked ids, A
    in the upper half of 64 bits, and ``times`` how often each is linked.
    """
    shared = docs.sparkSession.sparkContext.broadcast(files)

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair, chunk_numbers = _pair(shared), numbers()

        def chunk() -> Iterator[pd.DataFrame]:
            number = next(chunk_numbers)
            for part, frame in aligned_by_piece(texts, pair):
                yield frame.assign(id=pd.array(ids[part], "Int64"), chunk=number)

        ids, texts, chars = [], [], 0
        for batch in batches:
            for id_, text in zip(batch["id"].astype("Int64"), batch["text"]):
                ids.append(id_)
                texts.append(text or "")
                chars += len(texts[-1])
                if chars >= chunk_chars:
                    yield from chunk()
                    ids, texts, chars = [], [], 0
        if ids:
            yield from chunk()

    rows = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"))
    return rows.mapInPandas(align, ALIGNED)


def _codes(values: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(values), kind)


def counted(docs: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """``n_best`` and ``count_sum`` over those links of ``docs`` that are in ``known``, and the other links.

    ``known`` is sorted by pair.
    """
    codes, times = _codes(docs["pairs"], "<i8"), _codes(docs["times"], "<u4")
    of_doc = np.repeat(np.arange(len(docs)), docs["times"].map(len).to_numpy(np.int64) // 4)
    pairs = known["pair"].to_numpy(np.int64)
    place = np.searchsorted(pairs, codes)
    there = np.append(pairs, -1)[place] == codes
    found = {}
    for name, values in {"n_best": known["best"], "count_sum": known["count"]}.items():
        found[name] = np.zeros(len(docs), np.int64)
        np.add.at(found[name], of_doc[there], values.to_numpy(np.int64)[place[there]] * times[there].astype(np.int64))
    stops = np.cumsum(np.bincount(of_doc[~there], minlength=len(docs))).tolist()
    for name, values in {"pairs": codes[~there], "times": times[~there]}.items():
        found[name] = [values[i:j].tobytes() for i, j in zip([0, *stops], stops)]
    return pd.DataFrame(found)


def with_link_counts(alignments: DataFrame, common_share: float = COMMON_SHARE) -> DataFrame:
    """``alignments`` with ``n_best`` and ``count_sum`` in place of their pairs.

    A pair's count is the number of documents that link it.  ``count_sum``
    adds the counts of a document's links; ``n_best`` counts the links that
    no other partner of their A id exceeds.

    Most links are of few pairs.  The counts of these go to every task, so
    that only links of rarer pairs are sent to meet their counts.
    """
    rows = stored(alignments, "alignments")

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, some in batch.groupby("chunk"):
                codes, count = np.unique(_codes(some["pairs"], "<i8"), return_counts=True)
                yield pd.DataFrame({"chunk": chunk, "pair": codes, "docs": count})

    def held(docs: DataFrame) -> DataFrame:
        return docs.select("chunk", "pairs").mapInPandas(listed, "chunk bigint, pair bigint, docs bigint")

    counts = stored(held(rows).groupBy("pair").agg(F.sum("docs").alias("count")), "pair-counts")
    a_id = F.shiftright("pair", 32).alias("a_id")
    most = counts.groupBy(a_id).agg(F.max("count").alias("most"))
    judged = (counts.withColumn("a_id", a_id).join(most, "a_id")
              .select("pair", "count", (F.col("count") == F.col("most")).alias("best")))
    is_common = F.col("count") >= common_share * (counts.agg(F.sum("count")).first()[0] or 0)
    common = rows.sparkSession.sparkContext.broadcast(
        judged.filter(is_common).toArrow().to_pandas().sort_values("pair"))

    def count_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Chunk by chunk, as a batch can hold any number of links.
            cuts = (np.flatnonzero(np.diff(batch.column("chunk").to_numpy())) + 1).tolist()
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                part = batch.slice(start, end - start)
                found = counted(part.select(["pairs", "times"]).to_pandas(), common.value)
                columns = dict(zip(part.schema.names, part.columns)) | {
                    name: pa.array(found[name], part.schema.field(name).type) for name in found}
                yield pa.RecordBatch.from_pydict(columns)

    sums = ("n_best", "count_sum")
    partly = rows.select("*", *[F.lit(0).cast("bigint").alias(name) for name in sums])
    rest = stored(partly.mapInArrow(count_common, partly.schema), "rare-links")
    back = held(rest).select("chunk", "pair").distinct().join(judged.filter(~is_common), "pair")
    passed = [field for field in rest.schema if field.name not in ("chunk", "pairs", "times")]

    def summed(docs: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        found = counted(docs, known.sort_values("pair"))
        for name in sums:
            docs[name] += found[name]
        return docs[[field.name for field in passed]]

    return (rest.groupBy("chunk").cogroup(back.groupBy("chunk"))
            .applyInPandas(summed, ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in passed)))
