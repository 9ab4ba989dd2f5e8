"""Find known names in statement texts, and what was offered to each.

The names are as many as the ledger's borrowers, so trying each on every
line is out of the question, as is one expression per name.  Instead every
place of a text is looked up by hash: first for the beginning of a name, cut
to a power of two in length, and where one matches for a whole name of each
length.  The hashes are kept as a bitmap of bounded size that every task
holds, so only pieces that are almost surely names leave the texts.  These
are then joined with the names themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: An offer to a borrower, who is the first group.
OFFER = r"Loan offer on (.+) - (.+)"
#: Names up to this size go to every task; more are joined by shuffle.
BROADCAST_BYTES = 32_000_000
#: The bitmap has about so many bits a name, within these powers of two.
BITS_PER_NAME, LEAST_BITS, MOST_BITS = 256, 16, 28
#: Texts are searched in parts of about so many characters.
PART_CHARS = 1_000_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * _FACTOR
    return values ^ (values >> np.uint64(29))


def _both(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Hash of a piece from those of its two parts, which may overlap."""
    return _mixed(left * np.uint64(2 * size + 1) + right)


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in one array, and where each text ends."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.uint64)
    return points, np.cumsum([len(text) for text in texts])


def _piece_hashes(points: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each power of two up to ``most``: the hash of the piece from every place."""
    size, hashes = 1, _mixed(points + np.uint64(1))
    while size <= most and len(hashes):
        yield size, hashes
        hashes, size = _both(hashes[:-size], hashes[size:], 2 * size), 2 * size


def _name_hashes(names: list[str]) -> np.ndarray:
    """Of each name's beginning and of the whole name."""
    points, ends = _joined(names)
    lengths = np.diff(ends, prepend=0)
    found = []
    for size, hashes in _piece_hashes(points, lengths.max(initial=0)):
        some = (lengths >= size) & (lengths < 2 * size)
        start = hashes[(ends - lengths)[some]]
        found += [start, _both(start, hashes[ends[some] - size], lengths[some].astype(np.uint64))]
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _pieces(texts: list[str], lengths: list[int], bitmap: np.ndarray, bits: int) -> Iterator[tuple[int, int, int]]:
    """(text, begin, end) of pieces whose hashes are those of a name."""
    def known(hashes: np.ndarray) -> np.ndarray:
        places = hashes >> np.uint64(64 - bits)
        return (bitmap[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1) > 0

    points, ends = _joined(texts)
    of_text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    for size, hashes in _piece_hashes(points, max(lengths)):
        own = [length for length in lengths if size <= length < 2 * size]
        at = np.flatnonzero(known(hashes)) if own else []
        for length in own:
            some = at[at + length <= ends[of_text[at]]]
            some = some[known(_both(hashes[some], hashes[some + length - size], length))]
            begin = some - np.append(0, ends)[of_text[some]]
            yield from zip(of_text[some].tolist(), begin.tolist(), (begin + length).tolist())


def _parts(texts: list[str]) -> Iterator[list[str]]:
    part, chars = [], 0
    for text in texts:
        part.append(text)
        chars += len(text)
        if chars >= PART_CHARS:
            yield part
            part, chars = [], 0
    if part:
        yield part


def named_pieces(texts: DataFrame, names: DataFrame) -> DataFrame:
    """(text, name): pieces of each text that are names, and by chance a few others."""
    count, lengths = names.agg(F.count("*"), F.collect_set(F.length("name"))).first()
    if not count:
        return texts.select("text", F.lit("").alias("name")).limit(0)
    bits = min(MOST_BITS, max(LEAST_BITS, (count * BITS_PER_NAME).bit_length()))

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = _name_hashes(batch["name"].tolist()) >> np.uint64(64 - bits)
            yield pd.DataFrame({"word": (at >> np.uint64(6)).astype(np.int64), "bit": (at & np.uint64(63)).astype(np.int32)})

    words = (names.select("name").mapInPandas(places, "word bigint, bit int")
             .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toPandas())
    bitmap = np.zeros(1 << bits - 6, np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy(np.int64).view(np.uint64)
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _parts(batch["text"].tolist()):
                found = [(part[i], part[i][a:b]) for i, a, b in _pieces(part, lengths, shared.value, bits)]
                yield pd.DataFrame(found, columns=["text", "name"], dtype=object)

    return texts.where("text is not null").select("text").mapInPandas(search, "text string, name string")


def named_in_texts(texts: DataFrame, names: DataFrame) -> DataFrame:
    """(text, name): the longest name found anywhere in each distinct text.

    Names of equal length go by code points.  Texts without a name are left
    out.  ``names`` has distinct, non-empty names.
    """
    weight = names.agg(F.sum(F.octet_length("name") + 50)).first()[0] or 0
    known = F.broadcast(names) if weight <= BROADCAST_BYTES else names
    best = F.min(F.struct((-F.length("name")).alias("order"), "name"))
    return (named_pieces(texts, names).join(known.select("name"), "name")
            .groupBy("text").agg(best["name"].alias("name")))


def borrower_exposure(fc: DataFrame) -> DataFrame:
    """Per account and borrower: lines that name the borrower, the sum
    offered, and its share of all the account's offers.

    Lines are summed per account and description before any name is looked
    for, so repeated descriptions cost one search.
    """
    money = "decimal(25,2)"
    borrower = F.regexp_extract("description", OFFER, 1)
    lines = fc.filter(F.col("description").isNotNull()).groupBy("account_id", F.col("description").alias("text")).agg(
        F.count("*").alias("n_lines"), F.sum("paid_out").alias("paid_out"))
    names = fc.select(borrower.alias("name")).filter("name != ''").distinct()
    named = named_in_texts(lines.select("text").distinct(), names)
    offered = F.sum(F.when(F.col("text").rlike(OFFER), F.col("paid_out")))
    exposure = lines.join(named, "text").groupBy("account_id", F.col("name").alias("borrower")).agg(
        F.sum("n_lines").alias("n_lines"), F.coalesce(offered, F.lit(0)).cast(money).alias("offered"))
    total = F.sum("offered").over(Window.partitionBy("account_id"))
    return exposure.withColumn("total", total).select(
        "account_id", "borrower", "n_lines", "offered",
        F.when(F.col("total") != 0, F.col("offered").cast("double") / F.col("total").cast("double")).alias("share"))
