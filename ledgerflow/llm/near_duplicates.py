"""Near-duplicate documents by SimHash and multi-index hashing.

A document's 64-bit fingerprint takes each bit from the majority of its
shingles' hashes.  Documents link when their fingerprints differ in few
bits.  To find these pairs the fingerprint is cut into segments, so many
that each linked pair agrees in one of them up to a single bit.  Every
fingerprint enters one table row per segment; its query side looks up the
segment's value and the values one bit away, and the whole distance of
each match is verified.

Copies share one fingerprint and are looked up once.  Where many different
fingerprints share a segment value, comparing all of them would grow with
the square of the group.  Such buckets are linked through meeting points
instead: values near a fingerprint's other bits at which close fingerprints
meet.  Each links to the lowest one there, which gives the same components
without listing all pairs.

Odd input: NULL and wordless texts have fingerprint 0 and link like any
other; rows that repeat an id stay; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.storage import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BITS = 64
#: Buckets with more different fingerprints than this use meeting points.
CROWDED = 64


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash over word shingles, A-Z in lower case."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in spans])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(bits)
    return int(np.packbits(majority).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("bigint")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_texts(text)


def segments(max_distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of segments that a linked pair shares up to one bit."""
    count = max_distance // 2 + 1
    cuts = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _mask(first: int, width: int) -> int:
    return ((1 << width) - 1) << first


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(bits: list[int], up_to: int) -> list[int]:
    return [_signed(sum(1 << b for b in some))
            for n in range(up_to + 1) for some in combinations(bits, n)]


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE,
                      crowded: int = CROWDED) -> DataFrame:
    """(node, other) links between the distinct values of column ``print``.

    Two prints are connected through links exactly when a chain of prints
    at most ``max_distance`` bits apart joins them.
    """
    table, probes = None, None
    for k, (first, width) in enumerate(segments(max_distance)):
        own = F.col("print").bitwiseAND(F.lit(_signed(_mask(first, width))))
        bits = [_signed(1 << b) for b in range(first, first + width)]
        near = F.concat(F.array(own), F.transform(
            F.filter(F.lit(bits), lambda bit: own.bitwiseAND(bit) == 0), own.bitwiseOR))
        rows = prints.select("print", F.lit(k).alias("segment"), own.alias("value"))
        asks = prints.select("print", F.lit(k).alias("segment"), F.posexplode(near).alias("away", "value"))
        table = rows if table is None else table.unionByName(rows)
        probes = asks if probes is None else probes.unionByName(asks)

    full = stored(table.groupBy("segment", "value").agg(F.count("*").alias("size"))
                  .where(F.col("size") > crowded).select("segment", "value"), "crowded-buckets")
    bucket = ["segment", "value"]
    held = table.join(full, bucket, "left_anti").withColumnRenamed("print", "other")
    pairs = (probes.withColumnRenamed("print", "node").join(held, bucket)
             .where((F.col("away") > 0) | (F.col("node") < F.col("other")))
             .where(F.bit_count(F.col("node").bitwiseXOR(F.col("other"))) <= max_distance)
             .select("node", "other"))
    return pairs.unionByName(_meeting_links(probes.join(full, bucket), max_distance))


def _meeting_links(asks: DataFrame, max_distance: int) -> DataFrame:
    """Links inside crowded buckets, each print to the lowest it meets.

    Prints that hold the bucket's value and lie within half the distance of
    a meeting point are all linked to each other.  Prints farther from it
    that still are within the distance of every such print link to them.
    """
    close = max_distance // 2
    met = None
    for k, (first, width) in enumerate(segments(max_distance)):
        rest = [b for b in range(BITS) if not first <= b < first + width]
        other = F.col("print").bitwiseAND(F.lit(_signed(~_mask(first, width) & ((1 << BITS) - 1))))
        mine = asks.where(F.col("segment") == k)
        for away, reach in ((False, max_distance - close), (True, max_distance - close - 1)):
            point = F.explode(F.transform(F.lit(_flips(rest, reach)), other.bitwiseXOR))
            rows = mine.where((F.col("away") > 0) == away).select(
                "segment", "value", "print", F.lit(away).alias("from_afar"), other.alias("rest"),
                point.alias("point"))
            met = rows if met is None else met.unionByName(rows)
    near = ~F.col("from_afar") & (F.bit_count(F.col("rest").bitwiseXOR(F.col("point"))) <= close)
    lowest = (met.where(near).groupBy("segment", "value", "point").agg(F.min("print").alias("other")))
    return (met.join(lowest, ["segment", "value", "point"]).where("print <> other")
            .select(F.col("print").alias("node"), "other").distinct())


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS,
                     max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(id, print, component) per row; component is the lowest id reachable."""
    marked = stored(docs.select(docs[id_col].alias("id"),
                                fingerprints(docs[text_col], shingle_words).alias("print")), "prints")
    first = marked.groupBy("print").agg(F.min("id").alias("first_id"))
    roots = connected_components(fingerprint_links(first.select("print"), max_distance))
    grouped = (first.join(roots, first.print == roots.node, "left")
               .select(first.print, "first_id", F.coalesce("root", first.print).alias("root")))
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component"))
    named = grouped.join(lowest, "root").select(F.col("print").alias("of_print"), "component")
    return (marked.join(named, marked.print == named.of_print)
            .select("id", "print", "component"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     **settings) -> DataFrame:
    """The documents, all columns as given, without all but the first of each group.

    First is the lowest id.  Of rows that share this id, all with the same
    text count as one document and stay.
    """
    groups = duplicate_groups(docs, id_col, text_col, **settings)
    first = (groups.where(F.col("id").eqNullSafe(F.col("component")))
             .select(F.col("id").alias("first_id")).distinct())
    return docs.join(first, docs[id_col].eqNullSafe(first.first_id), "left_semi")
