"""Find passages of benchmark items in documents with one automaton.

The items' texts are normalised to lower-case words and cut into windows
of ten words; an item with fewer words is one window.  All windows enter
one Aho-Corasick automaton, which reads every document once.  Matches are
mapped back to the words and characters of the original text.

The items are sent to every executor, so their size is checked.  Beyond
the limit they are dealt over several automata of bounded size, each of
which reads the documents; the findings are then merged per document.

Odd input: NULL and wordless texts match nothing; items that repeat an id
count once; an empty item or document table is fine.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored

WINDOW_WORDS = 10
#: Characters of item text per automaton; windows repeat each about ten times.
MAX_ITEM_CHARS = 4_000_000

_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))

HITS = "items array<string>, hits array<struct<word: int, word_end: int, start: int, end: int>>"


def normal_words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode().translate(_TO_WORDS).split()


def item_windows(texts: list[tuple[str, str | None]], size: int) -> dict[str, tuple[int, set[str]]]:
    """Window text, as spaced Latin-1, to its number of words and its items."""
    found: dict[str, tuple[int, set[str]]] = {}
    for item, text in texts:
        words = normal_words(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            window = words[i:i + size]
            key = f" {b' '.join(window).decode('latin-1')} "
            found.setdefault(key, (len(window), set()))[1].add(item)
    return found


@lru_cache(maxsize=2)
def _automaton(items: Broadcast, size: int) -> ahocorasick.Automaton:
    machine = ahocorasick.Automaton()
    for window, value in item_windows(items.value, size).items():
        machine.add_word(window, value)
    machine.make_automaton()
    return machine


def scan(text: str | None, machine: ahocorasick.Automaton) -> tuple[list[str], list[tuple]]:
    """Items found, and runs of hit words with their place in the text."""
    words = normal_words(text)
    if not words or not len(machine):
        return [], []
    spaced = f" {b' '.join(words).decode('latin-1')} "
    matches = list(machine.iter(spaced))
    if not matches:
        return [], []
    ends = np.cumsum([len(w) + 1 for w in words])
    after = np.searchsorted(ends, [end for end, _ in matches]) + 1
    places = [m.span() for m in re.finditer(r"[0-9A-Za-z\x80-\U0010ffff]+", text)]
    spans = [(end - size, end, places[end - size][0], places[end - 1][1])
             for end, (_, (size, _)) in zip(after.tolist(), matches)]
    return sorted(set().union(*(value[1] for _, value in matches))), merged(spans)


def merged(spans: list[tuple]) -> list[tuple]:
    """Hits in order, those that share or touch words as one."""
    out: list[tuple] = []
    for hit in sorted(map(tuple, spans)):
        if out and hit[0] <= out[-1][1]:
            word, word_end, start, end = out[-1]
            out[-1] = word, max(word_end, hit[1]), start, max(end, hit[3])
        else:
            out.append(hit)
    return out


def _scan_with(rows: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """``rows`` with what these items add to their column ``found``."""
    texts = [(row.item, row.item_text) for row in items.collect()]
    shared = rows.sparkSession.sparkContext.broadcast(texts)

    @F.pandas_udf(HITS)
    def find(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        machine = _automaton(shared, size)
        for texts, before in batches:
            found = []
            for text, items, hits in zip(texts, before["items"], before["hits"]):
                new_items, new_hits = scan(text, machine)
                old = [(h["word"], h["word_end"], h["start"], h["end"]) for h in hits]
                found.append((sorted({*items, *new_items}),
                              merged(old + new_hits) if old else new_hits))
            yield pd.DataFrame(found, columns=["items", "hits"])

    return rows.withColumn("found", find("text", "found"))


def find_overlaps(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text",
                  window_words: int = WINDOW_WORDS,
                  max_item_chars: int = MAX_ITEM_CHARS) -> DataFrame:
    """Per document: id, text, items found (sorted) and hits with their places."""
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"),
                       F.from_json(F.lit('{"items": [], "hits": []}'), HITS).alias("found"))
    wanted = items.select(items[item_col].cast("string").alias("item"),
                          items[item_text_col].alias("item_text")).dropna().distinct()
    chars = wanted.agg(F.sum(F.length("item_text"))).first()[0] or 0
    parts = -(-chars // max_item_chars) or 1
    for part in range(parts):
        some = wanted.where(F.pmod(F.xxhash64("item_text"), F.lit(parts)) == part)
        if part:
            rows = stored(rows, "overlaps")
        rows = _scan_with(rows, some, window_words)
    return rows.select("id", "text", "found.*")


def word_counts(text: Column) -> Column:
    """How many words the automaton's normal form of a text has."""
    word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(word)).cast("bigint")


def hit_words(hits: Column) -> Column:
    return F.aggregate(hits, F.lit(0).cast("bigint"),
                       lambda total, hit: total + hit["word_end"] - hit["word"])


def without_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                     **settings) -> DataFrame:
    """The documents, all columns as given, that hold no window of any item."""
    found = find_overlaps(docs, items, id_col, **settings)
    bad = found.where(F.size("hits") > 0).select(F.col("id").alias("bad_id")).distinct()
    return docs.join(bad, docs[id_col].eqNullSafe(bad.bad_id), "left_anti")
