"""Find e-mail addresses, IP addresses, card and phone numbers in texts.

Strict patterns find the well-formed cases.  A character tagger, trained on
a bounded sample of passages that these patterns label, finds further ones
that the patterns miss, such as a number broken in an unusual way.  Texts
are read in overlapping windows; every character takes its tag from the
window in which it is most central, so the whole text gets one sequence of
tags, and spans run across window borders.

A span of the tagger must hold a digit or an at sign and as many digits as
its kind needs.  So only windows that reach a word with either character,
from its first character to its last, are read.

Odd input: NULL and empty texts have no spans; repeated rows stay; with no
labelled passage to learn from only the patterns apply; an empty table
gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.char_tagger import CharTagger, number_characters

KINDS = ("email", "ip", "card", "phone")
#: Passages the tagger learns from, and the characters of each.
SAMPLE_PASSAGES = 3000
WINDOW = 96
#: New windows begin this many characters after the last one.
STRIDE = 64
#: Digits that a span of the tagger must have, by kind.
DIGITS = {"email": (0, 99), "ip": (4, 12), "card": (14, 19), "phone": (10, 15)}

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NAME_END = re.compile(r"[A-Za-z0-9._%+-]+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile("[0-9@]")
#: A whole word with a hint; group 1 is what stands before the first.
_HINTED_WORD = re.compile(r"(?<!\S)([^\s0-9@]*+)[0-9@]\S*+")

FOUND = "array<struct<kind: string, start: int, end: int, base: boolean>>"


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and _NAME_END.match(text, start - 1, start):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the well-formed cases, by start and kind."""
    found = [(a, b, "email") for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def tags_of(text: str, spans: list[tuple[int, int, str]]) -> np.ndarray:
    """0 outside; per kind one tag for a span's first character, one for the rest."""
    tags = np.zeros(len(text), np.int8)
    for start, end, kind in reversed(spans):
        tags[start:end] = 2 + 2 * KINDS.index(kind)
        tags[start] -= 1
    return tags


def spans_of(text: str, tags: np.ndarray) -> list[tuple[int, int, str]]:
    """Runs of one kind's tags that hold enough digits."""
    kinds = (tags.astype(int) + 1) // 2
    cuts = np.flatnonzero((np.diff(kinds) != 0) | ((tags[1:] % 2 == 1) & (tags[1:] > 0))) + 1
    spans = []
    for a, b in zip([0, *cuts], [*cuts, len(tags)]):
        if a == b or not kinds[a]:
            continue
        kind, part = KINDS[kinds[a] - 1], text[a:b]
        low, high = DIGITS[kind]
        whole = not (text[a - 1:a].isalnum() or text[b:b + 1].isalnum())
        if (whole and low <= sum(c in "0123456789" for c in part) <= high
                and ("@" in part and "." in part) == (kind == "email")):
            spans.append((int(a), int(b), kind))
    return spans


def train_tagger(docs: DataFrame, passages: int = SAMPLE_PASSAGES) -> CharTagger | None:
    """A tagger learnt from passages of column ``text`` with digits or at signs."""
    # From the start of a word that holds one, so that each word is read once.
    around = rf"(?s)(?<!\S)[^\s0-9@]*[0-9@].{{0,{WINDOW}}}"
    found = (docs.select(F.explode(F.regexp_extract_all("text", F.lit(around), F.lit(0))).alias("passage"))
             .orderBy(F.xxhash64("passage"), "passage").limit(passages).collect())
    if not found:
        return None
    chars, tags = np.full((len(found), WINDOW), 32, np.int16), np.zeros((len(found), WINDOW), np.int8)
    for i, (text,) in enumerate(found):
        # The place in the window varies, as it does in the texts.
        text = (" " * (i % (WINDOW // 3)) + text)[:WINDOW]
        chars[i, :len(text)] = number_characters(text)
        tags[i, :len(text)] = tags_of(text, pattern_spans(text))
    return CharTagger.new(1 + 2 * len(KINDS)).train(chars, tags) if tags.any() else None


def tagged_texts(texts: list[str], tagger: CharTagger) -> list[np.ndarray]:
    """Tags of whole texts, stitched from overlapping windows."""
    tags = [np.zeros(len(text), np.int8) for text in texts]
    windows, places = [], []
    margin = (WINDOW - STRIDE) // 2
    for i, text in enumerate(texts):
        chars, last = None, -1
        for word in _HINTED_WORD.finditer(text):
            # A window speaks for its middle; read those of the whole word and within reach of its hints.
            first = max(0, min(word.start(), word.end(1) - margin))
            for k in range(max(last + 1, first // STRIDE), (word.end() - 1 + margin) // STRIDE + 1):
                chars = np.pad(number_characters(text), (margin, WINDOW), constant_values=32) if chars is None else chars
                windows.append(chars[k * STRIDE:k * STRIDE + WINDOW])
                places.append((i, k * STRIDE))
                last = k
    for a in range(0, len(windows), 2048):
        for (i, at), found in zip(places[a:a + 2048], tagger.decode(np.array(windows[a:a + 2048]))):
            part = tags[i][at:at + STRIDE]
            part[:] = found[margin:margin + len(part)]
    return tags


def find_personal_data(docs: DataFrame, text_col: str = "text", passages: int = SAMPLE_PASSAGES) -> Column:
    """A column for ``docs``: spans (kind, start, end, base) in code points."""
    tagger = train_tagger(docs.select(docs[text_col].alias("text")), passages)
    shared = docs.sparkSession.sparkContext.broadcast(tagger and tagger.weights)

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = [[] for _ in batch]
            hinted = [(i, text) for i, text in enumerate(batch) if text and _HINT.search(text)]
            tags = tagged_texts([t for _, t in hinted], CharTagger(shared.value)) if shared.value else None
            for n, (i, text) in enumerate(hinted):
                base = pattern_spans(text)
                taken = tags_of(text, base) > 0
                more = [] if tags is None else [s for s in spans_of(text, tags[n]) if not taken[s[0]:s[1]].any()]
                spans = sorted([(*s, True) for s in base] + [(*s, False) for s in more],
                               key=lambda s: (s[0], KINDS.index(s[2])))
                out[i] = [{"kind": kind, "start": a, "end": b, "base": own} for a, b, kind, own in spans]
            yield pd.Series(out, dtype=object)

    return find(docs[text_col])


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets."""
    # Of spans that overlap, the later one only hides what the earlier left.
    state = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def hide(so_far: Column, span: Column) -> Column:
        start = F.greatest(span["start"], so_far["at"])
        between = F.substring(text, so_far["at"] + 1, start - so_far["at"])
        label = F.when(span["end"] > so_far["at"], F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.concat(so_far["done"], between, label).alias("done"),
                        F.greatest(span["end"], so_far["at"]).alias("at"))

    return F.when(F.size(spans) > 0, F.aggregate(
        spans, state, hide, lambda end: F.concat(end["done"], F.substring(text, end["at"] + 1, F.length(text))))
    ).otherwise(text)
