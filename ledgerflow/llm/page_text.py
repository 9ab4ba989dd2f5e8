"""The main text of web pages, without what a host repeats on every page.

All pages are compared with the other pages of their host.  A suffix array
over the pages' blocks of text brings equal runs of blocks together, long
enough not to recur by chance.  A run on many different pages is boilerplate
and its blocks are removed; phrases within a block never are.  How many pages
that takes rises with the host, and pages with equal text count once, so a
text published twice stays on both pages.  Markup has the last word: where a
page names its article, all text inside ``article`` or ``main`` is kept, apart
from forms, comments and the like, and nothing else.

Each chunk of pages has its own suffix arrays and sends every distinct run
once.  Their counts are added up over the chunks, so a host with a third of
all pages is spread over all tasks.

Odd input: NULL and empty html give an empty text; rows that repeat an id
stay; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.coded_words import squeeze, unsqueeze
from ledgerflow.llm.storage import stored
from ledgerflow.llm.text_chunks import CHUNK_CHARS, numbers

#: Words that a run of blocks needs to be compared.
RUN_TOKENS = 6
#: Different pages that a repeated run needs at least; on large hosts the root of their number.
MIN_RUN_PAGES = 3

CHUNKS = ("chunk bigint, ids array<string>, urls array<string>, hosts array<bigint>, named array<boolean>, "
          "sizes array<bigint>, text_keys array<bigint>, keys binary, words binary, texts binary")

_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>|<(?=[/a-z])[^<>]*\Z",
    re.IGNORECASE | re.DOTALL)
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s "
              "samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_ARTICLE = {"article", "main"}
_ASIDE = {"nav", "footer", "aside", "form", "button", "dialog", "head"}
_ASIDE_NAME = re.compile(
    r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|"""
    r"""cookies?|notice|consent|popup|newsletter|sidebar|menu|navigation|breadcrumbs?|comments?|"""
    r"""disqus|share|social|related|footer|complementary)(?![a-z])""", re.IGNORECASE)

#: Readers' comments, which are often marked up as articles of their own.
_COMMENT = re.compile(r"""\bclass\s*=\s*["']?(?:[^"'>]*\s)?comments?(?![a-z])""", re.IGNORECASE)


def page_blocks(html: str | None) -> tuple[bool, list[str]]:
    """Whether the page names its article, and its blocks of text in order."""
    html = html or ""
    inside: list[str] = []
    outside: list[str] = []
    line: list[str] = []
    depth, named, aside, nested, comments, at = 0, False, "", 0, 0, 0

    def end_block() -> None:
        text = " ".join(unescape("".join(line)).split())
        line.clear()
        if text:
            (inside if depth else outside).append(text)

    for piece in _PIECE.finditer(html):
        if not aside:
            line.append(html[at:piece.start()])
        at = piece.end()
        tag = (piece[3] or "").lower()
        if not tag:
            continue
        closing = bool(piece[2])
        if tag == "article" and (comments or not closing and _COMMENT.search(piece[4])):
            if not aside:
                end_block()
                aside, nested = tag, 0
            comments += -1 if closing else 1
            if aside == tag and not comments:
                aside = ""
        elif tag in _ARTICLE:
            aside = ""
            end_block()
            depth = max(0, depth - 1) if closing else depth + 1
            named = True
        elif aside:
            if tag == aside:
                nested += -1 if closing else 1
                aside = aside if nested else ""
        elif not closing and tag not in _VOID and (
                tag in _ASIDE or tag == "header" and not depth or _ASIDE_NAME.search(piece[4])):
            end_block()
            aside, nested = tag, 1
        elif tag == "br":
            line.append(" ")
        elif tag not in _INLINE:
            end_block()
    if not aside:
        line.append(html[at:])
    end_block()
    return named, inside if named else outside


def _hashed(data: bytes) -> bytes:
    return blake2b(data, digest_size=8).digest()


def page_chunks(pages: DataFrame, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """The blocks of ``pages`` (id, url, host, html), packed into chunks of bounded size.

    ``keys`` and ``words`` hold a hash and the number of words of each
    block.  Pages that name their article have hosts of their own.
    """
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, rows, texts, chars = numbers(), [], [], 0

        def chunk() -> pd.DataFrame:
            ids, urls, hosts, named, sizes, text_keys = map(list, zip(*rows))
            return pd.DataFrame({
                "chunk": [next(number)], "ids": [ids], "urls": [urls], "hosts": [hosts], "named": [named],
                "sizes": [sizes], "text_keys": [text_keys], "keys": [b"".join(_hashed(t.encode()) for t in texts)],
                "words": [np.array([t.count(" ") + 1 for t in texts], "<u4").tobytes()],
                "texts": [squeeze("\n".join(texts).encode())]})

        for batch in batches:
            for page in batch.itertuples():
                named, blocks = page_blocks(page.html)
                text = "\n".join(blocks)
                text_key = int.from_bytes(_hashed(text.encode()), "little", signed=True)
                rows.append((page.id, page.url, page.host ^ named, named, len(blocks), text_key))
                texts += blocks
                chars += len(text) + 100
                if chars >= chunk_chars:
                    yield chunk()
                    rows, texts, chars = [], [], 0
        if rows:
            yield chunk()

    return pages.mapInPandas(packed, CHUNKS)


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """All places of a sequence, sorted by the ``depth`` symbols from there on."""
    rank, reach = np.unique(symbols, return_inverse=True)[1], 1
    while reach < depth:
        after = np.zeros(len(rank), np.int64)
        after[:-reach] = rank[reach:] + 1
        rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
        reach *= 2
    return np.argsort(rank, kind="stable")


class Runs:
    """The shortest long enough runs from each block of a chunk, the equal ones of a host together.

    ``first`` and ``size`` say which blocks a run has, ``number`` which runs
    are equal, and ``names`` what each number is called in all chunks.
    """

    def __init__(self, keys: np.ndarray, words: np.ndarray, page: np.ndarray, hosts: np.ndarray,
                 run_tokens: int, backwards: bool = False) -> None:
        total = np.append(0, np.cumsum(words, dtype=np.int64))
        size = np.searchsorted(total, total[:-1] + run_tokens) - np.arange(len(keys))
        ends = np.searchsorted(page, page, "right")
        at = suffix_array(keys, run_tokens)
        at = at[at + size[at] <= ends[at]]
        if backwards:  # A run that is also the shortest from its first block is counted there.
            at = at[total[at + size[at]] - total[at + 1] >= run_tokens]
        # A stable sort by host leaves the suffix array of each host.
        at = at[np.argsort(hosts[page[at]], kind="stable")]
        self.first, self.size, self.page = at, size[at], page[at]
        padded, common = np.append(keys, np.zeros(run_tokens, keys.dtype)), np.zeros(max(len(at) - 1, 0), np.int64)
        for step in range(run_tokens):
            common += (common == step) & (padded[at[1:] + step] == padded[at[:-1] + step])
        self.host = hosts[self.page]
        new = np.append(True, (common < self.size[1:]) | (self.host[1:] != self.host[:-1]))[:len(at)]
        self.number, heads = np.cumsum(new) - 1, np.flatnonzero(new)
        self.host = self.host[heads]
        ends = (at + self.size)[heads].tolist()
        self.names = np.frombuffer(b"".join(
            _hashed(bytes([backwards]) + host.tobytes() + keys[a:b].tobytes()) for host, a, b in zip(self.host, at[heads].tolist(), ends)), "<i8")


def chunk_runs(chunk: pd.Series, run_tokens: int) -> list[Runs]:
    """Runs from each block on, and runs up to each block, which are read backwards."""
    keys, words = np.frombuffer(chunk["keys"], "<i8"), np.frombuffer(chunk["words"], "<u4")
    page, hosts = np.repeat(np.arange(len(chunk["sizes"])), chunk["sizes"]), np.array(chunk["hosts"], np.int64)
    back = Runs(keys[::-1], words[::-1], len(hosts) - 1 - page[::-1], hosts[::-1], run_tokens, backwards=True)
    back.first, back.page = len(keys) - back.first - back.size, len(hosts) - 1 - back.page
    return [Runs(keys, words, page, hosts, run_tokens), back]


def repeated_runs(chunks: DataFrame, run_tokens: int) -> DataFrame:
    """(chunk, run): the runs of every chunk that stand on many different pages of their host."""
    texts = (chunks.select("chunk", F.explode(F.arrays_zip("hosts", "text_keys")).alias("page"))
             .groupBy("page.hosts", "page.text_keys").agg(F.min("chunk").alias("chunk")))
    hosts = texts.groupBy(F.col("hosts").alias("host")).agg(F.count("*").alias("host_pages"))

    def counted(chunk: pd.DataFrame, texts: pd.DataFrame) -> pd.DataFrame:
        chunk = chunk.iloc[0]
        pages = pd.MultiIndex.from_arrays([chunk["hosts"], chunk["text_keys"]])
        counts = ~pages.duplicated() & pages.isin(pd.MultiIndex.from_frame(texts[["hosts", "text_keys"]]))
        found = []
        for runs in chunk_runs(chunk, run_tokens):
            once = np.unique(np.stack([runs.number, runs.page])[:, counts[runs.page]], axis=1)[0]
            found.append(pd.DataFrame({"chunk": chunk["chunk"], "host": runs.host, "run": runs.names,
                                       "pages": np.bincount(once, minlength=len(runs.names))}))
        return pd.concat(found)

    light = chunks.select("chunk", "hosts", "sizes", "text_keys", "keys", "words")
    held = stored(light.groupBy("chunk").cogroup(texts.groupBy("chunk")).applyInPandas(
        counted, "chunk bigint, host bigint, run bigint, pages bigint"), "page-runs")
    often = (held.groupBy("host", "run").agg(F.sum("pages").alias("run_pages"))
             .where(F.col("run_pages") >= MIN_RUN_PAGES).join(hosts, "host")
             .where(F.col("run_pages") >= F.sqrt("host_pages")).select("run").distinct())
    return held.select("chunk", "run").join(often, "run")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html", run_tokens: int = RUN_TOKENS) -> DataFrame:
    """(id, url, main_text, n_repeated) of every page.

    ``n_repeated`` counts the blocks that many pages of the host repeat.
    They are left out unless the page names them as its article.
    """
    host = F.regexp_extract(url_col, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)
    chunks = stored(page_chunks(pages.select(
        pages[id_col].cast("string").alias("id"), pages[url_col].alias("url"),
        F.xxhash64(host).alias("host"), pages[html_col].alias("html"))), "page-blocks")

    def left(chunk: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
        chunk = chunk.iloc[0]
        sizes, size = np.array(chunk["sizes"], np.int64), len(chunk["keys"]) // 8 + 1
        edges = np.zeros(size, np.int64)
        for runs in chunk_runs(chunk, run_tokens):
            often = np.isin(runs.names, repeated["run"])[runs.number]
            first, end = runs.first[often], (runs.first + runs.size)[often]
            edges += np.bincount(first, minlength=size) - np.bincount(end, minlength=size)
        gone = np.cumsum(edges)[:-1] > 0
        texts = unsqueeze(chunk["texts"]).decode().split("\n")
        stays, ends = (~gone | np.repeat(np.array(chunk["named"], bool), sizes)).tolist(), np.cumsum(sizes)
        return pd.DataFrame({
            "id": chunk["ids"], "url": chunk["urls"],
            "main_text": ["\n".join(compress(texts[a:b], stays[a:b])) for a, b in zip(ends - sizes, ends)],
            "n_repeated": np.diff(np.append(0, np.cumsum(gone))[np.append(0, ends)])})

    whole = chunks.select("chunk", "ids", "urls", "hosts", "named", "sizes", "keys", "words", "texts")
    found = whole.groupBy("chunk").cogroup(repeated_runs(chunks, run_tokens).groupBy("chunk")).applyInPandas(
        left, "id string, url string, main_text string, n_repeated bigint")
    return found.withColumn("id", F.col("id").cast(pages.schema[id_col].dataType))
