"""Web archives: write pages as WARC records, read them, index the captures.

Pages with equal content are stored once.  The record with the largest id
holds the content and the others refer to it.  Archives are plain WARC 1.1
files that Spark's text writer produces, one record per row; files are
rolled over by record count, so reading one needs little memory.

The index comes from an external merge.  Reading an archive gives one run
of captures, sorted by URL key and time, and all runs are written out.
Their captures are dealt by range of URL key, time and id, so that each
task gets a slice of every run, and a loser tree merges these slices.  The
parts in order are the global capture history, and a URL with a third of
all captures is split over several ranges.

Odd input: NULL html is an empty page; a NULL URL has an empty key; rows
that repeat an id and content are all stored in full; an empty table gives
an empty index.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored

RECORDS_PER_FILE = 2000
RECORD_END = "\r\n\r\n"
CAPTURE = ("url_key string, captured_at string, page_id bigint, url string, archive string, "
           "offset bigint, record_type string, refers_to bigint, payload_bytes bigint, "
           "payload_digest string")


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1; ten hexadecimal digits make eight of base 32."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, captured_at: str, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html",
                   records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write one WARC record per page under a new folder ``path``."""
    rows = pages.select(
        pages[id_col].cast("bigint").alias("page_id"), F.coalesce(pages[url_col], F.lit("")).alias("url"),
        F.coalesce(pages[html_col], F.lit("")).alias("html"))
    rows = rows.withColumn("digest", base32_sha1(F.encode("html", "UTF-8")))
    copies = stored(rows.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
                    .where("n > 1").select(F.col("digest").alias("of_digest"), "holder"), "repeated-payloads")
    both = rows.join(copies, rows.digest == copies.of_digest, "left")
    refers = F.col("holder") != F.coalesce("page_id", F.lit(-1))
    revisit = F.coalesce(refers, F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html"), F.lit(RECORD_END))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    about = F.when(revisit, F.concat(
        F.lit("WARC-Type: revisit\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
              "identical-payload-digest\r\nWARC-Refers-To: <urn:page:"), F.col("holder"), F.lit(">\r\n"))
    ).otherwise(F.lit("WARC-Type: response\r\n"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), about,
        F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {captured_at}\r\nWARC-Target-URI: "),
        F.regexp_replace("url", r"[\x00-\x20\x7F]", ""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(block), F.lit(RECORD_END), block)
    (both.select(record.alias("value")).write.option("lineSep", RECORD_END)
     .option("maxRecordsPerFile", records_per_file).text(path))


def url_key(url: str) -> str:
    """Host labels from the top level down, then the path, in lower case."""
    match = re.match(r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(?::\d+)?([^#]*)", url, re.IGNORECASE)
    host = match[1].lower().removeprefix("www.")
    return f"{','.join(reversed(host.split('.')))}){unquote(match[2]).lower() or '/'}" if url else ""


def archive_records(archive: str, content: bytes) -> Iterator[tuple]:
    """The captures in one archive, in file order."""
    at = 0
    while at < len(content):
        body = content.index(b"\r\n\r\n", at) + 4
        head = dict(line.split(": ", 1) for line in content[at:body - 4].decode().split("\r\n")[1:])
        end = body + int(head["Content-Length"])
        payload = content.index(b"\r\n\r\n", body) + 4
        size = int(re.search(rb"Content-Length: (\d+)", content[body:payload])[1])
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        if head["WARC-Type"] == "response":
            found = base64.b32encode(hashlib.sha1(content[payload:end]).digest()).decode()
            if found != digest or size != end - payload:
                raise ValueError(f"{archive}: damaged record at byte {at}")
        page, holder = (re.search(r"\d+|$", head.get(name, ""))[0]
                        for name in ("WARC-Record-ID", "WARC-Refers-To"))
        url = head["WARC-Target-URI"]
        yield (url_key(url), head["WARC-Date"], int(page) if page else None, url, archive, at,
               head["WARC-Type"], int(holder) if holder else None, size, digest)
        at = end + len(RECORD_END)


_NAMES = [column.split()[0] for column in CAPTURE.split(", ")]


def _order(capture: tuple) -> tuple:
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0, capture[4], capture[5]


def _frame(captures: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(captures, columns=_NAMES, dtype=object)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64", "offset": "int64", "payload_bytes": "int64"})


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """All captures under ``path``; those of one archive come as a sorted run."""
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for archive, content in zip(files["path"], files["content"]):
                yield _frame(sorted(archive_records(archive, content), key=_order))

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(runs, CAPTURE)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree.

    Each inner node keeps the run that lost there, so the next winner is
    found with one comparison per level on the way up from the last one.
    """
    runs = [run for run in runs if run]
    count, at = len(runs), [0] * len(runs)

    def before(a: int, b: int) -> bool:
        if at[a] == len(runs[a]) or at[b] == len(runs[b]):
            return at[a] < len(runs[a])
        return _order(runs[a][at[a]]) <= _order(runs[b][at[b]])

    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    best = winners[1] if count else 0
    for _ in range(sum(map(len, runs))):
        yield runs[best][at[best]]
        at[best] += 1
        node = (best + count) // 2
        while node:
            if not before(best, losers[node]):
                best, losers[node] = losers[node], best
            node //= 2


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """Every capture under ``path``, ordered by URL key, time and page."""
    runs = stored(read_runs(spark, path), "capture-runs")

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slices: dict[str, list[tuple]] = {}
        for captures in batches:
            captures = captures.astype(object).where(captures.notna(), None)
            for capture in captures.itertuples(index=False, name=None):
                slices.setdefault(capture[4], []).append(capture)
        yield _frame(list(merge_runs([sorted(run, key=_order) for run in slices.values()])))

    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInPandas(merged, CAPTURE)
