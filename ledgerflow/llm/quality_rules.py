"""Quality rules: drop boilerplate lines and the documents they make up.

A line is boilerplate on a host when it stands beside many different
contents there.  Its normalised form is hashed, and per host and line the
distinct documents are counted.  Documents count as one only when all the
rest of their lines is the same, judged by one hash over the other lines;
so the copies of an article do not turn its own lines into boilerplate,
however many there are, and a template of several lines does not hide
itself.  Lines above the limits are removed, and a document is rejected
when too little of it is left or when it fails the length and repetition
rules.

Everything runs on built-in functions.  Only hashes of lines are shuffled
for the verdicts, never texts, and counts are summed before the shuffle,
so a host or a line that holds a third of all rows costs one partial row
per task.

Odd input: NULL text has no words and is rejected; NULL hosts form one
host; rows that repeat an id are judged one by one; an empty table gives
an empty result; columns of any name pass through ``clean_documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored
from ledgerflow.llm.text import bind, lines, words

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A line is boilerplate beside more than this many contents of a host ...
MIN_LINE_DOCUMENTS = 10
#: ... that are also, for a short line, more than this share of the host's documents.
MAX_LINE_SHARE = 0.03
#: Lines of this many characters do not repeat by chance, however large the host is.
LONG_LINE_CHARS = 40
#: A document is depleted when less than this share of its characters is left.
MIN_LEFT_SHARE = 0.2

ROW_KEY = ["id", "text_key", "host"]


def line_key(line: Column) -> Column:
    """Hash of a line without its case and outer spaces."""
    return F.xxhash64(F.lower(F.trim(line)))


def has_word(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\n\x0b\f\r")) != ""


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a three-word window found twice or more.

    The hashes of the windows are sorted as longs whose low bits hold the
    position, so equal windows become neighbours.
    """
    windows = F.transform(
        F.slice(tokens, 1, F.greatest(F.size(tokens) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(tokens, i + 1), F.get(tokens, i + 2)))

    def positions(hashes: Column, low: Column) -> Column:
        packed = F.sort_array(F.transform(
            hashes, lambda h, i: h.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("bigint"))))

        def equal(a: Column, b: Column) -> Column:
            return F.coalesce(
                (a.bitwiseXOR(b) <= low)
                & (a.bitwiseXOR(b) >= 0)
                & (F.get(hashes, a.bitwiseAND(low).cast("int"))
                   == F.get(hashes, b.bitwiseAND(low).cast("int"))), F.lit(False))

        repeated = bind(packed, lambda p: F.filter(
            p, lambda x, i: equal(x, F.get(p, i - 1)) | equal(x, F.get(p, i + 1))))
        return F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(low)))

    def covered(at: Column) -> Column:
        reach = F.transform(
            at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(reach, F.lit(0).cast("bigint"), lambda total, n: total + n)

    def with_low_bits(hashes: Column) -> Column:
        bits = F.length(F.bin(F.size(hashes)))
        low = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1
        return bind(low, lambda mask: bind(positions(hashes, mask), covered))

    return bind(windows, with_low_bits)


def base_measures(docs: DataFrame) -> DataFrame:
    """Row key and per-document counts, from one pass over the texts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    of_words = bind(words(text), lambda tokens: F.struct(
        F.size(tokens).cast("bigint").alias("n_words"),
        F.length(F.array_join(tokens, "")).cast("bigint").alias("word_chars"),
        repeated_words(tokens).alias("n_repeat_words")))
    repeated_lines = bind(F.filter(lines(text), has_word),
                          lambda some: F.size(some) - F.size(F.array_distinct(some)))
    measured = docs.select(
        *ROW_KEY, of_words.alias("of_words"),
        F.length(text).cast("bigint").alias("n_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        repeated_lines.cast("bigint").alias("n_dup_lines"))
    return measured.select(*ROW_KEY, "of_words.*", "n_chars", "n_symbols", "n_dup_lines")


def document_lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: its hash, its length and the document's rest.

    The rest is one hash over the set of the document's other lines (0 if
    it has none).
    """
    worded = F.filter(lines(F.col("text")), has_word)
    keyed = docs.select(*ROW_KEY, F.transform(worded, lambda line: F.struct(
        line_key(line).alias("line"), F.length(line).alias("chars"))).alias("lines"))
    whole = keyed.withColumn("whole", F.aggregate(
        F.array_distinct("lines.line"), F.lit(0).cast("bigint"), lambda all_lines, line: all_lines.bitwiseXOR(line)))
    each = whole.select(*ROW_KEY, "whole", F.posexplode("lines").alias("line_no", "item"))
    line = F.col("item.line")
    return each.select(*ROW_KEY, "line_no", line.alias("line"),
                       F.col("item.chars").alias("line_chars"),
                       F.col("whole").bitwiseXOR(line).alias("rest"))


def boilerplate_lines(docs: DataFrame, every: DataFrame, min_documents: int = MIN_LINE_DOCUMENTS,
                      max_share: float = MAX_LINE_SHARE) -> DataFrame:
    """(host, line) above the limits; ``every`` holds the documents' lines.

    Short lines can repeat by chance, the more often the larger the host,
    so they must also exceed a share of its documents.
    """
    hosts = docs.groupBy("host").agg(F.count_distinct("text_key").alias("host_documents"))
    seen = every.groupBy("host", "line").agg(
        F.count_distinct("rest").alias("line_documents"), F.min("line_chars").alias("chars"))
    often = seen.where(F.col("line_documents") > min_documents)
    hosts = hosts.withColumnRenamed("host", "of_host")
    return (often.join(hosts, often.host.eqNullSafe(hosts.of_host))
            .where((F.col("chars") >= LONG_LINE_CHARS)
                   | (F.col("line_documents") > max_share * F.col("host_documents")))
            .select("host", "line"))


def keyed(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    return docs.select(docs[id_col].alias("id"), docs[host_col].alias("host"),
                       docs[text_col].alias("text"),
                       F.xxhash64(docs[text_col]).alias("text_key"))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    host_col: str = "source", min_documents: int = MIN_LINE_DOCUMENTS,
                    max_share: float = MAX_LINE_SHARE,
                    min_left_share: float = MIN_LEFT_SHARE) -> DataFrame:
    """One row per document: key, measures, removed lines and verdict."""
    rows = keyed(docs, id_col, text_col, host_col)
    every = stored(document_lines(rows), "document-lines")
    often = boilerplate_lines(rows, every, min_documents, max_share).select(
        F.col("host").alias("of_host"), F.col("line").alias("often"))
    hits = (every.join(often, every.host.eqNullSafe(often.of_host) & (every.line == often.often))
            .select(*ROW_KEY, "line_no", "line", "line_chars")
            .dropDuplicates([*ROW_KEY, "line_no"])
            .groupBy(*ROW_KEY)
            .agg(F.sum("line_chars").alias("removed_chars"),
                 F.collect_set("line").alias("removed_lines")))
    hits = hits.select(*[F.col(c).alias(f"hit_{c}") for c in ROW_KEY],
                       "removed_chars", "removed_lines")
    base = base_measures(rows)
    same = [base[c].eqNullSafe(hits[f"hit_{c}"]) for c in ROW_KEY]
    n, repeats = F.col("n_words"), F.col("n_repeat_words")
    failed = (n < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n)
    removed = F.coalesce("removed_chars", F.lit(0)).cast("bigint")
    return (base.join(hits, same, "left")
            .withColumn("removed_chars", removed)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("n_chars") - removed >= min_left_share * F.col("n_chars")))
            .drop(*[f"hit_{c}" for c in ROW_KEY]))


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    host_col: str = "source", **limits) -> DataFrame:
    """The kept documents, all columns as given, without boilerplate lines."""
    verdicts = (judge_documents(docs, id_col, text_col, host_col, **limits)
                .where("kept").dropDuplicates(ROW_KEY)
                .select(*ROW_KEY, "removed_lines"))
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        docs[id_col].alias("row_id"), F.xxhash64(docs[text_col]).alias("row_text"),
        docs[host_col].alias("row_host"))
    both = rows.join(verdicts, rows.row_id.eqNullSafe(verdicts.id)
                     & (rows.row_text == verdicts.text_key)
                     & rows.row_host.eqNullSafe(verdicts.host))
    text = F.col("row").getField(text_col)
    left = F.array_join(F.filter(
        lines(text),
        lambda line: ~has_word(line) | ~F.array_contains("removed_lines", line_key(line))), "\n")
    cleaned = F.when(F.size("removed_lines") > 0, left).otherwise(text)
    return both.select(*[cleaned.alias(c) if c == text_col else F.col("row").getField(c).alias(c)
                         for c in docs.columns])
