"""Jobs over a folder of tables: each operator with its production settings.

Every job takes the session and the folder that holds ``documents``,
``pages`` and ``benchmark`` as Parquet, and returns one row per document
or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    benchmark_overlap, byte_pairs, language_score, licences, near_duplicates, page_text,
    personal_data, quality_rules, repeated_passages,
    token_alignment, web_archive)
from ledgerflow.session import work_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    judged = quality_rules.judge_documents(table(spark, tables_dir, "documents"))
    return judged.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept", "removed_chars")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it is in."""
    groups = near_duplicates.duplicate_groups(table(spark, tables_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items occur in every document, and how many words they hit."""
    found = benchmark_overlap.find_overlaps(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        benchmark_overlap.word_counts(F.col("text")).alias("n_words"),
        benchmark_overlap.hit_words(F.col("hits")).alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = page_text.extract_text(table(spark, tables_dir, "pages"))
    return pages.select(F.col("id").alias("page_id"), "url", F.col("main_text").alias("text"),
                        F.length("main_text").cast("bigint").alias("n_chars"), "n_repeated")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names, with the closest match."""
    found = licences.find_licences(table(spark, tables_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), F.size("notices").cast("bigint").alias("n_notices"),
        F.array_join(F.array_sort(F.array_distinct("notices.licence")), ",").alias("licences"),
        F.array_max("notices.dice").alias("best_dice"))


def archived_pages(spark: SparkSession, tables_dir: str,
                   captured_at: str = "2020-01-01T00:00:00Z") -> DataFrame:
    """Archive every page, read the archives back and list the captures."""
    path = work_path(spark, "archives")
    web_archive.write_archives(table(spark, tables_dir, "pages"), path, captured_at)
    return web_archive.capture_index(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
        "url_key", "captured_at")


def vocabulary(tokenizers: str | None = None) -> dict[bytes, int]:
    """Ranks of the multilingual vocabulary in the folder of tokenizer files."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return byte_pairs.load_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests."""
    ranks = vocabulary()
    encoded = byte_pairs.encode_documents(table(spark, tables_dir, "documents"), ranks)
    return encoded.select(
        F.col("id").alias("doc_id"),
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode_tokens(F.col("token_ids"), ranks), 256).alias("decoded_sha256"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, with one seventh held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", (~held_out).alias("train"))
    scores = language_score.score_documents(docs, vocabulary())
    return scores.select(F.col("id").alias("doc_id"), (~F.col("marked")).alias("held_out"), "n_tokens",
                         "n_known", "train_tokens", "base_score", "score")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data, by kind."""
    docs = table(spark, tables_dir, "documents")
    found = docs.select("doc_id", personal_data.find_personal_data(docs).alias("found"))
    base = F.filter("found", lambda span: span["base"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        own = F.filter("found", lambda span: span["base"] & (span["kind"] == kind))
        return F.size(own).cast("bigint").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def passages_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the long passages that earlier documents hold."""
    found = repeated_passages.without_repeats(table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = token_alignment.read_files(
        os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    found = token_alignment.align_tokens(table(spark, tables_dir, "documents"), files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = token_alignment.with_link_counts(found.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          "groups_sha256")
