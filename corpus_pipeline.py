"""Turn raw documents into token ids: the stages in order, each written out.

Every stage works on all documents that the one before kept.  The first
four return the columns of the documents table; the last adds the ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import benchmark_overlap, byte_pairs, near_duplicates, personal_data, quality_rules
from ledgerflow.llm.jobs import table, vocabulary
from ledgerflow.llm.storage import stored


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with a new text and, where the table has one, its length."""
    kinds = dict(docs.dtypes)
    docs = docs.withColumn("text", text)
    if "n_chars" in kinds:
        docs = docs.withColumn("n_chars", F.length("text").cast(kinds["n_chars"]))
    return docs


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without rejected documents and without boilerplate lines."""
    return _with_text(quality_rules.clean_documents(docs), F.col("text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that hold a passage of a benchmark item."""
    return benchmark_overlap.without_passages(docs, table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """With the kind of data in place of each address and number."""
    found = personal_data.find_personal_data(docs)
    return _with_text(docs, personal_data.redacted(docs["text"], found))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids per document."""
    encoded = byte_pairs.encode_documents(docs, vocabulary())
    return encoded.select(F.col("id").alias("doc_id"), "token_ids",
                          (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
