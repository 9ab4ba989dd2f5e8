"""Named Parquet tables of a ledger warehouse folder.

A warehouse folder holds one Parquet dataset per table, named
``<table>.parquet``.  Reading goes through ``spark.read.parquet`` so that
column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FC_STATEMENTS = "fc_transactions"
RS_STATEMENTS = "rs_transactions"
STATEMENT_FILES = "statement_files"
SERIES_SNAPSHOTS = "series_snapshots"
MEMO_LINES = "text_lines"
TYPE_RULES = "type_rules"

# Statement columns of each provider's ledger, in table order.
FC_COLUMNS = (
    "source_file", "line_no", "account_id", "txn_date", "description",
    "paid_in", "paid_out", "loaded_at",
)
RS_COLUMNS = (
    "source_file", "line_no", "account_id", "txn_date", "market", "rs_type",
    "item", "amount", "capital", "interest", "fee", "loaded_at",
)
RS_MONEY = ("amount", "capital", "interest", "fee")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def fc_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FC_STATEMENTS)


def rs_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RS_STATEMENTS)


def type_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TYPE_RULES)


def series_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SERIES_SNAPSHOTS)


def memo_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MEMO_LINES)


def statement_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STATEMENT_FILES)
