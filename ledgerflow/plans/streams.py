"""Streaming jobs fed from the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.rules import FC, load_rule_sets, load_rules
from ledgerflow.session import work_path
from ledgerflow.sources import tables as t
from ledgerflow.streaming import jobs, landing
from ledgerflow.streaming.sources import table_stream


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_path(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, checkpoint = _paths(spark, "word-count-stream")
    lines = table_stream(spark, tables_dir, t.MEMO_LINES)
    return jobs.word_count_stream(spark, lines, table, checkpoint)


def stream_statement_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, checkpoint = _paths(spark, "classified-stream")
    rules = load_rules(t.type_rules(spark, tables_dir), FC)
    lines = table_stream(spark, tables_dir, t.FC_STATEMENTS)
    return jobs.classify_stream(spark, lines, rules, table, checkpoint)


def stream_statement_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, checkpoint = _paths(spark, "dedup-stream")
    lines = table_stream(spark, tables_dir, t.FC_STATEMENTS)
    return jobs.dedup_stream(spark, lines, table, checkpoint)


def stream_monthly_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, checkpoint = _paths(spark, "category-totals-stream")
    rules = load_rules(t.type_rules(spark, tables_dir), FC)
    lines = table_stream(spark, tables_dir, t.FC_STATEMENTS)
    return jobs.category_totals_stream(spark, lines, rules, table, checkpoint)


def stream_history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    history, checkpoint = _paths(spark, "history-stream")
    snapshots = table_stream(spark, tables_dir, t.SERIES_SNAPSHOTS)
    return jobs.history_stream(spark, snapshots, history, checkpoint)


def stream_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement files of both providers, each loaded once as it lands."""
    table, checkpoint = _paths(spark, "landing-stream")
    rules = load_rule_sets(t.type_rules(spark, tables_dir))
    files = table_stream(spark, tables_dir, t.STATEMENT_FILES)
    return landing.landing_stream(spark, files, rules, table, checkpoint)


# SQL statements of the same results, over views named like the tables.

STREAM_STATEMENT_CLASSIFY_SQL = """
    select source_file, line_no, account_id, txn_date,
      (select r.category from type_rules r where r.provider = 'FC'
        and regexp_matches(t.description, r.pattern) order by r.priority limit 1) as category,
      coalesce(-paid_out, paid_in) as amount
    from fc_transactions t
"""

STREAM_STATEMENT_DEDUP_SQL = """
    select distinct * from fc_transactions
"""

STREAM_MONTHLY_CATEGORY_TOTALS_SQL = """
    select account_id, year(txn_date) as year, month(txn_date) as month,
      (select r.category from type_rules r where r.provider = 'FC'
        and regexp_matches(t.description, r.pattern) order by r.priority limit 1) as category,
      sum(coalesce(-paid_out, paid_in)) as total, count(*) as n_rows
    from fc_transactions t where txn_date is not null group by all
"""
