"""Sorted listings and top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def statement_order(df: DataFrame) -> DataFrame:
    """Rows by date ascending with NULL dates first, then paid in
    descending with NULLs last (a range-partitioned global sort)."""
    return df.orderBy(
        F.col("txn_date").asc_nulls_first(), F.col("paid_in").desc_nulls_last()
    )


def top_ranked(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``order`` with their rank 1..k.

    ``orderBy().limit()`` plans as a per-task top-k followed by one merge of
    at most k rows per task, so no task sees more than its own rows plus
    the k-row candidates; ranking then runs over those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).alias("rank")
    return top.select(rank, *df.columns)


def largest_payments(fc: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` largest paid-out amounts with their rows."""
    order = [
        F.col("paid_out").desc(),
        F.col("txn_date").asc_nulls_last(),
        F.col("source_file").asc(),
        F.col("line_no").asc(),
    ]
    return top_ranked(fc.filter(F.col("paid_out").isNotNull()), order, k)
