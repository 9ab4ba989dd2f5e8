"""Parquet and CSV writers for ledgers and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_new_parquet(df: DataFrame, path: str) -> None:
    """Write a Parquet dataset; fail, writing nothing, if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)


def append_partitioned(df: DataFrame, path: str, keys: Sequence[str], arranged: bool = False) -> None:
    """Append to a Parquet folder partitioned by ``keys``.

    Existing files are kept, so appending the same rows twice stores them
    twice.  The rebalance hint lets adaptive execution split a hot key over
    several tasks instead of writing it from one.  Rows that the caller has
    ``arranged`` over tasks are written as they are.
    """
    rows = df if arranged else df.hint("rebalance", *keys)
    (
        rows.write.partitionBy(*keys)
        .mode("append")
        .parquet(path)
    )


def read_partitioned(
    spark: SparkSession, path: str, schema: StructType, path_filter=None
) -> DataFrame:
    """Read a partitioned folder with partition columns typed by ``schema``
    instead of inferred from directory names."""
    df = spark.read.schema(schema).parquet(path)
    return df.filter(path_filter) if path_filter is not None else df


def write_report_csv(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write a report as a folder holding one headed CSV file sorted by
    ``order``.  For reports only: the rows pass through one task."""
    (
        df.repartition(1)
        .sortWithinPartitions(*order)
        .write.mode("errorifexists")
        .option("header", True)
        .csv(path)
    )


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report CSV folder back with the report's own schema."""
    return spark.read.schema(schema).option("header", True).csv(path)
