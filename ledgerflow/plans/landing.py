"""Loading jobs for the statement files of the landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import work_path
from ledgerflow.sinks import files as sink
from ledgerflow.sources import statements as st
from ledgerflow.sources.landing import landing_files
from ledgerflow.sources import tables as t


def load_folder(spark: SparkSession, files: DataFrame, fmt: st.StatementFormat,
                target: str) -> DataFrame:
    """Write the provider's parsed lines to ``target/lines`` and its
    rejected files to ``target/rejected``; return the written lines."""
    loader = st.load_fc_files if fmt is st.FC_FORMAT else st.load_rs_files
    lines = loader(files)
    sink.write_new_parquet(lines, f"{target}/lines")
    sink.write_new_parquet(st.rejected_files(files, fmt), f"{target}/rejected")
    return spark.read.schema(lines.schema).parquet(f"{target}/lines")


def fc_folder_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = t.statement_files(spark, tables_dir)
    return load_folder(spark, files, st.FC_FORMAT, work_path(spark, "fc-landing"))


def rs_folder_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = t.statement_files(spark, tables_dir)
    return load_folder(spark, files, st.RS_FORMAT, work_path(spark, "rs-landing"))


def statement_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.statement_periods(t.statement_files(spark, tables_dir))


def statement_folder_scan(spark: SparkSession, root: str, target: str) -> DataFrame:
    """The FC statement files below the landing folder ``root``.

    Writes the lines to ``target/lines`` and every file found, with a reason
    if it was rejected, to ``target/files``; returns the written lines.
    """
    files = landing_files(spark, root, st.FC_FORMAT)
    lines = st.load_fc_files(files).drop("line_no")
    sink.write_new_parquet(lines, f"{target}/lines")
    sink.write_new_parquet(st.checked_files(files, st.FC_FORMAT), f"{target}/files")
    return spark.read.schema(lines.schema).parquet(f"{target}/lines")
