"""Statement files loaded once each, as they land, into one ledger.

Every micro-batch parses its new files and appends their classified lines,
the list of files loaded and the files set aside for a wrong header in one
commit.  A file's path is its identity: a batch that is repeated after a
stop, or a stream that starts anew without its checkpoint, skips the files
already listed and loads the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.money import fc_amount
from ledgerflow.functions.rules import FC, RS, Rule, rule_label
from ledgerflow.sinks.committed import append_committed, read_committed
from ledgerflow.sources import statements as st
from ledgerflow.streaming.sinks import run_until_caught_up

#: Tables kept beside the ledger: files loaded, and files with a wrong header.
LOADED, QUARANTINE = "_loaded_files", "_quarantine"

LEDGER_SCHEMA = ("path string, line_no int, provider string, date date, text string, category string, "
                 "amount decimal(15,2)")


def ledger_lines(files: DataFrame, rules: dict[str, list[Rule]]) -> DataFrame:
    """Both providers' lines in one shape, each with its category."""
    fc = st.load_fc_files(files, ["path", "file_name"]).select(
        "path", "line_no", F.lit(FC).alias("provider"), "date", F.col("description").alias("text"),
        rule_label(rules[FC], F.col("description"))["category"].alias("category"), fc_amount().alias("amount"))
    rs = st.load_rs_files(files, ["path"]).select(
        "path", "line_no", F.lit(RS).alias("provider"), "date", F.col("rs_type").alias("text"),
        rule_label(rules[RS], F.col("rs_type"))["category"].alias("category"), "amount")
    return fc.unionByName(rs)


def load_new_files(spark: SparkSession, files: DataFrame, rules: dict[str, list[Rule]], table: str) -> int:
    """Load the files whose path the ledger at ``table`` does not list yet;
    return how many there were, rejected ones included."""
    fc, rs = (st.checked_files(files, fmt, ["path"]).withColumn("provider", F.lit(name))
              for name, fmt in ((FC, st.FC_FORMAT), (RS, st.RS_FORMAT)))
    listed = fc.unionByName(rs).dropDuplicates(["path"])
    known = read_committed(spark, table, LOADED)
    if known is not None:
        listed = listed.join(known.select("path"), "path", "left_anti")
    listed = listed.persist()
    count = listed.count()
    if count:
        new = files.dropDuplicates(["path"]).join(listed.select("path"), "path", "left_semi")
        append_committed(spark, ledger_lines(new, rules), table, ["provider"], "files", beside={
            LOADED: listed.select("path", "provider"),
            QUARANTINE: listed.filter(F.col("reason").isNotNull()).select("path", "provider", "header", "reason")})
    listed.unpersist()
    return count


def landing_stream(spark: SparkSession, files: DataFrame, rules: dict[str, list[Rule]], table: str,
                   checkpoint: str) -> DataFrame:
    """Load the streamed ``files`` (path, folder, file_name, content) until
    caught up, and return the ledger."""
    def load(batch: DataFrame, batch_id: int) -> None:
        load_new_files(spark, batch.persist(), rules, table)
        batch.unpersist()

    run_until_caught_up(files.writeStream.foreachBatch(load), checkpoint)
    ledger = read_committed(spark, table)
    if ledger is None:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return ledger.select("path", "line_no", "provider", "date", "text", "category", "amount")


def quarantined_files(spark: SparkSession, table: str) -> DataFrame | None:
    """The files that were set aside, with the header they have."""
    return read_committed(spark, table, QUARANTINE)
