"""Streaming jobs over statement lines, memo lines and series snapshots.

Each job takes a streaming DataFrame and the paths of its output table
and checkpoint, runs until it has caught up with the source, and returns
the output table as a batch DataFrame.  Restarting a job with the same
checkpoint continues after the last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.money import fc_amount
from ledgerflow.functions.rules import Rule, rule_label
from ledgerflow.functions.text import space_tokens
from ledgerflow.operators import bitemporal as bt
from ledgerflow.sinks.committed import try_read
from ledgerflow.streaming.sinks import keyed_update_writer, read_keyed_updates, run_until_caught_up

# Longest delivery delay of a statement file: state for a delivered line
# is kept at least this long in event time (loaded_at).
REDELIVERY_WINDOW = "400 days"

CLASSIFIED_COLUMNS = ("source_file", "line_no", "account_id", "txn_date", "category", "amount")
TOTALS_KEYS = ("account_id", "year", "month", "category")


def word_count_stream(spark: SparkSession, lines: DataFrame, table: str,
                      checkpoint: str) -> DataFrame:
    """Running word count of arriving memo lines; state holds one count
    per distinct token, and each batch writes the counts it changed."""
    counts = (lines.select(F.explode(space_tokens(F.col("line"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    writer = counts.writeStream.outputMode("update").foreachBatch(keyed_update_writer(table))
    run_until_caught_up(writer, checkpoint)
    return read_keyed_updates(spark, table, ["word"], ["word", "count"], counts.schema)


def classify_stream(spark: SparkSession, fc_lines: DataFrame, rules: list[Rule],
                    table: str, checkpoint: str) -> DataFrame:
    """Arriving FC lines with category and signed amount, appended to a
    Parquet ledger whose file log makes each batch count exactly once."""
    labelled = fc_lines.select(
        "source_file", "line_no", "account_id", "txn_date",
        rule_label(rules, F.col("description"))["category"].alias("category"),
        fc_amount().alias("amount"))
    writer = labelled.writeStream.outputMode("append").format("parquet").option("path", table)
    run_until_caught_up(writer, checkpoint)
    return spark.read.schema(labelled.schema).parquet(table).select(*CLASSIFIED_COLUMNS)


def dedup_stream(spark: SparkSession, fc_lines: DataFrame, table: str,
                 checkpoint: str) -> DataFrame:
    """Arriving FC lines without repeated deliveries of the same (file,
    line); a line's state lives until the watermark on loaded_at has moved
    a full redelivery window past it.

    Spark drops rows that arrive behind the watermark.  A second pass over
    the arrivals checks rows that old against what was written and adds
    the missing ones to a table of late lines beside the first.
    """
    key = ["source_file", "line_no"]
    # Watermarks need a zoned timestamp; delivery times carry no zone, so
    # they are read in the session zone, which only shifts every event alike.
    unique = (fc_lines.withColumn("_event_time", F.col("loaded_at").cast("timestamp"))
              .withWatermark("_event_time", REDELIVERY_WINDOW)
              .dropDuplicatesWithinWatermark(key)
              .drop("_event_time"))
    writer = unique.writeStream.outputMode("append").format("parquet").option("path", table)
    run_until_caught_up(writer, checkpoint)

    def written() -> DataFrame:
        on_time = spark.read.schema(unique.schema).parquet(table)
        late = try_read(spark, f"{table}-late")
        return on_time if late is None else on_time.unionByName(late)

    def add_late(batch: DataFrame, batch_id: int) -> None:
        known = written()
        newest = known.agg(F.max("loaded_at")).first()[0]
        if newest is None:
            return
        behind = F.col("loaded_at") <= F.lit(newest) - F.expr(f"interval {REDELIVERY_WINDOW}")
        missing = batch.filter(behind).dropDuplicates(key).join(
            known.filter(behind).select(*key), key, "left_anti")
        missing.select(*batch.columns).write.mode("append").parquet(f"{table}-late")

    run_until_caught_up(fc_lines.writeStream.foreachBatch(add_late), f"{checkpoint}-late")
    return written()


def category_totals_stream(spark: SparkSession, fc_lines: DataFrame, rules: list[Rule],
                           table: str, checkpoint: str) -> DataFrame:
    """Per account, month and category: total and row count, kept current
    as lines arrive, late ones included.  The state holds one row per
    output row, so it is as large as the table it maintains."""
    dated = fc_lines.filter(F.col("txn_date").isNotNull())
    totals = dated.groupBy(
        "account_id", F.year("txn_date").alias("year"), F.month("txn_date").alias("month"),
        rule_label(rules, F.col("description"))["category"].alias("category"),
    ).agg(F.sum(fc_amount()).alias("total"), F.count(F.lit(1)).alias("n_rows"))
    writer = totals.writeStream.outputMode("update").foreachBatch(keyed_update_writer(table))
    run_until_caught_up(writer, checkpoint)
    return read_keyed_updates(spark, table, TOTALS_KEYS, [*TOTALS_KEYS, "total", "n_rows"],
                              totals.schema)


def history_stream(spark: SparkSession, snapshots: DataFrame, history: str,
                   checkpoint: str) -> DataFrame:
    """Arriving series snapshots loaded into the append-only history one
    micro-batch at a time; a replayed batch appends nothing."""
    def load(batch: DataFrame, batch_id: int) -> None:
        bt.load_snapshots(spark, batch, history)

    writer = snapshots.writeStream.foreachBatch(load)
    run_until_caught_up(writer, checkpoint)
    return bt.read_history(spark, history, ["series_id", "obs_date", "value", "extract_date"])
