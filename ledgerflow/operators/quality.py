"""Data-quality checks of delivered statement lines: quarantine reasons,
repeated and re-exported lines, gaps, unmatched description shapes,
conflicting re-exports and late deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.rules import Rule, any_match
from ledgerflow.functions.text import digit_shape

# A statement line is identified across deliveries by its account, the
# statement period and its line number; the period is the text between
# the first and second '_' of the delivered file's name.
LINE_KEY = ("account_id", "period", "line_no")
VERSION_COLUMNS = ("txn_date", "description", "paid_in", "paid_out")

NO_DATE = "no_date"
NO_AMOUNT = "no_amount"
UNCLASSIFIED = "unclassified"


def file_period(source_file: Column) -> Column:
    """Text between the first and second '_' of a delivered file name."""
    return F.split(source_file, "_", -1).getItem(1)


def with_line_key(fc: DataFrame) -> DataFrame:
    return fc.withColumn("period", file_period(F.col("source_file")))


def quarantine_reason(rules: list[Rule]) -> Column:
    """First failing check of an FC row, NULL for a clean row."""
    return (
        F.when(F.col("txn_date").isNull(), F.lit(NO_DATE))
        .when(F.col("paid_in").isNull() & F.col("paid_out").isNull(), F.lit(NO_AMOUNT))
        .when(~any_match(rules, F.col("description")), F.lit(UNCLASSIFIED))
    )


def with_quarantine_reason(fc: DataFrame, rules: list[Rule]) -> DataFrame:
    return fc.withColumn("reason", quarantine_reason(rules))


def duplicate_lines(fc: DataFrame) -> DataFrame:
    """Per delivered file: rows, rows repeating an earlier identical line,
    and distinct lines whose line key also occurs in another file.

    Rows with the same file and line number are copies of one line, so the
    plan first counts copies per (line key, file) — one shuffle with
    map-side partial counts — then counts the files of each line key over
    those distinct lines, and sums per file: three shuffles in all.
    """
    keyed = with_line_key(fc)
    lines = keyed.groupBy(*LINE_KEY, "source_file").agg(F.count(F.lit(1)).alias("copies"))
    files_per_key = F.count(F.lit(1)).over(Window.partitionBy(*LINE_KEY))
    return (
        lines.withColumn("n_files", files_per_key)
        .groupBy("source_file")
        .agg(
            F.sum("copies").alias("n_rows"),
            (F.sum("copies") - F.count(F.lit(1))).alias("n_repeated"),
            F.count_if(F.col("n_files") >= 2).alias("n_reexported"),
        )
    )


def statement_gaps(fc: DataFrame) -> DataFrame:
    """Months strictly between an account's first and last active month
    that have no line.  Each account expands to its own month range (at
    most one row per calendar month), then active months are removed."""
    months = fc.filter(F.col("txn_date").isNotNull()).select(
        "account_id", F.trunc("txn_date", "month").alias("m")).distinct()
    spans = months.groupBy("account_id").agg(
        F.min("m").alias("first"), F.max("m").alias("last"))
    calendar = spans.select(
        "account_id",
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("m"),
    )
    missing = calendar.join(months, ["account_id", "m"], "left_anti")
    return missing.select(
        "account_id", F.year("m").alias("year"), F.month("m").alias("month"))


def unmatched_shapes(fc: DataFrame, rules: list[Rule]) -> DataFrame:
    """Descriptions no rule matches, grouped by their digit-masked shape
    (NULL descriptions form the NULL shape)."""
    unmatched = fc.filter(~any_match(rules, F.col("description")))
    return unmatched.groupBy(digit_shape(F.col("description")).alias("shape")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
    )


def reexport_conflicts(fc: DataFrame) -> DataFrame:
    """Line keys delivered with two or more distinct contents (NULL equals
    NULL), with the number of versions and delivering files."""
    keyed = with_line_key(fc)
    per_key = keyed.groupBy(*LINE_KEY).agg(
        F.count_distinct(F.struct(*VERSION_COLUMNS)).alias("n_versions"),
        F.count_distinct("source_file").alias("n_files"),
    )
    return per_key.filter(F.col("n_versions") >= 2)


def late_deliveries(fc: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per statement month: lines, late lines and the greatest lateness.

    Lateness is the number of days from the first day of the month after
    the transaction's month to the delivery date; a line is late beyond
    ``late_after_days``.
    """
    dated = fc.filter(F.col("txn_date").isNotNull())
    due = F.add_months(F.trunc("txn_date", "month"), 1)
    lateness = F.datediff(F.to_date("loaded_at"), due)
    return (
        dated.withColumn("lateness", lateness)
        .groupBy(F.year("txn_date").alias("year"), F.month("txn_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("lateness") > late_after_days).alias("n_late"),
            F.max("lateness").cast("int").alias("max_lateness"),
        )
    )
