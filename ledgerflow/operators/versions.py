"""Statement lines with the time in which each version of them was current.

A provider delivers the same FC line again when it restates a statement.
A version holds from its delivery until the next one of its line, so what
was known on any day is a filter on two times, and reports of many past
days come from one pass instead of one pass per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.rules import FC, RS, Rule
from ledgerflow.operators.classify import categorised
from ledgerflow.operators.quality import LINE_KEY, with_line_key
from ledgerflow.sinks.committed import append_committed, read_committed

VERSION_COLUMNS = ("provider", "account_id", "txn_date", "cat", "amount", "loaded_at", "replaced_at")

#: Report columns and their categories.
REPORTED = {"transfer_cat": "TRANSFER cat", "interest_cat": "INTEREST cat",
            "fee_cat": "FEE cat", "recovery_cat": "RECOVERY cat"}
#: Columns of a yearly tax return and their categories.
TAXED = {"interest": "INTEREST cat", "fees": "FEE cat", "recoveries": "RECOVERY cat"}


def line_versions(fc: DataFrame, rs: DataFrame, fc_rules: list[Rule], rs_rules: list[Rule]) -> DataFrame:
    """Every version of both providers' lines; ``replaced_at`` is NULL for current ones.

    Copies of a line in one file are versions that hold for no time.  RS
    lines are never restated, so each is one version.
    """
    later = Window.partitionBy(*LINE_KEY).orderBy("loaded_at", "source_file")
    restated = (with_line_key(categorised(fc, fc_rules, FC))
                .select(*LINE_KEY, "source_file", "txn_date", "cat", "amount", "loaded_at")
                .withColumns({"replaced_at": F.lead("loaded_at").over(later), "provider": F.lit(FC)}))
    final = (rs.select("source_file", "line_no", "account_id", "txn_date", "rs_type", "amount", "loaded_at")
             .dropDuplicates(["source_file", "line_no"]))
    final = categorised(final, rs_rules, RS).withColumns(
        {"replaced_at": F.lit(None).cast(fc.schema["loaded_at"].dataType), "provider": F.lit(RS)})
    return restated.select(*VERSION_COLUMNS).unionByName(final.select(*VERSION_COLUMNS))


def tax_returns(versions: DataFrame) -> DataFrame:
    """Per account and tax year: the figures as known now and on the filing day.

    A tax year runs from April and is filed on 31 January after its end.
    """
    year = F.year(F.add_months("txn_date", -3))
    dated = versions.filter(F.col("txn_date").isNotNull()).withColumn("tax_year", year)
    filing_ends = F.make_date(F.col("tax_year") + 2, F.lit(2), F.lit(1))
    now = F.col("replaced_at").isNull()
    then = (F.col("loaded_at") < filing_ends) & (now | (F.col("replaced_at") >= filing_ends))
    known = dated.withColumns({"now": now, "then": then}).filter("now or then")

    def total(which: Column, cat: str) -> Column:
        amount = F.sum(F.when(which & (F.col("cat") == cat), F.col("amount")))
        return F.coalesce(amount, F.lit(0)).cast("decimal(25,2)")

    figures = known.groupBy("account_id", "tax_year").agg(
        *[total(F.col("now"), cat).alias(name) for name, cat in TAXED.items()],
        *[total(F.col("then"), cat).alias(f"filed_{name}") for name, cat in TAXED.items()])
    same = [F.col(name) == F.col(f"filed_{name}") for name in TAXED]
    return figures.withColumn("needs_correction", ~(same[0] & same[1] & same[2]))


def report_changes(versions: DataFrame) -> DataFrame:
    """What each monthly close changes in the providers' monthly reports.

    A version enters the report at the close of the month in which it was
    delivered and leaves it at the close after its replacement.  These steps
    are summed per close first, so the running sums that give the report at
    each close see one row per reported month and close.
    """
    month = ["provider", "year", "month"]
    added, removed = F.last_day("loaded_at"), F.last_day("replaced_at")
    steps = (versions.filter(F.col("txn_date").isNotNull() & ~F.coalesce(added == removed, F.lit(False)))
             .select("provider", F.year("txn_date").alias("year"), F.month("txn_date").alias("month"), "cat", "amount",
                     F.inline(F.array(F.struct(added.alias("published_on"), F.lit(1).alias("step")),
                                      F.struct(removed.alias("published_on"), F.lit(-1).alias("step")))))
             .filter(F.col("published_on").isNotNull()))
    signed = F.when(F.col("step") > 0, F.col("amount")).otherwise(-F.col("amount"))
    summed = steps.groupBy(*month, "published_on").agg(
        *[F.coalesce(F.sum(F.when(F.col("cat") == cat, signed)), F.lit(0)).cast("decimal(25,2)").alias(f"{name}_sum")
          for name, cat in REPORTED.items()],
        *[F.coalesce(F.sum(F.when((F.col("cat") == cat) & F.col("amount").isNotNull(), F.col("step"))), F.lit(0))
          .alias(f"{name}_lines") for name, cat in REPORTED.items()])
    closes = Window.partitionBy(*month).orderBy("published_on")
    reports = summed.select(*month, "published_on", F.struct(*[
        F.when(F.sum(f"{name}_lines").over(closes) > 0, F.sum(f"{name}_sum").over(closes))
        .cast("decimal(25,2)").alias(name) for name in REPORTED]).alias("report"))
    before = reports.withColumn("before", F.lag("report").over(closes))
    return (before.filter(F.col("before").isNull() | (F.col("before") != F.col("report")))
            .select(*month, "report.*", "published_on"))


def publish_reports(spark: SparkSession, versions: DataFrame, path: str) -> DataFrame:
    """Append the closes that the report history at ``path`` lacks; returns the history.

    Published closes are never changed: a run over the same deliveries
    appends nothing, and one with further deliveries appends later closes.
    """
    changes, history = report_changes(versions), read_committed(spark, path)
    if history is not None:
        last = history.agg(F.max("published_on")).first()[0]
        changes = changes.filter(F.col("published_on") > F.lit(last)) if last else changes
    append_committed(spark, changes, path, partition_by=["published_on"])
    history = read_committed(spark, path)
    return changes if history is None else history.select(changes.columns)
