"""Repayment of loan parts by the month in which they were lent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.loans import loan_part_id

LENT = "LOAN cat"
REPAID = ("REPAYMENT cat", "RECOVERY cat")


def cohort_repayment(fc: DataFrame) -> DataFrame:
    """Per month of lending and month of age: what came back by then.

    ``fc`` has account_id, txn_date, description, cat and amount.  A part's
    cohort is the month of its first loan line; parts without one are left
    out, as are payments before that month.  Every cohort has a row for each
    month up to the latest date in ``fc``, also where nothing was paid.
    """
    dated = fc.filter(F.col("txn_date").isNotNull())
    month = F.trunc("txn_date", "month")
    zero = F.lit(0).cast("decimal(25,2)")

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("amount"))), zero)

    part = ["account_id", "part"]
    monthly = (dated.withColumn("part", loan_part_id(F.col("description"))).filter(F.col("part").isNotNull())
               .groupBy(*part, month.alias("month"))
               .agg(F.count_if(F.col("cat") == LENT).alias("loans"), (-total(F.col("cat") == LENT)).alias("lent"),
                    total(F.col("cat").isin(*REPAID)).alias("repaid")))
    parts = (monthly.groupBy(*part)
             .agg(F.min(F.when(F.col("loans") > 0, F.col("month"))).alias("cohort"), F.sum("lent").alias("lent"),
                  F.collect_list(F.struct("month", "repaid")).alias("months"))
             .filter(F.col("cohort").isNotNull()))

    def age(later: Column, earlier: Column) -> Column:
        return F.months_between(later, earlier).cast("int")

    # A part's loans count once, in the row of its cohort month.
    paid = parts.select("cohort", "lent", F.inline("months")).filter("month >= cohort")
    paid = paid.groupBy("cohort", age(F.col("month"), F.col("cohort")).alias("age")).agg(
        F.count_if(F.col("month") == F.col("cohort")).alias("n_parts"),
        F.sum(F.when(F.col("month") == F.col("cohort"), F.col("lent"))).alias("lent"), F.sum("repaid").alias("repaid"))

    # From here on there is at most a row per pair of months.
    latest = dated.agg(F.max(month)).scalar()
    grid = (paid.filter("age = 0").select("cohort", "n_parts", F.col("lent").cast("decimal(25,2)").alias("lent"))
            .withColumn("latest", latest)
            .select("cohort", "n_parts", "lent",
                    F.explode(F.sequence(F.lit(0), age(F.col("latest"), F.col("cohort")))).alias("age")))
    filled = grid.join(paid.select("cohort", "age", "repaid"), ["cohort", "age"], "left").withColumn(
        "repaid", F.coalesce("repaid", zero).cast("decimal(25,2)"))
    so_far = F.sum("repaid").over(Window.partitionBy("cohort").orderBy("age"))
    return filled.withColumn("cum_repaid", so_far).select(
        "cohort", "age", "n_parts", "lent", "repaid", "cum_repaid",
        F.when(F.col("lent") != 0, F.col("cum_repaid").cast("double") / F.col("lent").cast("double"))
        .alias("repaid_share"))
