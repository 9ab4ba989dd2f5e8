"""Monthly reports with running totals.

Reports aggregate first (one row per key and month, with map-side partial
sums), then run the cumulative window over those few rows.  A report
without ``by`` keys has one window partition, which holds at most one row
per calendar month; with ``by`` keys (for example an account) the window
is partitioned by them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import typed_date

# Report columns: (monthly sum, its running total, category label).
CATEGORY_REPORT_COLUMNS = (
    ("transfer_cat", "cum_bt", "TRANSFER cat"),
    ("interest_cat", "cum_interest", "INTEREST cat"),
    ("fee_cat", "cum_fee", "FEE cat"),
    ("recovery_cat", "cum_recovery", "RECOVERY cat"),
)

# Raw RS types of the exploration report: (monthly sum, running total, type).
TYPE_REPORT_COLUMNS = (
    ("bank_transfer", "cum_bt", "Bank transfer"),
    ("interest", "cum_interest", "Interest"),
    ("lender_fee", "cum_fee", "RateSetter lender fee"),
)


def date_window(df: DataFrame, start=None, end=None, column: str = "txn_date") -> DataFrame:
    """Keep ``start < date < end``; both bounds exclusive, NULL dates drop."""
    if start is not None:
        df = df.filter(F.col(column) > typed_date(start))
    if end is not None:
        df = df.filter(F.col(column) < typed_date(end))
    return df


def running_sum(column: str, by: Sequence[str] = ()) -> Column:
    """Cumulative sum in (year, month) order; NULL until the first value."""
    w = (
        Window.partitionBy(*by)
        .orderBy("year", "month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(column).over(w)


def monthly_pivot_report(
    df: DataFrame,
    key_column: str,
    columns: Sequence[tuple[str, str, str]],
    by: Sequence[str] = (),
    date_column: str = "txn_date",
    amount_column: str = "amount",
) -> DataFrame:
    """Monthly conditional sums of ``amount`` per value of ``key_column``
    with their running totals.

    A month appears when it has any row, even if none of its rows carries
    one of the reported values; an empty cell is NULL.  The conditional
    sums are one aggregate (one shuffle), not a pivot.
    """
    keyed = df.filter(F.col(date_column).isNotNull()).select(
        *by,
        F.year(date_column).alias("year"),
        F.month(date_column).alias("month"),
        F.col(key_column).alias("_key"),
        F.col(amount_column).alias("_amount"),
    )
    monthly = keyed.groupBy(*by, "year", "month").agg(
        *[
            F.sum(F.when(F.col("_key") == F.lit(value), F.col("_amount"))).alias(name)
            for name, _, value in columns
        ]
    )
    out = []
    for name, cum, _ in columns:
        out += [F.col(name), running_sum(name, by).alias(cum)]
    return monthly.select(*by, "year", "month", *out)


def category_report(
    ledger: DataFrame,
    start=None,
    end=None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Monthly transfers, interest, fees and recoveries in ``(start, end)``,
    their running totals and the net return ``cum_interest + cum_fee``.

    ``ledger`` needs ``txn_date``, ``cat`` and a signed ``amount``.  The
    date filter precedes the window, so totals start at zero inside the
    range; ``sum_return`` is NULL until both interest and a fee occurred.
    """
    kept = date_window(ledger, start, end)
    report = monthly_pivot_report(kept, "cat", CATEGORY_REPORT_COLUMNS, by)
    return report.withColumn(
        "sum_return", F.col("cum_interest") + F.col("cum_fee")
    )


def type_report(rs: DataFrame) -> DataFrame:
    """Monthly sums and running totals of three raw RS types, compared
    exactly (case and spaces matter), over all dates."""
    return monthly_pivot_report(rs, "rs_type", TYPE_REPORT_COLUMNS)


def monthly_net(
    df: DataFrame, by: Sequence[str] = (), amount_column: str = "amount"
) -> DataFrame:
    """Net amount per key and month, with its running total per key."""
    monthly = (
        df.filter(F.col("txn_date").isNotNull())
        .groupBy(*by, F.year("txn_date").alias("year"), F.month("txn_date").alias("month"))
        .agg(F.sum(amount_column).alias("net"))
    )
    return monthly.select(*by, "year", "month", "net",
                          running_sum("net", by).alias("cum_net"))


def daily_balance(df: DataFrame, by: Sequence[str] = ("account_id",),
                  amount_column: str = "amount") -> DataFrame:
    """Net amount per key and day with the running balance per key.

    Rows are summed per day first, so the window sees at most one row per
    key and calendar day however many lines a hot account has.
    """
    daily = (
        df.filter(F.col("txn_date").isNotNull())
        .groupBy(*by, "txn_date")
        .agg(F.sum(amount_column).alias("net"))
    )
    w = (Window.partitionBy(*by).orderBy("txn_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select(*by, F.col("txn_date").alias("date"), "net",
                        F.sum("net").over(w).alias("balance"))
