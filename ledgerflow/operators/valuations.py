"""Monthly yield of accounts on their value at the start of the month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARNINGS = ("INTEREST cat", "FEE cat")


def monthly_yields(ledger: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per account and month: net return, opening value and yield.

    ``value_then`` is the opening value as known when the month began,
    ``value_now`` the same as corrected since.  Both are the newest point
    before the month, however old.  ``ledger`` has account_id, txn_date, cat
    and amount; ``snapshots`` holds the accounts' daily values.

    Snapshots restate whole series, so they are first reduced to one point
    per account and month.  A running maximum then carries the newest point
    forward, which needs no join by range.
    """
    returned = F.coalesce(F.sum(F.when(F.col("cat").isin(*EARNINGS), F.col("amount"))), F.lit(0))
    months = (ledger.filter(F.col("txn_date").isNotNull())
              .groupBy("account_id", F.trunc("txn_date", "month").alias("month"))
              .agg(returned.cast("decimal(26,2)").alias("net_return")))

    point = F.struct("obs_date", "extract_date", "value")
    observed, extracted = F.trunc("obs_date", "month"), F.trunc("extract_date", "month")
    points = (snapshots.groupBy(F.col("series_id").alias("account_id"), observed.alias("observed"),
                                F.greatest(observed, extracted).alias("known")).agg(F.max(point).alias("point")))
    missing = F.when(F.lit(False), F.col("point"))
    events = points.select("account_id", F.inline(F.array(
        F.struct(F.col("observed").alias("month"), F.col("point").alias("now"), missing.alias("then")),
        F.struct(F.col("known").alias("month"), missing.alias("now"), F.col("point").alias("then")))))
    both = (months.unionByName(events, allowMissingColumns=True).groupBy("account_id", "month")
            .agg(F.max("net_return").alias("net_return"), F.max("now").alias("now"), F.max("then").alias("then")))
    earlier = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    valued = both.withColumns({f"value_{when}": F.max(when).over(earlier)["value"] for when in ("then", "now")})

    def on(value: str) -> Column:
        return F.when(F.col(value) != 0, F.col("net_return").cast("double") / F.col(value).cast("double"))

    return valued.filter(F.col("net_return").isNotNull()).select(
        "account_id", "month", "net_return", "value_then", "value_now",
        on("value_then").alias("yield_then"), on("value_now").alias("yield_now"))
