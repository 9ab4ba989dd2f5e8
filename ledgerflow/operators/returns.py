"""Money-weighted yearly return of accounts.

An account that was funded at different times has no single opening value.
Its yearly growth is the factor at which the money moved in and out would
have earned the return that the account did earn: each transfer grows from
its day to the valuation day.

Transfers are first summed per account and day, so an account is one short
list of days however many lines it has, and its equation is solved in an
Arrow batch of accounts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Yearly growth factors that count as solutions.
LOWEST, HIGHEST = 0.01, 11.0
YEAR_DAYS = 365

#: Width, in logarithms of growth, at which an interval counts as a point.
_POINT = 1e-11


def _first_root(years: np.ndarray, amounts: np.ndarray, earned: float, end: float) -> float | None:
    """The root nearest to 0 of ``sum(amounts * (exp(years * x) - 1)) - earned``
    between 0 and ``end``.

    An interval is passed over if the function cannot bend to zero within
    it, halved while it may hold several roots, and bisected once the slope
    keeps its sign.
    """
    def value(x: float) -> float:
        return float(amounts @ np.expm1(years * x)) - earned

    todo = [(0.0, end)]
    while todo:
        near, far = todo.pop()
        middle, reach = (near + far) / 2, abs(far - near) / 2
        sizes = np.abs(amounts) * np.exp(years * max(near, far))
        # Adding up amounts of these sizes leaves errors of about this much.
        noise = 1e-15 * (sizes.sum() + np.abs(amounts).sum() + abs(earned))
        top = sizes * years
        if abs(value(middle)) > top.sum() * reach + noise:
            continue
        slope = float(amounts @ (years * np.exp(years * middle)))
        if abs(slope) > (top @ years) * reach:
            a, b = value(near), value(far)
            if a * b > 0 and min(abs(a), abs(b)) > noise:
                continue
            if abs(a) <= noise:
                return near
            while abs(far - near) > _POINT:
                middle = (near + far) / 2
                if value(middle) * a > 0:
                    near = middle
                else:
                    far = middle
            return (near + far) / 2
        if reach < _POINT:
            return middle
        todo += [(middle, far), (near, middle)]
    return None


def yearly_growth(days: np.ndarray, amounts: np.ndarray, earned: float) -> float | None:
    """The growth factor nearest to 1 at which ``amounts``, each held for
    ``days``, earn ``earned``; None if there is none.

    Only the proportions of the amounts matter.
    """
    scale = max(np.abs(amounts).max(initial=0.0), abs(earned))
    if not len(amounts) or earned == 0 or scale == 0:
        return 1.0 if len(amounts) else None
    years = days / YEAR_DAYS
    roots = [_first_root(years, amounts / scale, earned / scale, np.log(end)) for end in (LOWEST, HIGHEST)]
    found = [float(np.exp(root)) for root in roots if root is not None]
    return min(found, key=lambda growth: abs(growth - 1), default=None)


def annual_returns(ledger: DataFrame, valued_on: str, transfer: str = "TRANSFER cat",
                   earnings: tuple[str, ...] = ("INTEREST cat", "FEE cat")) -> DataFrame:
    """Per provider and account: transfers, net return and yearly growth up
    to the day ``valued_on``.

    ``ledger`` has provider, account_id, txn_date, cat and amount.  Growth is
    NULL without transfers and where no factor from 0.01 to 11 fits.
    """
    day = F.lit(valued_on).cast("date")
    known = ledger.filter(F.col("txn_date") <= day)
    moved = F.col("cat") == transfer

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("amount"))), F.lit(0)).cast("decimal(25,2)")

    # Only transfers are kept by day; all other lines of an account are one row.
    by_day = known.groupBy("provider", "account_id", F.when(moved, F.date_diff(day, "txn_date")).alias("days")).agg(
        total(moved).alias("transfers"),
        *[total(F.col("cat") == cat).alias(f"part{i}") for i, cat in enumerate(earnings)])
    accounts = by_day.groupBy("provider", "account_id").agg(
        F.sum("transfers").cast("decimal(25,2)").alias("transfers"),
        sum((F.sum(f"part{i}").cast("decimal(25,2)") for i in range(1, len(earnings))),
            F.sum("part0").cast("decimal(25,2)")).alias("net_return"),
        F.collect_list(F.when(F.col("days").isNotNull(), F.struct(
            "days", F.col("transfers").cast("double").alias("amount")))).alias("flows"))

    @F.pandas_udf("double")
    def solved(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for days, amounts, earned in batches:
            yield pd.Series([yearly_growth(np.asarray(d, float), np.asarray(a, float), e)
                             for d, a, e in zip(days, amounts, earned)], dtype="float64")

    return accounts.select(
        "provider", "account_id", "transfers", "net_return",
        solved("flows.days", "flows.amount", F.col("net_return").cast("double")).alias("yearly_growth"))
