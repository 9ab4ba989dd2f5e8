"""Money and calendar column expressions shared by the ledgers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(15,2)"


def signed_amount(paid_in: Column, paid_out: Column) -> Column:
    """One signed amount from the two FC money columns.

    Paid out wins whenever it is present, even 0.00 beside a paid-in
    value; otherwise paid in; NULL when both are NULL.  Negation keeps
    decimal(15,2), where ``0 - x`` would widen the type.
    """
    return F.coalesce(-paid_out, paid_in)


def fc_amount() -> Column:
    return signed_amount(F.col("paid_in"), F.col("paid_out"))


def positive_flow() -> Column:
    """Unsigned FC flow: paid out if present, else paid in."""
    return F.coalesce(F.col("paid_out"), F.col("paid_in"))


def calendar_parts(date: Column) -> dict[str, Column]:
    """Year and month of a date as ints; NULL for a NULL date."""
    return {"year": F.year(date), "month": F.month(date)}


def typed_date(value) -> Column:
    """A date literal, so comparisons with date columns push down."""
    return F.lit(value).cast("date")
