"""Grouped totals, pivots, time buckets and daily series of a ledger.

All of these are hash aggregations with map-side partial aggregation, so
a hot account or type is pre-summed inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType

CALENDAR_COLUMNS = ("year", "month", "day")


def money_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Decimal columns of a ledger, the money it can be summed over."""
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, DecimalType) and f.name not in exclude
    ]


def numeric_measures(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric columns that are measures: keys, calendar parts and
    sequence or id columns are left out."""
    skip = set(exclude) | set(CALENDAR_COLUMNS)
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, NumericType)
        and f.name not in skip
        and not f.name.endswith(("_id", "_no"))
    ]


def sums(columns: Sequence[str], prefix: str = "sum_") -> list[Column]:
    return [F.sum(c).alias(f"{prefix}{c}") for c in columns]


def grouped_totals(
    df: DataFrame,
    keys: Sequence[Column | str],
    measures: Sequence[str] | None = None,
) -> DataFrame:
    """Sum each measure per key combination; NULL keys form their own
    groups.  ``measures`` defaults to the numeric measures of ``df``."""
    key_names = [k for k in keys if isinstance(k, str)]
    cols = list(measures) if measures is not None else numeric_measures(df, key_names)
    return df.groupBy(*keys).agg(*sums(cols))


def grand_totals(df: DataFrame, measures: Sequence[str] | None = None) -> DataFrame:
    """Exactly one row: the total of each measure and the row count."""
    cols = list(measures) if measures is not None else numeric_measures(df)
    return df.agg(*sums(cols), F.count(F.lit(1)).alias("n_rows"))


def calendar_keys(date: str = "txn_date") -> list[Column]:
    return [F.year(date).alias("year"), F.month(date).alias("month")]


def pivot_discovered(
    df: DataFrame, column: str, amount: str = "amount", date: str = "txn_date"
) -> DataFrame:
    """Month by value matrix of summed amounts, one column per value found
    in the data (a NULL value gives a column named ``null``).

    Names that differ only in case get ``_2``, ``_3`` and so on in the
    order of the values, because most tables ignore the case of names.
    """
    wide = df.groupBy(*calendar_keys(date)).pivot(column).agg(F.sum(amount))
    names: list[str] = []
    taken: set[str] = set()
    for value in wide.columns:
        name, n = value, 1
        while name.lower() in taken:
            n += 1
            name = f"{value}_{n}"
        taken.add(name.lower())
        names.append(name)
    return wide.toDF(*names)


def pivot_fixed(
    df: DataFrame,
    column: str,
    values: Sequence[tuple[str, str]],
    amount: str = "amount",
    date: str = "txn_date",
) -> DataFrame:
    """Month by value matrix over a given, ordered list of
    ``(output name, value)`` pairs; an empty cell is NULL.  One aggregate
    of conditional sums, so a single shuffle."""
    return (
        df.filter(F.col(date).isNotNull())
        .groupBy(*calendar_keys(date))
        .agg(*[
            F.sum(F.when(F.col(column) == F.lit(value), F.col(amount))).alias(name)
            for name, value in values
        ])
    )


def epoch_bucket(date: Column, days: int) -> tuple[Column, Column]:
    """Start and end dates of the ``days``-long bucket holding ``date``,
    aligned to 1970-01-01 and independent of the session time zone."""
    window = F.window(date.cast("timestamp_ntz"), f"{days} days")
    return window["start"].cast("date"), window["end"].cast("date")


def tumbling_totals(
    df: DataFrame,
    key: str,
    measures: Sequence[str],
    days: int = 31,
    date: str = "txn_date",
) -> DataFrame:
    """Sums per key and epoch-aligned bucket of ``days`` days."""
    start, end = epoch_bucket(F.col(date), days)
    return (
        df.filter(F.col(date).isNotNull())
        .groupBy(key, start.alias("window_start"), end.alias("window_end"))
        .agg(*sums(measures))
    )


def distinct_days(df: DataFrame, value: str, date: str = "txn_date") -> DataFrame:
    """Distinct (year, month, day, value) over rows with a date."""
    return (
        df.filter(F.col(date).isNotNull())
        .select(
            F.year(date).alias("year"),
            F.month(date).alias("month"),
            F.dayofmonth(date).alias("day"),
            F.col(value),
        )
        .distinct()
    )


def daily_last_value(
    df: DataFrame,
    keys: Sequence[str],
    date: str,
    value: str,
    order: Sequence[str],
) -> DataFrame:
    """One value per key and date: the value of the greatest row in
    ``order``.  A NULL value on that row stays NULL (``max_by`` keeps it)."""
    return (
        df.filter(F.col(date).isNotNull())
        .groupBy(*keys, F.col(date).alias("date"))
        .agg(F.max_by(F.col(value), F.struct(*order)).alias("value"))
    )


def series_bounds(df: DataFrame, key: str, date: str = "txn_date") -> DataFrame:
    """First and last date and number of distinct dates per series."""
    return (
        df.filter(F.col(date).isNotNull())
        .groupBy(key)
        .agg(
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
            F.count_distinct(date).alias("n_days"),
        )
    )


def file_row_counts(df: DataFrame, provider: str) -> DataFrame:
    """Rows and distinct rows per delivered file.

    A statement line is identified by ``(source_file, line_no)`` and equal
    keys are copies of one line, so distinct rows are distinct line numbers.
    """
    return (
        df.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("line_no").alias("n_distinct"),
        )
        .select(F.lit(provider).alias("provider"), "source_file", "n_rows", "n_distinct")
    )
