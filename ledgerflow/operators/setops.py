"""Set operations over statement tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Concatenate tables by column name, keeping every row."""
    if not tables:
        raise ValueError("union_all needs at least one table")
    return reduce(DataFrame.unionByName, tables)


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` that do not occur in ``right``; NULL
    equals NULL.  Planned as a null-safe anti join plus a distinct."""
    return left.subtract(right)


def aligned_union(tables: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Union tables with different columns by name; a column a table lacks
    becomes a NULL of the column's type, and ``columns`` fixes the order."""
    merged = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tables
    )
    return merged.select(*columns)
