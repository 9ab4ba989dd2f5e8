"""Column helpers the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What separates words beside the space: tab, line feed, vertical tab, form
#: feed, return.
OTHER_SPACE = r"[\x09-\x0D]"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once.

    A lambda that names an outer expression computes it anew for every
    element; binding it to a lambda variable first avoids that.
    """
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for an empty text or NULL."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), OTHER_SPACE, " ")
    return F.array_remove(F.split(spaced, " "), "")


def lines(text: Column) -> Column:
    """The lines of a text, split at line feeds."""
    return F.split(F.coalesce(text, F.lit("")), "\n")
