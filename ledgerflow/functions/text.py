"""Text expressions: space tokenising and description shapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: Column) -> Column:
    """Tokens of a line split at every single U+0020 space.

    Trailing spaces are removed first, so they give no tokens, while
    leading and doubled spaces give empty tokens.  An empty line gives one
    empty token; a non-empty line of only spaces gives none.  Tabs,
    punctuation, case and non-ASCII letters stay inside tokens.
    """
    trimmed = F.rtrim(line)
    only_spaces = (F.length(line) > 0) & (F.length(trimmed) == 0)
    # split with limit -1 keeps every empty token, including a trailing one
    # that cannot occur after the right trim.
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )


def digit_shape(text: Column) -> Column:
    """The text with every run of ASCII digits replaced by '#'."""
    return F.regexp_replace(text, "[0-9]+", "#")
