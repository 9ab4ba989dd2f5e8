"""Word counts over memo lines split at single spaces.

Tokens come from ``ledgerflow.functions.text.space_tokens``; counting is
an explode followed by a hash aggregate with map-side partial counts, so
a very frequent token is pre-counted inside each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import space_tokens


def tokenise(lines: DataFrame, line: str = "line", keep=("file_name", "line_no")) -> DataFrame:
    """One row per token occurrence with its 1-based position in the line."""
    return lines.select(
        *keep, F.posexplode(space_tokens(F.col(line))).alias("pos", "token")
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def word_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of every distinct token, the empty token included."""
    words = lines.select(F.explode(space_tokens(F.col(line))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(lines: DataFrame, k: int = 20, line: str = "line") -> DataFrame:
    """The ``k`` most frequent non-empty tokens, ties by token in code-point
    order, ranked 1..k.  The top-k runs as a per-task take-ordered."""
    counts = word_counts(lines, line).filter(F.col("word") != "")
    order = [F.col("count").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "count")


def file_word_counts(lines: DataFrame, line: str = "line", file: str = "file_name") -> DataFrame:
    """Per file: lines, token occurrences (empty tokens included) and
    distinct non-empty tokens."""
    tokens = space_tokens(F.col(line))
    per_file = lines.groupBy(file).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.size(tokens)).cast("bigint").alias("n_tokens"),
    )
    distinct_tokens = (
        lines.select(file, F.explode(tokens).alias("token"))
        .filter(F.col("token") != "")
        .distinct()
        .groupBy(file)
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    )
    return per_file.join(distinct_tokens, file, "left").select(
        file, "n_lines", "n_tokens",
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"))
