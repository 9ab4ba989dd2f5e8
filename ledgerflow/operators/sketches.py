"""Approximate summaries and sampling of a ledger.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna
sketch, both merged map-side, so a hot group costs no more than a
sketch per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import digit_shape


def approx_distinct_per_month(
    df: DataFrame, value: str, date: str = "txn_date", rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct values per month of ``date`` (relative standard
    deviation ``rsd``); rows with a NULL date or value are left out."""
    kept = df.filter(F.col(date).isNotNull() & F.col(value).isNotNull())
    return kept.groupBy(F.year(date).alias("year"), F.month(date).alias("month")).agg(
        F.approx_count_distinct(value, rsd).alias(f"n_{value}s"))


def approx_quantiles(
    df: DataFrame,
    key: str,
    value: str,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Row count and approximate quantiles of ``value`` per key (NULL key
    its own group).  Each quantile is a value of the group whose rank is
    within ``n / accuracy`` of the exact rank."""
    kept = df.filter(F.col(value).isNotNull()).withColumn(
        "_v", F.col(value).cast("double"))
    summary = kept.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("_v", list(quantiles), accuracy).alias("_q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return summary.select(
        key, "n_rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def frequent_shapes(df: DataFrame, text: str, min_share: float = 0.01) -> DataFrame:
    """Digit-masked, trimmed shapes of ``text`` holding at least
    ``min_share`` of the non-NULL rows, with their counts.

    Counting is an exact hash aggregate with map-side partial counts; the
    threshold needs one scalar, the number of non-NULL rows.
    """
    shaped = df.filter(F.col(text).isNotNull()).select(
        digit_shape(F.trim(F.col(text))).alias("shape"))
    total = shaped.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    counts = shaped.groupBy("shape").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.filter(F.col("est_count") >= F.lit(min_share * total))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row of a file scan kept independently with probability ``fraction``.

    A row is judged by a hash of the seed, its file and its place there, so
    the same files give the same rows however Spark splits them.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    steps = 1_000_000
    return df.filter(F.pmod(place, F.lit(steps)) < int(fraction * steps))
