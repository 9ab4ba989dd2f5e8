"""Keyed ledger kept current by merging deliveries, newest wins.

The ledger is an append-only committed table (``ledgerflow.sinks.
committed``).  A merge appends only the delivered rows that beat the
ledger's current row for their key, so replaying a delivery appends
nothing, and the current ledger is the greatest row per key.  Merged
deliveries are listed beside the ledger with a digest of their lines, so that
a restarted run takes up exactly the lines that are not in it yet, in whatever
order they came.  A delivery that comes in several parts is one entry per
part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import work_path
from ledgerflow.sinks.committed import append_committed, read_committed, try_read

#: Folder of merged deliveries inside the ledger's; the underscore hides it
#: from the ledger's own scans.
DELIVERIES = "_deliveries"


def newest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                   columns: Sequence[str]) -> DataFrame:
    """The greatest row per key by ``order`` (identical ties are one row).

    Line keys carry one or a few rows each, so a map-side partial
    aggregate would not shrink anything; one shuffle by key and a sort
    inside each partition is the cheaper plan.  The last key column numbers
    the lines of a statement.  These are sent together, as their repeated
    names and dates then compress to much less.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order])
    rows = df.select(*columns)
    if len(key) > 1:
        rows = rows.repartition(*key[:-1])
    ranked = rows.withColumn("_rank", F.row_number().over(w))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def current_ledger(spark: SparkSession, path: str, key: Sequence[str],
                   order: Sequence[str], columns: Sequence[str]) -> DataFrame | None:
    stored = read_committed(spark, path)
    if stored is None:
        return None
    return newest_per_key(stored, key, order, columns)


def merge_batch(spark: SparkSession, batch: DataFrame, path: str, key: Sequence[str],
                order: Sequence[str], partition_by: Sequence[str], note: str = "") -> str:
    """Append the rows of ``batch`` that beat the ledger's current rows.

    The partition columns are part of the key, so only the ledger's
    partitions that the batch touches are read.
    """
    columns = batch.columns
    stored = read_committed(spark, path)
    if stored is None:
        return append_committed(spark, newest_per_key(batch, key, order, columns), path, partition_by, note)
    for column in set(partition_by) & set(key):
        touched = [row[0] for row in batch.select(column).distinct().collect()]
        stored = stored.where(F.col(column).isin([v for v in touched if v is not None])
                              | F.col(column).isNull())
    # Of stored rows only what decides is sent along; they win ties.
    both = batch.withColumn("_stored", F.lit(False)).unionByName(
        stored.select(*dict.fromkeys([*key, *order]), F.lit(True).alias("_stored")), allowMissingColumns=True)
    newest = newest_per_key(both, key, [*order, "_stored"], [*columns, "_stored"])
    candidates = newest.filter("not _stored").select(*columns)
    return append_committed(spark, candidates, path, partition_by, note)


def merge_pending(spark: SparkSession, rows: DataFrame, path: str, key: Sequence[str],
                  order: Sequence[str], partition_by: Sequence[str],
                  delivery: Sequence[str] = ("source_file", "loaded_at")) -> int:
    """Merge every delivery in ``rows`` that was not merged before with lines
    of the same keys, in one pass, and return how many there were.

    Newest-wins merging is associative, so merging deliveries together
    equals merging them one by one, and lines merged again change nothing.
    So a delivery whose lines come in several batches is merged with each of
    them, and only an exact repeat is skipped.  Deliveries are listed after
    the ledger's commit; a run that stops in between is redone and appends
    nothing.
    """
    digest = F.sum(F.xxhash64(*key).cast("decimal(20,0)"))
    arrived = rows.groupBy(*delivery).agg(F.count("*").alias("n_lines"), digest.alias("digest"))
    merged = try_read(spark, f"{path}/{DELIVERIES}")
    unlisted = arrived if merged is None else arrived.join(merged, arrived.columns, "left_anti")
    # Written rather than cached: Spark drops cached rows that come from the
    # ledger's folder as soon as the ledger is written.
    found = work_path(spark, "new-deliveries")
    unlisted.write.parquet(found)
    new = spark.read.schema(unlisted.schema).parquet(found)

    ends = new.agg(F.struct(*[F.struct(F.min(c).alias("first"), F.max(c).alias("last")).alias(c) for c in delivery]))

    def in_range(df: DataFrame) -> DataFrame:
        for c in delivery:
            df = df.filter(F.col(c).between(ends.scalar()[c]["first"], ends.scalar()[c]["last"]))
        return df

    count = new.count()
    if count:
        pending = rows
        if merged is not None:
            # Lines outside the range of the new deliveries are left out before any shuffle.
            pending = in_range(rows)
            # Those inside it are all new, unless merged deliveries lie there too.
            if not in_range(merged).isEmpty():
                pending = pending.join(new.select(*delivery), list(delivery), "left_semi")
        merge_batch(spark, pending, path, key, order, partition_by)
        new.write.mode("append").parquet(f"{path}/{DELIVERIES}")
    return count
