"""Streaming sinks: a keyed update log and a run-until-caught-up helper.

An aggregation in update mode emits, per micro-batch, the new totals of
the keys that batch touched.  ``keyed_update_writer`` appends them to a
Parquet folder partitioned by batch id; the current table is the row of
each key from its latest batch.  A micro-batch replayed after a restart
recomputes the same rows from the same state, so rows it appends again
are identical to the ones already there and reading is unaffected.
Nothing is overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "batch_id"


def keyed_update_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy(BATCH_COLUMN).parquet(path))
    return write


def read_keyed_updates(spark: SparkSession, path: str, keys: Sequence[str],
                       columns: Sequence[str], schema: StructType) -> DataFrame:
    """The current row of each key: the one from its latest batch.
    ``schema`` is the aggregate's schema, so a log without any batch yet
    reads as an empty table."""
    full = StructType(list(schema.fields) + [StructField(BATCH_COLUMN, LongType())])
    updates = spark.read.schema(full).parquet(path)
    values = [c for c in columns if c not in keys]
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*columns)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the
    source allows, then stop; progress is kept in ``checkpoint``."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
