"""Streaming sources over Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def folder_stream(spark: SparkSession, folder: str, schema: StructType,
                  file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream, oldest first.

    ``file_glob`` keeps only matching file names (for a folder that holds
    several tables); ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``<table>.parquet`` dataset of a warehouse folder as a stream.

    A dataset stored as a folder of part files streams that folder; one
    stored as a single file streams the warehouse folder filtered to that
    file name.
    """
    path = f"{tables_dir.rstrip('/')}/{table}.parquet"
    batch = spark.read.parquet(path)
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(where).isDirectory():
        return folder_stream(spark, path, batch.schema, None, max_files_per_trigger)
    return folder_stream(spark, tables_dir, batch.schema, f"{table}.parquet",
                         max_files_per_trigger)
