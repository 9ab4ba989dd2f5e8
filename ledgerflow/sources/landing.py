"""Statement files of a landing folder on disk, read whole.

Below the root, each provider has a folder of its own for its files.  They
are read as rows like those of the landing table, one per file, so the same
loaders work on both: a file with a wrong header rejects itself and no
other.  A file is held in memory by the task that parses it; statements are
monthly exports of a few megabytes at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.statements import StatementFormat


def plain_name(encoded: Column) -> Column:
    """A file name as it is on disk; Spark gives it percent-encoded."""
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def landing_files(spark: SparkSession, root: str, fmt: StatementFormat, stream: bool = False,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """(path, folder, file_name, modified_at, content) of the provider's CSV
    files under ``root``; as a stream, each file once as it lands.

    ``path`` starts with the provider's folder.  Spark passes over files of
    no bytes, so they are not listed.
    """
    reader = (spark.readStream if stream else spark.read).format("text").option("wholetext", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.option("pathGlobFilter", f"{fmt.name_prefix}*.csv").load(f"{root.rstrip('/')}/{fmt.folder}")
    name = plain_name(F.col("_metadata.file_name"))
    return rows.select(
        F.concat(F.lit(f"{fmt.folder}/"), name).alias("path"), F.lit(fmt.folder).alias("folder"),
        name.alias("file_name"), F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"))
