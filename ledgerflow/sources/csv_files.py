"""Statement CSV files read straight from a folder with Spark's CSV source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

MONEY = DecimalType(15, 2)

# Column layout of each provider's export files.
FC_FILE_SCHEMA = StructType([
    StructField("Date", DateType()),
    StructField("Description", StringType()),
    StructField("Paid In", MONEY),
    StructField("Paid Out", MONEY),
])
RS_FILE_SCHEMA = StructType([
    StructField("Date", DateType()),
    StructField("Market", StringType()),
    StructField("Type", StringType()),
    StructField("Item", StringType()),
    StructField("Amount", MONEY),
    StructField("Capital", MONEY),
    StructField("Interest", MONEY),
    StructField("Fee", MONEY),
])


def read_inferred_csv(spark: SparkSession, path: str,
                      timestamp_format: str = "dd/MM/yyyy") -> DataFrame:
    """Headed CSV files with column types inferred from the data and
    day-first timestamps (inference is one extra pass over the files)."""
    return (spark.read.option("header", True).option("inferSchema", True).option("escape", '"')
            .option("timestampFormat", timestamp_format).csv(path))


def read_statement_csv(spark: SparkSession, path: str, schema: StructType,
                       date_format: str, name_glob: str = "*.csv",
                       mode: str = "PERMISSIVE") -> DataFrame:
    """Headed statement files with a fixed schema, one scan over the whole
    folder, with each row's file name.

    Headers are checked against the schema by name, so a file with
    swapped columns fails instead of loading values into the wrong
    columns.  Bad values become NULL, or fail the read with
    ``mode="FAILFAST"``.
    """
    return (spark.read.schema(schema).option("header", True)
            .option("enforceSchema", False).option("dateFormat", date_format)
            .option("mode", mode).option("escape", '"')
            .option("pathGlobFilter", name_glob).csv(path)
            .withColumn("file_name", F.col("_metadata.file_name")))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as (file_name, line_no, line), one row per line.

    Each file is read whole and split into numbered lines without its line
    end, so line numbers are exact; meant for memo-sized files.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value"))
    body = F.regexp_replace(F.col("value"), "\r?\n$", "")
    lines = files.select("file_name", F.posexplode(F.split(body, "\r?\n", -1)).alias("pos", "line"))
    return lines.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
