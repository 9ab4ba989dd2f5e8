"""Statement CSV files of the landing folders, parsed with Spark.

The landing table holds one row per delivered file with its folder, name
and whole text.  Each file's header is checked on its own row, then the
text is exploded into numbered lines and every data line is parsed with
``from_csv`` (double-quote quoting, JVM-side), so loading needs no shuffle
and no Python on the rows.  A file whose header is not the provider's is
rejected whole and named in the rejected list.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Expected header line of each provider's export, after removing a
# byte-order mark and double quotes.
FC_HEADER = "Date,Description,Paid In,Paid Out"
RS_HEADER = "Date,Market,Type,Item,Amount,Capital,Interest,Fee"

FC_FOLDER = "inbound/fc"
RS_FOLDER = "inbound/rs"

# FC statement file names end with an export stamp after the period:
# <prefix>_<YYYY-MM>_<YYYY-MM-DD>_<hh-mm-ss>.csv
EXPORT_STAMP = r"_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}\.csv$"
PERIOD_AFTER_FIRST_UNDERSCORE = r"^[^_]*_([0-9]{4}-[0-9]{2})"

MONEY = "decimal(15,2)"


@dataclass(frozen=True)
class StatementFormat:
    """How one provider's export files look."""

    folder: str
    header: str
    date_format: str
    name_prefix: str = ""


FC_FORMAT = StatementFormat(FC_FOLDER, FC_HEADER, "yyyy-MM-dd", "statement-")
RS_FORMAT = StatementFormat(RS_FOLDER, RS_HEADER, "dd/MM/yyyy")


def _lines(content: Column) -> Column:
    return F.split(content, "\n", -1)


def _clean(line: Column) -> Column:
    return F.regexp_replace(line, "\r", "")


def header_of(content: Column) -> Column:
    """First line without CR, leading byte-order mark and double quotes."""
    first = _clean(F.substring_index(content, "\n", 1))
    return F.regexp_replace(F.regexp_replace(first, "^\ufeff", ""), '"', "")


def has_data_line(content: Column) -> Column:
    """True when some line after the header is not blank."""
    rest = F.slice(_lines(content), 2, 1 << 30)
    return F.exists(rest, lambda l: F.trim(_clean(l)) != "")


def statement_period(file_name: Column) -> Column:
    """The YYYY-MM after the first '_' of a name ending with an export
    stamp; NULL otherwise."""
    period = F.regexp_extract(file_name, PERIOD_AFTER_FIRST_UNDERSCORE, 1)
    return F.when(file_name.rlike(EXPORT_STAMP) & (period != ""), period)


def provider_files(files: DataFrame, fmt: StatementFormat) -> DataFrame:
    """Files of the provider's folder whose name has its prefix and a
    ``.csv`` ending."""
    name = F.col("file_name")
    keep = (F.col("folder") == fmt.folder) & name.endswith(".csv")
    if fmt.name_prefix:
        keep = keep & name.startswith(fmt.name_prefix)
    return files.filter(keep)


def checked_files(files: DataFrame, fmt: StatementFormat, keep: Sequence[str] = ("file_name",)) -> DataFrame:
    """The provider's files with their header and, for those that are not
    read, the reason."""
    header = header_of(F.col("content"))
    return provider_files(files, fmt).select(
        *keep, header.alias("header"),
        F.when(header != F.lit(fmt.header), "unexpected header").alias("reason"))


def rejected_files(files: DataFrame, fmt: StatementFormat) -> DataFrame:
    """The provider's files whose header is not the expected one."""
    return checked_files(files, fmt).filter(F.col("reason").isNotNull())


def data_lines(files: DataFrame, fmt: StatementFormat, keep: Sequence[str] = ("file_name",)) -> DataFrame:
    """The columns ``keep`` of the file, line_no and the fields of every
    non-blank data line of the provider's accepted files; line numbers count
    the header as 1."""
    accepted = provider_files(files, fmt).filter(
        header_of(F.col("content")) == F.lit(fmt.header))
    n_fields = len(fmt.header.split(","))
    ddl = ", ".join(f"f{i} string" for i in range(n_fields))
    lines = accepted.select(
        *keep, F.posexplode(_lines(F.col("content"))).alias("pos", "raw"))
    lines = lines.select(
        *keep, (F.col("pos") + 1).cast("int").alias("line_no"),
        _clean(F.col("raw")).alias("line"))
    data = lines.filter((F.col("line_no") > 1) & (F.trim("line") != ""))
    parsed = data.withColumn(
        "fields", F.from_csv(F.col("line"), ddl, {"mode": "PERMISSIVE", "escape": '"'}))
    return parsed.select(*keep, "line_no",
                         *[F.col(f"fields.f{i}").alias(f"f{i}") for i in range(n_fields)])


def _text(c: str) -> Column:
    return F.nullif(F.col(c), F.lit(""))


def _money(c: str) -> Column:
    # Casting text to decimal rounds half up; text that is not a number
    # gives NULL instead of failing the job.
    return F.expr(f"try_cast(nullif({c}, '') as {MONEY})")


def _date(c: str, fmt: str) -> Column:
    return F.expr(f"try_to_date({c}, '{fmt}')")


def load_fc_files(files: DataFrame, keep: Sequence[str] = ("file_name",)) -> DataFrame:
    """FC statement lines with the fixed FC schema and the file's period."""
    lines = data_lines(files, FC_FORMAT, keep)
    return lines.select(
        *keep,
        statement_period(F.col("file_name")).alias("period"),
        "line_no",
        _date("f0", FC_FORMAT.date_format).alias("date"),
        _text("f1").alias("description"),
        _money("f2").alias("paid_in"),
        _money("f3").alias("paid_out"),
    )


def load_rs_files(files: DataFrame, keep: Sequence[str] = ("file_name",)) -> DataFrame:
    """RS export lines with the fixed RS schema and day-first dates."""
    lines = data_lines(files, RS_FORMAT, keep)
    return lines.select(
        *keep,
        "line_no",
        _date("f0", RS_FORMAT.date_format).alias("date"),
        _text("f1").alias("market"),
        _text("f2").alias("rs_type"),
        _text("f3").alias("item"),
        _money("f4").alias("amount"),
        _money("f5").alias("capital"),
        _money("f6").alias("interest"),
        _money("f7").alias("fee"),
    )


def statement_periods(files: DataFrame) -> DataFrame:
    """Distinct periods of FC statement files that carry an export stamp
    and at least one non-blank data line, flagging the first and last in
    string order.  The flag window sees one row per distinct period."""
    name = F.col("file_name")
    stamped = provider_files(files, FC_FORMAT).filter(
        name.rlike(EXPORT_STAMP) & has_data_line(F.col("content")))
    periods = stamped.select(statement_period(name).alias("period")).filter(
        F.col("period").isNotNull()).distinct()
    whole = Window.partitionBy()
    return periods.select(
        "period",
        (F.col("period") == F.min("period").over(whole)).alias("is_first"),
        (F.col("period") == F.max("period").over(whole)).alias("is_last"),
    )
