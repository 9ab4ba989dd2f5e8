"""Merge exports of overlapping date ranges whose lines have no key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The days an export covers, at the end of its file name.
COVERED_DAYS = r"_(\d{4}-\d\d-\d\d)_(\d{4}-\d\d-\d\d)\.csv$"


def merged_exports(lines: DataFrame) -> DataFrame:
    """The lines that no newer export of their account replaces.

    An export replaces all older lines of the days in its name, whether or
    not it repeats them.  Equal lines of one export are separate payments;
    only rows with the same ``source_file`` and ``line_no`` are copies.

    An export lists the whole months that it covers and only the odd days at
    its ends, so a long range takes few rows.  Each day that has lines looks
    up its month and itself by equality.  Names may span any range, so only
    months between the first and last line are listed.
    """
    export = F.struct("loaded_at", "source_file")
    exports = lines.groupBy("account_id", "source_file").agg(F.max("loaded_at").alias("loaded_at"))
    begin, end = (F.try_to_date(F.nullif(F.regexp_extract("source_file", COVERED_DAYS, i), F.lit("")),
                                "yyyy-MM-dd") for i in (1, 2))
    first, last = (lines.agg(of("txn_date").alias("day")) for of in (F.min, F.max))
    named = (exports.withColumns({"begin": begin, "end": end}).filter("begin is not null and end is not null")
             .withColumns({"begin": F.greatest("begin", first.select(F.trunc("day", "month")).scalar()),
                           "end": F.least("end", last.select(F.last_day("day")).scalar())}))
    months = (named.filter("begin <= end")
              .select("account_id", export.alias("export"), "begin", "end",
                      F.expr("explode(sequence(trunc(begin, 'month'), end, interval 1 month))").alias("month"))
              .withColumn("whole", F.expr("month >= begin and last_day(month) <= end")))
    covered = (months.withColumn("since", F.explode(F.expr(
        "if(whole, array(month), sequence(greatest(begin, month), least(end, last_day(month))))")))
        .groupBy("account_id", "whole", "since").agg(F.max("export").alias("newest")))
    days = (lines.filter("txn_date is not null").select("account_id", "txn_date").distinct()
            .select("*", F.expr("inline(array(struct(true as whole, trunc(txn_date, 'month') as since), "
                                "struct(false as whole, txn_date as since)))")))
    # Names repeat so much that their compressed size says little about the memory of a broadcast.
    newest = (days.join(covered.hint("merge"), ["account_id", "whole", "since"])
              .groupBy("account_id", "txn_date").agg(F.max("newest").alias("newest")).hint("merge"))
    unique = lines.dropDuplicates(["source_file", "line_no"])
    kept = F.col("newest").isNull() | (F.col("newest") <= export)
    return unique.join(newest, ["account_id", "txn_date"], "left").filter(kept).select(*lines.columns)
