"""The keyed FC ledger: newest export wins, replays and reruns change
nothing, and a merge stopped before its commit leaves no trace.  All rows
are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import FC_DDL
from ledgerflow.operators import merge, quality
from ledgerflow.session import work_path
from ledgerflow.sinks.files import append_partitioned

KEY = ("account_id", "period", "line_no")
ORDER = ("loaded_at", "source_file")
COLUMNS = ("account_id", "period", "line_no", "source_file", "txn_date", "description",
           "paid_in", "paid_out", "loaded_at")


def lines(spark, rows):
    frame = spark.createDataFrame(rows, FC_DDL)
    return quality.with_line_key(frame).select(*COLUMNS)


def row(source, line, description, loaded):
    return (source, line, 7, dt.date(2020, 1, 5), description, Decimal("1.00"), None, loaded)


FIRST = dt.datetime(2020, 2, 1)
LATER = dt.datetime(2020, 5, 1)


def current(spark, path):
    got = merge.current_ledger(spark, path, KEY, ORDER, COLUMNS)
    return {(r.period, r.line_no): (r.source_file, r.description) for r in got.collect()}


def test_ties_on_delivery_time_take_the_greatest_file(spark):
    path = work_path(spark, "test-ledger")
    rows = [row("s-7_2020-01_a.csv", 1, "from a", FIRST), row("s-7_2020-01_b.csv", 1, "from b", FIRST)]
    merge.merge_pending(spark, lines(spark, rows), path, KEY, ORDER, ["period"])
    assert current(spark, path) == {("2020-01", 1): ("s-7_2020-01_b.csv", "from b")}


def test_deliveries_in_any_order_are_all_merged(spark):
    path = work_path(spark, "test-ledger")
    middle = row("s-7_2020-02_a.csv", 1, "middle", dt.datetime(2020, 3, 1))
    same_month = row("s-7_2020-02_b.csv", 2, "same month", dt.datetime(2020, 3, 20))
    older = row("s-7_2020-01_c.csv", 1, "older", FIRST)
    for some in ([middle], [middle, same_month], [middle, same_month, older]):
        assert merge.merge_pending(spark, lines(spark, some), path, KEY, ORDER, ["period"]) == 1
    assert len(current(spark, path)) == 3


def test_a_merge_reads_its_lines_three_times(spark):
    path, read = work_path(spark, "test-ledger"), spark.sparkContext.accumulator(0)

    def counted(line):
        read.add(1)
        return line

    rows = [row(f"s-7_2020-0{month}_x.csv", 1, "x", dt.datetime(2020, month + 1, 1)) for month in range(1, 6)]
    merge.merge_pending(spark, lines(spark, rows[:2]), path, KEY, ORDER, ["period"])
    source = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), FC_DDL, verifySchema=False)
    merge.merge_pending(spark, quality.with_line_key(source).select(*COLUMNS), path, KEY, ORDER, ["period"])
    # For the deliveries, the touched periods and the merge itself.
    assert read.value == 3 * len(rows)
    assert len(current(spark, path)) == 5


def test_lines_without_a_delivery_time(spark):
    path = work_path(spark, "test-ledger")
    timeless = [row(f"s-7_2020-0{n}_x.csv", 1, "timeless", None) for n in (1, 2)]
    timed = [row("s-7_2020-03_x.csv", 1, "timed", FIRST), row("s-7_2020-04_x.csv", 1, "timed", LATER)]
    # The first merge takes such lines, later ones count their delivery but leave them out.
    assert merge.merge_pending(spark, lines(spark, [timeless[0], timed[0]]), path, KEY, ORDER, ["period"]) == 2
    assert merge.merge_pending(spark, lines(spark, timeless + timed), path, KEY, ORDER, ["period"]) == 3
    assert set(current(spark, path)) == {("2020-01", 1), ("2020-03", 1), ("2020-04", 1)}
    assert merge.merge_pending(spark, lines(spark, timeless), path, KEY, ORDER, ["period"]) == 2
    assert len(current(spark, path)) == 3


def test_lines_of_a_statement_are_sent_together(spark):
    rows = [(f"s-{account}_2020-01_2020-02-01_00-00-00.csv", line, account, None, "x", None, None, FIRST)
            for account in range(20) for line in range(1, 11)]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        newest = merge.newest_per_key(lines(spark, rows), KEY, ORDER, COLUMNS)
        places = newest.select("account_id", F.spark_partition_id().alias("task")).distinct().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(places) == 20 and len({place.task for place in places}) > 1
