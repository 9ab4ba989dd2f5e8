"""Edge cases: file scans, session time zones, signed amounts, loan-part
fields and tokens.  All statement rows and files are made up for the
tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import tables_dir
from helpers import fc_frame
from oracle import assert_same_rows
from ledgerflow.functions.loans import loan_part_fields
from ledgerflow.functions.money import fc_amount
from ledgerflow.functions.text import space_tokens
from ledgerflow.operators import aggregates as agg
from ledgerflow.operators import words
from ledgerflow.plans import exploration
from ledgerflow.session import local_path, work_path
from ledgerflow.sources import csv_files


def write_files(spark, files):
    folder = local_path(work_path(spark, "test-files"))
    os.makedirs(folder)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
            handle.write(text)
    return folder


def test_statement_csv_scan(spark):
    folder = write_files(spark, {
        "statement-1_2018-01_2018-02-01_10-00-00.csv":
            "Date,Description,Paid In,Paid Out\n2018-01-02,x,1.005,\n2018-13-40,y,,abc\n",
        "notes.txt": "not a statement\n",
    })
    df = csv_files.read_statement_csv(spark, folder, csv_files.FC_FILE_SCHEMA, "yyyy-MM-dd")
    rows = sorted(df.collect(), key=lambda r: r.Description)
    assert [(r.Date, r["Paid In"], r["Paid Out"]) for r in rows] == [
        (dt.date(2018, 1, 2), Decimal("1.01"), None), (None, None, None)]
    assert {r.file_name for r in rows} == {"statement-1_2018-01_2018-02-01_10-00-00.csv"}


def test_statement_csv_scan_rejects_swapped_header(spark):
    folder = write_files(spark, {"a.csv": "Date,Description,Paid Out,Paid In\n2018-01-02,x,1,2\n"})
    with pytest.raises(Exception):
        csv_files.read_statement_csv(spark, folder, csv_files.FC_FILE_SCHEMA, "yyyy-MM-dd").collect()


def test_inferred_scan_has_day_first_timestamps(spark):
    folder = write_files(spark, {"e.csv": "Date,Type,Amount\n24/03/2014,Interest,2.50\n"})
    df = csv_files.read_inferred_csv(spark, folder)
    assert dict(df.dtypes)["Date"] == "timestamp"
    assert df.first().Date == dt.datetime(2014, 3, 24)


def test_text_lines_and_word_count(spark):
    folder = write_files(spark, {"words.txt": "Hello World!\nHello Scala!\nHello Spark!\n"})
    lines = csv_files.read_text_lines(spark, folder)
    assert [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()] == [
        (1, "Hello World!"), (2, "Hello Scala!"), (3, "Hello Spark!")]
    counts = {r.word: r["count"] for r in words.word_counts(lines).collect()}
    assert counts == {"Hello": 3, "World!": 1, "Scala!": 1, "Spark!": 1}


def test_tokens(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("  ",), (" x\ty",)], "line string")
    got = [r.t for r in df.select(space_tokens(F.col("line")).alias("t")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "x\ty"]]


def test_signed_amount(spark):
    fc = fc_frame(spark, [("2018-01-01", "x", "5.00", "0.00"), ("2018-01-01", "x", None, None),
                          ("2018-01-01", "x", "5.00", None), ("2018-01-01", "x", None, "2.50")])
    got = [r.a for r in fc.select(fc_amount().alias("a")).orderBy("line_no").collect()]
    assert got == [Decimal("0.00"), None, Decimal("5.00"), Decimal("-2.50")]
    assert dict(fc.select(fc_amount().alias("a")).dtypes)["a"] == "decimal(15,2)"


def test_loan_part_fields_with_prefix(spark):
    fc = fc_frame(spark, [
        ("2018-01-01", "ref 9: Loan Part ID 1 : Principal 2.00, Interest 3.00, Delta 4.00, Fee 5.00", None, "1"),
        ("2018-01-01", "Loan offer on Bakery - 77", None, "1")])
    got = [tuple(r) for r in fc.select(*[c.alias(n) for n, c in
                                         loan_part_fields(F.col("description")).items()]).collect()]
    assert got == [("1", "2.00", "3.00", "4.00", "5.00"), (None,) * 5]


def test_buckets_ignore_session_zone(spark):
    where = tables_dir("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert_same_rows(exploration.tumbling_totals(spark, where), where,
                         exploration.TUMBLING_TOTALS_SQL)
        day = spark.createDataFrame([(dt.date(2020, 1, 2),)], "d date")
        start, end = agg.epoch_bucket(F.col("d"), 31)
        row = day.select(start.alias("s"), end.alias("e")).first()
        assert (row.s, row.e) == (dt.date(2019, 12, 29), dt.date(2020, 1, 29))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_default_measures_leave_out_keys(spark):
    df = spark.createDataFrame([(2018, 1, 7, Decimal("1.00"), 3)],
                               "year int, month int, line_no int, amount decimal(15,2), qty int")
    assert agg.numeric_measures(df, ["year"]) == ["amount", "qty"]


def test_pivot_discovered_null_column(spark):
    rs = spark.createDataFrame([(dt.date(2018, 1, 1), None, Decimal("1.00")),
                                (dt.date(2018, 1, 2), "Interest", Decimal("2.00"))],
                               "txn_date date, rs_type string, amount decimal(15,2)")
    assert agg.pivot_discovered(rs, "rs_type").columns == ["year", "month", "null", "Interest"]


def test_running_total_ends_at_the_plain_sum(spark):
    from ledgerflow.plans import statements
    where = tables_dir("odd")
    totals = statements.running_total(spark, where)
    last = {r.account_id: r.cum_net for r in totals.groupBy("account_id").agg(
        F.max_by("cum_net", F.struct("year", "month")).alias("cum_net")).collect()}
    fc = spark.read.parquet(os.path.join(where, "fc_transactions.parquet"))
    sums = {r.account_id: r.s for r in fc.filter("txn_date is not null").groupBy("account_id")
            .agg(F.sum(fc_amount()).alias("s")).collect()}
    assert last == sums


def test_results_ignore_partitioning(spark):
    from ledgerflow.functions.rules import FC, load_rules
    from ledgerflow.operators import classify as cl
    from ledgerflow.operators import reports
    where = tables_dir("odd")
    fc = spark.read.parquet(os.path.join(where, "fc_transactions.parquet"))
    rules = load_rules(spark.read.parquet(os.path.join(where, "type_rules.parquet")), FC)
    results = []
    for layout in (fc.coalesce(1), fc.repartition(13), fc.orderBy(F.rand(5))):
        ledger = cl.categorised(layout, rules, FC)
        report = reports.category_report(ledger, "2012-12-31", "2020-01-01", by=("account_id",))
        results.append(sorted(map(tuple, report.collect()), key=str))
    assert results[0] == results[1] == results[2]


def test_statement_csv_scan_failfast(spark):
    folder = write_files(spark, {"b.csv": "Date,Description,Paid In,Paid Out\n2018-01-02,x,abc,\n"})
    with pytest.raises(Exception):
        csv_files.read_statement_csv(spark, folder, csv_files.FC_FILE_SCHEMA, "yyyy-MM-dd",
                                     mode="FAILFAST").collect()
