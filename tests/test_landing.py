"""Statement files parsed by Spark equal a plain Python parse of the same
files, and rejected files are named."""

import csv
import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from helpers import tables_dir
from ledgerflow.plans import landing, statements
from ledgerflow.sources import statements as st
from ledgerflow.sources import tables as t

STAMP = re.compile(r"_\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2}\.csv$")


def money(text):
    if text is None or text == "":
        return None
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not value.is_finite():
        return None
    value = value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** 13 else None


def date(text, fmt, shape):
    if text is None or not re.fullmatch(shape, text):
        return None
    try:
        return dt.datetime.strptime(text, fmt).date()
    except ValueError:
        return None


def header(content):
    first = content.split("\n")[0].replace("\r", "")
    if first.startswith("\ufeff"):
        first = first[1:]
    return first.replace('"', "")


def parse(files, fmt):
    rows, rejected = [], set()
    for folder, name, content in files:
        if folder != fmt.folder or not name.endswith(".csv") or not name.startswith(fmt.name_prefix):
            continue
        if header(content) != fmt.header:
            rejected.add(name)
            continue
        width = len(fmt.header.split(","))
        for number, line in enumerate(content.split("\n"), start=1):
            line = line.replace("\r", "")
            if number == 1 or line.strip(" ") == "":
                continue
            fields = (next(csv.reader([line])) + [None] * width)[:width]
            rows.append((name, number, fields))
    return rows, rejected


def expected_fc(files):
    rows, rejected = parse(files, st.FC_FORMAT)
    out = []
    for name, number, f in rows:
        period = None
        if STAMP.search(name):
            match = re.match(r"^[^_]*_(\d{4}-\d{2})", name)
            period = match.group(1) if match else None
        out.append((name, period, number, date(f[0], "%Y-%m-%d", r"\d{4}-\d{2}-\d{2}"),
                    f[1] or None, money(f[2]), money(f[3])))
    return out, rejected


def expected_rs(files):
    rows, rejected = parse(files, st.RS_FORMAT)
    out = [(name, number, date(f[0], "%d/%m/%Y", r"\d{2}/\d{2}/\d{4}"), f[1] or None,
            f[2] or None, f[3] or None, *[money(x) for x in f[4:8]])
           for name, number, f in rows]
    return out, rejected


def landing_rows(spark, folder):
    table = t.statement_files(spark, tables_dir(folder))
    return table, [(r.folder, r.file_name, r.content) for r in table.collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_fc_files(spark, folder):
    table, files = landing_rows(spark, folder)
    expected, rejected = expected_fc(files)
    got = [tuple(r) for r in landing.fc_folder_load(spark, tables_dir(folder)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    named = {r.file_name for r in st.rejected_files(table, st.FC_FORMAT).collect()}
    assert named == rejected


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_rs_files(spark, folder):
    table, files = landing_rows(spark, folder)
    expected, rejected = expected_rs(files)
    got = [tuple(r) for r in landing.rs_folder_load(spark, tables_dir(folder)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    named = {r.file_name for r in st.rejected_files(table, st.RS_FORMAT).collect()}
    assert named == rejected


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_periods(spark, folder):
    _, files = landing_rows(spark, folder)
    periods = set()
    for f, name, content in files:
        if f == "inbound/fc" and name.startswith("statement-") and STAMP.search(name):
            if any(l.replace("\r", "").strip(" ") for l in content.split("\n")[1:]):
                periods.add(re.match(r"^[^_]*_(\d{4}-\d{2})", name).group(1))
    got = landing.statement_periods(spark, tables_dir(folder)).collect()
    assert {r.period for r in got} == periods
    assert {r.period for r in got if r.is_first} == ({min(periods)} if periods else set())
    assert {r.period for r in got if r.is_last} == ({max(periods)} if periods else set())


def test_dirty_file_values(spark):
    # Made-up statement files with the dirt the landing folders carry.
    content = ("\ufeff\"Date\",\"Description\",\"Paid In\",\"Paid Out\"\r\n"
               "2019-10-01,Interest repayment for loan part 7,1.005,\r\n"
               "31-02-2019,\"Loan offer on A, B - 1\",,abc\r\n"
               "\r\n"
               "2019-10-02,only two\r\n"
               "2019-10-03,too many,1,2,3,4")
    swapped = "Date,Description,Paid Out,Paid In\n2019-01-01,x,1,2\n"
    files = spark.createDataFrame(
        [("inbound/fc/a", "inbound/fc", "statement-1_2019-10_2019-11-01_00-00-00.csv",
          dt.datetime(2019, 11, 1), content),
         ("inbound/fc/b", "inbound/fc", "statement-1_2019-01.csv", dt.datetime(2019, 2, 1), swapped),
         ("inbound/fc/c", "inbound/fc", "notes.txt", dt.datetime(2019, 2, 1), "hello\n")],
        "path string, folder string, file_name string, modified_at timestamp, content string")
    got = [tuple(r) for r in st.load_fc_files(files).orderBy("line_no").collect()]
    name = "statement-1_2019-10_2019-11-01_00-00-00.csv"
    assert got == [
        (name, "2019-10", 2, dt.date(2019, 10, 1), "Interest repayment for loan part 7", Decimal("1.01"), None),
        (name, "2019-10", 3, None, "Loan offer on A, B - 1", None, None),
        (name, "2019-10", 5, dt.date(2019, 10, 2), "only two", None, None),
        (name, "2019-10", 6, dt.date(2019, 10, 3), "too many", Decimal("1.00"), Decimal("2.00")),
    ]
    assert [r.file_name for r in st.rejected_files(files, st.FC_FORMAT).collect()] == [
        "statement-1_2019-01.csv"]


def test_report_on_delivered_files(spark, tmp_path):
    # Statement lines made up for this test.
    fc = ('Date,Description,Paid In,Paid Out\n'
          '2018-04-02,"Moved, ""in""",100.00,\n'
          '2018-04-03,Fee taken,,1.25\n'
          '2018-05-01,Nobody knows,7.00,\n')
    rs = ('Date,Market,Type,Item,Amount,Capital,Interest,Fee\n'
          '05/04/2018,M,Earned,1,3.00,0,3.00,0\n'
          '05/04/2018,M,Other,1,3.00,1.00,2.00,0\n'
          '05/04/2018,M,Other,1,3.00,2.00,1.00,0\n')
    delivered = spark.createDataFrame(
        [("inbound/fc", "statement-1_2018-04.csv", fc), ("inbound/fc", "statement-2_2018-04.csv", "Wrong\n1\n"),
         ("inbound/rs", "lender.csv", rs)], "folder string, file_name string, content string")
    rules = spark.createDataFrame(
        [(1, "FC", 1, "MOVE", "Moved", "TRANSFER", "TRANSFER cat"), (2, "FC", 2, "FEE", "Fee", "FEE", "FEE cat"),
         (3, "RS", 1, "EARN", "Earned", "INTEREST", "INTEREST cat")],
        "rule_id int, provider string, priority int, provider_type string, pattern string, "
        "generic_type string, category string")
    folder = f"{tmp_path}/job"
    report = statements.report_on_files(delivered, rules, folder, "2018-03-31", "2019-04-01")
    found = {(r.provider, r.month): (r.cum_bt, r.cum_interest, r.cum_fee) for r in report.collect()}
    assert found == {("FC", 4): (Decimal("100.00"), None, Decimal("-1.25")),
                     ("FC", 5): (Decimal("100.00"), None, Decimal("-1.25")),
                     ("RS", 4): (None, Decimal("3.00"), None)}
    files = {r.file_name: r.reason for r in spark.read.parquet(f"{folder}/files").collect()}
    assert files == {"statement-1_2018-04.csv": None, "statement-2_2018-04.csv": "unexpected header",
                     "lender.csv": None}
    audit = {r.provider: (r.n_rows, r.n_matches, r.n_unmatched) for r in spark.read.parquet(f"{folder}/audit").collect()}
    assert audit == {"FC": (3, 2, 1), "RS": (3, 1, 2)}
    # Lines that differ only in capital and interest are both listed.
    assert spark.read.parquet(f"{folder}/unclassified_rs").count() == 2
