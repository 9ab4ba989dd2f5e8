"""Statement files read from a folder, and loaded once each as they land.
All files are made up for the tests."""

import os

from ledgerflow.functions.rules import load_rule_sets
from ledgerflow.plans.landing import load_folder, statement_folder_scan
from ledgerflow.session import local_path, work_path
from ledgerflow.sources import statements as st
from ledgerflow.sources import tables as t
from ledgerflow.sources.landing import landing_files
from ledgerflow.streaming import landing

from helpers import tables_dir

GOOD = "Date,Description,Paid In,Paid Out\n"
FILES = {
    "inbound/fc/statement-1_2018-01_2018-02-01_00-00-00.csv": GOOD + '2018-01-02,"a, ""b"" \\",1.005,\n\n02/01/2018,x,,2\n',
    "inbound/fc/statement-é 1+1 50%_2018-02_2018-03-01_00-00-00.csv": '\ufeff"Date","Description","Paid In","Paid Out"\r\n2018-02-02,y,1,2,3\r\n2018-02-03',
    "inbound/fc/statement-swapped.csv": "Date,Description,Paid Out,Paid In\n2018-01-02,z,1,2\n",
    "inbound/fc/statement-empty.csv": "",
    "inbound/fc/statement-header-only.csv": GOOD,
    "inbound/fc/notes.txt": GOOD + "2018-01-02,no,1,\n",
    "inbound/fc/other.csv": GOOD + "2018-01-02,no,1,\n",
    "inbound/rs/lender_1.csv": "Date,Market,Type,Item,Amount,Capital,Interest,Fee\n31/01/2018,1 Year,Interest,i,1.10,0,1.10,0\n",
}


def write(root, names):
    for name in names:
        path = os.path.join(local_path(root), name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as file:
            file.write(FILES[name])


def test_one_wrong_file_does_not_stop_the_others(spark):
    root, target = work_path(spark, "test-landing"), work_path(spark, "test-scan")
    write(root, FILES)
    lines = statement_folder_scan(spark, root, target)
    got = {(r.file_name.split("_")[0], r.period, str(r.date), r.description, str(r.paid_in), str(r.paid_out)) for r in lines.collect()}
    assert got == {("statement-1", "2018-01", "2018-01-02", 'a, "b" \\', "1.01", "None"),
                   ("statement-1", "2018-01", "None", "x", "None", "2.00"),
                   ("statement-é 1+1 50%", "2018-02", "2018-02-02", "y", "1.00", "2.00"),
                   ("statement-é 1+1 50%", "2018-02", "2018-02-03", None, "None", "None")}
    files = {r.file_name: r.reason for r in spark.read.parquet(f"{target}/files").collect()}
    assert {name for name, reason in files.items() if reason} == {"statement-swapped.csv"}
    assert len(files) == 4


def test_folder_and_landing_table_give_the_same_lines(spark):
    files = t.statement_files(spark, tables_dir("sf0.001"))
    root = work_path(spark, "test-landing")
    for row in files.collect():
        path = os.path.join(local_path(root), row.path)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as file:
            file.write(row.content.encode())
    scanned = statement_folder_scan(spark, root, work_path(spark, "test-scan"))
    loaded = load_folder(spark, files, st.FC_FORMAT, work_path(spark, "test-load")).drop("line_no")
    assert sorted(map(str, scanned.collect())) == sorted(map(str, loaded.select(scanned.columns).collect()))


def ledger_rows(df):
    return sorted(map(str, map(tuple, df.collect())))


def test_real_files_stream_in(spark):
    root, base = work_path(spark, "test-landing"), work_path(spark, "test-landing-stream")
    rules = load_rule_sets(t.type_rules(spark, tables_dir("sf0.001")))
    names = [name for name in FILES if "/fc/" in name]
    for some in (names[:1], names[1:]):
        write(root, some)
        files = landing_files(spark, root, st.FC_FORMAT, stream=True, max_files_per_trigger=2)
        ledger = landing.landing_stream(spark, files, rules, f"{base}/ledger", f"{base}/checkpoint")
    got = sorted((r.path.split("_")[0].removeprefix("inbound/fc/"), r.line_no, str(r.amount)) for r in ledger.collect())
    assert got == [("statement-1", 2, "1.01"), ("statement-1", 4, "-2.00"),
                   ("statement-é 1+1 50%", 2, "-2.00"), ("statement-é 1+1 50%", 3, "None")]
