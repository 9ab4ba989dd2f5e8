"""Writers keep values and refuse to overwrite; plans stay in the JVM,
read only the needed columns and push filters to the scan."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import tables_dir
from ledgerflow.plans import exploration, statements
from ledgerflow.session import local_path, work_path
from ledgerflow.sinks import files


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_export_refuses_existing_target(spark):
    target = work_path(spark, "test-export")
    first = exploration.normalised_rs_export(spark, tables_dir(), target)
    assert first.count() > 0
    with pytest.raises(Exception, match="already exists"):
        exploration.normalised_rs_export(spark, tables_dir(), target)


def test_partitioned_append_doubles_on_rerun(spark):
    target = work_path(spark, "test-append")
    ledger = exploration.rs_partitioned_ledger(spark, tables_dir("odd"))
    once = exploration.append_rs_ledger(spark, ledger, target)
    n = ledger.count()
    assert once.count() == n
    assert once.filter(F.col("rs_type").isNull()).count() == ledger.filter(F.col("rs_type").isNull()).count()
    assert dict(once.dtypes)["year"] == "int"
    twice = exploration.append_rs_ledger(spark, ledger, target)
    assert twice.count() == 2 * n


def test_report_csv_is_one_sorted_part(spark):
    report = statements.category_report(spark, tables_dir("sf0.01"))
    target = work_path(spark, "test-report")
    files.write_report_csv(report, target, ["year", "month"])
    parts = [f for f in os.listdir(local_path(target)) if f.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(local_path(target), parts[0])) as handle:
        lines = handle.read().splitlines()
    assert lines[0] == ",".join(report.columns)
    back = files.read_report_csv(spark, target, report.schema).collect()
    keys = [(r.year, r.month) for r in back]
    assert keys == sorted(keys) and len(back) == report.count()
    assert sorted(map(tuple, back)) == sorted(map(tuple, report.collect()))


def test_flagship_plan(spark, capsys):
    plan = plan_of(statements.category_report(spark, tables_dir()), capsys)
    assert "PushedFilters: [IsNotNull(txn_date), GreaterThan(txn_date,2015-03-31)" in plan
    assert "ReadSchema: struct<txn_date:date,description:string,paid_in:decimal(15,2),paid_out:decimal(15,2)>" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_audit_scans_each_table_once(spark, capsys):
    plan = plan_of(statements.classification_audit(spark, tables_dir()), capsys)
    physical = plan.split("\n\n")[0]
    assert physical.count("Scan parquet") == 2


def test_no_python_on_rows(spark, capsys):
    for job in (statements.normalise_fc, exploration.daily_last_value,
                exploration.tumbling_totals, statements.taxonomy_lookup):
        plan = plan_of(job(spark, tables_dir()), capsys)
        assert "EvalPython" not in plan and "MapInPandas" not in plan, job.__name__
