"""Cases that once gave wrong or missing rows; all rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import fc_frame, rs_frame, tables_dir
from ledgerflow.operators import aggregates
from ledgerflow.operators.sketches import bernoulli_sample
from ledgerflow.session import work_path
from ledgerflow.sources.statements import load_fc_files
from ledgerflow.streaming import jobs
from ledgerflow.streaming.sources import folder_stream


def test_doubled_quotes_and_backslashes_keep_money_in_place(spark):
    content = ('Date,Description,Paid In,Paid Out\n2020-01-01,"say ""hi"", x",1,\n'
               '2020-01-02,"back\\",2,\n2020-01-03,plain,,3\n')
    files = spark.createDataFrame([("inbound/fc", "statement-1_2020-01_2020-02-01_00-00-00.csv", content)],
                                  "folder string, file_name string, content string")
    got = [(r.description, r.paid_in and int(r.paid_in), r.paid_out and int(r.paid_out))
           for r in load_fc_files(files).orderBy("line_no").collect()]
    assert got == [('say "hi", x', 1, None), ("back\\", 2, None), ("plain", None, 3)]


def test_pivot_names_differ_beyond_case(spark):
    rows = [("2014-01-01", None, kind, None, "1.00", None, None, None) for kind in ("Interest", "interest")]
    wide = aggregates.pivot_discovered(rs_frame(spark, rows), "rs_type")
    wide.write.parquet(path := work_path(spark, "pivot"))
    assert spark.read.parquet(path).columns == ["year", "month", "Interest", "interest_2"]


def test_sample_does_not_depend_on_file_splits(spark):
    path = work_path(spark, "sample")
    spark.range(20_000).repartition(7).write.parquet(path)
    ids = []
    for size in ("128m", "4k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        ids.append({r.id for r in bernoulli_sample(spark.read.parquet(path), 0.05, 3).collect()})
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert ids[0] == ids[1] and 800 < len(ids[0]) < 1200


def test_dedup_stream_keeps_lines_that_arrive_far_too_late(spark):
    base = work_path(spark, "late-lines")
    schema = None
    for n, year in enumerate((2018, 2020, 2014, 2014)):
        source = f"s-1_{year}-01_x.csv"
        lines = fc_frame(spark, [(f"{year}-01-01", "a", "1.00", None)], source=source).withColumn(
            "loaded_at", F.lit(dt.datetime(year, 2, 1)).cast("timestamp_ntz"))
        schema = lines.schema
        lines.coalesce(1).write.mode("append").parquet(f"{base}/in")
        stream = folder_stream(spark, f"{base}/in", schema, max_files_per_trigger=1)
        got = jobs.dedup_stream(spark, stream, f"{base}/out", f"{base}/ckpt")
    assert sorted(r.source_file[4:8] for r in got.collect()) == ["2014", "2018", "2020"]
