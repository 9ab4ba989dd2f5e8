"""Streaming jobs fed file by file, stopped and restarted from their
checkpoints, end equal to the batch results."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import tables_dir
from helpers import FC_DDL
from ledgerflow.functions.rules import FC, load_rules
from ledgerflow.operators import words
from ledgerflow.session import work_path
from ledgerflow.sources import tables as t
from ledgerflow.streaming import jobs
from ledgerflow.streaming.sources import folder_stream


def write_parts(frames, folder, start=0):
    """Each frame as its own part folder; the stream reads ``part`` back as
    a partition column."""
    for i, frame in enumerate(frames, start=start):
        frame.coalesce(1).write.parquet(f"{folder}/part={i:03d}")


def test_word_count_restart(spark):
    # Made-up memo lines, with empty, space-only and doubled-space lines.
    lines = [("a.txt", 1, "Hello World!"), ("a.txt", 2, "Hello  Spark! "), ("a.txt", 3, ""),
             ("b.txt", 1, "   "), ("b.txt", 2, " Hello\tScala!"), ("b.txt", 3, "héllo Hello")]
    frame = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    base = work_path(spark, "test-stream")
    source, table, checkpoint = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    write_parts([frame.filter("file_name = 'a.txt'")], source)
    schema = frame.schema
    jobs.word_count_stream(spark, folder_stream(spark, source, schema), table, checkpoint)
    write_parts([frame.limit(0), frame.filter("file_name = 'b.txt'")], source, start=1)
    # A restarted run continues from the checkpoint.
    got = jobs.word_count_stream(spark, folder_stream(spark, source, schema, max_files_per_trigger=1),
                                 table, checkpoint)
    expected = {r.word: r["count"] for r in words.word_counts(frame).collect()}
    assert {r.word: r["count"] for r in got.collect()} == expected
    assert expected[""] == 3 and expected["Hello"] == 3 and expected["Hello\tScala!"] == 1


def fc_rows(spark, n_parts):
    """The FC table cut into parts by delivery time, as files arrive."""
    fc = t.fc_statements(spark, tables_dir("sf0.001"))
    stamps = [r[0] for r in fc.select("loaded_at").distinct().orderBy(1).collect()]
    cuts = [stamps[len(stamps) * i // n_parts] for i in range(1, n_parts)]
    bounds = [None, *cuts, None]
    parts = []
    for low, high in zip(bounds, bounds[1:]):
        part = fc
        if low is not None:
            part = part.filter(F.col("loaded_at") >= F.lit(low))
        if high is not None:
            part = part.filter(F.col("loaded_at") < F.lit(high))
        parts.append(part)
    return fc, parts


def test_classify_and_dedup_restart(spark):
    fc, parts = fc_rows(spark, 3)
    rules = load_rules(t.type_rules(spark, tables_dir("sf0.001")), FC)
    base = work_path(spark, "test-stream")
    write_parts(parts[:2], f"{base}/in")
    stream = folder_stream(spark, f"{base}/in", fc.schema, max_files_per_trigger=1)
    jobs.classify_stream(spark, stream, rules, f"{base}/ledger", f"{base}/ckpt-ledger")
    jobs.dedup_stream(spark, stream, f"{base}/unique", f"{base}/ckpt-unique")
    write_parts(parts[2:], f"{base}/in", start=2)
    stream = folder_stream(spark, f"{base}/in", fc.schema, max_files_per_trigger=1)
    ledger = jobs.classify_stream(spark, stream, rules, f"{base}/ledger", f"{base}/ckpt-ledger")
    unique = jobs.dedup_stream(spark, stream, f"{base}/unique", f"{base}/ckpt-unique")
    done = parts[0].unionByName(parts[1]).unionByName(parts[2])
    assert ledger.count() == done.count() == fc.count()
    assert Counter(map(tuple, unique.drop("part").collect())) == Counter(
        map(tuple, done.distinct().collect()))


def test_dedup_keeps_reexports(spark):
    # A made-up line delivered twice in one file and re-exported in another.
    row = ("f1", 1, 1, dt.date(2020, 1, 1), "x", Decimal("1.00"), None, dt.datetime(2020, 2, 1))
    again = ("f2",) + row[1:7] + (dt.datetime(2020, 3, 1),)
    frame = spark.createDataFrame([row, row, again], FC_DDL)
    base = work_path(spark, "test-stream")
    write_parts([frame], f"{base}/in")
    got = jobs.dedup_stream(spark, folder_stream(spark, f"{base}/in", frame.schema),
                            f"{base}/out", f"{base}/ckpt")
    assert sorted(r.source_file for r in got.collect()) == ["f1", "f2"]
