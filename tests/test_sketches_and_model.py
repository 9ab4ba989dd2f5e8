"""Approximate results against exact counts, the sample against its
sampling error, and the category model against held-out labels."""

import math

import pytest
from pyspark.sql import functions as F

from helpers import tables_dir
from ledgerflow.functions.loans import loan_part_id
from ledgerflow.functions.rules import FC, load_rules
from ledgerflow.functions.text import digit_shape
from ledgerflow.operators import classify as cl
from ledgerflow.operators import textmodel
from ledgerflow.plans import checks
from ledgerflow.sources import tables as t


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_loan_parts_within_five_percent(spark, folder):
    where = tables_dir(folder)
    fc = t.fc_statements(spark, where).withColumn("lp", loan_part_id(F.col("description")))
    exact = {(r.y, r.m): r.n for r in fc.filter("txn_date is not null and lp is not null")
             .groupBy(F.year("txn_date").alias("y"), F.month("txn_date").alias("m"))
             .agg(F.count_distinct("lp").alias("n")).collect()}
    got = {(r.year, r.month): r.n_loan_parts
           for r in checks.approx_distinct_loan_parts(spark, where).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_rank_within_one_percent(spark, folder):
    where = tables_dir(folder)
    rules = load_rules(t.type_rules(spark, where), FC)
    ledger = cl.categorised(t.fc_statements(spark, where), rules, FC).filter("amount is not null")
    values = {}
    for r in ledger.select("cat", "amount").collect():
        values.setdefault(r.cat, []).append(float(r.amount))
    got = checks.approx_amount_quantiles(spark, where).collect()
    assert {r.category for r in got} == set(values)
    for r in got:
        data = sorted(values[r.category])
        n = len(data)
        assert r.n_rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(data) if x == v]
            assert ranks, (r.category, q, v)
            assert min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_shapes(spark, folder):
    where = tables_dir(folder)
    shapes = (t.fc_statements(spark, where).filter("description is not null")
              .select(digit_shape(F.trim("description")).alias("s")))
    total = shapes.count()
    exact = {r.s: r.n for r in shapes.groupBy("s").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.shape: r.est_count for r in checks.approx_frequent_descriptions(spark, where).collect()}
    for shape, n in exact.items():
        if n >= 0.01 * total:
            assert shape in got and abs(got[shape] - n) <= 0.001 * total
    for shape in got:
        assert exact[shape] >= 0.009 * total


def test_sample_is_reproducible_and_sized(spark):
    where = tables_dir("sf0.01")
    first = checks.statement_sample(spark, where)
    rows = sorted(map(tuple, first.collect()), key=str)
    again = sorted(map(tuple, checks.statement_sample(spark, where).collect()), key=str)
    assert rows == again
    n = t.fc_statements(spark, where).count()
    sd = math.sqrt(n * 0.01 * 0.99)
    assert abs(len(rows) - 0.01 * n) <= 4 * sd
    table = set(map(tuple, t.fc_statements(spark, where).collect()))
    assert all(r in table for r in rows)


def test_category_model_held_out(spark):
    where = tables_dir("sf0.01")
    rules = load_rules(t.type_rules(spark, where), FC)
    fc = cl.categorised(t.fc_statements(spark, where), rules, FC)
    labelled = (fc.filter("description is not null and cat is not null")
                .select("description", F.col("cat").alias("category")).distinct())
    train, held = labelled.randomSplit([0.8, 0.2], seed=11)
    model = textmodel.fit(textmodel.training_rows(train))
    scored = textmodel.predict(model, held.select("description")).join(held, "description")
    total = scored.count()
    right = scored.filter(F.col("predicted_category") == F.col("category")).count()
    assert total > 0 and right / total >= 0.95
    # A text that differs from a labelled one only in case gets its category.
    probe = spark.createDataFrame(
        [("INTEREST REPAYMENT FOR LOAN PART 12345",), ("servicing fee for loan part 9",)],
        "description string")
    got = {r.description: r.predicted_category for r in textmodel.predict(model, probe).collect()}
    assert got["INTEREST REPAYMENT FOR LOAN PART 12345"] == "INTEREST cat"
    assert got["servicing fee for loan part 9"] == "FEE cat"
