"""Closes, tax returns, yields, merged exports and borrowers on small made-up
ledgers."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from helpers import FC_DDL, RS_DDL, SERIES_DDL, d, m
from ledgerflow.operators import exports, mentions, valuations, versions

VERSION_DDL = ("provider string, account_id bigint, txn_date date, cat string, amount decimal(15,2), "
               "loaded_at timestamp_ntz, replaced_at timestamp_ntz")


def at(text):
    return text and dt.datetime.fromisoformat(text)


def version_frame(spark, rows):
    return spark.createDataFrame(
        [("FC", 1, d(day), cat, m(amount), at(loaded), at(replaced)) for day, cat, amount, loaded, replaced in rows],
        VERSION_DDL)


def test_a_line_restated_into_another_tax_year(spark):
    lines = version_frame(spark, [
        ("2019-03-31", "INTEREST cat", "5.00", "2019-05-01T00:00:00", "2020-02-01T00:00:00"),
        ("2019-04-01", "INTEREST cat", "5.00", "2020-02-01T00:00:00", None),
        ("2019-03-01", "FEE cat", "-1.00", "2020-01-31T23:59:59", None),
        (None, "FEE cat", "-9.00", "2019-05-01T00:00:00", None)])
    got = {r.tax_year: tuple(map(str, r[2:])) for r in versions.tax_returns(lines).collect()}
    assert got == {2018: ("0.00", "-1.00", "0.00", "5.00", "-1.00", "0.00", "True"),
                   2019: ("5.00", "0.00", "0.00", "5.00", "0.00", "0.00", "False")}


def test_published_reports_are_only_appended_to(spark, tmp_path):
    first = [("2019-01-05", "INTEREST cat", "5.00", "2019-02-03T00:00:00", "2019-04-01T00:00:00"),
             ("2019-01-06", "FEE cat", None, "2019-02-04T00:00:00", None),
             ("2019-01-07", "FEE cat", "3.00", "2019-02-04T00:00:00", "2019-02-05T00:00:00")]
    later = [("2019-02-05", "INTEREST cat", "5.00", "2019-04-01T00:00:00", None)]
    path = str(tmp_path / "reports")

    def published(rows):
        history = versions.publish_reports(spark, version_frame(spark, rows), path)
        return sorted((str(r.published_on), r.month, r.interest_cat, r.fee_cat) for r in history.collect())

    before = [(*first[0][:4], None), *first[1:]]
    january = ("2019-02-28", 1, Decimal("5.00"), None)
    assert published(before) == [january]
    assert published(before) == [january]
    after = [january, ("2019-04-30", 1, None, None), ("2019-04-30", 2, Decimal("5.00"), None)]
    assert published(first + later) == after
    assert published(first + later) == after


def test_no_deliveries_publish_nothing(spark, tmp_path):
    assert versions.publish_reports(spark, version_frame(spark, []), str(tmp_path / "none")).count() == 0


def test_newer_exports_replace_all_their_days(spark):
    def line(name, no, account, day, loaded):
        return name, no, account, d(day), "m", "t", "i", m("1.00"), None, None, None, at(loaded)

    old, new, odd = "a_2019-01-01_2019-12-31.csv", "b_2019-06-01_2019-06-30.csv", "c_2019-02-31_2019-12-31.csv"
    rows = [line(old, 1, 1, "2019-05-31", "2020-01-01"), line(old, 2, 1, "2019-06-15", "2020-01-01"),
            line(old, 3, 1, None, "2020-01-01"), line(old, 4, 2, "2019-06-15", "2020-01-01"),
            line(new, 1, 1, "2019-06-30", "2020-01-01"), line(new, 1, 1, "2019-06-30", "2020-01-01"),
            line(new, 2, 1, "2019-06-30", "2020-01-01"), line(odd, 1, 1, "2019-05-31", "2021-01-01")]
    for order in (rows, rows[::-1], rows + rows):
        kept = exports.merged_exports(spark.createDataFrame(order, RS_DDL)).collect()
        assert sorted((r.source_file[0], r.line_no) for r in kept) == [
            ("a", 1), ("a", 3), ("a", 4), ("b", 1), ("b", 2), ("c", 1)]
    assert exports.merged_exports(spark.createDataFrame([], RS_DDL)).count() == 0


def test_exports_of_any_range_replace_like_a_search_of_all(spark):
    rng = random.Random(7)
    first = dt.date(2019, 11, 20)
    rows = []
    for number in range(60):
        begin = first + dt.timedelta(rng.randrange(120))
        end = begin + dt.timedelta(rng.choice([-1, 0, 5, 40, 90, 30_000]))
        loaded = dt.datetime(2021, 1, rng.randint(1, 9))
        rows += [(f"{number}_{begin}_{end}.csv", no, number % 3, first + dt.timedelta(rng.randrange(150)),
                  "m", "t", "i", m("1.00"), None, None, None, loaded) for no in range(8)]
    exports_of = {(r[2], r[0], r[11]) for r in rows}

    def replaced(row):
        return any(account == row[2] and name.split("_")[1] <= str(row[3]) <= name.split("_")[2][:10]
                   and (loaded, name) > (row[11], row[0]) for account, name, loaded in exports_of)

    merged = exports.merged_exports(spark.createDataFrame(rows, RS_DDL))
    want = sorted(row[:2] for row in rows if not replaced(row))
    assert sorted(tuple(r[:2]) for r in merged.collect()) == want and 0 < len(want) < len(rows)
    # Lists of days with names are never gathered for a broadcast, however well they compress.
    assert "BroadcastHashJoin" not in merged._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("limit", [0, mentions.BROADCAST_BYTES])
def test_names_match_a_search_of_all(spark, monkeypatch, limit):
    monkeypatch.setattr(mentions, "BROADCAST_BYTES", limit)
    rng = random.Random(4)
    names = {"".join(rng.choices("ab é.*", k=rng.randint(1, 9))) for _ in range(60)} | {"x" * 300}
    texts = {"".join(rng.choices("abcd é.*", k=rng.randint(0, 30))) for _ in range(300)} | {"y" + "x" * 4000, "c" * 9}
    want = {}
    for text in texts:
        found = sorted((-len(name), name) for name in names if name in text)
        if found:
            want[text] = found[0][1]
    got = mentions.named_in_texts(spark.createDataFrame([(text,) for text in texts], "text string"),
                                  spark.createDataFrame([(name,) for name in names], "name string")).collect()
    assert len(got) == len(want) < len(texts) and dict(map(tuple, got)) == want


def test_only_whole_names_leave_a_text(spark):
    """However many names begin alike, and however many pieces a text has."""
    names = [f"Common Trading {i:05}" for i in range(1500)]
    texts = [f"Paid to {name} today" for name in names] + ["Common Trading fee " * 9] * 500
    found = mentions.named_pieces(spark.createDataFrame([(text,) for text in texts], "text string"),
                                  spark.createDataFrame([(name,) for name in names], "name string"))
    pieces = [tuple(row) for row in found.collect()]
    assert set(zip(texts, names)) <= set(pieces) and len(pieces) < 1.1 * len(names)


def test_ledger_without_offers_names_nobody(spark):
    rows = [("f", 1, 1, None, "Loan offer to Ann - 1", None, m("2.00"), None), ("f", 2, 1, None, None, None, None, None)]
    assert mentions.borrower_exposure(spark.createDataFrame(rows, FC_DDL)).count() == 0


def test_later_snapshots_leave_the_value_known_then(spark):
    ledger = spark.createDataFrame([(1, d("2019-03-05"), "INTEREST cat", m("3.00")), (2, d("2019-03-05"), None, None)],
                                   "account_id bigint, txn_date date, cat string, amount decimal(15,2)")
    early = [(1, d("2019-01-31"), m("100.00"), d("2019-02-01"), None), (1, d("2019-03-01"), m("7.00"), d("2019-03-02"), None)]
    late = [(1, d("2019-01-31"), m("50.00"), d("2019-06-01"), None)]

    def yields(points):
        found = valuations.monthly_yields(ledger, spark.createDataFrame(points, SERIES_DDL)).collect()
        return {r.account_id: (r.yield_then, r.yield_now) for r in found}

    assert yields(early) == {1: (0.03, 0.03), 2: (None, None)}
    assert yields(early + late) == {1: (0.03, 0.06), 2: (None, None)}
