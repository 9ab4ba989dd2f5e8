"""Builders of small made-up statement tables for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str = "sf0.001") -> str:
    return os.path.join(data_root(), name)


FC_DDL = ("source_file string, line_no int, account_id bigint, txn_date date, "
          "description string, paid_in decimal(15,2), paid_out decimal(15,2), "
          "loaded_at timestamp_ntz")
RS_DDL = ("source_file string, line_no int, account_id bigint, txn_date date, "
          "market string, rs_type string, item string, amount decimal(15,2), "
          "capital decimal(15,2), interest decimal(15,2), fee decimal(15,2), "
          "loaded_at timestamp_ntz")
SERIES_DDL = ("series_id bigint, obs_date date, value decimal(15,2), "
              "extract_date date, received_at timestamp_ntz")

LOADED = dt.datetime(2020, 1, 1, 12, 0, 0)


def d(text: str | None) -> dt.date | None:
    return None if text is None else dt.date.fromisoformat(text)


def m(text: str | None) -> Decimal | None:
    return None if text in (None, "") else Decimal(text)


def fc_frame(spark: SparkSession, rows, account: int = 1, source: str = "statement-1_2018-01_2018-02-01_00-00-00.csv") -> DataFrame:
    """rows: (date, description, paid_in, paid_out) as text."""
    data = [(source, i + 1, account, d(r[0]), r[1], m(r[2]), m(r[3]), LOADED)
            for i, r in enumerate(rows)]
    return spark.createDataFrame(data, FC_DDL)


def rs_frame(spark: SparkSession, rows, account: int = 1, source: str = "lender-1_LenderTransactions_all_2014-01-01_2014-12-31.csv") -> DataFrame:
    """rows: (date, market, type, item, amount, capital, interest, fee)."""
    data = [(source, i + 1, account, d(r[0]), r[1], r[2], r[3], m(r[4]), m(r[5]),
             m(r[6]), m(r[7]), LOADED) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, RS_DDL)


def as_text(rows) -> list[tuple]:
    """Rows with decimals, dates and NULLs as plain text for comparison."""
    out = []
    for row in rows:
        out.append(tuple("" if v is None else (format(v, "f") if isinstance(v, Decimal) else str(v))
                         for v in row))
    return out
