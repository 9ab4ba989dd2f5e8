"""Yearly growth of accounts against a fine search, and loan cohorts.  All
amounts are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from helpers import d, fc_frame
from ledgerflow.functions.money import fc_amount
from ledgerflow.operators import cohorts, returns
from pyspark.sql import functions as F


def searched_growth(days, amounts, earned):
    """The solution nearest to 1 among sign changes on a fine grid."""
    growth = np.exp(np.linspace(np.log(returns.LOWEST), np.log(returns.HIGHEST), 400_001))
    values = (np.power(growth[:, None], np.asarray(days) / 365) - 1) @ np.asarray(amounts) - earned
    at = np.flatnonzero(np.sign(values[1:]) != np.sign(values[:-1]))
    return min(growth[at], key=lambda g: abs(g - 1), default=None)


def test_growth_matches_a_fine_search():
    rng = random.Random(8)
    several = 0
    for _ in range(150):
        count = rng.randint(1, 7)
        days = np.array([rng.randint(0, 2500) for _ in range(count)], float)
        amounts = np.array([rng.choice([-1, 1, 1]) * rng.randint(1, 10**5) / 100 for _ in range(count)])
        earned = rng.choice([rng.uniform(-200, 200), rng.uniform(-1, 1) * abs(amounts).sum()])
        got, want = returns.yearly_growth(days, amounts, earned), searched_growth(days, amounts, earned)
        assert (got is None) == (want is None)
        assert got is None or got == pytest.approx(want, rel=1e-4)
        assert returns.yearly_growth(days, 2 * amounts, 2 * earned) == got
        several += got is not None and (amounts > 0).any() and (amounts < 0).any()
    assert several > 20


def test_growth_with_several_solutions_and_none():
    # In yearly growth g: 100 g^2 - 230 g + 130 = earned.
    days, amounts = np.array([730.0, 365.0]), np.array([100.0, -230.0])
    both = np.roots([100, -230, 130 - 20])
    assert returns.yearly_growth(days, amounts, 20.0) == pytest.approx(min(both, key=lambda g: abs(g - 1)))
    # Both solutions at one point, then none at all.
    touching = float(100 * 1.15 ** 2 - 230 * 1.15 + 130)
    assert returns.yearly_growth(days, amounts, touching) == pytest.approx(1.15, abs=1e-5)
    assert returns.yearly_growth(days, amounts, touching - 1e-3) is None
    assert returns.yearly_growth(np.array([365.0]), np.array([100.0]), 5000.0) is None
    assert returns.yearly_growth(np.array([]), np.array([]), 0.0) is None
    assert returns.yearly_growth(np.array([0.0]), np.array([5.0]), 1.0) is None
    assert returns.yearly_growth(np.array([400.0, 3.0]), np.array([5.0, -1.0]), 0.0) == 1.0


def test_returns_per_account(spark):
    rows = [("FC", 1, d("2018-12-31"), "TRANSFER cat", "100.00"), ("FC", 1, d("2019-05-01"), "INTEREST cat", "6.00"),
            ("FC", 1, d("2019-06-01"), "FEE cat", "-1.00"), ("FC", 1, d("2020-01-01"), "INTEREST cat", "50.00"),
            ("FC", 1, None, "TRANSFER cat", "9.00"), ("FC", 2, d("2019-01-01"), "INTEREST cat", "5.00"),
            ("RS", 1, d("2019-01-01"), None, None), ("RS", 3, d("2018-12-31"), "TRANSFER cat", None)]
    ledger = spark.createDataFrame([(*row[:4], row[4] and Decimal(row[4])) for row in rows],
                                   "provider string, account_id bigint, txn_date date, cat string, amount decimal(15,2)")
    got = {(r.provider, r.account_id): (str(r.transfers), str(r.net_return), r.yearly_growth)
           for r in returns.annual_returns(ledger, "2019-12-31").collect()}
    assert got == {("FC", 1): ("100.00", "5.00", pytest.approx(1.05)), ("FC", 2): ("0.00", "5.00", None),
                   ("RS", 1): ("0.00", "0.00", None), ("RS", 3): ("0.00", "0.00", 1.0)}


def test_cohorts_have_a_row_for_every_month(spark):
    rows = [("2018-01-10", "Loan Part ID 7 : lent", None, "100.00"), ("2018-02-01", "repayment for loan part 7", "30.00", None),
            ("2017-12-01", "repayment for loan part 7", "5.00", None), ("2018-04-02", "repayment for loan part 7", "20.00", None),
            ("2018-04-03", "repayment for loan part 8", "20.00", None), ("2018-05-30", "something else", None, None)]
    lines = fc_frame(spark, rows).withColumns({
        "amount": fc_amount(), "cat": F.when(F.col("description").startswith("Loan"), "LOAN cat").when(
            F.col("description").startswith("repay"), "REPAYMENT cat")})
    got = [(r.cohort, r.age, r.n_parts, str(r.lent), str(r.repaid), str(r.cum_repaid), r.repaid_share)
           for r in cohorts.cohort_repayment(lines).orderBy("age").collect()]
    first = dt.date(2018, 1, 1)
    assert got == [(first, 0, 1, "100.00", "0.00", "0.00", 0.0), (first, 1, 1, "100.00", "30.00", "30.00", 0.3),
                   (first, 2, 1, "100.00", "0.00", "30.00", 0.3), (first, 3, 1, "100.00", "20.00", "50.00", 0.5),
                   (first, 4, 1, "100.00", "0.00", "50.00", 0.5)]
