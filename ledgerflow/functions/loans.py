"""Loan-part fields taken out of FC descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Description of a new loan part, with its id and four money fields.
LOAN_PART_PATTERN = (
    r"Loan Part ID (.+) : Principal (.+), Interest (.+), Delta (.+), Fee (.+)"
)
LOAN_PART_FIELDS = ("loan_part_id", "principal", "interest", "delta", "fee")

# Loan part id of a row: the id after "Loan Part ID", failing that after
# "loan part" (repayment, fee and recovery lines).
LOAN_PART_ID_PATTERNS = (r"Loan Part ID ([0-9]+)", r"loan part ([0-9]+)")


def loan_part_fields(description: Column) -> dict[str, Column]:
    """The five captured groups as text, NULL when the pattern is absent.

    ``regexp_extract`` returns only the match groups, so text before the
    match is not carried into the fields; it returns '' on no match, hence
    the guard.
    """
    hit = description.rlike(LOAN_PART_PATTERN)
    return {
        name: F.when(hit, F.regexp_extract(description, LOAN_PART_PATTERN, i + 1))
        for i, name in enumerate(LOAN_PART_FIELDS)
    }


def loan_part_id(description: Column) -> Column:
    """First loan part id found by the id patterns in order, else NULL."""
    picks = [
        F.when(description.rlike(p), F.regexp_extract(description, p, 1))
        for p in LOAN_PART_ID_PATTERNS
    ]
    return F.coalesce(*picks)
