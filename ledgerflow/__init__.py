"""Ledger analytics on Spark: statement classification, monthly reports,
bitemporal history and memo word counts, as DataFrame jobs."""

__version__ = "0.1.0"
