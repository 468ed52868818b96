"""Credit-risk analytics for bank-transaction ledgers, built on Apache Spark."""

__version__ = "0.1.0"
