"""Queries for drilling down from a feature to its underlying transactions and metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyrisk.operators import drilldown, features, keywords
from tallyrisk.policy import RISKY_WORDS
from tallyrisk.sources.tables import read_table


def ledger_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's earliest and latest timestamps and the start of the lookback window."""
    return drilldown.ledger_bounds(read_table(spark, data_dir, "ledger"))


def filter_by_sign(
    spark: SparkSession, data_dir: str, side: str = "credit"
) -> DataFrame:
    """Filter transactions to credits or debits by the sign of the amount."""
    return drilldown.filter_by_sign(read_table(spark, data_dir, "ledger"), side)


def filter_recent_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credits from the last 30 days, used to compute the income stability ratio."""
    return drilldown.recent_credits(read_table(spark, data_dir, "ledger"))


def filter_by_keywords(
    spark: SparkSession, data_dir: str, words: Sequence[str] = RISKY_WORDS
) -> DataFrame:
    """Return transactions matching any given keyword (risky spending keywords by default)."""
    return keywords.filter_by_keywords(read_table(spark, data_dir, "ledger"), words)


def monthly_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether credits include a salary payment, per customer and month."""
    return drilldown.monthly_salary(read_table(spark, data_dir, "ledger"))


def activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first and last transaction times and the span in days and months."""
    return features.activity_span(read_table(spark, data_dir, "ledger"))
