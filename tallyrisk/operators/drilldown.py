"""Drill-down queries for the transactions and aggregates that explain a customer's features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrisk.functions.dates import month_start
from tallyrisk.functions.numbers import to_flag
from tallyrisk.functions.text import has_keyword, lower_text
from tallyrisk.operators.features import activity, time_span
from tallyrisk.operators.frames import as_scalar_subquery
from tallyrisk.policy import FeaturePolicy
from tallyrisk.schemas import CUSTOMER_ID_COLUMN


def ledger_bounds(
    ledger_df: DataFrame, policy: FeaturePolicy = FeaturePolicy()
) -> DataFrame:
    """Return one row of reference times for all features: `ledger_start`, `as_of`, `recent_from`."""
    return time_span(activity(ledger_df, policy), policy)


def filter_by_sign(ledger_df: DataFrame, side: str) -> DataFrame:
    """Filter to "credit" or "debit" rows by the sign of the amount. Zero amounts are excluded."""
    conditions = {"credit": F.col("amount") > 0, "debit": F.col("amount") < 0}
    if side not in conditions:
        raise ValueError(f"choose a side from {list(conditions)}")
    return ledger_df.filter(conditions[side])


def recent_credits(
    ledger_df: DataFrame, policy: FeaturePolicy = FeaturePolicy()
) -> DataFrame:
    """Return the credits that count as recent income."""
    recent_from = as_scalar_subquery(ledger_bounds(ledger_df, policy))["recent_from"]
    return filter_by_sign(ledger_df, "credit").filter(
        F.col("txn_timestamp") >= recent_from
    )


def monthly_salary(
    ledger_df: DataFrame, policy: FeaturePolicy = FeaturePolicy()
) -> DataFrame:
    """Flag whether a salary was received, for each customer and month with at least one credit."""
    is_salary = has_keyword(F.col("text"), policy.salary_words)
    return (
        filter_by_sign(ledger_df, "credit")
        .filter(F.isnotnull(CUSTOMER_ID_COLUMN) & F.isnotnull("txn_timestamp"))
        .withColumn("text", lower_text("description"))
        .groupBy(
            CUSTOMER_ID_COLUMN, month_start(F.col("txn_timestamp")).alias("month_start")
        )
        .agg(F.max(to_flag(is_salary)).alias("has_salary"))
    )
