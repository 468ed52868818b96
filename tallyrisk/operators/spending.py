"""Customer spending metrics that supplement the training features."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrisk.functions.dates import month_bit, month_block, month_index, month_start
from tallyrisk.functions.money import from_cents, to_cents
from tallyrisk.functions.numbers import (
    fill_default,
    safe_divide,
    sample_stddev,
    sum_where,
    to_flag,
)
from tallyrisk.functions.text import has_keyword, lower_text
from tallyrisk.operators.frames import alias_columns
from tallyrisk.policy import FeaturePolicy
from tallyrisk.schemas import CUSTOMER_ID_COLUMN

_MONEY_TOTAL_TYPE = "decimal(28,2)"


def _prepare_customer_transactions(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col(CUSTOMER_ID_COLUMN).isNotNull()).withColumn(
        "text", lower_text("description")
    )


def amount_volatility(ledger: DataFrame) -> DataFrame:
    """Compute each customer's sample standard deviation of all amounts, debits and credits."""
    amount = F.col("amount")
    return (
        _prepare_customer_transactions(ledger)
        .withColumn("amount", amount.cast("double"))
        .groupBy(CUSTOMER_ID_COLUMN)
        .agg(
            *alias_columns(
                amount_std=sample_stddev(amount),
                debit_std=sample_stddev(F.when(amount < 0, amount)),
                credit_std=sample_stddev(F.when(amount > 0, amount)),
            )
        )
    )


def commitment_burden(
    ledger: DataFrame, policy: FeaturePolicy = FeaturePolicy()
) -> DataFrame:
    """Compute each customer's housing and subscription spend, as totals and shares of income."""
    row_exprs, metric_exprs = build_burden_expressions(policy)
    sum_exprs = (F.sum(expr).alias(name) for name, expr in row_exprs.items())
    return (
        _prepare_customer_transactions(ledger)
        .groupBy(CUSTOMER_ID_COLUMN)
        .agg(*sum_exprs)
        .select(CUSTOMER_ID_COLUMN, *alias_columns(**metric_exprs))
    )


def build_burden_expressions(
    policy: FeaturePolicy,
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Return row-level expressions to sum per customer, and the metrics derived from those sums.

    The row-level expressions require a lowercase `text` column.
    """
    cents, text = to_cents(), F.col("text")
    is_housing = (cents < 0) & has_keyword(text, policy.housing_words)
    service_flags = {
        f"service_{index}": to_flag((cents < 0) & has_keyword(text, [service]))
        for index, service in enumerate(policy.subscription_words)
    }
    is_subscription = (cents < 0) & has_keyword(text, policy.subscription_words)
    row_exprs = {
        "housing_rows": to_flag(is_housing),
        "housing_cents": F.when(is_housing, -cents).otherwise(0),
        "subscription_cents": F.when(is_subscription, -cents).otherwise(0),
        "income_cents": F.when(cents > 0, cents).otherwise(0),
    }
    housing_spend, subscription_spend, income = (
        from_cents(F.col(f"{name}_cents"))
        for name in ("housing", "subscription", "income")
    )
    usage_flags = (to_flag(F.col(name) > 0) for name in service_flags)
    return row_exprs | service_flags, {
        "housing_payments": F.col("housing_rows"),
        "housing_spend": housing_spend,
        "subscription_spend": subscription_spend,
        "subscription_services": reduce(add, usage_flags, F.lit(0)),
        "housing_share": safe_divide(housing_spend, income),
        "subscription_share": safe_divide(subscription_spend, income),
    }


def risky_spend_consistency(
    ledger: DataFrame, policy: FeaturePolicy = FeaturePolicy()
) -> DataFrame:
    """Compute the share of spending months with risky spend, to separate habits from one-offs."""
    month = F.col("month")
    is_debit = F.col("amount") < 0
    is_risky = is_debit & has_keyword(F.col("text"), policy.risky_words)
    conditions = {"spend_months": is_debit, "risky_months": is_risky}
    risky_ratio = safe_divide(F.col("risky_months"), F.col("spend_months"))
    return (
        _prepare_customer_transactions(ledger)
        .withColumn("month", month_index(F.col("txn_timestamp")))
        .groupBy(CUSTOMER_ID_COLUMN, month_block(month))
        .agg(
            *(
                F.bit_or(F.when(conditions[name], month_bit(month))).alias(name)
                for name in conditions
            )
        )
        .groupBy(CUSTOMER_ID_COLUMN)
        .agg(
            *(fill_default(F.sum(F.bit_count(name))).alias(name) for name in conditions)
        )
        .withColumns(
            {
                "risky_ratio": risky_ratio,
                "flag_consistent_risky": to_flag(
                    risky_ratio >= policy.consistent_share
                ),
            }
        )
    )


def monthly_cash_flow(ledger: DataFrame) -> DataFrame:
    """Compute monthly inflow, outflow and running balance per customer, exact to the cent.

    `spend_index` is a month's spend relative to the customer's monthly average, which helps
    distinguish seasonal peaks from sustained overspending. Window functions run on monthly
    aggregates rather than individual transactions.
    """
    txn_timestamp = F.col("txn_timestamp")
    amount = F.col("amount")
    inflow = sum_where(amount > 0, amount)
    outflow = sum_where(amount < 0, -amount)
    monthly_totals = (
        _prepare_customer_transactions(ledger.filter(txn_timestamp.isNotNull()))
        .groupBy(CUSTOMER_ID_COLUMN, month_start(txn_timestamp).alias("month_start"))
        .agg(
            *alias_columns(
                txn_rows=F.count("*"),
                money_in=inflow.cast(_MONEY_TOTAL_TYPE),
                money_out=outflow.cast(_MONEY_TOTAL_TYPE),
                net_flow=(inflow - outflow).cast(_MONEY_TOTAL_TYPE),
            )
        )
    )
    cumulative_window = Window.partitionBy(CUSTOMER_ID_COLUMN).orderBy("month_start")
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    avg_monthly_spend = F.sum("money_out").over(unbounded_window).cast(
        "double"
    ) / F.count("*").over(unbounded_window)
    return monthly_totals.withColumns(
        {
            "running_net": F.sum("net_flow")
            .over(cumulative_window)
            .cast(_MONEY_TOTAL_TYPE),
            "spend_index": safe_divide(F.col("money_out"), avg_monthly_spend),
        }
    )
