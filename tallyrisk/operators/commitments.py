"""Recurring payment detection and financial stress indicators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrisk.functions.dates import elapsed_days, month_bit, month_block, month_index
from tallyrisk.functions.money import from_cents, to_cents
from tallyrisk.functions.text import lower_text, wording
from tallyrisk.operators.drilldown import ledger_bounds
from tallyrisk.operators.exploration import with_risk_bands
from tallyrisk.operators.features import features_with_sums
from tallyrisk.operators.frames import alias_columns, as_scalar_subquery, with_computed
from tallyrisk.operators.spending import build_burden_expressions
from tallyrisk.policy import FeaturePolicy, RecurrencePolicy, FinancialStressPolicy
from tallyrisk.schemas import CUSTOMER_ID_COLUMN


def recurring_payments(
    ledger_df: DataFrame, policy: RecurrencePolicy = RecurrencePolicy()
) -> DataFrame:
    """Detect recurring monthly payments per customer and payee, without a keyword list.

    The payee is the description with digits and references removed. `regularity` is the fraction
    of months with a payment, from the first payment to the last. A commitment has `lapsed` if its
    last payment is over `policy.lapse_days` before `as_of`, a possible early sign of stress.
    """
    timestamp = F.col("txn_timestamp")
    month = F.col("month")
    payments_df = (
        ledger_df.filter(
            F.isnotnull(CUSTOMER_ID_COLUMN)
            & timestamp.isNotNull()
            & (F.col("amount") < 0)
        )
        .transform(with_computed, "payee", wording("description"))
        .filter(F.col("payee") != "")
        .withColumn("month", month_index(timestamp))
    )
    month_blocks_df = payments_df.groupBy(
        CUSTOMER_ID_COLUMN, "payee", month_block(month)
    ).agg(
        *alias_columns(
            payments=F.count("*"),
            months=F.bit_count(F.bit_or(month_bit(month))),
            cents=F.sum(to_cents()),
            first_paid=F.min(timestamp),
            last_paid=F.max(timestamp),
        )
    )
    months_paid = F.sum("months")
    first_paid = F.min("first_paid")
    last_paid = F.max("last_paid")
    payees_df = month_blocks_df.groupBy(CUSTOMER_ID_COLUMN, "payee").agg(
        *alias_columns(
            payments=F.sum("payments"),
            months_paid=months_paid,
            regularity=months_paid
            / (month_index(last_paid) - month_index(first_paid) + 1),
            monthly_amount=from_cents(-F.sum("cents")) / months_paid,
            first_paid=first_paid,
            last_paid=last_paid,
        )
    )
    days_since_payment = elapsed_days(
        F.col("last_paid"), as_scalar_subquery(ledger_bounds(ledger_df))["as_of"]
    )
    return (
        payees_df.filter(F.col("months_paid") >= policy.min_months)
        .filter(F.col("regularity") >= policy.min_regularity)
        .withColumn("lapsed", days_since_payment > policy.lapse_days)
    )


def risk_factors(
    ledger_df: DataFrame,
    policy: FinancialStressPolicy = FinancialStressPolicy(),
    feature_policy: FeaturePolicy = FeaturePolicy(),
) -> DataFrame:
    """Return each customer's risk factors, derived from their features and commitment burden.

    A commitment alone is not a risk factor. It is flagged only when it takes a large share of
    income or when income is falling.
    """
    is_income_falling = F.col("stability_band").isin("declining", "none")
    risk_conditions = {
        "overspending": F.col("spend_band") == "high",
        "no_recent_income": F.col("stability_band").isin("none", "unknown"),
        "high_housing_cost": F.col("housing_share") > policy.housing_share,
        "high_subscription_cost": F.col("subscription_share")
        > policy.subscription_share,
        "housing_on_falling_income": is_income_falling
        & (F.col("housing_payments") > 0),
        "subscriptions_on_falling_income": is_income_falling
        & (F.col("subscription_services") > 1),
    }
    factors = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in risk_conditions.items())
        )
    )
    sum_terms, burden_exprs = build_burden_expressions(feature_policy)
    enriched_df = ledger_df.withColumn("text", lower_text("description")).withColumns(
        sum_terms
    )
    customers_df = with_risk_bands(
        features_with_sums(enriched_df, list(sum_terms), feature_policy)
    ).withColumns(burden_exprs)
    return customers_df.select(
        CUSTOMER_ID_COLUMN,
        *alias_columns(factor_count=F.size(factors), factors=factors)
    )
