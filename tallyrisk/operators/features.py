"""Default-risk features per customer.

All features come from *activity* rows: fixed-width partial aggregates that can be merged in any
order. The finest grain is a single transaction. Batch, streaming, incremental and historical
builds differ only in which activity rows they keep, and share the formulas below.

Credits and debits are identified by the amount's sign, never by `txn_type`. The as-of time is the
latest timestamp in the whole ledger, so features do not depend on when the job runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.functions.dates import (
    elapsed_days,
    month_bit,
    month_block,
    month_index,
    shift_days,
)
from tallyrisk.functions.money import from_cents, to_cents
from tallyrisk.functions.numbers import (
    clip_lower,
    fill_default,
    safe_divide,
    sum_where,
    to_flag,
)
from tallyrisk.functions.text import has_keyword, lower_text
from tallyrisk.operators.frames import alias_columns, as_scalar_subquery
from tallyrisk.policy import FeaturePolicy
from tallyrisk.schemas import CUSTOMER_ID_COLUMN, FEATURES, REQUEST_FLAG_FIELDS

DAYS_PER_MONTH = 30.0

# Maps each activity measure to the aggregate function used to merge it.
MEASURES = {
    "txn_count": "sum",
    "amount_count": "sum",
    "debit_cents": "sum",
    "credit_cents": "sum",
    "first_at": "min",
    "last_at": "max",
    "last_credit_at": "max",
    "credit_months": "bit_or",
    "salary_months": "bit_or",
    "flag_risky_spend": "max",
    "flag_rent_mortgage": "max",
    "flag_subscription": "max",
}


def customer_features(
    ledger: DataFrame, policy: FeaturePolicy = FeaturePolicy()
) -> DataFrame:
    """Compute the eleven features per customer. Column pruning skips any that are not selected."""
    return features_from_activity(activity(ledger, policy), policy)


def features_with_sums(
    ledger: DataFrame, sums: Sequence[str], policy: FeaturePolicy = FeaturePolicy()
) -> DataFrame:
    """Compute the eleven features and per-customer totals of the `sums` columns in one pass."""
    measures = _customer_measures(activity(ledger, policy, sums), policy, sums=sums)
    return measures.select(CUSTOMER_ID_COLUMN, *FEATURES, *sums)


def income_profile(
    ledger: DataFrame, policy: FeaturePolicy = FeaturePolicy()
) -> DataFrame:
    """Return the intermediate measures that explain the stability ratio and the salary flag."""
    return _customer_measures(activity(ledger, policy), policy).select(
        CUSTOMER_ID_COLUMN,
        F.col("recent_credit").alias(f"credit_last_{policy.recent_days}d"),
        "days_active",
        "avg_monthly_credit",
        "credit_months",
        "salary_months",
        "salary_ratio",
    )


def activity_span(ledger: DataFrame) -> DataFrame:
    """Return first and last transaction times, and account age in days and 30-day months."""
    measures = _customer_measures(activity(ledger), FeaturePolicy())
    return measures.select(
        CUSTOMER_ID_COLUMN, "first_at", "last_at", "days_active", "months_active"
    )


def transactions_per_month(ledger: DataFrame) -> DataFrame:
    """Normalise transaction counts by account age so that old and new accounts are comparable."""
    return _customer_measures(activity(ledger), FeaturePolicy()).select(
        CUSTOMER_ID_COLUMN,
        "txn_count",
        "months_active",
        (F.col("txn_count") / F.col("months_active")).alias("transactions_per_month"),
    )


def scoring_features(ledger: DataFrame) -> DataFrame:
    """Compute the serving model's nine inputs. As in a request, `total_debit` is positive."""
    cents, text = F.col("cents"), F.col("text")
    debit_cents = sum_where(cents < 0, cents)
    credit_cents = sum_where(cents > 0, cents)
    keyword_flags = {
        flag: F.max(to_flag(has_keyword(text, [flag.removeprefix("kw_")])))
        for flag in REQUEST_FLAG_FIELDS
    }
    return (
        ledger.filter(F.col(CUSTOMER_ID_COLUMN).isNotNull())
        .withColumns({"text": lower_text("description"), "cents": to_cents()})
        .groupBy(CUSTOMER_ID_COLUMN)
        .agg(
            *alias_columns(
                txn_count=F.count("transaction_id").cast("double"),
                total_debit=from_cents(F.abs(debit_cents)),
                total_credit=from_cents(credit_cents),
                avg_amount=safe_divide(
                    from_cents(debit_cents + credit_cents), F.count(cents)
                ),
                **keyword_flags,
            )
        )
    )


def activity(
    ledger: DataFrame, policy: FeaturePolicy = FeaturePolicy(), keep: Sequence[str] = ()
) -> DataFrame:
    """Map each transaction to an activity row: customer, `month`, `block`, `keep`, `MEASURES`."""
    timestamp, cents, text, month = map(
        F.col, ("txn_timestamp", "cents", "text", "month")
    )
    is_credit = cents > 0
    has_id = F.col("transaction_id").isNotNull()
    month_mask = month_bit(month)
    derived_columns = {
        "text": lower_text("description"),
        "cents": to_cents(),
        "month": month_index(timestamp),
    }
    return ledger.withColumns(derived_columns).select(
        CUSTOMER_ID_COLUMN,
        "month",
        *keep,
        *alias_columns(
            block=month_block(month),
            txn_count=has_id.cast("bigint"),
            amount_count=cents.isNotNull().cast("bigint"),
            debit_cents=F.when(cents < 0, cents),
            credit_cents=F.when(is_credit, cents),
            first_at=timestamp,
            last_at=timestamp,
            last_credit_at=F.when(is_credit, timestamp),
            credit_months=F.when(is_credit, month_mask),
            salary_months=F.when(
                is_credit & has_keyword(text, policy.salary_words), month_mask
            ),
            flag_risky_spend=to_flag(has_id & has_keyword(text, policy.risky_words)),
            flag_rent_mortgage=to_flag(
                has_id & has_keyword(text, policy.housing_words)
            ),
            flag_subscription=to_flag(
                has_id & has_keyword(text, policy.subscription_words)
            ),
        ),
    )


def merge_activity(
    activity_df: DataFrame, *keys: Column | str, sums: Sequence[str] = ()
) -> DataFrame:
    """Aggregate activity rows by customer, `block` and `keys`, also summing the `sums` columns."""
    agg_functions = MEASURES | dict.fromkeys(sums, "sum")
    agg_exprs = [
        F.expr(f"{function}({name}) AS {name}")
        for name, function in agg_functions.items()
    ]
    return activity_df.groupBy(CUSTOMER_ID_COLUMN, "block", *keys).agg(*agg_exprs)


def time_span(activity_df: DataFrame, policy: FeaturePolicy) -> DataFrame:
    """Aggregate activity to one row of `ledger_start`, `as_of` and `recent_from` (inclusive)."""
    as_of = F.max("last_at")
    recent_from = shift_days(as_of, -policy.recent_days)
    return activity_df.agg(
        *alias_columns(
            ledger_start=F.min("first_at"), as_of=as_of, recent_from=recent_from
        )
    )


def features_from_activity(
    activity_df: DataFrame,
    policy: FeaturePolicy = FeaturePolicy(),
    precomputed_span: DataFrame | None = None,
) -> DataFrame:
    """Compute the eleven features. No row may mix credits from before and after `recent_from`.

    Pass `precomputed_span` if the input's `time_span` can be computed from a smaller table.
    """
    return _customer_measures(activity_df, policy, precomputed_span).select(
        CUSTOMER_ID_COLUMN, *FEATURES
    )


def _customer_measures(
    activity_df: DataFrame,
    policy: FeaturePolicy,
    precomputed_span: DataFrame | None = None,
    sums: Sequence[str] = (),
) -> DataFrame:
    span = as_scalar_subquery(
        time_span(activity_df, policy) if precomputed_span is None else precomputed_span
    )
    recent_cents = F.when(
        F.col("last_credit_at") >= span["recent_from"], F.col("credit_cents")
    )
    customer_activity = activity_df.filter(
        F.col(CUSTOMER_ID_COLUMN).isNotNull()
    ).withColumn("recent_cents", recent_cents)
    totals = total_over_blocks(
        merge_activity(customer_activity, sums=["recent_cents", *sums]), sums=sums
    )
    return derive_measures(totals.withColumn("span", span), policy)


def total_over_blocks(
    blocks: DataFrame, *keys: str, sums: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each customer's merged blocks, converting month bitmasks to month counts."""
    agg_exprs = [
        (
            f"coalesce(sum(bit_count({name})), 0) AS {name}"
            if function == "bit_or"
            else f"{function}({name}) AS {name}"
        )
        for name, function in (
            MEASURES | dict.fromkeys(["recent_cents", *sums], "sum")
        ).items()
    ]
    return blocks.groupBy(CUSTOMER_ID_COLUMN, *keys).agg(*map(F.expr, agg_exprs))


def derive_measures(totals: DataFrame, policy: FeaturePolicy) -> DataFrame:
    """Add the feature columns. `totals` needs a `span` struct with `ledger_start` and `as_of`."""
    debit_cents = fill_default("debit_cents")
    credit_cents = fill_default("credit_cents")
    total_debit = from_cents(debit_cents)
    total_credit = from_cents(credit_cents)
    recent_credit = from_cents(fill_default("recent_cents"))
    days_active = elapsed_days(F.col("first_at"), F.col("last_at")) + 1
    months_active = clip_lower(days_active / DAYS_PER_MONTH, 1.0)
    avg_monthly_credit = total_credit / months_active
    salary_ratio = safe_divide(F.col("salary_months"), F.col("credit_months"))
    as_of = F.col("span.as_of")
    no_credit_fallback_days = elapsed_days(F.col("span.ledger_start"), as_of) + 1
    return totals.withColumns(
        {
            "total_debit": total_debit,
            "total_credit": total_credit,
            "avg_amount": safe_divide(
                from_cents(debit_cents + credit_cents), F.col("amount_count")
            ),
            "debit_to_credit_ratio": safe_divide(F.abs(total_debit), total_credit),
            "days_since_last_credit": fill_default(
                elapsed_days(F.col("last_credit_at"), as_of), no_credit_fallback_days
            ),
            "recent_credit": recent_credit,
            "days_active": days_active,
            "months_active": months_active,
            "avg_monthly_credit": avg_monthly_credit,
            "income_stability_ratio": safe_divide(recent_credit, avg_monthly_credit),
            "salary_ratio": salary_ratio,
            "flag_consistent_salary": to_flag(salary_ratio >= policy.consistent_share),
        }
    )
