"""Point-in-time snapshots of customer features, computed with a single shuffle of ledger rows."""

import json
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrisk.functions.dates import month_from_index, month_index, shift_days
from tallyrisk.operators import features
from tallyrisk.operators.frames import union_all
from tallyrisk.policy import FeaturePolicy
from tallyrisk.schemas import CUSTOMER_ID_COLUMN, FEATURES

OLD, NEW = 0, 1
_CALENDAR_SCHEMA = (
    "array<struct<period: int, ledger_start: timestamp_ntz, as_of: timestamp_ntz>>"
)


def build_monthly_snapshots(
    ledger: DataFrame, policy: FeaturePolicy = FeaturePolicy()
) -> DataFrame:
    """Build month-end features for each month with transactions, using rows dated up to then."""
    snapshots = build_feature_snapshots(
        ledger, month_index(F.col("txn_timestamp")), policy
    )
    month = month_from_index(F.col("period")).alias("month_start")
    return snapshots.select(month, CUSTOMER_ID_COLUMN, *FEATURES)


def build_cutoff_snapshots(
    ledger: DataFrame, cutoff_date: date, policy: FeaturePolicy = FeaturePolicy()
) -> DataFrame:
    """Build features from rows ingested before the cutoff (period `OLD`) and all rows (`NEW`)."""
    period = F.when(F.col("landed_on") < F.lit(cutoff_date), OLD).otherwise(NEW)
    return build_feature_snapshots(ledger, period, policy, also=(OLD, NEW))


def diff_feature_snapshots(snapshots: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Classify each customer as "added", "changed" or "same", and list the changed features.

    Expects the output of `build_cutoff_snapshots`. The tolerance is relative to the larger
    absolute value, so floating-point noise is not reported as a change.
    """
    change_flags = snapshots.groupBy(CUSTOMER_ID_COLUMN).agg(
        F.expr(f"min(period) = {NEW} AS added"),
        *(
            F.expr(
                f"count({name}) = 1 OR max({name}) - min({name}) > "
                f"{tolerance!r}D * max(abs({name})) AS {name}"
            )
            for name in FEATURES
        ),
    )
    names_sql = ", ".join(
        f"if(NOT added AND {name}, '{name}', NULL)" for name in sorted(FEATURES)
    )
    changed_features = F.expr(f"array_compact(array({names_sql}))")
    change_kind = (
        F.when(F.col("added"), "added")
        .when(F.size(changed_features) > 0, "changed")
        .otherwise("same")
    )
    return change_flags.select(
        CUSTOMER_ID_COLUMN,
        change_kind.alias("change_kind"),
        changed_features.alias("changed_features"),
    )


def build_feature_snapshots(
    ledger: DataFrame,
    period: Column,
    policy: FeaturePolicy = FeaturePolicy(),
    also: Iterable[int] = (),
) -> DataFrame:
    """Build point-in-time features for each `period`, using rows up to and including that period.

    `period` is the index of a calendar unit such as a month or quarter; rows with a null period are
    excluded. A snapshot is built for each period that has rows or is listed in `also`. Customer
    rows are pre-aggregated by period before computing running totals, so window size is bounded
    by the number of periods.
    """
    ledger = ledger.withColumn("period", period).filter(F.col("period").isNotNull())
    activity = features.activity(ledger, policy, keep=["period"])
    calendar = _build_snapshot_calendar(activity, also)
    activity = activity.filter(F.col(CUSTOMER_ID_COLUMN).isNotNull())
    activity = union_all(
        [activity, _explode_recent_credits(activity, calendar, policy)]
    )
    period_totals = features.merge_activity(
        activity, "period", sums=["recent_cents"]
    ).repartition(CUSTOMER_ID_COLUMN)
    totals = features.total_over_blocks(
        _compute_cumulative_totals(period_totals, calendar), "span"
    )
    return features.derive_measures(totals, policy).select(
        "span.period", CUSTOMER_ID_COLUMN, *FEATURES
    )


def _build_snapshot_calendar(activity: DataFrame, also: Iterable[int]) -> Column:
    """Build a literal array of snapshot time ranges, with one entry per calendar period."""
    spans = (
        activity.groupBy("period").agg(F.min("first_at"), F.max("last_at")).collect()
    )
    period_bounds = dict.fromkeys(also, ()) | {
        period: timestamps for period, *timestamps in spans
    }
    entries, start, end = [], None, None
    for period in sorted(period_bounds):
        timestamps = [ts for ts in (start, end, *period_bounds[period]) if ts]
        start, end = min(timestamps, default=None), max(timestamps, default=None)
        entries.append({"period": period, "ledger_start": start, "as_of": end})
    return F.from_json(
        F.lit(json.dumps(entries, default=lambda ts: ts.isoformat())), _CALENDAR_SCHEMA
    )


def _explode_recent_credits(
    activity: DataFrame, calendar: Column, policy: FeaturePolicy
) -> DataFrame:
    """Explode each credit into one row per snapshot that includes it in its lookback window."""
    period = F.col("period")
    expires_at = F.col("expires")
    spans = F.filter(
        calendar,
        lambda span: (span["period"] >= period) & (span["as_of"] <= expires_at),
    )
    return (
        activity.filter(F.col("last_credit_at").isNotNull())
        .withColumn("expires", shift_days(F.col("last_credit_at"), policy.recent_days))
        .select(
            CUSTOMER_ID_COLUMN,
            "block",
            F.col("credit_cents").alias("recent_cents"),
            F.explode(spans["period"]).alias("period"),
        )
    )


def _compute_cumulative_totals(period_totals: DataFrame, calendar: Column) -> DataFrame:
    """Compute running totals and forward-fill snapshots where the customer has no new activity."""
    customer_window = Window.partitionBy(CUSTOMER_ID_COLUMN, "block").orderBy("period")
    running_totals = {
        name: F.expr(f"{agg_func}({name})").over(customer_window)
        for name, agg_func in features.MEASURES.items()
    }
    period = F.col("period")
    next_period = F.col("until")
    covered_spans = F.filter(
        calendar,
        lambda span: (span["period"] >= period)
        & (next_period.isNull() | (span["period"] < next_period)),
    )
    return (
        period_totals.withColumns(
            running_totals | {"until": F.lead("period").over(customer_window)}
        )
        .withColumn("span", F.explode(covered_spans))
        .withColumn(
            "recent_cents",
            F.when(F.col("span.period") == period, F.col("recent_cents")),
        )
    )
