"""Feature, request, prediction and concept drift metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrisk.functions.dates import day_of, week_start
from tallyrisk.functions.numbers import clip_lower, fill_default, safe_divide
from tallyrisk.operators.frames import unpivot_features, alias_columns, union_all
from tallyrisk.operators.labels import get_consistent_labels
from tallyrisk.operators.ranks import with_running_totals
from tallyrisk.operators.service import deduplicate_calls
from tallyrisk.schemas import (
    CUSTOMER_ID_COLUMN,
    FEATURES,
    LABEL_COLUMN,
    REQUEST_NUMERIC_FIELDS,
)
from tallyrisk.session import run_concurrently
from tallyrisk.sources.tables import create_literal_df
from tallyrisk.sources.workspace import materialise

BINS = 10
_MIN_SHARE = 0.0001
_DECIMALS = 6


def psi_term(
    base: Column, base_total: Column, current: Column, current_total: Column
) -> Column:
    """Return one bin's population stability index (PSI) term, or null if a population is empty."""
    expected = clip_lower(safe_divide(base, base_total), _MIN_SHARE)
    actual = clip_lower(safe_divide(current, current_total), _MIN_SHARE)
    return (actual - expected) * F.log(actual / expected)


def feature_drift(
    df: DataFrame, is_base: Column, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's PSI for the current rows against the baseline rows.

    The bins are the baseline's exact deciles, plus one for nulls. Each value is binned by the
    number of baseline values below it, so the bin edges are never computed.
    """
    counts_df = (
        unpivot_features(df.withColumn("is_base", is_base), columns, keep=["is_base"])
        .groupBy("feature", F.round("value", _DECIMALS).alias("value"))
        .agg(
            *alias_columns(
                base=F.count_if("is_base"), current=F.count_if(~F.col("is_base"))
            )
        )
        .withColumn("base_values", F.expr("if(value IS NULL, 0, base)"))
    )
    decile = F.expr(f"if(n = 0, 0, least({BINS - 1}, {BINS} * before div n))")
    binned_df = with_running_totals(
        counts_df, ["feature"], ["value"], "base_values"
    ).withColumn("bin", F.when(F.isnotnull("value"), decile))
    all_features_df = create_literal_df(df.sparkSession, zip(columns), "feature string")
    base = F.col("base")
    current = F.col("current")
    feature_window = Window.partitionBy("feature")
    bin_psi = psi_term(
        base, F.col("base_customers"), current, F.col("current_customers")
    )
    return (
        union_all([binned_df, all_features_df])
        .groupBy("feature", "bin")
        .agg(
            *alias_columns(
                base=fill_default(F.sum(base)), current=fill_default(F.sum(current))
            )
        )
        .withColumn("base_customers", F.sum(base).over(feature_window))
        .withColumn("current_customers", F.sum(current).over(feature_window))
        .groupBy("feature", "base_customers", "current_customers")
        .agg(F.sum(bin_psi).alias("psi"))
    )


def request_drift(
    valid_requests_df: DataFrame,
    baseline_df: DataFrame,
    fields: Sequence[str] = REQUEST_NUMERIC_FIELDS,
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance from the baseline per week and field.

    The largest CDF difference occurs at or just below one of the week's values, so the baseline
    is ranked once and joined on those values, regardless of the number of weeks.
    """
    weekly_df = valid_requests_df.withColumn(
        "week_start", week_start(F.col("received_at"))
    )
    counts_df = materialise(
        union_all(
            [
                unpivot_features(weekly_df, fields, keep=["week_start"]),
                unpivot_features(baseline_df, fields),
            ]
        )
        .filter("value IS NOT NULL")
        .groupBy("week_start", "feature", F.round("value", _DECIMALS).alias("value"))
        .count()
    )
    baseline_count = F.expr("sum(if(week_start IS NULL, count, 0)) AS count")
    baseline_counts_df = counts_df.groupBy("feature", "value").agg(baseline_count)
    weekly_totals_df, baseline_totals_df = run_concurrently(
        counts_df.sparkSession,
        [
            lambda: with_running_totals(
                counts_df.dropna(), ["week_start", "feature"], ["value"], "count"
            ),
            lambda: with_running_totals(
                baseline_counts_df, ["feature"], ["value"], "count"
            ),
        ],
    )
    baseline_cdf_df = baseline_totals_df.selectExpr(
        "feature",
        "value",
        "try_divide(before, n) AS below",
        "try_divide(upto, n) AS at_most",
    )
    cdf_diff = F.expr("greatest(abs(before / n - below), abs(upto / n - at_most))")
    return (
        weekly_totals_df.join(baseline_cdf_df, ["feature", "value"])
        .groupBy("week_start", F.col("feature").alias("field"))
        .agg(*alias_columns(requests=F.max("n"), ks_distance=F.max(cdf_diff)))
    )


def prediction_drift(log_df: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compute the daily PSI of each model version's scores against its first `baseline_days` days."""
    histogram = {f"bin_{i}": F.count_if(F.col("bin") == i) for i in range(BINS)}
    daily_df = (
        _scored_calls(log_df, "model_version")
        .groupBy("model_version", day_of(F.col("started_at")).alias("call_date"))
        .agg(
            *alias_columns(
                calls=F.count("*"), mean_probability=F.avg("probability"), **histogram
            )
        )
    )
    version_window = Window.partitionBy("model_version")
    is_baseline = (
        F.date_diff("call_date", F.min("call_date").over(version_window))
        < baseline_days
    )

    def sum_over_baseline(count_col: str) -> Column:
        return F.expr(f"sum(if(early, {count_col}, 0))").over(version_window)

    psi_terms = F.zip_with(
        "baseline",
        F.array(*histogram),
        lambda base, current: psi_term(
            base, F.col("baseline_calls"), current, F.col("calls")
        ),
    )
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
    return (
        daily_df.withColumn("early", is_baseline)
        .withColumn("baseline", F.array(*map(sum_over_baseline, histogram)))
        .withColumn("baseline_calls", sum_over_baseline("calls"))
        .select(
            "model_version", "call_date", "calls", "mean_probability", psi.alias("psi")
        )
    )


def concept_drift(log_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the observed default rate per week and score bin, with the bin's first-week rate.

    Calls are pre-aggregated per customer before joining the labels to avoid skew from hot keys.
    """
    total_calls = F.sum("calls")
    weekly_df = (
        _scored_calls(log_df, CUSTOMER_ID_COLUMN)
        .groupBy(
            CUSTOMER_ID_COLUMN,
            week_start(F.col("started_at")).alias("week_start"),
            "bin",
        )
        .agg(*alias_columns(calls=F.count("*"), probabilities=F.sum("probability")))
        .join(get_consistent_labels(labels_df), CUSTOMER_ID_COLUMN)
        .groupBy("week_start", F.col("bin").alias("score_bin"))
        .agg(
            *alias_columns(
                calls=total_calls,
                mean_probability=F.sum("probabilities") / total_calls,
                default_rate=F.sum(F.col("calls") * F.col(LABEL_COLUMN)) / total_calls,
            )
        )
    )
    bin_window = Window.partitionBy("score_bin").orderBy("week_start")
    return weekly_df.withColumn(
        "first_default_rate", F.first("default_rate").over(bin_window)
    )


def _scored_calls(log_df: DataFrame, key: str) -> DataFrame:
    """Return deduplicated calls with a non-null key and valid probability, adding the score `bin`."""
    score_bin = F.expr(f"int(least({BINS - 1}, floor({BINS} * probability)))")
    calls_df = deduplicate_calls(log_df, key, "started_at", "probability")
    return calls_df.filter(F.isnotnull(key) & F.isnotnull("probability")).withColumn(
        "bin", score_bin
    )
