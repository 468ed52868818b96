"""Exploratory analysis of features against default: plot statistics, segments and correlations."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrisk.functions.numbers import safe_divide, sample_stddev, sum_where, to_flag
from tallyrisk.operators.frames import unpivot_features, alias_columns, union_all
from tallyrisk.operators.joins import lookup_join
from tallyrisk.operators.ranks import quantile, with_running_totals
from tallyrisk.schemas import FEATURES, FLAG_FEATURES, LABEL_COLUMN
from tallyrisk.sources.tables import create_literal_df

BANDS = ("spend_band", "stability_band", "has_recent_salary")
_FENCE_IQRS = 1.5


def box_statistics(
    training_set: DataFrame, value_column: str, flag_column: str
) -> DataFrame:
    """Compute the row count, box plot statistics and flag rate for each label.

    The whiskers extend to the furthest values within 1.5 interquartile ranges of the box, and
    `outliers` counts the rows outside that range.
    """
    counts = (
        training_set.filter(F.isnotnull(LABEL_COLUMN))
        .groupBy(LABEL_COLUMN, value_column)
        .agg(
            *alias_columns(
                rows=F.count("*"),
                values=F.count(value_column),
                flagged=F.sum(flag_column),
            )
        )
    )
    ranked = with_running_totals(counts, [LABEL_COLUMN], [value_column], "values")
    quartiles = ranked.groupBy(LABEL_COLUMN).agg(
        *alias_columns(
            q1=quantile(value_column, 0.25),
            median=quantile(value_column, 0.5),
            q3=quantile(value_column, 0.75),
        )
    )
    value = F.col(value_column)
    q1 = F.col("q1")
    q3 = F.col("q3")
    is_inlier = value.between(
        q1 - _FENCE_IQRS * (q3 - q1), q3 + _FENCE_IQRS * (q3 - q1)
    )
    return (
        lookup_join(ranked, quartiles, LABEL_COLUMN)
        .groupBy(LABEL_COLUMN, "q1", "median", "q3")
        .agg(
            *alias_columns(
                row_count=F.sum("rows"),
                whisker_low=F.min(F.when(is_inlier, value)),
                whisker_high=F.max(F.when(is_inlier, value)),
                outliers=sum_where(~is_inlier, F.col("rows")),
                flag_rate=F.sum("flagged") / F.sum("rows"),
            )
        )
    )


def exploration_report(training_set: DataFrame) -> DataFrame:
    """Report class size, income distribution and the share of rent payers by default status."""
    return box_statistics(
        training_set, "total_credit", "flag_rent_mortgage"
    ).selectExpr(
        LABEL_COLUMN,
        "row_count",
        "q1 AS credit_q1",
        "median AS credit_median",
        "q3 AS credit_q3",
        "whisker_low",
        "whisker_high",
        "outliers",
        "flag_rate AS rent_rate",
    )


def bootstrap_flag_rate(
    training_set: DataFrame, flag_column: str, num_resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Compute `flag_rate` for each label with a 95% bootstrap confidence interval.

    The number of flagged rows in a sample drawn with replacement is binomially distributed, so
    the data is aggregated once and resampling needs only the two labels' counts.
    """
    label_stats = (
        training_set.filter(F.col(LABEL_COLUMN).isin(0, 1))
        .groupBy(LABEL_COLUMN)
        .agg(F.count("*"), F.avg(flag_column))
        .collect()
    )
    intervals = []
    for label, row_count, rate in label_stats:
        means = (
            np.random.default_rng([seed, label]).binomial(
                row_count, rate, num_resamples
            )
            / row_count
        )
        intervals.append(
            (label, row_count, rate, *np.percentile(means, [2.5, 97.5]).tolist())
        )
    schema = f"{LABEL_COLUMN} int, row_count bigint, flag_rate double, ci_low double, ci_high double"
    return create_literal_df(training_set.sparkSession, intervals, schema)


def with_risk_bands(features: DataFrame, recent_days: int = 30) -> DataFrame:
    """Add the `BANDS` columns, rounding ratios to nine decimals to absorb floating-point error."""
    spend = F.round("debit_to_credit_ratio", 9)
    stability = F.round("income_stability_ratio", 9)
    return features.withColumns(
        {
            "spend_band": F.when(spend < 0.5, "low")
            .when(spend <= 1, "moderate")
            .when(spend > 1, "high")
            .otherwise("unknown"),
            "stability_band": F.when(stability == 0, "none")
            .when(stability < 1, "declining")
            .when(stability == 1, "stable")
            .when(stability > 1, "rising")
            .otherwise("unknown"),
            "has_recent_salary": to_flag(F.col("days_since_last_credit") < recent_days),
        }
    )


def default_rate_by_segment(labelled_features: DataFrame) -> DataFrame:
    """Compute the default rate for each flag and band value, and its `lift` over the base rate."""
    dimensions = [*FLAG_FEATURES, *BANDS]
    segments = (
        with_risk_bands(labelled_features)
        .selectExpr(LABEL_COLUMN, *(f"string({name}) AS {name}" for name in dimensions))
        .unpivot([LABEL_COLUMN], dimensions, "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(
            *alias_columns(
                customers=F.count("*"),
                defaults=F.sum(LABEL_COLUMN),
                default_rate=F.avg(LABEL_COLUMN),
            )
        )
    )
    dimension_window = Window.partitionBy("dimension")
    base_rate = F.sum("defaults").over(dimension_window) / F.sum("customers").over(
        dimension_window
    )
    return segments.withColumn("lift", safe_divide(F.col("default_rate"), base_rate))


def target_correlation(labelled_features: DataFrame) -> DataFrame:
    """Compute each feature's Pearson correlation with the label, or null if either is constant."""
    feature_names = create_literal_df(
        labelled_features.sparkSession, zip(FEATURES), "feature string"
    )
    value = F.col("value")
    label = F.when(value.isNotNull(), F.col(LABEL_COLUMN))
    stddev_product = sample_stddev(value) * sample_stddev(label)
    correlation = safe_divide(F.covar_samp(value, label), stddev_product)
    return (
        union_all(
            [
                unpivot_features(labelled_features, FEATURES, keep=[LABEL_COLUMN]),
                feature_names,
            ]
        )
        .groupBy("feature")
        .agg(*alias_columns(pairs=F.count(value), correlation=correlation))
    )
