"""Feature preprocessing: imputation, outlier capping and scaling.

Each function first collects per-feature statistics and then applies them as literals. This scans
the input more than once, so pass a stored or materialised DataFrame.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.functions.numbers import clip_upper, fill_default, sample_stddev, to_flag
from tallyrisk.operators.frames import unpivot_features
from tallyrisk.operators.ranks import compute_exact_quantiles
from tallyrisk.schemas import CUSTOMER_ID_COLUMN, NUMERIC_FEATURES

NULLABLE_FEATURES = ("avg_amount", "debit_to_credit_ratio", "income_stability_ratio")
LONG_TAILED_FEATURES = {
    "days": "days_since_last_credit",
    "stability": "income_stability_ratio",
}


class ScalingParams(NamedTuple):
    """Scaling for one feature: replace nulls with `fill`, subtract `centre`, divide by `spread`."""

    fill: float | None = None
    centre: float = 0.0
    spread: float = 1.0

    def apply(self, feature: Column) -> Column:
        """Impute and scale the feature. Non-null values become 0 if `spread` is zero."""
        value = fill_default(feature.cast("double"), self.fill)
        if not self.spread:
            return F.when(value.isNotNull(), 0.0)
        return (value - self.centre) / self.spread


def compute_column_quantiles(
    df: DataFrame, columns: Sequence[str], quantile: float
) -> dict[str, float]:
    """Return the exact quantile of each column, omitting columns with no non-null values."""
    quantiles_df = compute_exact_quantiles(
        unpivot_features(df, columns), ["feature"], "value", {"q": quantile}
    )
    return dict(quantiles_df.collect())


def impute_features(
    features_df: DataFrame, columns: Sequence[str] = NULLABLE_FEATURES
) -> DataFrame:
    """Impute nulls with the median and add `<column>_missing`, as missingness is a signal."""
    medians = compute_column_quantiles(features_df, columns, 0.5)
    imputed_columns = {
        name: fill_default(name, medians.get(name, 0.0)) for name in columns
    }
    missing_indicators = {
        f"{name}_missing": to_flag(F.isnull(name)) for name in columns
    }
    return features_df.withColumns(imputed_columns | missing_indicators)


def cap_outliers(
    features_df: DataFrame,
    quantile: float = 0.99,
    columns: Mapping[str, str] = LONG_TAILED_FEATURES,
) -> DataFrame:
    """Return quantile-capped and log1p-transformed versions of each long-tailed feature."""
    caps = compute_column_quantiles(features_df, list(columns.values()), quantile)
    capped_columns = [
        clip_upper(F.col(name).cast("double"), caps.get(name)).alias(f"{prefix}_capped")
        for prefix, name in columns.items()
    ]
    log_columns = [
        F.log1p(name).alias(f"{prefix}_log") for prefix, name in columns.items()
    ]
    return features_df.select(CUSTOMER_ID_COLUMN, *capped_columns, *log_columns)


def fit_standard_scaling(
    df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> dict[str, ScalingParams]:
    """Fit each column's median, then its mean and sample standard deviation after imputation."""
    medians = dict.fromkeys(columns, 0.0) | compute_column_quantiles(df, columns, 0.5)
    imputation_params = {
        name: ScalingParams(median) for name, median in medians.items()
    }
    moments = (
        unpivot_features(apply_scaling(df, imputation_params), columns)
        .groupBy("feature")
        .agg(F.avg("value"), fill_default(sample_stddev(F.col("value"))))
        .collect()
    )
    return imputation_params | {
        name: ScalingParams(medians[name], mean, stddev)
        for name, mean, stddev in moments
    }


def fit_range_scaling(
    df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> dict[str, ScalingParams]:
    """Fit min-max scaling parameters that map each column to [0, 1] and preserve nulls."""
    ranges = (
        unpivot_features(df, columns)
        .dropna()
        .groupBy("feature")
        .agg(F.min("value"), F.max("value"))
        .collect()
    )
    fitted_params = {
        name: ScalingParams(None, low, high - low) for name, low, high in ranges
    }
    return dict.fromkeys(columns, ScalingParams()) | fitted_params


def apply_scaling(
    df: DataFrame, scaling_params: Mapping[str, ScalingParams]
) -> DataFrame:
    """Replace each column in `scaling_params` with its imputed and scaled values."""
    return df.withColumns(
        {name: params.apply(F.col(name)) for name, params in scaling_params.items()}
    )
