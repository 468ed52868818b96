"""Metrics for evaluating probabilities and predictions against observed defaults."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.functions.numbers import fill_default
from tallyrisk.operators.frames import alias_columns
from tallyrisk.operators.labels import get_consistent_labels
from tallyrisk.operators.ranks import with_running_totals
from tallyrisk.operators.service import with_outcome
from tallyrisk.schemas import CUSTOMER_ID_COLUMN, LABEL_COLUMN

# Rank-based AUC: count the non-defaulters scored below each defaulter to avoid a pairwise join.
_ROC_AUC = "try_divide(sum(bad * (before + good / 2)), sum(double(bad) * n))"


def classification_metrics(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix, precision, recall, ROC AUC and Brier score per group."""
    is_flagged = F.col("prediction") == 1
    tp = F.count_if(is_flagged & _is_defaulted())
    fp = F.count_if(is_flagged & ~_is_defaulted())
    ranked_df = _ranked_scores(scored_df, keys, *alias_columns(hits=tp, alarms=fp))
    positives, negatives, tp, fp = (
        fill_default(F.sum(n)) for n in ("bad", "good", "hits", "alarms")
    )
    squared_errors = F.expr(
        "sum(bad * pow(1 - probability, 2) + good * pow(probability, 2))"
    )
    return ranked_df.groupBy(*keys).agg(
        *alias_columns(
            customers=positives + negatives,
            true_positives=tp,
            false_positives=fp,
            true_negatives=negatives - fp,
            false_negatives=positives - tp,
            precision_rate=F.try_divide(tp, tp + fp),
            recall_rate=F.try_divide(tp, positives),
            roc_auc=F.expr(_ROC_AUC),
            brier_score=F.try_divide(squared_errors, positives + negatives),
        )
    )


def roc_auc(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC per group, giving tied scores half credit."""
    return (
        _ranked_scores(scored_df, keys)
        .groupBy(*keys)
        .agg(F.expr(_ROC_AUC).alias("roc_auc"))
    )


def _ranked_scores(
    scored_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count `bad` (defaulted) and `good` customers per `probability`, with running totals of `good`."""
    class_counts = alias_columns(
        bad=F.count_if(_is_defaulted()), good=F.count_if(~_is_defaulted())
    )
    counts_df = scored_df.groupBy(*keys, "probability").agg(*class_counts, *extra_aggs)
    return with_running_totals(counts_df, keys, ["probability"], "good")


def _is_defaulted() -> Column:
    return F.col(LABEL_COLUMN) == 1


def decision_thresholds(
    scored_df: DataFrame, keys: Sequence[str] = (), steps: int = 20
) -> DataFrame:
    """Evaluate decision thresholds between 0 and 1 for each group.

    Customers at or above a threshold are flagged and the rest approved. The result shows the
    trade-off between approval rate, default rate among approved customers, precision and recall.
    """
    is_flagged = F.col("probability") >= F.col("threshold")
    is_defaulted = _is_defaulted()
    approved_count = F.count_if(~is_flagged)
    tp = F.count_if(is_flagged & is_defaulted)
    thresholds = F.lit([step / steps for step in range(1, steps)])
    return (
        scored_df.withColumn("threshold", F.explode(thresholds))
        .groupBy(*keys, "threshold")
        .agg(
            *alias_columns(
                customers=F.count("*"),
                approval_rate=approved_count / F.count("*"),
                approved_default_rate=F.try_divide(
                    F.count_if(is_defaulted) - tp, approved_count
                ),
                precision_rate=F.try_divide(tp, F.count_if(is_flagged)),
                recall_rate=F.try_divide(tp, F.count_if(is_defaulted)),
            )
        )
    )


def evaluate_logged_models(log_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Compute classification metrics per model version from `get_latest_predictions`."""
    return classification_metrics(
        get_latest_predictions(log_df, labels_df), ["model_version"]
    )


def get_latest_predictions(log_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the latest prediction per model version and labelled customer, with the label."""
    latest = F.max(F.struct("started_at", "call_id", "probability", "prediction"))
    return (
        with_outcome(log_df)
        .filter("model_version IS NOT NULL AND probability IS NOT NULL")
        .groupBy("model_version", CUSTOMER_ID_COLUMN)
        .agg(latest.alias("latest"))
        .join(get_consistent_labels(labels_df), CUSTOMER_ID_COLUMN)
        .select(
            "model_version", "latest.probability", "latest.prediction", LABEL_COLUMN
        )
    )
