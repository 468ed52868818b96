"""Clean default labels, deduplicate them per customer and join them to features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.operators.joins import salt_hot_keys
from tallyrisk.schemas import CUSTOMER_ID_COLUMN, LABEL_COLUMN, LABEL_COLUMNS


def is_valid_label() -> Column:
    """Check that a row has a customer id and a label of 0 or 1. The result is never null."""
    return (
        F.col(CUSTOMER_ID_COLUMN).isNotNull()
        & F.col(LABEL_COLUMN).isNotNull()
        & F.col(LABEL_COLUMN).isin(0, 1)
    )


def drop_null_labels(labels: DataFrame) -> DataFrame:
    """Drop rows with a null customer id or label, since neither can be imputed."""
    return labels.filter(
        F.col(CUSTOMER_ID_COLUMN).isNotNull() & F.col(LABEL_COLUMN).isNotNull()
    )


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one valid label per customer, excluding customers whose valid labels conflict."""
    return (
        labels.filter(is_valid_label())
        .groupBy(CUSTOMER_ID_COLUMN)
        .agg(
            F.min(LABEL_COLUMN).alias(LABEL_COLUMN),
            F.max(LABEL_COLUMN).alias("highest"),
        )
        .filter(F.col(LABEL_COLUMN) == F.col("highest"))
        .select(*LABEL_COLUMNS)
    )


def get_labelled_customers(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one training row for each customer with a consistent label."""
    return features.join(get_consistent_labels(labels), CUSTOMER_ID_COLUMN)


def attach_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join features to raw labels, keeping duplicates. Unlabelled customers get a null."""
    labels = labels.filter(F.col(CUSTOMER_ID_COLUMN).isNotNull())
    labels, salted_features = salt_hot_keys(
        labels.withColumn("found", F.lit(True)), features, CUSTOMER_ID_COLUMN
    )
    # Salted customers always have labels, so drop unmatched replicas, which would look unlabelled.
    return (
        salted_features.join(labels, [CUSTOMER_ID_COLUMN, "salt"], "left")
        .filter(F.col("found") | (F.col("salt") == 0))
        .select(*features.columns, LABEL_COLUMN)
    )
