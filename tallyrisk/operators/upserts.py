"""Upserts by key. The highest `update_id` takes precedence, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrisk.operators.frames import alias_columns, union_all
from tallyrisk.operators.joins import sparse_join
from tallyrisk.operators.labels import is_valid_label
from tallyrisk.schemas import CUSTOMER_ID_COLUMN, LABEL_COLUMN


def get_latest_updates(updates: DataFrame, key: str) -> DataFrame:
    """Return the latest update per key, breaking ties by the other columns in descending order."""
    value_cols = [name for name in updates.columns if name not in (key, "update_id")]
    latest_update = F.max(F.struct("update_id", *value_cols)).alias("winner")
    return (
        updates.groupBy(key)
        .agg(latest_update)
        .select(key, "winner.*")
        .select(*updates.columns)
    )


def get_unchanged_rows(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ledger rows that have never been updated and have no match in `updates`."""
    updated_ids = updates.select("transaction_id").distinct()
    return sparse_join(
        ledger.filter("update_id IS NULL"), updated_ids, "transaction_id", "left_anti"
    )


def get_latest_corrections(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest update per transaction ID across incoming and already applied updates."""
    applied_updates = ledger.filter("update_id IS NOT NULL")
    return get_latest_updates(applied_updates.unionByName(updates), "transaction_id")


def merge_labels(current_labels: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert valid updates and return each customer's label, `update_id` and `previous_label`.

    `previous_label` is the original label from before any update; merges never change it.
    """
    valid_updates = updates.filter(is_valid_label()).select(
        CUSTOMER_ID_COLUMN, LABEL_COLUMN, "update_id"
    )
    previous_label = F.max("previous_label")
    return (
        union_all([current_labels, valid_updates])
        .groupBy(CUSTOMER_ID_COLUMN)
        .agg(
            F.coalesce(F.max_by(LABEL_COLUMN, "update_id"), previous_label).alias(
                LABEL_COLUMN
            ),
            *alias_columns(previous_label=previous_label, update_id=F.max("update_id")),
        )
    )


def with_merge_action(merged_labels: DataFrame) -> DataFrame:
    """Return merged labels with a `merge_action` column giving the net effect of all updates."""
    action = (
        F.when(F.isnull("update_id"), "kept")
        .when(F.isnull("previous_label"), "inserted")
        .when(F.col("previous_label") == F.col(LABEL_COLUMN), "confirmed")
        .otherwise("changed")
    )
    return merged_labels.select(
        CUSTOMER_ID_COLUMN, LABEL_COLUMN, "previous_label", action.alias("merge_action")
    )
