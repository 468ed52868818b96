"""Incrementally refresh a stored training set as transactions and labels are upserted.

Alongside the ledger and labels, the store holds one activity row per customer and month.
Aggregates such as maxima and flags are not invertible, so the old and new customer-months of a
corrected transaction are re-aggregated from the ledger. Other months are not rescanned, except
the one in which the recent period starts, and their activity is not rewritten.
"""

from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.functions.dates import month_index, month_start
from tallyrisk.operators import features
from tallyrisk.operators.frames import union_all
from tallyrisk.operators.joins import sparse_join
from tallyrisk.plans.training_set import TRAINING_SET
from tallyrisk.plans.upserts import (
    LABELS,
    LedgerTable,
    create_labels,
    filter_new_updates,
    upsert_labels,
)
from tallyrisk.policy import FeaturePolicy
from tallyrisk.schemas import CUSTOMER_ID_COLUMN, LABEL_COLUMNS
from tallyrisk.session import run_concurrently
from tallyrisk.sources import tables
from tallyrisk.sources.store import TableStore
from tallyrisk.sources.workspace import materialise

ACTIVITY = "monthly_activity"


def initialise(
    spark: SparkSession,
    ledger: str,
    labels: str,
    output: str,
    policy: FeaturePolicy = FeaturePolicy(),
) -> TableStore:
    """Build the training set and the state that `refresh` needs, unless they already exist."""
    store = TableStore(spark, output)
    store.pin(policy=asdict(policy))
    if store.commits:
        return store
    transactions = tables.read_ledger(spark, ledger, store.set_aside)
    labels_df = tables.read_labels(spark, labels, store.set_aside)
    run_concurrently(
        spark,
        [
            lambda: _get_ledger_table(store).create(transactions, indexed=True),
            lambda: store.replace(
                ACTIVITY, _aggregate_monthly_activity(transactions, policy), "txn_date"
            ),
            lambda: create_labels(store, labels_df),
        ],
    )
    _write_training_set(store, policy)
    store.commit()
    return store


def refresh(
    spark: SparkSession,
    ledger_updates: str,
    label_updates: str,
    output: str,
    policy: FeaturePolicy = FeaturePolicy(),
    compact_every: int = 8,
) -> TableStore:
    """Apply unprocessed updates and rewrite the training set.

    Updates arrive out of order, so progress is the set of applied ids rather than a high-water
    mark. It is committed together with the changes. If no update is new, nothing else is read.
    """
    store = TableStore(spark, output)
    if not store.commits:
        raise LookupError(f"{output} holds no training set to refresh")
    store.pin(policy=asdict(policy))

    def process_updates(
        path: str, schema_name: str, apply: Callable[[TableStore, DataFrame], None]
    ) -> bool:
        applied_table = f"applied_{schema_name}"
        new_updates = materialise(
            filter_new_updates(
                store, applied_table, tables.read_parquet(spark, path, schema_name)
            )
        )
        if new_updates.isEmpty():
            return False
        store.append(applied_table, new_updates.select("update_id"))
        apply(store, new_updates)
        return True

    tasks = [
        partial(
            process_updates,
            ledger_updates,
            "ledger_updates",
            partial(_refresh_activity, policy),
        ),
        partial(process_updates, label_updates, "label_updates", upsert_labels),
    ]
    if not any(run_concurrently(spark, tasks)):
        return store
    if _get_ledger_table(store).pending_batches >= compact_every:
        _get_ledger_table(store).compact()
    _write_training_set(store, policy)
    store.commit()
    return store


def _get_ledger_table(store: TableStore) -> LedgerTable:
    return LedgerTable(store, partition_of=month_start)


def _aggregate_monthly_activity(
    transactions: DataFrame, policy: FeaturePolicy
) -> DataFrame:
    merged = features.merge_activity(features.activity(transactions, policy), "month")
    return merged.withColumn("txn_date", month_start(F.col("first_at")))


def _refresh_activity(
    policy: FeaturePolicy, store: TableStore, updates: DataFrame
) -> None:
    ledger = _get_ledger_table(store)
    join_keys = [CUSTOMER_ID_COLUMN, "txn_date"]
    month = month_start(F.col("txn_timestamp")).alias("txn_date")
    affected_keys = (
        ledger.versions_of(updates)
        .select(*join_keys)
        .union(updates.select(CUSTOMER_ID_COLUMN, month))
    )
    stale_keys = materialise(affected_keys.distinct())
    months = stale_keys.select(month_index(F.col("txn_date"))).distinct().collect()
    partition_filter = _month_partition_filter([row[0] for row in months])
    ledger.upsert(updates)
    transactions = sparse_join(
        ledger.read(lambda df: df.filter(partition_filter)),
        stale_keys,
        join_keys,
        "left_semi",
    )

    def recompute_activity(activity: DataFrame) -> DataFrame:
        return sparse_join(activity, stale_keys, join_keys, "left_anti").unionByName(
            _aggregate_monthly_activity(transactions, policy)
        )

    store.rewrite_partitions(ACTIVITY, stale_keys, recompute_activity)


def _month_partition_filter(months: list[int | None]) -> Column:
    """Build a ledger partition filter from `month_index` values; None selects null dates."""
    partition = month_index(F.col("txn_date"))
    return partition.isin(months) | (partition.isNull() & F.lit(None in months))


def _write_training_set(store: TableStore, policy: FeaturePolicy) -> None:
    """Rebuild the training set from the monthly aggregates.

    The recent period starts mid-month, so that month is read from the ledger instead.
    """
    aggregates = store.read(ACTIVITY)
    span = materialise(features.time_span(aggregates, policy))
    boundary_month = span.select(month_index(F.col("recent_from"))).first()[0]
    if boundary_month is not None:
        partition_filter = _month_partition_filter([boundary_month])
        boundary_activity = features.activity(
            _get_ledger_table(store).read(lambda df: df.filter(partition_filter)),
            policy,
        )
        aggregates = union_all(
            [
                aggregates.filter(~F.col("month").eqNullSafe(boundary_month)),
                boundary_activity,
            ]
        )
    customer_features = features.features_from_activity(aggregates, policy, span)
    labels = store.read(LABELS).select(*LABEL_COLUMNS)
    store.replace(
        TRAINING_SET, customer_features.join(labels, CUSTOMER_ID_COLUMN, "left")
    )
