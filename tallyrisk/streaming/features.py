"""Incrementally update customer features as ledger files arrive.

A single new transaction can advance the as-of time and change every customer's features. The state
therefore holds mergeable activity aggregates, and features are finalised on read. Credits that may
still be in the recency window keep their timestamps; older ones are rolled up per customer.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyrisk.operators import features
from tallyrisk.operators.frames import as_scalar_subquery
from tallyrisk.policy import FeaturePolicy
from tallyrisk.sources.store import TableStore
from tallyrisk.streaming.runner import commit_batches

ACTIVITY_TABLE = "activity"


def start_features(
    ledger: DataFrame,
    output: str,
    interval: str | None = None,
    policy: FeaturePolicy = FeaturePolicy(),
    compact_every: int = 16,
) -> StreamingQuery:
    """Append each micro-batch's activity, compacting when stored batches exceed `compact_every`."""

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        store.pin(policy=asdict(policy))
        store.append(
            ACTIVITY_TABLE, _merge_activity(features.activity(batch_df, policy), policy)
        )
        if len(store.folders(ACTIVITY_TABLE)) > compact_every:
            store.replace(
                ACTIVITY_TABLE, _merge_activity(store.read(ACTIVITY_TABLE), policy)
            )

    return commit_batches(ledger, output, process_batch, interval)


def read_features(
    spark: SparkSession, output: str, policy: FeaturePolicy = FeaturePolicy()
) -> DataFrame:
    """Return features over all transactions processed so far. `policy` must match the stream's."""
    store = TableStore(spark, output)
    store.pin(policy=asdict(policy))
    return features.features_from_activity(store.read(ACTIVITY_TABLE), policy)


def _merge_activity(df: DataFrame, policy: FeaturePolicy) -> DataFrame:
    """Merge activity rows. Old credits are safe to roll up: the as-of time never decreases."""
    last_credit_at = F.col("last_credit_at")
    recent_from = as_scalar_subquery(features.time_span(df, policy))["recent_from"]
    df = df.withColumn(
        "recent_at", F.when(last_credit_at >= recent_from, last_credit_at)
    )
    return features.merge_activity(df, "recent_at").drop("recent_at")
